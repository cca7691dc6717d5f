"""Time expressions. Buckets are computed on epoch microseconds, so they are UTC whatever the session zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 9999-12-31T23:59:59Z, the last second a four-digit year can show.
LAST_FOUR_DIGIT_SECOND = 253402300799

# Epoch seconds of 0001-01-01T00:00:00Z.
FIRST_SECOND = -62135596800

_UNIT_DIVISOR = {"s": 1, "ms": 1000, "us": 1000000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_text(text: Column | str, unit: str = "s") -> Column:
    """Whole epoch seconds from integer text (optionally signed); anything else gives NULL."""
    text = _col(text)
    number = F.when(text.rlike(r"^[+-]?[0-9]{1,19}\z"), text.try_cast("long"))
    return F.floor(number / F.lit(_UNIT_DIVISOR[unit])).cast("long") if unit != "s" else number


def format_epoch(text: Column | str, unit: str = "s") -> Column:
    """Device time text → ``MM-dd-yyyy HH:mm:ss`` in UTC. Non-integer text, or a time outside years
    1970–9999, gives NULL.

    ``unit`` says how the text counts time (``s``, ``ms`` or ``us``); devices that report milliseconds need
    ``unit="ms"``, otherwise their times fall far outside the valid years and come out NULL. The text is
    built from whole days and seconds of day, so no session time zone (or its daylight-saving gaps) enters.
    """
    secs = epoch_seconds_text(text, unit)
    in_range = (secs >= 0) & (secs <= LAST_FOUR_DIGIT_SECOND)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(secs / F.lit(86400)).cast("int")).cast("string")
    of_day = F.pmod(secs, F.lit(86400))
    clock = F.format_string("%02d:%02d:%02d", F.floor(of_day / 3600).cast("int"),
                            F.floor(F.pmod(of_day, F.lit(3600)) / 60).cast("int"), F.pmod(of_day, F.lit(60)).cast("int"))
    text_out = F.concat(F.substring(day, 6, 2), F.lit("-"), F.substring(day, 9, 2), F.lit("-"), F.substring(day, 1, 4),
                        F.lit(" "), clock)
    return F.when(in_range, text_out)


def device_seconds(text: Column | str) -> Column:
    """Epoch seconds of a device clock that reports 1 to 10 ASCII digits, else NULL."""
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]{1,10}\z"), text.cast("long"))


def epoch_hour(seconds: Column | str) -> Column:
    """The hour (UTC) of epoch seconds; NULL outside years 1 to 9999, as for a clock that counts microseconds."""
    seconds = _col(seconds)
    return F.when(seconds.between(FIRST_SECOND, LAST_FOUR_DIGIT_SECOND), F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    micros = F.unix_micros(_col(ts))
    step = F.lit(seconds * 1000000).cast("long")
    return F.timestamp_micros(micros - F.pmod(micros, step))


def look_back(as_of: Column | str, n: int, unit: str = "days") -> Column:
    """The time ``n`` minutes, hours, days or calendar months before ``as_of``.

    Going back by months keeps the UTC day and time of day, or takes the month's last day if it is shorter.
    """
    as_of = _col(as_of)
    if unit != "months":
        return as_of - F.make_dt_interval(**{{"minutes": "mins"}.get(unit, unit): F.lit(n)})
    micros, day = F.unix_micros(as_of), F.lit(86400 * 1000000).cast("long")
    date = F.date_from_unix_date(F.floor(micros / day).cast("int"))
    return F.timestamp_micros(F.unix_date(F.add_months(date, -n)).cast("long") * day + F.pmod(micros, day))


def minute_bucket(ts: Column | str) -> Column:
    """The minute a timestamp falls in (UTC)."""
    return floor_time(ts, 60)


def hour_bucket(ts: Column | str) -> Column:
    """The hour a timestamp falls in (UTC)."""
    return floor_time(ts, 3600)
