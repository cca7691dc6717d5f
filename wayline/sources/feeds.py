"""Decoding topic records: raw sensor payloads and the JSON view feeds of the serving tier.

Every function here is a column transformation, so the same code decodes a batch of records or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.json import with_parsed
from wayline.schemas import MESSAGE_VALUES, VIEW_JSON, VIEW_TIME_FIELD


# A date and a time of day to the second at least; a time alone would be read as today's.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"


def _text(value: Column) -> Column:
    """Binary payloads as UTF-8 text; invalid UTF-8 gives NULL so it cannot decode."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def _typed(name: str, type_pattern: str, kind: str) -> Column:
    """A JSON value as ``kind`` if the type it has in the text matches; else NULL, never converted."""
    value = F.col(name)
    return F.when(F.schema_of_variant(value).rlike(type_pattern), F.try_variant_get(value, "$", kind))


def decode_messages(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Split raw sensor-topic records into decoded messages and the rest.

    Adds ``decoded`` (true when the value is valid UTF-8 holding one JSON object with string senderName,
    location and findTimestamp, an array of strings for odomData and an object of integers for wifiData,
    the last two optional) and the message fields; a missing pose list or scan becomes empty.
    """
    text = _text(F.col("value"))
    base = records.select(*keep, "timestamp", "value", text.alias("_text"))
    parsed = with_parsed(base, "_text", MESSAGE_VALUES, "v")
    texts = {name: _typed(f"v.{name}", "^STRING$", "string") for name in ("senderName", "location", "findTimestamp")}
    poses = _typed("v.odomData", "^ARRAY<(STRING|VOID)>$", "array<string>")
    scan = _typed("v.wifiData", "^OBJECT<", "map<string,int>")
    types = F.schema_of_variant(F.col("v.wifiData"))
    out = parsed.select("*", F.struct(
        *(c.alias(name) for name, c in texts.items()),
        F.when(~F.exists(poses, lambda p: p.isNull()), poses).alias("odomData"),
        F.when(F.size(scan) == F.regexp_count(types, F.lit(": BIGINT[,>]")), scan).alias("wifiData")).alias("m"))
    missing = lambda name: F.col(f"v.{name}").isNull() | F.is_variant_null(F.col(f"v.{name}"))
    ok = (F.col("v").isNotNull()
          & F.col("m.senderName").isNotNull() & F.col("m.location").isNotNull() & F.col("m.findTimestamp").isNotNull()
          & (F.col("m.odomData").isNotNull() | missing("odomData"))
          & (F.col("m.wifiData").isNotNull() | missing("wifiData")))
    return out.select(
        *keep, "value",
        F.col("timestamp").alias("timestampKafkaIn"),
        F.col("m.senderName").alias("senderName"),
        F.col("m.location").alias("location"),
        F.col("m.findTimestamp").alias("findTimestamp"),
        F.coalesce(F.col("m.odomData"), F.array().cast("array<string>")).alias("odomData"),
        F.coalesce(F.col("m.wifiData"), F.create_map().cast("map<string,int>")).alias("wifiData"),
        F.coalesce(ok, F.lit(False)).alias("decoded"),
    )


def decoded_messages(records: DataFrame) -> DataFrame:
    """Records that decode, as typed messages with their broker coordinates."""
    return (decode_messages(records).where("decoded")
            .select("topic", "partition", "offset", "timestampKafkaIn", "senderName", "location", "findTimestamp",
                    "odomData", "wifiData"))


def undecodable_records(records: DataFrame) -> DataFrame:
    """Records that do not decode, with topic, partition, offset, record time and raw value (quarantine)."""
    return (decode_messages(records).where(~F.col("decoded"))
            .select("topic", "partition", "offset", F.col("timestampKafkaIn").alias("timestamp"), "value"))


def parse_view(records: DataFrame, view: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse JSON view records: adds ``accepted``, ``__time`` and the view's typed fields.

    A record is accepted when its value is one JSON object whose time field is ISO-8601 text; that time
    becomes ``__time``. Absent fields are NULL.
    """
    schema = VIEW_JSON[view]
    parsed = with_parsed(records.select(*keep, "value"), "value", schema, "_v")
    time = F.col("_v")[VIEW_TIME_FIELD[view]]
    when = F.when(time.rlike(ISO_TIME), F.try_to_timestamp(time))
    # A JSON field named like a kept record column (the distance view's "timestamp") is served as __time.
    fields = [F.col("_v")[f.name].alias(f.name) for f in schema.fields if f.name not in keep]
    return parsed.select(*keep, when.alias("__time"), *fields, when.isNotNull().alias("accepted"))


def view_topic(deployment: str, view: str) -> str:
    return f"{deployment}-{view}"


def view_rows(feed: DataFrame, deployment: str, view: str, origins: tuple[str, ...] = ("speed",),
              keep: tuple[str, ...] = ("origin", "timestamp", "partition", "offset")) -> DataFrame:
    """Accepted rows of one view of a deployment, from the given origins."""
    rows = feed.where((F.col("topic") == view_topic(deployment, view)) & F.col("origin").isin(*origins))
    return parse_view(rows, view, keep).where("accepted").drop("accepted")


def flatten_messages(decoded: DataFrame, message: str = "message", time: str = "timestamp",
                     keep: dict[str, str] | None = None) -> DataFrame:
    """Lift the five fields of a decoded message struct next to the broker time (``timestampKafkaIn``).

    For payloads decoded into one struct column, as by ``functions.avro.with_datum``. ``keep`` names further columns of the
    record and what to call them.
    """
    m = F.col(message)
    return decoded.select(F.col(time).alias("timestampKafkaIn"), *(F.col(c).alias(n) for c, n in (keep or {}).items()), m["senderName"].alias("senderName"),
                          m["location"].alias("location"), m["findTimestamp"].alias("findTimestamp"),
                          m["odomData"].alias("odomData"), m["wifiData"].alias("wifiData"))
