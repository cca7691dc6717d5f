"""Archive hygiene and load measures over landed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import device_seconds, minute_bucket
from wayline.functions.pose import parse_poses
from wayline.functions.wifi import scan_mean
from wayline.operators.poses import pose_table

MESSAGE_COLUMNS = ["timestampKafkaIn", "kafkaPartition", "kafkaOffset", "senderName", "location", "findTimestamp",
                   "odomData", "wifiData"]

# Validation rules in the order their codes are reported.
RULES = ("bad_device_time", "empty_scan", "no_poses", "bad_pose")


def dedupe_messages(messages: DataFrame, position: tuple[str, ...] = ("kafkaPartition", "kafkaOffset")) -> DataFrame:
    """One message per broker position; copies landed twice share a position and are identical.

    ``dropDuplicates`` on the position keeps any copy and aggregates partially before the shuffle, so a
    position landed many times costs no more than one row per task.
    """
    return messages.dropDuplicates(list(position)).select(*MESSAGE_COLUMNS)


def _bad_pose(p) -> F.Column:
    fields = [p["header"]["stamp"]["secs"], p["header"]["stamp"]["nsecs"],
              p["pose"]["position"]["x"], p["pose"]["position"]["y"], p["pose"]["position"]["z"]]
    bad = p.isNull()
    for f in fields:
        bad = bad | f.isNull()
    for f in fields[2:]:
        bad = bad | F.isnan(f)
    return bad


def violations(messages: DataFrame) -> F.Column:
    """The broken rule codes of a message, in rule order (empty when it passes)."""
    checks = [
        (F.col("findTimestamp").isNull() | ~F.col("findTimestamp").rlike(r"^[0-9]{1,10}\z"), "bad_device_time"),
        (F.coalesce(F.size("wifiData"), F.lit(0)) <= 0, "empty_scan"),
        (F.coalesce(F.size("odomData"), F.lit(0)) <= 0, "no_poses"),
        (F.coalesce(F.exists(parse_poses("odomData"), _bad_pose), F.lit(False)), "bad_pose"),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for cond, code in checks])
    return F.filter(codes, lambda c: c.isNotNull())


def quarantine_messages(messages: DataFrame, whole: bool = False) -> DataFrame:
    """Messages breaking at least one rule, with the codes of the rules they break.

    With ``whole`` every message column is kept (for writing the quarantine table); otherwise the message's
    position, broker time and robot identify it.
    """
    checked = messages.withColumn("reasons", violations(messages)).where(F.size("reasons") > 0)
    if whole:
        return checked.select(*MESSAGE_COLUMNS, "reasons")
    return checked.select("kafkaPartition", "kafkaOffset", "timestampKafkaIn", "senderName", "reasons")


def device_clock_lag(messages: DataFrame) -> DataFrame:
    """Per robot: how far broker time runs ahead of the device clock (seconds, microseconds kept)."""
    secs = device_seconds("findTimestamp")
    lag = (F.unix_micros("timestampKafkaIn") - secs * F.lit(1000000)) / F.lit(1e6)
    with_lag = messages.select("senderName", lag.alias("lag")).where(F.col("lag").isNotNull())
    return with_lag.groupBy("senderName").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("lag").alias("minLag"),
        F.max("lag").alias("maxLag"),
        F.avg("lag").alias("avgLag"),
    )


def message_rate_per_minute(messages: DataFrame) -> DataFrame:
    """Messages and poses per robot per broker minute."""
    return (messages
            .select("senderName", minute_bucket("timestampKafkaIn").alias("minute"),
                    F.coalesce(F.size("odomData"), F.lit(0)).alias("n"))
            .groupBy("senderName", "minute")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.greatest("n", F.lit(0))).cast("long").alias("poses")))


def high_water_mark(messages: DataFrame) -> DataFrame:
    """The latest broker time in the archive, one row (NULL for an empty archive)."""
    return messages.agg(F.max("timestampKafkaIn").alias("lastSeen"))


PROFILE_COLUMNS = ("wifiAvg", "seq", "secs", "nanoSecs", "positionX", "positionY", "positionZ")


def profile_views(messages: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of the numeric columns of the readings and pose views.

    One aggregate per view (each a single partial-aggregation pass), then the columns are turned into rows
    with ``stack``. NaN sorts above every number and propagates into mean and stddev.
    """
    readings = messages.select(scan_mean("wifiData").alias("wifiAvg"))
    poses = pose_table(messages, keep=[]).select("seq", "secs", "nanoSecs", "positionX", "positionY", "positionZ")

    def summary(df: DataFrame, cols: list[str]) -> DataFrame:
        aggs = []
        for c in cols:
            v = F.col(c).cast("double")
            aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd"),
                     F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
        wide = df.agg(*aggs)
        rows = ", ".join(f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__max`" for c in cols)
        return wide.selectExpr(f"stack({len(cols)}, {rows}) AS (column, n, mean, stddev, min, max)")

    return summary(readings, ["wifiAvg"]).unionByName(summary(poses, list(PROFILE_COLUMNS[1:])))
