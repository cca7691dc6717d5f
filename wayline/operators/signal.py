"""Wi-Fi signal operators: per-message means, statistics per key and window, and running averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import floor_time, format_epoch, hour_bucket
from wayline.functions.wifi import scan_mean
from wayline.operators.ordered import running_totals

READING_COLUMNS = ["timestampKafkaIn", "kafkaPartition", "kafkaOffset", "senderName", "location", "odomData",
                   "timestampFind", "wifiAvg"]


def wifi_readings(messages: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Replace each message's scan by its mean signal and its device clock by formatted UTC time."""
    keep = list(keep) if keep is not None else ["timestampKafkaIn", "kafkaPartition", "kafkaOffset", "senderName",
                                                "location", "odomData"]
    return messages.select(*keep, format_epoch("findTimestamp").alias("timestampFind"),
                           scan_mean("wifiData").alias("wifiAvg"))


def signal_stats(readings: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Latest broker time and max, min, plain mean and count of ``wifiAvg`` per key.

    The mean is of per-message means, not weighted by scan size. Messages with a NULL mean still advance
    the latest time. Built-in aggregates only, so each task pre-aggregates before the shuffle.
    """
    return readings.groupBy(*keys).agg(
        F.max("timestampKafkaIn").alias("lastSeen"),
        F.max("wifiAvg").alias("maxWifi"),
        F.min("wifiAvg").alias("minWifi"),
        F.avg("wifiAvg").alias("avgWifi"),
        F.count("wifiAvg").alias("readings"),
    )


def wifi_stats(messages: DataFrame) -> DataFrame:
    """Statistics per robot and room (exact text: case and trailing spaces make separate groups)."""
    readings = messages.select("senderName", "location", "timestampKafkaIn", scan_mean("wifiData").alias("wifiAvg"))
    return signal_stats(readings, ["senderName", "location"])


def hourly_wifi_stats(messages: DataFrame) -> DataFrame:
    """Statistics per robot, room and broker hour, matching the hourly segments of the serving tables."""
    readings = messages.select("senderName", "location", "timestampKafkaIn",
                               hour_bucket("timestampKafkaIn").alias("hour"),
                               scan_mean("wifiData").alias("wifiAvg"))
    return signal_stats(readings, ["senderName", "location", "hour"]).select(
        "senderName", "location", "hour", "lastSeen", "maxWifi", "minWifi", "avgWifi", "readings")


def windowed_wifi_stats(messages: DataFrame, seconds: int = 10) -> DataFrame:
    """Statistics per robot and room in tumbling broker-time windows of ``seconds`` (epoch-aligned)."""
    readings = messages.select("senderName", "location", "timestampKafkaIn",
                               floor_time("timestampKafkaIn", seconds).alias("windowStart"),
                               scan_mean("wifiData").alias("wifiAvg"))
    stats = signal_stats(readings, ["windowStart", "senderName", "location"])
    return stats.select("windowStart", (F.col("windowStart") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("windowEnd"),
                        "senderName", "location", "maxWifi", "minWifi", "avgWifi", "readings")


def wifi_signal_trend(messages: DataFrame, size: int = 3600, slide: int = 600) -> DataFrame:
    """Smoothed signal per robot: statistics in windows of ``size`` seconds that start every ``slide`` seconds.

    ``size`` must be a multiple of ``slide``. Messages are first reduced to one row per robot and slide; only those
    rows are repeated, once for each window that holds them.
    """
    if size % slide:
        raise ValueError(f"window size {size} is not a multiple of its slide {slide}")
    per_slide = messages.select(
        "senderName", floor_time("timestampKafkaIn", slide).alias("slideStart"), scan_mean("wifiData").alias("wifiAvg")
    ).groupBy("senderName", "slideStart").agg(
        F.max("wifiAvg").alias("maxWifi"), F.min("wifiAvg").alias("minWifi"), F.sum("wifiAvg").alias("total"),
        F.count("wifiAvg").alias("readings"))
    back = F.explode(F.sequence(F.lit(0), F.lit(size - slide), F.lit(slide)))
    start = F.col("slideStart") - F.make_dt_interval(secs=F.col("back"))
    windows = per_slide.withColumn("back", back).withColumn("windowStart", start).groupBy("windowStart", "senderName").agg(
        F.max("maxWifi").alias("maxWifi"), F.min("minWifi").alias("minWifi"),
        F.try_divide(F.sum("total"), F.sum("readings")).alias("avgWifi"), F.sum("readings").alias("readings"))
    return windows.select("windowStart", (F.col("windowStart") + F.make_dt_interval(secs=F.lit(size))).alias("windowEnd"),
                          "senderName", "maxWifi", "minWifi", "avgWifi", "readings")


def running_average(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For each reading, sum, count and mean of all readings at or before its millisecond (ties included).

    ``by`` restricts the running values to each group (for example per robot). Empty scans are left out. The work is
    split by hour of each group, or by minute where all readings form one group.
    """
    readings = (messages
                .select("timestampKafkaIn", "senderName", "kafkaPartition", "kafkaOffset",
                        scan_mean("wifiData").alias("wifiAvg"))
                .where(F.col("wifiAvg").isNotNull())
                .withColumn("_ms", F.unix_millis("timestampKafkaIn")))
    totals = running_totals(readings, list(by), "_ms", "wifiAvg", width=3_600_000 if by else 60_000)
    return totals.select(
        F.col("timestampKafkaIn").alias("timestamp"), "senderName", "kafkaPartition", "kafkaOffset", "wifiAvg",
        "runningSum", "runningCount", (F.col("runningSum") / F.col("runningCount")).alias("runningAvg"))
