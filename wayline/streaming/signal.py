"""Streaming Wi-Fi jobs: per-message readings, statistics kept current, windowed statistics and the running
average revised by late readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.functions.wifi import scan_mean
from wayline.operators import signal
from wayline.operators.ordered import running_totals
from wayline.sources.topics import Topic, json_value, publish_batch, write_messages
from wayline.streaming.changelog import KeyedTable, batches, current_state, read_changelog, write_batch

STATS_KEYS = ["senderName", "location"]
STATS_COLUMNS = ("senderName string, location string, lastSeen timestamp, maxWifi double, minWifi double, avgWifi double, "
                 "readings long")
# Field names of the statistics feed, as the serving tier's ingestion expects them.
STATS_FEED_NAMES = {"lastSeen": "max(timestampKafkaIn)", "maxWifi": "max(wifiAvg)", "minWifi": "min(wifiAvg)",
                    "avgWifi": "avg(wifiAvg)", "readings": "count(wifiAvg)"}


def stats_messages(stats: DataFrame) -> DataFrame:
    """Statistics rows as feed messages: one JSON object per robot and room, under the feed's field names."""
    renamed = stats.select("senderName", "location", *[F.col(k).alias(v) for k, v in STATS_FEED_NAMES.items()])
    return renamed.select("senderName", "location", json_value(renamed).alias("value"))


def readings_feed(stream: DataFrame) -> DataFrame:
    """Stateless per-message readings (no broker coordinates), for the readings topic."""
    return signal.wifi_readings(stream, keep=["timestampKafkaIn", "senderName", "location", "odomData"])


def stats_changelog(stream: DataFrame) -> DataFrame:
    """Statistics per robot and room over the whole history; in update mode each trigger emits changed keys.

    There is no watermark: late rows always count and keys never expire, as the statistics are over all time.
    """
    readings = stream.select("senderName", "location", "timestampKafkaIn", scan_mean("wifiData").alias("wifiAvg"))
    return signal.signal_stats(readings, STATS_KEYS)


def start_stats(stream: DataFrame, changelog: str, checkpoint: str, topic: Topic | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Keep statistics current: each trigger's changed keys go to the changelog table and, as JSON, to a topic."""
    def handle(df: DataFrame, batch_id: int) -> None:
        kept = write_batch(df, changelog, batch_id)
        if topic is not None:
            write_messages(stats_messages(kept), topic, batch_id)

    writer = (stats_changelog(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batches(handle)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_stats(spark: SparkSession, changelog: str) -> DataFrame:
    """The statistics' current state: last changelog row per robot and room."""
    state = current_state(read_changelog(spark, changelog, STATS_COLUMNS), STATS_KEYS)
    return state.select(*STATS_KEYS, "lastSeen", "maxWifi", "minWifi", "avgWifi", "readings")


def start_feed(rows: DataFrame, folder: str, checkpoint: str, topic: Topic | None = None,
               trigger: dict | None = None) -> StreamingQuery:
    """A stateless feed: every row is kept in ``folder`` (per trigger) and published as one JSON object."""
    def handle(df: DataFrame, batch_id: int) -> None:
        kept = write_batch(df, folder, batch_id)
        if topic is not None:
            publish_batch(kept, topic, batch_id)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batches(handle))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def windowed_stats(stream: DataFrame, size: str = "10 seconds", delay: str = "5 seconds", slide: str | None = None,
                   by: Sequence[str] = STATS_KEYS) -> DataFrame:
    """Statistics per robot and room (or ``by``) in broker-time windows behind a watermark (append mode: each window is
    emitted once, after the watermark passes its end; rows behind it are dropped). With ``slide`` the windows overlap, and
    one starts every ``slide``."""
    readings = (stream.select(*by, "timestampKafkaIn", scan_mean("wifiData").alias("wifiAvg"))
                .withWatermark("timestampKafkaIn", delay))
    stats = readings.groupBy(F.window("timestampKafkaIn", size, slide), *by).agg(
        F.max("wifiAvg").alias("maxWifi"), F.min("wifiAvg").alias("minWifi"), F.avg("wifiAvg").alias("avgWifi"),
        F.count("wifiAvg").alias("readings"))
    return stats.select(F.col("window.start").alias("windowStart"), F.col("window.end").alias("windowEnd"),
                        *by, "maxWifi", "minWifi", "avgWifi", "readings")


def start_windowed_stats(stream: DataFrame, path: str, checkpoint: str, size: str = "10 seconds", delay: str = "5 seconds",
                         trigger: dict | None = None, slide: str | None = None, by: Sequence[str] = STATS_KEYS) -> StreamingQuery:
    """Append closed windows to Parquet files (the file sink is exactly-once)."""
    writer = (windowed_stats(stream, size, delay, slide, by).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)


READING = ["timestampKafkaIn", "senderName", "kafkaPartition", "kafkaOffset", "wifiAvg"]
RUNNING_COLUMNS = ("timestamp timestamp, senderName string, kafkaPartition int, kafkaOffset long, wifiAvg double, runningSum double, "
                   "runningCount long, runningAvg double")


def _totals(values: str) -> KeyedTable:
    return KeyedTable(f"{values}/totals", ("bucket",))


def start_running_average(stream: DataFrame, values: str, checkpoint: str, bucket_seconds: int = 3600,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the global running average current; a late reading revises every later reading.

    Readings are kept by bucket of broker time, with the running sum and count within their bucket. The buckets' totals are a
    table of their own, and are added on reading. So a late reading rewrites its own bucket alone. Each bucket keeps its
    versions apart, and the totals name the current one; a retried trigger rewrites its own version.
    """
    rows, totals = f"{values}/rows", _totals(values)

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        bucket = F.floor(F.unix_millis("timestampKafkaIn") / (bucket_seconds * 1000)).cast("long")
        new = df.withColumn("wifiAvg", scan_mean("wifiData")).where(F.col("wifiAvg").isNotNull()).select(*READING, bucket.alias("bucket")).persist()
        touched = new.select("bucket").distinct()
        known = totals.read(spark, batch_id)
        stored = known.join(touched, "bucket", "left_semi").select("bucket", "version").collect() if known else []
        both = new
        if stored:
            folders = (f"{rows}/bucket={r.bucket}/version={r.version}" for r in stored)
            both = new.unionByName(spark.read.option("basePath", rows).parquet(*folders).select(*new.columns))
        within = running_totals(both.withColumn("_ms", F.unix_millis("timestampKafkaIn")), ["bucket"], "_ms", "wifiAvg", width=60_000)
        (within.drop("_ms").withColumn("version", F.lit(batch_id)).hint("rebalance", "bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "version").parquet(rows))
        totals.write(both.groupBy("bucket").agg(F.sum("wifiAvg").alias("sum"), F.count("wifiAvg").alias("count"), F.lit(batch_id).alias("version")), batch_id)
        new.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batches(handle))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_running_average(spark: SparkSession, values: str) -> DataFrame:
    """The running values: those within each bucket, plus the totals of all earlier buckets (one row each)."""
    totals = _totals(values).read(spark)
    if totals is None:
        return spark.createDataFrame([], RUNNING_COLUMNS)
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("bucket", "version", F.coalesce(F.sum("sum").over(earlier), F.lit(0.0)).alias("_sum"),
                           F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_count"))
    total, count = F.col("runningSum") + F.col("_sum"), F.col("runningCount") + F.col("_count")
    return spark.read.parquet(f"{values}/rows").join(before, ["bucket", "version"]).select(
        F.col("timestampKafkaIn").alias("timestamp"), *READING[1:], total.alias("runningSum"), count.alias("runningCount"), (total / count).alias("runningAvg"))
