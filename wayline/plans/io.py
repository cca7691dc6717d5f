"""Ingestion and publishing jobs: decoding the raw topic, landing and compacting the archive, replaying
messages, loading the serving tables and publishing statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.clock import hour_bucket
from wayline.operators import messages as msg_ops
from wayline.operators import serving as serve_ops
from wayline.operators.signal import wifi_stats
from wayline.plans.layout import Layout
from wayline.plans.serving import write_hourly
from wayline.schemas import SENSOR_MESSAGE
from wayline.session import work_dir
from wayline.sources import archive
from wayline.sources.feeds import decoded_messages, undecodable_records
from wayline.sources.tables import read_table, stream_table
from wayline.sources.topics import encode_messages, encode_messages_avro, write_messages, write_records
from wayline.streaming.changelog import run_to_end
from wayline.streaming.signal import stats_messages

MESSAGES = "sensor_messages"


def decode_message_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed messages from the raw sensor topic (both deployments); records that do not decode are written
    to a quarantine table with their coordinates and raw value."""
    records = read_table(spark, tables_dir, "message_feed")
    lay = Layout(work_dir(spark, "decode-message-feed"))
    undecodable_records(records).write.mode("append").parquet(lay.view("quarantine"))
    return decoded_messages(records)


def land_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed messages into archive files, then read the archive back."""
    lay = Layout(work_dir(spark, "land-messages"))
    q = archive.land_messages(stream_table(spark, tables_dir, MESSAGES), lay.archive, lay.checkpoint("land"),
                              trigger={"availableNow": True})
    run_to_end(q)
    return archive.read_archive(spark, lay.archive)


def compact_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the landing area (the landed messages) into the archive twice; the second run adds nothing."""
    lay = Layout(work_dir(spark, "compact-archive"))
    for _ in range(2):
        run_to_end(archive.compact_archive(spark, stream_table(spark, tables_dir, MESSAGES), lay.archive,
                                           lay.checkpoint("compact")))
    return archive.read_archive(spark, lay.archive, schema=SENSOR_MESSAGE)


def replay_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived messages as JSON payloads, also written to the replay topic."""
    lay = Layout(work_dir(spark, "replay-messages"))
    payloads = encode_messages(read_table(spark, tables_dir, MESSAGES))
    write_messages(payloads, lay.topic("sensor-replay"))
    return payloads


def replay_messages_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived messages as Avro payloads, also written to the replay topic."""
    lay = Layout(work_dir(spark, "replay-messages-avro"))
    payloads = encode_messages_avro(read_table(spark, tables_dir, MESSAGES))
    write_records(payloads, lay.topic("sensor-replay"))
    return payloads


def wifi_stats_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per robot and room as JSON messages, each sent as one message to the statistics topic."""
    lay = Layout(work_dir(spark, "wifi-stats-feed"))
    feed = stats_messages(wifi_stats(read_table(spark, tables_dir, MESSAGES)))
    write_messages(feed, lay.topic("wifiStats"))
    return feed


def serving_ingest(spark: SparkSession, tables_dir: str, deployment: str = "site-a") -> DataFrame:
    """Load the four view feeds (both origins) into hour-partitioned serving tables and a reject table, then
    count the rows served per table and hour."""
    lay = Layout(work_dir(spark, "serving-ingest"), deployment)
    feed = read_table(spark, tables_dir, "view_feed")
    counts = []
    for view, serve in serve_ops.SERVERS.items():
        rows = serve(feed, deployment, ("speed", "batch"))
        write_hourly(rows, lay.view(view))
        serve_ops.rejected_records(feed, deployment, view, ("speed", "batch")).write.mode("append").parquet(
            lay.view("rejected"))
        served = spark.read.schema(rows.withColumn("hour", hour_bucket("__time")).schema).parquet(lay.view(view))
        counts.append(served.groupBy(F.lit(view).alias("view"), hour_bucket("__time").alias("hour"))
                      .agg(F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every failing message, whole, to a quarantine table; return the failures with their rules."""
    lay = Layout(work_dir(spark, "quarantine"))
    msg_ops.quarantine_messages(read_table(spark, tables_dir, MESSAGES), whole=True).write.mode("errorifexists") \
        .parquet(lay.view("quarantine"))
    return spark.read.parquet(lay.view("quarantine")).select(
        "kafkaPartition", "kafkaOffset", "timestampKafkaIn", "senderName", "reasons")


def dedupe_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the de-duplicated archive and read it back."""
    lay = Layout(work_dir(spark, "dedupe"))
    msg_ops.dedupe_messages(read_table(spark, tables_dir, MESSAGES)).write.mode("errorifexists").parquet(lay.archive)
    return spark.read.parquet(lay.archive).select(*msg_ops.MESSAGE_COLUMNS)


def high_water_mark_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the high-water mark as a one-row view and read it back."""
    lay = Layout(work_dir(spark, "high-water-mark"))
    archive.write_view(msg_ops.high_water_mark(read_table(spark, tables_dir, MESSAGES)),
                       lay.view("lastSeen"), "parquet")
    return archive.read_view(spark, lay.view("lastSeen"), "parquet")
