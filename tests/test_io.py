"""Round trips and idempotence of the sources and sinks."""

import os
import glob

from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.frames import assert_same_rows
from wayline.operators.signal import wifi_stats
from wayline.operators.joblog import job_log_rows
from wayline.plans.layout import Layout
from wayline.schemas import SENSOR_MESSAGE, TOPIC_RECORD
from wayline.sources import archive
from wayline.sources.feeds import decoded_messages, undecodable_records
from wayline.sources.joblog import read_event_logs
from wayline.sources.topics import encode_messages, read_topic
from wayline.streaming.changelog import run_to_end
from wayline.streaming.signal import stats_messages

FIVE = ["senderName", "location", "findTimestamp", "odomData", "wifiData"]


def messages(spark):
    return spark.read.parquet(f"{data_root()}/odd/sensor_messages.parquet")


def test_replay_payloads_decode_to_the_same_messages(spark):
    src = messages(spark)
    payloads = encode_messages(src)
    records = payloads.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
                              F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                              "timestamp", F.lit(0).alias("timestampType"))
    back = decoded_messages(records)
    assert undecodable_records(records).count() == 0
    assert_same_rows(back.select(F.col("timestampKafkaIn"), *FIVE),
                     src.select("timestampKafkaIn", *FIVE).toArrow())


def test_stats_feed_parses_back(spark):
    stats = wifi_stats(messages(spark))
    feed = stats_messages(stats)
    schema = ("senderName string, location string, `max(timestampKafkaIn)` timestamp, `max(wifiAvg)` double, "
              "`min(wifiAvg)` double, `avg(wifiAvg)` double, `count(wifiAvg)` bigint")
    back = feed.select(F.from_json("value", schema).alias("v")).select(
        "v.senderName", "v.location", F.col("v.`max(timestampKafkaIn)`").alias("lastSeen"),
        F.col("v.`max(wifiAvg)`").alias("maxWifi"), F.col("v.`min(wifiAvg)`").alias("minWifi"),
        F.col("v.`avg(wifiAvg)`").alias("avgWifi"), F.col("v.`count(wifiAvg)`").alias("readings"))
    expected = stats.withColumn("lastSeen", F.date_trunc("millisecond", "lastSeen"))
    assert_same_rows(back, expected.toArrow())


def test_compaction_is_idempotent_and_packs_files(spark, tmp_path):
    folder = f"{data_root()}/odd"
    lay = Layout(str(tmp_path))
    def landing():
        return (spark.readStream.schema(SENSOR_MESSAGE).option("pathGlobFilter", "sensor_messages.parquet")
                .parquet(folder))
    run_to_end(archive.compact_archive(spark, landing(), lay.archive, lay.checkpoint("c")))
    files = sorted(glob.glob(f"{lay.archive}/*.parquet"))
    run_to_end(archive.compact_archive(spark, landing(), lay.archive, lay.checkpoint("c")))
    assert sorted(glob.glob(f"{lay.archive}/*.parquet")) == files
    assert len(files) <= 2
    assert_same_rows(archive.read_archive(spark, lay.archive, schema=SENSOR_MESSAGE),
                     messages(spark).toArrow())


def test_landing_restart_neither_loses_nor_repeats(spark, tmp_path):
    folder = f"{data_root()}/odd"
    lay = Layout(str(tmp_path))
    def start():
        src = (spark.readStream.schema(SENSOR_MESSAGE).option("pathGlobFilter", "sensor_messages.parquet")
               .parquet(folder))
        return archive.land_messages(src, lay.archive, lay.checkpoint("land"), fmt="avro",
                                     trigger={"availableNow": True})
    run_to_end(start())
    run_to_end(start())
    landed = archive.read_archive(spark, lay.archive, fmt="avro")
    assert landed.count() == messages(spark).count()
    assert landed.columns == archive.ARCHIVE_COLUMNS


def test_topic_folder_stream_and_quarantine(spark, tmp_path):
    from wayline.sources.topics import Topic

    folder = tmp_path / "topic"
    spark.read.parquet(f"{data_root()}/odd/message_feed.parquet").write.parquet(str(folder))
    records = read_topic(spark, Topic("site-a-sensor", folder=str(folder)))
    assert records.isStreaming and records.schema == TOPIC_RECORD
    batch = spark.read.parquet(str(folder))
    assert decoded_messages(batch).count() + undecodable_records(batch).count() == batch.count()


def test_event_logs_read_from_files(spark, tmp_path):
    # made-up event log lines for the test; the last line is cut off on purpose
    log = tmp_path / "logs" / "app-1"
    log.parent.mkdir()
    log.write_text('{"Event":"SparkListenerJobStart","Job ID":0,"Submission Time":1000}\n'
                   '{"Event":"SparkListenerTaskEnd","Stage ID":0}\n'
                   '{"Event":"SparkListenerJobEnd","Job ID":0,"Completion Time":1500,"Job Result":{"Result":"JobSucceeded"}}\n'
                   '{"Event":"SparkListenerJobStart","Job ID":1,"Subm')
    rows = job_log_rows(read_event_logs(spark, str(tmp_path / "logs"))).collect()
    assert [(r.log_name, r.line_number, r.event, r.jobId) for r in rows] == [
        ("app-1", 1, "SparkListenerJobStart", 0), ("app-1", 3, "SparkListenerJobEnd", 0)]
    assert rows[1].result == "JobSucceeded" and os.path.exists(log)


def test_hour_partitions_are_pruned_for_look_back_panels(spark, tmp_path, capsys):
    from datetime import datetime, timezone

    from wayline.operators import serving
    from wayline.plans.io import write_hourly
    from wayline.functions.clock import hour_bucket

    feed = spark.read.parquet(f"{data_root()}/odd/view_feed.parquet")
    rows = serving.serve_wifi_readings(feed).withColumn("hour", hour_bucket("__time"))
    write_hourly(rows, str(tmp_path / "readings"))
    table = serving.read_serving_table(spark, str(tmp_path / "readings"))
    as_of = F.lit(datetime(2025, 4, 15, tzinfo=timezone.utc))
    recent = serving.wifi_history(table, "rover-hq-01", as_of, 30, recent=True)
    recent.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(hour" in plan
    direct = serving.wifi_history(serving.serve_wifi_readings(feed), "rover-hq-01", as_of, 30, recent=True)
    assert sorted(recent.collect()) == sorted(direct.collect())
