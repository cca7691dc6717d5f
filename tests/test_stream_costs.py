"""What a trigger costs: rows are not held twice, poses are parsed once, and published text is compressed. Messages are made up."""

import glob
import json
import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.plans.jobs import start_avro_ingest
from wayline.plans.layout import Layout
from wayline.schemas import SENSOR_MESSAGE
from wayline.sources.topics import encode_messages_avro, publish_batch, read_published, read_topic, write_records
from wayline.streaming import signal, trajectory
from wayline.streaming.changelog import run_to_end


@pytest.fixture()
def landing(spark, tmp_path):
    """200 messages of one robot, a pose each."""
    pose = F.format_string('{"header":{"stamp":{"secs":%d,"nsecs":0}},"pose":{"position":{"x":%d,"y":0,"z":0}}}', F.col("id") + 1_600_000_000, F.col("id"))
    values = {"timestampKafkaIn": F.timestamp_seconds(F.col("id") + 1_600_000_000), "kafkaOffset": F.col("id"), "kafkaPartition": F.lit(0), "senderName": F.lit("robot"),
              "location": F.lit("hall"), "findTimestamp": F.lit("1600000000"), "odomData": F.array(pose), "wifiData": F.create_map(F.lit("ap"), F.lit(-40))}
    path = str(tmp_path / "landing")
    spark.range(0, 200, 1, 1).select(*(values[f.name].cast(f.dataType).alias(f.name) for f in SENSOR_MESSAGE)).write.parquet(path)
    return path


@pytest.fixture()
def nothing_held(monkeypatch):
    def persist(*_):
        raise AssertionError("messages are held by the tasks")
    monkeypatch.setattr(DataFrame, "persist", persist)


def test_a_feed_is_published_from_the_rows_written(spark, landing, tmp_path, nothing_held):
    lay = Layout(str(tmp_path))
    rows = signal.readings_feed(spark.readStream.schema(SENSOR_MESSAGE).parquet(landing))
    run_to_end(signal.start_feed(rows, lay.store("s"), lay.checkpoint("s"), lay.topic("s")))
    assert spark.read.parquet(lay.store("s")).count() == read_published(spark, lay.topic("s")).count() == 200


def test_avro_messages_are_landed_without_holding_them(spark, landing, tmp_path, nothing_held):
    lay = Layout(str(tmp_path))
    records = encode_messages_avro(spark.read.parquet(landing)).withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())
    cut = F.when(F.col("offset") < 3, F.expr("substring(value, 1, 5)")).otherwise(F.col("value"))
    write_records(records.withColumn("value", cut), lay.topic("sensor"))
    run_to_end(start_avro_ingest(read_topic(spark, lay.topic("sensor")), lay))
    assert spark.read.parquet(lay.archive).count() == 197
    assert spark.read.parquet(lay.view("quarantine")).count() == 3


def test_published_text_is_compressed(spark, tmp_path):
    topic = Layout(str(tmp_path)).topic("t")
    rows = spark.range(0, 5000, 1, 1).select("id", F.lit("the same text in every message").alias("text"))
    publish_batch(rows, topic, 0)
    assert sorted(json.loads(r.value)["id"] for r in read_published(spark, topic).collect()) == list(range(5000))
    assert sum(os.path.getsize(f) for f in glob.glob(f"{topic.folder}/batch=0/part-*")) < 5000 * 30


def test_bounded_distance_parses_poses_once(spark, landing, tmp_path):
    lay, seen = Layout(str(tmp_path)), spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def counted(poses):
        seen.add(1)
        return poses

    messages = spark.readStream.schema(SENSOR_MESSAGE).parquet(landing).withColumn("odomData", counted("odomData"))
    run_to_end(trajectory.start_bounded_distance(messages, lay.store("b"), lay.store("d"), lay.checkpoint("d"), 60, lay.topic("d")))
    assert [r.distance for r in trajectory.current_distance(spark, lay.store("d")).collect()] == [199.0]
    assert seen.value <= 2 * 200  # once for the poses, and perhaps once to see whether there are any
