"""Malformed and empty input; all records here are made up for the test."""

import pytest
from pyspark.sql import functions as F

from wayline.functions.clock import device_seconds, epoch_hour, epoch_seconds_text
from wayline.functions.json import with_parsed
from wayline.functions.text import split_words
from wayline.plans import serving, streams
from wayline.schemas import POSE_JSON
from wayline.sources.feeds import decode_messages, parse_view
from wayline.streaming.trajectory import _previous_state

HEAD = '{"senderName":"a","location":"b","findTimestamp":"1"'


def texts(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_only_one_complete_object_parses_and_a_wrong_type_blanks_its_field_alone(spark):
    good = '{"header":{"seq":1}}'
    bad = [good + " x", good + good, f"{good},{good}", good[:-1], "", "5", "null", None, good + "]", good + "] x", good + "],[",
           good + ",null] x", good + ',{"textHash":1}] x', "{'header':{'seq':1}}"]
    assert [r.p for r in with_parsed(texts(spark, *bad), "t", POSE_JSON, "p").collect()] == [None] * len(bad)
    pose = with_parsed(texts(spark, '{"header":{"seq":"x","stamp":{"secs":5}}}'), "t", POSE_JSON, "p").first().p
    assert (pose.header.seq, pose.header.stamp.secs) == (None, 5)


@pytest.mark.parametrize("payload, decoded", [
    (HEAD + "}", True), (HEAD + ',"odomData":["{}"],"wifiData":{"aa:b":-4}}', True), (HEAD + ',"odomData":[],"wifiData":{}}', True),
    ('{"senderName":1,"location":"b","findTimestamp":"1"}', False), (HEAD + ',"odomData":[1,{"a":2}]}', False),
    (HEAD + ',"wifiData":{"a":null}}', False), (HEAD + ',"wifiData":[1]}', False), (HEAD + "} x", False)])
def test_messages_decode_only_with_the_types_they_promise(spark, payload, decoded):
    records = spark.createDataFrame([(payload.encode(),)], "value binary").withColumn("timestamp", F.current_timestamp())
    assert decode_messages(records, ()).first().decoded is decoded


def test_view_times_need_a_date_and_other_fields_may_be_wrong(spark):
    times = ['"2025-03-01T00:00:00.000Z"', "2025", '"12:30"']
    rows = spark.createDataFrame([(f'{{"sendername":"a","timestamp":{t},"distance":"far"}}',) for t in times], "value string")
    assert [r.accepted for r in parse_view(rows, "odomDist").collect()] == [True, False, False]


def test_final_newlines_are_text(spark):
    assert texts(spark, "a  \n").select(split_words("t").alias("w")).first().w == ["a", "", "\n"]
    numbers = texts(spark, "1740000000\n").select(device_seconds("t").alias("a"), epoch_seconds_text("t").alias("b")).first()
    assert tuple(numbers) == (None, None)


def test_clock_in_microseconds_has_no_hour(spark):
    assert spark.range(1).select(epoch_hour(F.lit(1_740_000_000_000_000)).alias("h")).first().h is None


def test_unreadable_state_is_an_error_and_missing_state_is_none(spark, tmp_path):
    assert _previous_state(spark, str(tmp_path / "none"), 1) is None
    (tmp_path / "state/version=0").mkdir(parents=True)
    (tmp_path / "state/version=0/part-0.parquet").write_text("damaged")
    with pytest.raises(Exception):
        _previous_state(spark, str(tmp_path / "state"), 1)


def test_unknown_deployment_and_empty_stream_give_typed_empty_results(spark, tables, tmp_path):
    assert serving.serve_odometry(spark, tables("sf0.001"), "no-such-site").count() == 0
    spark.read.parquet(tables("sf0.001") + "/sensor_messages.parquet").limit(0).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    assert streams.stream_wifi_stats(spark, str(tmp_path)).count() == 0
    assert streams.stream_path_distance(spark, str(tmp_path)).columns == ["senderName", "timestamp", "distance"]
