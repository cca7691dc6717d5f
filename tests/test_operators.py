"""Hand-computed cases for the edge semantics of the operators, on small rows built here."""

from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from wayline.functions.clock import format_epoch, hour_bucket, minute_bucket
from wayline.functions.text import split_words
from wayline.functions.wifi import scan_mean
from wayline.operators import messages as msg_ops
from wayline.operators import serving, signal, trajectory
from wayline.operators.poses import pose_table
from wayline.schemas import SENSOR_MESSAGE


def pose(seq, secs, x, y, z, nsecs=0):
    return ('{"header":{"seq":%d,"stamp":{"secs":%d,"nsecs":%d},"frame_id":"base_link"},'
            '"pose":{"position":{"x":%s,"y":%s,"z":%s},"orientation":{"x":0.0,"y":0.0,"z":0.0,"w":1.0}}}'
            % (seq, secs, nsecs, x, y, z))


def message(spark_rows, ts, sender="r1", location="room-A01", poses=(), scan=None, offset=0, find="1740000000"):
    spark_rows.append((ts, 0, offset, sender, location, find, list(poses), scan if scan is not None else {}))


def frame(spark, rows):
    return spark.createDataFrame(rows, SENSOR_MESSAGE)


def test_scan_mean(spark):
    df = spark.createDataFrame([({"a": -40, "b": -61},), ({},), (None,), ({"a": 0, "b": -127},)],
                               "m map<string,int>")
    got = [r[0] for r in df.select(scan_mean("m")).collect()]
    assert got == [-50.5, None, None, -63.5]


def test_format_epoch_and_buckets(spark):
    df = spark.createDataFrame([("1616158742",), ("x",), ("",), ("1610636575427",), ("-5",), (None,)], "t string")
    got = [r[0] for r in df.select(format_epoch("t")).collect()]
    assert got == ["03-19-2021 12:59:02", None, None, None, None, None]
    ms = df.select(format_epoch("t", unit="ms")).collect()[3][0]
    assert ms == "01-14-2021 15:02:55"
    t = spark.createDataFrame([(datetime(2024, 1, 1, 10, 11, 12),)], "t timestamp")
    row = t.select(minute_bucket("t"), hour_bucket("t")).first()
    assert row[0] == datetime(2024, 1, 1, 10, 11) and row[1] == datetime(2024, 1, 1, 10)


def test_split_words_like_java(spark):
    df = spark.createDataFrame([(" a  b  ",), ("  ",), ("",), ("A, b.\tc",)], "s string")
    got = [r[0] for r in df.select(split_words("s")).collect()]
    assert got == [["", "a", "", "b"], [], [""], ["A,", "b.\tc"]]


def test_wifi_stats_mean_of_means(spark):
    rows = []
    t = datetime(2025, 3, 1)
    message(rows, t, scan={"a": -40})
    message(rows, t.replace(minute=1), scan={"a": -60, "b": -80})
    message(rows, t.replace(minute=2), scan={})
    r = signal.wifi_stats(frame(spark, rows)).first()
    assert (r.maxWifi, r.minWifi, r.avgWifi, r.readings) == (-40.0, -70.0, -55.0, 2)
    assert r.lastSeen == t.replace(minute=2)


def test_pose_table_keeps_bad_poses(spark):
    rows = []
    message(rows, datetime(2025, 3, 1), poses=["bad", pose(1, 10, 1, 2, 0), '{"header":{"seq":3'])
    message(rows, datetime(2025, 3, 1), poses=[])
    out = pose_table(frame(spark, rows)).collect()
    assert len(out) == 3
    assert [r.seq for r in out] == [None, 1, None]
    assert out[1].positionZ == 0.0 and isinstance(out[1].positionZ, float)


def test_exact_distance_ignores_arrival_order(spark):
    # t1 (0,0,0), t2 (3,4,0), t3 (3,4,12) arrive as t1, t3, t2
    rows = []
    message(rows, datetime(2025, 3, 1, 0, 0, 1), poses=[pose(1, 1, 0, 0, 0)])
    message(rows, datetime(2025, 3, 1, 0, 0, 2), poses=[pose(3, 3, 3, 4, 12)])
    message(rows, datetime(2025, 3, 1, 0, 0, 3), poses=[pose(2, 2, 3, 4, 0)])
    df = frame(spark, rows)
    assert trajectory.path_distance(df).first().distance == pytest.approx(17.0)
    assert trajectory.path_distance_arrival(df).first().distance == pytest.approx(25.0)
    gap = trajectory.distance_order_gap(df).first()
    assert gap.gap == pytest.approx(8.0)
    late = trajectory.late_poses(df).first()
    assert (late.poses, late.latePoses) == (3, 1)


def test_single_pose_and_nan_pose(spark):
    rows = []
    message(rows, datetime(2025, 3, 1), poses=[pose(1, 1, 5, 5, 0), pose(2, 2, "NaN", 1, 0)])
    message(rows, datetime(2025, 3, 1), sender="r2", poses=[])
    out = trajectory.path_distance(frame(spark, rows)).collect()
    assert [(r.senderName, r.distance) for r in out] == [("r1", 0.0)]


def test_running_average_counts_ties(spark):
    rows = []
    base = datetime(2025, 3, 1)
    for i, (sec, v) in enumerate([(1, -40), (2, -50), (2, -60), (3, -70)]):
        message(rows, base.replace(second=sec), scan={"a": v}, offset=i)
    out = sorted(signal.running_average(frame(spark, rows)).collect(), key=lambda r: r.kafkaOffset)
    assert [(r.runningSum, r.runningCount) for r in out] == [(-40, 1), (-150, 3), (-150, 3), (-220, 4)]


def test_quarantine_reasons_in_rule_order(spark):
    rows = []
    message(rows, datetime(2025, 3, 1), find="NaN", poses=[], scan={}, offset=1)
    message(rows, datetime(2025, 3, 1), poses=[pose(1, 1, "NaN", 0, 0)], scan={"a": -50}, offset=2)
    message(rows, datetime(2025, 3, 1), poses=[pose(1, 1, 1, 0, 0)], scan={"a": -50}, offset=3)
    out = sorted(msg_ops.quarantine_messages(frame(spark, rows)).collect(), key=lambda r: r.kafkaOffset)
    assert [r.reasons for r in out] == [["bad_device_time", "empty_scan", "no_poses"], ["bad_pose"]]


def test_latest_avg_is_last_room(spark):
    stats = spark.createDataFrame([
        Row(__time=datetime(2025, 3, 1, 1), record=datetime(2025, 3, 1, 1), offset=1, senderName="r",
            location="A", maxWifi=-50.0, minWifi=-50.0, avgWifi=-50.0, readings=1),
        Row(__time=datetime(2025, 3, 1, 2), record=datetime(2025, 3, 1, 2), offset=2, senderName="r",
            location="B", maxWifi=-70.0, minWifi=-70.0, avgWifi=-70.0, readings=1),
    ])
    assert serving.wifi_latest_avg(stats, "r").first().avgWifi == -70.0
    assert serving.wifi_max(stats, "nobody").first().maxWifi is None


def test_device_time_is_formatted_in_utc_whatever_the_session_zone(spark):
    # 1741486254 is 2025-03-09T02:10:54Z, inside the hour Los Angeles skips for daylight saving
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("1741486254",), ("0",), ("253402300799",)], "t string")
        got = [r[0] for r in df.select(format_epoch("t")).collect()]
        assert got == ["03-09-2025 02:10:54", "01-01-1970 00:00:00", "12-31-9999 23:59:59"]
        t = spark.createDataFrame([(datetime(2025, 3, 9, 2, 10, 54),)], "t timestamp_ntz")
        hour = t.select(hour_bucket(F.col("t").cast("timestamp"))).first()[0]
        assert hour is not None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
