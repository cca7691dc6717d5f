"""Streams equal batch: the messages are replayed as three files read one per trigger (a micro-batch each),
the last one after a restart from the checkpoint, and the final state is compared with the batch result."""

import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.frames import assert_same_rows
from wayline.operators import signal, trajectory
from wayline.plans.layout import Layout
from wayline.schemas import SENSOR_MESSAGE
from wayline.streaming import signal as st
from wayline.streaming import trajectory as sd
from wayline.streaming.changelog import KeyedTable, run_to_end


def split_in_time(folder, tmp_path, parts=3):
    """Write the messages as ``parts`` files covering consecutive broker-time ranges, oldest file first."""
    table = pq.read_table(f"{folder}/sensor_messages.parquet")
    table = table.sort_by([("timestampKafkaIn", "ascending"), ("kafkaOffset", "ascending")])
    n = table.num_rows
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = landing / f"part-{i}.parquet"
        pq.write_table(chunk, path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return landing, paths


def stream(spark, landing):
    return spark.readStream.schema(SENSOR_MESSAGE).option("maxFilesPerTrigger", "1").parquet(str(landing))


@pytest.fixture()
def replay(spark, tmp_path):
    folder = f"{data_root()}/odd"
    landing, paths = split_in_time(folder, tmp_path)
    hidden = tmp_path / "later"
    hidden.mkdir()
    last = paths[-1]
    held = hidden / last.name
    last.rename(held)
    return folder, landing, held, Layout(str(tmp_path / "run"))


def run_twice(start, landing, held):
    """Run to the end of the first files, add the last file, and run again from the same checkpoint."""
    run_to_end(start())
    stamp = time.time()
    target = landing / held.name
    held.rename(target)
    os.utime(target, (stamp, stamp))
    run_to_end(start())


def test_stats_stream_equals_batch_after_restart(spark, replay):
    folder, landing, held, lay = replay
    run_twice(lambda: st.start_stats(stream(spark, landing), lay.store("s"), lay.checkpoint("s"), lay.topic("s")),
              landing, held)
    batches = spark.read.parquet(lay.store("s")).select("batchId").distinct().count()
    assert batches == 3
    expected = signal.wifi_stats(spark.read.parquet(f"{folder}/sensor_messages.parquet"))
    assert_same_rows(st.current_stats(spark, lay.store("s")), expected.toArrow())


def test_exact_distance_stream_equals_batch_after_restart(spark, replay):
    folder, landing, held, lay = replay
    run_twice(lambda: sd.start_exact_distance(stream(spark, landing), lay.store("p"), lay.store("d"),
                                              lay.checkpoint("d"), lay.topic("d")), landing, held)
    expected = trajectory.path_distance(spark.read.parquet(f"{folder}/sensor_messages.parquet"))
    assert_same_rows(sd.current_distance(spark, lay.store("d")), expected.toArrow())


def test_arrival_distance_stream_equals_batch_on_ordered_batches(spark, replay):
    folder, landing, held, lay = replay
    run_twice(lambda: sd.start_arrival_distance(stream(spark, landing), lay.store("state"), lay.store("d"),
                                                lay.checkpoint("d")), landing, held)
    expected = trajectory.path_distance_arrival(spark.read.parquet(f"{folder}/sensor_messages.parquet"))
    assert_same_rows(sd.current_distance(spark, lay.store("d")), expected.toArrow())
    # the state holds one row per robot, whatever the history
    state = spark.read.parquet(f"{lay.store('state')}/changes")
    assert state.groupBy("batchId", "senderName").count().where("count > 1").count() == 0


def test_running_average_stream_equals_batch_after_restart(spark, replay):
    folder, landing, held, lay = replay
    run_twice(lambda: st.start_running_average(stream(spark, landing), lay.store("v"), lay.checkpoint("v")), landing, held)
    expected = signal.running_average(spark.read.parquet(f"{folder}/sensor_messages.parquet"))
    assert_same_rows(st.current_running_average(spark, lay.store("v")), expected.toArrow())


def test_published_stats_parse_back(spark, replay):
    folder, landing, held, lay = replay
    run_twice(lambda: st.start_stats(stream(spark, landing), lay.store("s"), lay.checkpoint("s"), lay.topic("s")),
              landing, held)
    published = spark.read.text(lay.topic("s").folder)
    parsed = published.select(F.from_json("value", "senderName string, location string, "
                                                   "`max(timestampKafkaIn)` timestamp, `count(wifiAvg)` bigint").alias("v"))
    assert parsed.where(F.col("v.senderName").isNull()).count() == 0
    assert parsed.count() == spark.read.parquet(lay.store("s")).count()


def test_bounded_distance_equals_exact_with_a_long_delay(spark, replay):
    folder, landing, held, lay = replay
    # some devices stamp seconds since boot, decades behind the epoch clock: the delay must exceed that
    century = 100 * 365 * 86400
    run_twice(lambda: sd.start_bounded_distance(stream(spark, landing), lay.store("b"), lay.store("d"),
                                                lay.checkpoint("d"), century), landing, held)
    expected = trajectory.path_distance(spark.read.parquet(f"{folder}/sensor_messages.parquet"))
    assert_same_rows(sd.current_distance(spark, lay.store("d")), expected.toArrow())


def test_bounded_distance_keeps_only_recent_poses_open(spark, replay):
    folder, landing, held, lay = replay
    run_twice(lambda: sd.start_bounded_distance(stream(spark, landing), lay.store("b"), lay.store("d"),
                                                lay.checkpoint("d"), 60), landing, held)
    folded = spark.read.parquet(f"{lay.store('b')}/folded")
    opened = spark.read.parquet(f"{lay.store('b')}/open")
    last = folded.agg(F.max("version")).first()[0]
    open_now = opened.where(F.col("version") == last)
    # every open pose lies within the delay of its robot's latest device second
    late = (open_now.join(folded.where(F.col("version") == last).select("senderName", "mark"), "senderName")
            .where(F.col("secs") <= F.col("mark")))
    assert late.count() == 0
    assert open_now.count() < opened.where(F.col("version") == 0).count() + 1000
    got = sd.current_distance(spark, lay.store("d"))
    assert got.where(F.col("distance") < 0).count() == 0
    assert got.count() == trajectory.path_distance(spark.read.parquet(f"{folder}/sensor_messages.parquet")).count()


def test_publish_stream_sends_each_changed_row(spark, replay):
    from wayline.streaming.sinks import print_stream, publish_stream

    folder, landing, held, lay = replay
    topic = lay.topic("wifiStats")
    run_twice(lambda: publish_stream(st.stats_changelog(stream(spark, landing)), topic, lay.checkpoint("pub")),
              landing, held)
    sent = spark.read.text(topic.folder)
    assert sent.count() > 0
    parsed = sent.select(F.from_json("value", "senderName string, readings bigint").alias("v"))
    assert parsed.where(F.col("v.senderName").isNull()).count() == 0
    shown = print_stream(st.stats_changelog(stream(spark, landing)), trigger={"availableNow": True})
    run_to_end(shown)


def late_message(spark, landing, folder, name="late.parquet"):
    """The first message once more, under a new offset, as if it had been held up until now."""
    first = pq.read_table(f"{folder}/sensor_messages.parquet").sort_by("timestampKafkaIn")
    rows = [r for r in first.to_pylist() if r["odomData"] and r["wifiData"]][:1]
    rows[0]["kafkaOffset"] = 10**9
    pq.write_table(pa.Table.from_pylist(rows, schema=first.schema), landing / name)
    return rows[0]


def everything(spark, landing):
    return spark.read.schema(SENSOR_MESSAGE).parquet(str(landing))


def test_a_late_pose_reads_and_sums_up_its_own_hour_only(spark, replay, monkeypatch):
    folder, landing, held, lay = replay
    start = lambda: sd.start_exact_distance(stream(spark, landing), lay.store("p"), lay.store("d"), lay.checkpoint("d"))
    run_twice(start, landing, held)
    read, real = [], sd._read_hours
    monkeypatch.setattr(sd, "_read_hours", lambda spark, poses, hours: read.append(set(hours)) or real(spark, poses, hours))
    late = late_message(spark, landing, folder)
    run_to_end(start())
    expected = {json.loads(p)["header"]["stamp"]["secs"] // 3600 for p in late["odomData"]}
    assert read == [expected]
    changed = spark.read.parquet(f"{lay.store('p')}/hours/changes").where("batchId = 3")
    assert {(r.senderName, r.hour) for r in changed.collect()} == {(late["senderName"], h) for h in expected}
    assert_same_rows(sd.current_distance(spark, lay.store("d")), trajectory.path_distance(everything(spark, landing)).toArrow())


def test_a_late_reading_rewrites_its_own_bucket_only(spark, replay):
    folder, landing, held, lay = replay
    start = lambda: st.start_running_average(stream(spark, landing), lay.store("v"), lay.checkpoint("v"))
    run_twice(start, landing, held)
    late = late_message(spark, landing, folder)
    run_to_end(start())
    rewritten = spark.read.parquet(f"{lay.store('v')}/rows").where("version = 3").select("bucket").distinct().collect()
    assert [r.bucket for r in rewritten] == [int(late["timestampKafkaIn"].timestamp()) // 3600]
    assert_same_rows(st.current_running_average(spark, lay.store("v")), signal.running_average(everything(spark, landing)).toArrow())


def test_keyed_tables_read_the_last_whole_table_and_the_changes_since(spark, tmp_path):
    table, expected = KeyedTable(str(tmp_path / "t"), ("k",), every=3), {}
    assert table.read(spark) is None
    for trigger in range(0, 16, 2):
        change = {trigger % 5: trigger, 7: -trigger}
        before = {r.k: r.v for r in table.read(spark, trigger).collect()} if trigger else {}
        for _ in range(2):  # the second time as a retry
            written = table.write(spark.createDataFrame(list(change.items()), "k long, v long"), trigger)
        assert before == expected and {r.k: r.v for r in written.collect()} == change
        expected |= change
        assert {r.k: r.v for r in table.read(spark).collect()} == expected
        assert len(table._since_whole(spark, 1 << 62)[0]) <= 3
