"""The chunked ordered operators against brute force, with one robot holding most rows so that its poses
are spread over many chunks of time, plus repeated rows and ties in the ordering."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wayline.operators import ordered, signal, trajectory
from wayline.schemas import SENSOR_MESSAGE

from tests.test_operators import pose


@pytest.fixture()
def many_chunks(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                         "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def build(seed=7):
    rnd = random.Random(seed)
    rows, poses = [], []
    base = datetime(2025, 3, 1)
    offset = 0
    for i in range(400):
        sender = "hot" if i % 10 < 8 else rnd.choice(["a", "b"])
        ts = base + timedelta(minutes=rnd.randint(0, 5000))
        batch = []
        for j in range(rnd.randint(0, 4)):
            secs = 60 * rnd.randint(0, 3000) if rnd.random() < 0.9 else 90000  # ties on time
            x, y, z = rnd.randint(0, 50) / 4, rnd.randint(0, 50) / 4, 0.0
            batch.append((sender, ts, secs, 0, i * 10 + j, x, y, z))
        scan = {f"ap{k}": -rnd.randint(30, 90) for k in range(rnd.randint(0, 3))}
        row = (ts, 0, offset, sender, "room-A01", "1740000000", [pose(p[4], p[2], p[5], p[6], p[7]) for p in batch],
               scan)
        copies = 2 if rnd.random() < 0.1 else 1
        for _ in range(copies):
            rows.append(row)
            poses.extend(batch)
        offset += 1
    return rows, poses


def path_len(points):
    return sum(math.dist(a[5:8], b[5:8]) for a, b in zip(points, points[1:]))


def test_hot_sender_spans_many_chunks(many_chunks):
    rows, _ = build()
    df = many_chunks.createDataFrame(rows, SENSOR_MESSAGE)
    poses = trajectory._poses(df)
    chunks = ordered.chunked(poses, trajectory.DEVICE_ORDER).where(F.col("senderName") == "hot")
    assert chunks.select(ordered.CHUNK).distinct().count() > 5


def test_distances_equal_brute_force(many_chunks):
    rows, poses = build()
    df = many_chunks.createDataFrame(rows, SENSOR_MESSAGE)
    exact = {r.senderName: r.distance for r in trajectory.path_distance(df).collect()}
    arrival = {r.senderName: r.distance for r in trajectory.path_distance_arrival(df).collect()}
    hourly = trajectory.hourly_path_distance(df).collect()
    late = {r.senderName: (r.poses, r.latePoses) for r in trajectory.late_poses(df).collect()}
    for sender in {p[0] for p in poses}:
        mine = [p for p in poses if p[0] == sender]
        by_time = sorted(mine, key=lambda p: (p[2], p[3], p[4], p[5], p[6], p[7]))
        by_arrival = sorted(mine, key=lambda p: (p[1], p[4], p[2], p[3], p[5], p[6], p[7]))
        assert exact[sender] == pytest.approx(path_len(by_time), rel=1e-9)
        assert arrival[sender] == pytest.approx(path_len(by_arrival), rel=1e-9)
        assert sum(r.distance for r in hourly if r.senderName == sender) == pytest.approx(path_len(by_time), rel=1e-9)
        running, n_late = None, 0
        for p in by_arrival:
            if running is not None and running > (p[2], p[3]):
                n_late += 1
            running = max(running, (p[2], p[3])) if running else (p[2], p[3])
        assert late[sender] == (len(mine), n_late)


def test_steps_number_the_trajectory(many_chunks):
    rows, poses = build()
    df = many_chunks.createDataFrame(rows, SENSOR_MESSAGE)
    steps = trajectory.trajectory_steps(df).collect()
    for sender in {p[0] for p in poses}:
        mine = sorted((r for r in steps if r.senderName == sender), key=lambda r: r.step)
        assert [r.step for r in mine] == list(range(1, len(mine) + 1))
        keys = [(r.secs, r.nanoSecs, r.seq, r.positionX, r.positionY, r.positionZ, r.timestampKafkaIn) for r in mine]
        assert keys == sorted(keys)


def test_running_average_equals_brute_force(many_chunks):
    rows, _ = build()
    df = many_chunks.createDataFrame(rows, SENSOR_MESSAGE)
    got = signal.running_average(df).collect()
    readings = [(r[0], sum(r[7].values()) / len(r[7])) for r in rows if r[7]]
    for r in got:
        before = [v for t, v in readings if t <= r.timestamp]
        assert r.runningCount == len(before)
        assert r.runningSum == pytest.approx(sum(before), rel=1e-9)


def test_dwell_time_crosses_chunk_boundaries(many_chunks):
    from wayline.operators.insights import dwell_time_per_room

    rows, _ = build()
    df = many_chunks.createDataFrame(rows, SENSOR_MESSAGE)
    got = {(r.senderName, r.room): (r.seconds, r.messages) for r in dwell_time_per_room(df).collect()}
    unique = sorted({(r[3], r[0], r[1], r[2], r[4].strip().lower()) for r in rows})
    expected = {}
    for i, (sender, ts, part, off, room) in enumerate(unique):
        nxt = unique[i + 1] if i + 1 < len(unique) and unique[i + 1][0] == sender else None
        gap = (nxt[1] - ts).total_seconds() if nxt else 0.0
        secs, n = expected.get((sender, room), (0.0, 0))
        expected[(sender, room)] = (secs + gap, n + 1)
    assert got.keys() == expected.keys()
    for k, (secs, n) in expected.items():
        assert got[k][1] == n and got[k][0] == pytest.approx(secs)


def test_numbers_and_totals_are_gapless_over_many_rows(many_chunks):
    """One group holds most rows, spread over dozens of chunks."""
    from pyspark.sql import functions as F

    n = 60000
    rows = (many_chunks.range(n).repartition(8)
            .select(F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 3).cast("string"))).alias("g"),
                    ((F.col("id") * 7919) % 100003).alias("t"), F.lit(1.0).alias("v")))
    numbered = ordered.positions(rows, ["g"], ["t"], name="step")
    check = numbered.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("step").alias("d"),
                                      F.min("step").alias("lo"), F.max("step").alias("hi")).collect()
    for r in check:
        assert r.n == r.d == r.hi and r.lo == 1
    totals = ordered.running_totals(rows, ["g"], "t", "v")
    bad = totals.where(F.col("runningCount") != F.col("runningSum").cast("long")).count()
    assert bad == 0
    per_group = {r.g: r.n for r in check}
    top = totals.groupBy("g").agg(F.max("runningCount").alias("m")).collect()
    assert {r.g: r.m for r in top} == per_group


def test_previous_values_cross_chunks_and_missing_times(spark):
    rows = [("a", None, 1), ("a", 10, 2), ("a", 3599, 3), ("a", 3600, 4), ("a", 90000, 5), ("b", 7200, 6)]
    df = spark.createDataFrame(rows, "g string, t long, v int")
    got = {r.v: r.previous for r in ordered.previous_values(df, ["g"], ["t"], "v").collect()}
    assert got == {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: None}


def test_looking_back_by_months_takes_the_last_day_of_a_shorter_month(spark):
    from wayline.functions.clock import look_back

    at = F.timestamp_seconds(F.lit(1743379200 + 3661))  # 2025-03-31 01:01:01 UTC
    row = spark.range(1).select(*[F.unix_seconds(look_back(at, 1, u)).alias(u)
                                  for u in ("minutes", "hours", "days", "months")]).first()
    now = 1743379200 + 3661
    assert row.asDict() == {"minutes": now - 60, "hours": now - 3600, "days": now - 86400, "months": now - 31 * 86400}


def test_a_clock_that_stands_still_is_spread_over_many_chunks(many_chunks):
    """All poses of one robot carry the same second; others are sparse. Made-up points, with repeats and a missing number."""
    rnd = random.Random(3)
    rows = [("stuck", 7200, rnd.randint(0, 3), rnd.choice([None, *range(900)]), float(rnd.randint(0, 9)), 0.0, 0.0) for _ in range(3000)]
    rows += [("sparse", 3600 * i, 0, i, float(i), 0.0, 0.0) for i in range(5)] + [("stuck", -5, 0, 1, 2.0, 0.0, 0.0)]
    rows += rows[:50]
    order = ["secs", "nanoSecs", "seq", "positionX"]
    points = many_chunks.createDataFrame(rows, "senderName string, secs long, nanoSecs long, seq long, positionX double, positionY double, positionZ double")
    parts = ordered.split_crowded(ordered.chunked(points, order), ["senderName"], order, 50)
    sizes = {(r.senderName, r[ordered.CHUNK]): r["count"] for r in parts.groupBy("senderName", ordered.CHUNK).count().collect()}
    assert max(sizes.values()) < 600 and len([k for k in sizes if k[0] == "stuck"]) > 20
    assert len([k for k in sizes if k[0] == "sparse"]) == 5

    whole = ordered.step_lengths(points, ["senderName"], order, with_ends=True).collect()
    split = ordered.step_lengths(points, ["senderName"], order, with_ends=True, split_every=50).collect()
    assert sorted(split) == sorted(whole)
    steps = ordered.positions(points, ["senderName"], order, split_every=50).where("senderName = 'stuck'").orderBy("step").collect()
    assert [r.step for r in steps] == list(range(1, 3052))
    key = lambda r: tuple((v is not None, v or 0) for v in (r.secs, r.nanoSecs, r.seq, r.positionX))
    assert [key(r) for r in steps] == sorted(key(r) for r in steps)
