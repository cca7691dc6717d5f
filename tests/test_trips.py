"""Trips, encounters, thinned paths, pose times and job trends on made-up rows, against plain versions."""

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from wayline.operators.joblog import processing_time_trend
from wayline.operators.pose_times import repair_pose_times
from wayline.operators.simplify import simplify_paths
from wayline.operators.trips import robot_encounters, robot_trips
from wayline.schemas import SENSOR_MESSAGE

from tests.test_operators import pose

START = 1_740_787_200  # 2025-03-01T00:00:00Z


def message(offset, sender, poses, secs=START, device=None, room=" Lab "):
    arrival = datetime.fromtimestamp(secs, timezone.utc).replace(tzinfo=None)
    return arrival, 0, offset, sender, room, device or str(secs), poses, {}


@pytest.fixture(scope="module")
def walks(spark):
    """One busy robot and two others, with silences, halts, repeated messages and two days."""
    rng = random.Random(3)
    rows, points = [], {}
    for offset in range(600):
        sender = "busy" if offset % 10 < 8 else rng.choice(["a", "b"])
        secs = START + 20 * rng.randint(0, 8000)
        batch = [(secs + k, 5 * k, 100 * offset + k, rng.randint(0, 40) / 4, rng.randint(0, 40) / 4) for k in range(rng.randint(0, 3))]
        points.setdefault(sender, []).extend(batch)
        row = message(offset, sender, [pose(q, s, x, y, 0.0, n) for s, n, q, x, y in batch], secs)
        rows += [row] * (2 if offset % 9 == 0 else 1)
    return spark.createDataFrame(rows, SENSOR_MESSAGE), {k: sorted(v) for k, v in points.items()}


@pytest.mark.parametrize("split_every", [None, 4])
def test_trips_end_at_silences_whatever_the_hours_they_cross(walks, split_every):
    messages, points = walks
    expected = []
    for sender, path in points.items():
        trips = []
        for p in path:
            if not trips or (p[0] - trips[-1][-1][0], p[1] - trips[-1][-1][1]) > (300, 0):
                trips.append([])
            trips[-1].append(p)
        expected += [(sender, i + 1, t[0][0], t[-1][0], len(t), pytest.approx(sum(math.dist(a[3:], b[3:]) for a, b in zip(t, t[1:])))) for i, t in enumerate(trips)]
    seconds = lambda t: int(t.replace(tzinfo=timezone.utc).timestamp())
    found = robot_trips(messages, gap=300, split_every=split_every).collect()
    assert sorted((r.senderName, r.trip, seconds(r.startTime), seconds(r.endTime), r.poses, r.distance) for r in found) == sorted(expected, key=lambda e: e[:2])
    assert {(r.fromRoom, r.toRoom) for r in found} == {("lab", "lab")}


def thinned(path, tolerance):
    """The definition, read literally: add the farthest pose between two neighbours until none is too far."""
    def away(p, a, b):
        d = (b[3] - a[3], b[4] - a[4])
        t = ((p[3] - a[3]) * d[0] + (p[4] - a[4]) * d[1]) / (d[0] ** 2 + d[1] ** 2) if any(d) else 0
        t = min(1, max(0, t))
        return math.hypot(p[3] - a[3] - t * d[0], p[4] - a[4] - t * d[1])

    if len(path) < 3:
        return path
    far = max(range(1, len(path) - 1), key=lambda i: away(path[i], path[0], path[-1]))
    if away(path[far], path[0], path[-1]) <= tolerance:
        return [path[0], path[-1]]
    return thinned(path[: far + 1], tolerance)[:-1] + thinned(path[far:], tolerance)


def test_thinned_paths_keep_the_farthest_poses_of_each_day(walks):
    messages, points = walks
    expected = []
    for sender, path in points.items():
        for day in {p[0] // 86400 for p in path}:
            kept = thinned([p for p in path if p[0] // 86400 == day], 3.3)
            expected += [(sender, day, i + 1, *p[:2], *p[3:]) for i, p in enumerate(kept)]
    epoch = datetime(1970, 1, 1).date()
    found = simplify_paths(messages, 3.3).collect()
    assert sorted((r.senderName, (r.day - epoch).days, r.step, r.secs, r.nanoSecs, r.positionX, r.positionY) for r in found) == sorted(expected)
    assert len(found) < sum(map(len, points.values()))


def test_encounters_count_each_two_poses_once_up_to_the_limits(spark):
    at = lambda t, x, y=0.0: pose(1, START + t, x, y, 0.0)
    rows = [message(1, "a", [at(0, 0.0), at(100, 50.0)]), message(2, "b", [at(10, 5.0), at(11, 0.0), at(100, 47.0, 4.0)]),
            message(3, "c", [at(0, -5.1), at(-10, -3.0, -4.0)]), message(4, "d", [pose(1, 5, 0.0, 0.0, 0.0)]), message(5, "a", [])]
    found = robot_encounters(spark.createDataFrame(rows + rows[:2], SENSOR_MESSAGE)).collect()
    assert sorted(map(tuple, found)) == [("a", "b", 2, 5.0, START, START + 100), ("a", "c", 1, 5.0, START - 10, START)]
    assert robot_encounters(spark.createDataFrame([], SENSOR_MESSAGE)).count() == 0


def test_poses_counted_from_start_up_move_to_the_clock_and_keep_their_spacing(spark):
    stamps = lambda *secs: [pose(1, s, 0.0, 0.0, 0.0) for s in secs]
    rows = [message(1, "a", [*stamps(7, 12), "no pose", *stamps(9)]), message(2, "b", stamps(START - 86400, START - 90000)),
            message(3, "c", stamps(3), device=f"{START - 50}999"), message(4, "d", stamps(3), device="12"), message(5, "e", ["{}"])]
    found = {}
    for r in sorted(repair_pose_times(spark.createDataFrame(rows + rows[:1], SENSOR_MESSAGE)).collect(), key=lambda r: (r.kafkaOffset, r["index"])):
        found.setdefault(r.senderName, []).append((r["index"], r.secs - START, r.repaired))
    assert found == {"a": [(0, -5, True), (1, 0, True), (3, -3, True)], "b": [(0, -86400, False), (1, -90000, False)],
                     "c": [(0, -50, True)], "d": [(0, 0, True)]}


def test_processing_time_trend_does_not_depend_on_when_a_log_ran(spark):
    def log(name, start, jobs):
        for i, (after, millis) in enumerate(jobs):
            yield name, 2 * i, json.dumps({"Event": "SparkListenerJobStart", "Job ID": i, "Submission Time": start + after})
            yield name, 2 * i + 1, json.dumps({"Event": "SparkListenerJobEnd", "Job ID": i, "Completion Time": start + after + millis})

    slower = [(0, 100), (60_000, 130), (120_000, 160), (120_001, 160)]
    lines = [*log("old", 0, slower), *log("new", 1_740_787_200_123, slower), *log("once", 5, [(0, 10), (0, 30)]), ("old", 99, '{"Event": "SparkLis')]
    found = {r.log_name: r for r in processing_time_trend(spark.createDataFrame(lines * 2, "log_name string, line_number long, line string")).collect()}
    assert found["old"].growth == found["new"].growth == pytest.approx(30, rel=1e-4)
    assert (found["old"].jobs, found["once"].jobs, found["once"].growth) == (4, 2, None)
