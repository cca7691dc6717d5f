"""Properties of the distance operators over generated trajectories (hypothesis)."""

import math
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wayline.operators import trajectory
from wayline.schemas import SENSOR_MESSAGE

from tests.test_operators import pose

coord = st.integers(min_value=-400, max_value=400).map(lambda v: v / 8)
point = st.tuples(st.integers(min_value=0, max_value=50), coord, coord, coord)
paths = st.lists(point, min_size=1, max_size=25)


def rows_for(points, shift=(0.0, 0.0, 0.0), reverse=False, in_time_order=False):
    items = list(enumerate(points))
    if in_time_order:
        items.sort(key=lambda it: (it[1][0], it[0], it[1][1], it[1][2], it[1][3]))
    if reverse:
        items.reverse()
    base = datetime(2025, 3, 1)
    rows = []
    for arrival, (seq, (secs, x, y, z)) in enumerate(items):
        doc = pose(seq, secs, x + shift[0], y + shift[1], z + shift[2])
        rows.append((base + timedelta(seconds=arrival), 0, arrival, "r", "room", "1", [doc], {}))
    return rows


def brute(points):
    ordered = sorted(enumerate(points), key=lambda it: (it[1][0], 0, it[0], it[1][1], it[1][2], it[1][3]))
    pts = [p[1][1:] for p in ordered]
    return sum(math.dist(a, b) for a, b in zip(pts, pts[1:])), pts


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=paths, shift=st.tuples(coord, coord, coord))
def test_exact_distance_properties(spark, points, shift):
    expected, pts = brute(points)
    df = spark.createDataFrame(rows_for(points), SENSOR_MESSAGE)
    got = trajectory.path_distance(df).first().distance
    assert math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    assert got + 1e-9 >= math.dist(pts[0], pts[-1])
    moved = spark.createDataFrame(rows_for(points, shift=shift, reverse=True), SENSOR_MESSAGE).repartition(3)
    assert math.isclose(trajectory.path_distance(moved).first().distance, expected, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=paths)
def test_arrival_equals_exact_on_ordered_input(spark, points):
    df = spark.createDataFrame(rows_for(points, in_time_order=True), SENSOR_MESSAGE)
    exact = trajectory.path_distance(df).first().distance
    arrival = trajectory.path_distance_arrival(df).first().distance
    assert math.isclose(exact, arrival, rel_tol=1e-9, abs_tol=1e-9)
