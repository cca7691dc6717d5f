"""Plan checks: what Spark will run, read from ``explain`` output."""

import pytest

from tests.conftest import data_root
from wayline.plans import archive, insights, joblog, serving, signals, text, trajectories

BATCH = {
    "pose_table": trajectories.poses,
    "trajectory_steps": trajectories.trajectory_steps,
    "path_distance": trajectories.path_distance,
    "path_distance_arrival": trajectories.path_distance_arrival,
    "distance_order_gap": trajectories.distance_order_gap,
    "late_poses": trajectories.late_poses,
    "hourly_path_distance": trajectories.hourly_path_distance,
    "latest_position": trajectories.latest_position,
    "wifi_readings": signals.wifi_readings,
    "wifi_stats": signals.wifi_stats,
    "running_average": signals.running_average,
    "running_average_by_sender": signals.running_average_by_sender,
    "quarantine_messages": archive.quarantine_messages,
    "profile_views": archive.profile_views,
    "sender_dashboard": serving.sender_dashboard,
    "latest_wifi_stats": serving.latest_wifi_stats,
    "word_count": text.word_count,
    "job_durations": joblog.job_durations,
    "dwell_time_per_room": insights.dwell_time_per_room,
    "room_transitions": insights.room_transitions,
    "wifi_coverage_map": insights.wifi_coverage_map,
}
ORDERED = ["trajectory_steps", "path_distance", "path_distance_arrival", "distance_order_gap", "late_poses",
           "hourly_path_distance", "running_average", "running_average_by_sender", "dwell_time_per_room", "room_transitions"]


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(BATCH))
def test_no_python_in_batch_plans(spark, capsys, name):
    plan = plan_of(BATCH[name](spark, f"{data_root()}/sf0.001"), capsys)
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_work_is_split_by_time(spark, capsys, name):
    """Order-dependent jobs cut each robot's rows into spans of time instead of one window per robot: every window
    involves the chunk, and rows reach it in one hash shuffle, without sampled ranges or stored copies."""
    plan = plan_of(BATCH[name](spark, f"{data_root()}/sf0.001"), capsys)
    assert "rangepartitioning(" not in plan and "ExistingRDD" not in plan
    windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    assert windows and all("_chunk" in line for line in windows)


def test_trajectory_scan_reads_only_what_it_needs(spark, capsys):
    plan = plan_of(trajectories.path_distance(spark, f"{data_root()}/sf0.001"), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("wifiData" not in s and "findTimestamp" not in s for s in schemas)


def test_panel_filters_reach_the_scan(spark, capsys):
    plan = plan_of(serving.wifi_max(spark, f"{data_root()}/sf0.001"), capsys)
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(origin), EqualTo(topic,site-a-wifiStats)" in plan
