"""Reference SQL (DuckDB dialect) stating what several jobs return, used to check them on small tables.

Each ``sql/<name>.sql`` file computes the result of the job of the same name over tables registered under
their own names. Files that build on parsed poses, view rows or job events start from a shared prelude
(``_poses.sql``, ``_message_poses.sql``, ``_views.sql``, ``_jobs.sql``), which is prepended here.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
# Which prelude each file continues; files not listed are complete statements.
CONTINUES = {
    "_poses": ["pose_table", "path_distance", "path_distance_arrival", "distance_order_gap", "hourly_path_distance",
               "late_poses", "latest_position", "trajectory_steps", "profile_views", "pose_rate_per_hour"],
    "_views": ["serve_odometry", "serve_distance", "serve_wifi_stats", "merge_layers", "backfill_odometry",
               "latest_wifi_stats", "latest_distance", "wifi_by_location", "wifi_max", "wifi_min", "wifi_latest_avg",
               "distance_history", "path_over_time", "wifi_history", "wifi_history_recent", "sender_dashboard",
               "serve_wifi_readings", "path_last_steps", "audit_layers"],
    "_jobs": ["job_log_ingest", "job_durations", "job_duration_summary", "scaling_report", "processing_time_trend"],
    "_message_poses": ["robot_trips", "robot_encounters", "repair_pose_times"],
}


# Jobs whose result is stated by another job's SQL: a stream drained to its end, or a job whose returned
# view is that job's result.
SAME_RESULT = {
    "stream_wifi_stats": "wifi_stats",
    "speed_layer": "wifi_stats",
    "stream_odometry": "pose_table",
    "stream_path_distance": "path_distance",
    "stream_path_distance_arrival": "path_distance_arrival",
    "stream_running_average": "running_average",
    "batch_layer": "path_distance",
}


def names() -> list[str]:
    own = [p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_")]
    return sorted(own + list(SAME_RESULT))


def oracle(name: str) -> str:
    """The complete SQL statement for one job."""
    name = SAME_RESULT.get(name, name)
    body = (SQL_DIR / f"{name}.sql").read_text()
    for prelude, users in CONTINUES.items():
        if name in users:
            return (SQL_DIR / f"{prelude}.sql").read_text() + "\n" + body
    return body


def all_oracles() -> dict[str, str]:
    return {name: oracle(name) for name in names()}
