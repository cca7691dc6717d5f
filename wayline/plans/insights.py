"""Fleet questions beyond the dashboard: pose rates, rooms, movement, activity and Wi-Fi coverage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators import fingerprints, insights, pose_schema, pose_times, simplify, trips
from wayline.sources.tables import read_table

MESSAGES = "sensor_messages"


def pose_rate_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poses per robot and device-time hour."""
    return insights.pose_rate_per_hour(read_table(spark, tables_dir, MESSAGES))


def room_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how strongly each access point is heard in each room."""
    return insights.room_fingerprints(read_table(spark, tables_dir, MESSAGES))


def dwell_time_per_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker time each robot spent per room."""
    return insights.dwell_time_per_room(read_table(spark, tables_dir, MESSAGES))


def room_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each robot's moves from room to room."""
    return insights.room_transitions(read_table(spark, tables_dir, MESSAGES))


def fleet_activity(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-29T00:00:00Z", n: int = 1) -> DataFrame:
    """Messages of each robot in the last minute, hour, day and month."""
    return insights.fleet_activity(read_table(spark, tables_dir, MESSAGES), F.lit(datetime.fromisoformat(as_of)), n)


def wifi_coverage_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access points heard, and how strongly, in each five-metre square."""
    return insights.wifi_coverage_map(read_table(spark, tables_dir, MESSAGES))


def scan_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose scan lies far from the fingerprint of the room that they report."""
    return fingerprints.scan_outliers(read_table(spark, tables_dir, MESSAGES))


def pose_schema_report(spark: SparkSession, tables_dir: str, sample: str = pose_schema.SAMPLE_POSE) -> DataFrame:
    """How many archived poses fill, lack or mistype each field of a sample pose."""
    return pose_schema.pose_schema_report(read_table(spark, tables_dir, MESSAGES), sample)


def robot_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each robot's trips between silences of half an hour."""
    return trips.robot_trips(read_table(spark, tables_dir, MESSAGES))


def robot_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of robots that came within five metres of each other."""
    return trips.robot_encounters(read_table(spark, tables_dir, MESSAGES))


def repair_pose_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pose times in epoch seconds, also of robots that count from their start-up."""
    return pose_times.repair_pose_times(read_table(spark, tables_dir, MESSAGES))


def simplify_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each robot's daily path, thinned to what a drawing exact to one metre needs."""
    return simplify.simplify_paths(read_table(spark, tables_dir, MESSAGES))
