"""Trajectory jobs over the landed sensor messages."""

from pyspark.sql import DataFrame, SparkSession

from wayline.operators import trajectory
from wayline.operators.poses import pose_table
from wayline.sources.tables import read_table

MESSAGES = "sensor_messages"


def poses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per pose of every landed message."""
    return pose_table(read_table(spark, tables_dir, MESSAGES))


def trajectory_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each robot's poses numbered in device-time order."""
    return trajectory.trajectory_steps(read_table(spark, tables_dir, MESSAGES))


def path_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance each robot travelled, poses in device-time order."""
    return trajectory.path_distance(read_table(spark, tables_dir, MESSAGES))


def path_distance_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance each robot travelled, poses in arrival order."""
    return trajectory.path_distance_arrival(read_table(spark, tables_dir, MESSAGES))


def distance_order_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the arrival-order distance against the device-time distance, per robot."""
    return trajectory.distance_order_gap(read_table(spark, tables_dir, MESSAGES))


def late_poses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poses that arrive after a pose stamped later, per robot."""
    return trajectory.late_poses(read_table(spark, tables_dir, MESSAGES))


def hourly_path_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance per robot and device-time hour."""
    return trajectory.hourly_path_distance(read_table(spark, tables_dir, MESSAGES))


def latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each robot's most recent pose by device time."""
    return trajectory.latest_position(read_table(spark, tables_dir, MESSAGES))
