"""Event-log jobs."""

from pyspark.sql import DataFrame, SparkSession

from wayline.operators import joblog
from wayline.sources.tables import read_table

EVENTS = "job_events"


def job_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job start and end events as the event-log serving table."""
    return joblog.job_log_rows(read_table(spark, tables_dir, EVENTS))


def job_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing time of each job."""
    return joblog.job_durations(read_table(spark, tables_dir, EVENTS))


def job_duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs, finished, failed and their times per application log."""
    return joblog.job_duration_summary(read_table(spark, tables_dir, EVENTS))


def scaling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing time of each workload by number of executors, with the speed-up gained."""
    return joblog.scaling_report(read_table(spark, tables_dir, EVENTS))


def processing_time_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each workload's jobs get slower while their application runs."""
    return joblog.processing_time_trend(read_table(spark, tables_dir, EVENTS))
