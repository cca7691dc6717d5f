"""Wi-Fi signal jobs over the landed sensor messages."""

from pyspark.sql import DataFrame, SparkSession

from wayline.operators import signal
from wayline.sources.tables import read_table

MESSAGES = "sensor_messages"


def wifi_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-message mean signal with formatted device time."""
    return signal.wifi_readings(read_table(spark, tables_dir, MESSAGES))


def wifi_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal statistics per robot and room."""
    return signal.wifi_stats(read_table(spark, tables_dir, MESSAGES))


def hourly_wifi_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal statistics per robot, room and broker hour."""
    return signal.hourly_wifi_stats(read_table(spark, tables_dir, MESSAGES))


def windowed_wifi_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal statistics per robot and room in 10-second broker-time windows."""
    return signal.windowed_wifi_stats(read_table(spark, tables_dir, MESSAGES), 10)


def running_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global running mean of per-message signal over broker time."""
    return signal.running_average(read_table(spark, tables_dir, MESSAGES))


def running_average_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean of per-message signal over broker time, per robot."""
    out = signal.running_average(read_table(spark, tables_dir, MESSAGES), by=["senderName"])
    return out.select("senderName", "timestamp", "kafkaPartition", "kafkaOffset", "wifiAvg", "runningSum",
                      "runningCount", "runningAvg")


def wifi_signal_trend(spark: SparkSession, tables_dir: str, size: int = 3600, slide: int = 600) -> DataFrame:
    """Smoothed signal per robot, in one-hour windows that start every ten minutes."""
    return signal.wifi_signal_trend(read_table(spark, tables_dir, MESSAGES), size, slide)
