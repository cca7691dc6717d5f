"""Archive hygiene and load jobs over the landed sensor messages."""

from pyspark.sql import DataFrame, SparkSession

from wayline.operators import messages as ops
from wayline.sources.tables import read_table

MESSAGES = "sensor_messages"


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages breaking a validation rule, with the rules they break."""
    return ops.quarantine_messages(read_table(spark, tables_dir, MESSAGES))


def device_clock_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per robot, broker time minus device time."""
    return ops.device_clock_lag(read_table(spark, tables_dir, MESSAGES))


def message_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and poses per robot per broker minute."""
    return ops.message_rate_per_minute(read_table(spark, tables_dir, MESSAGES))


def profile_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the readings and pose views."""
    return ops.profile_views(read_table(spark, tables_dir, MESSAGES))
