"""Reading Spark event logs as lines: one row per line with the log's file name and the line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.ordered import positions

# Lines of one log that are numbered together.
LINES_PER_CHUNK = 1 << 20


def read_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every event-log file under ``path`` as (log_name, line_number, line), empty lines left out.

    Files are read line by line, so a large uncompressed log is split across tasks like any text file. Line
    numbers follow each file's order: the scan keeps lines in file order within and across a file's
    splits, which a monotonically increasing id records, and the chunked numbering turns that id into
    1, 2, 3, ... per file without gathering a whole log in one task.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("log_name"),
                                         F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    numbered = positions(lines, ["log_name"], ["_at"], name="line_number", width=LINES_PER_CHUNK)
    return numbered.where(F.col("line") != "").select("log_name", "line_number", "line")
