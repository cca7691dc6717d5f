"""The master dataset: append-only message files, landed by the stream and compacted by the batch job.

Landing and compaction both use Spark's file sink, whose metadata log makes each micro-batch's files appear
exactly once; the stream's checkpoint records which input was consumed. Nothing is moved or deleted, so a
failed run loses nothing and a rerun with no new input changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayline.functions.clock import format_epoch, minute_bucket
from wayline.sources.formats import resolve
from wayline.sources.tables import folder_names

ARCHIVE_COLUMNS = ["timestampKafkaIn", "senderName", "location", "odomData", "wifiData", "timestampFind",
                   "timestampHDFS"]


def archive_rows(messages: DataFrame) -> DataFrame:
    """Messages in the archive layout: device time formatted, and the landing minute (``timestampHDFS``)."""
    return messages.select("timestampKafkaIn", "senderName", "location", "odomData", "wifiData",
                           format_epoch("findTimestamp").alias("timestampFind"),
                           minute_bucket("timestampKafkaIn").alias("timestampHDFS"))


def land_messages(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append decoded messages of a stream to archive files (append mode, checkpointed, exactly once)."""
    spark = stream.sparkSession
    writer = (archive_rows(stream).writeStream.format(resolve(spark, fmt)).outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)


def read_archive(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Full scan of an archive written by the file sink (read through its metadata log)."""
    reader = spark.read.format(resolve(spark, fmt))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def compact_archive(spark: SparkSession, landing: DataFrame, archive: str, checkpoint: str, fmt: str = "parquet"
                    ) -> StreamingQuery:
    """Rewrite newly landed files into the archive in fewer, larger files, then stop.

    ``landing`` is a file stream over the landing area; its checkpoint records which files were consumed,
    so a second run, or a run that finds no new file, appends nothing. Rows are regrouped into parts of about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, one file each, whatever the size of the backlog; bound the
    input of one trigger with ``max_bytes_per_trigger`` of ``stream_table``.
    """
    return (landing.hint("rebalance").writeStream.format(resolve(spark, fmt)).outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(archive))


def write_view(df: DataFrame, path: str, fmt: str = "json", run: str | None = None) -> str:
    """Write a new version of a batch view (JSON lines by default, as the serving tier ingests them).

    Each run writes its own folder ``run=<id>`` under the view (``id`` sortable, newest last), and readers
    take the newest run, so a view is replaced without deleting the previous one while it may be read.
    Returns the run folder.
    """
    run_id = run or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    target = f"{path}/run={run_id}"
    df.write.mode("errorifexists").format(resolve(df.sparkSession, fmt)).save(target)
    return target


def read_view(spark: SparkSession, path: str, fmt: str = "json", schema=None) -> DataFrame:
    """The newest run of a batch view, found by the names of its run folders."""
    newest = max(name for name in folder_names(spark, path) if name.startswith("run="))
    return read_archive(spark, f"{path}/{newest}", fmt, schema)
