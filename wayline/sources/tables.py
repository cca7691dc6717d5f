"""Tables stored as Parquet in one folder, one ``<name>.parquet`` per table, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``file``, ``folder`` or None (nothing there), as the path's own file system says."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(where):
        return None
    return "file" if system.getFileStatus(where).isFile() else "folder"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in system.listStatus(where) if entry.isDirectory()]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: str | None = None) -> DataFrame:
    """The same table as a file stream: new files under the folder are picked up as they land.

    A table stored as a folder of part files is streamed from that folder. A table stored as one file is
    streamed from the folder holding it, restricted to files of that name.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if path_kind(spark, path) == "file":
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
