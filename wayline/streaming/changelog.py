"""Changelog tables written from ``foreachBatch`` and reduced to their current state."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.sources.tables import folder_names, path_kind

BATCH = "batchId"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write one trigger's rows to ``folder/batch=<id>``, replacing what a failed attempt may have left; return them as written."""
    path = f"{folder}/{BATCH}={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_changelog(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of a changelog (columns as in ``schema``) with their trigger number; none before the first trigger."""
    schema = f"{schema}, {BATCH} long"
    if path_kind(spark, folder) is None:
        return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")
    return spark.read.schema(schema).parquet(folder)


def columns_of(df: DataFrame) -> str:
    """The schema of a table as text."""
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def current_state(changelog: DataFrame, keys: Sequence[str], order: Sequence[str] = (BATCH,)) -> DataFrame:
    """The last row per key, by trigger number (then ``order``); partial aggregation per task first."""
    values = [c for c in changelog.columns if c not in keys and c != BATCH]
    last = changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_s"))
    return last.select(*keys, *[F.col(f"_s.`{c}`").alias(c) for c in values])


def _triggers(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the triggers that wrote to a changelog, from the names of its folders."""
    names = folder_names(spark, folder) if path_kind(spark, folder) else []
    return sorted(int(n.removeprefix(f"{BATCH}=")) for n in names if n.startswith(f"{BATCH}="))


@dataclass(frozen=True)
class KeyedTable:
    """One current row for each key, kept by a stream in ``folder``.

    A trigger writes the keys that it changed. After every ``every`` triggers it also writes the whole table. A reader takes
    the newest whole table and the changes since, so neither reading nor writing gets slower with the number of triggers.
    """

    folder: str
    keys: tuple[str, ...]
    every: int = 20

    def _since_whole(self, spark: SparkSession, before: int) -> tuple[list[str], int]:
        """Folders that hold the table as it was before a trigger, and how many of them are changes."""
        whole = [t for t in _triggers(spark, f"{self.folder}/whole") if t < before]
        changes = [t for t in _triggers(spark, f"{self.folder}/changes") if (not whole or t > whole[-1]) and t < before]
        return [*(f"{self.folder}/whole/{BATCH}={t}" for t in whole[-1:]), *(f"{self.folder}/changes/{BATCH}={t}" for t in changes)], len(changes)

    def read(self, spark: SparkSession, before: int = 1 << 62) -> DataFrame | None:
        """The table before a trigger (a retried trigger does not see what it wrote); None if nothing was written yet."""
        folders, _ = self._since_whole(spark, before)
        if not folders:
            return None
        number = F.regexp_extract(F.col("_metadata.file_path"), f"/{BATCH}=([0-9]+)/", 1).cast("long")
        return current_state(spark.read.parquet(*folders).withColumn(BATCH, number), self.keys)

    def write(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Replace the rows of the keys in ``changes``; return these as written."""
        spark = changes.sparkSession
        write_batch(changes, f"{self.folder}/changes", batch_id)
        if self._since_whole(spark, batch_id + 1)[1] >= self.every:
            write_batch(self.read(spark, batch_id + 1), f"{self.folder}/whole", batch_id)
        return spark.read.parquet(f"{self.folder}/changes/{BATCH}={batch_id}")


def run_to_end(query) -> None:
    """Wait for a query started with ``availableNow`` to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batches(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that skips empty triggers."""
    def handle(df: DataFrame, batch_id: int) -> None:
        if not df.isEmpty():
            handler(df, batch_id)
    return handle
