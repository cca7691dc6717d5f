"""Token ids in ORC files: run-length encoded integers, row indexes and Bloom filters on document ids.

Files follow each other in ascending document order. Each row keeps its place within its file, so any reader finds a
document's place in the whole token stream from the files' totals. Stripes can be read in parallel, and a look-up by
document id skips files, stripes and row groups by their statistics and Bloom filters.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.llm.encoding import encoder, text_bytes

SCHEMA = "doc_id long, file_no int, start_in_file long, n_tokens long, input_ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, stripe_bytes: int = 32 << 20,
                      row_index_stride: int = 1000) -> None:
    """Encode every text, append ``end_id`` and write the ids to a new folder ``path``.

    A null or empty text gives the end id alone. Rows with equal ids follow each other by text; null ids come first.
    Further columns are left out. An empty table gives a folder without rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, start, end = encoder(tokenizer).encode, 0, np.array([end_id], dtype="<u4").tobytes()
        file_no = TaskContext.get().partitionId()
        for batch in batches:
            at = 0
            for texts in text_bytes(batch.column("text")):
                ids = [x + end for x in encode_texts(texts)]
                lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                flat = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(np.full(len(texts), file_no, dtype=np.int32)),
                     pa.array(start + bounds[:-1]), pa.array(lengths), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), flat)],
                    ["doc_id", "file_no", "start_in_file", "n_tokens", "input_ids"])
                start, at = start + int(bounds[-1]), at + len(texts)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(encode, SCHEMA).write.option("orc.compress", "zstd").option("orc.stripe.size", stripe_bytes)
     .option("orc.create.index", "true").option("orc.row.index.stride", row_index_stride)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows: doc_id, file_no, start_in_file, n_tokens and input_ids."""
    return spark.read.schema(SCHEMA).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the whole token stream, its length, and a checksum of its ids as read back."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("input_ids")
            flat, bounds = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "file_no", "start_in_file", "n_tokens")), pa.array(sums, type=pa.int64())],
                ["doc_id", "file_no", "start_in_file", "n_tokens", "ids_crc32"])

    files = read_token_files(spark, path)
    totals = files.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
    # one row for each file
    before = totals.select("file_no", (F.sum("total").over(Window.orderBy("file_no")) - F.col("total")).alias("before"))
    rows = files.mapInArrow(check, "doc_id long, file_no int, start_in_file long, n_tokens long, ids_crc32 long")
    return rows.join(before, "file_no").select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
