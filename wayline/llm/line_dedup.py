"""Line deduplication by overlapping windows of three lines.

Every three consecutive lines of a text make a window. The first window of its kind in the corpus, by document id and
then by place, stays. Lines that any later one covers go. A single line that many documents share stays, as it is
rarely boilerplate by itself; a repeated passage of three lines or more goes everywhere but at its first place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.scratch import written
from wayline.llm.textscan import LINE_BYTES, NOT_WHITE_SPACE, gram_starts, grams, lists, slices

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """window (a hash), doc_id and at (number of its first line) of every three consecutive lines that hold a word.

    Empty lines are passed over, so blank lines between equal lines do not hide a repeat.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                starts, ends = part.runs(LINE_BYTES)
                words, _ = part.runs(NOT_WHITE_SPACE)
                full = np.searchsorted(words, ends) > np.searchsorted(words, starts)
                starts, ends = starts[full], ends[full]
                at, text = gram_starts(part.per_text(starts), WINDOW)
                windows = grams(part.hashes(starts, ends), WINDOW)[at] if len(at) else np.zeros(0, dtype=np.uint64)
                counts = np.bincount(text, minlength=len(part))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.first, len(part)), lists(windows.view(np.int64), counts, pa.int64())],
                                                 ["doc_id", "windows"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, windows array<long>")
    return found.select("doc_id", F.posexplode("windows").alias("at", "window"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The same rows and columns with n_lines and n_removed added and later occurrences cut from ``text``.

    Lines are numbered among those that hold a word. Null and empty texts, and texts of fewer than three such lines,
    stay as they are. Of documents with equal ids, all lose the lines found repeated under that id. A line end goes
    with its line; a text of which nothing is left becomes empty. Columns may have any other names.
    """
    windows = written(line_windows(docs), "line-windows")
    place = F.struct("doc_id", "at")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = windows.join(first, "window").where(~place.eqNullSafe(F.col("first")))
    covered = later.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("at").alias("_later"))
    columns = docs.columns
    rows = docs.join(covered, docs["doc_id"].eqNullSafe(F.col("_id")), "left").drop("_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, later = batch.column("text").to_pylist(), batch.column("_later").to_pylist()
            totals, removed = [], []
            for i, (text, at) in enumerate(zip(texts, later)):
                lines = (text or "").split("\n")
                full = [k for k, line in enumerate(lines) if line.strip(" \t\r\v\f")]
                gone = {full[k] for a in at or () for k in range(a, a + WINDOW)}
                totals.append(len(full))
                removed.append(len(gone))
                if gone:
                    texts[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone) if len(gone) < len(full) else ""
            arrays = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], [*columns, "n_lines", "n_removed"])

    schema = ", ".join([*(f"`{n}` {t}" for n, t in docs.dtypes), "n_lines long, n_removed long"])
    return rows.mapInArrow(cut, schema)
