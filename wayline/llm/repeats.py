"""Removing long byte strings that occur more than once, by buckets of suffixes that are refined step by step.

All 400-byte windows of a corpus are too many to sort. Of the 100-byte strings in a window, the one with the least hash
is its anchor; equal windows have equal anchors at equal offsets. So only suffixes that begin at anchors are bucketed:

1. Anchors are bucketed by their first 100 bytes. A window whose anchor is alone in its bucket occurs once.
2. The windows of a shared anchor are cut into blocks by their offset from it. The bytes that a whole block has in common
   refine the bucket: alone, the block holds no repeat. The bytes that a block spans refine it further: shared, every
   window of the block is a repeat.
3. Where blocks agree in their common bytes but not in all, at the ends of repeats, their windows are compared one by one;
   of blocks that span the same bytes, one stands for all.

Each step sorts identifiers that the step before left in shared buckets, and reuses its anchors. Buckets are counted by
partial aggregation, so a passage in any number of documents is no burden for one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.scratch import written
from wayline.llm.textscan import Slice, lists, mix, slices

SPAN = 400
GRAM = 100
WIDTH = 43
ROW = "row struct<doc_id:bigint,text_hash:bigint>"


class Windows:
    """The windows of a slice, in runs with one anchor: first and last start, and the anchor's place."""

    def __init__(self, part: Slice):
        self.part, data = part, part.data
        n = len(data) - SPAN + 1
        if n <= 0:
            self.first = self.last = self.anchor = np.zeros(0, dtype=np.int64)
        else:
            at = np.arange(len(data) - GRAM + 1)
            bits = np.uint64(len(data).bit_length())
            least = (part.hashes(at, at + GRAM) >> bits << bits) | at.astype(np.uint64)
            width, slots = 1, SPAN - GRAM + 1
            while 2 * width <= slots:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            anchor = (np.minimum(least[:n], least[slots - width : slots - width + n]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            text = np.repeat(np.arange(len(part)), np.diff(part.bounds))
            inside = text[:n] == text[SPAN - 1 :]
            new = inside.copy()
            new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
            end = inside.copy()
            end[:-1] &= (anchor[1:] != anchor[:-1]) | ~inside[1:]
            self.first, self.last = np.flatnonzero(new), np.flatnonzero(end)
            self.anchor = anchor[self.first]

    def chosen(self, runs: np.ndarray) -> Windows:
        out = object.__new__(Windows)
        out.part, out.first, out.last, out.anchor = self.part, self.first[runs], self.last[runs], self.anchor[runs]
        return out

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last window of each block, the block's number from its anchor, and the anchor."""
        low, high = (self.anchor - self.last) // WIDTH, (self.anchor - self.first) // WIDTH
        counts = high - low + 1
        run = np.repeat(np.arange(len(counts)), counts)
        number = high[run] - (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
        anchor = self.anchor[run]
        return np.maximum(self.first[run], anchor - number * WIDTH - WIDTH + 1), np.minimum(self.last[run], anchor - number * WIDTH), number, anchor


def _hashes(rows: DataFrame, find: Callable[[Slice, list], tuple[np.ndarray, np.ndarray]], marks: list[str]) -> DataFrame:
    """row and hashes (a list) from ``find``, which gets a slice and its rows' lists in the columns ``marks``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                values, counts = find(part, [_flat(batch.column(m).slice(part.first, len(part)), part) for m in marks])
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(part.first, len(part)), lists(values.view(np.int64), counts, pa.int64())], ["row", "hashes"])

    return rows.select("row", "text", *marks).mapInArrow(scan, f"{ROW}, hashes array<long>")


def _flat(column: pa.Array, part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The entries of a column of lists, and the text of each."""
    found = [x or [] for x in column.to_pylist()]
    return np.array([v for x in found for v in x], dtype=np.int64), np.repeat(np.arange(len(part)), [len(x) for x in found])


def _places(starts: np.ndarray, part: Slice, marks: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Positions in ``starts`` of the entries that ``marks`` numbers text by text."""
    numbers, text = marks
    return part.per_text(starts)[text] + numbers


def _shared(hashes: DataFrame, name: str) -> DataFrame:
    """row and ``name``: the places in each row's list of hashes that occur more than once in the whole table."""
    flat = hashes.select("row", F.posexplode("hashes").alias("at", "hash"))
    often = written(flat.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "shared")
    return flat.join(often, "hash").groupBy("row").agg(F.sort_array(F.collect_set("at")).alias(name))


def _anchor_hashes(part: Slice, _: list) -> tuple[np.ndarray, np.ndarray]:
    w = Windows(part)
    return part.hashes(w.anchor, w.anchor + GRAM), np.diff(part.per_text(w.first))


def _shared_blocks(part: Slice, anchors: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    w = Windows(part)
    return w.chosen(_places(w.first, part, anchors)).blocks()


def _block_hashes(part: Slice, marks: list) -> tuple[np.ndarray, np.ndarray]:
    """Two for each block: of the bytes that all its windows have in common, and of all its bytes."""
    first, last, number, anchor = _shared_blocks(part, marks[0])
    start = anchor - number * WIDTH
    common = mix(part.hashes(start, start + SPAN + 1 - WIDTH) + number.astype(np.uint64))
    return np.stack([common, part.hashes(first, last + SPAN)], axis=1).ravel(), 2 * np.diff(part.per_text(first))


def _refined(hashes: DataFrame) -> DataFrame:
    """row and blocks: which blocks are repeats as a whole, and which have their windows compared.

    An entry is four times the block's number, plus 2 for a repeat, plus 1 for a comparison.
    """
    pairs = F.transform(F.expr("sequence(0, size(hashes) - 2, 2)"), lambda i: F.struct(F.get("hashes", i).alias("common"), F.get("hashes", i + 1).alias("all")))
    blocks = hashes.where("size(hashes) > 0").select("row", F.posexplode(pairs).alias("at", "h")).select("row", "at", "h.*")
    place = F.struct("row", "at")
    # with these written first, Spark splits the rows of a hash that very many blocks share over several tasks
    same = written(blocks.groupBy("all").agg(F.count("*").alias("n"), F.min(place).alias("stands")), "same-blocks")
    mixed = blocks.groupBy("common").agg((F.min("all") != F.max("all")).alias("mixed"), F.count("*").alias("together")).where("together > 1")
    mixed = written(mixed, "mixed-blocks")
    found = blocks.join(mixed, "common").join(same, "all")
    entry = 4 * F.col("at") + F.when(F.col("n") > 1, 2).otherwise(0) + F.when(F.col("mixed") & (place == F.col("stands")), 1).otherwise(0)
    return found.select("row", entry.alias("entry")).where("entry % 4 > 0").groupBy("row").agg(F.sort_array(F.collect_set("entry")).alias("blocks"))


def _open_windows(part: Slice, marks: list) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows to compare, and of all windows in blocks that are repeats as a whole."""
    first, last, _, _ = _shared_blocks(part, marks[0])
    entries, text = marks[1]
    block = part.per_text(first)[text] + entries // 4

    def spread(which: np.ndarray) -> np.ndarray:
        counts = (last - first + 1)[which]
        return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first[which], counts)

    return spread(block[entries % 2 == 1]), spread(block[entries % 4 >= 2])


def _window_hashes(part: Slice, marks: list) -> tuple[np.ndarray, np.ndarray]:
    starts, _ = _open_windows(part, marks)
    return part.hashes(starts, starts + SPAN), np.diff(part.per_text(starts))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the bytes left) and text (what is left of it).

    A byte goes if it lies in a 400-byte string that also starts anywhere else, in the same text or another. Strings are
    judged on the texts as given, so no copy stays. A character that is cut in two is left out of the new text, but its
    remaining bytes count in the digest. Null texts count as empty; texts under 400 bytes keep everything.
    Rows with equal ids are told apart by their texts; equal rows are repeats of each other. Further columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias("row"), text.alias("text"))
    anchors = written(_hashes(rows, _anchor_hashes, []), "anchors")
    shared = _shared(anchors, "anchors")
    texts = written(rows.join(shared.hint("shuffle_hash"), "row"), "texts-with-repeats")

    blocks = _refined(written(_hashes(texts, _block_hashes, ["anchors"]), "blocks"))
    texts = written(texts.join(blocks, "row"), "texts-with-repeats")
    windows = _shared(written(_hashes(texts, _window_hashes, ["anchors", "blocks"]), "windows"), "windows")
    texts = texts.join(windows, "row", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                marks = [_flat(batch.column(m).slice(part.first, len(part)), part) for m in ("anchors", "blocks", "windows")]
                starts, repeats = _open_windows(part, marks[:2])
                repeats = np.concatenate([repeats, starts[_places(starts, part, marks[2])]])
                change = np.bincount(repeats, minlength=len(part.data) + 1) - np.bincount(repeats + SPAN, minlength=len(part.data) + 1)
                gone = np.cumsum(change)[:-1] > 0
                out = []
                for a, b in zip(part.bounds[:-1], part.bounds[1:]):
                    left = part.data[a:b][~gone[a:b]].tobytes()
                    spans = int(gone[a:b][:1].sum() + (gone[a:b][1:] & ~gone[a:b][:-1]).sum())
                    out.append((b - a, b - a - len(left), spans, hashlib.sha256(left).hexdigest(), left.decode(errors="ignore")))
                columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(part.first, len(part)), *columns], ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    removed = texts.mapInArrow(cut, f"{ROW}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string").where("n_removed > 0")
    removed = written(removed, "texts-cut")
    none = F.lit(0).cast("long")
    whole = rows.join(removed.select("row").distinct(), "row", "left_anti").select(
        "row", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"), "text")
    return whole.unionByName(removed).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text")
