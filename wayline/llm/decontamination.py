"""Finding benchmark passages in documents by winnowed fingerprints.

A window is 13 consecutive words of a benchmark item; a shorter item is one window. Of the word 7-grams in each window,
the one with the least hash is its fingerprint. Equal windows have equal fingerprints wherever they stand, so every
shared window shows up when the fingerprints of both sides are joined. Each hit is then extended word by word to the
longest shared passage; it counts if a whole window fits into it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.scratch import written
from wayline.llm.textscan import ALPHANUMERIC, Slice, gram_starts, grams, lists, slices

GRAM = 7
ADDED = ("n_words", "n_hit", "item_ids")


def winnow(words: np.ndarray, per_text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and fingerprints of the selected grams; a gram chosen by several windows comes once."""
    at, _ = gram_starts(per_text, window)
    if not len(at):
        return at, np.zeros(0, dtype=np.uint64)
    n = min(GRAM, window)
    hashes = grams(words, n)
    best, least = at, hashes[at]
    for k in range(1, window - n + 1):
        other = hashes[at + k]
        less = other < least
        best, least = np.where(less, at + k, best), np.where(less, other, least)
    chosen = np.unique(best)
    return chosen, hashes[chosen] + np.uint64(window)


def _words(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and where each text's words begin."""
    part = part.lowered()
    starts, ends = part.runs(ALPHANUMERIC)
    return part.hashes(starts, ends), part.per_text(starts)


def benchmark_passages(benchmark: DataFrame, window: int = 13) -> DataFrame:
    """fingerprint, window, item_id, and the words around each fingerprint that a shared window can reach."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in slices(batch.column("text")):
                words, per_text = _words(part)
                for i, (a, b) in enumerate(zip(per_text[:-1].tolist(), per_text[1:].tolist())):
                    if b > a:
                        size = min(window, b - a)
                        own, reach, item = words[a:b], size - min(GRAM, size), batch.column("item_id")[part.first + i].as_py()
                        for at, f in zip(*(x.tolist() for x in winnow(own, np.array([0, b - a]), size))):
                            left = max(0, at - reach)
                            rows.append((f - (f >> 63 << 64), size, item, at - left, own[left : at + size].view(np.int64)))
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.list_(pa.int64()))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)], ["fingerprint", "window", "item_id", "at", "words"])

    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    return items.mapInArrow(scan, "fingerprint long, window int, item_id string, at int, words array<long>")


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = 13, keep: list[str] | None = None) -> DataFrame:
    """The documents with n_words, n_hit (words inside shared windows) and item_ids (whose windows occur) added.

    ``keep`` names the columns of ``docs`` to return, all by default; columns named like the added ones are replaced.
    Null and empty texts have no words and no hits. An item without an id counts under the empty id. An empty benchmark
    hits nothing. Repeated rows are judged one by one.
    """
    docs = docs.drop(*ADDED, "__hits__")
    keep = keep or docs.columns
    passages = written(benchmark_passages(benchmark, window), "benchmark-passages")
    windows = [r[0] for r in passages.select("window").distinct().collect()]  # at most 13

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                words, per_text = _words(part)
                found = [winnow(words, per_text, w) for w in windows]
                at = np.concatenate([np.zeros(0, dtype=np.int64), *(x for x, _ in found)])
                order = np.argsort(at, kind="stable") if len(found) > 1 else slice(None)
                values = np.concatenate([np.zeros(0, dtype=np.uint64), *(x for _, x in found)])[order]
                counts = np.diff(np.searchsorted(at[order], per_text))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.first, len(part)), lists(values.view(np.int64), counts, pa.int64())],
                                                 ["doc_id", "fingerprints"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    prints = texts.mapInArrow(fingerprints, "doc_id long, fingerprints array<long>").select("doc_id", F.explode("fingerprints").alias("fingerprint"))
    known = written(passages.select("fingerprint").distinct(), "benchmark-fingerprints")
    shared = prints.join(known, "fingerprint").distinct().join(passages, "fingerprint")
    hits = shared.groupBy(F.col("doc_id").alias("__doc__")).agg(F.collect_list(F.struct("fingerprint", "window", "item_id", "at", "words")).alias("__hits__"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, items = [], [], []
            for part in slices(batch.column("text")):
                words, per_text = _words(part)
                n_words += np.diff(per_text).tolist()
                for i, (a, b) in enumerate(zip(per_text[:-1].tolist(), per_text[1:].tolist())):
                    found = batch.column("__hits__")[part.first + i].as_py()
                    marked, ids = _extend(words[a:b], found) if found else (0, [])
                    n_hit.append(marked)
                    items.append(ids)
            added = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *added], [*keep, *ADDED])

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in keep), "n_words long, n_hit long, item_ids array<string>"])
    rows = docs.join(hits.hint("shuffle_hash"), docs["doc_id"].cast("long").eqNullSafe(F.col("__doc__")), "left").drop("__doc__")
    return rows.mapInArrow(extend, schema)


def _extend(words: np.ndarray, hits: list[dict]) -> tuple[int, list[str]]:
    """Extend every shared fingerprint of a document; the number of words covered and the items found."""
    passages, covered, items = defaultdict(list), np.zeros(len(words), dtype=bool), set()
    for h in hits:
        passages[h["window"], h["fingerprint"] & (1 << 64) - 1].append(h)
    signed = words.view(np.int64).tolist()
    for window in {w for w, _ in passages}:
        n = min(GRAM, window)
        for p, f in zip(*(x.tolist() for x in winnow(words, np.array([0, len(words)]), window))):
            for h in passages.get((window, f), ()):
                other, at, left, right = h["words"], h["at"], 0, 0
                if other[at : at + n] != signed[p : p + n]:
                    continue
                while left < min(at, p) and other[at - left - 1] == signed[p - left - 1]:
                    left += 1
                while right < min(len(other) - at, len(signed) - p) - n and other[at + n + right] == signed[p + n + right]:
                    right += 1
                if left + n + right >= window:
                    covered[p - left : p + n + right] = True
                    items.add(h["item_id"] or "")
    return int(covered.sum()), sorted(items)
