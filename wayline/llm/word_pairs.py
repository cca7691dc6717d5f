"""A modified Kneser-Ney model of word pairs, counted over a whole corpus.

Each word has one of 2**20 slots by its hash; rare words share theirs. A pair of neighbouring words is a number of 40 bits.
Sorted and cut into ranges, the pairs of a few megabytes of text take about three bytes each, so that they can be shuffled twice:

1. Each range of pairs is counted over the corpus. What the counts say of single words (how often each occurs, with how many
   words after it and before it) is a table of fixed size, which every task gets.
2. The pairs come again with the texts that hold them. Each range adds up what its pairs cost in each text, and only these sums
   go back to the texts. No task holds more than a few ranges, and the counts of pairs are never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.textscan import NOT_WHITE_SPACE, Slice, mix, slices

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
PAIRS = 1 << 2 * SLOT_BITS
SPREAD = 0x9E3779B97F4A7C15 % PAIRS  # odd, so that multiplying can be undone
UNSPREAD = pow(SPREAD, -1, PAIRS)
TEXT_BITS = 64 - 2 * SLOT_BITS
RANGE_BYTES = 32 << 20
HELD_PAIRS = 4 << 20
UNITS = 64  # costs are added up as whole numbers of this part of a nat, so that their order does not matter
SHARES = 16


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of their places."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T))


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1).T).view("<i8").ravel()


def language_hashes(langs: pa.Array) -> np.ndarray:
    return np.concatenate([part.hashes(part.bounds[:-1], part.bounds[1:]) for part in slices(langs)])


def word_slots(part: Slice, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all words and of the words before them, and the text of each. Before its first word, a text has its language."""
    part = part.lowered()
    starts, ends = part.runs(NOT_WHITE_SPACE)
    counts = np.diff(part.per_text(starts))
    text = np.repeat(np.arange(len(part)), counts)
    shift = np.uint64(64 - SLOT_BITS)
    word = mix(part.hashes(starts, ends) + langs[text]) >> shift
    before = np.concatenate([word[:1], word[:-1]])
    before[(np.cumsum(counts) - counts)[counts > 0]] = langs[counts > 0] >> shift
    return word, before, text


def word_pairs(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    return (before << np.uint64(SLOT_BITS) | word) * np.uint64(SPREAD) & np.uint64(PAIRS - 1)


def words_of(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slots of both words of each pair."""
    both = (pairs.astype(np.uint64) * np.uint64(UNSPREAD) & np.uint64(PAIRS - 1)).astype(np.int64)
    return both >> SLOT_BITS, both & (SLOTS - 1)


@dataclass
class Ranges:
    """Equal ranges of all pairs, dealt to groups that one task each works through."""

    count: int

    @property
    def groups(self) -> int:
        return max(min(self.count, 32), self.count // 8)

    def cut(self, pairs: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Each range that holds some of the sorted pairs, and their places."""
        edges = np.searchsorted(pairs, np.array([PAIRS * i // self.count for i in range(self.count + 1)], dtype=np.int64))
        return ((i, slice(edges[i], edges[i + 1])) for i in np.flatnonzero(np.diff(edges)).tolist())


def _sums(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs)
    pairs = pairs[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    return pairs[first], np.add.reduceat(counts[order], first)


def _steps(pairs: np.ndarray) -> bytes:
    return pack(np.diff(pairs, prepend=0))


def _pairs(steps: pa.Scalar) -> np.ndarray:
    return np.cumsum(unpack(steps.as_py()))


def word_table(texts: DataFrame, ranges: Ranges) -> np.ndarray:
    """Seven numbers for each slot, from all pairs of ``texts`` (lang and text).

    How often the word comes first in a pair; in how many different pairs, and in how many of these that occur once, twice, three and
    four times; and in how many different pairs it comes second.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            pairs, counts = _sums(*(np.concatenate(x) for x in zip(*held)))
            found = [(i, i % ranges.groups, _steps(pairs[at]), pack(counts[at])) for i, at in ranges.cut(pairs)]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["range", "group", "pairs", "n"])

        held: list = []
        for batch in batches:
            langs = language_hashes(batch.column("lang")) if len(batch) else None
            for part in slices(batch.column("text")):
                word, before, _ = word_slots(part, langs[part.first : part.first + len(part)])
                if len(word):
                    pairs = np.sort(word_pairs(word, before)).astype(np.int64)
                    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
                    held.append((pairs[first], np.diff(np.append(first, len(pairs)))))
                if sum(len(p) for p, _ in held) > HELD_PAIRS:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    def describe(group: pa.Table) -> pa.Table:
        out = np.zeros((7, SLOTS), dtype=np.int64)
        for i in sorted(set(group["range"].to_pylist())):
            rows = group.filter(pc.equal(group["range"], i))
            pairs, counts = _sums(np.concatenate([_pairs(x) for x in rows["pairs"]]), np.concatenate([unpack(x.as_py()) for x in rows["n"]]))
            first, second = words_of(pairs)
            out[0] += np.bincount(first, counts, SLOTS).astype(np.int64)
            for k, which in enumerate((slice(None), *(counts == n for n in (1, 2, 3, 4)))):
                out[k + 1] += np.bincount(first[which], minlength=SLOTS)
            out[6] += np.bincount(second, minlength=SLOTS)
        return pa.table({"share": pa.array(range(SHARES), pa.int32()), "numbers": [pack(x.ravel()) for x in np.split(out, SHARES, axis=1)]})

    def add(group: pa.Table) -> pa.Table:
        return pa.table({"share": group["share"][:1], "numbers": [pack(sum(unpack(x.as_py()) for x in group["numbers"]))]})

    counted = texts.select("lang", "text").mapInArrow(count, "range int, group int, pairs binary, n binary")
    described = counted.groupBy("group").applyInArrow(describe, "share int, numbers binary")
    shares = described.groupBy("share").applyInArrow(add, "share int, numbers binary").toArrow().sort_by("share")  # SHARES rows
    if not len(shares):
        return np.zeros((7, SLOTS), dtype=np.int64)
    return np.concatenate([unpack(x.as_py()).reshape(7, -1) for x in shares["numbers"]], axis=1)


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4."""
    seen = np.maximum(seen, 1)
    y = seen[0] / (seen[0] + 2 * seen[1])
    return np.clip([0, *(k - (k + 1) * y * seen[k] / seen[k - 1] for k in (1, 2, 3))], 0, [0, 0.95, 1.9, 2.9])


class PairModel:
    """Probabilities of a word after another, and of a word by itself: by how many different words it follows."""

    def __init__(self, table: np.ndarray):
        total, kinds, once, twice, _, _, follows = table
        self.discounts = _discounts(table[2:6].sum(axis=1))
        self.total = np.maximum(total, 1).astype(np.float32)
        self.rest = ((self.discounts[1:] @ np.stack([once, twice, kinds - once - twice])) / self.total).astype(np.float32)
        taken = _discounts(np.bincount(np.minimum(follows, 5), minlength=6)[1:5])[np.minimum(follows, 3)]
        self.alone = ((follows - taken + taken.sum() / SLOTS) / max(1, follows.sum())).astype(np.float32)

    def word_costs(self, word: np.ndarray) -> np.ndarray:
        return -np.log(self.alone[word])

    def pair_costs(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``counts`` may leave some of the corpus out, down to 0."""
        first, second = words_of(pairs)
        return -np.log((counts - self.discounts[np.minimum(counts, 3)]) / self.total[first] + self.rest[first] * self.alone[second])


def pair_costs(texts: DataFrame, model, ranges: Ranges) -> DataFrame:
    """text_hash and cost, the negative log probability of each of ``texts`` (lang, text, text_hash) in ``UNITS`` of a nat.

    The pairs of a text itself are not counted for it: otherwise any noise would vouch for itself.
    ``model`` is a broadcast ``PairModel`` of the same texts. Texts without words are left out.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = language_hashes(batch.column("lang")) if len(batch) else None
            for part in slices(batch.column("text")):
                word, before, text = word_slots(part, langs[part.first : part.first + len(part)])
                both = np.sort(word_pairs(word, before) << np.uint64(TEXT_BITS) | text.astype(np.uint64))
                pairs, text = (both >> np.uint64(TEXT_BITS)).astype(np.int64), (both & np.uint64((1 << TEXT_BITS) - 1)).astype(np.int64)
                hashes, found = pack(batch.column("text_hash").slice(part.first, len(part)).to_numpy()), []
                for i, at in ranges.cut(pairs):
                    here = pairs[at]
                    first = np.flatnonzero(np.append(True, here[1:] != here[:-1]))
                    found.append((i, i % ranges.groups, batch.column("block")[part.first].as_py(), _steps(here[first]), pack(np.diff(np.append(first, len(here)))), pack(text[at]), hashes))
                    hashes = None  # once for each block
                if found:
                    kinds = (pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 4)
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), kinds)], ["range", "group", "block", "pairs", "n", "texts", "hashes"])

    def weigh(group: pa.Table) -> pa.Table:
        sums: dict[int, np.ndarray] = {}
        hashes = {b: h for b, h in zip(group["block"].to_pylist(), group["hashes"].to_pylist()) if h}
        for i in sorted(set(group["range"].to_pylist())):
            rows = group.filter(pc.equal(group["range"], i))
            pairs, counts = [_pairs(x) for x in rows["pairs"]], [unpack(x.as_py()) for x in rows["n"]]
            known, total = _sums(np.concatenate(pairs), np.concatenate(counts))
            for block, p, n, texts in zip(rows["block"].to_pylist(), pairs, counts, rows["texts"]):
                at, text = np.repeat(np.searchsorted(known, p), n), unpack(texts.as_py())
                first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])))
                at, text, own = at[first], text[first], np.diff(np.append(first, len(text)))
                new = np.bincount(text, own * model.value.pair_costs(known[at], total[at] - own))
                old = sums.get(block, new[:0])
                sums[block] = np.pad(new, (0, max(0, len(old) - len(new)))) + np.pad(old, (0, max(0, len(new) - len(old))))
        return pa.table({"block": pa.array(sums, pa.int64()), "costs": pa.array([pack(np.rint(UNITS * x)) for x in sums.values()], pa.binary()),
                         "hashes": pa.array([hashes.get(b) for b in sums], pa.binary())})

    def add(block: pa.Table) -> pa.Table:
        hashes = unpack(next(h for h in block["hashes"].to_pylist() if h))
        out = np.zeros(len(hashes), dtype=np.int64)
        for costs in block["costs"]:
            new = unpack(costs.as_py())
            out[: len(new)] += new
        return pa.table({"text_hash": hashes[out > 0], "cost": out[out > 0]})

    rows = texts.select("lang", "text", "text_hash", F.monotonically_increasing_id().alias("block"))
    located = rows.mapInArrow(locate, "range int, group int, block long, pairs binary, n binary, texts binary, hashes binary")
    weighed = located.groupBy("group").applyInArrow(weigh, "block long, costs binary, hashes binary")
    return weighed.groupBy("block").applyInArrow(add, "text_hash long, cost long").groupBy("text_hash").agg(F.min("cost").alias("cost"))
