"""Exact Jaccard similarity join of the documents' sets of 5-word shingles, by inverted lists and set relations.

Two sets of similarity 0.8 share one of the first shingles of both, in any fixed order of all shingles. The order puts
shingles of frequent hash buckets last, so a passage that many documents share rarely makes a long list. Work is saved
by relations between sets:

* equal sets are one class with one answer;
* the list of a shingle is ordered by set size and cut where the next set is too large for any before it; longer runs
  are compared block by block, and blocks too far apart in size are skipped;
* equal groups of sets, which copies give for many shingles, are answered once. Groups whose sketches agree well enough
  are joined to families, so each set is fetched for its family instead of for every shingle that it shares;
* within a family, a set's overlaps with all others are derived from those of the set before it, by the shingles in
  which the two differ.

Only links that join two parts of a family are returned, so n copies give n - 1 links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.components import connected_components
from wayline.llm.scratch import written
from wayline.llm.textscan import NOT_WHITE_SPACE, Slice, gram_starts, grams, lists, mix, slices

SHINGLE = 5
BUCKET_BITS = 14
#: Sets of a shingle's list, and shingles of a family, that are compared with each other at once.
BLOCK = 512
FAMILY_BLOCK = 1 << 20
SALTS = 64
LEAST_BITS = 256


def shingles(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the texts in a slice, and how many each text has; repeats are included."""
    part = part.lowered()
    starts, ends = part.runs(NOT_WHITE_SPACE)
    words, per_text = part.hashes(starts, ends), part.per_text(starts)
    at, text = gram_starts(per_text, SHINGLE)
    found, counts = grams(words, SHINGLE)[at] if len(at) else np.zeros(0, dtype=np.uint64), np.bincount(text, minlength=len(part))
    short = np.flatnonzero((np.diff(per_text) > 0) & (np.diff(per_text) < SHINGLE))
    if len(short):
        whole = [mix(grams(words[per_text[i] : per_text[i + 1]], n) + np.uint64(n)) for i in short for n in [per_text[i + 1] - per_text[i]]]
        found = np.insert(found, np.cumsum(counts)[short], np.concatenate(whole))
        counts[short] = 1
    return found, counts


def _sets(part: Slice) -> Iterator[np.ndarray]:
    found, counts = shingles(part)
    ends = np.cumsum(counts).tolist()
    for a, b in zip([0, *ends], ends):
        yield np.unique(found[a:b])


def _set_id(s: np.ndarray) -> int:
    return int(mix(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64))


def _sketch(s: np.ndarray) -> bytes:
    """For each of 256 classes of shingles, or at least as many as the set has, whether it holds an odd number of them."""
    bits = max(LEAST_BITS, 1 << len(s).bit_length())
    return np.packbits(np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def shared_needed(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least overlap with which sets of these sizes link: 100 * overlap >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id and sketch of each document; and from each task the counts of its shingles' buckets."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, frequency = ["doc_id", "n_shingles", "set_id", "sketch", "buckets"], np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                sets = list(_sets(part))
                frequency += np.bincount((np.concatenate(sets) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(frequency))
                sizes, ids, sketches = [len(s) for s in sets], [_set_id(s) for s in sets], [_sketch(s) for s in sets]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.first, len(part)), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                                                  pa.array(sketches, pa.binary()), pa.nulls(len(part), pa.list_(pa.int64()))], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                                          pa.array([frequency.tolist()], pa.list_(pa.int64()))], names)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(scan, "doc_id long, n_shingles long, set_id long, sketch binary, buckets array<long>")


def candidate_groups(docs: DataFrame, buckets: np.ndarray, percent: int) -> DataFrame:
    """members (set ids, at most two blocks of them) of every group whose sets share one of their first shingles."""
    rank = np.empty(len(buckets), dtype=np.uint64)
    rank[np.argsort(buckets, kind="stable")] = np.arange(len(buckets), dtype=np.uint64)
    low = np.uint64((1 << 64 - BUCKET_BITS) - 1)
    parts = 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt(rows: list[tuple]) -> pa.RecordBatch:
            tokens = np.concatenate([t for t, _, _ in rows])
            lengths = [len(t) for t, _, _ in rows]
            ids, sizes = np.repeat([i for _, i, _ in rows], lengths), np.repeat([n for _, _, n in rows], lengths)
            part = (mix(tokens) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            counts = np.bincount(part, minlength=parts)
            full = np.flatnonzero(counts)
            return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *(lists(x[order], counts[full], pa.int64()) for x in (tokens.view(np.int64), ids, sizes))],
                                              ["part", "tokens", "set_ids", "sizes"])

        seen, rows, held = set(), [], 0
        for batch in batches:
            for part in slices(batch.column("text")):
                for s in _sets(part):
                    set_id = _set_id(s)
                    if not len(s) or set_id in seen:
                        continue
                    seen.add(set_id)
                    ordered = (rank[(s >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)] << np.uint64(64 - BUCKET_BITS)) | (s & low)
                    n = len(s) + percent * len(s) // -100 + 1
                    rows.append((np.partition(ordered, n - 1)[:n], set_id, len(s)))
                    held += n
                if held > 2_000_000:
                    yield dealt(rows)
                    rows, held = [], 0
        if rows:
            yield dealt(rows)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[b.column(c).values.to_numpy(zero_copy_only=False) for c in ("tokens", "sizes", "set_ids")] for b in batches]
        if not columns:
            return
        tokens, sizes, ids = (np.concatenate(c) for c in zip(*columns))
        order = np.lexsort((ids, sizes, tokens))
        tokens, sizes, ids = tokens[order], sizes[order], ids[order]
        new = np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (ids[1:] != ids[:-1])])  # classes that several tasks sent
        tokens, sizes, ids = tokens[new], sizes[new], ids[new]
        apart = (tokens[1:] != tokens[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])
        starts = np.flatnonzero(np.concatenate([[True], apart]))
        lengths = np.diff(np.append(starts, len(tokens)))
        pairs = starts[lengths == 2]
        two = np.unique(np.sort(np.stack([ids[pairs], ids[pairs + 1]], axis=1), axis=1), axis=0)
        found = {}
        for a, n in zip(starts[lengths > 2].tolist(), lengths[lengths > 2].tolist()):
            for i in range(a, a + n, BLOCK):
                own = slice(i, min(i + BLOCK, a + n))
                for j in range(i, a + n, BLOCK):
                    if j > i and 100 * sizes[own][-1] < percent * sizes[j]:
                        break  # this block and all later ones hold only sets too large for it
                    other = ids[j : min(j + BLOCK, a + n)]
                    members = np.unique(np.concatenate([ids[own], other]))
                    found[members.tobytes()] = members
        out = [*two, *found.values()]
        yield pa.RecordBatch.from_arrays([lists(np.concatenate([np.zeros(0, dtype=np.int64), *out]), np.array([len(x) for x in out], dtype=np.int64), pa.int64())], ["members"])

    texts = docs.select("text")
    dealt = texts.mapInArrow(first_shingles, "part int, tokens array<long>, set_ids array<long>, sizes array<long>").repartition("part")
    return dealt.mapInArrow(groups, "members array<long>").distinct()


def sketch_links(sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that join all members of a group that may be similar, by position.

    Sketches differ in at most as many bits as the sets in shingles. The longer one of two is folded to the shorter:
    halves of a sketch add up to the sketch of half as many classes.
    """
    order = np.argsort(sizes, kind="stable")
    words = np.array([len(sketches[i]) // 8 for i in order])
    top, links = np.arange(len(sizes)), []
    for width in np.unique(words).tolist():
        start = int(np.searchsorted(words, width))
        folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[i], dtype=np.uint64).reshape(-1, width), axis=0) for i in order[start:]])
        for k in range(int((words == width).sum())):
            own, others = order[start + k], order[start + k + 1 :]
            differ = np.bitwise_count(folded[k + 1 :] ^ folded[k]).sum(axis=1)
            near = differ <= sizes[others] + sizes[own] - 2 * shared_needed(sizes[others], sizes[own], percent)
            _join(top, own, others[near & (percent * sizes[others] <= 100 * sizes[own])], links)
    return links


def _join(top: np.ndarray, i: int, linked: np.ndarray, links: list[tuple[int, int]]) -> None:
    """Add a link from ``i`` to each part that it is not connected with yet; ``top`` names everyone's part."""
    parts, first = np.unique(top[linked], return_index=True)
    for part, k in zip(parts.tolist(), first.tolist()):
        if part != top[i]:
            links.append((int(i), int(linked[k])))
            top[top == part] = top[i]


def group_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all members of a group that are connected within it, by position in ``sets``.

    The overlaps of a set with all others follow from those of the set before it: shingles that only the earlier one has
    are taken off, shingles that only the later one has are added.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if shared >= shared_needed(len(sets[0]), len(sets[1]), percent) else []
    sizes = np.array([len(sets[i]) for i in order])
    _, terms = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(order)), sizes)
    by_term = np.argsort(terms, kind="stable")
    holders, starts = owner[by_term], np.concatenate([[0], np.cumsum(np.bincount(terms))])
    own = np.split(terms, np.cumsum(sizes)[:-1])

    def held_by(which: np.ndarray) -> np.ndarray:
        counts = starts[which + 1] - starts[which]
        flat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[which], counts)
        return np.bincount(holders[flat], minlength=len(order))

    top, links, overlaps, before = np.arange(len(order)), [], np.zeros(len(order), dtype=np.int64), np.zeros(0, dtype=np.int64)
    for i, terms_of in enumerate(own):
        overlaps = overlaps + held_by(np.setdiff1d(terms_of, before, True)) - held_by(np.setdiff1d(before, terms_of, True))
        before = terms_of
        _join(top, i, np.flatnonzero(overlaps >= shared_needed(sizes, sizes[i], percent)), links)
    return [(order[i], order[j]) for i, j in links]


def family_groups(members: DataFrame, percent: int, block: int = FAMILY_BLOCK) -> DataFrame:
    """Which sets are compared with each other: first and group (root, low, high), from root, first and size.

    A family of up to ``block`` shingles is one group. A larger one is cut into bands of set size so wide that sets link
    within a band or with the next one only, and crowded bands into parts of about ``block`` shingles by hash. Each two parts
    that can hold a link are a group. Only sums by family and band are shuffled to plan this.
    """
    width = math.log(100 / percent * 1.001)  # a little wider than needed, so that rounding cannot part two sets
    members = members.withColumn("band", F.floor(F.log("size") / F.lit(width)))
    bands = members.groupBy("root", "band").agg(F.sum("size").alias("load"))
    parts = F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("load") / F.lit(block)))))  # few bands span all sizes
    large = bands.groupBy("root").agg(F.sum("load").alias("load"), parts.alias("parts")).where(F.col("load") > block).drop("load")

    def parts_of(band: Column) -> Column:
        """Names of a band's parts; none if the family has no set in it."""
        n = F.coalesce(F.try_element_at("parts", band), F.lit(0))
        return F.when(n > 0, F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda i: band * F.lit(1 << 32) + i)).otherwise(F.array().cast("array<bigint>"))

    band = F.col("band")
    own = F.coalesce(band * F.lit(1 << 32) + F.pmod(F.xxhash64("first"), F.try_element_at("parts", band)), F.lit(-1))
    # a family's plan goes to SALTS places, so that its sets need not meet in one task
    plans = large.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    salted = members.withColumn("salt", F.pmod(F.xxhash64("first", F.lit("salt")), F.lit(SALTS).cast("long")))
    placed = salted.join(plans, ["root", "salt"], "left").withColumn("own", own)
    others = F.array_remove(F.concat(parts_of(band - 1), parts_of(band), parts_of(band + 1)), F.col("own"))
    other = F.explode(F.when(F.col("parts").isNull() | (F.size(others) == 0), F.array("own")).otherwise(others))
    return placed.select("root", "first", "own", other.alias("other")).select(
        "first", F.struct("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("group"))


def near_duplicate_classes(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links lead to) of every document.

    Documents link when their sets' intersection is at least ``percent`` per cent of the union. Null texts and texts
    without a word have an empty set and link with nothing. Rows with equal ids are one document with several texts. A
    row with a null id has a null component unless an equal text has an id. Further columns are left out; an empty table gives an empty result.
    """
    described = written(describe_sets(docs), "shingle-sets")
    rows = described.where("buckets is null").drop("buckets")
    totals = described.where("buckets is not null").select(F.posexplode("buckets")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    buckets = np.zeros(1 << BUCKET_BITS, dtype=np.int64)  # one row for each bucket
    for r in totals:
        buckets[r["pos"]] = r["n"]

    classes = written(rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.min("n_shingles").alias("size"), F.min("sketch").alias("sketch")), "set-classes")
    members = candidate_groups(docs, buckets, percent).select(F.xxhash64("members").alias("group"), F.explode("members").alias("set_id"))
    gathered = members.join(classes, "set_id").groupBy("group").agg(F.collect_list(F.struct("first", "size", "sketch")).alias("members"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("members")
            flat, bounds, links = column.values, column.offsets.to_pylist(), []
            first, sizes, sketches = flat.field("first").to_pylist(), flat.field("size").to_numpy(zero_copy_only=False), flat.field("sketch").to_pylist()
            for a, b in zip(bounds[:-1], bounds[1:]):
                links += [(first[a + i], first[a + j]) for i, j in sketch_links(sizes[a:b], sketches[a:b], percent)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*links) if links else ((), ()))], ["a", "b"])

    families = connected_components(gathered.select("members").mapInArrow(similar, "a long, b long").distinct())
    groups = family_groups(families.join(classes, families["node"] == classes["first"]).select("root", "first", "size"), percent)
    needed = groups.groupBy(F.col("first").alias("member")).agg(F.collect_list("group").alias("groups"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                rows = [batch.column(c).slice(part.first, len(part)) for c in ("member", "groups")]
                yield pa.RecordBatch.from_arrays([*rows, pa.array([s.tobytes() for s in _sets(part)], pa.binary())], ["member", "groups", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(needed.hint("shuffle_hash"), F.col("doc_id") == F.col("member"))
    kind = "member long, groups array<struct<root:bigint,low:bigint,high:bigint>>, shingles binary"
    sets = texts.select("member", "groups", "text").mapInArrow(full_sets, kind).select("member", F.explode("groups").alias("group"), "shingles")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column("sets"):
                ids, found = group.values.field("member").to_pylist(), [np.frombuffer(s.as_py(), dtype=np.uint64) for s in group.values.field("shingles")]
                links = [(ids[i], ids[j]) for i, j in group_links(found, percent)] if len(ids) > 1 else []
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    together = sets.groupBy("group").agg(F.collect_list(F.struct("member", "shingles")).alias("sets"))
    roots = connected_components(together.select("sets").mapInArrow(verify, "a long, b long").distinct())
    found = classes.join(roots, classes["first"] == roots["node"], "left").select("set_id", F.coalesce("root", "first").alias("component_id"))
    return (rows.join(found, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
