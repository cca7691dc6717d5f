"""Collocations: phrases of two to five words that occur together far more often than their parts would by chance.

Words that occur often enough are numbered by frequency. Every place in the texts gives one window: the numbers of the next
five words, up to the end of the piece or the first rare word. Windows are dealt by their first two words, so all windows that
begin with a phrase meet, and one pass over them counts the phrases of every length. So each place travels once, however many
phrases turn out to be frequent. Pairs of very frequent words are dealt by the third word too, and their counts summed up.

Windows are counted word by word. Neighbouring numbers form pairs, which are counted in tiles of the plane of all pairs. In a
well-filled tile every pair has its own cell, and one ``bincount`` counts them all. The pairs in all other tiles are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.blocks import BLOCK_BYTES, entries, numbered, numbered_blocks, each_block
from wayline.llm.scratch import written
from wayline.llm.textscan import Slice, lists, mix, slices

TILE_BITS = 10
TILE = 1 << TILE_BITS
TILES_A_SIDE = 32
WELL_FILLED = TILE * TILE // 16

PARTS = 1 << 10
CROWDED = 1 << 22  # two words that both occur more often have their windows in up to SPREAD parts
SPREAD = 64

ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[[*b".,;:!?", 10, 11, 12, 13]] = True
IN_WORD = ~ENDS_PIECE
IN_WORD[[9, 32]] = False


def _block_of_words(part: Slice, langs: list[str]) -> tuple[np.ndarray, list[str], list[bytes], np.ndarray]:
    """The words as places in the block's dictionary, with -1 between pieces; then language, word and count of each entry."""
    starts, ends = part.runs(IN_WORD)
    names = sorted(set(langs))
    lang = np.repeat(np.array([names.index(x) for x in langs], dtype=np.uint64), np.diff(part.per_text(starts)))
    _, first, place, n = np.unique(mix(part.hashes(starts, ends) + lang), return_index=True, return_inverse=True, return_counts=True)
    pieces = np.concatenate([[0], np.cumsum(ENDS_PIECE[part.data])])
    text = np.searchsorted(part.bounds, starts, side="right")
    cut = (pieces[starts[1:]] != pieces[ends[:-1]]) | (text[1:] != text[:-1])
    out = np.full(len(starts) + int(cut.sum()), -1, dtype=np.int32)
    out[np.arange(len(starts)) + np.concatenate([[0], np.cumsum(cut)])[: len(starts)]] = place
    data = part.data.tobytes()
    return out, [names[i] for i in lang[first]], [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], n


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for part in slices(batch.column("text"), BLOCK_BYTES):
            places, lang, words, n = _block_of_words(part.lowered(), langs[part.first : part.first + len(part)])
            whole = np.array([len(n)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([zstandard.compress(places)], pa.binary()), pa.array([lang], pa.list_(pa.string())),
                 pa.array([[w.decode() for w in words]], pa.list_(pa.string())), lists(n, whole, pa.int64())], ["places", "lang", "word", "n"])


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs (the left id in the upper 32 bits), the count of each, and each given pair's place among them."""
    place = np.empty(len(left), dtype=np.int32)
    keys, counts, found = [], [], 0
    sparse = np.ones(len(left), dtype=bool)
    near = np.flatnonzero(np.maximum(left, right) < TILE * TILES_A_SIDE)
    tile = (left[near] >> TILE_BITS) * TILES_A_SIDE + (right[near] >> TILE_BITS)
    for t in np.flatnonzero(np.bincount(tile, minlength=1) >= WELL_FILLED):
        at = near[tile == t]
        cell = (left[at] % TILE) * TILE + right[at] % TILE
        n = np.bincount(cell, minlength=TILE * TILE)
        full = np.flatnonzero(n)
        n[full], counted = np.arange(found, found + len(full)), n[full]
        place[at], sparse[at], found = n[cell], False, found + len(full)
        keys.append((t // TILES_A_SIDE * TILE + full // TILE) << 32 | (t % TILES_A_SIDE * TILE + full % TILE))
        counts.append(counted)
    rest, inverse, n = np.unique(left[sparse] << 32 | right[sparse], return_inverse=True, return_counts=True)
    place[sparse] = inverse + found
    return np.concatenate([*keys, rest]), np.concatenate([*counts, n]), place


WINDOWS = pa.schema([("part", pa.int32()), ("windows", pa.binary())])
COUNTS = pa.schema([("ids", pa.list_(pa.int32())), ("a", pa.int64())])


def _packed(windows: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """The columns between each two cuts, compressed with bytes of equal weight together."""
    planes = np.ascontiguousarray(windows).view(np.uint8).reshape(*windows.shape, 4).transpose(0, 2, 1)
    packer = zstandard.ZstdCompressor()
    return [packer.compress(planes[:, :, a:b].tobytes()) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def _unpacked(data: bytes, rows: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(rows, 4, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int32)[:, :, 0]


def _windows(block: pa.Table, found: pa.Table, max_words: int) -> pa.Table:
    """A block's distinct windows by part, each with its count before it. Numbers are one more than the ids, 0 is no word."""
    if not len(found):
        return WINDOWS.empty_table()
    places = np.frombuffer(zstandard.decompress(block.column("places")[0].as_py()), dtype=np.int32)
    at, ids, crowded = (found.column(c).to_numpy() for c in ("at", "id", "crowded"))
    known = np.zeros(max(int(places.max()), int(at.max())) + 2, dtype=np.int32)  # the last entry is for place -1
    known[at] = ids + 1
    words = np.append(known[places], np.zeros(max_words, dtype=np.int32))
    starts = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
    if not len(starts):
        return WINDOWS.empty_table()
    windows = np.stack([words[starts + k] for k in range(max_words)])
    for before, word in zip(windows[1:], windows[2:]):
        word[before == 0] = 0

    first, second = windows[:2].astype(np.uint64)
    third, rest = windows[2:3].sum(axis=0).astype(np.uint64), np.zeros(len(starts), dtype=np.uint64)
    for word in windows[2:]:
        rest = mix(rest + word.astype(np.uint64))
    pair, parts = mix(first << np.uint64(32) | second), np.uint64(PARTS)
    last = ids[crowded].max(initial=-1) + 1  # ids go by frequency
    part = np.where(windows[:2].max(axis=0) <= last, parts + (pair + mix(third) % np.uint64(SPREAD)) % parts, pair % parts)
    # equal windows become neighbours, or else stay apart and are summed up later
    order = np.argsort(part << np.uint64(53) | (first << np.uint64(43) >> np.uint64(11)) | (second << np.uint64(48) >> np.uint64(32)) | rest >> np.uint64(48))
    windows, part = windows[:, order], part[order]
    new = np.flatnonzero(np.append(True, (windows[:, 1:] != windows[:, :-1]).any(axis=0)))
    n, part = np.diff(np.append(new, len(starts))).astype(np.int32), part[new]
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
    return pa.Table.from_arrays([pa.array(part[cuts[:-1]].astype(np.int32)), pa.array(_packed(np.vstack([n, windows[:, new]]), cuts), pa.binary())], schema=WINDOWS)


def _counted(rows: pa.Table, min_count: int, max_words: int) -> pa.Table:
    """Ids and count of each frequent phrase in a part, and of each pair whose windows also lie in other parts."""
    n, *words = np.concatenate([_unpacked(x, max_words + 1) for x in rows.column("windows").to_pylist()], axis=1)
    spread, place, out = rows.column("part")[0].as_py() >= PARTS, words[0].astype(np.int64), []
    for length in range(2, max_words + 1):
        _, _, place = count_pairs(place, words[length - 1].astype(np.int64))
        total, one = np.bincount(place, weights=n).astype(np.int64), np.zeros(int(place.max(initial=-1)) + 1, dtype=np.int64)
        one[place] = np.arange(len(place))  # a window that begins with the phrase
        often = total >= (1 if spread and length == 2 else min_count)
        ids = np.stack([w[one[often]] for w in words[:length]], axis=1) - 1
        out.append(pa.Table.from_arrays([lists(ids.ravel(), np.full(len(ids), length), pa.int32()), pa.array(total[often])], schema=COUNTS))
        if length < max_words:
            more = often[place] & (words[length] > 0)
            n, place, words = n[more], place[more].astype(np.int64), [w[more] for w in words]
    return pa.concat_tables(out)


def mine_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, absorbed_percent: int = 100) -> DataFrame:
    """lang, phrase (a list of words), a, l, r, n and score of every collocation.

    A-Z count as lower case. Phrases reach over no punctuation, line or text. ``a`` is how often the phrase occurs in its
    language, ``n`` the language's number of words. Cut in two after any word, it scores 1000 * a * n / (l * r), rounded
    down, where l and r count its parts; the cut with the least score holds, the first of equal ones. A phrase within a
    longer one that occurs at least ``absorbed_percent`` as often is left out.

    Null and empty texts have no words. A null language is named ``und``. Repeated rows count each time, further columns
    are left out, and an empty table gives an empty result. Up to 2**31 words may be frequent.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    blocks = texts.mapInArrow(_words, "places binary, lang array<string>, word array<string>, n array<long>")
    blocks = numbered_blocks(blocks, "words")
    words = entries(blocks, "lang", "word", "n")
    sizes = written(words.groupBy("lang").agg(F.sum("n").alias("n")), "language-sizes")

    counted = words.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
    often = written(numbered(counted, F.desc("a"), "lang", "word"), "frequent-words")
    found = words.join(often.select("lang", "word", "id", (F.col("a") > CROWDED).alias("crowded")), ["lang", "word"]).select("block", "at", "id", "crowded")
    windows = each_block(blocks.select("block", "places"), found, lambda block, found: _windows(block, found, max_words), "part int, windows binary")
    counts = windows.groupBy("part").applyInArrow(lambda rows: _counted(rows, min_count, max_words), "ids array<int>, a long")
    frequent = written(counts.groupBy("ids").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count), "frequent-phrases")

    one = F.array("a")
    levels = [written(often.select(F.array(F.col("id").cast("int")).alias("ids"), "lang", F.array("word").alias("phrase"), "a", one.alias("heads"), one.alias("tails")), "phrases")]
    for length in range(2, max_words + 1):
        shorter = levels[-1]
        left = shorter.select(F.col("ids").alias("left"), "lang", F.col("phrase").alias("start"), "heads")
        right = shorter.select(F.col("ids").alias("right"), F.element_at("phrase", -1).alias("last"), "tails")
        longer = frequent.where(F.size("ids") == length).select("ids", "a", F.slice("ids", 1, length - 1).alias("left"), F.slice("ids", 2, length - 1).alias("right"))
        levels.append(written(longer.join(left, "left").join(right, "right").select(
            "ids", "lang", F.concat("start", F.array("last")).alias("phrase"), "a", F.concat("heads", one).alias("heads"),
            F.concat("tails", one).alias("tails"), "left", "right"), "phrases"))

    kept = []
    for phrases, longer in zip(levels[1:], [*levels[2:], None]):
        columns = ["lang", "phrase", "a", "heads", "tails"]
        if longer is None:
            kept.append(phrases.select(columns))
            continue
        around = longer.select(F.explode(F.array("left", "right")).alias("ids"), F.col("a").alias("longer")).groupBy("ids").agg(F.max("longer").alias("longer"))
        absorbed = F.coalesce(100 * F.col("longer") >= absorbed_percent * F.col("a"), F.lit(False))
        kept.append(phrases.join(around, "ids", "left").where(~absorbed).select(columns))
    out = kept[0]
    for more in kept[1:]:
        out = out.union(more)
    # products reach 10**30, so they are decimals
    cut = F.expr("""array_min(transform(sequence(1, size(phrase) - 1), k -> struct(
        (1000 * cast(a as decimal(19)) * cast(n as decimal(19))) div (cast(heads[k - 1] as decimal(19)) * cast(tails[size(phrase) - k - 1] as decimal(19))) as score,
        k, heads[k - 1] as l, tails[size(phrase) - k - 1] as r)))""")
    return out.join(sizes, "lang").withColumn("cut", cut).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_phrases(phrases: DataFrame, limit: int) -> DataFrame:
    """Each language's first phrases by score, count and text, with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (phrases.withColumn("phrase", F.array_join("phrase", " ")).withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
