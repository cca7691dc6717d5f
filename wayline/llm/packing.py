"""Packing documents into training sequences of fixed length, with few sequences and few cuts.

Only documents longer than a sequence are cut. Pieces are dealt by hash into groups of a fixed expected size, each
packed by one task, so the work spreads at any scale and a group leaves at most about one sequence half empty.

Within a group, best fit in decreasing order gives a first packing. A local search then works on the underfull bins:
it moves a document, or exchanges one for one or two for one, whenever that makes the fuller bin fuller still (a higher
sum of squared fills), until the emptiest bins are empty or the fewest possible bins are reached.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.encoding import encoder, text_bytes
from wayline.llm.scratch import written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 1) -> DataFrame:
    """Every document's ids with ``end_id`` at the end, cut only where longer than ``capacity``; a null text is empty."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, width = encoder(tokenizer).encode, np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
        for batch in batches:
            doc_ids, at, rows = batch.column("doc_id").to_pylist(), 0, []
            for texts in text_bytes(batch.column("text")):
                for ids in encode(texts):
                    ids += end
                    rows += [(doc_ids[at], i // width, i // 4, min(width, len(ids) - i) // 4, zlib.crc32(ids[i : i + width]))
                             for i in range(0, len(ids), width)]
                    at += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest item first, each into the bin with the least room that still takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size = lengths[item]
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(item)
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Move and exchange items between underfull bins until the emptiest ones are empty.

    The emptiest bin gives. A taker with room r accepts an item of at most r, or returns one item for one or two of the
    giver's that are longer together, by at most r. Each step makes the taker fuller, so the sum of squares grows and
    the search ends.
    """
    least = -(-sum(lengths) // capacity)
    fill = [sum(lengths[i] for i in b) for b in bins]
    full = [b for b, f in zip(bins, fill) if f == capacity]
    under = sorted(([f, b] for f, b in zip(fill, bins) if f < capacity), key=lambda x: x[0])
    while under and len(full) + len(under) > least:
        giver = under[0]
        changed = False
        for taker in reversed(under[1:]):
            while (room := capacity - taker[0]) and giver[1] and (step := _step(giver[1], taker[1], lengths, room)):
                given, returned = step
                gain = sum(lengths[i] for i in given) - sum(lengths[i] for i in returned)
                giver[1] = [i for i in giver[1] if i not in given] + returned
                taker[1] = [i for i in taker[1] if i not in returned] + given
                giver[0], taker[0], changed = giver[0] - gain, taker[0] + gain, True
            if not giver[1]:
                break
        if not changed:
            break
        full += [b for f, b in under if f == capacity]
        under = sorted((x for x in under if 0 < x[0] < capacity), key=lambda x: x[0])
    return full + [b for _, b in under]


def _step(giver: list[int], taker: list[int], lengths: list[int], room: int) -> tuple[list[int], list[int]] | None:
    """The move or exchange that fills most of ``room``: items given and items returned.

    All offers count: one item for nothing, and one or two for one of the taker's. Of the taker's items of equal length one
    is tried, so a sequence of 4096 tokens has at most 90 to try.
    """
    mine = sorted(giver, key=lengths.__getitem__)
    sizes, back = [lengths[i] for i in mine], {lengths[i]: i for i in taker}
    best, gain = None, 0
    for returned in (0, *sorted(back)):
        most = returned + room
        k = bisect_right(sizes, most)
        offers = [[k - 1]] if k else []
        if returned and (pair := _best_pair(sizes[:k], most)):
            offers.append(pair)
        for offer in offers:
            more = sum(sizes[j] for j in offer) - returned
            if more > gain:
                best, gain = ([mine[j] for j in offer], [back[returned]] if returned else []), more
        if gain == room:
            break
    return best


def _best_pair(sizes: list[int], most: int) -> list[int] | None:
    """Positions of the two of these sorted sizes with the largest sum up to ``most``."""
    low, high, best, pair = 0, len(sizes) - 1, 0, None
    while low < high:
        total = sizes[low] + sizes[high]
        if total > most:
            high -= 1
        else:
            if total > best:
                best, pair = total, [low, high]
            low += 1
    return pair


def pack(pieces: DataFrame, capacity: int, group_size: int = 20_000) -> DataFrame:
    """Add sequence_id and offset to a table of pieces with a ``length`` of 1 to ``capacity``.

    Sequences are filled without gaps. Equal pieces are packed one by one; an empty table stays empty. ``group_size``
    is the expected number of pieces that one task packs.
    """
    groups = max(1, -(-pieces.count() // group_size))

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].tolist()
        bins = empty_bins(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64)
        for n, items in enumerate(bins):
            sizes = [lengths[i] for i in items]
            sequence[items], offset[items] = n, np.cumsum([0, *sizes[:-1]])
        return rows.assign(sequence_id=sequence + (int(key[0]) << 32), offset=offset)[columns]

    columns = [*pieces.columns, "sequence_id", "offset"]
    schema = ", ".join([*(f"`{n}` {t}" for n, t in pieces.dtypes), "sequence_id long", "offset long"])
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.groupBy(group.alias("packing_group")).applyInPandas(pack_group, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Encode, cut and pack all documents: one row for each piece with its checksum, sequence and place."""
    return pack(written(token_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)
