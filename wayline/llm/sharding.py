"""Balanced shards by a consistent-hash ring with virtual nodes and bounded loads.

Documents and virtual nodes lie on a ring by hash. A document belongs to the next virtual node's shard; once that shard
is full, the rest of the node's documents continue clockwise to the next shard with room. Capacities add up to the
number of documents, so shard sizes differ by one row at most, while most documents stay where the plain ring puts them.

Only the number of documents of each virtual node reaches the driver. Everything else is DataFrame operations on a few
narrow columns; texts are never shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 16


def _cell(*key: Column) -> Column:
    """One of 65,536 equal parts of the ring."""
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - CELL_BITS)


def ring_segments(counts: dict[int, int], owners: dict[int, int], shards: int) -> list[dict]:
    """Which ranks of each node's documents go to which shard, and the slot of the first.

    ``counts`` and ``owners`` have the documents and the shard of each virtual node, in ring order.
    """
    total, nodes, segments = sum(counts.values()), list(owners), []
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards

    def place(node: int, start: int, n: int, shard: int) -> int:
        taken = min(n, room[shard] - filled[shard])
        if taken:
            segments.append({"node": node, "start": start, "stop": start + taken, "shard": shard, "slot": filled[shard]})
            filled[shard] += taken
        return taken

    own = {v: place(v, 0, counts.get(v, 0), owners[v]) for v in nodes}
    for i, v in enumerate(nodes):
        start, k = own[v], i
        while start < counts.get(v, 0):
            k = (k + 1) % len(nodes)
            start += place(v, start, counts[v] - start, owners[nodes[k]])
    return segments


def assign_shards(docs: DataFrame, shards: int = 8, virtual_nodes: int = 64) -> DataFrame:
    """doc_id, size (UTF-8 bytes and 1), text_crc32, shard and slot of every document.

    A null text counts as empty. Rows with equal ids are told apart by checksum and size; rows equal in these too are
    interchangeable. Null ids have a place on the ring like any other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    # a node's place depends on its shard and number alone, so further shards leave it where it is
    ring = (spark.range(shards * virtual_nodes).select(F.floor(F.col("id") / virtual_nodes).cast("int").alias("shard"), _cell(F.lit("node"), "id").alias("node"))
            .groupBy("node").agg(F.min("shard").alias("shard")).orderBy("node").collect())
    owners = {r["node"]: r["shard"] for r in ring}
    # every cell belongs to the next virtual node clockwise
    nodes = F.array(*(F.lit(v) for v in owners))
    cells = spark.range(1 << CELL_BITS).select(
        F.col("id").alias("cell"), F.coalesce(F.get(F.filter(nodes, lambda v: v >= F.col("id")), 0), F.lit(next(iter(owners)))).alias("node"))

    sizes = docs.select(_cell("doc_id").alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).join(cells, "cell")
    before = F.sum("n").over(Window.partitionBy("node").orderBy("cell")) - F.col("n")
    sizes = sizes.select("cell", "node", "n", before.alias("before"))
    counts = {r["node"]: r["n"] for r in sizes.groupBy("node").agg(F.sum("n").alias("n")).collect()}
    segments = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(ring_segments(counts, owners, shards))), "array<struct<node:long,start:long,stop:long,shard:int,slot:long>>")))

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), _cell("doc_id").alias("cell"))
    within = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")) - 1
    ranked = rows.withColumn("within", within).join(sizes.drop("n"), "cell").withColumn("rank", F.col("before") + F.col("within"))
    return (ranked.join(segments, "node").where((F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("stop")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("start")).alias("slot")))
