"""Mixing sources to target weights by repeating documents.

Each source's words are added up, and its share of the mix gives a repetition rate. A document enters the mix as often as
the rate's whole part says. One more copy enters with the rest as its probability, by a hash of the document's id and a seed.

A source with a few long documents can miss its target by chance. So the sums of several seeds are counted in one pass, and
each source takes the seed that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.blocks import numbered
from wayline.llm.scratch import written

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, limit: float) -> DataFrame:
    """source, source_size and target, from the sources' sizes (source and source_size, one row each).

    The sources take the weights in turn, in order of their names, null last. They share ``total`` times all words by
    weight. A target stops at ``limit`` times its source's words, and the others share the excess by weight.
    """
    n = F.col("id") % len(weights)
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), n)
    sources = written(numbered(sizes, F.asc_nulls_last("source")).select("source", "source_size", (limit * F.col("source_size")).alias("most"), weight.alias("weight")), "sources")
    whole = sources.agg(F.sum("source_size")).first()[0] or 0
    # what one unit of weight gets grows with every source that stops, so each round finds all that stop by now
    unit, stopped = 0.0, -1
    while True:
        full = F.col("most") <= F.lit(unit) * F.col("weight")
        found = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, F.col("most")).otherwise(0)).alias("most"), F.sum(F.when(~full, F.col("weight")).otherwise(0)).alias("weight")).first()
        if found.n == stopped or not found.weight:
            break
        stopped, unit = found.n, (total * whole - found.most) / found.weight
    return sources.select("source", "source_size", F.least("most", F.lit(unit) * F.col("weight")).alias("target"))


def _chance(seed: Column | int) -> Column:
    """A number from 0 to 1 that depends on the document's id and the seed."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed) if isinstance(seed, int) else seed), 11) / float(1 << 53)


def repetitions(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, limit: float = 2.0, seeds: int = 32) -> DataFrame:
    """The documents with size (words), source_size, target and copies: how often the mix takes each.

    ``limit`` is also the most that a document is repeated. Null and empty texts have no words; a source without any has the
    target 0 and no copies. Rows with equal ids are repeated alike. An empty table gives an empty result. Columns of the
    documents with the names of new ones are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = written(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sizes, weights, total, limit), "targets")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = targets.select(F.col("source").alias("name"), "source_size", "target", rate.alias("rate"))
    chosen = rows.join(rated, rows["source"].eqNullSafe(rated["name"]))
    part = F.col("rate") % 1
    sums = chosen.groupBy("name").agg(*(F.sum(F.when(_chance(k) < part, F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(seeds)),
                                      F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.first("rate").alias("rate"))
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*(F.struct(F.abs(F.col(f"s{k}") - missing).alias("off"), F.lit(k).alias("seed")) for k in range(seeds))))
    sources = written(sums.select("name", "source_size", "target", "rate", best["seed"].alias("seed")), "rates")
    copies = (F.floor("rate") + (_chance(F.col("seed")) < part).cast("int")).cast("int")
    return (docs.withColumn("size", size).join(sources, docs["source"].eqNullSafe(sources["name"]))
            .withColumn("copies", copies).select(*docs.columns, "size", "source_size", "target", "copies"))


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as ``repetitions`` says, with ``copy`` counting from 1."""
    return repetitions(docs, **settings).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns, "copy")
