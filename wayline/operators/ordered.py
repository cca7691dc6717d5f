"""Order-dependent computations over groups that may be very large.

A per-group window puts a whole group in one task, so one busy robot would serialise the job. Here each row's
chunk is computed from the row itself: the span of the leading order column that it falls in (an hour of device
or broker time, unless ``width`` says otherwise). Rows are shuffled once, by group and chunk, so a busy robot is
spread over as many tasks as it has hours. Each chunk is handled with ordinary windows, and the few rows of
per-chunk summaries are stitched together in order. The results are exact: they equal one window over the whole
group. Rows of one group with the same leading value, as from a clock that stands still, share a chunk, unless
``split_every`` is given: then crowded chunks are cut further, by all order columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.functions.pose import distance_3d

CHUNK = "_chunk"
HOUR = 3600
# Chunk of rows whose leading order column is NULL; they sort first.
BEFORE_ALL = -(2**63)
# A chunk is crowded if it has at least this many places to cut it, and is cut into fewer parts than PARTS.
LEAST_CUTS = 4
PARTS = 512


def chunked(df: DataFrame, order: Sequence[str], width: int = HOUR) -> DataFrame:
    """Tag each row with its chunk: the span of ``width`` units (seconds for timestamps) of the leading order column."""
    lead = F.unix_seconds(order[0]) if isinstance(df.schema[order[0]].dataType, T.TimestampType) else F.col(order[0])
    return df.withColumn(CHUNK, F.coalesce(F.floor(lead / F.lit(width)), F.lit(BEFORE_ALL)))


def split_crowded(rows: DataFrame, by: Sequence[str], order: Sequence[str], every: int) -> DataFrame:
    """Cut the crowded chunks of ``rows`` (from ``chunked``) about every ``every`` rows, so that no chunk needs one large task.

    A chunk is cut at the places in ``order`` whose hash is a multiple of ``every``; rows equal in ``order`` stay
    together. Chunks keep their order, and any choice of cuts gives the same results. This reads ``rows`` twice, so it
    pays for stored rows. The table of cuts has a row per crowded chunk only, and is joined as its size allows.
    """
    place = F.struct(*order)
    cuts = (rows.where(F.pmod(F.xxhash64(*order), F.lit(every)) == 0).groupBy(*by, CHUNK)
            .agg(F.array_sort(F.collect_set(place)).alias("_cuts")).where(F.size("_cuts") >= LEAST_CUTS))
    step = F.ceil(F.size("_cuts") / F.lit(PARTS - 1))
    cuts = cuts.withColumn("_step", step).withColumn("_cuts", F.filter("_cuts", lambda c, i: i % F.col("_step") == 0)).drop("_step")
    part = F.coalesce(F.size(F.filter("_cuts", lambda c: c <= place)), F.lit(0))
    # chunks beyond the bound share the first or last number, which keeps the order and avoids an overflow
    bound = F.lit(2**63 // PARTS - 1)
    numbered = F.greatest(F.least(F.col(CHUNK), bound), -bound) * PARTS + F.when(F.col("_cuts").isNull(), 0).otherwise(part)
    return rows.join(cuts, [*by, CHUNK], "left").withColumn(CHUNK, numbered).drop("_cuts")


def _chunk_window(by: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*by, CHUNK).orderBy(*order)


def _chunks_in_order(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy(CHUNK) if by else Window.partitionBy(F.lit(0)).orderBy(CHUNK)


def step_lengths(points: DataFrame, by: Sequence[str], order: Sequence[str], bucket: Column | None = None,
                 xyz: Sequence[str] = ("positionX", "positionY", "positionZ"), latest: str | None = None,
                 with_ends: bool = False, width: int = HOUR, split_every: int | None = None) -> DataFrame:
    """Sum of distances between consecutive points of each group in ``order``, optionally per bucket.

    Each step counts in the bucket of its later point. Returns ``by`` + (``bucket``) + ``distance``; every group
    (and bucket) holding a point appears, with 0.0 when no step ends there. ``latest`` names a column whose maximum
    is returned as well (as ``latest``). ``with_ends`` adds the ``first`` and ``last`` points (structs of x, y, z).
    ``split_every`` cuts crowded chunks to about that many points (see ``split_crowded``).

    The points are shuffled once, by group and chunk. There they shrink to one row per chunk (and bucket), with the
    chunk's end points; only those rows are shuffled by group, to add the steps from chunk to chunk.
    """
    x, y, z = xyz
    rows = chunked(points.select(*by, *order, *{c: None for c in xyz if c not in order},
                                 (F.lit(0) if bucket is None else bucket).alias("_bucket"),
                                 (F.col(latest) if latest else F.lit(None)).alias("_latest")), order, width)
    if split_every:
        rows = split_crowded(rows, by, order, split_every)
    w = _chunk_window(by, order)
    point = F.struct(F.col(x).alias("x"), F.col(y).alias("y"), F.col(z).alias("z"))
    marked = rows.select(
        *by, CHUNK, "_bucket", "_latest",
        distance_3d(F.lag(x).over(w), F.lag(y).over(w), F.lag(z).over(w), F.col(x), F.col(y), F.col(z)).alias("_len"),
        F.when(F.row_number().over(w) == 1, point).alias("_first"),
        F.when(F.lead(F.lit(1)).over(w).isNull(), point).alias("_last"))
    per_chunk = marked.groupBy(*by, CHUNK, "_bucket").agg(
        F.sum("_len").alias("_inner"), F.max("_latest").alias("_latest"),
        F.max("_first").alias("_first"), F.max("_last").alias("_last"))
    before = F.last("_last", ignorenulls=True).over(_chunks_in_order(by).rangeBetween(Window.unboundedPreceding, -1))
    linked = per_chunk.withColumn("_before", before).withColumn("_link", distance_3d(
        *[F.col(f"_before.{c}") for c in "xyz"], *[F.col(f"_first.{c}") for c in "xyz"]))
    zero = F.lit(0.0)
    aggs = [F.sum(F.coalesce("_inner", zero) + F.coalesce("_link", zero)).alias("distance")]
    if latest:
        aggs.append(F.max("_latest").alias("latest"))
    if with_ends:
        aggs += [F.min_by("_first", F.when(F.col("_first").isNotNull(), F.col(CHUNK))).alias("first"),
                 F.max_by("_last", F.when(F.col("_last").isNotNull(), F.col(CHUNK))).alias("last")]
    keys = list(by) if bucket is None else [*by, F.col("_bucket").alias("bucket")]
    return linked.groupBy(*keys).agg(*aggs)


def positions(rows: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "step",
              width: int = HOUR, split_every: int | None = None) -> DataFrame:
    """Number each group's rows 1, 2, 3, ... in ``order``; rows equal in ``order`` get distinct numbers.

    ``split_every`` cuts crowded chunks to about that many rows (see ``split_crowded``).
    """
    parts = chunked(rows, order, width)
    if split_every:
        parts = split_crowded(parts, by, order, split_every)
    local = parts.withColumn("_pos", F.row_number().over(_chunk_window(by, order)))
    counts = parts.groupBy(*by, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    w = _chunks_in_order(by).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, CHUNK, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, on=[*by, CHUNK], how="inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long")).drop(CHUNK, "_pos", "_offset")


def running_totals(rows: DataFrame, by: Sequence[str], time: str, value: str, width: int = HOUR) -> DataFrame:
    """For each row, sum and count of ``value`` over its group's rows at or before its ``time``, ties included.

    Adds ``runningSum`` and ``runningCount``. Within a chunk a RANGE frame does the work; earlier chunks
    contribute their totals through a small prefix-sum table joined back on (group, chunk).
    """
    parts = chunked(rows, [time], width)
    frame = _chunk_window(by, [time]).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = (parts.withColumn("_sum", F.sum(value).over(frame))
             .withColumn("_cnt", F.count(value).over(frame)))
    totals = parts.groupBy(*by, CHUNK).agg(F.sum(value).alias("_tsum"), F.count(value).alias("_tcnt"))
    w = _chunks_in_order(by).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*by, CHUNK,
                           F.coalesce(F.sum("_tsum").over(w), F.lit(0.0)).alias("_bsum"),
                           F.coalesce(F.sum("_tcnt").over(w), F.lit(0)).alias("_bcnt"))
    joined = local.join(before, on=[*by, CHUNK], how="inner")
    return (joined
            .withColumn("runningSum", F.col("_bsum") + F.col("_sum"))
            .withColumn("runningCount", (F.col("_bcnt") + F.col("_cnt")).cast("long"))
            .drop(CHUNK, "_sum", "_cnt", "_bsum", "_bcnt"))


def later_than_before(rows: DataFrame, by: Sequence[str], order: Sequence[str], stamp: Sequence[str],
                      name: str = "late", width: int = HOUR) -> DataFrame:
    """Flag rows whose ``stamp`` is strictly below the largest ``stamp`` of an earlier row in ``order``."""
    parts = chunked(rows, order, width)
    key = F.struct(*[F.col(c) for c in stamp])
    prior = F.max(key).over(_chunk_window(by, order).rowsBetween(Window.unboundedPreceding, -1))
    local = parts.withColumn("_prior", prior).withColumn("_key", key)
    maxima = parts.groupBy(*by, CHUNK).agg(F.max(key).alias("_cmax"))
    w = _chunks_in_order(by).rowsBetween(Window.unboundedPreceding, -1)
    before = maxima.select(*by, CHUNK, F.max("_cmax").over(w).alias("_bmax"))
    joined = local.join(before, on=[*by, CHUNK], how="inner")
    highest = F.greatest(F.col("_prior"), F.col("_bmax"))
    return (joined.withColumn(name, F.coalesce(highest > F.col("_key"), F.lit(False)))
            .drop(CHUNK, "_prior", "_key", "_bmax"))


def gaps_to_next(rows: DataFrame, by: Sequence[str], order: Sequence[str], time: str, name: str = "gap",
                 width: int = HOUR) -> DataFrame:
    """For each row, ``time`` of the group's next row in ``order`` minus its own (``name``, seconds as a
    double); NULL for the group's last row.

    Inside a chunk the next row comes from ``lead``; a chunk's last row takes the first row of the group's
    next chunk, found through a small table of per-chunk first times.
    """
    parts = chunked(rows, order, width)
    w = _chunk_window(by, order)
    local = parts.withColumn("_next", F.lead(time).over(w))
    firsts = parts.groupBy(*by, CHUNK).agg(F.min_by(time, F.struct(*order)).alias("_firstTime")).select(
        *by, CHUNK, F.lead("_firstTime").over(_chunks_in_order(by)).alias("_chunkNext"))
    joined = local.join(firsts, on=[*by, CHUNK], how="inner")
    nxt = F.coalesce(F.col("_next"), F.col("_chunkNext"))
    seconds = (F.unix_micros(nxt) - F.unix_micros(time)) / F.lit(1e6)
    return joined.withColumn(name, seconds).drop(CHUNK, "_next", "_chunkNext")


def previous_values(rows: DataFrame, by: Sequence[str], order: Sequence[str], value: str, name: str = "previous",
                    width: int = HOUR) -> DataFrame:
    """For each row, ``value`` of the group's row just before it in ``order``; NULL for the group's first row.

    A chunk's first row takes the last value of the group's previous chunk.
    """
    parts = chunked(rows, order, width)
    w = _chunk_window(by, order)
    local = parts.withColumn("_rn", F.row_number().over(w)).withColumn("_prior", F.lag(value).over(w))
    lasts = parts.groupBy(*by, CHUNK).agg(F.max_by(value, F.struct(*order)).alias("_lastValue")).select(
        *by, CHUNK, F.lag("_lastValue").over(_chunks_in_order(by)).alias("_chunkPrior"))
    joined = local.join(lasts, on=[*by, CHUNK], how="inner")
    return joined.withColumn(name, F.when(F.col("_rn") == 1, F.col("_chunkPrior")).otherwise(F.col("_prior"))).drop(
        CHUNK, "_rn", "_prior", "_chunkPrior")
