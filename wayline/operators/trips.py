"""Where robots went and whom they met: trips between silences, and encounters of two robots."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.clock import FIRST_SECOND, LAST_FOUR_DIGIT_SECOND
from wayline.functions.pose import distance_3d
from wayline.operators.insights import MESSAGE
from wayline.operators.ordered import CHUNK, chunked, split_crowded
from wayline.operators.poses import kept_poses
from wayline.operators.rooms import room_label
from wayline.operators.trajectory import DEVICE_ORDER, XYZ

NANOS = 1_000_000_000


def _instant(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; NULL outside years 1 to 9999."""
    return F.when(seconds.between(FIRST_SECOND, LAST_FOUR_DIGIT_SECOND), F.timestamp_seconds(seconds))


def _silent(before: Column, after: Column, gap: int) -> Column:
    """Whether more than ``gap`` seconds lie between two poses; decimals hold any clock's nanoseconds."""
    seconds = after["secs"].cast("decimal(20,0)") - before["secs"].cast("decimal(20,0)")
    return seconds * F.lit(NANOS) + after["nanoSecs"].cast("decimal(20,0)") - before["nanoSecs"].cast("decimal(20,0)") > F.lit(gap).cast("decimal(20,0)") * F.lit(NANOS)


def _step(before: Column, after: Column) -> Column:
    return distance_3d(*(before[c] for c in XYZ), *(after[c] for c in XYZ))


def robot_trips(messages: DataFrame, gap: int = 1800, split_every: int | None = None) -> DataFrame:
    """Each robot's trips: a new one begins at a pose stamped more than ``gap`` seconds after the pose before it.

    Poses are in device-time order; copies of a message landed twice count once. A trip has its first and last time and room
    label (trimmed, lower case), its poses and the distance travelled. A time outside years 1 to 9999 is NULL.

    Poses are shuffled by robot and hour. Each hour shrinks to its stretches without a silence, and only these few rows are
    put in order by robot, where stretches that continue each other become one trip. ``split_every`` also cuts hours with
    very many poses; it reads the poses twice, so it pays for stored ones.
    """
    by, order = ["senderName"], [*DEVICE_ORDER, *MESSAGE]
    poses = chunked(kept_poses(messages.dropDuplicates(MESSAGE), [*by, "location", *MESSAGE]), order)
    if split_every:
        poses = split_crowded(poses, by, order, split_every)
    hour = Window.partitionBy(*by, CHUNK).orderBy(*order)
    pose, before = F.struct("secs", "nanoSecs", *XYZ, "location"), F.col("before")
    stretches = (
        poses.select(*by, CHUNK, *order, pose.alias("pose")).withColumn("before", F.lag("pose").over(hour))
        .withColumn("silent", F.coalesce(_silent(before, F.col("pose"), gap), F.lit(False)))
        .withColumn("stretch", F.count_if("silent").over(hour)).withColumn("place", F.row_number().over(hour))
        .groupBy(*by, CHUNK, "stretch").agg(
            F.min_by("pose", "place").alias("first"), F.max_by("pose", "place").alias("last"), F.count("*").alias("poses"),
            F.coalesce(F.sum(F.when(~F.col("silent"), _step(before, F.col("pose")))), F.lit(0.0)).alias("inner")))
    robot = Window.partitionBy(*by).orderBy(CHUNK, "stretch")
    first, last = F.col("first"), F.col("last")
    trips = (
        stretches.withColumn("before", F.lag("last").over(robot))
        .withColumn("starts", F.coalesce(_silent(before, first, gap), F.lit(True)))
        .withColumn("trip", F.count_if("starts").over(robot)).withColumn("place", F.row_number().over(robot))
        .groupBy(*by, "trip").agg(
            F.min_by("first", "place").alias("first"), F.max_by("last", "place").alias("last"), F.sum("poses").alias("poses"),
            F.sum(F.col("inner") + F.when(F.col("starts"), 0.0).otherwise(_step(before, first))).alias("distance")))
    return trips.select(*by, "trip", _instant(first["secs"]).alias("startTime"), _instant(last["secs"]).alias("endTime"),
                        room_label(first["location"]).alias("fromRoom"), room_label(last["location"]).alias("toRoom"), "poses", "distance")


def robot_encounters(messages: DataFrame, reach: float = 5.0, lag: float = 10.0, max_lateness: int = 86400) -> DataFrame:
    """Per pair of robots: how often two of their poses lie within ``reach`` metres and ``lag`` seconds, how near and when.

    Copies of a message landed twice count once. Poses stamped more than ``max_lateness`` seconds from their arrival are left
    out, as their clock cannot be trusted.

    Space and time are cut into cells a little larger than ``reach`` and ``lag``, so a contact lies in one cell or two
    neighbours. Each pose is compared with its own cell and with half of the neighbours: the other half compare with it. A
    robot's poses are thus joined with those near them only, and spread over as many tasks as there are cells.
    """
    poses = kept_poses(messages.dropDuplicates(MESSAGE), ["senderName", "timestampKafkaIn"])
    time = F.col("secs") + F.col("nanoSecs") / F.lit(1e9)
    timely = F.abs(time - F.unix_micros("timestampKafkaIn") / F.lit(1e6)) <= max_lateness
    cells = [F.rint(value / F.lit(size * 1.001)).alias(name) for name, value, size in (
        ("t", time, lag), ("cx", F.col("positionX"), reach), ("cy", F.col("positionY"), reach))]
    home = poses.where(timely & F.col("senderName").isNotNull()).select("senderName", "secs", "nanoSecs", *XYZ, *cells)
    ahead = [step for step in product((-1.0, 0.0, 1.0), repeat=3) if step >= (0.0, 0.0, 0.0)]
    steps = F.array(*(F.struct(*(F.lit(v).alias(c) for v, c in zip(step, "txy"))) for step in ahead))
    visitor = home.withColumn("to", F.explode(steps)).select(
        *(F.col(c).alias(f"{c}2") for c in ("senderName", "secs", "nanoSecs", *XYZ)),
        (F.col("t") + F.col("to.t")).alias("t"), (F.col("cx") + F.col("to.x")).alias("cx"), (F.col("cy") + F.col("to.y")).alias("cy"),
        ((F.col("to.t") == 0) & (F.col("to.x") == 0) & (F.col("to.y") == 0)).alias("same"))
    names = F.col("senderName"), F.col("senderName2")
    apart = F.abs((F.col("secs") - F.col("secs2")) + (F.col("nanoSecs") - F.col("nanoSecs2")) / F.lit(1e9))
    near = home.join(visitor, ["t", "cx", "cy"]).where(F.when(F.col("same"), names[0] < names[1]).otherwise(names[0] != names[1]) & (apart <= lag))
    met = near.withColumn("metres", distance_3d(*XYZ, *(f"{c}2" for c in XYZ))).where(F.col("metres") <= reach)
    return met.groupBy(F.least(*names).alias("robotA"), F.greatest(*names).alias("robotB")).agg(
        F.count("*").alias("contacts"), F.min("metres").alias("closest"),
        F.min(F.least("secs", "secs2")).alias("firstSecs"), F.max(F.greatest("secs", "secs2")).alias("lastSecs"))
