"""Repair of pose times that count from a robot's start-up instead of the epoch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.pose import parse_poses
from wayline.operators.insights import MESSAGE

MICROS = 1_000_000


def repair_pose_times(messages: DataFrame, most_apart: int = 86400) -> DataFrame:
    """Every pose with a time, by message and place in it, in epoch seconds; ``repaired`` tells whether they were moved.

    A message's clock is its device time (10 digits: seconds, 13: milliseconds), or its arrival if the device time is anything
    else or more than ``most_apart`` seconds from the arrival. If the latest pose of a message is further than that from its
    clock, all its poses move by the same amount, so that the latest one meets the clock. Copies of a message landed twice
    count once. Without any clock nothing moves. All of it happens within one message, so rows move only to find copies.
    """
    text, arrival = F.col("findTimestamp"), F.unix_micros("timestampKafkaIn")
    device = (F.when(text.rlike(r"^[0-9]{10}\z"), text.try_cast("long") * MICROS)
              .when(text.rlike(r"^[0-9]{13}\z"), text.try_cast("long") * (MICROS // 1000)))
    trusted = F.when(F.coalesce(F.abs(device - arrival) <= most_apart * MICROS, F.lit(True)), device)
    clock = F.floor(F.coalesce(trusted, arrival) / F.lit(MICROS))
    times = F.transform(parse_poses("odomData"), lambda p, i: F.struct(
        i.alias("index"), p["header"]["stamp"]["secs"].alias("secs"), p["header"]["stamp"]["nsecs"].alias("nanoSecs")))
    timed = F.filter(times, lambda p: p["secs"].isNotNull() & p["nanoSecs"].isNotNull())
    # explode keeps the parsed list as one value, which would otherwise be parsed again for each use
    parsed = messages.dropDuplicates(MESSAGE).select(*MESSAGE, "senderName", clock.alias("clock"), F.explode(F.array(timed)).alias("poses"))
    behind = F.try_subtract(F.col("clock"), F.array_max(F.transform("poses", lambda p: p["secs"])))
    moved = parsed.withColumn("behind", behind).select(
        *MESSAGE, "senderName", F.when(~F.col("behind").between(-most_apart, most_apart), F.col("behind")).alias("shift"), F.explode("poses").alias("p"))
    return moved.select(*MESSAGE, F.col("p.index").alias("index"), "senderName", F.try_add("p.secs", F.coalesce("shift", F.lit(0))).alias("secs"),
                        F.col("p.nanoSecs").alias("nanoSecs"), F.col("shift").isNotNull().alias("repaired"))
