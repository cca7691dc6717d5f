"""Messages whose Wi-Fi scan is far from what their room usually hears: probably a wrong room label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.insights import MESSAGE, STRONGEST, WEAKEST
from wayline.operators.rooms import room_label

# Distances are sums of squares of whole numbers and means; differences below this share of one are rounding.
ROUNDING = 1e-9


def scan_distances(messages: DataFrame) -> DataFrame:
    """Each message's distance to its room's fingerprint: (partition, offset), senderName, location, room, distance.

    Signals are counted from the weakest one, so an access point that is not heard is 0. A fingerprint has the room's mean
    signal of every access point. The square of the distance is then a sum over the few access points that the message
    hears, plus one number for the room, and no message is compared with access points that it does not hear.
    Messages that hear nothing are left out, and copies landed twice count once.
    """
    heard = F.filter(F.map_entries("wifiData"), lambda e: e["value"].between(WEAKEST, STRONGEST))
    scans = (messages.select(*MESSAGE, "senderName", "location", room_label("location").alias("room"), heard.alias("heard"))
             .where(F.size("heard") > 0).dropDuplicates(MESSAGE))
    entries = scans.select(*MESSAGE, "senderName", "location", "room", F.explode("heard").alias("e")).select(
        *MESSAGE, "senderName", "location", "room", F.col("e.key").alias("ap"), (F.col("e.value") - WEAKEST).cast("double").alias("signal"))
    sizes = scans.groupBy("room").agg(F.count(F.lit(1)).alias("messages"))
    fingerprints = (entries.groupBy("room", "ap").agg(F.sum("signal").alias("total")).join(sizes, "room")
                    .select("room", "ap", (F.col("total") / F.col("messages")).alias("usual")))
    constants = fingerprints.groupBy("room").agg(F.sum(F.col("usual") * F.col("usual")).alias("constant"))
    parts = entries.join(fingerprints, ["room", "ap"]).groupBy(*MESSAGE, "senderName", "location", "room").agg(
        F.sum(F.col("signal") * (F.col("signal") - 2 * F.col("usual"))).alias("part"))
    return parts.join(constants, "room").select(
        *MESSAGE, "senderName", "location", "room", F.sqrt(F.greatest(F.col("part") + F.col("constant"), F.lit(0.0))).alias("distance"))


def scan_outliers(messages: DataFrame, deviations: float = 2.5, least: int = 8) -> DataFrame:
    """Messages farther from their room's fingerprint than its mean distance plus some standard deviations (``limit``).

    Rooms with fewer than ``least`` messages that hear anything give none.
    """
    distances = scan_distances(messages)
    limits = distances.groupBy("room").agg(
        (F.avg("distance") + deviations * F.stddev_pop("distance")).alias("limit"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    far = F.col("distance") - F.col("limit") > ROUNDING * F.greatest("limit", F.lit(1.0))
    return distances.join(limits.drop("n"), "room").where(far).select(*MESSAGE, "senderName", "location", "room", "distance", "limit")
