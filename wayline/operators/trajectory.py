"""Trajectories: ordered poses, distance travelled, lateness and the latest position of each robot.

Two orders matter. Device-time order (secs, nanoSecs, seq, x, y, z) is where a pose really belongs; arrival
order (broker time, seq, secs, nanoSecs, x, y, z) is how poses reach the system. The "exact" distance follows
the first, the cheap variant the second; their difference measures the error of the cheap variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import epoch_hour
from wayline.operators.ordered import later_than_before, positions, step_lengths
from wayline.operators.poses import kept_poses

XYZ = ["positionX", "positionY", "positionZ"]
DEVICE_ORDER = ["secs", "nanoSecs", "seq", *XYZ]
ARRIVAL_ORDER = ["timestampKafkaIn", "seq", "secs", "nanoSecs", *XYZ]


def _poses(messages: DataFrame) -> DataFrame:
    return kept_poses(messages, ["timestampKafkaIn", "senderName", "location"])


def path_distance_of(poses: DataFrame, order: list[str], by: str = "senderName", split_every: int | None = None) -> DataFrame:
    """Per robot: length of its kept poses' path in ``order`` and its latest broker time.

    One pose gives 0.0. Repeated poses add zero-length steps. The latest time is a plain aggregate; the
    length is stitched from range chunks, so no robot's poses need to fit in one task. For a stored pose table,
    ``split_every`` also spreads the poses of a robot whose clock stands still over tasks of about that many.
    """
    lengths = step_lengths(poses, [by], order, latest="timestampKafkaIn", split_every=split_every)
    return lengths.select(by, F.col("latest").alias("timestamp"), "distance")


def path_distance(messages: DataFrame) -> DataFrame:
    """Distance each robot travelled, poses in device-time order across all rooms."""
    return path_distance_of(_poses(messages), DEVICE_ORDER)


def path_distance_arrival(messages: DataFrame) -> DataFrame:
    """Distance each robot travelled, poses in arrival order (the cheap, order-sensitive variant)."""
    return path_distance_of(_poses(messages), ARRIVAL_ORDER)


def distance_order_gap(messages: DataFrame) -> DataFrame:
    """Per robot: exact and arrival-order distance and how far the second departs from the first."""
    poses = _poses(messages)
    exact = step_lengths(poses, ["senderName"], DEVICE_ORDER).withColumnRenamed("distance", "exactDistance")
    arrival = step_lengths(poses, ["senderName"], ARRIVAL_ORDER).withColumnRenamed("distance", "arrivalDistance")
    return (exact.join(arrival, on="senderName", how="inner")
            .select("senderName", "exactDistance", "arrivalDistance",
                    (F.col("arrivalDistance") - F.col("exactDistance")).alias("gap")))


def hourly_path_distance(messages: DataFrame) -> DataFrame:
    """Distance per robot and device-time hour; a step counts in the hour of its later pose."""
    poses = _poses(messages)
    hour = epoch_hour(F.col("secs") + F.floor(F.col("nanoSecs") / F.lit(1_000_000_000)))
    per_hour = step_lengths(poses, ["senderName"], DEVICE_ORDER, bucket=hour)
    return per_hour.select("senderName", F.col("bucket").alias("hour"), "distance")


def trajectory_steps(messages: DataFrame) -> DataFrame:
    """Number each robot's kept poses 1, 2, 3, ... in device-time order, then broker time."""
    poses = _poses(messages).select("senderName", *DEVICE_ORDER, "timestampKafkaIn")
    numbered = positions(poses, ["senderName"], [*DEVICE_ORDER, "timestampKafkaIn"])
    return numbered.select("senderName", "step", "secs", "nanoSecs", "seq", *XYZ, "timestampKafkaIn")


def late_poses(messages: DataFrame) -> DataFrame:
    """Per robot: kept poses, and how many arrive after a pose stamped strictly later."""
    poses = _poses(messages).select("senderName", *ARRIVAL_ORDER)
    flagged = later_than_before(poses, ["senderName"], ARRIVAL_ORDER, ["secs", "nanoSecs"])
    return flagged.groupBy("senderName").agg(
        F.count(F.lit(1)).alias("poses"),
        F.count(F.when(F.col("late"), 1)).alias("latePoses"),
    )


def latest_position(messages: DataFrame) -> DataFrame:
    """Each robot's last kept pose in device-time order (then broker time and room), with its message's room.

    A plain max over an ordering struct: partial aggregation keeps one candidate per task before the shuffle.
    """
    poses = _poses(messages)
    key = F.struct(*[F.col(c) for c in DEVICE_ORDER], F.col("timestampKafkaIn"), F.col("location"))
    last = poses.groupBy("senderName").agg(F.max(key).alias("k"))
    return last.select("senderName", *[F.col(f"k.{c}").alias(c) for c in
                                       ["secs", "nanoSecs", "seq", *XYZ, "timestampKafkaIn", "location"]])

