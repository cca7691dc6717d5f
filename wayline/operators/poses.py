"""From messages to poses: one flat row per element of a message's pose list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.pose import parse_poses, pose_fields, valid_point

POSE_TABLE_COLUMNS = ["timestampKafkaIn", "senderName", "location", "seq", "frame_id", "secs", "nanoSecs",
                      "positionX", "positionY", "positionZ", "orientationX", "orientationY", "orientationZ",
                      "orientationW"]


def parsed_poses(messages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per pose with its parsed document ``p`` (NULL for malformed text); each parsed once."""
    return messages.select(*keep, F.explode(parse_poses("odomData")).alias("p"))


def pose_table(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten every pose with the message's broker time, robot and room (14 columns).

    Malformed pose text is kept as a row whose pose fields are NULL.
    """
    keep = keep if keep is not None else ["timestampKafkaIn", "senderName", "location"]
    return parsed_poses(messages, keep).select(*keep, *pose_fields("p"))


def kept_poses(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Poses usable for trajectories: time and all three coordinates present, none NaN."""
    keep = keep if keep is not None else ["timestampKafkaIn", "senderName", "location"]
    flat = parsed_poses(messages, keep).select(
        *keep,
        F.col("p.header.seq").alias("seq"),
        F.col("p.header.stamp.secs").alias("secs"),
        F.col("p.header.stamp.nsecs").alias("nanoSecs"),
        F.col("p.pose.position.x").alias("positionX"),
        F.col("p.pose.position.y").alias("positionY"),
        F.col("p.pose.position.z").alias("positionZ"),
    )
    return flat.where(valid_point())
