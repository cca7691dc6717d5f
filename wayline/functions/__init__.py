"""Column expressions shared by batch and streaming jobs. All run inside the JVM (no Python UDFs)."""

from wayline.functions.clock import (device_seconds, epoch_seconds_text, floor_time, format_epoch, hour_bucket,
                                     minute_bucket)
from wayline.functions.pose import distance_3d, parse_poses, pose_fields, valid_point
from wayline.functions.text import split_words
from wayline.functions.wifi import scan_mean

__all__ = [
    "device_seconds", "epoch_seconds_text", "floor_time", "format_epoch", "hour_bucket", "minute_bucket",
    "distance_3d", "parse_poses", "pose_fields", "valid_point", "split_words", "scan_mean",
]
