"""Thinning of robot paths to the poses that are needed to draw them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import epoch_hour
from wayline.operators.poses import kept_poses
from wayline.operators.trajectory import DEVICE_ORDER

DAY = 86400


def needed(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Places of the points to keep, so that every other one is within ``tolerance`` of the line drawn through them.

    The ends are kept. So is, between two neighbouring kept points, the point farthest from the straight line that joins them
    (the first of equals), as long as it is farther away than ``tolerance``.
    """
    keep = np.zeros(len(x), dtype=bool)
    keep[[0, -1]] = True
    open_parts = [(0, len(x) - 1)]
    while open_parts:
        a, b = open_parts.pop()
        if b - a < 2:
            continue
        dx, dy, px, py = x[b] - x[a], y[b] - y[a], x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length else 0.0
        away = np.hypot(px - along * dx, py - along * dy)
        k = int(away.argmax())
        if away[k] > tolerance:
            keep[a + 1 + k] = True
            open_parts += [(a, a + 1 + k), (a + 1 + k, b)]
    return np.flatnonzero(keep)


def simplify_paths(messages: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """The poses that show each robot's path of a day (UTC, by device time) to within ``tolerance`` metres, numbered in order.

    Equal poses of a robot count once, so repeated messages change nothing. Poses outside years 1 to 9999 share the day NULL.
    A robot's path of one day is thinned in one task, as each choice depends on the ones before; different days and robots
    are spread over all tasks.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(epoch_hour("secs")) / F.lit(DAY)).cast("int"))
    poses = kept_poses(messages, ["senderName"]).dropDuplicates(["senderName", *DEVICE_ORDER]).select(
        "senderName", day.alias("day"), "secs", "nanoSecs", F.coalesce("seq", F.lit(-(2**63))).alias("seq"), "positionX", "positionY", "positionZ")

    def thin(path: pd.DataFrame) -> pd.DataFrame:
        path = path.sort_values(DEVICE_ORDER, ignore_index=True)
        kept = path.iloc[needed(path["positionX"].to_numpy(), path["positionY"].to_numpy(), tolerance)]
        return kept.assign(step=np.arange(1, len(kept) + 1))[["senderName", "day", "step", "secs", "nanoSecs", "positionX", "positionY"]]

    return poses.groupBy("senderName", "day").applyInPandas(
        thin, "senderName string, day date, step long, secs long, nanoSecs long, positionX double, positionY double")
