"""Pose expressions: JSON parsing, validity and 3-D distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayline.functions.json import parse_each
from wayline.schemas import POSE_JSON


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_poses(texts: Column | str) -> Column:
    """Parse every pose document of a list with a fixed schema.

    Integers in double fields become doubles and the literal NaN reads as NaN. Text that is not one complete
    JSON object gives NULL, so the pose still yields a row, with NULL fields.
    """
    return parse_each(_col(texts), POSE_JSON)


def pose_fields(parsed: Column | str) -> list[Column]:
    """Flat, named pose columns from a parsed pose struct."""
    p = _col(parsed)
    return [
        p["header"]["seq"].alias("seq"),
        p["header"]["frame_id"].alias("frame_id"),
        p["header"]["stamp"]["secs"].alias("secs"),
        p["header"]["stamp"]["nsecs"].alias("nanoSecs"),
        p["pose"]["position"]["x"].alias("positionX"),
        p["pose"]["position"]["y"].alias("positionY"),
        p["pose"]["position"]["z"].alias("positionZ"),
        p["pose"]["orientation"]["x"].alias("orientationX"),
        p["pose"]["orientation"]["y"].alias("orientationY"),
        p["pose"]["orientation"]["z"].alias("orientationZ"),
        p["pose"]["orientation"]["w"].alias("orientationW"),
    ]


def valid_point(secs="secs", nanos="nanoSecs", x="positionX", y="positionY", z="positionZ") -> Column:
    """A pose usable for distance: time and coordinates present, no coordinate NaN."""
    cols = [_col(c) for c in (x, y, z)]
    ok = _col(secs).isNotNull() & _col(nanos).isNotNull()
    for c in cols:
        ok = ok & c.isNotNull() & ~F.isnan(c)
    return ok


def distance_3d(x1, y1, z1, x2, y2, z2) -> Column:
    """Euclidean distance between two points."""
    dx, dy, dz = _col(x2) - _col(x1), _col(y2) - _col(y1), _col(z2) - _col(z1)
    return F.sqrt(dx * dx + dy * dy + dz * dz)
