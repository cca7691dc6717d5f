"""Wi-Fi scan expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def scan_mean(scan: Column | str) -> Column:
    """Arithmetic mean of a scan's signal values as a double; an empty or NULL scan gives NULL.

    Every value counts as it is, sentinels such as 0 and -127 included. The sum is taken as a long so a
    large scan cannot overflow, and ``try_divide`` turns the empty scan into NULL instead of an error.
    """
    scan = F.col(scan) if isinstance(scan, str) else scan
    total = F.aggregate(F.map_values(scan), F.lit(0).cast("bigint"), lambda acc, v: acc + v.cast("bigint"))
    return F.try_divide(total, F.size(scan)).cast("double")
