"""The serving tier: hour-partitioned tables loaded from the view feeds, and the dashboard's questions.

Changelog views (distance, statistics) hold many rows per key, one per trigger that touched it. Their current
state is the last row per key in changelog order (serving time, record time, offset[, room]); summing or
averaging a changelog without that reduction would count history many times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import hour_bucket, look_back
from wayline.schemas import VIEW_JSON
from wayline.sources.feeds import parse_view, view_rows, view_topic

ODOMETRY_COLUMNS = ["__time", "senderName", "location", "seq", "frame_id", "secs", "nanoSecs", "positionX",
                    "positionY", "positionZ", "orientationX", "orientationY", "orientationZ", "orientationW"]
STATS_RENAMES = {"max(wifiAvg)": "maxWifi", "min(wifiAvg)": "minWifi", "avg(wifiAvg)": "avgWifi",
                 "count(wifiAvg)": "readings"}


def serve_odometry(feed: DataFrame, deployment: str = "site-a", origins: Sequence[str] = ("speed",)) -> DataFrame:
    """Pose rows of the odometry table: every accepted record, redeliveries included."""
    rows = view_rows(feed, deployment, "odomClean", tuple(origins))
    return rows.select(*ODOMETRY_COLUMNS, "partition", "offset", "origin")


def serve_distance(feed: DataFrame, deployment: str = "site-a", origins: Sequence[str] = ("speed",)) -> DataFrame:
    """Rows of the distance changelog table."""
    rows = view_rows(feed, deployment, "odomDist", tuple(origins))
    return rows.select("__time", F.col("sendername").alias("senderName"), "distance",
                       F.col("timestamp").alias("record"), "partition", "offset")


def serve_wifi_readings(feed: DataFrame, deployment: str = "site-a", origins: Sequence[str] = ("speed",)
                        ) -> DataFrame:
    """Rows of the per-message Wi-Fi readings table."""
    rows = view_rows(feed, deployment, "wifiData", tuple(origins))
    return rows.select("__time", "senderName", "location", "odomData", "timestampFind", "wifiAvg", "partition",
                       "offset")


def serve_wifi_stats(feed: DataFrame, deployment: str = "site-a", origins: Sequence[str] = ("speed",)) -> DataFrame:
    """Rows of the Wi-Fi statistics changelog table under readable column names."""
    rows = view_rows(feed, deployment, "wifiStats", tuple(origins))
    return rows.select("__time", "senderName", "location",
                       *[F.col(f"`{k}`").alias(v) for k, v in STATS_RENAMES.items()],
                       F.col("timestamp").alias("record"), "partition", "offset")


SERVERS = {"odomClean": serve_odometry, "odomDist": serve_distance, "wifiData": serve_wifi_readings,
           "wifiStats": serve_wifi_stats}


def rejected_records(feed: DataFrame, deployment: str, view: str, origins: Sequence[str] = ("speed",)) -> DataFrame:
    """Records of a view topic that do not parse, with topic, partition, offset and raw value."""
    rows = feed.where((F.col("topic") == view_topic(deployment, view)) & F.col("origin").isin(*origins))
    parsed = parse_view(rows, view, ("origin", "topic", "partition", "offset", "timestamp", "value"))
    return parsed.where(~F.col("accepted")).select("origin", "topic", "partition", "offset", "timestamp", "value")


def accepted_per_hour(feed: DataFrame, deployment: str = "site-a") -> DataFrame:
    """Accepted records per serving table and hour of ``__time``, both origins, every delivery counted."""
    per_view = []
    for view in SERVERS:
        rows = view_rows(feed, deployment, view, ("speed", "batch"), keep=())
        per_view.append(rows.select(F.lit(view).alias("view"), hour_bucket("__time").alias("hour")))
    union = per_view[0]
    for df in per_view[1:]:
        union = union.unionByName(df)
    return union.groupBy("view", "hour").agg(F.count(F.lit(1)).alias("rows"))


def merge_layers(feed: DataFrame, deployment: str = "site-a", cutoff: Column | None = None) -> DataFrame:
    """Pose rows of both layers in one table: the batch view appended to the speed feed (UNION ALL).

    With ``cutoff`` (a timestamp column or literal) batch rows at or before it and speed rows after it are
    kept, so each pose is served from exactly one layer when the batch view is complete up to the cutoff.
    """
    rows = view_rows(feed, deployment, "odomClean", ("speed", "batch"))
    if cutoff is not None:
        rows = rows.where(F.when(F.col("origin") == "batch", F.col("__time") <= cutoff)
                          .otherwise(F.col("__time") > cutoff))
    return rows.select(*ODOMETRY_COLUMNS, "origin")


def backfill_odometry(feed: DataFrame, deployment: str = "site-a") -> DataFrame:
    """Merge the layers at the latest batch pose time, so each pose is served from one layer.

    The cutoff is a scalar subquery (one aggregate value computed by Spark), not collected by the job.
    """
    rows = view_rows(feed, deployment, "odomClean", ("speed", "batch"))
    cutoff = rows.where(F.col("origin") == "batch").agg(F.max("__time")).scalar()
    return merge_layers(feed, deployment, cutoff).select("origin", *ODOMETRY_COLUMNS)


def compare_layers(feed: DataFrame, deployment: str = "site-a") -> DataFrame:
    """Every distinct pose of either layer once, with its ``hour`` and the ``layer`` that has it: both, batch or speed.

    Poses are equal if all their fields are, absent ones included, so redeliveries change nothing. Streamed poses after the
    batch layer's latest are left out, as no batch run has seen them yet.
    """
    rows = view_rows(feed, deployment, "odomClean", ("speed", "batch"))
    latest = rows.where(F.col("origin") == "batch").agg(F.max("__time")).scalar()
    pose = [f.name for f in VIEW_JSON["odomClean"].fields]
    found = rows.where(F.col("__time") <= latest).groupBy("__time", *pose).agg(
        F.min("origin").alias("_least"), F.max("origin").alias("_most"))
    layer = F.when(F.col("_least") == F.col("_most"), F.col("_least")).otherwise("both")
    return found.select(hour_bucket("__time").alias("hour"), *pose, layer.alias("layer"))


def layer_counts(compared: DataFrame) -> DataFrame:
    """Per hour: poses found in both layers, only in the batch layer and only in the streamed one."""
    only = lambda layer: F.count_if(F.col("layer") == layer)
    return compared.groupBy("hour").agg(only("both").alias("inBoth"), only("batch").alias("onlyBatch"), only("speed").alias("onlySpeed"))


# ------------------------------------------------------------------------------------ filters and top-k

def for_sender(df: DataFrame, sender: str, column: str = "senderName") -> DataFrame:
    """Rows of one robot (exact text); the equality reaches the Parquet scan as a pushed filter."""
    return df.where(F.col(column) == F.lit(sender))


def within_last(df: DataFrame, n: int, as_of: Column, time_col: str = "__time",
                hour_col: str | None = None, unit: str = "days") -> DataFrame:
    """Rows at or after ``as_of`` minus ``n`` minutes, hours, days or months (no upper bound). On a table partitioned by hour, the
    same bound on ``hour_col`` lets Spark skip whole hour folders."""
    since = look_back(as_of, n, unit)
    kept = df.where(F.col(time_col) >= since)
    if hour_col:
        kept = kept.where(F.col(hour_col) >= hour_bucket(since))
    return kept


def older_than(df: DataFrame, n: int, as_of: Column, time_col: str = "__time",
               hour_col: str | None = None, unit: str = "days") -> DataFrame:
    """Rows at or before ``as_of`` minus ``n`` units, with the matching hour-folder bound when partitioned."""
    until = look_back(as_of, n, unit)
    kept = df.where(F.col(time_col) <= until)
    if hour_col:
        kept = kept.where(F.col(hour_col) <= hour_bucket(until))
    return kept


def latest_n(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The ``n`` newest rows by ``order`` (descending, NULL lowest): planned as a top-k, not a full sort."""
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in order]).limit(n)


def read_serving_table(spark, path: str) -> DataFrame:
    """A serving table written by the ingest job, with its ``hour`` partition column."""
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------------- changelogs

def _last(value: Column, order: Column) -> Column:
    return F.max_by(value, order)


def latest_wifi_stats(stats: DataFrame) -> DataFrame:
    """Current state of the statistics changelog: the last row per (robot, room)."""
    order = F.struct("__time", "record", "offset")
    last = stats.groupBy("senderName", "location").agg(
        _last(F.struct("__time", "maxWifi", "minWifi", "avgWifi", "readings"), order).alias("s"))
    return last.select("senderName", "location", "s.__time", "s.maxWifi", "s.minWifi", "s.avgWifi", "s.readings")


def latest_distance(distance: DataFrame) -> DataFrame:
    """Current state of the distance changelog: each robot's last reported distance."""
    last = distance.groupBy("senderName").agg(
        _last(F.struct("__time", "distance"), F.struct("__time", "record", "offset")).alias("s"))
    return last.select("senderName", "s.__time", "s.distance")


def wifi_by_location(stats: DataFrame, sender: str) -> DataFrame:
    """Latest mean, minimum and maximum per room for one robot, sorted by room."""
    mine = stats.where(F.col("senderName") == F.lit(sender))
    last = mine.groupBy("location").agg(
        _last(F.struct("avgWifi", "minWifi", "maxWifi"), F.struct("__time", "record", "offset")).alias("s"))
    return last.select("location", "s.avgWifi", "s.minWifi", "s.maxWifi").orderBy("location")


def wifi_max(stats: DataFrame, sender: str) -> DataFrame:
    """Largest per-room maximum the robot ever reported (one row)."""
    return stats.where(F.col("senderName") == F.lit(sender)).agg(F.max("maxWifi").alias("maxWifi"))


def wifi_min(stats: DataFrame, sender: str) -> DataFrame:
    """Smallest per-room minimum the robot ever reported (one row)."""
    return stats.where(F.col("senderName") == F.lit(sender)).agg(F.min("minWifi").alias("minWifi"))


def wifi_latest_avg(stats: DataFrame, sender: str) -> DataFrame:
    """Mean of the most recently updated room (not the robot's overall mean), one row."""
    mine = stats.where((F.col("senderName") == F.lit(sender)) & F.col("avgWifi").isNotNull())
    return mine.agg(_last(F.col("avgWifi"), F.struct("__time", "record", "offset", "location")).alias("avgWifi"))


def distance_history(distance: DataFrame, sender: str) -> DataFrame:
    """Cumulative distance over time for one robot: the last value per changelog time, oldest first."""
    mine = distance.where(F.col("senderName") == F.lit(sender))
    per_time = mine.groupBy("__time").agg(_last(F.col("distance"), F.struct("record", "offset")).alias("distance"))
    return per_time.orderBy("__time")


def _hour_col(df: DataFrame) -> str | None:
    return "hour" if "hour" in df.columns else None


def path_over_time(odometry: DataFrame, sender: str, as_of: Column, n: int = 7, unit: str = "days") -> DataFrame:
    """One robot's x-y path from ``n`` units before ``as_of`` on (no upper bound)."""
    mine = within_last(for_sender(odometry, sender), n, as_of, hour_col=_hour_col(odometry), unit=unit)
    return mine.select("__time", "positionX", "positionY", "senderName")


def path_last_steps(odometry: DataFrame, sender: str, n: int = 50) -> DataFrame:
    """One robot's newest ``n`` poses, newest first by (time, secs, nanoSecs, seq); a top-k, not a sort."""
    mine = for_sender(odometry, sender).select("__time", "positionX", "positionY", "senderName", "secs",
                                               "nanoSecs", "seq")
    return latest_n(mine, n, ["__time", "secs", "nanoSecs", "seq"])


def wifi_history(readings: DataFrame, sender: str, as_of: Column, days: int = 30, recent: bool = False) -> DataFrame:
    """One robot's per-message mean signal, older than ``days`` before ``as_of`` (or, with ``recent``,
    within those days). Rows exactly at the boundary belong to both."""
    bound = within_last if recent else older_than
    return bound(for_sender(readings, sender), days, as_of, hour_col=_hour_col(readings)).select("__time", "wifiAvg")


def sender_dashboard(feed: DataFrame, deployment: str = "site-a") -> DataFrame:
    """Every dashboard number for every robot in one aggregation over the union of three views.

    The three feeds are aligned into one shape and grouped once by robot, so no join is needed and each
    task pre-aggregates its rows before the shuffle.
    """
    dist = serve_distance(feed, deployment).select(
        "senderName", F.lit("dist").alias("kind"), "__time", "record", "offset", F.lit(None).cast("string").alias("location"),
        "distance", *[F.lit(None).cast("double").alias(c) for c in ("maxWifi", "minWifi", "avgWifi")],
        F.lit(None).cast("timestamp").alias("poseTime"))
    stats = serve_wifi_stats(feed, deployment).select(
        "senderName", F.lit("stats").alias("kind"), "__time", "record", "offset", "location",
        F.lit(None).cast("double").alias("distance"), "maxWifi", "minWifi", "avgWifi",
        F.lit(None).cast("timestamp").alias("poseTime"))
    poses = serve_odometry(feed, deployment).select(
        "senderName", F.lit("pose").alias("kind"), "__time", F.lit(None).cast("timestamp").alias("record"),
        "offset", "location", *[F.lit(None).cast("double").alias(c) for c in ("distance", "maxWifi", "minWifi", "avgWifi")],
        F.col("__time").alias("poseTime"))
    rows = dist.unionByName(stats).unionByName(poses)
    dist_order = F.when(F.col("kind") == "dist", F.struct("__time", "record", "offset"))
    avg_order = F.when((F.col("kind") == "stats") & F.col("avgWifi").isNotNull(),
                       F.struct("__time", "record", "offset", "location"))
    return rows.groupBy("senderName").agg(
        F.max_by("distance", dist_order).alias("distance"),
        F.max("maxWifi").alias("maxWifi"),
        F.min("minWifi").alias("minWifi"),
        F.max_by("avgWifi", avg_order).alias("latestAvg"),
        F.max("poseTime").alias("lastPose"),
    )
