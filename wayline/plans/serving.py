"""Serving-tier jobs over the view feeds: table loads, changelog reductions and dashboard panels.

Panel parameters (robot, reference time, look-back, step count) are bound as values, never spliced into SQL.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.clock import hour_bucket
from wayline.operators import serving as ops
from wayline.plans.layout import Layout
from wayline.session import work_dir
from wayline.sources.tables import read_table

FEED = "view_feed"
DEFAULT_SENDER = "rover-hq-01"
DEFAULT_DEPLOYMENT = "site-a"


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED)


def _instant(text: str):
    return F.lit(datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc))


def write_hourly(rows: DataFrame, path: str) -> None:
    """Append rows to a table partitioned by the hour of ``__time``.

    Rows are range-partitioned on (hour, __time) first: each task writes a contiguous span of hours, so an
    hour lands in one or a few files, and a busy hour is still split across tasks.
    """
    (rows.withColumn("hour", hour_bucket("__time")).repartitionByRange("hour", "__time")
     .write.mode("append").partitionBy("hour").parquet(path))


def ingest_view(spark: SparkSession, feed: DataFrame, view: str, layout: Layout,
                origins: tuple[str, ...] = ("speed",)) -> DataFrame:
    """Load one view feed into its hour-partitioned serving table and its rejects into the reject table;
    returns the serving table as stored (without the partition column)."""
    rows = ops.SERVERS[view](feed, layout.deployment, origins)
    write_hourly(rows, layout.view(view))
    (ops.rejected_records(feed, layout.deployment, view, origins).write.mode("append")
     .parquet(layout.view("rejected")))
    stored = rows.withColumn("hour", hour_bucket("__time")).schema
    return spark.read.schema(stored).parquet(layout.view(view)).select(*rows.columns)


def _ingest(spark: SparkSession, tables_dir: str, deployment: str, view: str) -> DataFrame:
    layout = Layout(work_dir(spark, f"serve-{view}"), deployment)
    return ingest_view(spark, _feed(spark, tables_dir), view, layout)


def serve_odometry(spark: SparkSession, tables_dir: str, deployment: str = DEFAULT_DEPLOYMENT) -> DataFrame:
    """Load the streamed pose feed into the hour-partitioned odometry table; return its rows."""
    return _ingest(spark, tables_dir, deployment, "odomClean").drop("origin")


def serve_distance(spark: SparkSession, tables_dir: str, deployment: str = DEFAULT_DEPLOYMENT) -> DataFrame:
    """Load the distance changelog feed into the hour-partitioned distance table; return its rows."""
    return _ingest(spark, tables_dir, deployment, "odomDist")


def serve_wifi_readings(spark: SparkSession, tables_dir: str, deployment: str = DEFAULT_DEPLOYMENT) -> DataFrame:
    """Load the readings feed into the hour-partitioned readings table; return its rows."""
    return _ingest(spark, tables_dir, deployment, "wifiData")


def serve_wifi_stats(spark: SparkSession, tables_dir: str, deployment: str = DEFAULT_DEPLOYMENT) -> DataFrame:
    """Load the statistics changelog feed into the hour-partitioned statistics table; return its rows."""
    return _ingest(spark, tables_dir, deployment, "wifiStats")


def merge_layers(spark: SparkSession, tables_dir: str, deployment: str = DEFAULT_DEPLOYMENT) -> DataFrame:
    """Batch and streamed poses appended into one table."""
    return ops.merge_layers(_feed(spark, tables_dir), deployment)


def backfill_odometry(spark: SparkSession, tables_dir: str, deployment: str = DEFAULT_DEPLOYMENT) -> DataFrame:
    """Batch and streamed poses split at the latest batch pose time, written into the hour-partitioned
    odometry table; returns the rows written."""
    layout = Layout(work_dir(spark, "backfill-odometry"), deployment)
    merged = ops.backfill_odometry(_feed(spark, tables_dir), deployment)
    write_hourly(merged, layout.view("odomClean"))
    return spark.read.parquet(layout.view("odomClean")).select(*merged.columns)


def latest_wifi_stats(spark: SparkSession, tables_dir: str, deployment: str = DEFAULT_DEPLOYMENT) -> DataFrame:
    """Current Wi-Fi statistics per robot and room."""
    return ops.latest_wifi_stats(ops.serve_wifi_stats(_feed(spark, tables_dir), deployment))


def latest_distance(spark: SparkSession, tables_dir: str, deployment: str = DEFAULT_DEPLOYMENT) -> DataFrame:
    """Current distance travelled per robot."""
    return ops.latest_distance(ops.serve_distance(_feed(spark, tables_dir), deployment))


def wifi_by_location(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER) -> DataFrame:
    """Panel: latest signal statistics per room for one robot."""
    return ops.wifi_by_location(ops.serve_wifi_stats(_feed(spark, tables_dir)), sender)


def wifi_max(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER) -> DataFrame:
    """Panel: strongest maximum signal of one robot."""
    return ops.wifi_max(ops.serve_wifi_stats(_feed(spark, tables_dir)), sender)


def wifi_min(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER) -> DataFrame:
    """Panel: weakest minimum signal of one robot."""
    return ops.wifi_min(ops.serve_wifi_stats(_feed(spark, tables_dir)), sender)


def wifi_latest_avg(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER) -> DataFrame:
    """Panel: mean signal of the robot's most recently updated room."""
    return ops.wifi_latest_avg(ops.serve_wifi_stats(_feed(spark, tables_dir)), sender)


def distance_history(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER) -> DataFrame:
    """Panel: one robot's cumulative distance over time."""
    return ops.distance_history(ops.serve_distance(_feed(spark, tables_dir)), sender)


def path_over_time(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER,
                   as_of: str = "2025-03-29T00:00:00Z", n: int = 7, unit: str = "days") -> DataFrame:
    """Panel: one robot's x-y path over the look-back window (both layers of the odometry table)."""
    odometry = ops.serve_odometry(_feed(spark, tables_dir), DEFAULT_DEPLOYMENT, ("speed", "batch"))
    return ops.path_over_time(odometry, sender, _instant(as_of), n, unit)


def path_last_steps(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER, n: int = 50) -> DataFrame:
    """Panel: one robot's newest poses (both layers of the odometry table)."""
    odometry = ops.serve_odometry(_feed(spark, tables_dir), DEFAULT_DEPLOYMENT, ("speed", "batch"))
    return ops.path_last_steps(odometry, sender, n)


def wifi_history(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER,
                 as_of: str = "2025-04-15T00:00:00Z", days: int = 30) -> DataFrame:
    """Panel: one robot's per-message signal older than the look-back, as the panel's query keeps it."""
    return ops.wifi_history(ops.serve_wifi_readings(_feed(spark, tables_dir)), sender, _instant(as_of), days)


def wifi_history_recent(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER,
                        as_of: str = "2025-04-15T00:00:00Z", days: int = 30) -> DataFrame:
    """Panel: one robot's per-message signal within the look-back, as the panel's title says."""
    return ops.wifi_history(ops.serve_wifi_readings(_feed(spark, tables_dir)), sender, _instant(as_of), days,
                            recent=True)


def sender_dashboard(spark: SparkSession, tables_dir: str, deployment: str = DEFAULT_DEPLOYMENT) -> DataFrame:
    """Every dashboard number for every robot at once."""
    return ops.sender_dashboard(_feed(spark, tables_dir), deployment)


def audit_layers(spark: SparkSession, tables_dir: str, deployment: str = DEFAULT_DEPLOYMENT) -> DataFrame:
    """Compare the batch poses with the streamed ones, hour by hour.

    The poses are written once, in a folder for each outcome (``layer=batch`` and ``layer=speed`` hold what the other layer
    lost), and counted from there.
    """
    audit = Layout(work_dir(spark, "audit-layers"), deployment).view("layerAudit")
    compared = ops.compare_layers(_feed(spark, tables_dir), deployment)
    compared.write.partitionBy("layer").parquet(audit)
    return ops.layer_counts(spark.read.schema(compared.schema).parquet(audit))
