"""Streaming distance travelled.

* Exact: poses are stored by hour of device time. Each robot's path within an hour is summed up in one row, with its
  ends. A pose, however late, changes the row of its own hour, and the rows of its robot are linked up again.
* Arrival order: constant state per robot (running total, last point, latest time); each trigger's poses are appended
  after those of earlier triggers.
* Bounded: as exact, but poses behind a watermark on device time are folded into a fixed total and dropped
  from the store, so state stays bounded by the lateness allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.functions.pose import distance_3d
from wayline.operators.ordered import HOUR, step_lengths
from wayline.operators.poses import kept_poses
from wayline.operators.trajectory import ARRIVAL_ORDER, DEVICE_ORDER
from wayline.sources.tables import folder_names, path_kind
from wayline.sources.topics import Topic, publish_batch
from wayline.streaming.changelog import BATCH, KeyedTable, batches, current_state, read_changelog, write_batch

POSE_KEEP = ["timestampKafkaIn", "senderName"]


def distance_messages(changes: DataFrame) -> DataFrame:
    """Distance changelog rows as feed messages (the feed names the robot ``sendername``)."""
    return changes.select(F.col("senderName").alias("sendername"), "timestamp", "distance")


def _read_hours(spark: SparkSession, poses: str, hours: list[int]) -> DataFrame:
    """The stored poses of some hours; no other folder is listed or read."""
    return spark.read.option("basePath", poses).parquet(*(f"{poses}/hour={h}" for h in hours))


def linked_hours(hours: DataFrame) -> DataFrame:
    """Each robot's latest time and distance, from its path in every hour and the steps between these."""
    before = F.lag("last").over(Window.partitionBy("senderName").orderBy("hour"))
    linked = hours.withColumn("before", before)
    link = distance_3d(*(F.col(f"before.{c}") for c in "xyz"), *(F.col(f"first.{c}") for c in "xyz"))
    return linked.groupBy("senderName").agg(F.max("latest").alias("timestamp"), F.sum(F.col("distance") + F.coalesce(link, F.lit(0.0))).alias("distance"))


def start_exact_distance(stream: DataFrame, store: str, changelog: str, checkpoint: str, topic: Topic | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep each robot's device-time distance current; emit the robots each trigger changed.

    A trigger stores its poses and reads back the hours that they fall in. It sums up these hours anew for its robots, and
    links each robot's hours, one row each. Poses of other hours are not read.
    """
    poses, hours = f"{store}/poses", KeyedTable(f"{store}/hours", ("senderName", "hour"))

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        new = kept_poses(df, POSE_KEEP).withColumn("hour", F.floor(F.col("secs") / HOUR)).withColumn(BATCH, F.lit(batch_id)).persist()
        touched = [r.hour for r in new.select("hour").distinct().collect()]
        if touched:
            # each hour has a folder for each trigger, so a retried trigger replaces its own poses only
            (new.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", BATCH).parquet(poses))
            stored = _read_hours(spark, poses, touched).where(F.col(BATCH) <= batch_id)
            stored = stored.join(new.select("senderName", "hour").distinct(), ["senderName", "hour"], "left_semi")
            hours.write(step_lengths(stored, ["senderName", "hour"], DEVICE_ORDER, latest="timestampKafkaIn", with_ends=True), batch_id)
            changes = linked_hours(hours.read(spark, batch_id + 1).join(new.select("senderName").distinct(), "senderName", "left_semi"))
            _emit(changes, changelog, topic, batch_id)
        new.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batches(handle))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _emit(changes: DataFrame, changelog: str, topic: Topic | None, batch_id: int) -> None:
    """Write a trigger's new distances to the changelog, and publish them from there."""
    kept = write_batch(changes, changelog, batch_id)
    if topic is not None:
        publish_batch(distance_messages(kept), topic, batch_id)


def start_arrival_distance(stream: DataFrame, state: str, changelog: str, checkpoint: str,
                           topic: Topic | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep each robot's arrival-order distance current with constant state per robot.

    A trigger reads the state of its own robots and writes it anew, whatever came before.
    """
    robots = KeyedTable(state, ("senderName",))

    def handle(df: DataFrame, batch_id: int) -> None:
        seg = step_lengths(kept_poses(df, POSE_KEEP), ["senderName"], ARRIVAL_ORDER, latest="timestampKafkaIn", with_ends=True)
        prev = robots.read(df.sparkSession, batch_id)
        if prev is None:
            new = seg.select("senderName", F.col("distance").alias("total"), "last", "latest")
        else:
            link = distance_3d(*(F.col(f"p.last.{c}") for c in "xyz"), *(F.col(f"s.first.{c}") for c in "xyz"))
            new = seg.alias("s").join(prev.alias("p"), on="senderName", how="left").select(
                "senderName", (F.coalesce("p.total", F.lit(0.0)) + F.coalesce(link, F.lit(0.0)) + F.col("s.distance")).alias("total"),
                F.col("s.last").alias("last"), F.greatest("s.latest", "p.latest").alias("latest"))
        changed = robots.write(new, batch_id)
        _emit(changed.select("senderName", F.col("latest").alias("timestamp"), F.col("total").alias("distance")), changelog, topic, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batches(handle))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _previous_state(spark: SparkSession, state: str, batch_id: int) -> DataFrame | None:
    """The state table of the latest trigger before ``batch_id`` (a retry ignores its own partial output)."""
    names = folder_names(spark, state) if path_kind(spark, state) else []
    earlier = [v for v in (int(n.removeprefix("version=")) for n in names if n.startswith("version=")) if v < batch_id]
    return spark.read.parquet(f"{state}/version={max(earlier)}") if earlier else None


def current_distance(spark: SparkSession, changelog: str) -> DataFrame:
    """Each robot's latest distance from a distance changelog."""
    return current_state(read_changelog(spark, changelog, "senderName string, timestamp timestamp, distance double"), ["senderName"]).select("senderName", "timestamp",
                                                                                   "distance")


def start_bounded_distance(stream: DataFrame, state: str, changelog: str, checkpoint: str,
                           delay_seconds: int = 600, topic: Topic | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Device-time distance with a lateness bound, so state stays bounded.

    Per robot the watermark is its latest device second seen minus ``delay_seconds``. Poses at or behind
    it are folded, in device-time order, into a fixed total ending at the last folded pose; only later
    poses stay open (stored) and can still take their place among each other. A pose arriving behind the
    last folded pose can no longer be placed and is dropped. With a delay longer than any lateness in the
    data the result equals the exact distance.

    State, versioned per trigger under ``state``: ``folded`` (robot, total, last point and key, watermark,
    latest broker time) and ``open`` (the open poses).
    """
    key_cols = DEVICE_ORDER

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        parsed = kept_poses(df, POSE_KEEP).select("senderName", "timestampKafkaIn", *key_cols).persist()
        new = parsed
        folded = _previous_version(spark, f"{state}/folded", batch_id)
        opened = _previous_version(spark, f"{state}/open", batch_id)
        key = F.struct(*[F.col(c) for c in key_cols])
        if folded is not None:
            last_key = folded.select("senderName", F.col("lastKey").alias("_lk"))
            new = (new.join(last_key, on="senderName", how="left")
                   .where(F.col("_lk").isNull() | (key > F.col("_lk"))).drop("_lk"))
        pending = new if opened is None else opened.unionByName(new)
        seen = new.groupBy("senderName").agg(F.max("secs").alias("_max"), F.max("timestampKafkaIn").alias("_ts"))
        if folded is None:
            marks = seen.select("senderName", (F.col("_max") - F.lit(delay_seconds)).alias("mark"),
                                F.col("_ts").alias("latest"))
        else:
            marks = (folded.select("senderName", "mark", "latest").join(seen, on="senderName", how="full_outer")
                     .select("senderName",
                             F.greatest("mark", F.col("_max") - F.lit(delay_seconds)).alias("mark"),
                             F.greatest("latest", "_ts").alias("latest")))
        marks = marks.persist()
        tagged = pending.join(marks.select("senderName", "mark"), on="senderName", how="inner")
        to_fold = tagged.where(F.col("secs") <= F.col("mark")).drop("mark")
        still_open = tagged.where(F.col("secs") > F.col("mark")).drop("mark")
        seg = step_lengths(to_fold, ["senderName"], DEVICE_ORDER, with_ends=True)
        seg_last = to_fold.groupBy("senderName").agg(F.max(key).alias("_newKey"))
        base = marks.join(seg, on="senderName", how="left").join(seg_last, on="senderName", how="left")
        if folded is not None:
            base = base.join(folded.select("senderName", F.col("total").alias("_t"), F.col("last").alias("_l"),
                                           F.col("lastKey").alias("_k")), on="senderName", how="left")
            link = distance_3d(F.col("_l.x"), F.col("_l.y"), F.col("_l.z"),
                               F.col("first.x"), F.col("first.y"), F.col("first.z"))
            total = F.coalesce("_t", F.lit(0.0)) + F.coalesce(link, F.lit(0.0)) + F.coalesce("distance", F.lit(0.0))
            last, last_key = F.coalesce("last", "_l"), F.coalesce("_newKey", "_k")
        else:
            total, last, last_key = F.coalesce("distance", F.lit(0.0)), F.col("last"), F.col("_newKey")
        new_folded = base.select("senderName", total.alias("total"), last.alias("last"),
                                 last_key.alias("lastKey"), "mark", "latest").persist()
        new_folded.write.mode("overwrite").parquet(f"{state}/folded/version={batch_id}")
        still_open.write.mode("overwrite").parquet(f"{state}/open/version={batch_id}")
        tail = step_lengths(spark.read.schema(still_open.schema).parquet(f"{state}/open/version={batch_id}"), ["senderName"], DEVICE_ORDER, with_ends=True).select(
            "senderName", F.col("distance").alias("_openLen"), F.col("first").alias("_openFirst"))
        out = new_folded.join(tail, on="senderName", how="left")
        bridge = distance_3d(F.col("last.x"), F.col("last.y"), F.col("last.z"),
                             F.col("_openFirst.x"), F.col("_openFirst.y"), F.col("_openFirst.z"))
        changes = (out.join(seen.select("senderName"), on="senderName", how="left_semi")
                   .select("senderName", F.col("latest").alias("timestamp"),
                           (F.col("total") + F.coalesce(bridge, F.lit(0.0))
                            + F.coalesce("_openLen", F.lit(0.0))).alias("distance")))
        _emit(changes, changelog, topic, batch_id)
        new_folded.unpersist()
        marks.unpersist()
        parsed.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batches(handle))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _previous_version(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """The latest version written by a trigger before ``batch_id`` (a retry ignores its own output)."""
    return _previous_state(spark, folder, batch_id)
