"""The two end-to-end jobs of a deployment.

* Speed layer: one message stream fans out to the archive, the per-message readings feed, the per-pose
  odometry feed, the statistics changelog and the distance changelog. Each output is its own streaming
  query with its own checkpoint, so each restarts where it stopped without loss or double counting.
* Batch layer: compacts newly landed messages into the archive, then rebuilds every batch view from the
  whole archive (high-water mark, readings, statistics, poses, distance), replacing the previous views.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.functions.avro import with_datum
from wayline.functions.pose import valid_point
from wayline.operators import messages as msg_ops
from wayline.operators import signal as sig_ops
from wayline.operators import trajectory as traj_ops
from wayline.operators.poses import pose_table
from wayline.plans.layout import Layout
from wayline.schemas import MESSAGE_JSON, SENSOR_MESSAGE
from wayline.session import work_dir
from wayline.sources import archive
from wayline.sources.feeds import decode_messages, flatten_messages
from wayline.sources.tables import stream_table
from wayline.sources.topics import read_topic
from wayline.streaming import signal as st
from wayline.streaming import trajectory as sd
from wayline.streaming.changelog import BATCH, batches, read_changelog, run_to_end, write_batch

VIEWS = ("lastSeen", "wifiData", "wifiStats", "odomClean", "odomDist")
# About how many poses of one robot a task takes when its clock stands still.
POSES_PER_TASK = 1 << 17


def start_speed_layer(messages: DataFrame, layout: Layout, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start every output of the speed layer on a stream of decoded messages."""
    trig = trigger or {"availableNow": True}
    return [
        archive.land_messages(messages, layout.archive, layout.checkpoint("archive"), trigger=trig),
        st.start_feed(st.readings_feed(messages), layout.store("wifiData"), layout.checkpoint("wifiData"),
                      layout.topic("wifiData"), trig),
        st.start_feed(pose_table(messages), layout.store("odomClean"), layout.checkpoint("odomClean"),
                      layout.topic("odomClean"), trig),
        st.start_stats(messages, layout.store("wifiStats"), layout.checkpoint("wifiStats"), layout.topic("wifiStats"),
                       trig),
        sd.start_exact_distance(messages, layout.store("exactDistance"), layout.store("odomDist"),
                                layout.checkpoint("odomDist"), layout.topic("odomDist"), trig),
    ]


def start_speed_layer_from_topic(records: DataFrame, layout: Layout, trigger: dict | None = None
                                 ) -> list[StreamingQuery]:
    """The speed layer fed by raw topic records: undecodable records go to a quarantine table."""
    trig = trigger or {"availableNow": True}
    decoded = decode_messages(records)
    quarantine = (decoded.where(~F.col("decoded"))
                  .select("topic", "partition", "offset", F.col("timestampKafkaIn").alias("timestamp"), "value")
                  .writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", layout.checkpoint("quarantine")).trigger(**trig)
                  .start(layout.view("quarantine")))
    messages = decoded.where("decoded").select(
        "timestampKafkaIn", F.col("partition").alias("kafkaPartition"), F.col("offset").alias("kafkaOffset"),
        "senderName", "location", "findTimestamp", "odomData", "wifiData")
    return [quarantine, *start_speed_layer(messages, layout, trig)]


def start_avro_ingest(records: DataFrame, layout: Layout, trigger: dict | None = None) -> StreamingQuery:
    """Land the messages of a topic with Avro payloads; records that do not decode go to a quarantine table.

    Each trigger writes both tables into folders of its own, which a retried trigger replaces. It decodes its records for each
    of them: decoded messages are many times as large as the topic's files, too large to hold in between.
    """
    def handle(df: DataFrame, batch_id: int) -> None:
        decoded = with_datum(df.select("partition", "offset", "timestamp", "value"), "value", MESSAGE_JSON, "message")
        landed = decoded.where(F.col("message").isNotNull())
        write_batch(flatten_messages(landed, keep={"partition": "kafkaPartition", "offset": "kafkaOffset"}), layout.archive, batch_id)
        write_batch(decoded.where(F.col("message").isNull()).drop("message"), layout.view("quarantine"), batch_id)

    return (records.writeStream.option("checkpointLocation", layout.checkpoint("avro")).foreachBatch(batches(handle))
            .trigger(**(trigger or {"availableNow": True})).start())


def ingest_avro_topic(spark: SparkSession, layout: Layout, topic: str = "sensor", max_per_trigger: int | None = None) -> DataFrame:
    """Land all that a topic with Avro payloads holds by now; return the archive."""
    run_to_end(start_avro_ingest(read_topic(spark, layout.topic(topic), max_per_trigger), layout))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SENSOR_MESSAGE)
    return read_changelog(spark, layout.archive, columns).drop(BATCH)


def speed_layer(spark: SparkSession, tables_dir: str, deployment: str = "site-a") -> DataFrame:
    """Run the speed layer over the landed messages as a stream; return the final statistics."""
    layout = Layout(work_dir(spark, "speed-layer"), deployment)
    for q in start_speed_layer(stream_table(spark, tables_dir, "sensor_messages"), layout):
        run_to_end(q)
    return st.current_stats(spark, layout.store("wifiStats"))


def speed_layer_from_topic(spark: SparkSession, tables_dir: str, deployment: str = "site-a") -> DataFrame:
    """Run the speed layer from the raw sensor topic of the deployment; return the final statistics."""
    layout = Layout(work_dir(spark, "speed-layer-topic"), deployment)
    records = stream_table(spark, tables_dir, "message_feed").where(F.col("topic") == f"{deployment}-sensor")
    for q in start_speed_layer_from_topic(records, layout):
        run_to_end(q)
    return st.current_stats(spark, layout.store("wifiStats"))


def run_batch_layer(spark: SparkSession, landing: DataFrame, layout: Layout, fmt: str = "json") -> dict[str, str]:
    """Compact, then rebuild every batch view from the whole archive. Returns the view paths.

    Each view is one job over the archive, pruned to the columns it needs. Distances come from the pose view just
    written, so pose text is parsed once, and a robot whose clock stands still is spread over many tasks.
    All views of one run share a run id, and readers (``read_view``) see the newest run of each view.
    """
    run_to_end(archive.compact_archive(spark, landing, layout.archive, layout.checkpoint("compact")))
    messages = archive.read_archive(spark, layout.archive, schema=SENSOR_MESSAGE)
    paths = {v: layout.view(v) for v in VIEWS}
    run = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    archive.write_view(msg_ops.high_water_mark(messages), paths["lastSeen"], fmt, run)
    archive.write_view(sig_ops.wifi_readings(messages), paths["wifiData"], fmt, run)
    archive.write_view(sig_ops.wifi_stats(messages), paths["wifiStats"], fmt, run)
    archive.write_view(pose_table(messages), paths["odomClean"], fmt, run)
    poses = archive.read_view(spark, paths["odomClean"], fmt, pose_table(messages).schema).where(valid_point())
    archive.write_view(traj_ops.path_distance_of(poses, traj_ops.DEVICE_ORDER, split_every=POSES_PER_TASK), paths["odomDist"], fmt, run)
    return paths


def batch_layer(spark: SparkSession, tables_dir: str, deployment: str = "site-a", root: str | None = None
                ) -> DataFrame:
    """Run the batch layer on the landed messages; return the distance view.

    ``root`` is where the deployment's archive, views and checkpoints live (default: a fresh folder under
    the shared root); rerunning with the same root compacts only new files and replaces the views.
    """
    layout = Layout(root or work_dir(spark, "batch-layer"), deployment)
    paths = run_batch_layer(spark, stream_table(spark, tables_dir, "sensor_messages"), layout, fmt="parquet")
    return archive.read_view(spark, paths["odomDist"], "parquet")

