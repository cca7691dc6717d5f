"""Streaming jobs over the landed messages and the raw topics, each drained to the end of its input.

Every run uses a fresh folder under the cluster's shared root (``spark.checkpoint.dir``) for its sinks,
stores and checkpoints, and returns what its sink holds after the input has been consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.operators.poses import pose_table
from wayline.plans.layout import Layout
from wayline.session import work_dir
from wayline.sources.tables import stream_table
from wayline.streaming import signal as st
from wayline.streaming import text as stt
from wayline.streaming import trajectory as sd
from wayline.streaming.changelog import columns_of, read_changelog, run_to_end

MESSAGES = "sensor_messages"


def _layout(spark: SparkSession, name: str) -> Layout:
    return Layout(work_dir(spark, name))


def stream_wifi_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics kept current over the message stream; the final state of the changelog."""
    lay = _layout(spark, "stream-wifi-stats")
    q = st.start_stats(stream_table(spark, tables_dir, MESSAGES), lay.store("wifiStats"), lay.checkpoint("wifiStats"),
                       lay.topic("wifiStats"))
    run_to_end(q)
    return st.current_stats(spark, lay.store("wifiStats"))


def stream_wifi_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything the per-message readings feed emits."""
    lay = _layout(spark, "stream-wifi-readings")
    rows = st.readings_feed(stream_table(spark, tables_dir, MESSAGES))
    run_to_end(st.start_feed(rows, lay.store("wifiData"), lay.checkpoint("wifiData"), lay.topic("wifiData")))
    return read_changelog(spark, lay.store("wifiData"), columns_of(rows)).drop("batchId")


def stream_odometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything the per-pose odometry feed emits."""
    lay = _layout(spark, "stream-odometry")
    rows = pose_table(stream_table(spark, tables_dir, MESSAGES))
    run_to_end(st.start_feed(rows, lay.store("odomClean"), lay.checkpoint("odomClean"), lay.topic("odomClean")))
    return read_changelog(spark, lay.store("odomClean"), columns_of(rows)).drop("batchId")


def stream_path_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distance kept current; the last changelog row per robot."""
    lay = _layout(spark, "stream-path-distance")
    q = sd.start_exact_distance(stream_table(spark, tables_dir, MESSAGES), lay.store("exactDistance"),
                                lay.store("odomDist"), lay.checkpoint("odomDist"), lay.topic("odomDist"))
    run_to_end(q)
    return sd.current_distance(spark, lay.store("odomDist"))


def stream_path_distance_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-order distance kept current with constant state per robot."""
    lay = _layout(spark, "stream-path-distance-arrival")
    q = sd.start_arrival_distance(stream_table(spark, tables_dir, MESSAGES), lay.store("arrivalState"),
                                  lay.store("odomDist"), lay.checkpoint("odomDist"), lay.topic("odomDist"))
    run_to_end(q)
    return sd.current_distance(spark, lay.store("odomDist"))


def stream_path_distance_bounded(spark: SparkSession, tables_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Distance kept current with a lateness bound on device time (state bounded by the delay)."""
    lay = _layout(spark, "stream-path-distance-bounded")
    q = sd.start_bounded_distance(stream_table(spark, tables_dir, MESSAGES), lay.store("bounded"),
                                  lay.store("odomDist"), lay.checkpoint("odomDist"), delay_seconds,
                                  lay.topic("odomDist"))
    run_to_end(q)
    return sd.current_distance(spark, lay.store("odomDist"))


def stream_running_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored running values after the whole stream was read."""
    lay = _layout(spark, "stream-running-average")
    q = st.start_running_average(stream_table(spark, tables_dir, MESSAGES), lay.store("running"), lay.checkpoint("running"))
    run_to_end(q)
    return st.current_running_average(spark, lay.store("running"))


def stream_windowed_wifi_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 10-second windows emitted behind a 5-second watermark."""
    lay = _layout(spark, "stream-windowed-wifi-stats")
    q = st.start_windowed_stats(stream_table(spark, tables_dir, MESSAGES), lay.view("windowedStats"),
                                lay.checkpoint("windowedStats"))
    run_to_end(q)
    return spark.read.parquet(lay.view("windowedStats"))


def stream_wifi_signal_trend(spark: SparkSession, tables_dir: str, size: str = "1 hour", slide: str = "10 minutes",
                             delay: str = "5 seconds") -> DataFrame:
    """Smoothed signal per robot in overlapping windows, each emitted once when the watermark passes its end."""
    lay = _layout(spark, "stream-wifi-signal-trend")
    run_to_end(st.start_windowed_stats(stream_table(spark, tables_dir, MESSAGES), lay.view("signalTrend"), lay.checkpoint("signalTrend"),
                                       size, delay, slide=slide, by=["senderName"]))
    return spark.read.parquet(lay.view("signalTrend"))


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed word counts of the text topic behind a 30-second watermark."""
    lay = _layout(spark, "stream-word-count")
    q = stt.start_word_count(stream_table(spark, tables_dir, "text_lines"), lay.store("wordCount"),
                             lay.checkpoint("wordCount"), lay.topic("wordCount"))
    run_to_end(q)
    return read_changelog(spark, lay.store("wordCount"), "value string, timestamp timestamp, count long").drop("batchId")
