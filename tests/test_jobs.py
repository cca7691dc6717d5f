"""The two end-to-end jobs: every output written, restarts and reruns change nothing."""

import glob

from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.frames import assert_same_rows
from wayline.operators import signal, trajectory
from wayline.operators.poses import pose_table
from wayline.plans.jobs import VIEWS, run_batch_layer, start_speed_layer
from wayline.plans.layout import Layout
from wayline.schemas import SENSOR_MESSAGE
from wayline.sources.archive import read_archive, read_view
from wayline.streaming import signal as st
from wayline.streaming import trajectory as sd
from wayline.streaming.changelog import run_to_end


def landing(spark):
    return (spark.readStream.schema(SENSOR_MESSAGE).option("pathGlobFilter", "sensor_messages.parquet")
            .parquet(f"{data_root()}/odd"))


def test_speed_layer_writes_every_output_and_restarts_cleanly(spark, tmp_path):
    messages = spark.read.parquet(f"{data_root()}/odd/sensor_messages.parquet")
    lay = Layout(str(tmp_path), "site-t")
    for q in start_speed_layer(landing(spark), lay):
        run_to_end(q)
    snapshot = {p: sorted(glob.glob(f"{p}/**/*.parquet", recursive=True))
                for p in (lay.archive, lay.store("wifiStats"), lay.store("odomDist"))}
    for q in start_speed_layer(landing(spark), lay):  # restart: nothing new to read
        run_to_end(q)
    for p, files in snapshot.items():
        assert sorted(glob.glob(f"{p}/**/*.parquet", recursive=True)) == files
    assert read_archive(spark, lay.archive).count() == messages.count()
    assert spark.read.parquet(lay.store("wifiData")).count() == messages.count()
    assert spark.read.parquet(lay.store("odomClean")).count() == pose_table(messages).count()
    for view in ("wifiData", "odomClean", "wifiStats", "odomDist"):
        assert glob.glob(f"{lay.topic(view).folder}/batch=*/part-*"), view
        assert lay.topic(view).name == f"site-t-{view}"
    assert_same_rows(st.current_stats(spark, lay.store("wifiStats")), signal.wifi_stats(messages).toArrow())
    assert_same_rows(sd.current_distance(spark, lay.store("odomDist")), trajectory.path_distance(messages).toArrow())


def test_batch_layer_rerun_adds_nothing_and_replaces_views(spark, tmp_path):
    messages = spark.read.parquet(f"{data_root()}/odd/sensor_messages.parquet")
    lay = Layout(str(tmp_path), "site-t")
    first = run_batch_layer(spark, landing(spark), lay, fmt="parquet")
    archived = sorted(glob.glob(f"{lay.archive}/*.parquet"))
    second = run_batch_layer(spark, landing(spark), lay, fmt="parquet")
    assert first == second and set(first) == set(VIEWS)
    assert sorted(glob.glob(f"{lay.archive}/*.parquet")) == archived
    assert read_view(spark, first["wifiData"], "parquet").count() == messages.count()
    assert read_view(spark, first["lastSeen"], "parquet").first()[0] == messages.agg(F.max("timestampKafkaIn")).first()[0]
    assert_same_rows(read_view(spark, first["odomDist"], "parquet"), trajectory.path_distance(messages).toArrow())
    # both runs are kept; readers see the newest
    assert len(glob.glob(f"{first['odomDist']}/run=*")) == 2
