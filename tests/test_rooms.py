"""Room from scan: held-out accuracy on later messages, predictions only of rooms seen in training, and a
saved model that scores the same after loading."""

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.conftest import data_root
from wayline.operators import rooms
from wayline.plans.rooms import KEY, room_from_scan

CUT_AT = datetime(2025, 3, 22, tzinfo=timezone.utc)


def cut():
    return F.lit(CUT_AT)


def test_held_out_accuracy_and_labels(spark):
    tables = f"{data_root()}/sf0.01"
    messages = spark.read.parquet(f"{tables}/sensor_messages.parquet")
    predicted = room_from_scan(spark, tables)
    test = messages.where((F.col("timestampKafkaIn") >= cut()) & (F.size("wifiData") > 0)).dropDuplicates(KEY)
    assert predicted.count() == test.count() == predicted.select(*KEY).distinct().count()
    truth = test.select(*KEY, rooms.room_label("location").alias("label"))
    accuracy = (predicted.join(truth, KEY).agg(F.avg((F.col("room") == F.col("label")).cast("double"))).first()[0])
    assert accuracy >= 0.35
    seen = (messages.where((F.col("timestampKafkaIn") < cut()) & (F.size("wifiData") > 0))
            .select(rooms.room_label("location").alias("room")).distinct())
    assert predicted.join(seen, "room", "left_anti").count() == 0


def test_saved_model_scores_the_same(spark, tmp_path):
    messages = spark.read.parquet(f"{data_root()}/odd/sensor_messages.parquet").where(F.size("wifiData") > 0)
    train, test = messages.where(F.col("timestampKafkaIn") < cut()), messages.where(F.col("timestampKafkaIn") >= cut())
    model = rooms.fit(train)
    model.save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    a = rooms.predict(model, test.dropDuplicates(KEY), KEY)
    b = rooms.predict(again, test.dropDuplicates(KEY), KEY)
    assert sorted(a.collect()) == sorted(b.collect())


def test_scoring_neither_joins_nor_shuffles(spark, capsys):
    rows = [(1, "Lab ", {"a": -40, "b": -70}), (2, "hall", {"c": -50}), (3, "hall", {"c": -52, "a": -90})]
    scans = spark.createDataFrame(rows, "id int, location string, wifiData map<string,int>")
    found = rooms.predict(rooms.fit(scans), scans, ["id"])
    assert {r.id: r.room for r in found.collect()} == {1: "lab", 2: "hall", 3: "hall"}
    found.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan


def test_scans_without_measurements_or_training_rows(spark):
    schema = "id int, location string, wifiData map<string,int>"
    train = spark.createDataFrame([(1, "hall", {"c": -50}), (2, "hall", {"c": -51}), (3, "lab", {"a": -40}), (4, None, {"a": -40}), (5, "lab", None)], schema)
    odd = spark.createDataFrame([(1, None, {"c": 0}), (2, None, {"z": -60}), (3, None, None), (4, None, {"a": None})], schema)
    assert {r.room for r in rooms.predict(rooms.fit(train), odd, ["id"]).collect()} == {"hall"}
    assert rooms.fit(train.limit(0)) is None
    assert [r.room for r in rooms.predict(None, odd, ["id"]).collect()] == [None] * 4
