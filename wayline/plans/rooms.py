"""Rooms and positions from scans: fit on messages before a cut time, save the model, and apply it to later messages."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators import floor, rooms
from wayline.session import work_dir
from wayline.sources.tables import read_table

KEY = ["kafkaPartition", "kafkaOffset"]


def room_from_scan(spark: SparkSession, tables_dir: str, cut: str = "2025-03-22T00:00:00Z") -> DataFrame:
    """Predicted room of every message at or after ``cut`` with a non-empty scan, by its scan alone."""
    when = F.lit(datetime.fromisoformat(cut.replace("Z", "+00:00")).astimezone(timezone.utc))
    messages = read_table(spark, tables_dir, "sensor_messages").where(F.size("wifiData") > 0)
    train = messages.where(F.col("timestampKafkaIn") < when)
    test = messages.where(F.col("timestampKafkaIn") >= when).dropDuplicates(KEY)
    model = rooms.fit(train)
    if model is None:
        return rooms.predict(None, test, KEY)
    path = work_dir(spark, "room-model") + "/model"
    model.save(path)
    return rooms.predict(PipelineModel.load(path), test, KEY)


def position_from_scan(spark: SparkSession, tables_dir: str, cut: str = "2025-03-22T00:00:00Z") -> DataFrame:
    """Estimated place on the floor of every message at or after ``cut`` with a non-empty scan, by its scan alone."""
    when = F.lit(datetime.fromisoformat(cut.replace("Z", "+00:00")).astimezone(timezone.utc))
    messages = read_table(spark, tables_dir, "sensor_messages").where(F.size("wifiData") > 0).dropDuplicates(KEY)
    later = messages.where(F.col("timestampKafkaIn") >= when)
    model = floor.fit(messages.where(F.col("timestampKafkaIn") < when))
    if model is None:
        return floor.locate(None, later, KEY)
    path = work_dir(spark, "floor-model") + "/model"
    model.save(path)
    return floor.locate(PipelineModel.load(path), later, KEY)
