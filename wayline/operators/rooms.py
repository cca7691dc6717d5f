"""Naming a robot's room from its Wi-Fi scan: a naive Bayes classifier over what a scan heard.

A scan becomes a few words, one for each access point with the band its signal falls in, hashed into a sparse vector
of fixed length. Fitting counts, for each room, how often each word was heard: one aggregation whose result has a
row per room. The model scores every scan where it lies, without a join or shuffle. A scan that heard nothing known
gets the most common training room.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scan values outside (SENTINEL_LOW, 0) are device sentinels, not measurements.
SENTINEL_LOW = -127


def room_label(location: Column | str) -> Column:
    """Room labels compared without surrounding white space and case."""
    location = F.col(location) if isinstance(location, str) else location
    return F.lower(F.trim(location))


def measured(signal: Column) -> Column:
    """Whether a scan value is a real measurement."""
    return (signal > SENTINEL_LOW) & (signal < 0)


def scan_entries(messages: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (message, access point) with a real measurement."""
    entries = messages.select(*keys, F.explode("wifiData").alias("ap", "signal"))
    return entries.where(measured(F.col("signal"))).withColumn("signal", F.col("signal").cast("double"))


def scan_words(scan: Column | str, band: int = 6) -> Column:
    """The access points of a scan, each with the band of ``band`` dBm that its signal falls in."""
    heard = F.filter(F.map_entries(scan), lambda e: measured(e["value"]))
    return F.transform(heard, lambda e: F.concat_ws(" ", e["key"], F.floor(e["value"] / F.lit(band)).cast("string")))


def fit(train: DataFrame, features: int = 1 << 14) -> PipelineModel | None:
    """Fit on labelled messages (``location`` is the label); None if no message has both a label and a scan.

    ``features`` is the length of the hashed vector. The model holds one number for each room and feature.
    """
    labelled = train.select(room_label("location").alias("label"), scan_words("wifiData").alias("words")).dropna()
    if labelled.isEmpty():
        return None
    labels = StringIndexer(inputCol="label", outputCol="labelIndex", handleInvalid="skip").fit(labelled)
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=features),
        NaiveBayes(labelCol="labelIndex", featuresCol="features", predictionCol="roomIndex", smoothing=0.1),
        IndexToString(inputCol="roomIndex", outputCol="room", labels=labels.labels),
    ]).fit(labels.transform(labelled))


def predict(model: PipelineModel | None, messages: DataFrame, key: list[str]) -> DataFrame:
    """The likeliest room of each message's scan (``key`` + ``room``); NULL without a model."""
    scans = messages.select(*key, F.coalesce(scan_words("wifiData"), F.array().cast("array<string>")).alias("words"))
    if model is None:
        return scans.select(*key, F.lit(None).cast("string").alias("room"))
    return model.transform(scans).select(*key, "room")
