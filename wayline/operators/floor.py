"""Where on the floor a robot stands, from its Wi-Fi scan: a naive Bayes classifier over squares of the floor.

A scan becomes the same words as for naming rooms. The model tells how likely each square is, and the estimate is the mean of
the squares' centres, weighted by that. It has a row for each square that robots have visited, so it grows with the building
and not with the messages, and scores every scan where it lies.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.pose import parse_poses, valid_point
from wayline.operators.rooms import scan_words

# Side of a square in metres, width of a signal band in dBm, and the count added to every feature of a square. All three were
# chosen on the last week of the training messages. The count is small as it is added for unused features of the vector too.
SQUARE = 5
BAND = 10
SMOOTHING = 1e-4


def last_positions(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and x, y of each message's latest usable pose; messages without one are left out."""
    stamp, place = lambda p: p["header"]["stamp"], lambda p: p["pose"]["position"]
    points = F.transform(parse_poses("odomData"), lambda p: F.struct(
        stamp(p)["secs"].alias("secs"), stamp(p)["nsecs"].alias("nanoSecs"), *(place(p)[c].alias(c) for c in "xyz")))
    usable = F.filter(points, lambda p: valid_point(*(p[c] for c in ("secs", "nanoSecs", "x", "y", "z"))))
    # explode keeps the parsed pose as one value, which would otherwise be parsed again for each use
    last = messages.select(*keep, F.explode(F.array(F.array_max(usable))).alias("last"))
    return last.where(F.col("last").isNotNull()).select(*keep, "last.x", "last.y")


def fit(train: DataFrame, features: int = 1 << 14) -> PipelineModel | None:
    """Fit on messages with a scan and a usable pose; None if there are none. Infinite positions are left out."""
    finite = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    square = F.concat_ws(" ", F.floor(F.col("x") / SQUARE), F.floor(F.col("y") / SQUARE))
    placed = last_positions(train, ["wifiData"]).where(finite).select(square.alias("square"), scan_words("wifiData", BAND).alias("words")).dropna()
    if placed.isEmpty():
        return None
    squares = StringIndexer(inputCol="square", outputCol="squareIndex").fit(placed)
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=features),
        NaiveBayes(labelCol="squareIndex", featuresCol="features", predictionCol="likeliest", smoothing=SMOOTHING),
        IndexToString(inputCol="likeliest", outputCol="square", labels=squares.labels),
    ]).fit(squares.transform(placed))


def locate(model: PipelineModel | None, messages: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and the estimated x and y in metres of each message, by its scan alone.

    A scan without a measurement gets the mean place of the training messages, and one with unknown access points alone some
    place on the floor. Without a model, x and y are NULL.
    """
    scans = messages.select(*key, F.coalesce(scan_words("wifiData", BAND), F.array().cast("array<string>")).alias("words"))
    if model is None:
        return scans.select(*key, F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    centres = [[(int(i) + 0.5) * SQUARE for i in square.split(" ")] for square in model.stages[-1].getLabels()]

    def mean(axis: int):
        weighted = F.zip_with("likely", F.lit([c[axis] for c in centres]), lambda p, c: p * c)
        return F.aggregate(weighted, F.lit(0.0), lambda total, v: total + v)

    return model.transform(scans).select(*key, vector_to_array("probability").alias("likely")).select(*key, mean(0).alias("x"), mean(1).alias("y"))
