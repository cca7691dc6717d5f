"""Positions from scans: error on later messages, and odd scans."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.test_operators import pose
from wayline.operators import floor
from wayline.plans.rooms import KEY, position_from_scan

CUT = datetime(2025, 3, 22, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_later_messages_are_placed_once_each_and_closely(spark, folder):
    tables = f"{data_root()}/{folder}"
    later = spark.read.parquet(f"{tables}/sensor_messages.parquet").where((F.col("timestampKafkaIn") >= F.lit(CUT)) & (F.size("wifiData") > 0)).dropDuplicates(KEY)
    found = position_from_scan(spark, tables).cache()
    assert found.count() == later.count() == found.select(*KEY).distinct().count()
    assert found.where("x is null or y is null or isnan(x) or isnan(y)").count() == 0
    truth = floor.last_positions(later, KEY).toDF(*KEY, "trueX", "trueY")
    error = found.join(truth, KEY).select(F.median(F.hypot(F.col("x") - F.col("trueX"), F.col("y") - F.col("trueY")))).first()[0]
    assert error <= 5


def test_scans_without_known_access_points_get_the_mean_place_and_bad_poses_teach_nothing(spark):
    schema = "id int, odomData array<string>, wifiData map<string,int>"
    at = lambda x, y, secs=9: pose(1, secs, x, y, 0.0)
    train = spark.createDataFrame([(1, [at(1.0, 1.0), at(90.0, 9.0, 5)], {"a": -40}), (2, [at(-3.0, 6.0), "no pose"], {"b": -40}),
                                   (3, [at("NaN", 1.0)], {"a": -40}), (4, None, {"a": -40}), (5, [at(1.0, 1.0)], None)], schema)
    odd = spark.createDataFrame([(1, None, {"a": -40}), (2, None, {"z": -60}), (3, None, None), (4, None, {"a": -35})], schema)
    found = {r.id: (r.x, r.y) for r in floor.locate(floor.fit(train), odd, ["id"]).collect()}
    assert found[2] == found[3] == pytest.approx((0.0, 5.0))
    assert found[1] == found[4] and found[1] == pytest.approx((2.5, 2.5), abs=0.01)
    assert floor.fit(train.limit(0)) is None
    assert {(r.x, r.y) for r in floor.locate(None, odd, ["id"]).collect()} == {(None, None)}
