"""Percent rank without a global window equals Spark's percent_rank; deciles fold the top."""

from __future__ import annotations

import random
from pyspark.sql import functions as F

from stationrank.functions.scores import decile_bucket


def test_decile_bucket_keeps_null(spark):
    df = spark.createDataFrame([(None,), (1.0,), (0.99,), (0.3333333333333333,)], "p double")
    assert [r[0] for r in df.select(decile_bucket(F.col("p"))).collect()] == [None, 9, 9, 3]
