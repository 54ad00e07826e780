"""Odd times, letters and counters, all made up for the tests."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from credence.functions.text import tokenize
from credence.operators.ranking import global_position
from credence.schemas import POSTS
from credence.sources.posts import merge_posts


def _one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v")).alias("r")).first().r


def test_lower_casing_and_trailing_space(spark):
    assert _one(spark, "ΟΔΟΣ İ", tokenize) == ["οδοσ", "i"]
    assert _one(spark, "a b \u2028", tokenize)[:2] == ["a", "b"]


def test_positions_over_many_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("id")).repartition(7)
    assert global_position(rows, [(F.col("id"), False)]).where("rank != 4999 - id").isEmpty()
