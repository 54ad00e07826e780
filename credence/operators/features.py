"""Feature tables: the twenty numeric features of posts and of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.functions.features import FEATURES, compat_feature_columns, feature_columns
from credence.functions.labels import clean_label, label_index


def extract_features(posts: DataFrame, compat: bool = False) -> DataFrame:
    """``id`` and the twenty features of each row in the store layout, one select."""
    cols = compat_feature_columns() if compat else feature_columns()
    return posts.select("id", *[c.alias(n) for n, c in cols.items()])


def split_labelled(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid labelled rows (with ``label`` 1/0) and the quarantine of the rest.

    Each vote is its own row, so copies of a post stay.  A label is valid when,
    trimmed and ignoring case, it reads 'verified' or 'unverified'.
    """
    marked = training.withColumn("label", label_index(F.col("labelS")))
    valid = marked.where(F.col("label").isNotNull())
    bad = marked.where(F.col("label").isNull()).drop("label") \
        .withColumn("reason", F.lit("label is neither 'verified' nor 'unverified'"))
    return valid, bad


def load_training(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated labelled rows (id, fetched_at, full_text, clean labelS, label) and a quarantine."""
    valid, bad = split_labelled(training)
    return valid.select("id", "fetched_at", "full_text", clean_label(F.col("labelS")).alias("labelS"),
                        F.col("label").cast("int").alias("label")), bad


def training_features(valid: DataFrame) -> DataFrame:
    """Features and numeric label of every valid labelled row (store layout in)."""
    cols = feature_columns()
    return valid.select("id", "fetched_at", F.col("label").cast("double").alias("label"),
                        *[c.alias(n) for n, c in cols.items()])


__all__ = ["FEATURES", "extract_features", "split_labelled", "load_training",
           "training_features"]
