"""Prepare a text corpus for training: five stages, each working on all that the one before kept.

``run(spark, folder)`` reads the tables in ``folder``; each stage's result is written to the
shared work folder and read back, so a lost executor never costs more than its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credence.llm import decontamination, mixing, near_duplicates, quality, sharding
from credence.session import materialize, table_path


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier, trained on the labelled ones, doesn't reject."""
    model = quality.train_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")), held_out=None)
    return quality.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stems from benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents so that each source has its share of the words."""
    return mixing.mix_documents(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Say which of 64 shards each document belongs to."""
    return sharding.place_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
