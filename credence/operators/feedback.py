"""Reader votes: resolve each vote into a label and attach it to its whole post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.functions.labels import resolve_vote
from credence.session import materialize, sized
from credence.sources.posts import latest_captures


def resolve_feedback(feedback: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(resolved votes, quarantine).

    Votes are counted once per feedback_id.  A vote with a NULL prediction or
    change cannot be resolved and goes to the quarantine.  Several votes on one
    post each give a row, even when they conflict.
    """
    votes = feedback.dropDuplicates(["feedback_id"]) \
        .withColumn("labelS", resolve_vote(F.col("prediction"), F.col("change")))
    resolved = votes.where(F.col("labelS").isNotNull()).select("feedback_id", "post_id", "labelS")
    bad = votes.where(F.col("labelS").isNull()).select(
        "feedback_id", "post_id", "prediction", "change", "ts",
        F.lit("prediction or change is missing").alias("reason"))
    return resolved, bad


def join_posts(resolved: DataFrame, current: DataFrame) -> DataFrame:
    """Resolved votes left-joined to their current post (store layout), keyed by post id.

    A post with many votes repeats once per vote; votes on posts missing from
    the store keep NULL post columns.
    """
    return resolved.join(current.withColumnRenamed("id", "post_id"), "post_id", "left")


def split_attached(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(votes with their post, votes whose post is not in the store) from :func:`join_posts`."""
    known = joined.where(F.col("fetched_at").isNotNull()).withColumnRenamed("post_id", "id")
    unknown = joined.where(F.col("fetched_at").isNull()).select("feedback_id", "post_id", "labelS")
    return known, unknown


def attach_posts(resolved: DataFrame, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(votes joined to their current post, votes whose post is not in the store).

    Votes on unknown posts are kept aside for a later run rather than dropped.
    """
    return split_attached(join_posts(resolved, current))


def attach_to_store(resolved: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As :func:`attach_posts`, but only posts that received votes are reduced to their latest capture."""
    resolved = materialize(resolved)
    voted = sized(resolved.select(F.col("post_id").alias("id")).distinct())
    return split_attached(materialize(join_posts(resolved, latest_captures(posts.join(voted, "id", "left_semi")))))
