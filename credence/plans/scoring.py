"""Scoring jobs: one pinned model version scores search results, the store or requests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credence import schemas
from credence.functions.features import FEATURE_FIELDS
from credence.operators import search as S
from credence.operators.features import split_labelled
from credence.plans.models import CredibilityModel, fit_model, load_model, prepare, save_model, score
from credence.session import materialize, sized, workspace
from credence.sources.posts import POST_FIELDS, latest_captures
from credence.sources.log import add_entry, entries
from credence.sources.tables import latest_version, new_version, write_version

SEARCH_FEATURE_SET = 9
SERVED = "spark.credence.served"


def train_search_model(spark: SparkSession, training: DataFrame, root: str | None = None) -> CredibilityModel:
    """Fit the search model (tree on feature set 9, all valid labelled rows), save it and
    load the saved version back, so every job scores with a persisted version."""
    valid, _ = split_labelled(training)
    prepared = materialize(prepare(valid))
    model = save_model(spark, fit_model(prepared, SEARCH_FEATURE_SET, "tree"), root)
    return load_model(spark, model.path)


def training_fingerprint(spark: SparkSession, training_path: str) -> str:
    """Identity of the labelled data: its files' paths, sizes and modification times.

    Read through Spark's binary-file source with only metadata columns, so no
    file content is loaded.
    """
    files = (spark.read.format("binaryFile").load(training_path)
             .select("path", "length", "modificationTime").orderBy("path").collect())
    text = "|".join(f"{r['path']}:{r['length']}:{r['modificationTime']}" for r in files)
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def serve_version(spark: SparkSession, root: str, path: str) -> None:
    """Make the saved model in ``path`` the served one of folder ``root``, for all that read it from now on.

    The choice is one new entry in a log: until it is complete, the earlier version is served, and saved models stay untouched.
    """
    load_model(spark, path)
    add_entry(spark, root, {"path": path, "token": new_version()})


def served_version(spark: SparkSession, root: str | None) -> str | None:
    """Path of the model that is served in folder ``root``, or None."""
    chosen = entries(spark, root) if root else []
    return chosen[-1]["path"] if chosen else None


def search_model(spark: SparkSession, training_path: str) -> CredibilityModel:
    """The newest saved search model for this labelled data, fitted and saved first if none exists.

    Versions live under the shared folder keyed by the data's fingerprint, so
    every scoring job pins one saved version and changed data gets a new fit.  Where the
    session setting ``spark.credence.served`` names a folder in which a version is served, that one is used instead.
    """
    served = served_version(spark, spark.conf.get(SERVED, None))
    if served is not None:
        return load_model(spark, served)
    root = f"{workspace(spark)}/models/search/{training_fingerprint(spark, training_path)}"
    path = latest_version(spark, root, marker="manifest/_SUCCESS")
    if path is not None:
        return load_model(spark, path)
    training = spark.read.schema(schemas.TRAINING).parquet(training_path)
    return train_search_model(spark, training, root)


def score_search(spark: SparkSession, posts: DataFrame, model: CredibilityModel, query: str = "power outage",
                 setting: str = "top", pages: int = 1) -> DataFrame:
    """Search, page, drop retweets, then score and explain each shown result.

    Only the first ``pages`` pages are ranked (a bounded top-k), and only those
    results have their features extracted and scored.
    """
    top = S.top_results(posts, query, setting, S.PAGE_SIZE * pages)
    shown = top.where(~S.is_retweet()).withColumn("page", (F.col("rank") / S.PAGE_SIZE).cast("int"))
    numbered = shown.withColumn("ordinal", (F.row_number().over(Window.orderBy("rank")) - 1).cast("int"))
    scored = score(spark, model, numbered, keep=["page", "ordinal"])
    return scored.select("page", "ordinal", "id", "verdict", "explanation").orderBy("ordinal")


def score_store(spark: SparkSession, posts: DataFrame, model: CredibilityModel) -> DataFrame:
    """Score and explain every current post: id, prediction, probability, verdict, explanation."""
    scored = score(spark, model, latest_captures(posts, columns=FEATURE_FIELDS))
    return scored.select("id", "prediction", F.col("score").alias("probability"), "verdict", "explanation")


def write_scores(spark: SparkSession, scored: DataFrame, model: CredibilityModel, root: str) -> str:
    """Write a scores table stamped with the model version that produced it."""
    out = scored.select("id", F.lit(model.version).alias("model_version"), "prediction", "verdict", "explanation")
    return write_version(out, root)


def undelivered_posts(posts: DataFrame, cutoff: str) -> DataFrame:
    """Current posts whose id had no capture fetched at or before ``cutoff``.

    Any capture up to the cutoff marks the id as delivered, so later captures of
    delivered posts are not rescored.  The reduction to the latest capture finds these ids
    on its way; of a capture up to the cutoff, it moves no more than the id and the time.
    """
    fields = [c for c in POST_FIELDS if c == "fetched_at" or c in FEATURE_FIELDS]
    # Posts without an id are never known to be delivered.
    delivered = F.coalesce(F.col("id").isNotNull() & (F.col("fetched_at") <= F.lit(cutoff).cast("timestamp_ntz")), F.lit(False))
    captures = posts.select("id", F.col("fetched_at").alias("_at"), delivered.alias("_delivered"), F.when(~delivered, F.struct(*fields)).alias("p"))
    latest = captures.groupBy("id").agg(F.max("_delivered").alias("_delivered"), F.max_by("p", "_at").alias("p"))
    return latest.where(~F.col("_delivered")).select("id", "p.*")


def score_ids(spark: SparkSession, posts: DataFrame, ids: DataFrame, model: CredibilityModel) -> DataFrame:
    """Score and explain the current posts with these ids, each once: id, verdict, explanation."""
    wanted = posts.join(sized(ids.distinct()), "id", "left_semi")
    return score(spark, model, latest_captures(wanted, columns=FEATURE_FIELDS)).select("id", "verdict", "explanation")


def score_requests(spark: SparkSession, current_flat: DataFrame, posts: DataFrame, requests: DataFrame,
                   model: CredibilityModel) -> DataFrame:
    """Every logged request answered with its shown results, each scored and explained.

    Each distinct shown post is scored once and joined back, so one post gets
    the same verdict in every request.
    """
    shown = materialize(S.session_results(current_flat, requests))
    return shown.join(score_ids(spark, posts, shown.select("id"), model), "id").select("request_id", "session_id", "page", "ordinal", "id",
                                           "verdict", "explanation")
