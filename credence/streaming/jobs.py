"""Streaming versions of ingesting captures, scoring posts, adding votes, totalling searches and answering readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from credence import schemas
from credence.functions.labels import resolve_vote
from credence.functions.text import normalize_query
from credence.operators import search as S
from credence.operators.feedback import resolve_feedback
from credence.operators.history import load_searches
from credence.plans.models import CredibilityModel, score
from credence.plans.scoring import score_ids
from credence.session import list_dirs, materialize, table_path
from credence.sources.posts import flatten_posts, parse_captures, split_captures


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``source_dir`` with the table's fixed schema."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def stream_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A stream over one table of ``tables_dir``, which may be a single Parquet file or a folder of them."""
    # The braces make the path a pattern: streams accept a single file only as the match of one.
    return read_stream(spark, table_path(tables_dir, f"{{{table}}}"), table)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def feedback_stream(spark: SparkSession, votes: DataFrame, current_flat: DataFrame, sink: str,
                    checkpoint: str, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Add each resolved vote on a known post to a training sink as it arrives.

    A vote delivered twice, in any batches, is kept once (its id is remembered
    in the state store).  Current posts are a static table joined to each
    micro-batch; pass a materialized table so it is not recomputed per batch.
    """
    resolved, _ = resolve_feedback(votes)
    rows = resolved.join(current_flat.withColumnRenamed("id", "post_id"), "post_id") \
        .withColumnRenamed("post_id", "id") \
        .select("feedback_id", *schemas.FLAT_POST_COLUMNS, "labelS")
    writer = rows.writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _run(writer.start(), wait and available_now)


def attach_votes_stream(spark: SparkSession, votes: DataFrame, raw: DataFrame, store: DataFrame, sink: str,
                        checkpoint: str, available_now: bool = True, wait: bool = True) -> list[StreamingQuery]:
    """Add votes to a training sink while votes and raw captures both arrive; a vote may come before its post.

    A vote on a post of ``store`` (one row per post, store layout; best read bucketed by id) is attached at once.
    Any other vote and any new post wait in the state store for each other, however long it takes, so
    state grows with unanswered votes and new posts; one capture is kept of each post.  A vote is attached once, whether it
    or its post comes repeatedly.  Votes without a prediction or change go to ``sink/unusable_votes``, unreadable payloads to
    ``sink/unreadable_posts``, and training rows to ``sink/training``, each by a query with its own checkpoint.
    """
    labelled = votes.withColumn("labelS", resolve_vote(F.col("prediction"), F.col("change")))
    usable = labelled.where(F.col("labelS").isNotNull()).select("feedback_id", "post_id", "labelS")
    arrived, unreadable = split_captures(parse_captures(raw))
    stored = flatten_posts(store).withColumnRenamed("id", "post_id")
    known = stored.select("post_id")
    new = (arrived.drop("capture_id").withColumnRenamed("id", "post_id").join(known, "post_id", "left_anti")
           .dropDuplicates(["post_id"]))
    early = usable.join(known, "post_id", "left_anti")
    attached = usable.join(stored, "post_id").unionByName(early.join(new, "post_id")).dropDuplicates(["feedback_id"])
    results = {
        "training": attached.withColumnRenamed("post_id", "id").select("feedback_id", *schemas.FLAT_POST_COLUMNS, "labelS"),
        "unusable_votes": labelled.where(F.col("labelS").isNull()).drop("labelS").dropDuplicates(["feedback_id"]),
        "unreadable_posts": unreadable,
    }
    started = []
    for name, rows in results.items():
        writer = rows.writeStream.format("parquet").option("path", f"{sink}/{name}") \
            .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        started.append(writer.start())
    return [_run(query, wait and available_now) for query in started]


def ingest_posts_stream(spark: SparkSession, raw: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Parse raw captures continuously into ``sink/posts``, unreadable ones into ``sink/quarantine``.

    Capture ids already seen are remembered in the state store, so a capture
    delivered twice gives one row.  Each micro-batch writes its own folder,
    named by batch id and overwritten on a replay, so a restart after a
    failure never writes a batch twice.
    """
    fresh = raw.dropDuplicates(["capture_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = parse_captures(batch).persist()
        try:
            parsed, bad = split_captures(checked)
            parsed.write.mode("overwrite").parquet(f"{sink}/posts/batch={batch_id}")
            bad.write.mode("overwrite").parquet(f"{sink}/quarantine/batch={batch_id}")
        finally:
            checked.unpersist()

    writer = fresh.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _run(writer.start(), wait and available_now)


def score_stream(spark: SparkSession, captures: DataFrame, model: CredibilityModel, sink: str,
                 checkpoint: str, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Score and explain every distinct capture as it arrives, with one pinned model version.

    The model and its leaf texts are fixed when the query starts; identical
    repeated captures are scored once; late captures are scored like others.
    """
    distinct = captures.dropDuplicates(["id", "fetched_at"])
    out = score(spark, model, distinct, keep=["fetched_at"]) \
        .select("id", "fetched_at", "prediction", "verdict", "explanation")
    writer = out.writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _run(writer.start(), wait and available_now)


def search_counts_stream(spark: SparkSession, history: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Keep per-query search totals current while the history streams in.

    Totals live in the state store.  Each micro-batch writes the full totals
    table to a folder named by its batch id (overwritten on replay); the newest
    folder is the current result.  Late rows count whatever their time.
    """
    typed = load_searches(history).withColumn("query", normalize_query(F.col("query"))) \
        .where(F.length("query") > 0)
    totals = typed.groupBy("query").agg(
        F.sum(F.coalesce("searches", F.lit(0))).cast("long").alias("searches"),
        F.sum(F.coalesce("credible", F.lit(0))).cast("long").alias("credible"),
        F.sum(F.coalesce("uncredible", F.lit(0))).cast("long").alias("uncredible"),
        F.max("recent").alias("last_search"),
        F.count("*").alias("rows"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:012d}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _run(writer.start(), wait and available_now)


def _batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows that micro-batches wrote below ``folder``, with their ``batch``; only those of batches earlier than ``before`` if given."""
    names = [n for n in list_dirs(spark, folder) if before is None or int(n.removeprefix("batch=")) < before]
    if not names:
        return spark.createDataFrame([], f"{schema}, batch long")
    return (spark.read.schema(f"{schema}, batch long").option("basePath", folder)
            .parquet(*[f"{folder}/{name}" for name in names]))


_ANSWERS = "session_id long, request_id long, page int, place int, id long, verdict string, explanation string"
_PLACES = "session_id long, request_id long, page int, size long, before long"


def answer_sessions_stream(spark: SparkSession, requests: DataFrame, current: DataFrame, posts: DataFrame,
                           model: CredibilityModel, sink: str, checkpoint: str, available_now: bool = True,
                           wait: bool = True) -> StreamingQuery:
    """Answer search requests as they arrive, each session numbered on from what it has been shown.

    ``current`` comes from ``search.searchable`` over ``posts``; both and the model stay the same while the query runs.
    Each micro-batch matches and scores only its new requests, and writes their results to ``sink/answers``.
    It then writes to ``sink/places`` how many posts came before each request of the sessions it touched: a late request
    takes its place by page and request_id, and only these small rows are written anew, no answer is.  Request ids are
    remembered in the state store, and each batch has a folder named by its id, overwritten on a replay, so no
    request is lost or answered twice.  Read the result with :func:`session_answers`.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        shown = materialize(S.shown_results(current, materialize(batch)))
        place = (F.row_number().over(Window.partitionBy("request_id").orderBy("rank")) - 1).alias("place")
        answers = shown.select("session_id", "request_id", "page", place, "id").join(score_ids(spark, posts, shown.select("id"), model), "id")
        answers.select("session_id", "request_id", "page", "place", "id", "verdict", "explanation") \
            .write.mode("overwrite").parquet(f"{sink}/answers/batch={batch_id}")
        sizes = shown.groupBy("session_id", "request_id", "page").agg(F.count("*").alias("size"))
        earlier = _batches(spark, f"{sink}/places", _PLACES, before=batch_id).select(sizes.columns).distinct()
        touched = materialize(sizes.unionByName(earlier.join(sizes.select("session_id").distinct(), "session_id", "left_semi")))
        touched.join(S.seen_before(touched), "request_id").select("session_id", "request_id", "page", "size", "before") \
            .write.mode("overwrite").parquet(f"{sink}/places/batch={batch_id}")

    writer = requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _run(writer.start(), wait and available_now)


def session_answers(spark: SparkSession, sink: str) -> DataFrame:
    """What :func:`answer_sessions_stream` has answered so far: request_id, session_id, page, ordinal, id, verdict, explanation."""
    places = _batches(spark, f"{sink}/places", _PLACES).groupBy("request_id").agg(F.max_by("before", "batch").alias("before"))
    return _batches(spark, f"{sink}/answers", _ANSWERS).join(places, "request_id").select(
        "request_id", "session_id", "page", (F.col("before") + F.col("place")).cast("int").alias("ordinal"), "id", "verdict", "explanation")
