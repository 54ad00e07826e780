"""Streams equal their batch jobs, including after a stop and restart from the checkpoint."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from credence.operators.feedback import attach_posts, resolve_feedback
from credence.operators.search import searchable
from credence.plans import jobs
from credence.plans import models as M
from credence.plans import scoring as SC
from credence.session import materialize
from credence.sources.posts import current_posts, latest_captures, parse_raw_posts
from credence.sources.tables import read_table
from credence.streaming import jobs as ST
from tests.compare import TABLES, data_dir, rows_of_spark


def split_files(src: str, dest: str, parts: int, repeat_first: bool = True) -> list[str]:
    """Write a table as several Parquet files; optionally deliver the first rows twice."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    if repeat_first:
        path = os.path.join(dest, f"part-{parts:03d}.parquet")
        pq.write_table(table.slice(0, max(1, n // 10)), path)
        paths.append(path)
    return paths


def staged(folder: str, name: str, parts: int = 4, repeat_first: bool = True):
    """Source folder holding the first half of the files, and a function adding the rest."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    every = os.path.join(root, "all")
    src = os.path.join(root, "src")
    os.makedirs(every)
    os.makedirs(src)
    files = split_files(os.path.join(folder, f"{name}.parquet"), every, parts, repeat_first)
    half = len(files) // 2

    def move(chunk):
        for f in chunk:
            os.link(f, os.path.join(src, os.path.basename(f)))

    move(files[:half])
    return src, lambda: move(files[half:])


def run_twice(start, add_rest):
    start()
    add_rest()
    start()


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="stream-out-")


def test_feedback_stream_survives_restart(spark, sf001, out):
    src, add_rest = staged(sf001, "feedback")
    posts = read_table(spark, sf001, "posts")
    current = current_posts(posts)
    current.write.parquet(f"{out}/current")
    static = spark.read.parquet(f"{out}/current")
    run_twice(lambda: ST.feedback_stream(spark, ST.read_stream(spark, src, "feedback", files_per_batch=1),
                                         static, f"{out}/sink", f"{out}/ckpt"), add_rest)
    got = spark.read.parquet(f"{out}/sink")
    resolved, _ = resolve_feedback(read_table(spark, sf001, "feedback"))
    known, _ = attach_posts(resolved, latest_captures(posts))
    from credence.sources.posts import flatten_posts
    expected = flatten_posts(known, keep=["feedback_id", "labelS"]).select(*got.columns)
    assert rows_of_spark(got) == rows_of_spark(expected)


def test_ingest_stream_survives_restart(spark, sf001, out):
    src, add_rest = staged(sf001, "raw_posts")
    run_twice(lambda: ST.ingest_posts_stream(spark, ST.read_stream(spark, src, "raw_posts", files_per_batch=1),
                                             f"{out}/sink", f"{out}/ckpt"), add_rest)
    parsed, bad = parse_raw_posts(read_table(spark, sf001, "raw_posts"))
    got = spark.read.parquet(f"{out}/sink/posts").drop("batch")
    assert rows_of_spark(got) == rows_of_spark(parsed.select(*got.columns))
    got_bad = spark.read.parquet(f"{out}/sink/quarantine").drop("batch")
    assert rows_of_spark(got_bad) == rows_of_spark(bad)


def test_score_stream_survives_restart(spark, sf001, out):
    src, add_rest = staged(sf001, "posts")
    model = SC.train_search_model(spark, read_table(spark, sf001, "training"))
    run_twice(lambda: ST.score_stream(spark, ST.read_stream(spark, src, "posts", files_per_batch=1), model,
                                      f"{out}/sink", f"{out}/ckpt"), add_rest)
    got = spark.read.parquet(f"{out}/sink")
    captures = read_table(spark, sf001, "posts").dropDuplicates(["id", "fetched_at"])
    expected = M.score(spark, model, captures, keep=["fetched_at"]).select(*got.columns)
    assert rows_of_spark(got) == rows_of_spark(expected)
    assert got.count() == got.select("id", "fetched_at").distinct().count()


def test_ingest_stream_on_damaged_captures(spark, odd, out):
    src, add_rest = staged(odd, "raw_posts", parts=3)
    run_twice(lambda: ST.ingest_posts_stream(spark, ST.read_stream(spark, src, "raw_posts", files_per_batch=1),
                                             f"{out}/sink", f"{out}/ckpt"), add_rest)
    parsed, bad = parse_raw_posts(read_table(spark, odd, "raw_posts"))
    got = spark.read.parquet(f"{out}/sink/posts").drop("batch")
    assert rows_of_spark(got) == rows_of_spark(parsed.select(*got.columns))
    assert rows_of_spark(spark.read.parquet(f"{out}/sink/quarantine").drop("batch")) == rows_of_spark(bad)


def staged_pair(folder, late, early):
    """Sources of two tables whose rows arrive in opposite order: of one all files at the start, of the other none."""
    (a, rest_a), (b, rest_b) = staged(folder, early, parts=2), staged(folder, late, parts=2)
    rest_a()
    hidden = tempfile.mkdtemp(prefix="stream-src-")

    def release():
        rest_b()
        for name in os.listdir(b):
            os.link(os.path.join(b, name), os.path.join(hidden, name))

    return a, hidden, release


@pytest.mark.parametrize("votes_first", [True, False])
def test_votes_and_posts_wait_for_each_other(spark, sf001, out, votes_first):
    order = ("raw_posts", "feedback") if votes_first else ("feedback", "raw_posts")
    early, late, release = staged_pair(sf001, *order)
    sources = dict(zip(reversed(order), (early, late), strict=True))
    # Without the posts that captures bring too, many votes have to wait.
    raw = read_table(spark, sf001, "raw_posts")
    arriving = parse_raw_posts(raw)[0].select("id").distinct()
    store = latest_captures(read_table(spark, sf001, "posts")).join(arriving, "id", "left_anti")
    store.write.parquet(f"{out}/store")
    store = spark.read.parquet(f"{out}/store")
    streams = lambda: [ST.read_stream(spark, sources[t], t) for t in ("feedback", "raw_posts")]
    run_twice(lambda: ST.attach_votes_stream(spark, *streams(), store, f"{out}/sink", f"{out}/ckpt"), release)
    got = spark.read.parquet(f"{out}/sink/training")
    resolved, bad = resolve_feedback(read_table(spark, sf001, "feedback"))
    expected = resolved.join(store.select("id").union(arriving).distinct(), resolved.post_id == F.col("id"), "left_semi")
    assert resolved.join(arriving, resolved.post_id == F.col("id"), "left_semi").count() > 0
    assert rows_of_spark(got.select("feedback_id", F.col("id").alias("post_id"), "labelS")) == rows_of_spark(
        expected.select("feedback_id", "post_id", "labelS"))
    assert rows_of_spark(spark.read.parquet(f"{out}/sink/unusable_votes").select("feedback_id")) == rows_of_spark(bad.select("feedback_id"))
    assert rows_of_spark(spark.read.parquet(f"{out}/sink/unreadable_posts")) == rows_of_spark(parse_raw_posts(raw)[1])


def test_sessions_are_answered_across_a_restart(spark, sf001, out):
    # The later requests arrive first, so earlier ones have to take their place before them.
    src, add_rest = staged(sf001, "search_requests", parts=3)
    posts, requests = read_table(spark, sf001, "posts"), read_table(spark, sf001, "search_requests")
    model = SC.train_search_model(spark, read_table(spark, sf001, "training"))
    current = materialize(searchable(posts))
    for file in os.listdir(src):
        os.remove(os.path.join(src, file))
    add_rest()
    whole = os.path.join(os.path.dirname(src), "all")

    def add_first():
        for file in set(os.listdir(whole)) - set(os.listdir(src)):
            os.link(os.path.join(whole, file), os.path.join(src, file))

    run_twice(lambda: ST.answer_sessions_stream(spark, ST.read_stream(spark, src, "search_requests", files_per_batch=1), current,
                                                posts, model, f"{out}/sink", f"{out}/ckpt"), add_first)
    got = ST.session_answers(spark, f"{out}/sink")
    expected = SC.score_requests(spark, current, posts, requests, model)
    assert rows_of_spark(got) == rows_of_spark(expected.select(*got.columns))


@pytest.fixture(scope="module")
def in_parts():
    """The smallest table set with each table as a folder of two files."""
    root = tempfile.mkdtemp(prefix="tables-in-parts-")
    for name in TABLES:
        os.makedirs(os.path.join(root, f"{name}.parquet"))
        split_files(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), os.path.join(root, f"{name}.parquet"), 2, repeat_first=False)
    return root


@pytest.mark.parametrize("job", ["attach_votes_stream", "feedback_stream", "ingest_posts_stream", "score_stream", "search_counts_stream", "answer_sessions_stream"])
def test_streams_read_tables_of_several_files(spark, in_parts, job):
    got = rows_of_spark(getattr(jobs, job)(spark, in_parts))
    assert got and got == rows_of_spark(getattr(jobs, job)(spark, data_dir("sf0.001")))
