"""The physical plans keep their intended shape: no Python in scoring, bounded top-k, pushed filters."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from credence import schemas
from credence.operators import search as S
from credence.plans import jobs
from credence.plans import scoring as SC
from credence.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_no_python(spark, sf001):
    model = SC.train_search_model(spark, read_table(spark, sf001, "training"))
    plan = plan_of(SC.score_store(spark, read_table(spark, sf001, "posts"), model))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_top_results_keep_k_rows_per_task(spark, sf001):
    plan = plan_of(S.top_results(read_table(spark, sf001, "posts"), "power outage", "top", 25))
    assert "TakeOrderedAndProject" in plan


def test_many_queries_join_on_keys_not_pairs(spark, sf001):
    plan = plan_of(jobs.match_requests(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_deep_pages_of_a_hot_query_are_exact(spark, sf001):
    # Made-up posts that all match one query; every seventh is a retweet whose original has no id.
    posts = spark.range(3000).select(
        "id", F.lit("a storm is near").alias("full_text"), (F.col("id") % 50).alias("retweet_count"),
        F.when(F.col("id") % 7 == 0, F.struct(F.lit(None).cast("long").alias("id"))).alias("retweeted_status"))
    for field in schemas.POSTS.fields:
        if field.name not in posts.columns:
            posts = posts.withColumn(field.name, F.lit(None).cast(field.dataType))
    requests = spark.createDataFrame(
        [(1, 1, "storm", "top", 50, None), (2, 1, "storm", "top", 0, None), (3, 1, "storm", "new", -1, None), (4, 2, "", "top", 0, None)],
        "request_id long, session_id long, query string, setting string, page int, lang string")
    order = sorted(range(3000), key=lambda i: (-(i % 50), -i))
    expected = [(r, i) for r, p in ((2, 0), (1, 50)) for i in order[p * 25:p * 25 + 25] if i % 7]
    rows = S.session_results(S.searchable(posts.withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp_ntz"))), requests).collect()
    assert [(r.request_id, r.id) for r in sorted(rows, key=lambda r: r.ordinal)] == expected


def test_place_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.trends_for_location(spark, sf001))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(location_id,1\)", plan)


def test_raw_score_report_ranks_by_leaf_counts(spark, sf001):
    row = jobs.evaluation_report(spark, sf001, raw_scores=True).first()
    assert row["auc"] is None or 0 <= row["auc"] <= 1
    assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["test_rows"]


def test_a_search_moves_no_texts(spark):
    # Captures made up for this test.
    capture = lambda number, day, text: {"id": number, "fetched_at": datetime(2026, 1, day), "full_text": text, "lang": "en"}
    posts = spark.createDataFrame([capture(1, 1, "power outage"), capture(1, 2, "all is well"), capture(2, 1, "all is well"),
                                   capture(2, 2, "Power outage!"), capture(3, 1, None)], schemas.POSTS)
    found = S.search_posts(posts, "power outage", ["lang"])
    assert [tuple(row) for row in found.collect()] == [(2, "en")]
    moved = [line for line in plan_of(found).splitlines() if "max_by" in line]
    assert moved and not any("full_text" in line for line in moved)


def test_top_results_are_found_in_one_scan(spark):
    # Captures made up for this test: seen again with other counts or another text, counts that are missing, no id, and a copy.
    captures = [(1, 1, "Power outage", 9, 9), (1, 2, "Power outage", 1, None), (2, 1, "power outage", 50, 50), (2, 2, "all is well", 50, 50),
                (3, 1, "all is well", 0, 0), (3, 2, "a power outage", 2, 2), (4, 1, "power outage", None, None), (None, 1, "power outage", 7, 7),
                (5, 1, None, 8, 8), (6, 1, "power outage", 0, 1), (6, 1, "power outage", 0, 1)]
    posts = spark.createDataFrame([{"id": i, "fetched_at": datetime(2026, 1, day), "full_text": text, "retweet_count": r, "favorite_count": f}
                                   for i, day, text, r, f in captures], schemas.POSTS)
    first = S.top_results(posts, "power outage", "top", 3, S.ORDER_FIELDS["top"]).select("rank", "id")
    assert sorted(map(tuple, first.collect())) == [(0, 3), (1, 6), (2, 1)]
    assert sorted(map(tuple, S.top_results(posts, "power outage", "top", 3).select("rank", "id").collect())) == [(0, 3), (1, 6), (2, 1)]
    assert "Join" not in plan_of(first)
    assert not any("full_text" in line for line in plan_of(first).splitlines() if "max_by" in line)


def test_delivered_posts_are_found_without_a_join(spark):
    # Captures made up for this test; 2026-01-02 is the last day that was delivered.
    captures = [(1, 1, "old"), (1, 3, "old, seen again"), (2, 3, "new"), (2, 4, "new, seen again"), (3, 2, "on the last day"), (None, 1, "no id"),
                (None, 3, "no id, seen again")]
    posts = spark.createDataFrame([{"id": i, "fetched_at": datetime(2026, 1, day), "full_text": text} for i, day, text in captures], schemas.POSTS)
    fresh = SC.undelivered_posts(posts, "2026-01-02 00:00:00")
    assert {(r["id"], r["full_text"]) for r in fresh.collect()} == {(2, "new, seen again"), (None, "no id, seen again")}
    assert "Join" not in plan_of(fresh)


def test_matches_are_cut_to_the_first_results_before_they_move(spark):
    # Posts made up for this test.
    posts = spark.createDataFrame([{"id": i, "fetched_at": datetime(2026, 1, 1), "full_text": "a storm", "retweet_count": i} for i in range(60)], schemas.POSTS)
    requests = spark.createDataFrame([("storm", "top", None, 0)], "query string, setting string, lang string, page int")
    found = S.ranked_results(S.searchable(posts), requests)
    assert [r["id"] for r in found.orderBy("rank").collect()] == list(range(59, 34, -1))
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    # With the queries' keys and with the orders and languages asked for, but not with the posts again.
    assert len(joins) == 2


@pytest.mark.parametrize("share", [1, 3, 1000])
def test_leaving_out_matches_that_come_too_late_changes_no_result(spark, monkeypatch, share):
    monkeypatch.setattr(S, "BOUND_SHARE", share)
    # Posts made up for this test: many equal counts and times, some of them missing, and two languages.
    rows = [{"id": i, "fetched_at": datetime(2026, 1, 1), "full_text": "a storm", "lang": "en" if i % 3 else None, "retweet_count": i % 7 if i % 5 else None,
             "created_at": datetime(2026, 1, 1 + i % 4) if i % 4 and i > 60 else None} for i in range(150)]
    asked = [("top", None, 1), ("new", None, 0), ("new", "en", 4), ("top", "en", 0), ("new", "de", 0)]
    requests = spark.createDataFrame([("storm", *a) for a in asked], "query string, setting string, lang string, page int")
    found = S.ranked_results(S.searchable(spark.createDataFrame(rows, schemas.POSTS)), requests).collect()
    for setting, lang, page in asked:
        key = (lambda r: (r["retweet_count"] or 0, r["id"])) if setting == "top" else (lambda r: (r["created_at"] or datetime.min, r["id"]))
        first = sorted((r for r in rows if lang in (None, r["lang"])), key=key, reverse=True)[:25 * (page + 1)]
        got = sorted((r["rank"], r["id"]) for r in found if (r["setting"], r["lang"]) == (setting, lang))
        assert got == [(i, r["id"]) for i, r in enumerate(first)]
