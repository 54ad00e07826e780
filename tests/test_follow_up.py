"""Jobs that feed votes, searches and captures back: nothing is added twice, and results equal a full run."""

from pyspark.sql import functions as F

from credence.operators import search as S
from credence.plans import follow_up, jobs, scoring
from credence.plans.expected_sql import expected_sql
from credence.sources.posts import merge_posts, parse_raw_posts
from credence.sources.tables import latest_version, read_table
from tests.compare import assert_same, duck, rows_of_spark


def test_votes_are_learnt_once(spark, sf001, tmp_path):
    folder = str(tmp_path / "learned")
    first = follow_up.learn_from_votes(spark, sf001, folder).first()
    rows = follow_up.learn_from_votes(spark, sf001, folder)
    added = jobs.feedback_to_training(spark, sf001).count()
    assert spark.read.parquet(f"{folder}/votes").count() == added > 0
    assert first["train_rows"] == jobs.index_labels(spark, sf001).count() + added
    assert [r["train_rows"] for r in rows.select("train_rows").distinct().collect()] == [first["train_rows"]]
    assert rows.count() == jobs.current_posts(spark, sf001).count()


def test_searches_are_recorded_once_and_reported(spark, sf001, tmp_path):
    folder = str(tmp_path / "recorded")
    first = rows_of_spark(follow_up.search_reports(spark, sf001, recorded=folder))
    assert rows_of_spark(follow_up.search_reports(spark, sf001, recorded=folder)) == first
    assert spark.read.parquet(folder).count() == jobs.append_searches(spark, sf001).count()
    assert first != rows_of_spark(follow_up.search_reports(spark, sf001, recorded=folder, k=3))


def test_next_pages_equal_a_replay_that_asks_for_them(spark, sf001):
    requests = read_table(spark, sf001, "search_requests")
    current = S.searchable(read_table(spark, sf001, "posts"))
    last = (S.valid_requests(requests).groupBy("session_id").agg(F.max(F.struct("page", "request_id")).alias("last"))
            .select("last.request_id"))
    further = (requests.join(last, "request_id").dropDuplicates(["request_id"])
               .withColumn("request_id", -F.col("request_id") - 1).withColumn("page", F.col("page") + 1))
    replay = S.session_results(current, requests.unionByName(further)).where("request_id < 0")
    columns = ["session_id", "page", "ordinal", "id"]
    pages = S.next_pages(current, requests).cache()
    assert rows_of_spark(pages.select(columns)) == rows_of_spark(replay.select(columns)) != []
    assert {r["is_last"] for r in pages.select("is_last").distinct().collect()} <= {True, False}


def test_refreshed_scores_equal_scoring_everything(spark, sf001, tmp_path):
    folder = str(tmp_path / "scores")
    posts = read_table(spark, sf001, "posts")
    model = scoring.search_model(spark, f"{sf001}/training.parquet")
    scoring.write_scores(spark, scoring.score_store(spark, posts, model), model, folder)
    changed = follow_up.refresh_verdicts(spark, sf001, folder)
    merged = merge_posts(posts, parse_raw_posts(read_table(spark, sf001, "raw_posts"))[0])
    columns = ["id", "verdict", "explanation"]
    updated = spark.read.parquet(latest_version(spark, folder)).select(columns)
    assert rows_of_spark(updated) == rows_of_spark(scoring.score_store(spark, merged, model).select(columns))
    assert 0 < changed.count() < updated.count()


def test_trends_count_all_matching_originals(spark, sf001):
    rows = follow_up.trend_credibility(spark, sf001).collect()
    trend = max(rows, key=lambda r: r["posts"])
    found = S.search_posts(read_table(spark, sf001, "posts"), trend["name"]).where(~S.is_retweet())
    assert trend["posts"] == found.count() > 0
    assert all(0 <= r["credible"] <= r["posts"] and r["percentage"] == 100 * r["credible"] // max(r["posts"], 1) for r in rows)


def test_daily_agreement(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(follow_up.monitor_verdicts(spark, folder), duck(folder), expected_sql("monitor_verdicts"))


def test_one_model_and_one_setting_are_chosen(spark, sf001):
    models = follow_up.compare_saved_models(spark, sf001).collect()
    assert [r["auc"] for r in models if r["serve"]] == [max(r["auc"] for r in models)]
    grid = follow_up.tune_tree(spark, sf001, depths=(2, 3), bins=(32,)).collect()
    assert [r["auc"] for r in grid if r["best"]] == [max(r["auc"] for r in grid)]
    assert all((r["test_auc"] is not None) == r["best"] for r in grid)


def test_search_counters_count_each_request_once(spark, sf001, tmp_path):
    totals = lambda found: {r["query"]: (r["credible"], r["uncredible"]) for r in found.collect()}
    first = jobs.update_search_counters(spark, sf001, str(tmp_path / "counters"))
    once = totals(first)
    again = jobs.update_search_counters(spark, sf001, str(tmp_path / "counters"))
    assert totals(again) == once
    assert again.where("added_credible > 0 or added_uncredible > 0").isEmpty()
    shown = jobs.score_requests(spark, sf001).groupBy("verdict").count().collect()
    history = jobs.rollup_searches(spark, sf001).agg({"credible": "sum", "uncredible": "sum"}).first()
    for place, word in enumerate(("credible", "uncredible")):
        added = sum(r["count"] for r in shown if r["verdict"] == word)
        assert sum(counts[place] for counts in once.values()) == history[f"sum({word})"] + added
