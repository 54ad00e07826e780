"""Serving one saved model version, quality by group, and areas of many groups in one job."""

import pytest
from pyspark.sql import functions as F

from credence.operators import evaluation as E
from credence.plans import follow_up, jobs, scoring
from credence.sources.log import AppendedTable
from credence import schemas
from tests.compare import rows_of_spark


def test_area_of_each_group_equals_its_own(spark):
    rows = [(g, i % 3 == 0, (i * 7 % 11) / 10) for g, n in (("a", 40), (None, 7), ("b", 1)) for i in range(n)]
    scored = spark.createDataFrame([(g, int(y), s) for g, y, s in rows], "g string, label int, score double")
    found = {r.g: r for r in E.roc_auc_by_group(scored, ["g"]).collect()}
    assert len(found) == 3
    for g, r in found.items():
        own = scored.where(F.col("g").eqNullSafe(F.lit(g)))
        assert r.auc == pytest.approx(E.roc_auc_value(own)) if r.auc is not None else E.roc_auc_value(own) is None
        assert (r.positives, r.negatives) == E.class_counts(own) and r.rows == own.count()


def test_figures_of_each_model_equal_its_own(spark):
    from credence.plans.training import evaluate

    rows = [(m, i % 3 == 0, (i * 7 % 11) / 10) for m, n in (("a", 40), (None, 9), ("b", 1)) for i in range(n)]
    scored = spark.createDataFrame([(m, int(y), int(s > 0.4), s) for m, y, s in rows], "model string, label int, prediction int, score double")
    found = E.figures_by_group(scored, ["model"]).collect()
    assert {r.model for r in found} == {"a", "b", None}
    for r in found:
        own = evaluate(scored.where(F.col("model").eqNullSafe(F.lit(r.model))))
        assert {k: r[k] for k in own} == pytest.approx(own)


def test_the_served_version_scores_until_it_is_switched_back(spark, sf001, tmp_path):
    served = str(tmp_path / "served")
    first = follow_up.switch_model(spark, sf001, served)
    old, new = first.select("previous_version", "model_version").distinct().first()
    assert old != new and first.count() == jobs.current_posts(spark, sf001).count()
    assert scoring.served_version(spark, served).endswith(new)
    spark.conf.set(scoring.SERVED, served)
    try:
        now = jobs.predict(spark, sf001).select("id", F.when(F.col("prediction") == 1, "credible").otherwise("uncredible"))
        assert rows_of_spark(now) == rows_of_spark(first.select("id", "verdict"))
        with pytest.raises(Exception):
            follow_up.switch_model(spark, sf001, to=str(tmp_path / "missing"))
        assert scoring.served_version(spark, served).endswith(new)
        earlier = scoring.entries(spark, served)[0]["path"]
        back = follow_up.switch_model(spark, sf001, to=earlier)
    finally:
        spark.conf.unset(scoring.SERVED)
    assert rows_of_spark(back.select("id", "verdict")) == rows_of_spark(first.select("id", "previous_verdict"))
    assert scoring.served_version(spark, served) == earlier


def test_quality_by_group_adds_up(spark, sf001):
    rows = follow_up.quality_by_group(spark, sf001).collect()
    total = next(r for r in rows if r.attribute == "all")
    assert total.rows == jobs.index_labels(spark, sf001).count() and {r.attribute for r in rows} == {"all", "lang", *follow_up.GROUP_FLAGS}
    for attribute in {r.attribute for r in rows}:
        own = [r for r in rows if r.attribute == attribute]
        assert (sum(r.rows for r in own), sum(r.verified for r in own)) == (total.rows, total.verified)
        assert len({r.value for r in own}) == len(own)
    assert all(0 <= r.accuracy <= 1 and (r.auc is None) == (r.verified in (0, r.rows)) for r in rows)


def test_votes_and_searches_are_appended_once(spark, sf001, tmp_path):
    for job, table, name in ((jobs.feedback_to_training, schemas.TRAINING, "training"), (jobs.append_searches, schemas.SEARCHES, "searches")):
        folder = str(tmp_path / name)
        added = job(spark, sf001, folder).count()
        job(spark, sf001, folder)
        before = spark.read.parquet(f"{sf001}/{name}.parquet").count()
        assert AppendedTable(spark, folder, table).read().count() == before + added > before
