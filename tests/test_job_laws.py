"""Laws of jobs whose values depend on a fit, checked on their whole output."""

import pytest
from credence.operators.assemble import feature_set
from credence.plans import jobs
from credence.sources.tables import read_table


def test_score_posts_is_one_version_and_consistent(spark, sf001):
    rows = jobs.score_posts(spark, sf001).collect()
    assert len({r["model_version"] for r in rows}) == 1
    assert len(rows) == len({r["id"] for r in rows}) == jobs.current_posts(spark, sf001).count()
    for r in rows:
        assert r["verdict"] == ("uncredible" if r["prediction"] == 0 else "credible")
        assert r["explanation"] is not None


@pytest.mark.parametrize("job", ["train_logistic", "train_svc"])
def test_linear_models_report_every_weight(spark, sf001, job):
    from credence.operators.features import split_labelled
    from credence.operators.text import fit_vocabulary
    from credence.plans import training as TN
    rows = getattr(jobs, job)(spark, sf001).collect()
    train, _ = TN.prepared_sides(spark, split_labelled(read_table(spark, sf001, "training"))[0])
    terms = fit_vocabulary(train).count()
    scalars = len(feature_set(0)[0])
    assert len({r["model_version"] for r in rows}) == 1
    assert sorted(r["position"] for r in rows) == list(range(-1, scalars + terms))
    assert all(r["test_auc"] is None or 0 <= r["test_auc"] <= 1 for r in rows)


def test_fit_model_chain_lists_its_stages(spark, sf001):
    rows = jobs.fit_model_chain(spark, sf001).orderBy("stage").collect()
    assert [r["name"] for r in rows][:3] == ["tokenize", "remove_stopwords", "index_labels"]
    assert rows[-1]["name"] == "DecisionTreeClassificationModel"
    assert 0 <= rows[0]["test_auc"] <= 1


def test_saved_manifest_names_a_loadable_version(spark, sf001):
    from credence.plans import models as M
    row = jobs.save_model(spark, sf001).first()
    loaded = M.load_model(spark, row["path"])
    assert loaded.version == row["model_version"]
    assert len(loaded.names) == row["n_features"] == len(feature_set(0)[0]) + row["vocabulary_size"]


def test_evaluation_report_counts_and_ratios(spark, sf001):
    r = jobs.evaluation_report(spark, sf001).first()
    assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["test_rows"] > 0
    for k in ("accuracy", "precision", "recall", "f1", "f_half", "f5_compat", "auc", "cv_auc"):
        assert r[k] is None or 0 <= r[k] <= 1
    assert r["accuracy"] == pytest.approx((r["tp"] + r["tn"]) / r["test_rows"])


def test_search_model_is_reused_until_the_data_changes(spark, sf001, tmp_path):
    import pyarrow.parquet as pq

    from credence.plans import scoring as SC

    source = f"{sf001}/training.parquet"
    first = SC.search_model(spark, source)
    assert SC.search_model(spark, source).version == first.version
    # A copy with one row fewer stands in for changed labelled data.
    changed = tmp_path / "training.parquet"
    table = pq.read_table(source)
    pq.write_table(table.slice(0, table.num_rows - 1), changed)
    other = SC.search_model(spark, str(changed))
    assert other.version != first.version
