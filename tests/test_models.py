"""Laws of fitted models: explanations, leaves, persistence, splits, metrics, naive Bayes."""

import math
import re

import pytest
from pyspark.sql import functions as F

from credence import schemas
from credence.operators.assemble import feature_set
from credence.operators.features import split_labelled
from credence.plans import jobs
from credence.plans import models as M
from credence.plans import scoring as SC
from credence.plans import training as TN
from credence.sources.posts import latest_captures
from credence.sources.tables import read_table

COUNT_NAMES = {v: k for k, v in M.COUNT_WORDING.items()}
FLAG_TEXT = {text: (name, value) for name, (yes, no) in M.FLAG_WORDING.items()
             for text, value in ((yes, 1.0), (no, 0.0))}


def line_holds(line: str, features: dict, filtered: list[str]) -> bool:
    if line in FLAG_TEXT:
        name, value = FLAG_TEXT[line]
        return features[name] == value
    m = re.fullmatch(r"Occurrences of the word (.*) is (less than|bigger than) (-?\d+)", line, re.S)
    if m:
        n = filtered.count(m.group(1))
        return n < int(m.group(3)) if m.group(2) == "less than" else n > int(m.group(3))
    m = re.fullmatch(r"The (.*) is (less than|bigger than) (-?\d+)", line)
    if m and m.group(1) in COUNT_NAMES:
        v = features[COUNT_NAMES[m.group(1)]]
        return v < int(m.group(3)) if m.group(2) == "less than" else v > int(m.group(3))
    m = re.fullmatch(r"The (\w+) is (at most|more than) (.*)", line)
    assert m, f"unexpected explanation line {line!r}"
    v, t = features[m.group(1)], float(m.group(3))
    return v <= t if m.group(2) == "at most" else v > t


@pytest.fixture(scope="module")
def search_model(spark, sf001):
    return SC.train_search_model(spark, read_table(spark, sf001, "training"))


def test_every_explanation_line_holds(spark, sf001, search_model):
    current = latest_captures(read_table(spark, sf001, "posts"))
    scored = M.score(spark, search_model, current).collect()
    leaves = {x["leaf"]: x for x in M.leaf_paths(spark, search_model)}
    assert scored
    for r in scored:
        leaf = leaves[int(r["leaf"])]
        assert r["explanation"] == leaf["path"]
        assert r["prediction"] == leaf["prediction"]
        assert r["verdict"] == ("credible" if r["prediction"] == 1.0 else "uncredible")
        lines = r["explanation"].split("\n") if r["explanation"] else []
        assert len(lines) == leaf["depth"] <= 5
        feats = r.asDict()
        for line in lines:
            assert line_holds(line, feats, r["filtered"]), (r["id"], line)


def test_probability_and_prediction_agree(spark, sf001, search_model):
    out = SC.score_store(spark, read_table(spark, sf001, "posts"), search_model)
    bad = out.where(((F.col("probability") > 0.5) & (F.col("prediction") != 1.0))
                    | ((F.col("probability") <= 0.5) & (F.col("prediction") != 0.0)))
    assert bad.count() == 0


def test_saved_and_loaded_models_predict_the_same(spark, sf001, search_model):
    current = M.prepare(latest_captures(read_table(spark, sf001, "posts")))
    before = {r["id"]: r["prediction"] for r in search_model.transform(current).collect()}
    again = M.save_model(spark, M.load_model(spark, search_model.path))
    twice = M.load_model(spark, again.path)
    after = {r["id"]: r["prediction"] for r in twice.transform(current).collect()}
    assert before == after
    assert again.version != search_model.version


def test_tree_leaves_partition_the_training_side(spark, sf001):
    leaves = jobs.train_tree(spark, sf001).collect()
    train, _ = TN.prepared_sides(spark, split_labelled(read_table(spark, sf001, "training"))[0])
    assert sum(r["n_rows"] for r in leaves) == train.count()
    for r in leaves:
        assert r["depth"] <= 5 and r["n_rows"] > 0
        if r["n_verified"] * 2 > r["n_rows"]:
            assert r["prediction"] == 1.0
        if r["n_verified"] * 2 < r["n_rows"]:
            assert r["prediction"] == 0.0


def test_split_is_by_id_and_stable(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    split = jobs.train_test_split(spark, folder)
    rows = split.collect()
    assert len({r["id"] for r in rows}) == len(rows)
    share = sum(r["side"] == "train" for r in rows) / len(rows)
    assert len(rows) >= 1000 and abs(share - 0.70) <= 0.02
    shuffled = jobs.train_test_split(spark, folder).repartition(13, "side").collect()
    assert {(r["id"], r["side"]) for r in shuffled} == {(r["id"], r["side"]) for r in rows}


def test_cross_validation_laws(spark, sf001):
    folds = {r["fold"]: r for r in jobs.cross_validate(spark, sf001).collect()}
    assert sorted(folds) == [-1, 0, 1, 2, 3, 4]
    assert sum(folds[k]["n_rows"] for k in range(5)) == folds[-1]["n_rows"]
    aucs = [folds[k]["auc"] for k in range(5) if folds[k]["auc"] is not None]
    assert all(0 <= a <= 1 for a in aucs)
    assert folds[-1]["auc"] == pytest.approx(sum(aucs) / len(aucs))


def test_retrain_metrics_follow_from_counts(spark, sf001):
    a = jobs.retrain(spark, sf001).first()
    b = jobs.retrain(spark, sf001).first()
    assert a["model_version"] != b["model_version"]
    assert a["tp"] + a["fp"] + a["fn"] + a["tn"] == a["test_rows"]
    valid = split_labelled(read_table(spark, sf001, "training"))[0].count()
    assert a["train_rows"] + a["test_rows"] == valid
    p = a["tp"] / (a["tp"] + a["fp"]) if a["tp"] + a["fp"] else None
    r = a["tp"] / (a["tp"] + a["fn"]) if a["tp"] + a["fn"] else None
    assert a["precision"] == pytest.approx(p) and a["recall"] == pytest.approx(r)
    assert a["accuracy"] == pytest.approx((a["tp"] + a["tn"]) / a["test_rows"])
    if p and r:
        assert a["f1"] == pytest.approx(2 * p * r / (p + r))
        assert a["f_half"] == pytest.approx(1.25 * p * r / (0.25 * p + r))


def test_naive_bayes_closed_form(spark, sf001):
    got = {(r["label"], r["position"]): r for r in jobs.train_naive_bayes(spark, sf001).collect()}
    prepared = M.prepare(split_labelled(read_table(spark, sf001, "training"))[0])
    terms = [r["term"] for r in jobs.fit_vocabulary(spark, sf001).orderBy("term_index").collect()]
    scalars, _ = feature_set(0)
    rows = prepared.select("label", *scalars, "filtered").collect()
    width = len(scalars) + len(terms)
    sums = {c: [0.0] * width for c in (0, 1)}
    n = {0: 0, 1: 0}
    index = {t: i for i, t in enumerate(terms)}
    for r in rows:
        c = int(r["label"])
        n[c] += 1
        for j, s in enumerate(scalars):
            sums[c][j] += r[s]
        for w in r["filtered"]:
            if w in index:
                sums[c][len(scalars) + index[w]] += 1
    for c in (0, 1):
        total = sum(sums[c])
        for j in range(width):
            g = got[(float(c), j)]
            assert g["log_theta"] == pytest.approx(math.log(sums[c][j] + 1) - math.log(total + width), abs=1e-9)
            assert g["log_prior"] == pytest.approx(math.log(n[c] + 1) - math.log(n[0] + n[1] + 2), abs=1e-9)


def test_ablation_covers_every_pair(spark, odd):
    rows = jobs.ablation(spark, odd).collect()
    assert {(r["feature_set"], r["classifier"]) for r in rows} == {
        (f, c) for f in range(10) for c in M.CLASSIFIERS}
    for r in rows:
        for k in ("auc", "accuracy", "precision", "recall", "f1"):
            assert r[k] is None or 0 <= r[k] <= 1


def test_folds_hold_a_fifth_of_ids_each(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    ids = TN.split_ids(split_labelled(read_table(spark, folder, "training"))[0]).where("side = 'train'")
    shares = ids.groupBy(TN.fold().alias("fold")).count().collect()
    total = sum(r["count"] for r in shares)
    assert sorted(r["fold"] for r in shares) == [0, 1, 2, 3, 4]
    assert all(abs(r["count"] / total - 0.2) <= 0.03 for r in shares)


def test_single_class_training_still_scores(spark, sf001):
    valid = split_labelled(read_table(spark, sf001, "training"))[0].where("label = 0")
    model = M.save_model(spark, M.fit_model(M.prepare(valid), 9, "tree"))
    out = M.score(spark, model, latest_captures(read_table(spark, sf001, "posts"))).select(
        "prediction", "verdict", "explanation").distinct().collect()
    assert [(r["prediction"], r["verdict"], r["explanation"]) for r in out] == [(0.0, "uncredible", "")]


def test_vocabulary_does_not_depend_on_partitioning(spark, sf001):
    from credence.operators.text import fit_vocabulary, with_filtered
    valid = split_labelled(read_table(spark, sf001, "training"))[0].select("full_text")
    one = fit_vocabulary(with_filtered(valid.coalesce(1))).collect()
    many = fit_vocabulary(with_filtered(valid.repartition(17))).collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in sorted(many, key=lambda r: r["term_index"])]
    assert sorted(r["term_index"] for r in one) == list(range(len(one)))


def test_explanations_hold_on_damaged_rows(spark, odd):
    model = SC.train_search_model(spark, read_table(spark, odd, "training"))
    current = latest_captures(read_table(spark, odd, "posts"))
    scored = M.score(spark, model, current).collect()
    leaves = {x["leaf"]: x for x in M.leaf_paths(spark, model)}
    assert len(scored) == current.count()
    for r in scored:
        leaf = leaves[int(r["leaf"])]
        assert r["explanation"] == leaf["path"] and r["prediction"] == leaf["prediction"]
        for line in (r["explanation"].split("\n") if r["explanation"] else []):
            assert line_holds(line, r.asDict(), r["filtered"]), (r["id"], line)


def test_fits_spread_large_training_sets_over_more_tasks(spark, monkeypatch):
    rows = spark.range(1000, numPartitions=1).withColumn("label", F.lit(1.0))
    assert M.spread_rows(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(M, "ROWS_PER_TASK", 20)
    spread = M.spread_rows(rows)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 25
    assert spread.select("id").distinct().count() == 1000


def test_a_classifier_fitted_on_saved_vectors_is_the_one_of_the_whole_chain(spark):
    # Labelled posts made up for this test.
    posts = [{"id": i, "full_text": "storm warning" if i % 3 else "free prize", "favorite_count": i % 7, "labelS": "verified" if i % 3 else "unverified"}
             for i in range(60)]
    valid, _ = split_labelled(spark.createDataFrame(posts, schemas.TRAINING))
    prepared, terms, settings = M.prepare(valid.withColumn("fold", F.col("id") % 2), keep=["fold"]), ["storm", "prize"], {"maxDepth": 3}
    vectors = M.vectorize(prepared, 0, terms, ["id", "fold"])
    assert vectors.columns == ["id", "fold", "label", "features"]
    trees = [model.pipeline.stages[-1].toDebugString.split("\n", 1)[1]
             for model in (M.fit_vectors(vectors, 0, "tree", terms, settings), M.fit_model(prepared, 0, "tree", terms, settings))]
    assert trees[0] == trees[1] and "If" in trees[0]
