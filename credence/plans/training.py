"""Training jobs: split by post id, fit, cross-validate, compare feature sets, retrain."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators import evaluation as E
from credence.operators.assemble import FEATURE_SETS, feature_set
from credence.operators.text import fit_vocabulary, vocabulary_terms
from credence.plans.models import (CLASSIFIERS, CredibilityModel, fit_model, fit_vectors, leaf_paths, prepare,
                                   save_model, vectorize)
from credence.session import materialize

TRAIN_SHARE = 70
FOLDS = 5
SPLIT_SALT = "credence:split:"
FOLD_SALT = "credence:fold:"


# Independent fits submitted at once; Spark runs their jobs side by side.
CONCURRENT_FITS = 8


def in_parallel(fn, items: list, workers: int = CONCURRENT_FITS) -> list:
    """Apply ``fn`` to every item from a few driver threads, keeping the order.

    Each call launches its own Spark jobs, so small fits stop waiting on one
    another while the cluster has free slots.
    """
    if workers <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def _bucket(salt: str, id_col: str, buckets: int) -> F.Column:
    """A stable bucket of a post id: the first 32 bits of md5(salt + id), modulo ``buckets``.

    md5 is standard, so any SQL engine can reproduce the assignment.
    """
    digest = F.md5(F.concat(F.lit(salt), F.col(id_col).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets))


def side(id_col: str = "id") -> F.Column:
    """'train' or 'test' from a salted hash of the post id alone.

    Every copy of a post lands on the same side, and the side never depends on
    row order, partitioning or other rows.
    """
    return F.when(_bucket(SPLIT_SALT, id_col, 100) < TRAIN_SHARE, F.lit("train")).otherwise(F.lit("test"))


def fold(id_col: str = "id", folds: int = FOLDS) -> F.Column:
    """Cross-validation fold of a post id; salted differently from the split."""
    return _bucket(FOLD_SALT, id_col, folds).cast("int")


def split_ids(valid: DataFrame) -> DataFrame:
    """One row per distinct labelled post id with its side."""
    return valid.select("id").distinct().withColumn("side", side())


def prepared_sides(spark: SparkSession, valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prepared features of the train and test sides, computed once and checkpointed.

    The checkpoint in the shared folder cuts the lineage, so the many fits that
    follow read the features instead of recomputing them, even after losing an
    executor.
    """
    prepared = materialize(prepare(valid.withColumn("side", side()).withColumn("fold", fold()),
                                   keep=["side", "fold"]))
    return prepared.where("side = 'train'"), prepared.where("side = 'test'")


def score_rows(model: CredibilityModel, prepared: DataFrame, raw_scores: bool = False) -> DataFrame:
    """id, label, prediction and score (and the leaf for trees) of prepared labelled rows."""
    return model.transform(prepared, raw_scores).select("id", "label", "prediction", "score",
                                            *(["leaf"] if model.classifier == "tree" else []))


def evaluate(scored: DataFrame) -> dict:
    """Counts, ratios and exact AUC of scored rows, as a Python dict (one row)."""
    counts = E.confusion_counts(scored)
    row = counts.select("*", *[c.alias(n) for n, c in E.ratio_columns().items()]).first().asDict()
    p, n = row["tp"] + row["fn"], row["fp"] + row["tn"]
    row["auc"] = E.roc_auc_value(scored, counts=(p, n))
    return row


def all_rows(parts: list[DataFrame]) -> DataFrame:
    """The rows of tables with equal columns."""
    return reduce(DataFrame.unionByName, parts)


def cross_validate(spark: SparkSession, train: DataFrame, terms: list[str], f: int = 0,
                   clf: str = "tree", raw_scores: bool = False) -> tuple[DataFrame, float | None, CredibilityModel]:
    """Five-fold ROC AUC on the train side, then a refit on all of it.

    Folds split post ids, so every copy of a post is in one fold; all folds share
    the train-side vocabulary.  Returns (rows per fold plus the mean as fold -1,
    mean AUC, refitted model).
    """
    final, *models = in_parallel(lambda k: fit_model(train.where(F.col("fold") != k), f, clf, terms), [-1, *range(FOLDS)])
    held = [score_rows(model, train.where(F.col("fold") == k), raw_scores).select(F.lit(k).alias("fold"), "label", "score")
            for k, model in enumerate(models)]
    found = {r["fold"]: (r["rows"], r["auc"]) for r in E.roc_auc_by_group(all_rows(held), ["fold"]).collect()}
    rows = [(k, *found.get(k, (0, None))) for k in range(FOLDS)]
    aucs = [r[2] for r in rows if r[2] is not None]
    mean = sum(aucs) / len(aucs) if aucs else None
    rows.append((-1, sum(r[1] for r in rows), mean))
    return spark.createDataFrame(rows, "fold int, n_rows long, auc double"), mean, final


def grid_auc(train: DataFrame, terms: list[str], grid: list[dict], f: int = 0, clf: str = "tree") -> list[float | None]:
    """Mean AUC over the folds for each of several classifier settings; all share folds, vocabulary and vectors."""
    vectors = vectorize(train, f, terms, ["id", "fold"])

    def run(task: tuple[int, int]) -> DataFrame:
        i, k = task
        model = fit_vectors(vectors.where(F.col("fold") != k), f, clf, terms, grid[i])
        return score_rows(model, vectors.where(F.col("fold") == k)).select(F.lit(i).alias("i"), F.lit(k).alias("fold"), "label", "score")

    held = all_rows(in_parallel(run, [(i, k) for i in range(len(grid)) for k in range(FOLDS)]))
    aucs = E.roc_auc_by_group(held, ["i", "fold"]).where("auc is not null").orderBy("i", "fold").collect()
    known = [[r["auc"] for r in aucs if r["i"] == i] for i in range(len(grid))]
    return [sum(a) / len(a) if a else None for a in known]


def tree_leaves(spark: SparkSession, model: CredibilityModel, prepared: DataFrame) -> DataFrame:
    """One row per leaf: depth, explanation path, rows reaching it, verified rows, prediction."""
    paths = spark.createDataFrame(
        [(x["leaf"], x["depth"], x["path"], x["prediction"]) for x in leaf_paths(spark, model)],
        "leaf int, depth int, path string, prediction double")
    stats = model.transform(prepared).groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
        F.count("*").alias("n_rows"), F.sum(F.col("label").cast("long")).alias("n_verified"))
    return paths.join(stats, "leaf", "left").select(
        "leaf", "depth", "path", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_verified", F.lit(0)).alias("n_verified"), "prediction").orderBy("leaf")


def ablation(spark: SparkSession, train: DataFrame, test: DataFrame, terms: list[str],
             classifiers: tuple[str, ...] = CLASSIFIERS) -> DataFrame:
    """Fit every feature set with every classifier on one split and compare them.

    Features are computed once (the inputs are checkpointed by the caller);
    each pair is one fit, and the test side's scores of all pairs are judged
    together.  Naive Bayes is fitted only where every feature is non-negative.
    """
    def run_pair(pair: tuple[int, str]) -> DataFrame:
        f, clf = pair
        scored = score_rows(fit_model(train, f, clf, terms), test)
        return scored.select(F.lit(f).alias("feature_set"), F.lit(clf).alias("classifier"), "label", "prediction", "score")

    def width(f: int) -> int:
        scalars, words = feature_set(f)
        return len(scalars) + (len(terms) if words else 0)

    scalars = sorted({name for f in FEATURE_SETS for name in feature_set(f)[0]} & set(train.columns))
    least = train.agg(*[F.min(name).alias(name) for name in scalars]).first().asDict()
    negative = {name for name, value in least.items() if value is not None and value < 0}
    pairs = [(f, clf) for f in sorted(FEATURE_SETS) for clf in classifiers
             if clf != "naive_bayes" or not negative & set(feature_set(f)[0])]
    figures = E.figures_by_group(materialize(all_rows(in_parallel(run_pair, pairs))), ["feature_set", "classifier"])
    fitted = spark.createDataFrame([(f, clf, width(f)) for f, clf in pairs], "feature_set int, classifier string, n_features int")
    return fitted.join(figures, ["feature_set", "classifier"], "left").select(
        "feature_set", "classifier", "n_features", "auc", "accuracy", "precision", "recall", "f1")


def naive_bayes_parameters(spark: SparkSession, model: CredibilityModel) -> DataFrame:
    """Per class and vector position: log_theta and log_prior of a fitted naive Bayes."""
    nb = model.pipeline.stages[-1]
    theta, pi = nb.theta.toArray(), nb.pi.toArray()
    names = model.names
    rows = [(float(c), j, names[j], float(theta[c][j]), float(pi[c]))
            for c in range(theta.shape[0]) for j in range(theta.shape[1])]
    return spark.createDataFrame(rows, "label double, position int, name string, log_theta double, log_prior double")


def linear_coefficients(spark: SparkSession, model: CredibilityModel) -> DataFrame:
    """Per vector position the weight of a linear model, plus the intercept as position -1."""
    lin = model.pipeline.stages[-1]
    names = model.names
    rows = [(j, names[j], float(w)) for j, w in enumerate(lin.coefficients.toArray())]
    rows.append((-1, "intercept", float(lin.intercept)))
    return spark.createDataFrame(rows, "position int, name string, coefficient double")


def retrain(spark: SparkSession, valid: DataFrame, f: int = 0, clf: str = "tree",
            model_root: str | None = None, raw_scores: bool = False) -> tuple[CredibilityModel, DataFrame, DataFrame]:
    """Split by post id, fit the vocabulary on the train side, cross-validate and refit,
    save a new model version, then score the test side once.

    Returns (saved model, metrics row, scored test side).
    """
    train, test = prepared_sides(spark, valid)
    terms = vocabulary_terms(fit_vocabulary(train)) if feature_set(f)[1] else []
    _, cv_auc, model = cross_validate(spark, train, terms, f, clf, raw_scores)
    model = save_model(spark, model, model_root, info={"cv_auc": cv_auc})
    scored = score_rows(model, test, raw_scores).persist()
    m = evaluate(scored)
    train_rows, test_rows = train.count(), m["tp"] + m["fp"] + m["fn"] + m["tn"]
    metrics = spark.createDataFrame(
        [(model.version, train_rows, test_rows, cv_auc, m["auc"], m["tp"], m["fp"], m["fn"], m["tn"],
          m["accuracy"], m["precision"], m["recall"], m["f1"], m["f_half"], m["f5_compat"])],
        "model_version string, train_rows long, test_rows long, cv_auc double, test_auc double, "
        "tp long, fp long, fn long, tn long, accuracy double, precision double, recall double, "
        "f1 double, f_half double, f5_compat double")
    return model, metrics, scored


def scored_preview(scored: DataFrame, n: int = 10) -> list:
    """A few scored rows for a quick look, as the report prints them."""
    return scored.select("id", "label", "prediction", "score").orderBy("id").limit(n).collect()


__all__ = ["side", "fold", "split_ids", "prepared_sides", "cross_validate", "tree_leaves", "ablation",
           "naive_bayes_parameters", "linear_coefficients", "retrain", "evaluate", "score_rows",
           "scored_preview"]
