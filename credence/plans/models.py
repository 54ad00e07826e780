"""Credibility models: fit the chain, save versions, load them, explain tree verdicts.

A model is an MLlib PipelineModel (term counter, vector assembler,
classifier) plus a small manifest that records the feature set, classifier
and quality figures.  Scalar features and tokens are computed by this package's
own column expressions before the pipeline, so one saved version always
scores the same way.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       NaiveBayes)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.labels import verdict
from credence.operators.assemble import assembler, feature_names, feature_set
from credence.functions.features import feature_columns
from credence.functions.text import tokenize
from credence.operators.text import (count_vectorizer, fit_vocabulary, stop_word_remover,
                                     vocabulary_terms)
from credence.session import materialize, new_path
from credence.sources.tables import new_version

CLASSIFIERS = ("tree", "logistic", "svc", "naive_bayes")
# MLlib keeps every training row as a dense array of all features, 8 KB for 2,000 words.
ROWS_PER_TASK = 20_000


def classifier(name: str, seed: int = 7):
    """The four supported classifiers with the service's settings."""
    if name == "tree":
        return DecisionTreeClassifier(maxDepth=5, maxBins=64, minInstancesPerNode=1, minInfoGain=0.0,
                                      impurity="gini", seed=seed, leafCol="leaf")
    if name == "logistic":
        return LogisticRegression(maxIter=10, regParam=0.001)
    if name == "svc":
        return LinearSVC(maxIter=10, regParam=0.1)
    if name == "naive_bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial")
    raise ValueError(f"unknown classifier {name!r}; expected one of {CLASSIFIERS}")


def prepare(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows in the store layout -> id, scalar features, tokens and filtered tokens.

    ``label`` (when present) and any ``keep`` columns are carried along.
    """
    carry = [c for c in ["label", *(keep or [])] if c in rows.columns]
    cols = feature_columns()
    slim = rows.select("id", *carry, *[c.alias(n) for n, c in cols.items()],
                       tokenize(F.col("full_text")).alias("tokens"))
    return stop_word_remover().transform(slim)


@dataclass
class CredibilityModel:
    pipeline: PipelineModel
    feature_set: int
    classifier: str
    terms: list[str]
    version: str | None = None
    path: str | None = None
    info: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return feature_names(self.feature_set, self.terms)

    def transform(self, prepared: DataFrame, raw_scores: bool = False) -> DataFrame:
        """Apply the pipeline; adds ``score`` (the class-1 confidence) and ``prediction``.

        ``raw_scores`` ranks by the raw class-1 output instead, as the old
        evaluation did: for a tree that is the leaf's count of verified rows,
        not its share.
        """
        out = self.pipeline.transform(prepared)
        col = "rawPrediction" if raw_scores or self.classifier == "svc" else "probability"
        # A model that only saw class 0 has a one-element vector; class 1 then has no share.
        return out.withColumn("score", F.coalesce(F.try_element_at(vector_to_array(F.col(col)), F.lit(2)), F.lit(0.0)))


def feature_stages(f: int, terms: list[str]) -> list:
    """The stages that turn prepared rows into vectors; they have nothing to learn."""
    _, words = feature_set(f)
    counts = [count_vectorizer(terms)] if words and terms else []
    return [*counts, assembler(f, with_words=bool(counts))]


def classifier_stage(clf: str, settings: dict | None = None):
    last = classifier(clf)
    return last.copy({last.getParam(name): value for name, value in (settings or {}).items()})


def build_pipeline(f: int, clf: str, terms: list[str], settings: dict | None = None) -> Pipeline:
    return Pipeline(stages=[*feature_stages(f, terms), classifier_stage(clf, settings)])


def spread_rows(rows: DataFrame) -> DataFrame:
    """``rows`` in tasks of about ``ROWS_PER_TASK`` at most, so a fit's tasks stay small however large the training set is.

    Files are divided by their size in bytes, which says little about how large rows become in a fit.
    """
    tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    return rows if tasks <= 1 else rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism))


def fit_model(prepared: DataFrame, f: int = 9, clf: str = "tree", terms: list[str] | None = None,
              settings: dict | None = None) -> CredibilityModel:
    """Fit the chain on prepared labelled rows (needs ``label`` and ``filtered``).

    The vocabulary is fitted on the same rows unless ``terms`` are given, so no
    held-out row leaks into it.  ``settings`` replace parameters of the classifier by name.
    """
    if terms is None and feature_set(f)[1]:
        terms = vocabulary_terms(fit_vocabulary(prepared))
    terms = terms or []
    data = prepared.withColumn("label", F.col("label").cast("double"))
    return CredibilityModel(build_pipeline(f, clf, terms, settings).fit(spread_rows(data)), f, clf, terms)


def vectorize(prepared: DataFrame, f: int, terms: list[str], keep: list[str]) -> DataFrame:
    """``label`` and ``features`` of prepared labelled rows, with the ``keep`` columns: saved once, for many fits on them."""
    data = prepared.withColumn("label", F.col("label").cast("double"))
    return materialize(PipelineModel(feature_stages(f, terms)).transform(data).select(*keep, "label", "features"))


def fit_vectors(vectors: DataFrame, f: int, clf: str, terms: list[str], settings: dict | None = None) -> CredibilityModel:
    """Fit only the classifier, on rows of :func:`vectorize`; the model scores such rows."""
    return CredibilityModel(Pipeline(stages=[classifier_stage(clf, settings)]).fit(spread_rows(vectors)), f, clf, terms)


def save_model(spark: SparkSession, model: CredibilityModel, root: str | None = None,
               info: dict | None = None) -> CredibilityModel:
    """Persist ``model`` as a new version below ``root``; never overwrites a version."""
    root = root or new_path(spark, "models")
    version = new_version()
    path = f"{root}/v={version}"
    model.pipeline.write().save(f"{path}/pipeline")
    manifest = {"version": version, "feature_set": model.feature_set, "classifier": model.classifier,
                "vocabulary_size": len(model.terms), **(info or {})}
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1) \
        .write.mode("errorifexists").text(f"{path}/manifest")
    model.version, model.path, model.info = version, path, manifest
    return model


def load_model(spark: SparkSession, path: str) -> CredibilityModel:
    """Load one saved version (the folder ``save_model`` wrote)."""
    manifest = json.loads(spark.read.text(f"{path}/manifest").first()[0])
    pipeline = PipelineModel.load(f"{path}/pipeline")
    terms: list[str] = []
    for stage in pipeline.stages:
        if hasattr(stage, "vocabulary"):
            terms = list(stage.vocabulary)
    return CredibilityModel(pipeline, int(manifest["feature_set"]), manifest["classifier"], terms,
                            manifest["version"], path, manifest)


# ---------------------------------------------------------------- explanations

# Count features and how a sentence names them.
COUNT_WORDING = {
    "character_count": "character count",
    "word_count": "word count",
    "hashtag_count": "number of hashtags",
    "retweet_count": "number of retweets",
    "favorite_count": "number of favourites",
    "followers_count": "user's follower count",
    "friends_count": "user's friend count",
    "statuses_count": "user's number of tweets",
    "description_length": "user's description length",
}

# Flag features: (sentence when the flag is set, sentence when it is not).
FLAG_WORDING = {
    "contains_url": ("The tweet contains a url", "The tweet doesn't contain a url"),
    "user_has_url": ("The user's profile contains a url", "The user's profile doesn't contain a url"),
    "user_verified": ("The user is verified", "The user is not verified"),
    "changed_profile": ("The user has edited their profile", "The user's profile is default"),
    "changed_picture": ("The user has edited their picture", "The user's picture is default"),
    "contains_media": ("The tweet contains media", "The tweet doesn't contain media"),
}


def split_sentence(name: str, threshold: float, left: bool, is_word: bool) -> str:
    """One line of an explanation: the split on ``name`` at ``threshold`` (left is <=)."""
    lower, upper = math.floor(threshold) + 1, math.floor(threshold)
    if is_word:
        subject = f"Occurrences of the word {name}"
        return f"{subject} is less than {lower}" if left else f"{subject} is bigger than {upper}"
    if name in COUNT_WORDING:
        subject = f"The {COUNT_WORDING[name]}"
        return f"{subject} is less than {lower}" if left else f"{subject} is bigger than {upper}"
    if name in FLAG_WORDING and 0 <= threshold < 1:
        yes, no = FLAG_WORDING[name]
        return no if left else yes
    return f"The {name} is at most {threshold!r}" if left else f"The {name} is more than {threshold!r}"


def tree_nodes(spark: SparkSession, model: CredibilityModel) -> list[dict]:
    """Nodes of the saved tree (at most 63 for depth 5), read from its data files."""
    if model.path is None:
        raise ValueError("save the model before reading its tree")
    # MLlib saves each pipeline stage in a folder named after its index and uid.
    index = len(model.pipeline.stages) - 1
    stage_dir = f"{model.path}/pipeline/stages/{index}_{model.pipeline.stages[index].uid}"
    rows = spark.read.parquet(f"{stage_dir}/data").select(
        "id", "prediction", "impurityStats", "leftChild", "rightChild",
        F.col("split.featureIndex").alias("feature"),
        F.col("split.leftCategoriesOrThreshold").alias("threshold")).collect()
    return sorted((r.asDict() for r in rows), key=lambda r: r["id"])


def leaf_paths(spark: SparkSession, model: CredibilityModel) -> list[dict]:
    """Every leaf in MLlib's leaf order with its depth, prediction and explanation.

    MLlib numbers leaves left to right, which is the order of their node ids in
    the saved data; ``leaf`` matches the model's ``leafCol`` output.
    """
    nodes = {n["id"]: n for n in tree_nodes(spark, model)}
    names = model.names
    n_scalars = len(feature_set(model.feature_set)[0])
    leaves: list[dict] = []

    def walk(node_id: int, lines: list[str], depth: int) -> None:
        n = nodes[node_id]
        if n["leftChild"] < 0:
            leaves.append({"node": node_id, "depth": depth, "prediction": float(n["prediction"]),
                           "path": "\n".join(lines)})
            return
        feat, t = n["feature"], float(n["threshold"][0])
        word = feat >= n_scalars
        name = names[feat]
        walk(n["leftChild"], lines + [split_sentence(name, t, True, word)], depth + 1)
        walk(n["rightChild"], lines + [split_sentence(name, t, False, word)], depth + 1)

    root = min(nodes)
    walk(root, [], 0)
    by_id = sorted(leaves, key=lambda x: x["node"])
    for i, leaf in enumerate(by_id):
        leaf["leaf"] = i
    return by_id


def score(spark: SparkSession, model: CredibilityModel, rows: DataFrame, explain: bool = True,
          keep: list[str] | None = None) -> DataFrame:
    """Score rows in the store layout: ``prediction``, ``score``, ``verdict`` and ``explanation``.

    The explanation of a tree verdict depends only on the leaf, so each leaf's
    text is built once on the driver and looked up per row from a literal
    array; no Python runs on the executors.
    """
    out = model.transform(prepare(rows, keep)).withColumn("verdict", verdict(F.col("prediction")))
    if explain and model.classifier == "tree":
        texts = [leaf["path"] for leaf in leaf_paths(spark, model)]
        lookup = F.array(*[F.lit(t) for t in texts])
        out = out.withColumn("explanation", F.element_at(lookup, F.col("leaf").cast("int") + 1))
    return out
