"""Runnable jobs: each takes a SparkSession and the folder holding the service's tables.

Every job reads the tables it needs with their fixed schemas, runs one plan
over all of their rows and returns the result as a DataFrame.  Jobs that also
write (quarantines, new table versions, models, scores, stream sinks) put
their output in a fresh folder below the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from credence import schemas
from credence.functions.features import FEATURE_FIELDS
from credence.functions.labels import verdict as verdict_word
from credence.operators import evaluation as E
from credence.operators import feedback as FB
from credence.operators import history as H
from credence.operators import search as S
from credence.operators import text as TX
from credence.operators import trends as TR
from credence.operators.assemble import assemble_long
from credence.operators.features import extract_features as features_of
from credence.operators.features import load_training as validate_labels
from credence.operators.features import split_labelled
from credence.operators.features import training_features as labelled_features
from credence.plans import models as M
from credence.plans import scoring as SC
from credence.plans import training as TN
from credence.session import list_dirs, materialize, new_path, path_exists, table_path
from credence.sources.posts import (current_posts as flat_current, flatten_posts, latest_captures,
                                    merge_posts as merged_store, parse_captures, parse_raw_posts,
                                    split_captures)
from credence.sources.log import AppendedTable
from credence.sources.store import merge_into_store as merge_captures
from credence.sources.store import read_store, write_store
from credence.sources.tables import latest_version, read_table, write_version
from credence.streaming import jobs as ST

log = logging.getLogger(__name__)

DEFAULT_QUERY = "power outage"
# How many results of a request were credible and how many weren't.
COUNTED_REQUESTS = StructType().add("request_id", "long").add("query", "string").add("credible", "long").add("uncredible", "long")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "posts")


def _search_model(spark: SparkSession, tables_dir: str) -> M.CredibilityModel:
    """The saved search model for these tables' labelled posts (fitted once, then reused)."""
    return SC.search_model(spark, table_path(tables_dir, "training"))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_labelled(_t(spark, tables_dir, "training"))[0]


# ------------------------------------------------------------------ post store

def current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per post id: its latest capture."""
    return flat_current(_posts(spark, tables_dir))


def ingest_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw captures into a post table; quarantine unreadable payloads."""
    parsed, bad = split_captures(materialize(parse_captures(_t(spark, tables_dir, "raw_posts"))))
    root = new_path(spark, "ingest")
    bad.write.parquet(f"{root}/quarantine")
    parsed.write.parquet(f"{root}/posts")
    return spark.read.parquet(f"{root}/posts")


def merge_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert parsed captures into the store: a new store version, swapped in atomically.

    The new version is written as a table bucketed by post id, so later merges
    (``credence.sources.store.merge_into_store``) and reductions read it in
    place without shuffling it.
    """
    parsed, _ = parse_raw_posts(_t(spark, tables_dir, "raw_posts"), for_store=True)
    root = new_path(spark, "post_store")
    write_store(spark, merged_store(_posts(spark, tables_dir), parsed), root)
    return flatten_posts(read_store(spark, latest_version(spark, root)))


def merge_into_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert parsed captures into a bucketed store version, moving only the captures.

    The current store is first written once as a table bucketed by post id; the
    captures are then merged into it with a join that reads the store in
    place, and the result is written as the next version.  The rows equal
    ``merge_posts``.
    """
    parsed, _ = parse_raw_posts(_t(spark, tables_dir, "raw_posts"), for_store=True)
    root = new_path(spark, "post_store")
    first = write_store(spark, latest_captures(_posts(spark, tables_dir)), root)
    write_store(spark, merge_captures(read_store(spark, first), parsed), root)
    return flatten_posts(read_store(spark, latest_version(spark, root)))


# -------------------------------------------------------------------- features

def extract_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty numeric features of every current post."""
    return features_of(latest_captures(_posts(spark, tables_dir), columns=FEATURE_FIELDS))


def extract_features_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty features with the historical quirks, to compare with old published figures."""
    return features_of(latest_captures(_posts(spark, tables_dir), columns=FEATURE_FIELDS), compat=True)


def load_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated labelled rows; invalid labels go to a quarantine, counts are logged."""
    valid, bad = validate_labels(_t(spark, tables_dir, "training"))
    root = new_path(spark, "training")
    bad.write.parquet(f"{root}/quarantine")
    valid.write.parquet(f"{root}/valid")
    out = spark.read.parquet(f"{root}/valid")
    log.info("labelled rows: %d valid, %d quarantined", out.count(), spark.read.parquet(f"{root}/quarantine").count())
    return out


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric class of every valid labelled row: verified 1.0, unverified 0.0."""
    return _valid(spark, tables_dir).select("id", "labelS", F.col("label").cast("double"))


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled feature table (and quarantine) and return it."""
    valid, bad = split_labelled(_t(spark, tables_dir, "training"))
    root = new_path(spark, "training_features")
    bad.write.parquet(f"{root}/quarantine")
    labelled_features(valid).write.parquet(f"{root}/features")
    return spark.read.parquet(f"{root}/features")


# ----------------------------------------------------------------- bag of words

def _current_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_captures(_posts(spark, tables_dir), columns=["full_text"]).select("id", "full_text")


def _current_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TX.with_filtered(_current_texts(spark, tables_dir))


def _vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TX.fit_vocabulary(TX.with_filtered(_valid(spark, tables_dir).select("full_text")))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of every current post."""
    return TX.with_tokens(_current_texts(spark, tables_dir)).select("id", "tokens")


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every current post without English stop words."""
    return _current_filtered(spark, tables_dir).select("id", "filtered")


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bag-of-words vocabulary: the most frequent terms found in enough labelled rows."""
    return _vocabulary(spark, tables_dir)


def _terms(spark: SparkSession, tables_dir: str, terms: list[str] | None) -> list[str]:
    """A frozen vocabulary when given (for example a loaded model's), else one fitted on training."""
    return list(terms) if terms is not None else TX.vocabulary_terms(_vocabulary(spark, tables_dir))


def count_vectorize(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Per current post, how often each vocabulary term occurs (long form)."""
    return TX.count_terms(_current_filtered(spark, tables_dir), _terms(spark, tables_dir, terms))


def hashing_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current post, token counts in 2,000 hashed buckets (long form)."""
    return TX.hashing_tf(_current_filtered(spark, tables_dir))


def tf_idf(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Vocabulary term counts of current posts weighted by inverse document frequency."""
    terms = _terms(spark, tables_dir, terms)
    filtered = materialize(_current_filtered(spark, tables_dir))
    return TX.tf_idf(TX.count_terms(filtered, terms), filtered.count())


def assemble_features(spark: SparkSession, tables_dir: str, f: int = 0,
                      terms: list[str] | None = None) -> DataFrame:
    """One feature set as (id, position, name, value) rows for its non-zero positions."""
    current = materialize(latest_captures(_posts(spark, tables_dir), columns=FEATURE_FIELDS))
    terms = _terms(spark, tables_dir, terms)
    counts = TX.count_terms(TX.with_filtered(current.select("id", "full_text")), terms)
    return assemble_long(features_of(current), counts, f)


# ---------------------------------------------------------------------- search

def search_posts(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Current posts matching one query (phrase, #tag or @name), flagged when a retweet."""
    return S.search_posts(_posts(spark, tables_dir), query).select("id", S.is_retweet().alias("is_retweet"))


def match_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (query, post) match for the distinct queries of the request log."""
    current = flat_current(_posts(spark, tables_dir), columns=["full_text", "entities"])
    return S.match_queries(current, S.distinct_queries(_t(spark, tables_dir, "search_requests")))


def search_top(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, n: int = 25) -> DataFrame:
    """The most popular matching posts, ranked."""
    return S.top_results(_posts(spark, tables_dir), query, "top", n, S.ORDER_FIELDS["top"]).select("rank", "id")


def search_new(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, n: int = 25) -> DataFrame:
    """The newest matching posts, ranked."""
    return S.top_results(_posts(spark, tables_dir), query, "new", n, S.ORDER_FIELDS["new"]).select("rank", "id")


def paginate(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, setting: str = "top") -> DataFrame:
    """Every matching post with its rank and page of 25, retweets included."""
    return S.paginate(_posts(spark, tables_dir), query, setting) \
        .select("page", "rank", "id", S.is_retweet().alias("is_retweet"))


AFTER_FIRST_PAGE = "after the first page"


def next_page(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, setting: str = "top",
              cursor: str | None = AFTER_FIRST_PAGE) -> DataFrame:
    """The page of results that follows ``cursor``, and the cursor of the page after it; None gives the first page."""
    posts = _posts(spark, tables_dir)
    if cursor == AFTER_FIRST_PAGE:
        first = S.next_page(posts, query, setting).select("next_cursor").first()
        if first is None or first[0] is None:
            return S.next_page(posts, query, setting).where(F.lit(False))
        cursor = first[0]
    return S.next_page(posts, query, setting, cursor or None)


def number_results(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY,
                   setting: str = "top") -> DataFrame:
    """Shown results across pages: retweets removed after paging, numbered without gaps."""
    paged = S.paginate(_posts(spark, tables_dir), query, setting)
    return S.number_results(paged, setting).select("page", "ordinal", "id")


def drop_retweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts that are not retweets."""
    current = latest_captures(_posts(spark, tables_dir), columns=["created_at", "retweeted_status"])
    return S.drop_retweets(current).select("id", "created_at")


def filter_language(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Current posts in one language."""
    current = latest_captures(_posts(spark, tables_dir), columns=["lang"])
    return S.filter_language(current, lang).select("id", "lang")


def session_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay of every reader session: the posts each request showed, numbered per session."""
    current = materialize(S.searchable(_posts(spark, tables_dir)))
    return S.session_results(current, _t(spark, tables_dir, "search_requests"))


# --------------------------------------------------------------------- scoring

def score_search(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, setting: str = "top",
                 pages: int = 1) -> DataFrame:
    """Flagship: search, page, drop retweets, then a verdict and its reasons per result."""
    model = _search_model(spark, tables_dir)
    return SC.score_search(spark, _posts(spark, tables_dir), model, query, setting, pages)


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credible or not for every current post, with the model's confidence."""
    model = _search_model(spark, tables_dir)
    return SC.score_store(spark, _posts(spark, tables_dir), model).select("id", "probability", "prediction")


def explain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain-English reasons behind every current post's verdict."""
    model = _search_model(spark, tables_dir)
    return SC.score_store(spark, _posts(spark, tables_dir), model).select("id", "prediction", "explanation")


def verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict word readers saw for each vote's shown prediction."""
    votes = _t(spark, tables_dir, "feedback").dropDuplicates(["feedback_id"])
    return votes.select("feedback_id", "prediction", verdict_word(F.col("prediction")).alias("verdict"))


def score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole store with one model version and write the scores table."""
    model = _search_model(spark, tables_dir)
    scored = SC.score_store(spark, _posts(spark, tables_dir), model)
    path = SC.write_scores(spark, scored, model, new_path(spark, "scores"))
    return spark.read.parquet(path)


def score_new_only(spark: SparkSession, tables_dir: str, cutoff: str = "2026-11-01 00:00:00",
                   delivered: str | None = None) -> DataFrame:
    """Score only posts not delivered by the cutoff; append them to the delivered set.

    ``delivered`` is the folder of that set, which lasts from run to run; without it
    the verdicts go to a new one.  Returns what this run and earlier ones delivered.
    """
    model = _search_model(spark, tables_dir)
    fresh = SC.undelivered_posts(_posts(spark, tables_dir), cutoff)
    scored = M.score(spark, model, fresh).select("id", "verdict", "explanation")
    root = delivered or new_path(spark, "delivered")
    if delivered and path_exists(spark, root):
        scored = scored.join(spark.read.parquet(root).select("id"), "id", "left_anti")
    scored.write.mode("append").parquet(root)
    return spark.read.parquet(root)


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged request with scored, explained results; write them per request."""
    posts = _posts(spark, tables_dir)
    model = _search_model(spark, tables_dir)
    current = materialize(S.searchable(posts))
    out = SC.score_requests(spark, current, posts, _t(spark, tables_dir, "search_requests"), model)
    path = write_version(out, new_path(spark, "request_results"))
    return spark.read.parquet(path)


# -------------------------------------------------------------------- training

def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The side (train or test) of every labelled post id."""
    return TN.split_ids(_valid(spark, tables_dir))


def _sides_and_terms(spark: SparkSession, tables_dir: str):
    train, test = TN.prepared_sides(spark, _valid(spark, tables_dir))
    return train, test, TX.vocabulary_terms(TX.fit_vocabulary(train))


def train_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the tree on the train side (feature set 0), persist it and list its leaves."""
    train, _, terms = _sides_and_terms(spark, tables_dir)
    model = M.save_model(spark, M.fit_model(train, 0, "tree", terms))
    return TN.tree_leaves(spark, model, train)


def train_logistic(spark: SparkSession, tables_dir: str, f: int = 0) -> DataFrame:
    """Logistic regression on the train side; one row per weight, with the held-out AUC."""
    return _linear(spark, tables_dir, f, "logistic")


def train_svc(spark: SparkSession, tables_dir: str, f: int = 0) -> DataFrame:
    """Linear support vector classifier on the train side; one row per weight, with the held-out AUC."""
    return _linear(spark, tables_dir, f, "svc")


def _linear(spark: SparkSession, tables_dir: str, f: int, clf: str) -> DataFrame:
    train, test, terms = _sides_and_terms(spark, tables_dir)
    model = M.save_model(spark, M.fit_model(train, f, clf, terms))
    auc = TN.evaluate(TN.score_rows(model, test))["auc"]
    return TN.linear_coefficients(spark, model).select(
        F.lit(model.version).alias("model_version"), F.lit(f).alias("feature_set"), "position", "name",
        "coefficient", F.lit(auc).cast("double").alias("test_auc"))


def train_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes (add-one smoothing) on all valid rows, feature set 0."""
    prepared = materialize(M.prepare(_valid(spark, tables_dir)))
    model = M.fit_model(prepared, 0, "naive_bayes")
    return TN.naive_bayes_parameters(spark, model)


def fit_model_chain(spark: SparkSession, tables_dir: str, f: int = 0, clf: str = "tree") -> DataFrame:
    """Fit tokenize, stop words, term counts, labels, assembly and a classifier; describe the stages."""
    train, test, terms = _sides_and_terms(spark, tables_dir)
    model = M.save_model(spark, M.fit_model(train, f, clf, terms))
    stages = [("tokenize", "tokens", "lower-case, split at white space"),
              ("remove_stopwords", "filtered", "181 English stop words, any case"),
              ("index_labels", "label", "verified 1, unverified 0")]
    for st in model.pipeline.stages:
        stages.append((type(st).__name__, st.getOutputCol() if hasattr(st, "getOutputCol") else "prediction",
                       json.dumps({"features": len(model.names)}) if "Assembler" in type(st).__name__ else ""))
    auc = TN.evaluate(TN.score_rows(model, test))["auc"]
    rows = [(i, name, out, detail, model.version, auc) for i, (name, out, detail) in enumerate(stages)]
    return spark.createDataFrame(rows, "stage int, name string, output string, detail string, "
                                       "model_version string, test_auc double")


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-fold AUC on the train side; the refitted tree is saved with the mean AUC."""
    train, _, terms = _sides_and_terms(spark, tables_dir)
    folds, mean, model = TN.cross_validate(spark, train, terms, 0, "tree")
    M.save_model(spark, model, info={"cv_auc": mean})
    return folds


def ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature set with every classifier on one split; writes the metric rows."""
    train, test, terms = _sides_and_terms(spark, tables_dir)
    path = write_version(TN.ablation(spark, train, test, terms), new_path(spark, "ablation"))
    return spark.read.parquet(path)


def retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate labels, split, fit, cross-validate, save a new version and report its quality."""
    valid, bad = split_labelled(_t(spark, tables_dir, "training"))
    root = new_path(spark, "retrain")
    bad.write.parquet(f"{root}/quarantine")
    model, metrics, _ = TN.retrain(spark, valid, 0, "tree", f"{root}/models")
    metrics.drop("f5_compat").write.parquet(f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")


def evaluation_report(spark: SparkSession, tables_dir: str, raw_scores: bool = False) -> DataFrame:
    """Quality figures of a retrained model on the held-out side, in one row.

    ``raw_scores`` ranks the ROC areas by leaf counts, as the old reports did.
    """
    model, metrics, scored = TN.retrain(spark, _valid(spark, tables_dir), 0, "tree", raw_scores=raw_scores)
    for row in TN.scored_preview(scored):
        log.info("scored test row: %s", row.asDict())
    return metrics.select("cv_auc", "test_rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall",
                          "f1", "f_half", "f5_compat", F.col("test_auc").alias("auc"))


def save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the tree on the train side and save it as a new version; returns its manifest."""
    train, _, terms = _sides_and_terms(spark, tables_dir)
    model = M.save_model(spark, M.fit_model(train, 0, "tree", terms))
    return spark.createDataFrame([(model.version, model.path, model.feature_set, model.classifier,
                                   len(model.terms), len(model.names))],
                                 "model_version string, path string, feature_set int, classifier string, "
                                 "vocabulary_size int, n_features int")


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a fitted tree, load it back and score every current post with the loaded copy."""
    train, _, terms = _sides_and_terms(spark, tables_dir)
    saved = M.save_model(spark, M.fit_model(train, 0, "tree", terms))
    loaded = M.load_model(spark, saved.path)
    current = latest_captures(_posts(spark, tables_dir), columns=FEATURE_FIELDS)
    return loaded.transform(M.prepare(current)).select("id", "prediction")


# ------------------------------------------------------------------ evaluation

def _stand_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.stand_in_predictions(_t(spark, tables_dir, "training"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false positives and negatives of the deterministic stand-in predictions."""
    return E.confusion_counts(_stand_in(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and F0.5 of the stand-in predictions."""
    return E.classification_metrics(E.confusion_counts(_stand_in(spark, tables_dir)))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of the stand-in scores."""
    return E.roc_auc(spark, _stand_in(spark, tables_dir))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of the stand-in scores from at most 1,000 bins."""
    return E.roc_auc(spark, _stand_in(spark, tables_dir), bins=1000, name="auc_approx")


def misclassified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first fifty wrongly predicted labelled rows of the stand-in predictions."""
    return E.misclassified(_stand_in(spark, tables_dir))


# -------------------------------------------------------------------- feedback

def resolve_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training label for every usable vote; unusable votes are quarantined."""
    resolved, bad = FB.resolve_feedback(_t(spark, tables_dir, "feedback"))
    root = new_path(spark, "feedback")
    bad.write.parquet(f"{root}/quarantine")
    return resolved


def feedback_to_training(spark: SparkSession, tables_dir: str, enlarged: str | None = None) -> DataFrame:
    """Attach resolved votes to their posts and append these rows to the training set.

    Only the new rows are written; ``enlarged`` names the folder of the growing table
    (``credence.sources.log``), which takes the same votes only once.  Votes on posts missing from the
    store are kept aside, and unresolvable votes are quarantined.
    """
    resolved, bad = FB.resolve_feedback(_t(spark, tables_dir, "feedback"))
    known, unknown = FB.attach_to_store(resolved, _posts(spark, tables_dir))
    root = new_path(spark, "feedback_to_training")
    bad.write.parquet(f"{root}/quarantine")
    unknown.write.parquet(f"{root}/pending")
    known.write.parquet(f"{root}/votes")
    votes = spark.read.parquet(f"{root}/votes")
    training = AppendedTable(spark, enlarged or f"{root}/training", schemas.TRAINING)
    training.add(table_path(tables_dir, "training"), "labelled posts")
    training.add(f"{root}/votes", SC.training_fingerprint(spark, table_path(tables_dir, "feedback")))
    return flatten_posts(votes, keep=["feedback_id", "labelS"]).select(
        "feedback_id", *schemas.FLAT_POST_COLUMNS, "labelS")


def feedback_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream votes into a training sink of their own; returns the sink's contents."""
    root = new_path(spark, "feedback_stream")
    current = flat_current(_posts(spark, tables_dir))
    current.write.parquet(f"{root}/current_posts")
    votes = ST.stream_table(spark, tables_dir, "feedback")
    ST.feedback_stream(spark, votes, spark.read.parquet(f"{root}/current_posts"), f"{root}/sink",
                       f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/sink")


def attach_votes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream votes and raw captures into a training sink, where early votes wait for their post; returns the attached votes."""
    root = new_path(spark, "attach_votes_stream")
    store = read_store(spark, write_store(spark, latest_captures(_posts(spark, tables_dir)), f"{root}/store"))
    votes, raw = (ST.stream_table(spark, tables_dir, name) for name in ("feedback", "raw_posts"))
    ST.attach_votes_stream(spark, votes, raw, store, f"{root}/sink", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/sink/training").select("feedback_id", F.col("id").alias("post_id"), "labelS", "fetched_at")


# ------------------------------------------------------------- search history

def _typed_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.load_searches(_t(spark, tables_dir, "searches"))


def load_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search history with numeric counters and parsed times."""
    return _typed_searches(spark, tables_dir)


def credibility_percentage(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    """The credible share of every history row as a whole percentage."""
    return H.credibility_percentage(_typed_searches(spark, tables_dir), compat)


def rollup_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalized query: searches, verdict counts, last search time and rows."""
    return H.rollup_searches(_typed_searches(spark, tables_dir))


def top_searches(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most searched queries with their credibility percentage."""
    return H.top_searches(H.rollup_searches(_typed_searches(spark, tables_dir)), k)


def recent_searches(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most recently searched queries with their credibility percentage."""
    return H.recent_searches(H.rollup_searches(_typed_searches(spark, tables_dir)), k)


def top_searches_approx(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Estimated most searched queries with bounded error, for very large histories."""
    return H.top_searches_approx(_typed_searches(spark, tables_dir), k)


def append_searches(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    """Record first-page requests as new rows of the search history; returns these rows.

    Only they are written; ``history`` names the folder of the growing table, which takes the same requests only once.
    """
    rows = H.new_search_rows(_t(spark, tables_dir, "search_requests"))
    root = new_path(spark, "searches")
    rows.write.parquet(f"{root}/appended")
    appended = spark.read.parquet(f"{root}/appended")
    table = AppendedTable(spark, history or f"{root}/history", schemas.SEARCHES)
    table.add(table_path(tables_dir, "searches"), "first history")
    table.add(f"{root}/appended", SC.training_fingerprint(spark, table_path(tables_dir, "search_requests")))
    return appended


def search_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the history into running per-query totals; returns the newest totals."""
    root = new_path(spark, "search_counts_stream")
    history = ST.stream_table(spark, tables_dir, "searches")
    ST.search_counts_stream(spark, history, f"{root}/sink", f"{root}/checkpoint")
    newest = list_dirs(spark, f"{root}/sink")[-1]
    return spark.read.parquet(f"{root}/sink/{newest}")


def update_search_counters(spark: SparkSession, tables_dir: str, counters: str | None = None) -> DataFrame:
    """Add each scored request's credible and uncredible results to its query's counters.

    Requests are answered and scored as in score_requests.  Only the counts of requests that haven't
    been counted yet are worked out and written; ``counters`` names the folder of the growing table of
    these counts, so a run over the same requests adds nothing.  Returns the history's totals per normalized query with
    all counts added, and in ``added_credible`` and ``added_uncredible`` what this run added.
    """
    posts = _posts(spark, tables_dir)
    model = _search_model(spark, tables_dir)
    counted = AppendedTable(spark, counters or new_path(spark, "search_counters"), COUNTED_REQUESTS)
    earlier = counted.read()
    requests = _t(spark, tables_dir, "search_requests").join(earlier.select("request_id"), "request_id", "left_anti")
    requests = materialize(requests)
    answered = SC.score_requests(spark, materialize(S.searchable(posts)), posts, requests, model)
    verdicts = answered.groupBy("request_id").agg(F.count_if(F.col("verdict") == "credible").alias("credible"),
                                                  F.count_if(F.col("verdict") == "uncredible").alias("uncredible"))
    # A request without results counts as done too.
    new = materialize(S.valid_requests(requests).select("request_id", "query").join(verdicts, "request_id", "left").fillna(0))
    if not new.isEmpty():
        counted.append(new)
    both = earlier.withColumn("new", F.lit(0)).unionByName(new.withColumn("new", F.lit(1))).where("credible + uncredible > 0")
    added = both.groupBy("query").agg(F.sum("credible").alias("_credible"), F.sum("uncredible").alias("_uncredible"),
                                      F.sum(F.col("new") * F.col("credible")).alias("added_credible"),
                                      F.sum(F.col("new") * F.col("uncredible")).alias("added_uncredible"))
    number = lambda c: F.coalesce(c, F.lit(0))
    return H.rollup_searches(_typed_searches(spark, tables_dir)).join(added, "query", "full").select(
        "query", number("searches").alias("searches"), (number("credible") + number("_credible")).alias("credible"),
        (number("uncredible") + number("_uncredible")).alias("uncredible"), "last_search",
        number("added_credible").alias("added_credible"), number("added_uncredible").alias("added_uncredible"))


# ------------------------------------------------------------ trends, places

def load_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per place id."""
    return TR.load_locations(_t(spark, tables_dir, "locations"))


def trends_for_location(spark: SparkSession, tables_dir: str, location_id: str = "1") -> DataFrame:
    """One place's newest trends in their given order."""
    return TR.trends_for_location(_t(spark, tables_dir, "trends"), location_id)


def top_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place's first ten newest trends that are not hashtags."""
    return TR.top_trends(_t(spark, tables_dir, "trends")).drop("tweet_volume")


def trend_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trend's volume as display text."""
    return TR.trend_volume(_t(spark, tables_dir, "trends"))


def location_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place's newest trends with the place name."""
    return TR.location_lookup(_t(spark, tables_dir, "trends"), _t(spark, tables_dir, "locations"))


def trends_panel(spark: SparkSession, tables_dir: str, location_id: str = "1") -> DataFrame:
    """The trends panel of one place: top non-hashtag trends, display volumes, place name."""
    return TR.trends_panel(_t(spark, tables_dir, "trends"), _t(spark, tables_dir, "locations"), location_id)


# ----------------------------------------------------------------- streaming

def ingest_posts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw captures into parsed posts and a quarantine; returns the parsed rows."""
    root = new_path(spark, "ingest_stream")
    raw = ST.stream_table(spark, tables_dir, "raw_posts")
    ST.ingest_posts_stream(spark, raw, f"{root}/sink", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/sink/posts").drop("batch")


def score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream captures through one pinned model version; returns the sink's contents."""
    model = _search_model(spark, tables_dir)
    root = new_path(spark, "score_stream")
    captures = ST.stream_table(spark, tables_dir, "posts")
    ST.score_stream(spark, captures, model, f"{root}/sink", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/sink")


def answer_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream search requests into scored answers that continue each reader's session; returns all answers."""
    posts = _posts(spark, tables_dir)
    model = _search_model(spark, tables_dir)
    root = new_path(spark, "answer_sessions_stream")
    requests = ST.stream_table(spark, tables_dir, "search_requests")
    ST.answer_sessions_stream(spark, requests, materialize(S.searchable(posts)), posts, model, f"{root}/sink", f"{root}/checkpoint")
    return ST.session_answers(spark, f"{root}/sink")
