"""Jobs that carry what readers and captures add back into the service.

Votes become training rows and then a new model; logged searches become history and then
reports; new captures change the store and then its verdicts.  What a job adds for good goes to
a folder that the caller names, so the next run finds it there; without one, the job
uses a new folder below the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence import schemas
from credence.functions.features import FEATURE_FIELDS
from credence.functions.text import normalize_query
from credence.operators import evaluation as E
from credence.operators import feedback as FB
from credence.operators import history as H
from credence.operators import search as S
from credence.operators import trends as TR
from credence.operators.features import split_labelled
from credence.operators.text import fit_vocabulary, vocabulary_terms
from credence.plans import models as M
from credence.plans import scoring as SC
from credence.plans import training as TN
from credence.session import materialize, new_path, path_exists, table_path
from credence.sources.posts import (current_posts, flatten_posts, latest_captures, merge_posts, parse_captures,
                                    split_captures)
from credence.sources.search_index import SearchIndex
from credence.sources.store import read_store, write_store
from credence.sources.tables import latest_version, read_table, write_version


def _not_yet_in(rows: DataFrame, folder: str, key: str) -> DataFrame:
    """Rows whose ``key`` an earlier run hasn't written to ``folder``."""
    if not path_exists(rows.sparkSession, folder):
        return rows
    return rows.join(rows.sparkSession.read.parquet(folder).select(key), key, "left_anti")


def learn_from_votes(spark: SparkSession, tables_dir: str, learned: str | None = None) -> DataFrame:
    """Add reader votes to the training set, retrain, save the model and rescore every post.

    ``learned`` is the folder that keeps the added training rows (``votes``), the models and the
    verdicts from run to run; a vote that it holds is not added again.  One row per post: id, votes,
    train_rows, model_version, previous_verdict and verdict.
    """
    root = learned or new_path(spark, "learned")
    posts, training = (read_table(spark, tables_dir, name) for name in ("posts", "training"))
    resolved, _ = FB.resolve_feedback(read_table(spark, tables_dir, "feedback"))
    resolved = materialize(resolved)
    known, unknown = FB.attach_to_store(_not_yet_in(resolved, f"{root}/votes", "feedback_id"), posts)
    known.select("feedback_id", *schemas.TRAINING.names).write.mode("append").parquet(f"{root}/votes")
    unknown.write.mode("overwrite").parquet(f"{root}/pending")
    added = spark.read.parquet(f"{root}/votes").select(*schemas.TRAINING.names)

    before = SC.search_model(spark, table_path(tables_dir, "training"))
    enlarged = training.unionByName(added)
    model = SC.train_search_model(spark, enlarged, f"{root}/models")
    train_rows = split_labelled(enlarged)[0].count()
    prepared = materialize(M.prepare(latest_captures(posts, columns=FEATURE_FIELDS)))
    judged = [m.transform(prepared).select("id", M.verdict(F.col("prediction")).alias(name))
              for m, name in ((before, "previous_verdict"), (model, "verdict"))]
    votes = resolved.groupBy(F.col("post_id").alias("id")).agg(F.count("*").alias("votes"))
    out = judged[0].join(judged[1], "id").join(votes, "id", "left").select(
        "id", F.coalesce("votes", F.lit(0)).alias("votes"), F.lit(train_rows).cast("long").alias("train_rows"),
        F.lit(model.version).alias("model_version"), "previous_verdict", "verdict")
    return spark.read.parquet(write_version(out, f"{root}/verdicts"))


def search_reports(spark: SparkSession, tables_dir: str, k: int = 10, recorded: str | None = None) -> DataFrame:
    """Record newly logged searches, then report the top and the recent searches of the whole history.

    ``recorded`` is the folder that keeps recorded searches from run to run; a request that it
    holds is not recorded again.
    """
    root = recorded or new_path(spark, "recorded_searches")
    new = H.new_search_rows(_not_yet_in(read_table(spark, tables_dir, "search_requests"), root, "request_id"), keep=["request_id"])
    new.write.mode("append").parquet(root)
    history = read_table(spark, tables_dir, "searches").unionByName(spark.read.parquet(root).drop("request_id"))
    return H.search_reports(materialize(H.rollup_searches(H.load_searches(history))), k)


def continue_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page after the last one of every reader session, with verdicts: only those posts are scored."""
    posts = read_table(spark, tables_dir, "posts")
    current = materialize(S.searchable(posts))
    shown = materialize(S.next_pages(current, read_table(spark, tables_dir, "search_requests")))
    scored = SC.score_ids(spark, posts, shown.select("id"), SC.search_model(spark, table_path(tables_dir, "training")))
    return shown.join(scored, "id").select("session_id", "page", "ordinal", "id", "is_last", "verdict", "explanation")


def trend_credibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of the posts that each current trend brings up is credible."""
    posts = read_table(spark, tables_dir, "posts")
    trends = materialize(TR.latest_snapshots(read_table(spark, tables_dir, "trends"))
                         .select("location_id", "position", "name", normalize_query(F.col("name")).alias("query")))
    current = materialize(S.searchable(posts))
    originals = current.where(~F.col("is_retweet"))
    pairs = materialize(S.match_queries(originals, trends.select("query").where(F.length("query") > 0).distinct()))
    scored = SC.score_ids(spark, posts, pairs.select("id"), SC.search_model(spark, table_path(tables_dir, "training")))
    shares = pairs.join(scored, "id").groupBy("query").agg(
        F.count("*").alias("posts"), F.count_if(F.col("verdict") == "credible").alias("credible"))
    return trends.join(shares, "query", "left").withColumns(
        {name: F.coalesce(name, F.lit(0)).cast("long") for name in ("posts", "credible")}).select(
        "location_id", "position", "name", "posts", "credible",
        H.percentage(F.col("credible"), F.col("posts") - F.col("credible")).alias("percentage"))


def refresh_verdicts(spark: SparkSession, tables_dir: str, scores: str | None = None) -> DataFrame:
    """Merge new captures into the store and score only posts that are new or have changed.

    ``scores`` is the folder of the scores table, as versions; its next version has the new
    verdicts and, for all other posts, the earlier ones.  Without it, the posts of
    the old store are scored first.  Returns the new and changed posts.
    """
    posts = read_table(spark, tables_dir, "posts")
    model = SC.search_model(spark, table_path(tables_dir, "training"))
    root = new_path(spark, "refreshed")
    parsed, bad = split_captures(materialize(parse_captures(read_table(spark, tables_dir, "raw_posts"))), for_store=True)
    bad.write.parquet(f"{root}/quarantine")
    merged = read_store(spark, write_store(spark, merge_posts(posts, parsed), f"{root}/store"))
    same = F.struct("old.*").eqNullSafe(F.struct("new.*"))
    changes = (flatten_posts(merged).alias("new").join(current_posts(posts).alias("old"), F.col("new.id") == F.col("old.id"), "left")
               .where(~same).select("new.id", F.when(F.col("old.id").isNull(), "new").otherwise("updated").alias("change")))
    changed = merged.join(materialize(changes), "id")
    scored = materialize(M.score(spark, model, changed, keep=["change", "fetched_at"]))
    if scores is None:
        scores = f"{root}/scores"
        SC.write_scores(spark, SC.score_store(spark, posts, model), model, scores)
    earlier = spark.read.parquet(latest_version(spark, scores))
    fresh = scored.select("id", F.lit(model.version).alias("model_version"), "prediction", "verdict", "explanation")
    write_version(earlier.join(fresh, "id", "left_anti").unionByName(fresh), scores)
    return scored.select("id", "change", "fetched_at", "verdict", "explanation")


def index_posts(spark: SparkSession, tables_dir: str, index: str | None = None) -> DataFrame:
    """Index all posts for searching, bring the index up to date with new captures, and count the posts of each word, tag and name.

    ``index`` is the folder that keeps the index from run to run; posts and captures that it has are not indexed again.
    """
    posts = read_table(spark, tables_dir, "posts")
    kept = SearchIndex(spark, index or new_path(spark, "search_index"))
    kept.build(posts)
    parsed, bad = split_captures(materialize(parse_captures(read_table(spark, tables_dir, "raw_posts"))), for_store=True)
    bad.write.parquet(f"{new_path(spark, 'indexed')}/quarantine")
    kept.update(posts, parsed, SC.training_fingerprint(spark, table_path(tables_dir, "raw_posts")))
    return kept.counts().where("kind != 'symbol'")


def monitor_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, how often readers agreed with the verdicts they were shown."""
    return E.daily_agreement(read_table(spark, tables_dir, "feedback"))


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return TN.prepared_sides(spark, split_labelled(read_table(spark, tables_dir, "training"))[0])


def _default_models(spark: SparkSession, train: DataFrame) -> list[str]:
    """Folders of two newly saved trees, on feature sets 0 and 9."""
    terms = vocabulary_terms(fit_vocabulary(train))
    return [M.save_model(spark, M.fit_model(train, f, "tree", terms)).path for f in (0, 9)]


def compare_saved_models(spark: SparkSession, tables_dir: str, paths: list[str] | None = None) -> DataFrame:
    """Quality of saved model versions on the same held-out posts, and which one to serve.

    ``paths`` are version folders; by default, trees on feature sets 0 and 9 are fitted and saved
    first.  The choice is written to the work folder with the figures.
    """
    train, test = _sides(spark, tables_dir)
    paths = paths or _default_models(spark, train)
    figures = []
    for model in (M.load_model(spark, path) for path in paths):
        m = TN.evaluate(TN.score_rows(model, test))
        counts = [m[c] for c in ("tp", "fp", "fn", "tn")]
        figures.append((model.version, model.feature_set, sum(counts), *counts, m["accuracy"], m["precision"], m["recall"], m["f1"], m["auc"]))
    best = max(figures, key=lambda row: -1.0 if row[-1] is None else row[-1], default=None)
    rows = spark.createDataFrame([(*row, row is best) for row in figures],
                                 "model_version string, feature_set int, test_rows long, tp long, fp long, fn long, tn long, "
                                 "accuracy double, precision double, recall double, f1 double, auc double, serve boolean")
    return spark.read.parquet(write_version(rows, new_path(spark, "served_model")))


def switch_model(spark: SparkSession, tables_dir: str, served: str | None = None, to: str | None = None) -> DataFrame:
    """Serve another saved model version, and show every post's verdict before and after.

    ``served`` is the folder that says which version is served; scoring jobs follow it when the session setting
    ``spark.credence.served`` names it.  ``to`` is the folder of the new version; calling again with the earlier one switches back.
    By default two trees are saved and compared, and the better one takes over from the other.
    """
    root = served or spark.conf.get(SC.SERVED, None) or new_path(spark, "served")
    before = SC.served_version(spark, root)
    if to is None:
        paths = _default_models(spark, _sides(spark, tables_dir)[0])
        best = compare_saved_models(spark, tables_dir, paths).where("serve").first()["model_version"]
        to = next(path for path in paths if path.endswith(best))
        if before is None:
            before = next(path for path in paths if path != to)
            SC.serve_version(spark, root, before)
    models = [M.load_model(spark, path) for path in (before or to, to)]
    prepared = materialize(M.prepare(latest_captures(read_table(spark, tables_dir, "posts"), columns=FEATURE_FIELDS)))
    old, new = (m.transform(prepared).select("id", M.verdict(F.col("prediction")).alias("verdict")) for m in models)
    out = old.withColumnRenamed("verdict", "previous_verdict").join(new, "id").select(
        "id", F.lit(models[0].version).alias("previous_version"), F.lit(models[1].version).alias("model_version"), "previous_verdict", "verdict")
    rows = spark.read.parquet(write_version(out, new_path(spark, "switched")))
    # Last, so that a run that fails leaves the old version served.
    SC.serve_version(spark, root, to)
    return rows


# Flags of a post or its author by which quality is compared.
GROUP_FLAGS = ["contains_url", "user_has_url", "has_geo", "user_verified", "changed_profile", "changed_picture", "contains_media"]


def quality_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good the verdicts are for each language and kind of post: attribute, value, rows, verified, accuracy and auc.

    Every labelled row is scored once, by a tree that was fitted without the fifth of the posts it belongs to.
    """
    valid = split_labelled(read_table(spark, tables_dir, "training"))[0]
    prepared = materialize(M.prepare(valid.withColumn("fold", TN.fold()), keep=["fold", "lang"]))
    models = TN.in_parallel(lambda k: M.fit_model(prepared.where(F.col("fold") != k), SC.SEARCH_FEATURE_SET), list(range(TN.FOLDS)))
    scored = TN.all_rows([m.transform(prepared.where(F.col("fold") == k)).select("label", "score", "lang", *GROUP_FLAGS) for k, m in enumerate(models)])
    kind = lambda name, value: F.struct(F.lit(name).alias("attribute"), value.alias("value"))
    kinds = F.array(kind("all", F.lit("all")), kind("lang", F.col("lang")), *[kind(f, F.col(f).cast("int").cast("string")) for f in GROUP_FLAGS])
    rows = materialize(scored.select("label", "score", F.explode(kinds).alias("kind")).select("label", "score", "kind.*"))
    right = rows.groupBy("attribute", "value").agg(F.avg(((F.col("score") > 0.5).cast("int") == F.col("label")).cast("double")).alias("accuracy"))
    areas = E.roc_auc_by_group(rows, ["attribute", "value"]).alias("a")
    same = (F.col("a.attribute") == F.col("r.attribute")) & F.col("a.value").eqNullSafe(F.col("r.value"))
    return areas.join(right.alias("r"), same).select("a.attribute", "a.value", "rows", F.col("positives").alias("verified"), "accuracy", "auc")


def tune_tree(spark: SparkSession, tables_dir: str, depths: tuple[int, ...] = (3, 5, 8), bins: tuple[int, ...] = (32, 64)) -> DataFrame:
    """Cross-validate trees over a grid of settings; refit with the best ones and save that tree."""
    train, test = _sides(spark, tables_dir)
    terms = vocabulary_terms(fit_vocabulary(train))
    grid = [{"maxDepth": depth, "maxBins": n} for depth in sorted(set(depths)) for n in sorted(set(bins))]
    means = TN.grid_auc(train, terms, grid)
    best = max(range(len(grid)), key=lambda i: (-1.0 if means[i] is None else means[i], -i))
    model = M.save_model(spark, M.fit_model(train, 0, "tree", terms, grid[best]), info={"cv_auc": means[best]})
    held_out = TN.evaluate(TN.score_rows(model, test))["auc"]
    return spark.createDataFrame([(s["maxDepth"], s["maxBins"], means[i], i == best, held_out if i == best else None)
                                  for i, s in enumerate(grid)],
                                 "max_depth int, max_bins int, auc double, best boolean, test_auc double")
