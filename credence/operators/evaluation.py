"""Quality figures of scored labelled rows.  Class 1 (verified, credible) is positive.

All operators take any table with ``label``, ``prediction`` and a ``score``
column, so they work the same on model output and on hand-made predictions.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.labels import VERIFIED, label_index, resolve_vote
from credence.operators.ranking import global_position
from credence.session import materialize

RATIO_COLUMNS = ["accuracy", "precision", "recall", "f1", "f_half", "f5_compat"]


def stand_in_predictions(training: DataFrame) -> DataFrame:
    """Deterministic predictions for every valid labelled row (copies count).

    score = ((id mod 100) + 30 * label) / 130 and prediction = score >= 0.5.
    They depend only on the row, which makes every evaluation figure checkable
    without a fitted model.
    """
    label = label_index(F.col("labelS"))
    score = (F.pmod(F.col("id"), F.lit(100)) + 30 * F.col("label")) / 130.0
    return (training.select("id", label.alias("label")).where(F.col("label").isNotNull())
            .withColumn("score", score)
            .withColumn("prediction", (F.col("score") >= 0.5).cast("int")))


def confusion_counts(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn in one partial/final aggregation, of all rows or of each group."""
    p = F.col("prediction") == 1
    y = F.col("label") == 1
    return scored.groupBy(*(groups or [])).agg(
        F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"), F.count_if(~p & ~y).alias("tn"),
    )


def _div(a: Column, b: Column) -> Column:
    """a / b as DOUBLE, NULL for a zero or NULL denominator."""
    return F.when(b.isNull() | (b == 0), F.lit(None).cast("double")).otherwise(a.cast("double") / b)


def ratio_columns() -> dict[str, Column]:
    """Accuracy, precision, recall, F1, F0.5 and the historical 'f5' from tp/fp/fn/tn."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    prec = _div(tp, tp + fp)
    rec = _div(tp, tp + fn)
    return {
        "accuracy": _div(tp + tn, tp + fp + fn + tn),
        "precision": prec,
        "recall": rec,
        "f1": _div(2 * prec * rec, prec + rec),
        "f_half": _div(1.25 * prec * rec, 0.25 * prec + rec),
        # The old service divided by 0.5P + R; kept to compare with its figures.
        "f5_compat": _div(1.25 * prec * rec, 0.5 * prec + rec),
    }


def classification_metrics(counts: DataFrame) -> DataFrame:
    return counts.select(*[c.alias(n) for n, c in ratio_columns().items()])


def daily_agreement(feedback: DataFrame) -> DataFrame:
    """Confusion counts and ratios of the shown verdicts against the readers' labels, per day of the vote.

    A vote counts once, however often it was sent; one without a prediction or an answer doesn't count.
    """
    votes = (feedback.dropDuplicates(["feedback_id"]).withColumn("reader", resolve_vote(F.col("prediction"), F.col("change")))
             .where(F.col("reader").isNotNull()))
    shown, verified = F.col("prediction") == 1, F.col("reader") == VERIFIED
    counts = votes.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("votes"), F.count_if(shown & verified).alias("tp"), F.count_if(shown & ~verified).alias("fp"),
        F.count_if(~shown & verified).alias("fn"), F.count_if(~shown & ~verified).alias("tn"))
    ratios = ratio_columns()
    return counts.select("*", *[ratios[n].alias(n) for n in ("accuracy", "precision", "recall")])


def class_counts(scored: DataFrame) -> tuple[int, int]:
    row = scored.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def roc_auc_value(scored: DataFrame, score_col: str = "score", bins: int = 0,
                  counts: tuple[int, int] | None = None) -> float | None:
    """Area under the ROC curve, ties counting one half; None when a class is absent.

    ``bins=0`` is exact: MLlib sorts all scores across the cluster and sums
    per-partition prefix counts.  ``bins > 0`` first merges neighbouring scores
    into at most that many bins, for very large scored sets.
    """
    positives, negatives = counts or class_counts(scored)
    if positives == 0 or negatives == 0:
        return None
    data = scored.select(F.col(score_col).cast("double").alias("score"), F.col("label").cast("double").alias("label"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC", numBins=bins)
    return float(ev.evaluate(data))


def roc_auc(spark: SparkSession, scored: DataFrame, bins: int = 0, name: str = "auc") -> DataFrame:
    """One row: the AUC (exact, or binned when ``bins > 0``), positives, negatives."""
    p, n = class_counts(scored)
    auc = roc_auc_value(scored, bins=bins, counts=(p, n))
    return spark.createDataFrame([(auc, p, n)], f"{name} double, positives long, negatives long")


def roc_auc_by_group(scored: DataFrame, groups: list[str]) -> DataFrame:
    """The exact ROC area of every group in one job: the ``groups`` columns, rows, positives, negatives and auc.

    Equal scores are merged first.  All groups are then ordered together, and a running total of the negatives gives how many
    lie below each score, so a large group is spread over tasks like any other.  ``auc`` is null when a class is absent.
    """
    merged = materialize(scored.groupBy(*groups, F.col("score").cast("double").alias("_score")).agg(
        F.count_if(F.col("label") == 1).alias("_p"), F.count_if(F.col("label") == 0).alias("_n")))
    placed = global_position(merged, [(F.col(c), True) for c in [*groups, "_score"]], "_before", "_n")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    # Twice the number of pairs in the right order, ties counting one: whole numbers until the end.
    sums = placed.groupBy(*groups).agg(F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"), F.min("_before").alias("_start"),
                                       F.sum(wide("_p") * (2 * wide("_before") + wide("_n"))).alias("_pairs"))
    area = (F.col("_pairs") - 2 * wide("_start") * wide("positives")).cast("double") / (2.0 * F.col("positives") * F.col("negatives"))
    return sums.select(*groups, (F.col("positives") + F.col("negatives")).alias("rows"), "positives", "negatives",
                       F.when((F.col("positives") > 0) & (F.col("negatives") > 0), area).alias("auc"))


def figures_by_group(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Counts, ratios and exact ROC area of every group, such as one for each of many models."""
    counts = confusion_counts(scored, groups)
    ratios = counts.select("*", *[c.alias(n) for n, c in ratio_columns().items()])
    areas = roc_auc_by_group(scored, groups).select(F.struct(*groups).alias("_group"), "auc")
    return ratios.join(areas, F.struct(*groups).eqNullSafe(F.col("_group"))).drop("_group")


def misclassified(scored: DataFrame, limit: int = 50) -> DataFrame:
    """The first ``limit`` distinct wrongly predicted (id, label) rows by id, then label."""
    return (scored.where(F.col("label") != F.col("prediction"))
            .select("id", F.col("label").cast("int"), "score", F.col("prediction").cast("int"))
            .dropDuplicates(["id", "label"])
            .orderBy("id", "label").limit(limit))
