"""Labelled documents for the corpus classifiers: folds and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: its id decides, so a document is never both learnt from and held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def training_texts(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int | None,
                   limit: int) -> DataFrame:
    """At most ``limit`` labelled texts, as (text, label), chosen by a hash of their ids.

    Leaves out the fold ``held_out`` and labels that are neither 0 nor 1.  An id that is
    labelled twice counts once, with the larger label.  The chosen ids are few by
    construction, so they are broadcast and the texts stay where they are.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if held_out is not None:
        chosen = chosen.where(fold(folds) != held_out)
    chosen = (chosen.groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
