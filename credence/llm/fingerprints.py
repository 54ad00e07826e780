"""Threshold-scaled document fingerprints.

A fingerprint keeps the hash of every five-word shingle that lies below a fixed
fraction of the hash range.  Long texts so keep more hashes than short ones, which
lets the share of one text that another contains be estimated however unequal
their lengths; the union of two fingerprints is the fingerprint of both texts.
Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_SHARE = 1 / 8
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _below_mark(hashes: Column, share: float) -> Column:
    """The hashes below ``share`` of the range; the smallest of all if none is."""
    mark = F.lit(int(-(2**63) + share * 2**64))
    return _let(F.filter(hashes, lambda h: h < mark),
                lambda kept: F.when((F.size(kept) > 0) | (F.size(hashes) == 0), kept)
                .otherwise(F.array(F.array_min(hashes))))


def sketch(text: Column, share: float = KEPT_SHARE, width: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct shingle hashes of a text that fall below ``share`` of the hash range.

    Words are runs of letters, digits and non-ASCII characters, in lower case.  A
    text of fewer words than a shingle is one shingle.  If no hash falls below the
    mark, the smallest stands for the text, so only texts without words (null and
    empty ones too) have an empty sketch.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD, " ")), " ")
    # Each word is hashed once; a shingle is a mix of the hashes of its words.
    hashes = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - width, F.lit(0)))
        mixed = F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]))
        return F.when(F.size(h) > 0, mixed).otherwise(F.array().cast("array<bigint>"))

    kept = _let(_let(hashes, shingles), lambda all_hashes: _below_mark(all_hashes, share))
    return F.array_sort(F.array_distinct(kept))


def merged(left: Column, right: Column, share: float = KEPT_SHARE) -> Column:
    """The sketch of two texts taken together, from their sketches."""
    return F.array_sort(_let(F.array_union(left, right), lambda both: _below_mark(both, share)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too; null for an empty ``part``."""
    return F.when(F.size(part) > 0, F.size(F.array_intersect(part, whole)) / F.size(part))


def likeness(left: Column, right: Column) -> Column:
    """Estimated number of shingles in both over that in either; 1 for two empty sketches."""
    common = F.size(F.array_intersect(left, right))
    return _let(common, lambda both: F.when(F.size(left) + F.size(right) > 0,
                                            both / (F.size(left) + F.size(right) - both)).otherwise(F.lit(1.0)))


def written(sketched: Column) -> Column:
    """A sketch as text: its hashes in order, 16 hex digits each."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def fingerprint_documents(documents: DataFrame, share: float = KEPT_SHARE) -> DataFrame:
    """``doc_id`` and the ``sketch`` of every document's text."""
    return documents.select("doc_id", sketch(F.col("text"), share).alias("sketch"))


def with_next(rows: DataFrame, tie: str, groups: int) -> DataFrame:
    """Add ``next``: the row with the next smaller doc_id, as a struct; the first row follows the last.

    Rows are dealt into ``groups`` ranges of doc_id, so that no task orders the
    whole table; the first row of each range is also handed to the range before it.
    Rows that repeat a doc_id stand in the order of the column ``tie``; those without a
    doc_id come last.
    """
    steps = [i / groups for i in range(1, groups)]
    bounds = sorted(set(rows.approxQuantile("doc_id", steps, 0.25 / groups))) if steps else []
    above = F.filter(F.array(*[F.lit(int(b)) for b in bounds]).cast("array<bigint>"), lambda b: b < F.col("doc_id"))
    row = F.struct(*rows.columns)
    placed = rows.select(row.alias("row"), F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(above)).alias("part"),
                         F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.col(tie).alias("tie")).alias("place"))
    # At most one row for each range, so these are safe to order in one task and to broadcast.
    heads = placed.groupBy("part").agg(F.max("place").alias("head"))
    everyone = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select(F.col("part").alias("of"), "head", F.coalesce(
        F.lead("part").over(Window.orderBy("part")), F.first("part").over(everyone)).alias("also"))
    own = F.struct(F.col("part").alias("part"), F.lit(0).alias("lent"))
    parts = F.when(F.col("of").isNull(), F.array(own)).otherwise(
        F.array(own, F.struct(F.col("also").alias("part"), F.lit(1).alias("lent"))))
    dealt = (placed.join(F.broadcast(heads), (F.col("part") == F.col("of")) & (F.col("place") == F.col("head")), "left")
             .select("row", "place", F.explode(parts).alias("in")))
    order = Window.partitionBy("in.part").orderBy("in.lent", F.desc("place"))
    return (dealt.withColumn("next", F.lead("row").over(order)).where("in.lent = 0").select("row.*", "next"))


def compare_with_edits(documents: DataFrame, share: float = KEPT_SHARE, groups: int | None = None) -> DataFrame:
    """Fingerprint each text and an edited copy of it, and say how alike they and neighbours look.

    The edited copy has its last third replaced by the beginning of the next
    document, in descending order of doc_id.  Returns doc_id, n_chars, edited (the
    copy), sketch, edited_sketch, near_edited and near_next.  A null text counts as
    empty; a table of one document has itself as its next one.
    """
    groups = groups or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("tie"), sketch(text, share).alias("sketch"))
    moved = F.floor(F.length("text") / 3).cast("int")
    pairs = with_next(rows, "tie", groups).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "sketch", F.col("next.sketch").alias("next_sketch"),
        F.concat(F.col("text").substr(F.lit(1), F.length("text") - moved),
                 F.col("next.text").substr(F.lit(1), moved)).alias("edited"))
    return (pairs.withColumn("edited_sketch", sketch(F.col("edited"), share))
            .select("doc_id", "n_chars", "edited", "sketch", "edited_sketch",
                    likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                    likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next")))
