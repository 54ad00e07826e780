"""Apply each corpus operator to a folder of tables, with the settings meant for production.

Every function takes the Spark session and the folder that holds the tables, and
returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm import (
    decontamination,
    divergence,
    fingerprints,
    labelled,
    mixing,
    near_duplicates,
    quality,
    repeated_paragraphs,
    repeated_text,
    secrets,
    sharding,
    simhash,
    toxicity,
    whitening,
)
from credence.session import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of 64 shards holds each document: doc_id, slot, shard."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", sharding.slot_of(F.col("doc_id")).alias("slot"))
    return sharding.place_documents(documents)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike they are.

    The edited copy ends in the beginning of the next document instead of its own
    last third.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.
    """
    rows = fingerprints.compare_with_edits(_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_chars", _sha256(F.col("edited")).alias("edited_sha256"),
                       fingerprints.written(F.col("sketch")).alias("fingerprint"),
                       fingerprints.written(F.col("edited_sketch")).alias("edited_fingerprint"), "near_edited", "near_next")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document enter a mix as large as the corpus: doc_id, size, source_size, target, taken, copies."""
    plan = mixing.mixing_plan(_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each text, learnt from two thirds of the labels: doc_id, held_out, score, predicted."""
    documents = _table(spark, tables_dir, "documents")
    model = quality.train_quality(documents, _table(spark, tables_dir, "labels"), folds=3, held_out=1)
    return _judged(documents, quality.quality_score(F.col("text"), model), labelled.fold(3) == 1)


def _judged(documents: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in each document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items."""
    found = decontamination.find_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                          _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "found.*", decontamination.is_contaminated(F.col("found")).alias("contaminated")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated", "items")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    A span is written kind:start:end.  The counts and the hash cover the spans that the
    fixed patterns find; ``spans`` also lists literals under sensitive names.
    """
    found = _table(spark, tables_dir, "documents").select("doc_id", secrets.secrets_of(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        _sha256(listed(F.filter("found", lambda s: s.kind != "named"))).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each text, learnt from four fifths of the labels: doc_id, held_out, score, predicted."""
    documents = _table(spark, tables_dir, "documents")
    net = toxicity.train_toxicity(documents, _table(spark, tables_dir, "labels"), folds=5, held_out=0)
    return _judged(documents, toxicity.toxicity_score(F.col("text"), net), labelled.fold(5) == 0)


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text without 50-byte strings of earlier documents: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    cleaned = repeated_text.remove_repeated(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", _sha256(F.col("kept")).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of nearly equal documents that each belongs to: doc_id, group_id (its smallest doc_id), links."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def find_repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that an earlier document has too, one row each: doc_id, start, end, n_words, kept_doc_id."""
    return repeated_paragraphs.repeated_paragraphs(_table(spark, tables_dir, "documents"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings on their 32 leading components, one row for each: vec_id, component, n, deviation, whitened, explained, identity_error."""
    found = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    figures = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "figure")
    return found.select("vec_id", "n", "deviation", "identity_error", figures).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "figure.whitened", "figure.explained", "identity_error")


def group_by_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits at most: doc_id, fingerprint, component_id."""
    found = simhash.simhash_groups(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", simhash.written(F.col("fingerprint")))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ, and by which terms: lang, source, part, item, value, rank."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))
