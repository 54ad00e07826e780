"""Bag-of-words operators: tokens, stop words, vocabulary, term counts, hashing, TF-IDF."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.text import ENGLISH_STOP_WORDS, tokenize
from credence.functions.vectors import vector_entries

VOCAB_SIZE = 2048
MIN_DOC_FREQ = 10
HASH_BUCKETS = 2000


def stop_word_remover(input_col: str = "tokens", output_col: str = "filtered") -> StopWordsRemover:
    """The 181 English stop words, matched ignoring case.

    The case folding locale is fixed, so a node's default locale cannot change
    which tokens are dropped.
    """
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False,
                            stopWords=list(ENGLISH_STOP_WORDS), locale="en_US")


def with_tokens(df: DataFrame, text_col: str = "full_text") -> DataFrame:
    """Add ``tokens``: lower-cased text split at each white-space character."""
    return df.withColumn("tokens", tokenize(F.col(text_col)))


def with_filtered(df: DataFrame, text_col: str = "full_text") -> DataFrame:
    """Add ``tokens`` and ``filtered`` (tokens minus stop words, order and repeats kept)."""
    return stop_word_remover().transform(with_tokens(df, text_col))


def fit_vocabulary(filtered: DataFrame, vocab_size: int = VOCAB_SIZE,
                   min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """The ``vocab_size`` most frequent terms found in at least ``min_doc_freq`` rows.

    Every input row is a document (copies count).  Each token occurrence is one
    record, flagged when it is the first occurrence in its row, so a single
    partial/final aggregation by term yields both counts.  Ties go to the smaller term in code-point order, so the choice does
    not depend on partitioning; the top-k keeps only ``vocab_size`` rows per task.
    """
    # A token starts a document's count when it is the token's first position in that row.
    tokens = filtered.select(F.posexplode("filtered").alias("pos", "term"), "filtered")
    records = tokens.select("term", (F.array_position("filtered", F.col("term")) == F.col("pos") + 1)
                            .cast("int").alias("first"))
    stats = records.groupBy("term").agg(F.count("*").alias("term_count"), F.sum("first").alias("doc_count"))
    top = stats.where(F.col("doc_count") >= min_doc_freq) \
        .orderBy(F.desc("term_count"), F.asc("term")).limit(vocab_size)
    w = Window.orderBy(F.desc("term_count"), F.asc("term"))
    return top.select((F.row_number().over(w) - 1).cast("int").alias("term_index"), "term",
                      F.col("term_count").cast("long"), F.col("doc_count").cast("long"))


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The vocabulary as a list in index order (at most a few thousand terms)."""
    return [r["term"] for r in vocabulary.orderBy("term_index").collect()]


def count_vectorizer(terms: list[str], input_col: str = "filtered", output_col: str = "counts"):
    """A frozen MLlib counter of raw term occurrences (not binary)."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)


def count_terms(filtered: DataFrame, terms: list[str], keys: list[str] | None = None) -> DataFrame:
    """Long-form term counts: one row per row key and vocabulary term present.

    MLlib's counter builds a sparse vector per row and its entries are read
    back as rows, so counting needs no shuffle; the vocabulary (bounded by its
    size cap) travels with the plan as a literal array.
    """
    keys = keys or ["id"]
    if not terms:
        return filtered.select(*keys, F.lit(None).cast("int").alias("term_index"),
                               F.lit(None).cast("string").alias("term"), F.lit(None).cast("double").alias("count")) \
            .limit(0)
    counted = count_vectorizer(terms).transform(filtered)
    names = F.array(*[F.lit(t) for t in terms])
    cells = counted.select(*keys, F.explode(vector_entries(F.col("counts"))).alias("c"))
    return cells.select(*keys, F.col("c.index").cast("int").alias("term_index"),
                        F.element_at(names, F.col("c.index") + 1).alias("term"), F.col("c.value").alias("count"))


def hashing_tf(filtered: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Tokens counted in hashed buckets: one row per id and non-empty bucket.

    A token's bucket is MurmurHash3 (x86, 32-bit, seed 42) of its UTF-8 bytes,
    modulo ``buckets`` made non-negative, as MLlib's HashingTF computes it.
    """
    hashed = HashingTF(inputCol="filtered", outputCol="hashed", numFeatures=buckets).transform(filtered)
    return hashed.select("id", F.explode(vector_entries(F.col("hashed"))).alias("c")).select(
        "id", F.col("c.index").cast("int").alias("bucket"), F.col("c.value").alias("count"))


def tf_idf(counts: DataFrame, documents: int) -> DataFrame:
    """Weight long-form counts by ln((N + 1) / (df + 1)), N documents in total.

    Document frequencies are one small aggregate per vocabulary term, broadcast
    back to the counts.
    """
    df = counts.where(F.col("count") > 0).groupBy("term_index").agg(F.count("*").alias("df"))
    idf = F.log((F.lit(float(documents)) + 1.0) / (F.col("df") + 1.0))
    # One row per vocabulary term, so the broadcast is bounded by the vocabulary cap.
    return counts.join(F.broadcast(df), "term_index").select(
        "id", "term_index", "term", (F.col("count") * idf).alias("weight"))
