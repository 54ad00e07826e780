"""Feature sets: which scalars (and whether word counts) go into a model's vector."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = [
    "character_count", "word_count", "contains_url", "hashtag_count", "retweet_count",
    "favorite_count", "followers_count", "friends_count", "statuses_count", "user_has_url",
    "user_verified", "changed_profile", "changed_picture", "contains_media", "description_length",
]


def _without(*names: str) -> list[str]:
    return [c for c in BASE if c not in names]


# Feature set number -> (name, scalar columns in vector order, whether word counts follow).
FEATURE_SETS: dict[int, tuple[str, list[str], bool]] = {
    0: ("base", BASE, True),
    1: ("no_url", _without("contains_url"), True),
    2: ("no_words", BASE, False),
    3: ("no_post_stats", _without("character_count", "word_count", "hashtag_count", "retweet_count",
                                  "favorite_count", "contains_media"), True),
    4: ("no_audience", _without("followers_count", "friends_count", "statuses_count"), True),
    5: ("no_profile", _without("user_has_url", "user_verified", "changed_profile", "changed_picture",
                               "description_length"), True),
    6: ("url_only", ["contains_url"], False),
    7: ("url_words", ["contains_url"], True),
    8: ("ratios", ["average_word_length", "contains_url", "hashtag_count", "favourite_retweet_ratio",
                   "following_followers_ratio", "statuses_count", "user_has_url", "user_verified",
                   "changed_user_profile", "contains_media", "description_length"], True),
    9: ("all", BASE + ["average_word_length", "favourite_retweet_ratio", "following_followers_ratio",
                       "changed_user_profile"], True),
}


def feature_set(f: int) -> tuple[list[str], bool]:
    if f not in FEATURE_SETS:
        raise ValueError(f"feature set must be 0-9, got {f}")
    _, scalars, words = FEATURE_SETS[f]
    return list(scalars), words


def feature_names(f: int, terms: list[str]) -> list[str]:
    """Name of every vector position: scalars first, then vocabulary terms."""
    scalars, words = feature_set(f)
    return scalars + (list(terms) if words else [])


def assembler(f: int, with_words: bool, output_col: str = "features") -> VectorAssembler:
    """MLlib assembler of feature set ``f``; word counts come from column ``counts``."""
    scalars, words = feature_set(f)
    inputs = scalars + (["counts"] if words and with_words else [])
    return VectorAssembler(inputCols=inputs, outputCol=output_col, handleInvalid="error")


def assemble_long(features: DataFrame, term_counts: DataFrame, f: int) -> DataFrame:
    """Long form of feature set ``f``: one row per id and non-zero vector position.

    Scalars take positions 0..k-1 and word counts k + term_index, as the
    vector assembler lays them out.
    """
    scalars, words = feature_set(f)
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(n).alias("name"), F.col(n).alias("value"))
                      for i, n in enumerate(scalars)])
    scalar_rows = features.select("id", F.explode(cells).alias("c")).select("id", "c.*") \
        .where(F.col("value") != 0)
    if not words:
        return scalar_rows
    word_rows = term_counts.select(
        "id", (F.col("term_index") + len(scalars)).alias("position"), F.col("term").alias("name"),
        F.col("count").alias("value")).where(F.col("value") != 0)
    return scalar_rows.unionByName(word_rows)
