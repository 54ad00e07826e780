"""The twenty numeric features of a post, as column expressions on the store layout.

Names follow the service's historical names.  Two ratios are the inverse of
what their names suggest (retweets over favourites, followers over friends);
the names and formulas are kept so figures stay comparable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature columns in the order extract_features returns them.
FEATURES = [
    "character_count", "word_count", "average_word_length", "favourite_retweet_ratio",
    "following_followers_ratio", "contains_url", "user_has_url", "hashtag_count", "has_geo",
    "user_verified", "changed_profile", "changed_picture", "changed_user_profile",
    "contains_media", "description_length", "retweet_count", "favorite_count",
    "followers_count", "friends_count", "statuses_count",
]

# Post fields the features read; reductions carry only these.
FEATURE_FIELDS = ["full_text", "retweet_count", "favorite_count", "geo", "entities", "user"]

COUNT_SOURCES = {
    "retweet_count": "retweet_count",
    "favorite_count": "favorite_count",
    "followers_count": "user.followers_count",
    "friends_count": "user.friends_count",
    "statuses_count": "user.statuses_count",
}


def _flag(c: Column) -> Column:
    """Boolean to 1.0 / 0.0, NULL counted as false."""
    return F.when(c, F.lit(1.0)).otherwise(F.lit(0.0))


def float32(c: Column) -> Column:
    """Round to the nearest 32-bit float and widen back to DOUBLE.

    ``nanvl`` keeps the FLOAT step in the plan; a bare cast-to-float-then-double
    is folded by the optimizer into a single cast that skips the rounding.
    """
    f = c.cast("float")
    return F.nanvl(f, F.lit(float("nan")).cast("float")).cast("double")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the divisor is 0 or NULL (never raises under ANSI)."""
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(F.coalesce(num, F.lit(0.0)) / den)


def feature_columns() -> dict[str, Column]:
    """Every feature as a DOUBLE that is never NULL; NULL inputs count as empty or 0."""
    text = F.coalesce(F.col("full_text"), F.lit(""))
    chars = F.length(text).cast("double")
    words = F.size(F.split(text, " ", -1)).cast("double")
    counts = {k: F.coalesce(F.col(v).cast("double"), F.lit(0.0)) for k, v in COUNT_SOURCES.items()}
    changed_profile = _flag(~F.col("user.default_profile"))
    changed_picture = _flag(~F.col("user.default_profile_image"))
    cols = {
        "character_count": chars,
        "word_count": words,
        "average_word_length": chars / words,
        "favourite_retweet_ratio": _ratio(counts["retweet_count"], counts["favorite_count"]),
        "following_followers_ratio": _ratio(counts["followers_count"], counts["friends_count"]),
        "contains_url": _flag(F.array_size("entities.urls") > 0),
        "user_has_url": _flag(F.col("user.url").isNotNull()),
        "hashtag_count": F.coalesce(F.array_size("entities.hashtags"), F.lit(0)).cast("double"),
        "has_geo": _flag(F.col("geo").isNotNull()),
        "user_verified": _flag(F.col("user.verified")),
        "changed_profile": changed_profile,
        "changed_picture": changed_picture,
        "changed_user_profile": changed_profile * changed_picture,
        "contains_media": _flag(F.array_size("entities.media") > 0),
        "description_length": F.length(F.coalesce(F.col("user.description"), F.lit(""))).cast("double"),
        **counts,
    }
    return {k: cols[k] for k in FEATURES}


def compat_feature_columns() -> dict[str, Column]:
    """Features with the historical quirks, to compare with the published model.

    Media is never detected; a NULL url list counts as a url and NULL hashtags
    as -1 (the old ``size(NULL) = -1``); counts go through 32-bit floats; a NULL
    text has no character count and -1 words; author flags and the bio length
    keep NULL where an input is NULL.  NULL rows are those the old service
    could not score.
    """
    text = F.col("full_text")
    chars = F.length(text).cast("double")
    words = F.when(text.isNull(), F.lit(-1.0)).otherwise(F.size(F.split(text, " ", -1)).cast("double"))
    counts = {k: float32(F.col(v)) for k, v in COUNT_SOURCES.items()}

    def legacy_size(arr: str) -> Column:
        return F.coalesce(F.array_size(arr), F.lit(-1))

    changed_profile = (~F.col("user.default_profile")).cast("double")
    changed_picture = (~F.col("user.default_profile_image")).cast("double")
    cols = {
        "character_count": chars,
        "word_count": words,
        "average_word_length": F.coalesce(F.try_divide(chars, words), F.lit(0.0)),
        "favourite_retweet_ratio": F.coalesce(F.try_divide(counts["retweet_count"], counts["favorite_count"]),
                                              F.lit(0.0)),
        "following_followers_ratio": F.coalesce(F.try_divide(counts["followers_count"], counts["friends_count"]),
                                                F.lit(0.0)),
        "contains_url": _flag(legacy_size("entities.urls") != 0),
        "user_has_url": _flag(F.col("user.url").isNotNull()),
        "hashtag_count": legacy_size("entities.hashtags").cast("double"),
        "has_geo": _flag(F.col("geo").isNotNull()),
        "user_verified": F.col("user.verified").cast("double"),
        "changed_profile": changed_profile,
        "changed_picture": changed_picture,
        "changed_user_profile": ((~F.col("user.default_profile")) & (~F.col("user.default_profile_image")))
        .cast("double"),
        "contains_media": F.lit(0.0),
        "description_length": F.length(F.col("user.description")).cast("double"),
        **counts,
    }
    return {k: cols[k] for k in FEATURES}
