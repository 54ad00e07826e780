"""Fixed schemas of every table the package reads or writes.

Schemas are never inferred: a missing optional field becomes NULL instead of
changing the layout from one batch to the next.
"""

from pyspark.sql import types as T

_S, _L, _D, _B, _I = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _list_of(field: str) -> T.ArrayType:
    return T.ArrayType(_struct((field, _S)))


ENTITIES = _struct(
    ("urls", _list_of("url")),
    ("hashtags", _list_of("text")),
    ("user_mentions", _list_of("screen_name")),
    ("media", _list_of("type")),
)

USER = _struct(
    ("id", _L), ("screen_name", _S), ("description", _S), ("url", _S),
    ("followers_count", _L), ("friends_count", _L), ("statuses_count", _L),
    ("verified", _B), ("default_profile", _B), ("default_profile_image", _B),
)

GEO = _struct(("type", _S), ("coordinates", T.ArrayType(_D)))

# The post store: one row per capture of a post.
POSTS = _struct(
    ("id", _L), ("created_at", _TS), ("fetched_at", _TS), ("lang", _S), ("full_text", _S),
    ("retweet_count", _L), ("favorite_count", _L),
    ("retweeted_status", _struct(("id", _L))),
    ("geo", GEO), ("entities", ENTITIES), ("user", USER),
)

# Labelled posts: the post layout plus the reader's label.
TRAINING = T.StructType(POSTS.fields + [T.StructField("labelS", _S, True)])

RAW_POSTS = _struct(
    ("capture_id", _L), ("fetched_at", _TS), ("query", _S), ("result_type", _S),
    ("page", _I), ("payload", _S),
)

FEEDBACK = _struct(
    ("feedback_id", _L), ("post_id", _L), ("prediction", _D), ("change", _B), ("ts", _TS),
)

# The search history exactly as the service writes it: every column is text.
SEARCHES = _struct(
    ("query", _S), ("searches", _S), ("credible", _S), ("uncredible", _S), ("recent", _S),
)

SEARCH_REQUESTS = _struct(
    ("request_id", _L), ("session_id", _L), ("requested_at", _TS), ("query", _S),
    ("setting", _S), ("lang", _S), ("page", _I),
)

TRENDS = _struct(
    ("location_id", _S), ("as_of", _TS), ("position", _I), ("name", _S), ("tweet_volume", _L),
)

LOCATIONS = _struct(("id", _S), ("name", _S))

TABLES = {
    "posts": POSTS,
    "training": TRAINING,
    "raw_posts": RAW_POSTS,
    "feedback": FEEDBACK,
    "searches": SEARCHES,
    "search_requests": SEARCH_REQUESTS,
    "trends": TRENDS,
    "locations": LOCATIONS,
}

# Flat view of a post, as reports and parsed captures show it.
FLAT_POST_COLUMNS = [
    "id", "created_at", "fetched_at", "lang", "full_text", "retweet_count", "favorite_count",
    "retweet_of", "geo_type", "geo_coordinates", "urls", "hashtags", "mentions", "media_types",
    "user_id", "user_screen_name", "user_description", "user_url", "user_followers_count",
    "user_friends_count", "user_statuses_count", "user_verified", "user_default_profile",
    "user_default_profile_image",
]
