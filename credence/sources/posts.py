"""The post store: latest capture per post, flat views, parsing raw captures, merging.

The store keeps every capture of a post (re-fetches carry later ``fetched_at``
and higher counts, and some captures are stored twice).  Most jobs read it
through :func:`current_posts`, one row per post id, the latest capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence import schemas
from credence.session import materialize

POST_FIELDS = [f.name for f in schemas.POSTS.fields]
# Fields that can be long; moving them for posts that don't match costs more than a second scan.
WIDE_FIELDS = {"full_text", "geo", "entities", "user"}


def latest_captures(posts: DataFrame, where: Column | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """One row per post id: the capture with the greatest ``fetched_at``, nested layout.

    Rows equal in id and fetched_at are identical copies, so any one of them is
    the answer.  The reduction is a single hash-partitioned aggregation with a
    map-side partial step.

    ``columns`` limits the post fields carried through the shuffle (``id`` and
    ``fetched_at`` always come along), so a job that needs four fields does not
    move whole posts.

    ``where`` is an optional predicate on the post's own columns that the caller
    will apply to the result anyway.  Each capture carries whether it matches, not
    the fields that say so, and the latest one decides: the result equals ``latest_captures(posts).where(where)``
    without posts whose id is NULL.  Small fields are reduced for all posts in one scan.  Where
    ``WIDE_FIELDS`` are wanted, only ids that have at least one matching capture are
    reduced: the candidate ids are materialized once, a small set is broadcast to the
    scan (its size is checked first), otherwise the semi-join shares its shuffle on ``id`` with the reduction.
    """
    keep = POST_FIELDS if columns is None else [c for c in POST_FIELDS if c in ("id", "fetched_at") or c in columns]
    rows = posts.select(*keep)
    if where is not None:
        wide = not WIDE_FIELDS.isdisjoint(keep)
        keep = [*keep, "_matches"]
        rows = posts.withColumn("_matches", where).select(*keep).where("id is not null")
        if wide:
            # The filtering scan runs once: its ids are written to the shared folder,
            # so Spark knows their size when it chooses how to join.
            candidates = materialize(rows.where("_matches").select("id").distinct())
            rows = rows.join(candidates, "id", "left_semi")
    latest = (
        rows.groupBy("id")
        .agg(F.max_by(F.struct(*[c for c in keep if c != "id"]), F.col("fetched_at")).alias("p"))
        .select("id", "p.*")
    )
    return latest.where("_matches").drop("_matches") if where is not None else latest


def flatten_posts(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nested post rows to the flat layout; a NULL struct or list gives NULL."""
    e = F.col("entities")
    u = F.col("user")
    flat = [
        F.col("id"), F.col("created_at"), F.col("fetched_at"), F.col("lang"), F.col("full_text"),
        F.col("retweet_count"), F.col("favorite_count"),
        F.col("retweeted_status.id").alias("retweet_of"),
        F.col("geo.type").alias("geo_type"), F.col("geo.coordinates").alias("geo_coordinates"),
        F.transform(e["urls"], lambda x: x["url"]).alias("urls"),
        F.transform(e["hashtags"], lambda x: x["text"]).alias("hashtags"),
        F.transform(e["user_mentions"], lambda x: x["screen_name"]).alias("mentions"),
        F.transform(e["media"], lambda x: x["type"]).alias("media_types"),
    ] + [u[f.name].alias(f"user_{f.name}") for f in schemas.USER.fields]
    return posts.select(*(keep or []), *flat)


def nest_posts(flat: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Flat post rows back to the store's nested layout (inverse of flatten_posts).

    ``extra`` columns are carried through unchanged after the post fields.  A column
    ``is_retweet`` also marks retweets whose original has no readable id.
    """

    def wrap(arr: str, field: str) -> Column:
        return F.transform(F.col(arr), lambda x: F.struct(x.alias(field)))

    user_cols = [f.name for f in schemas.USER.fields]
    any_user = F.lit(False)
    for c in user_cols:
        any_user = any_user | F.col(f"user_{c}").isNotNull()
    any_entities = (F.col("urls").isNotNull() | F.col("hashtags").isNotNull()
                    | F.col("mentions").isNotNull() | F.col("media_types").isNotNull())
    retweet = F.col("retweet_of").isNotNull()
    if "is_retweet" in flat.columns:
        retweet = retweet | F.col("is_retweet")
    nested = flat.select(
        "id", "created_at", "fetched_at", "lang", "full_text", "retweet_count", "favorite_count",
        F.when(retweet, F.struct(F.col("retweet_of").alias("id"))).alias("retweeted_status"),
        F.when(F.col("geo_type").isNotNull() | F.col("geo_coordinates").isNotNull(),
               F.struct(F.col("geo_type").alias("type"), F.col("geo_coordinates").alias("coordinates")))
        .alias("geo"),
        F.when(any_entities, F.struct(wrap("urls", "url").alias("urls"),
                                      wrap("hashtags", "text").alias("hashtags"),
                                      wrap("mentions", "screen_name").alias("user_mentions"),
                                      wrap("media_types", "type").alias("media")))
        .alias("entities"),
        F.when(any_user, F.struct(*[F.col(f"user_{c}").alias(c) for c in user_cols])).alias("user"),
        *(extra or []),
    )
    return nested.select(*[F.col(f.name).cast(f.dataType) for f in schemas.POSTS.fields], *(extra or []))


def current_posts(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The post store reduced to one flat row per post id, its latest capture.

    With ``columns`` (store field names) only those fields are carried and the
    flat columns derived from missing fields are NULL.
    """
    latest = latest_captures(posts, columns=columns)
    for f in schemas.POSTS.fields:
        if f.name not in latest.columns:
            latest = latest.withColumn(f.name, F.lit(None).cast(f.dataType))
    return flatten_posts(latest)


_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# The service's time format: 'EEE MMM dd HH:mm:ss +0000 yyyy', always UTC.
_CREATED_AT = (rf"^({_WEEKDAYS}) ({'|'.join(_MONTHS)}) (\d\d) (\d\d):(\d\d):([0-5]\d) \+0000 (\d{{4}})\z")


def parse_service_time(text: Column) -> Column:
    """Service timestamp text to a zone-less UTC timestamp; anything else is NULL.

    Built from its parts, so the result does not depend on the session's time
    zone, and impossible dates give NULL instead of an error.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _CREATED_AT, i)

    month = F.array_position(F.array(*[F.lit(m) for m in _MONTHS]), part(2)).cast("int")
    ok = F.coalesce(F.regexp_like(text, F.lit(_CREATED_AT)), F.lit(False))
    ts = F.try_make_timestamp_ntz(
        part(7).cast("int"), month, part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("int"),
    )
    return F.when(ok, ts)


_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


class _Payload:
    """Typed reads from a parsed JSON payload (a VARIANT).

    A value is returned only when its JSON type matches the column: a quoted
    count, a number in a text field or an object where a list belongs all read
    as NULL, exactly as absent or null fields do.
    """

    def __init__(self, v: Column):
        self.v = v

    @staticmethod
    def _kind(x: Column) -> Column:
        return F.schema_of_variant(x)

    def at(self, path: str, base: Column | None = None) -> Column:
        return F.try_variant_get(self.v if base is None else base, path, "variant")

    def long(self, path: str, base: Column | None = None) -> Column:
        x = self.at(path, base)
        return F.when(self._kind(x).isin(*_INTEGER_TYPES), F.try_variant_get(x, "$", "bigint"))

    def text(self, path: str, base: Column | None = None) -> Column:
        x = self.at(path, base)
        return F.when(self._kind(x) == "STRING", F.try_variant_get(x, "$", "string"))

    def flag(self, path: str, base: Column | None = None) -> Column:
        x = self.at(path, base)
        return F.when(self._kind(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))

    def number(self, x: Column) -> Column:
        kind = self._kind(x)
        numeric = kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(x, "$", "double"))

    @staticmethod
    def object_test(x: Column) -> Column:
        """True for a JSON object: only an object converts to a struct."""
        return F.try_variant_get(x, "$", "struct<>").isNotNull()

    def items(self, path: str) -> Column:
        """The elements of a JSON list; NULL for anything else."""
        return F.try_variant_get(self.at(path), "$", "array<variant>")

    def texts_of(self, path: str, field: str) -> Column:
        return F.transform(self.items(path), lambda e: self.text(f"$.{field}", e))


def parse_captures(raw: DataFrame) -> DataFrame:
    """Every distinct capture parsed into flat post columns plus ``is_retweet`` and ``reason``.

    ``reason`` is NULL for a readable payload: a JSON object with an integer
    ``id``, a service-format ``created_at`` and a ``user`` object; otherwise it
    says why the payload cannot be used.  Repeated identical captures count
    once.  Each payload is parsed once into Spark's VARIANT type and every
    field is read with a check of its JSON type: absent, null or mistyped
    fields (a quoted count) become NULL.  Nested objects are extracted once and
    fields are read relative to them, all in one projection.
    """
    raw = raw.dropDuplicates(["capture_id"])
    j = _Payload(F.col("v"))
    parsed = raw.select("capture_id", "fetched_at", F.try_parse_json(F.col("payload")).alias("v"))
    nested = parsed.select(
        "capture_id", "fetched_at", "v",
        j.at("$.user").alias("u"), j.at("$.entities").alias("e"), j.at("$.geo").alias("g"),
    )
    u, e, g = F.col("u"), F.col("e"), F.col("g")
    fields = nested.select(
        "capture_id", "fetched_at",
        _Payload.object_test(F.col("v")).alias("_object"), _Payload.object_test(u).alias("_user"),
        j.long("$.id").alias("id"), parse_service_time(j.text("$.created_at")).alias("created_at"),
        j.text("$.lang").alias("lang"), j.text("$.full_text").alias("full_text"),
        j.long("$.retweet_count").alias("retweet_count"), j.long("$.favorite_count").alias("favorite_count"),
        j.long("$.retweeted_status.id").alias("retweet_of"),
        F.coalesce(_Payload.object_test(j.at("$.retweeted_status")), F.lit(False)).alias("is_retweet"),
        j.text("$.type", g).alias("geo_type"),
        F.transform(_Payload(g).items("$.coordinates"), j.number).alias("geo_coordinates"),
        _Payload(e).texts_of("$.urls", "url").alias("urls"),
        _Payload(e).texts_of("$.hashtags", "text").alias("hashtags"),
        _Payload(e).texts_of("$.user_mentions", "screen_name").alias("mentions"),
        _Payload(e).texts_of("$.media", "type").alias("media_types"),
        j.long("$.id", u).alias("user_id"), j.text("$.screen_name", u).alias("user_screen_name"),
        j.text("$.description", u).alias("user_description"), j.text("$.url", u).alias("user_url"),
        j.long("$.followers_count", u).alias("user_followers_count"),
        j.long("$.friends_count", u).alias("user_friends_count"),
        j.long("$.statuses_count", u).alias("user_statuses_count"),
        j.flag("$.verified", u).alias("user_verified"),
        j.flag("$.default_profile", u).alias("user_default_profile"),
        j.flag("$.default_profile_image", u).alias("user_default_profile_image"),
    )
    reason = (
        F.when(~F.col("_object"), F.lit("not a JSON object"))
        .when(F.col("id").isNull(), F.lit("no integer id"))
        .when(F.col("created_at").isNull(), F.lit("no readable created_at"))
        .when(~F.col("_user"), F.lit("no user object"))
    )
    return fields.select("capture_id", *schemas.FLAT_POST_COLUMNS, "is_retweet", reason.alias("reason"))


def split_captures(checked: DataFrame, for_store: bool = False) -> tuple[DataFrame, DataFrame]:
    """(readable post rows, quarantine of capture_id and reason) from :func:`parse_captures`.

    Rows ``for_store`` keep ``is_retweet``, which the store's layout can hold and the flat one cannot.
    """
    quarantine = checked.where(F.col("reason").isNotNull()).select("capture_id", "reason")
    good = checked.where(F.col("reason").isNull()).select("capture_id", *schemas.FLAT_POST_COLUMNS, *(["is_retweet"] if for_store else []))
    return good, quarantine


def parse_raw_posts(raw: DataFrame, for_store: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse raw captures into flat post rows and a quarantine of unreadable payloads; see :func:`split_captures`."""
    return split_captures(parse_captures(raw), for_store)


def merge_posts(posts: DataFrame, parsed: DataFrame) -> DataFrame:
    """New store contents: per post id the capture with the latest ``fetched_at``.

    ``parsed`` is the flat output of :func:`parse_raw_posts`, best made ``for_store``.  On a tie a parsed
    capture beats a store row, and among parsed captures the greatest
    capture_id wins, so merging the same captures again changes nothing.
    One shuffle on ``id`` with a map-side partial step; returns the nested
    store layout.
    """
    store = (posts.select(*POST_FIELDS)
             .withColumn("_src", F.lit(0)).withColumn("_cap", F.lit(None).cast("long")))
    fresh = nest_posts(parsed.withColumn("_src", F.lit(1)).withColumn("_cap", F.col("capture_id")),
                       extra=["_src", "_cap"])
    fields = [c for c in POST_FIELDS if c != "id"]
    order = F.struct(F.col("fetched_at"), F.col("_src"), F.coalesce(F.col("_cap"), F.lit(-1)))
    return (
        store.unionByName(fresh)
        .groupBy("id")
        .agg(F.max_by(F.struct(*fields), order).alias("p"))
        .select("id", "p.*")
    )
