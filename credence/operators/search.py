"""Search the post store: match queries, order results, page them and number what is shown.

The remote search service of the original design is restated as Spark jobs
over the post store.  A query is a phrase, a ``#tag`` or an ``@name``; every
job reads current posts (latest capture per id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence import schemas
from credence.functions import text as T
from credence.operators.ranking import global_position
from credence.session import materialize, sized
from credence.sources.posts import flatten_posts, latest_captures

PAGE_SIZE = 25
# What ordering and numbering results reads; whole posts aren't moved for it.
RANKING_FIELDS = ["created_at", "retweet_count", "favorite_count", "retweeted_status"]
SETTINGS = ("top", "new")
# One post in so many is ranked first, to learn how far down results can be wanted.
BOUND_SHARE = 32
# What the sort keys of each order read.
ORDER_FIELDS = {"top": ["retweet_count", "favorite_count"], "new": ["created_at"]}


def normalize(query: str) -> str:
    """Python twin of :func:`credence.functions.text.normalize_query` for parameters."""
    q = query.strip()
    if len(q) >= 2 and q.startswith('"') and q.endswith('"'):
        q = q[1:-1]
    return q.strip().lower()


def match_predicate(query: str) -> Column:
    """Predicate on the store layout: does the post match this (raw) query?  An empty one matches nothing."""
    q = normalize(query)
    if not q:
        return F.lit(False)
    if q.startswith("#"):
        tag = q[1:]
        return F.coalesce(F.exists("entities.hashtags", lambda h: F.lower(h["text"]) == F.lit(tag)), F.lit(False))
    if q.startswith("@"):
        name = q[1:]
        return F.coalesce(
            F.exists("entities.user_mentions", lambda m: F.lower(m["screen_name"]) == F.lit(name)), F.lit(False))
    return F.coalesce(F.lower(F.col("full_text")).rlike(T.phrase_pattern(q)), F.lit(False))


def search_posts(posts: DataFrame, query: str, columns: list[str] | None = None) -> DataFrame:
    """Current posts matching ``query``, store layout.  Retweets match too.

    ``columns`` names the post fields that are wanted; only those are carried.
    """
    found = latest_captures(posts, where=match_predicate(query), columns=columns)
    return found if columns is None else found.select("id", *[c for c in columns if c != "id"])


def is_retweet() -> Column:
    return F.col("retweeted_status").isNotNull()


def order_keys(setting: str) -> list[tuple[Column, bool]]:
    """(expression, ascending) sort keys of a result order; both end with the unique id.

    'top' is most popular first (retweets plus favourites, NULL as 0), 'new' is
    newest first; ties go to the larger id.  Times are compared as stored, so
    the order never depends on the session's time zone.
    """
    if setting == "top":
        popularity = F.coalesce(F.col("retweet_count"), F.lit(0)) + F.coalesce(F.col("favorite_count"), F.lit(0))
        return [(popularity, False), (F.col("id"), False)]
    if setting == "new":
        return [(F.col("created_at"), False), (F.col("id"), False)]
    raise ValueError(f"unknown order {setting!r}; expected 'top' or 'new'")


def top_results(posts: DataFrame, query: str, setting: str, n: int, columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` matching posts in the order, with 0-based ``rank``.

    ``columns`` names the post fields that are wanted, those of the order included; only those are carried.

    The limit is part of the plan, so Spark keeps only ``n`` rows per task before
    the final merge (TakeOrderedAndProject); numbering then runs over ``n`` rows.
    """
    keys = order_keys(setting)
    matched = search_posts(posts, query, columns)
    key_names = [f"_k{i}" for i in range(len(keys))]
    order = [F.asc_nulls_first(a) if up else F.desc_nulls_last(a) for a, (_, up) in zip(key_names, keys)]
    first = matched.select("*", *[k.alias(a) for (k, _), a in zip(keys, key_names)]).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return first.withColumn("rank", (F.row_number().over(w) - 1).cast("int")).drop(*key_names)


def paginate(posts: DataFrame, query: str, setting: str = "top") -> DataFrame:
    """Every matching post with ``rank`` and ``page`` (pages of 25), retweets included.

    Retweets are dropped only after paging, so each page keeps 25 positions.
    """
    ranked = global_position(search_posts(posts, query, RANKING_FIELDS), order_keys(setting))
    return ranked.withColumn("rank", F.col("rank").cast("int")) \
        .withColumn("page", (F.col("rank") / PAGE_SIZE).cast("int"))


def place_of(setting: str) -> Column:
    """A post's place in the order of results, as text: its sort key, a space and its id.

    Larger keys come first in both orders and posts without a key last, with the larger id first among equals.
    """
    (key, _), (number, _) = order_keys(setting)
    return F.concat(F.translate(F.coalesce(key.cast("string"), F.lit("")), " ", "T"), F.lit(" "), number.cast("string"))


def comes_after(cursor: str, setting: str) -> Column:
    """Whether a post comes after a place that :func:`place_of` gave, whatever has become of the post that was there."""
    (key, _), (number, _) = order_keys(setting)
    at, _, last = cursor.rpartition(" ")
    later = number < F.lit(int(last))
    if not at:
        return key.isNull() & later
    mark = F.lit(at).cast("long" if setting == "top" else "timestamp_ntz")
    return key.isNull() | (key < mark) | ((key == mark) & later)


def next_page(posts: DataFrame, query: str, setting: str = "top", cursor: str | None = None) -> DataFrame:
    """The first 25 matching posts after ``cursor``: position, id, is_retweet and next_cursor, the place to go on from.

    Without a cursor this is the first page.  ``next_cursor`` is null if no matching post follows.  The order
    is that of :func:`paginate`, but only one page and the post after it are sorted: each task keeps its first 26 posts.
    """
    found = search_posts(posts, query, RANKING_FIELDS)
    if cursor is not None:
        found = found.where(comes_after(cursor, setting))
    order = [F.desc_nulls_last("_key"), F.desc("id")]
    first = (found.select("id", is_retweet().alias("is_retweet"), place_of(setting).alias("_place"), order_keys(setting)[0][0].alias("_key"))
             .orderBy(*order).limit(PAGE_SIZE + 1))
    page = first.withColumn("position", F.row_number().over(Window.orderBy(*order)) - 1)
    whole = Window.partitionBy(F.lit(0))
    last = F.when(F.max("position").over(whole) == PAGE_SIZE, F.max(F.when(F.col("position") == PAGE_SIZE - 1, F.col("_place"))).over(whole))
    return page.withColumn("next_cursor", last).where(F.col("position") < PAGE_SIZE).select("position", "id", "is_retweet", "next_cursor")


def number_results(paged: DataFrame, setting: str) -> DataFrame:
    """Drop retweets from paged results and number the rest across pages (``ordinal``)."""
    shown = paged.where(~is_retweet())
    return global_position(shown, order_keys(setting), name="ordinal") \
        .withColumn("ordinal", F.col("ordinal").cast("int"))


def drop_retweets(posts: DataFrame) -> DataFrame:
    """Only original posts: the retweet marker alone decides, not an 'RT @' prefix."""
    return posts.where(~is_retweet())


def filter_language(posts: DataFrame, lang: str | None = "en") -> DataFrame:
    """Posts in exactly this language; ``None`` switches the filter off."""
    return posts if lang is None else posts.where(F.col("lang") == F.lit(lang))


def distinct_queries(requests: DataFrame) -> DataFrame:
    """Distinct normalized, non-empty queries of a request log."""
    return requests.select(T.normalize_query(F.col("query")).alias("query")) \
        .where(F.length("query") > 0).distinct()


# Post fields that matching and ranking read.
SEARCH_FIELDS = ["lang", "full_text", "created_at", "retweet_count", "favorite_count", "retweeted_status",
                 "entities"]


def match_queries(current: DataFrame, queries: DataFrame, keep: list[str] | None = None,
                  about: list[str] | None = None) -> DataFrame:
    """All (query, id) pairs of current posts matching a table of normalized queries.

    ``keep`` names columns of the posts that are carried along, and ``about`` columns of the queries.

    No pair of every query with every post is formed.  Each post is exploded
    once into keys: its lower-cased tags, its names and the atoms of its text.
    A tag, a name or a single word is its key; any other phrase is keyed by its longest atom, and
    of those candidates only texts that hold the phrase at all have its boundaries checked.  The query
    side is broadcast when its size in bytes is small; otherwise the join
    shuffles and adaptive execution splits hot keys.
    """
    kind = (F.when(F.col("query").startswith("#"), F.lit("tag"))
            .when(F.col("query").startswith("@"), F.lit("name")).otherwise(F.lit("phrase")))
    longest = F.aggregate(
        T.match_atoms(F.col("query")), F.lit(""),
        lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc),
    )
    about = about or []
    keyed_queries = queries.select("query", *about, kind.alias("kind")).select(
        "query", *about, "kind",
        F.when(F.col("kind") == "phrase", longest).otherwise(F.expr("substring(query, 2)")).alias("key"),
        F.when((F.col("kind") == "phrase") & ~F.regexp_like("query", F.lit(f"^[{T.WORD_CHARS}]+\\z")),
               T.phrase_pattern_col(F.col("query"))).alias("pattern"),
    )

    def tagged(arr: Column, name: str) -> Column:
        keys = F.array_distinct(F.coalesce(arr, F.array().cast("array<string>")))
        return F.transform(keys, lambda k: F.struct(F.lit(name).alias("kind"), k.alias("key")))

    text = F.lower(F.col("full_text"))
    post_keys = F.concat(
        tagged(F.transform("hashtags", F.lower), "tag"),
        tagged(F.transform("mentions", F.lower), "name"),
        tagged(F.when(text.isNotNull(), T.match_atoms(text)), "phrase"),
    )
    # The text is put into lower case again after the join, for candidates only, not for each of a post's keys.
    carried = ["id", *(keep or [])]
    keyed_posts = current.select(*carried, "full_text", F.explode(post_keys).alias("k")) \
        .select(*carried, "full_text", "k.kind", "k.key")
    pairs = keyed_posts.join(sized(keyed_queries), ["kind", "key"])
    # A pattern that changes from row to row is compiled each time, which costs far more than a plain search.
    return pairs.where(F.col("pattern").isNull() | (F.contains(text, F.col("query")) & F.regexp_like(text, F.col("pattern")))) \
        .select("query", *about, *carried)


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests counted once per request_id, with a normalized query and order.

    A setting other than 'top' or 'new' (after trimming, ignoring case) cannot
    be answered and the request is skipped.
    """
    setting = F.lower(T.strip_space(F.col("setting")))
    return (
        requests.dropDuplicates(["request_id"])
        .select("request_id", "session_id", "page", "lang",
                T.normalize_query(F.col("query")).alias("query"), setting.alias("setting"))
        .where(F.col("setting").isin(*SETTINGS))
    )


def searchable(posts: DataFrame) -> DataFrame:
    """Flat current posts with the fields that matching and ranking read, plus ``is_retweet``."""
    latest = latest_captures(posts, columns=SEARCH_FIELDS)
    for name in ("geo", "user"):
        latest = latest.withColumn(name, F.lit(None).cast(schemas.POSTS[name].dataType))
    return flatten_posts(latest.withColumn("is_retweet", is_retweet()), keep=["is_retweet"])


def ranked_results(current: DataFrame, reqs: DataFrame, retweets: bool = False) -> DataFrame:
    """The results of every distinct (query, order, language) of ``reqs``, with ``rank`` and ``page``.

    Each combination is matched once and ranked as deep as the deepest page asked of
    it.  A hot query is split into the parts in which the posts are read: every part keeps
    its own first results before anything is moved, and only those are ranked together, so a
    task gets a few times the rows that were asked for, however many posts match.  Retweets are removed after
    ranking, as paging requires, or kept and marked with ``is_retweet`` if ``retweets``.
    """
    combos = (reqs.where((F.length("query") > 0) & (F.col("page") >= 0)).groupBy("query", "setting", "lang")
              .agg(((F.max("page").cast("long") + 1) * PAGE_SIZE).alias("_depth")))
    combos = materialize(combos.withColumn("_combo", F.monotonically_increasing_id()))
    popularity = F.coalesce(F.col("retweet_count"), F.lit(0)) + F.coalesce(F.col("favorite_count"), F.lit(0))
    ranked_by = {"post_lang": F.col("lang"), "_sum": popularity, "_part_of_query": F.spark_partition_id()}
    posts = current.where("id is not null").withColumns(ranked_by)
    order = [F.desc_nulls_last("_popularity"), F.desc_nulls_last("_created"), F.desc("id")]
    # The common limit lets Spark drop rows before they are shuffled.
    deepest = combos.agg(F.max("_depth")).first()[0] or 0

    def candidates(posts: DataFrame, combos: DataFrame) -> DataFrame:
        asked = combos.groupBy("query").agg(F.collect_list(F.struct(*[c for c in combos.columns if c != "query"])).alias("_asked"))
        pairs = match_queries(posts, asked, [*ranked_by, "created_at", "is_retweet"], ["_asked"]).withColumn("_for", F.explode("_asked"))
        # Within one combination the order is fixed, so only one of the two keys is set.
        return (
            pairs.where(F.col("_for.lang").isNull() | (F.col("post_lang") == F.col("_for.lang")))
            .select("_for", "_for._combo", "_for._depth", "id", "is_retweet", "_part_of_query",
                    F.when(F.col("_for.setting") == "top", F.col("_sum")).alias("_popularity"),
                    F.when(F.col("_for.setting") == "new", F.col("created_at")).alias("_created"))
        )

    def first_of(rows: DataFrame, *group: str) -> DataFrame:
        return (rows.withColumn("_n", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
                .where((F.col("_n") <= deepest) & (F.col("_n") <= F.col("_depth"))))

    # What comes after the last wanted result among some of the posts can't be wanted among all of them.
    # Leaving it out first keeps the number of matches that are sorted from growing with the posts.
    some = candidates(posts.where(F.pmod(F.xxhash64("id"), F.lit(BOUND_SHARE)) == 0), combos).drop("_for")
    last = first_of(some, "_combo").where("_n = _depth").select("_combo", F.col("_popularity").alias("_least"), F.col("_created").alias("_oldest"))
    combos = materialize(combos.join(last, "_combo", "left"))
    within = lambda key, bound: F.col(bound).isNull() | F.coalesce(F.col(key) >= F.col(bound), F.lit(False))
    matches = candidates(posts, combos).where(within("_popularity", "_for._least") & within("_created", "_for._oldest")).drop("_for")

    combo = ["query", "setting", "lang"]
    return (
        first_of(first_of(matches, "_combo", "_part_of_query"), "_combo")
        .where(F.lit(retweets) | ~F.col("is_retweet"))
        .join(combos.select("_combo", *combo), "_combo")
        .withColumn("rank", F.col("_n") - 1).withColumn("page", (F.col("rank") / PAGE_SIZE).cast("int"))
        .select(*combo, "id", "rank", "page", *(["is_retweet"] if retweets else []))
    )


def next_pages(current: DataFrame, requests: DataFrame) -> DataFrame:
    """What each session would see on the page after its last one: session_id, page, ordinal, id, is_last.

    A session's last request is the one with the greatest page, then the greatest
    request_id.  ``ordinal`` goes on from the number of posts the session has been shown;
    ``is_last`` says that no match, retweets included, comes after this page.
    """
    combo = ["query", "setting", "lang"]
    asked = valid_requests(requests)
    last = asked.groupBy("session_id").agg(F.max_by(F.struct(*combo, "page"), F.struct("page", "request_id")).alias("r"))
    coming = last.select("session_id", "r.query", "r.setting", "r.lang", (F.col("r.page") + 1).alias("page"))
    # One page more than is shown tells whether anything follows.
    wanted = asked.select(*combo, "page").unionByName(coming.select(*combo, (F.col("page") + 1).alias("page")))
    ranked = materialize(ranked_results(current, wanted, retweets=True))
    sizes = ranked.groupBy(*combo, "page").agg(F.count_if(~F.col("is_retweet")).alias("shown"))

    def on(left: DataFrame, right: DataFrame, how: str = "inner", ahead: int = 0) -> DataFrame:
        right = right.select([F.col(c).alias(f"_{c}") for c in right.columns])
        return left.join(right, (F.col("query") == F.col("_query")) & (F.col("setting") == F.col("_setting"))
                         & F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("page") + ahead == F.col("_page")), how)

    seen = on(asked, sizes).groupBy(F.col("session_id").alias("of")).agg(F.sum("_shown").alias("before"))
    followed = on(coming, sizes, "left", ahead=1).select("session_id", *combo, "page", F.col("_page").isNull().alias("is_last"))
    rows = on(followed, ranked.where(~F.col("is_retweet"))).join(seen, F.col("session_id") == F.col("of"), "left")
    # At most a page of rows for each session.
    place = F.row_number().over(Window.partitionBy("session_id").orderBy("_rank")) - 1
    return rows.select("session_id", "page", (F.coalesce("before", F.lit(0)) + place).cast("int").alias("ordinal"),
                       F.col("_id").alias("id"), "is_last")


def shown_results(current: DataFrame, requests: DataFrame) -> DataFrame:
    """The non-retweet results shown for each request: session_id, request_id, page, rank, id.

    ``current`` comes from :func:`searchable`.  Requests pick their page of the
    ranked results by an equi-join.
    """
    reqs = valid_requests(requests)
    r = reqs.alias("r")
    k = ranked_results(current, reqs).alias("k")
    return r.join(
        k,
        (F.col("r.query") == F.col("k.query")) & (F.col("r.setting") == F.col("k.setting"))
        & F.col("r.lang").eqNullSafe(F.col("k.lang")) & (F.col("r.page") == F.col("k.page")),
    ).select("r.session_id", "r.request_id", "r.page", "k.rank", "k.id")


def session_results(current: DataFrame, requests: DataFrame) -> DataFrame:
    """Replay every reader session: the non-retweet results shown for each request.

    ``ordinal`` numbers the shown posts within a session by page, request and position.
    """
    # Materialized once in the shared folder: numbering reads it twice.
    return number_within_sessions(materialize(shown_results(current, requests)))


def seen_before(requests: DataFrame) -> DataFrame:
    """How many posts a session was shown before each of its requests: request_id, before.

    ``requests`` has session_id, page, request_id and ``size``, the number of posts shown.  A session can be
    arbitrarily large, so it is never windowed whole: requests are placed by a distributed prefix sum
    of their sizes in (session, page, request) order.
    """
    placed = global_position(requests, [(F.col("session_id"), True), (F.col("page"), True),
                                        (F.col("request_id"), True)],
                             name="_start", weight="size")
    first = placed.groupBy("session_id").agg(F.min("_start").alias("_session_start"))
    return placed.join(first, "session_id").select("request_id", (F.col("_start") - F.col("_session_start")).alias("before"))


def number_within_sessions(shown: DataFrame) -> DataFrame:
    """``ordinal``: position of each shown post in its session, by page, request and rank.

    Each request shows at most a page of posts, and posts are numbered only within their request.
    """
    offsets = seen_before(shown.groupBy("session_id", "page", "request_id").agg(F.count("*").alias("size")))
    within = Window.partitionBy("request_id").orderBy("rank")
    return shown.join(offsets, "request_id").select(
        "session_id", "request_id", "page",
        (F.col("before") + F.row_number().over(within) - 1).cast("int").alias("ordinal"), "id",
    )
