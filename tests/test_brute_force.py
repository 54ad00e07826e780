"""Jobs without expected SQL, checked against plain-Python versions or stated bounds."""

import json
import re
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from credence.operators import evaluation as E
from credence.operators.ranking import global_position
from credence.plans import jobs
from credence.sources.posts import merge_posts, parse_raw_posts
from credence.sources.tables import read_table
from tests.compare import rows_of_spark

_TIME = re.compile(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                   r"\d\d \d\d:\d\d:\d\d \+0000 \d{4}$")


def _long(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None


def _str(v):
    return v if isinstance(v, str) else None


def _bool(v):
    return v if isinstance(v, bool) else None


def _values(obj, listname, field):
    items = obj.get(listname) if isinstance(obj, dict) else None
    if not isinstance(items, list):
        return None
    return [_str(x.get(field)) if isinstance(x, dict) else None for x in items]


def parse_by_hand(payload):
    """Plain-Python reading of one payload, or None when it must be quarantined."""
    try:
        o = json.loads(payload) if payload else None
    except ValueError:
        return None
    if not isinstance(o, dict) or _long(o.get("id")) is None or not isinstance(o.get("user"), dict):
        return None
    ca = o.get("created_at")
    if not isinstance(ca, str) or not _TIME.match(ca):
        return None
    try:
        created = datetime.strptime(ca[4:], "%b %d %H:%M:%S +0000 %Y")
    except ValueError:
        return None
    u, g, e = o["user"], o.get("geo"), o.get("entities")
    rs = o.get("retweeted_status")
    coords = g.get("coordinates") if isinstance(g, dict) else None
    return (
        o["id"], created, _str(o.get("lang")), _str(o.get("full_text")), _long(o.get("retweet_count")),
        _long(o.get("favorite_count")), _long(rs.get("id")) if isinstance(rs, dict) else None,
        _str(g.get("type")) if isinstance(g, dict) else None,
        [float(c) if isinstance(c, (int, float)) and not isinstance(c, bool) else None for c in coords]
        if isinstance(coords, list) else None,
        _values(e, "urls", "url"), _values(e, "hashtags", "text"), _values(e, "user_mentions", "screen_name"),
        _values(e, "media", "type"), _long(u.get("id")), _str(u.get("screen_name")), _str(u.get("description")),
        _str(u.get("url")), _long(u.get("followers_count")), _long(u.get("friends_count")),
        _long(u.get("statuses_count")), _bool(u.get("verified")), _bool(u.get("default_profile")),
        _bool(u.get("default_profile_image")),
    )


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ingest_matches_plain_python(spark, tables):
    from tests.compare import data_dir
    folder = data_dir(tables)
    raw = read_table(spark, folder, "raw_posts")
    parsed, bad = parse_raw_posts(raw)
    expected, quarantined = {}, set()
    for r in raw.collect():
        row = parse_by_hand(r["payload"])
        if row is None:
            quarantined.add(r["capture_id"])
        else:
            expected[r["capture_id"]] = (r["capture_id"], row[0], row[1], r["fetched_at"], *row[2:])
    got = rows_of_spark(parsed)
    want = sorted(expected.values(), key=lambda t: t[0])
    assert [g[0] for g in got] == [w[0] for w in want]
    assert got == [tuple(tuple(x) if isinstance(x, list) else x for x in w) for w in want]
    assert {r["capture_id"] for r in bad.collect()} == quarantined


def test_merge_keeps_latest_capture_and_is_idempotent(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    parsed, _ = parse_raw_posts(read_table(spark, sf001, "raw_posts"))
    merged = merge_posts(posts, parsed).cache()
    store_best = {}
    for r in posts.select("id", "fetched_at").collect():
        store_best[r["id"]] = max(store_best.get(r["id"], r["fetched_at"]), r["fetched_at"])
    fresh_best = {}
    for r in parsed.select("id", "fetched_at", "capture_id").collect():
        key = (r["fetched_at"], r["capture_id"])
        fresh_best[r["id"]] = max(fresh_best.get(r["id"], key), key)
    got = {r["id"]: r["fetched_at"] for r in merged.select("id", "fetched_at").collect()}
    assert set(got) == set(store_best) | set(fresh_best)
    for i, ts in got.items():
        candidates = [store_best.get(i), fresh_best.get(i, (None,))[0]]
        assert ts == max(c for c in candidates if c is not None)
    again = merge_posts(merged, parsed)
    assert rows_of_spark(again.select("id", "fetched_at", "full_text")) == \
        rows_of_spark(merged.select("id", "fetched_at", "full_text"))


def test_score_new_only_ids_are_exact(spark, sf001):
    got = {r["id"] for r in jobs.score_new_only(spark, sf001).collect()}
    con = duckdb.connect()
    expected = {r[0] for r in con.execute(
        f"SELECT DISTINCT id FROM read_parquet('{sf001}/posts.parquet') GROUP BY id "
        "HAVING min(fetched_at) > TIMESTAMP '2026-11-01 00:00:00'").fetchall()}
    assert got == expected


def test_binned_auc_is_close_to_exact(spark, sf001):
    exact = jobs.roc_auc(spark, sf001).first()
    approx = jobs.roc_auc_binned(spark, sf001).first()
    assert (approx["positives"], approx["negatives"]) == (exact["positives"], exact["negatives"])
    assert abs(approx["auc_approx"] - exact["auc"]) <= 0.01 * exact["auc"]


def test_binned_auc_on_many_distinct_scores(spark):
    # Made-up scores: far more distinct values than bins.
    df = spark.range(200000).select(F.col("id"), (F.rand(3) < 0.4).cast("int").alias("label")) \
        .withColumn("score", F.rand(5) + 0.3 * F.col("label"))
    exact = E.roc_auc_value(df)
    approx = E.roc_auc_value(df, bins=1000)
    assert abs(approx - exact) <= 0.01 * exact


def test_global_position_equals_single_window(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("id"), (F.col("id") % 13).alias("g"))
    keys = [(F.col("g"), False), (F.col("id"), True)]
    order = Window.orderBy(F.desc("g"), F.asc("id"))
    one = df.withColumn("rank", F.row_number().over(order) - 1).collect()
    split = global_position(df, keys).collect()
    assert sorted((r["id"], r["rank"]) for r in one) == sorted((r["id"], r["rank"]) for r in split)
    assert sorted(r["rank"] for r in split) == list(range(5000))


def test_score_search_follows_number_results(spark, sf001):
    scored = jobs.score_search(spark, sf001).collect()
    numbered = [r for r in jobs.number_results(spark, sf001).collect() if r["page"] == 0]
    assert sorted((r["page"], r["ordinal"], r["id"]) for r in scored) == \
        sorted((r["page"], r["ordinal"], r["id"]) for r in numbered)
    assert all(r["verdict"] in ("credible", "uncredible") for r in scored)


def test_score_requests_follow_session_results(spark, sf001):
    scored = jobs.score_requests(spark, sf001).collect()
    sessions = jobs.session_results(spark, sf001).collect()
    key = ("session_id", "request_id", "page", "ordinal", "id")
    assert sorted(tuple(r[k] for k in key) for r in scored) == sorted(tuple(r[k] for k in key) for r in sessions)
    verdicts = {}
    for r in scored:
        assert verdicts.setdefault(r["id"], r["verdict"]) == r["verdict"]


def test_ingest_reads_mistyped_fields_as_null(spark):
    # Made-up captures for the test, each breaking one typing rule.
    ok_time = "Tue Sep 01 02:46:33 +0000 2026"
    payloads = [
        {"id": 1, "created_at": ok_time, "user": {"id": 7, "screen_name": 5, "verified": "true"}, "full_text": 12,
         "lang": ["en"], "retweet_count": "3", "favorite_count": 4.0},
        {"id": 2, "created_at": ok_time, "user": {}, "entities": {"urls": {"url": "x"}, "hashtags": [1, {"text": "a"}, {"text": None}]},
         "geo": {"type": "Point", "coordinates": [1, 2.5, "3"]}, "retweeted_status": {"id": "9"}},
        {"id": 2 ** 64, "created_at": ok_time, "user": {}},
        {"id": 3, "created_at": "Tue Sep 01 02:46:33 +0100 2026", "user": {}},
        {"id": 4, "created_at": ok_time, "user": "me"},
        {"id": 5, "created_at": "Tue Feb 30 02:46:33 +0000 2026", "user": {}},
        {"id": 6, "created_at": ok_time, "user": {"description": "café — \"quoted\"\n"}, "full_text": "🔥 fire"},
    ]
    texts = [json.dumps(p) for p in payloads] + ["", "[1, 2]", '{"id": 7', None]
    rows = [(i, datetime(2026, 9, 2), "q", "top", 0, t) for i, t in enumerate(texts)]
    raw = spark.createDataFrame(rows, "capture_id long, fetched_at timestamp_ntz, query string, result_type string, "
                                      "page int, payload string")
    parsed, bad = parse_raw_posts(raw)
    expected = {}
    for i, t in enumerate(texts):
        row = parse_by_hand(t)
        if row is not None:
            expected[i] = (i, row[0], row[1], datetime(2026, 9, 2), *row[2:])
    got = rows_of_spark(parsed)
    assert got == [tuple(tuple(x) if isinstance(x, list) else x for x in expected[k]) for k in sorted(expected)]
    assert {r["capture_id"] for r in bad.collect()} == set(range(len(texts))) - set(expected)


def test_weighted_positions(spark):
    df = spark.range(3000).select(F.col("id"), (F.col("id") % 7 + 1).alias("w"), (F.col("id") % 5).alias("g"))
    keys = [(F.col("g"), True), (F.col("id"), True)]
    found = {r["id"]: r["pos"] for r in global_position(df, keys, name="pos", weight="w").collect()}
    rows = sorted(((i % 5, i), i % 7 + 1) for i in range(3000))
    expected, total = {}, 0
    for (_, i), w in rows:
        expected[i] = total
        total += w
    assert found == expected
