"""Tokenizing, stop words, hashing, query normalization and phrase matching on small built rows."""

import struct

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from credence import schemas
from credence.functions.text import ENGLISH_STOP_WORDS, normalize_query, tokenize
from credence.operators import search as S
from credence.operators.text import hashing_tf, with_filtered


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, as a brute-force check."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        h ^= (k * c2) & 0xFFFFFFFF
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail, k = data[4 * n:], 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        h ^= (k * c2) & 0xFFFFFFFF
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_stop_words_are_sparks_english_list(spark):
    assert ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_tokenize_edge_cases(spark):
    texts = ["", "   ", " a", "a  b\t", "A\x0bB\fC", "x\r\n", None, "The, THE the"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokenize(F.col("t"))).collect()]
    assert got == [[""], [], ["", "a"], ["a", "", "b"], ["a", "b", "c"], ["x"], [""], ["the,", "the", "the"]]


def test_stop_words_ignore_case_but_not_punctuation(spark):
    df = spark.createDataFrame([(1, "The, THE the Power  outage")], "id long, full_text string")
    assert with_filtered(df).first()["filtered"] == ["the,", "power", "", "outage"]


def test_hashing_matches_murmur3(spark):
    words = ["power", "outage", "", "é", "🔥x", "abcd", "abcde", "#gridwatch"]
    df = spark.createDataFrame([(1, words)], "id long, filtered array<string>")
    got = {(r["bucket"], r["count"]) for r in hashing_tf(df).collect()}
    expected = {}
    for w in words:
        b = murmur3_32(w.encode("utf-8")) % 2000
        expected[b] = expected.get(b, 0) + 1.0
    assert got == set(expected.items())


def test_query_normalization(spark):
    raw = ['  "Power Outage"  ', "power outage", '"#GridWatch"', '""', '"a"b"', "\tRain\n"]
    df = spark.createDataFrame([(q,) for q in raw], "q string")
    got = [r[0] for r in df.select(normalize_query(F.col("q"))).collect()]
    assert got == ["power outage", "power outage", "#gridwatch", "", 'a"b', "rain"]
    assert [S.normalize(q) for q in raw] == got


def _posts(spark, rows):
    # Made-up posts for the test, in the store layout.
    data = [(i, "2026-10-01 00:00:00", "2026-10-02 00:00:00", text, tags, names) for i, text, tags, names in rows]
    df = spark.createDataFrame(data, "id long, c string, f string, full_text string, tags array<string>, names array<string>")
    ents = F.struct(F.lit(None).cast("array<struct<url:string>>").alias("urls"),
                    F.transform("tags", lambda t: F.struct(t.alias("text"))).alias("hashtags"),
                    F.transform("names", lambda t: F.struct(t.alias("screen_name"))).alias("user_mentions"),
                    F.lit(None).cast("array<struct<type:string>>").alias("media"))
    out = df.select("id", F.col("c").cast("timestamp_ntz").alias("created_at"),
                    F.col("f").cast("timestamp_ntz").alias("fetched_at"), "full_text", ents.alias("entities"))
    for f in schemas.POSTS.fields:
        if f.name not in out.columns:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out.select(*[f.name for f in schemas.POSTS.fields])


@pytest.mark.parametrize("query,expected", [
    ("power outage", {1, 2, 6}),
    ('"Power Outage"', {1, 2, 6}),
    ("#gridwatch", {4}),
    ("@city_news", {5}),
    ("outage", {1, 2, 3, 6, 8}),
])
def test_phrase_tag_and_name_matching(spark, query, expected):
    posts = _posts(spark, [
        (1, "Big POWER OUTAGE downtown", None, None),
        (2, "power outage!", [], []),
        (3, "powerful outage and power  outage and power\noutage", None, None),
        (4, "#GridWatch now", ["GridWatch"], None),
        (5, "@City_News reports", None, ["City_News"]),
        (6, "(power outage)_x? no: power outage.", None, None),
        (7, None, None, None),
        (8, "power outage_2 and xpower outage", None, None),
    ])
    got = {r["id"] for r in S.search_posts(posts, query).collect()}
    assert got == expected


def test_many_queries_equal_one_at_a_time(spark, sf001):
    from credence.sources.posts import current_posts
    from credence.sources.tables import read_table

    posts = read_table(spark, sf001, "posts")
    queries = ["power outage", "#weather", "@metro_alerts", "rain", "grid blackout", "l'été", "a.b (c)"]
    qdf = spark.createDataFrame([(q,) for q in queries], "query string")
    pairs = S.match_queries(current_posts(posts), S.distinct_queries(qdf))
    got = {(r["query"], r["id"]) for r in pairs.collect()}
    expected = {(S.normalize(q), r["id"]) for q in queries for r in S.search_posts(posts, q).select("id").collect()}
    assert got == expected


def test_words_and_phrases_match_whole_words_only(spark):
    """Single words need no pattern, and texts are put into lower case for candidates only, not for every key of a post."""
    texts = ["Rain!! and more", "rainy a+b", "Été: A+B c", "rain_2"]
    expected = {("rain", 1), ("été", 3), ("b c", 3), ("rain_2", 4)}
    current = spark.createDataFrame([(i, text, [], []) for i, text in enumerate(texts, 1)],
                                    "id long, full_text string, hashtags array<string>, mentions array<string>")
    queries = spark.createDataFrame([(q,) for q in ("rain", "été", "b c", "rain_2")], "query string")
    pairs = S.match_queries(current, queries)
    assert {(r["query"], r["id"]) for r in pairs.collect()} == expected
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Join"):].splitlines()[1:]
    assert not [line for line in below if "lower(full_text" in line and "Generate" not in line]


def test_hashing_job_matches_plain_murmur3_on_every_post(spark, sf001):
    from credence.plans import jobs

    got = {(r["id"], r["bucket"]): r["count"] for r in jobs.hashing_tf(spark, sf001).collect()}
    expected = {}
    for r in jobs.remove_stopwords(spark, sf001).collect():
        for token in r["filtered"]:
            key = (r["id"], murmur3_32(token.encode("utf-8")) % 2000)
            expected[key] = expected.get(key, 0.0) + 1.0
    assert got == expected


def test_runner_prints_a_job(spark, sf001, capsys):
    from credence.__main__ import main

    main(["top_searches", sf001, "--param", "k=3", "--show", "3"])
    out = capsys.readouterr().out
    assert "rank" in out and "percentage" in out
