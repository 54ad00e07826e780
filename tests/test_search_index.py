"""Searches through the stored index find what a search of all texts finds, before and after new captures."""

import re
import unicodedata
from collections import Counter

import pytest

from credence.operators.search import search_posts
from credence.plans import follow_up
from credence.sources.posts import merge_posts, parse_raw_posts
from credence.sources.search_index import SearchIndex, terms_of
from credence.sources.tables import read_table
from tests.compare import data_dir, rows_of_spark

QUERIES = ["power outage", '"Power Outage"', "#gridwatch", "@", "#", "!", "", "the", "power, outage", "no such words at all"]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_index_follows_the_merged_store(spark, tmp_path, tables):
    folder, root = data_dir(tables), str(tmp_path / "index")
    found = rows_of_spark(follow_up.index_posts(spark, folder, root))
    posts = read_table(spark, folder, "posts")
    merged = merge_posts(posts, parse_raw_posts(read_table(spark, folder, "raw_posts"))[0]).cache()
    expected, texts = Counter(), merged.select("full_text", "entities").collect()
    letter = lambda c: unicodedata.category(c)[0] in "LN" or c == "_"
    for row in texts:
        words = "".join(c if letter(c) else " " for c in (row.full_text or "").lower()).split(" ")
        own = {("word", w) for w in words if w}
        for kind, items, field in (("tag", "hashtags", "text"), ("name", "user_mentions", "screen_name")):
            items = (row.entities[items] if row.entities else None) or []
            own |= {(kind, item[field].lower()) for item in items if item is not None and item[field] is not None}
        expected.update(own)
    assert found == sorted((kind, term, n) for (kind, term), n in expected.items())
    index = SearchIndex(spark, root)
    for query in QUERIES:
        assert rows_of_spark(index.search(merged, query).select("id")) == rows_of_spark(search_posts(merged, query).select("id")), query
    # A second run finds everything indexed.
    size = index.table.read().count()
    assert rows_of_spark(follow_up.index_posts(spark, folder, root)) == found and index.table.read().count() == size


def test_a_search_skips_other_terms(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path / "index"))
    index.build(read_table(spark, data_dir("sf0.001"), "posts"))
    plan = index.candidates("power outage")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[.*EqualTo\(kind,word\).*In\(term", plan)


def test_texts_are_taken_apart_once(spark):
    posts = spark.createDataFrame([(1, "Rain! rain", None), (2, None, None)], "id long, full_text string, entities struct<"
                                  "hashtags:array<struct<text:string>>,user_mentions:array<struct<screen_name:string>>>")
    terms = terms_of(posts)
    assert sorted(map(tuple, terms.collect())) == [(1, "symbol", "!"), (1, "word", "rain")]
    assert terms._jdf.queryExecution().analyzed().toString().count("regexp_extract_all") == 1
