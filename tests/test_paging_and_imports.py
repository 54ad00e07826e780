"""Fetching results page by page, appended tables, and importing collections of documents."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from credence import schemas
from credence.operators import search as S
from credence.plans import jobs
from credence.session import path_exists
from credence.sources.collections import field_audit, import_collections
from credence.session import hadoop_fs
from credence.sources.log import LOG, AppendedTable, entries
from credence.sources.tables import read_table
from tests.compare import rows_of_spark


@pytest.mark.parametrize("query,setting", [("power outage", "top"), ('"Power Outage"', "new"), ("#gridwatch", "top")])
def test_pages_fetched_in_turn_equal_paginate(spark, sf001, query, setting):
    posts = read_table(spark, sf001, "posts").cache()
    expected = [(r.page, r.rank % 25, r.id, r.is_retweet) for r in jobs.paginate(spark, sf001, query, setting).orderBy("rank").collect()]
    found, cursor, page = [], None, 0
    while page == 0 or cursor:
        rows = S.next_page(posts, query, setting, cursor).orderBy("position").collect()
        found += [(page, r.position, r.id, r.is_retweet) for r in rows]
        assert len({r.next_cursor for r in rows}) == 1
        cursor, page = rows[0].next_cursor, page + 1
    assert found == expected and page > 2
    second = jobs.next_page(spark, sf001, query, setting).orderBy("position").collect()
    assert [r.id for r in second] == [i for p, _, i, _ in expected if p == 1]


def test_a_cursor_outlives_its_post(spark, sf001):
    posts = read_table(spark, sf001, "posts").cache()
    cursor = S.next_page(posts, "power outage").first().next_cursor
    page = [r.id for r in S.next_page(posts, "power outage", "top", cursor).orderBy("position").collect()]
    gone = posts.where(F.col("id") != int(cursor.split()[-1]))
    assert [r.id for r in S.next_page(gone, "power outage", "top", cursor).orderBy("position").collect()] == page
    assert S.next_page(posts, "power outage", "top", "-1 0").isEmpty()


def test_a_page_is_a_top_k(spark, sf001):
    plan = S.next_page(read_table(spark, sf001, "posts"), "power outage")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("query", ["", '""', '" "'])
def test_an_empty_query_finds_nothing(spark, sf001, query):
    posts = read_table(spark, sf001, "posts")
    assert S.search_posts(posts, query).isEmpty() and S.next_page(posts, query).isEmpty()


def test_appends_add_files_once(spark, tmp_path):
    old = str(tmp_path / "old")
    schema = schemas.LOCATIONS
    spark.createDataFrame([("1", "Worldwide")], schema).write.parquet(old)
    table = AppendedTable(spark, str(tmp_path / "table"), schema)
    assert table.read().count() == 0
    assert table.add(old, "old rows") and not table.add(str(tmp_path / "other"), "old rows")
    rows = spark.createDataFrame([("2", None), ("2", None)], schema)
    assert table.append(rows, "day 1") and not table.append(rows, "day 1")
    assert rows_of_spark(table.read()) == rows_of_spark(spark.read.parquet(old).unionByName(rows))
    # A writer that stopped after it had claimed a number.
    fs, claim = hadoop_fs(spark, f"{table.root}/{LOG}/{2:012d}.claim")
    fs.create(claim, False).close()
    assert table.add(old, "again") and len(entries(spark, table.root)) == 3 and table.read().count() == 4
    # Only the new rows were written.
    assert spark.read.parquet(f"{table.root}/data/*").count() == 2


def test_writers_at_the_same_time_all_succeed(spark, tmp_path):
    table = AppendedTable(spark, str(tmp_path / "table"), schemas.LOCATIONS)
    rows = [spark.createDataFrame([(str(i), "x")], schemas.LOCATIONS) for i in range(6)]
    with ThreadPoolExecutor(6) as pool:
        added = list(pool.map(lambda i: table.append(rows[i], f"writer {i % 5}"), range(6)))
    # Two of them brought the same token.
    assert sum(added) == 5 == table.read().count() and all(added[1:5])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_imported_collections_equal_their_originals(spark, tmp_path, tables):
    from tests.compare import data_dir
    names = ("training", "searches", "locations")
    originals = {n: read_table(spark, data_dir(tables), n) for n in names}
    for name, table in originals.items():
        table.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(str(tmp_path / "documents" / name))
    imported = import_collections(spark, str(tmp_path / "documents"), str(tmp_path / "tables"))
    for name, table in originals.items():
        assert imported[name].schema == table.schema
        assert rows_of_spark(imported[name]) == rows_of_spark(table)
    audit = {(r.collection, r.field): r for r in field_audit(imported).collect()}
    assert len(audit) == 19 and audit["training", "user"].distinct_values is None
    assert audit["training", "full_text"].filled == originals["training"].where("full_text is not null").count()
    assert audit["searches", "query"].distinct_values == originals["searches"].select("query").distinct().count()


def test_import_from_another_format_with_options(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "locations").write_text("id;name\n1;Worldwide\n1;Worldwide\n2;\n")
    imported = import_collections(spark, str(tmp_path / "in"), str(tmp_path / "out"), "csv", {"sep": ";", "header": True}, ("locations",))
    assert rows_of_spark(field_audit(imported)) == [("locations", "id", 3, 3, 2), ("locations", "name", 3, 2, 1)]
    assert not path_exists(spark, str(tmp_path / "out" / "training.parquet"))


def test_a_field_without_values_and_a_damaged_document(spark, tmp_path):
    folder = tmp_path / "in" / "locations"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text(json.dumps({"id": "1"}) + "\n")
    imported = import_collections(spark, str(tmp_path / "in"), str(tmp_path / "out"), names=("locations",))
    assert rows_of_spark(field_audit(imported)) == [("locations", "id", 1, 1, 1), ("locations", "name", 1, 0, 0)]
    # A document cut off in the middle, made up for the test.
    (folder / "b.json").write_text('{"id": "2", "na\n')
    with pytest.raises(Exception, match="(?i)malformed|corrupt"):
        import_collections(spark, str(tmp_path / "in"), str(tmp_path / "again"), names=("locations",))
