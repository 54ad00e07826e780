"""Connected components against a plain search, in one task and over many."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from credence.llm import components


@pytest.mark.parametrize("few", [0, 200_000])
def test_components_equal_plain_search(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_EDGES", few)
    rng = np.random.default_rng(0)
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + rng.integers(200, 500, (150, 2)).tolist() + [(7, 7), (3, 2), (2, 3)]
    root = {n: n for edge in edges for n in edge}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = components.components(spark.createDataFrame([tuple(map(int, e)) for e in edges], "a long, b long")).collect()
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert sorted((r.node, r.root) for r in found) == sorted((n, root[n]) for n in linked)


def test_links_found_later_join_components_without_going_through_all_links_again(spark, monkeypatch):
    # Each thing is like its neighbours only, so most links are found after the first comparisons.
    keys = spark.createDataFrame([(i, 3, 0) for i in range(40)] + [(i, 3, 1) for i in range(100, 103)], "id long, n int, key long")
    sets = keys.select("id", F.array(*[F.lit(i).cast("long") for i in range(3)]).alias("shingles"))
    compare = lambda pairs: pairs.withColumn("likeness", F.when(F.col("a") - F.col("b") == 1, 1.0).otherwise(0.1))
    worked_on, plain = [], components.components
    monkeypatch.setattr(components, "components", lambda edges: worked_on.append(edges.count()) or plain(edges))
    links, roots = components.link_by_keys(keys, sets, compare, 0.8)
    assert sorted(map(tuple, links.collect())) == [(i + 1, i) for i in [*range(39), 100, 101]]
    assert sorted((r.node, r.root) for r in roots.collect()) == [(i, 0) for i in range(40)] + [(i, 100) for i in range(100, 103)]
    assert len(worked_on) > 1 and sum(worked_on) == links.count()
