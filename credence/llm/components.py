"""Link things that share keys, and find the connected components of the links."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.words import flat, mix
from credence.session import materialize

BLOCK_SHINGLES = 1 << 18
FEW_EDGES = 200_000


def _lead(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them (or to itself).

    A node's minimum is found by aggregation and joined back, so that a node with very
    many neighbours is never gathered in one task.
    """
    pairs = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = pairs.join(least, "a")
    if both_ways:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return tied.where("a > b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one smaller neighbour at most, which has none itself."""
    ties = edges.select("a", "b").union(edges.select("b", "b")).toDF("node", "to")
    return ties.groupBy("node").agg(F.min("to").alias("low"), F.max("to").alias("high")).where("low < high").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected with: (node, root).

    ``edges`` has columns a and b of whole numbers; order, repeats and loops do not
    matter.  Nodes without an edge to another are not in the result.  Small and large
    neighbourhoods are tied to their minimum in turn until every component is a star;
    the number of turns grows with the logarithm of the longest chain.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    # A bounded number of edges is worked on in one task, where nothing has to be shuffled.
    few = edges.count() <= FEW_EDGES
    gathered = lambda rows: rows.coalesce(1) if few else rows
    edges = gathered(edges)
    while not _are_stars(edges):
        edges = gathered(materialize(_lead(_lead(edges, False), True)))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def add_links(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The components (node, root) that ``roots`` become when ``links`` (a, b) are added.

    Only the roots of what the new links join are gone through, not all links again.
    """
    for side in ("a", "b"):
        known = roots.select(F.col("node").alias(side), F.col("root").alias("known"))
        links = links.join(known, side, "left").withColumn(side, F.coalesce("known", side)).drop("known")
    joined = materialize(components(links))
    moved = roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("new")), "root", "left")
    return materialize(moved.select("node", F.coalesce("new", "root").alias("root"))
                       .unionByName(joined.join(roots, "node", "left_anti")))


def shared_keys(keys: DataFrame) -> DataFrame:
    """The rows of (id, n, key) whose key other rows have too."""
    often = keys.groupBy("key").agg(F.count("*").alias("many")).where("many > 1").select("key")
    return keys.join(often, "key")


def _candidates(keys: DataFrame, roots: DataFrame | None, ranks: list[Column], least: float) -> DataFrame:
    """Pairs (a, b) with a common key: each thing with the first of its key in every order, unless links join them already."""
    if roots is None:
        keys = keys.withColumn("root", F.col("id"))
    else:
        keys = keys.join(roots, F.col("id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "id"))
    chosen = [F.min(F.struct(rank.alias("rank"), "id", "n", "root")).alias(f"head{i}") for i, rank in enumerate(ranks)]
    found = keys.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), *chosen).where("low < high")
    found = found.select("key", F.explode(F.array_distinct(F.array(*[F.struct(f"head{i}.id", f"head{i}.n", f"head{i}.root")
                                                                     for i in range(len(ranks))]))).alias("head"))
    size = F.least("n", "head.n") / F.greatest("n", "head.n")
    return (keys.select("key", "id", "n", "root").join(found, "key").where((F.col("root") != F.col("head.root")) & (size >= least))
            .select(F.greatest("id", "head.id").alias("a"), F.least("id", "head.id").alias("b")).distinct())


def _members(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all sets end to end, and each set's first one; sets are lists or 32-bit hashes as bytes."""
    if pa.types.is_list(column.type):
        sizes = pc.list_value_length(column).to_numpy()
        return pc.list_flatten(column).to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(sizes)])
    data, offsets = flat(column)
    return data.view(np.uint32).astype(np.uint64), offsets // 4


def alike_sets(table: pa.Table, least: float) -> pa.Table:
    """Pairs (a, b) of an odd row and another row of its key that share enough of their shingles and are not linked yet."""
    values, first = _members(table.column("shingles"))
    key, ids, root, odd, left = (table.column(c).to_numpy() for c in ("key", "id", "root", "odd", "left"))
    sizes = np.diff(first)
    # With the key mixed in, only rows of one key have anything in common.
    values = values ^ np.repeat(mix(key.view(np.uint64)), sizes)
    rights, mine = np.flatnonzero(~left), np.repeat(left, sizes)
    place = np.cumsum(~left) - 1
    owners, others = np.repeat(place, sizes)[~mine], values[~mine]
    order = np.argsort(others)
    owners, others = owners[order], others[order]
    a, b = [], []
    for row in np.flatnonzero(left):
        own = values[first[row]:first[row + 1]]
        start = np.searchsorted(others, own)
        many = np.searchsorted(others, own, "right") - start
        ends = np.cumsum(many)
        found = owners[np.arange(many.sum()) + np.repeat(start - ends + many, many)]
        common = np.bincount(found, minlength=len(rights))
        near = np.flatnonzero(common >= least * (sizes[row] + sizes[rights] - common) - 1e-9)
        near = rights[near]
        near = near[(key[near] == key[row]) & (root[near] != root[row]) & (~odd[near] | (ids[near] < ids[row]))]
        a.append(np.full(len(near), ids[row]))
        b.append(ids[near])
    a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (a, b))
    return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def _remaining(keys: DataFrame, roots: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) with a common key that no links join yet and whose sets are alike enough.

    In each key, what is outside its largest component is held against all the rest, in
    blocks of a bounded number of shingles, so that no task gets a whole large group.
    """
    keys = (keys.select("id", "n", "key").join(roots, F.col("id") == F.col("node"), "left")
            .select("id", "n", "key", F.coalesce("root", "id").alias("root")))
    parts = keys.groupBy("key", "root").agg(F.count("*").alias("many"), F.sum("n").alias("size"))
    # Two things that are alone with their key have been compared.
    apart = (parts.groupBy("key").agg(F.max(F.struct("many", "root", "size")).alias("main"), F.sum("size").alias("size"),
                                      F.sum("many").alias("many"), F.count("*").alias("parts")).where("parts > 1 and many > 2"))
    blocks = lambda size: F.ceil(size / BLOCK_SHINGLES)
    apart = materialize(apart.select("key", F.col("main.root").alias("main"), "size", blocks(F.col("size")).alias("blocks"),
                                     blocks(F.col("size") - F.col("main.size")).alias("odd_blocks")))
    buckets = (apart.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES + int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (keys.join(apart, "key").withColumn("odd", F.col("root") != F.col("main"))
            .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets))))
    salt = lambda blocks: F.pmod(F.xxhash64("id", F.lit(5)), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    columns = ["bucket", "key", "id", "root", "odd"]
    lefts = rows.where("odd").select(*columns, F.lit(True).alias("left"), salt("odd_blocks").alias("i"), every("blocks").alias("j"))
    rights = rows.select(*columns, F.lit(False).alias("left"), salt("blocks").alias("j"), every("odd_blocks").alias("i"))
    return (lefts.unionByName(rights).join(sets, "id").groupBy("bucket", "i", "j")
            .applyInArrow(lambda table: alike_sets(table, least), "a long, b long").distinct())


def link_by_keys(keys: DataFrame, sets: DataFrame, compare: Callable[[DataFrame], DataFrame],
                 least: float) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) between things that share a key and are alike, and their components (node, root).

    ``keys`` has rows (id, n, key); sizes ``n`` whose ratio is below ``least`` rule a pair
    out.  ``compare`` adds ``likeness`` to pairs (a, b); ``least`` or more makes a link.
    ``sets`` has the shingles of each id; what they share of all theirs is never below the likeness.

    At first, all things with one key are compared with three of them, chosen by chance.
    The original of many edited copies is more like those three than any copy is, though
    the copies may be too different from each other to be linked.  So what was most alike on average is
    compared with the rest of its keys next, and then the same is done for a part that is still
    apart.  Last, all pairs with a common key that are still in different components are
    compared, so the components are those of all links between things that share a key.
    """
    # A chance order is the same for all keys, so a group that shares many keys mostly has one head in them.
    chance = lambda turn: F.xxhash64("id", F.lit(turn))
    central = -F.coalesce("central", F.lit(0.0))
    compared = materialize(compare(_candidates(keys, None, [chance(i) for i in range(3)], least)).select("a", "b", "likeness"))
    links = compared.where(F.col("likeness") >= least).select("a", "b")
    roots = materialize(components(links))
    mean = compared.select(F.explode(F.array("a", "b")).alias("id"), "likeness").groupBy("id").agg(F.avg("likeness").alias("central"))
    keys = materialize(keys.join(mean, "id", "left"))
    for ranks in ([central, chance(3)], [F.struct(F.bitwise_not("root"), central), chance(4)]):
        found = materialize(compare(_candidates(keys, roots, ranks, least)).where(F.col("likeness") >= least).select("a", "b"))
        if not found.isEmpty():
            links = links.unionByName(found)
            roots = add_links(roots, found)
    found = materialize(compare(materialize(_remaining(keys, roots, sets, least))).where(F.col("likeness") >= least).select("a", "b"))
    if not found.isEmpty():
        links = links.unionByName(found)
        roots = add_links(roots, found)
    return links, roots
