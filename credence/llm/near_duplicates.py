"""Group documents that are nearly the same, word order included.

A text is a sequence of five-word shingles, each labelled with how often it has
occurred before.  For each of several random orders, the two smallest labelled shingles are
kept in the order the text has them; texts that agree in one such pair are candidates.
Candidates are then aligned: the longest common subsequence of their shingles, within
the band that the wanted similarity leaves, must be at least 0.8 of all shingles of
either.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.components import link_by_keys, shared_keys
from credence.llm.words import mix, powers, shingles, slices, split_words
from credence.session import materialize

SIMILARITY = 0.8
ORDERS = 12
SAMPLED = 2
_TOP = np.uint64((1 << 64) - 1)


def labelled_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text, where a repeated one also counts its earlier occurrences; and each text's first one."""
    hashes, first = shingles(split_words(data, offsets))
    owners = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    own = hashes ^ mix(owners)
    ordered = np.sort(own)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    again = np.flatnonzero(np.isin(own, twice)) if len(twice) else np.zeros(0, np.int64)
    again = again[np.argsort(own[again], kind="stable")]
    new = np.flatnonzero(np.append(True, own[again][1:] != own[again][:-1])) if len(again) else again
    count = np.arange(len(again)) - np.repeat(new, np.diff(np.append(new, len(again))))
    # The first occurrence is the same shingle whether or not others follow.
    again, count = again[count > 0], count[count > 0]
    hashes[again] = mix(hashes[again] + count.astype(np.uint64))
    return hashes, first


def order_sketches(hashes: np.ndarray, first: np.ndarray, orders: int = ORDERS) -> np.ndarray:
    """One row per text with a key for each order: its smallest labelled shingles, in text order."""
    some = np.flatnonzero(np.diff(first))
    keys = np.zeros((len(first) - 1, orders), np.uint64)
    if not len(some):
        return keys
    start = first[:-1][some]
    bits = np.uint64(max(int(np.diff(first).max()).bit_length(), 1))
    place = (np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))).astype(np.uint64)
    for turn in range(orders):
        # The low bits of each value say where the shingle stands.
        value = (mix(hashes + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)) >> bits << bits) | place
        smallest = []
        for _ in range(SAMPLED):
            least = np.minimum.reduceat(value, start)
            smallest.append(least)
            at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64) + start
            value[np.where(least == _TOP, start, at)] = _TOP
        chosen = np.stack(smallest)
        where = np.argsort(np.where(chosen == _TOP, _TOP, chosen & ((np.uint64(1) << bits) - np.uint64(1))), 0, kind="stable")
        chosen = np.take_along_axis(chosen, where, 0)
        key = np.full(len(some), turn, np.uint64)
        for part in chosen:
            # The shingle itself counts, not where it stands.
            at = np.where(part == _TOP, 0, (part & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)) + start
            key = mix(key * np.uint64(31) + np.where(part == _TOP, np.uint64(7), hashes[at]))
        keys[some, turn] = key
    return keys


def aligned(left: np.ndarray, right: np.ndarray, least: float = SIMILARITY) -> float:
    """Longest common subsequence of two labelled shingle sequences over all shingles of either.

    Only pairs of places that can be part of an alignment of similarity ``least`` are
    looked at: further from the diagonal, too many shingles would be left over.
    """
    total = len(left) + len(right)
    band = total - 2 * least / (1 + least) * total
    _, at, to = np.intersect1d(left, right, return_indices=True)
    near = np.abs(at - to) <= band
    to = to[near][np.argsort(at[near])]
    if (to[1:] > to[:-1]).all():
        length = len(to)
    else:
        tails: list[int] = []
        for place in to.tolist():
            where = bisect_left(tails, place)
            tails[where:where + 1] = [place]
        length = len(tails)
    return length / (total - length) if total > length else 1.0


def _sketched(documents: DataFrame) -> DataFrame:
    """(doc_id, same, n, keys): a hash of the whole word sequence, the number of shingles, and the sketches."""

    def work(batches):
        for batch in batches:
            for rows, data, offsets in slices(batch.column("text")):
                hashes, first = labelled_shingles(data, offsets)
                place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
                up = powers(int(np.diff(first).max(initial=0)) + 1)[0][place]
                ends = lambda v: np.concatenate([np.zeros(1, np.uint64), np.cumsum(v, dtype=np.uint64)])
                whole = [(t[first[1:]] - t[first[:-1]]) for t in (ends(hashes * up), ends(mix(hashes) * up))]
                same = [w.astype("<u8").tobytes() for w in np.stack(whole, 1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(rows.start, rows.stop - rows.start), pa.array(same, pa.binary()),
                     pa.array(np.diff(first), pa.int32()),
                     pa.array(list(order_sketches(hashes, first).view(np.int64)), pa.list_(pa.int64()))], ["doc_id", "same", "n", "keys"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, same binary, n int, keys array<long>")


def _shingled(documents: DataFrame) -> DataFrame:
    """(id, n, shingles) with 32 bits of each labelled shingle."""

    @F.arrow_udf("binary")
    def write(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in slices(texts):
            hashes, first = labelled_shingles(data, offsets)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            out += [short[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        return pa.array(out, pa.binary())

    return documents.select(F.col("doc_id").cast("long").alias("id"), write("text").alias("shingles"))


def _similarity(left: Column, right: Column, least: float) -> Column:
    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([aligned(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32), least)
                         for x, y in zip(a, b, strict=True)], pa.float64())

    return compare(left, right)


def near_duplicates(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The group of each document: (doc_id, group_id, links), one row per doc_id.

    ``group_id`` is the smallest doc_id of the group.  Two documents are in one group if
    a chain of links joins them; ``links`` counts a document's own links that were
    found.  Documents with the same words are one text and link to its first
    document.  Different texts that agree in a key are each aligned with a few of them, the
    most typical ones included, and then with all that are still in another group.  Documents
    without words, null ones too, are alone; rows without a doc_id are left out.
    """
    documents = documents.select("doc_id", "text")
    sketched = materialize(_sketched(documents.where(F.col("doc_id").isNotNull())))
    texts = materialize(sketched.where("n > 0").groupBy("same").agg(F.min(F.struct("doc_id", "n", "keys")).alias("first"))
                        .select("same", "first.*"))
    keys = materialize(shared_keys(texts.select(F.col("doc_id").alias("id"), "n", F.explode("keys").alias("key"))))
    suspects = keys.select("id").distinct()
    known = documents.join(suspects, F.col("doc_id").cast("long") == F.col("id"), "left_semi")
    # An id that several rows share stands for the text that was sketched; any of them will do for its length.
    shingled = materialize(_shingled(known).dropDuplicates(["id"]))

    def compare(pairs: DataFrame) -> DataFrame:
        left, right = (shingled.select(F.col("id").alias(i), F.col("shingles").alias(s)) for i, s in (("a", "left"), ("b", "right")))
        return pairs.join(left, "a").join(right, "b").withColumn("likeness", _similarity(F.col("left"), F.col("right"), least))

    links, roots = link_by_keys(keys, shingled, compare, least)
    rows = sketched.join(texts.select("same", F.col("doc_id").alias("id")), "same", "left")
    rows = rows.select("doc_id", F.coalesce("id", "doc_id").alias("id"))
    count = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("more"))
    rows = (rows.join(roots, F.col("id") == F.col("node"), "left").drop("node")
            .join(count, F.col("id") == F.col("node"), "left"))
    copy = (F.col("doc_id") != F.col("id")).cast("long")
    return rows.groupBy("doc_id").agg(F.min(F.coalesce("root", "id")).alias("group_id"),
                                      F.max(F.when(copy == 1, 1).otherwise(F.coalesce("more", F.lit(0)))).cast("long").alias("links"))


def keep_first(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``documents``, all columns, with only the first document of each group.

    Rows that share the doc_id of a kept document stay together, and rows without one stay.
    """
    later = near_duplicates(documents, least).where("doc_id != group_id").select(F.col("doc_id").alias("later_id"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    return rows.join(later, F.col("id") == F.col("later_id"), "left_anti").select("row.*")
