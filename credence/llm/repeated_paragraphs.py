"""Find paragraphs that documents share, exactly or nearly.

Texts are cut into paragraphs of about nine words where their own words say so,
not at line ends, so a passage yields the same paragraphs wherever it stands.
Paragraphs whose shingles agree in one band of minimum hashes are compared by the
exact overlap of their shingles; those that are alike, directly or through others,
form a group.  The first document that has a group keeps it.  What others repeat is then
extended, word by word, as far as the text around it equals that of the first document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.chunks import by_chunk, has_key, joined, keys_elsewhere
from credence.llm.components import link_by_keys, shared_keys
from credence.llm.words import Words, flat, mix, shingles, slices, split_words
from credence.session import materialize

SIMILARITY = 0.8
RECALL = 0.99
REACH = 4
LONGEST = 4 * REACH
SHINGLE_WORDS = 5
LEAST_WORDS = 15
CHANGED_WORDS = 1
AROUND_BYTES = 400


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """The fewest bands of ``rows`` minimum hashes that find a pair of this similarity with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def paragraphs(words: Words) -> Words:
    """Cut each text at words whose hash is smaller than that of the ``REACH`` words on either side.

    Where no word is smallest for long, as in a word that is repeated, every ``LONGEST`` words are a paragraph.
    The result lists paragraphs the way ``Words`` lists words, by their first and last word.
    """
    rank = mix(words.hashes)
    lowest = np.ones(len(rank), bool)
    for step in range(1, REACH + 1):
        lowest[step:] &= rank[step:] < rank[:-step]
        lowest[:-step] &= rank[:-step] < rank[step:]
    place = np.arange(len(rank)) - np.repeat(words.first[:-1], np.diff(words.first))
    starts = np.flatnonzero(lowest | (place == 0))
    parts = np.maximum((np.diff(starts, append=len(rank)) - REACH - 1) // LONGEST, 0) + 1
    turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + turn * LONGEST
    ends = np.append(starts[1:], len(rank))[:len(starts)]
    return Words(starts, ends, words.hashes, np.searchsorted(starts, words.first))


def _described(data: np.ndarray, offsets: np.ndarray, bands: int, rows: int):
    """Words and paragraphs of some texts, with the paragraphs' shingles and band keys."""
    words = split_words(data, offsets)
    parts = paragraphs(words)
    bounds = np.append(parts.starts, len(words.hashes))
    hashes, first = shingles(Words(words.starts, words.ends, words.hashes, bounds), SHINGLE_WORDS)
    keys = np.zeros((len(parts.starts), bands), np.uint64)
    if len(parts.starts):
        for band in range(bands):
            for row in range(rows):
                turn = np.uint64((band * rows + row + 1) * 0x9E3779B97F4A7C15 % 2**64)
                keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(mix(hashes ^ turn), first[:-1]) + turn)
    return words, parts, hashes, first, keys


def _around(words: Words, found: Words, wanted: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte where the text kept before each wanted paragraph starts, and where that kept after it ends.

    It spans the paragraph next to it and ``REACH`` words more, as far as the document and ``AROUND_BYTES`` go:
    a passage that two texts share starts and ends within that.
    """
    start, end = words.starts[found.starts[wanted]], words.ends[found.ends[wanted] - 1]
    low = np.maximum(found.starts[np.maximum(wanted - 1, 0)] - REACH, words.first[text])
    high = np.minimum(found.ends[np.minimum(wanted + 1, len(found.ends) - 1)] + REACH, words.first[text + 1])
    low = np.minimum(np.maximum(low, np.searchsorted(words.starts, start - AROUND_BYTES)), found.starts[wanted])
    high = np.maximum(np.minimum(high, np.searchsorted(words.ends, end + AROUND_BYTES, "right")), found.ends[wanted])
    return words.starts[low], words.ends[high - 1]


def _in_common(own: pa.Array, other: pa.Array, at_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """How many words two texts of each row share at their start (or end), and how many bytes of ``own`` those span."""
    data, offsets = flat(own)
    mine, theirs = split_words(data, offsets), split_words(*flat(other))
    sizes = np.minimum(np.diff(mine.first), np.diff(theirs.first))
    shared, rows = np.zeros(len(sizes), np.int64), np.arange(len(sizes))
    for step in range(sizes.max(initial=0)):
        rows = rows[sizes[rows] > step]
        a, b = ((w.first[rows + 1] - 1 - step if at_end else w.first[rows] + step) for w in (mine, theirs))
        rows = rows[mine.hashes[a] == theirs.hashes[b]]
        shared[rows] += 1
    some = np.flatnonzero(shared)
    span = np.zeros(len(sizes), np.int64)
    if at_end:
        span[some] = offsets[some + 1] - mine.starts[mine.first[some + 1] - shared[some]]
    else:
        span[some] = mine.ends[mine.first[some] + shared[some] - 1] - offsets[some]
    return shared, span


def _shared_with(own: str, other: str, at_end: bool) -> Column:
    @F.arrow_udf("struct<words: long, bytes: long>")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(v) for v in _in_common(a, b, at_end)], ["words", "bytes"])

    return compare(own, other)


def _runs(later: DataFrame, around: DataFrame) -> DataFrame:
    """Runs of neighbouring paragraphs, extended as far as the documents that keep them agree, and joined where they meet.

    ``later`` has the paragraphs to judge, with the place (kept_doc_id, kept_first) that keeps each; ``around`` has the
    text before and after every paragraph.
    """
    order = Window.partitionBy("doc_id").orderBy("first")
    starts_run = F.coalesce(F.col("first") != F.lag("last").over(order), F.lit(True))
    ends_run = F.coalesce(F.col("last") != F.lead("first").over(order), F.lit(True))
    # Only the outer paragraphs of a run matter from here on, and only their surroundings travel.
    edges = materialize(later.repartition("doc_id").dropDuplicates(["doc_id", "first"])
                        .withColumn("opens", starts_run).withColumn("closes", ends_run).where("opens or closes"))
    kept = edges.select(F.col("kept_doc_id").alias("doc_id"), F.col("kept_first").alias("first"))
    wanted = materialize(edges.select("doc_id", "first").union(kept).distinct())
    around = materialize(around.join(wanted, ["doc_id", "first"], "left_semi").groupBy("doc_id", "first")
                         .agg(F.min(F.struct("before", "after")).alias("own")).select("doc_id", "first", "own.*"))
    there = around.toDF("kept_doc_id", "kept_first", "kept_before", "kept_after")
    edges = edges.join(around, ["doc_id", "first"]).join(there, ["kept_doc_id", "kept_first"])
    edges = (edges.withColumn("left", F.when(F.col("opens"), _shared_with("before", "kept_before", True)))
             .withColumn("right", F.when(F.col("closes"), _shared_with("after", "kept_after", False))))
    more = lambda c: F.coalesce(c, F.lit(0))
    edges = edges.select("doc_id", "first", "opens", "kept_doc_id",
                         (F.col("first") - more("left.words")).alias("low"), (F.col("last") + more("right.words")).alias("high"),
                         (F.col("start") - more("left.bytes")).alias("start"), (F.col("end") + more("right.bytes")).alias("end"))
    # A run that is opened here joins the one before if one changed word at most lies between them.
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("opens") & F.coalesce(F.col("low") > F.max("high").over(before) + CHANGED_WORDS, F.lit(True))
    runs = edges.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order))
    return runs.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                             (F.max("high") - F.min("low")).alias("n_words"), F.min("kept_doc_id").alias("kept_doc_id")).drop("run")


def repeated_paragraphs(documents: DataFrame, similarity: float = SIMILARITY, rows: int = 1, least_words: int = LEAST_WORDS,
                        chunk_bytes: int = 2_000_000) -> DataFrame:
    """Runs of paragraphs that an earlier document has too, exactly or nearly.

    One row per run: doc_id, start and end (bytes of the UTF-8 text), n_words, and
    kept_doc_id, the smallest doc_id that keeps one of its outer paragraphs.  A run may have
    single changed words between at least ``REACH + 1`` equal ones.  Runs of fewer than
    ``least_words`` words, such as license lines, stay.  What repeats within one
    document only is left alone.  Null and empty texts have no paragraphs; rows without a
    doc_id are left out.
    """
    bands = bands_for(similarity, rows, RECALL)
    chunks, total = by_chunk(documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text"), chunk_bytes)
    each = lambda table: slices(table.column("text"), 1 << 19)

    def keys_of(table: pa.Table) -> np.ndarray:
        return np.unique(np.concatenate([_described(data, offsets, bands, rows)[4].ravel() for _, data, offsets in each(table)]))

    elsewhere, buckets = keys_elsewhere(chunks, keys_of, total * bands // 50)

    def pick(key, table: pa.Table, marks: pa.Table) -> pa.Table:
        """The paragraphs of a chunk that share a key with another one."""
        shared, ids, out, parts = np.sort(joined(marks, "shared")), table.column("doc_id").to_numpy(), [], []
        for own, data, offsets in each(table):
            parts.append((ids[own], data, offsets, *_described(data, offsets, bands, rows)))
        seen = np.sort(np.concatenate([p[7].ravel() for p in parts])) if parts else np.zeros(0, np.uint64)
        here = np.unique(seen[1:][seen[1:] == seen[:-1]])
        for own, data, offsets, words, found, hashes, first, keys in parts:
            wanted = np.flatnonzero((has_key(keys.ravel(), shared, buckets) | np.isin(keys.ravel(), here)).reshape(keys.shape).any(1))
            text = np.searchsorted(found.first, wanted, "right") - 1
            sizes = np.diff(first)[wanted]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            inside = np.arange(starts[-1]) - np.repeat(starts[:-1] - first[:-1][wanted], sizes)
            # Equal sequences of words have equal shingles in equal order, and so one hash.
            order = mix(hashes[inside] + (np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)).astype(np.uint64))
            same = np.add.reduceat(order, starts[:-1]) if len(wanted) else order
            start, end = words.starts[found.starts[wanted]], words.ends[found.ends[wanted] - 1]
            low, high = _around(words, found, wanted, text)
            whole = data.tobytes()
            cut = lambda a, b: pa.array([whole[i:j] for i, j in zip(a.tolist(), b.tolist(), strict=True)], pa.binary())
            out.append(pa.table({
                "doc_id": own[text], "first": found.starts[wanted] - words.first[text], "last": found.ends[wanted] - words.first[text],
                "start": start - offsets[text], "end": end - offsets[text], "before": cut(low, start), "after": cut(end, high),
                "same": mix(same).view(np.int64),
                "keys": pa.ListArray.from_arrays(pa.array(np.arange(len(wanted) + 1) * bands, pa.int32()), pa.array(keys[wanted].ravel().view(np.int64))),
                "shingles": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array((hashes[inside] >> np.uint64(32)).astype(np.uint32).view(np.int32)))}))
        return pa.concat_tables(out)

    found = materialize(chunks.groupBy("chunk").cogroup(elsewhere.groupBy("chunk")).applyInArrow(
        pick, "doc_id long, first long, last long, start long, end long, before binary, after binary, same long, keys array<long>, shingles array<int>"))
    different = found.groupBy(F.col("same").alias("id")).agg(F.first("keys").alias("keys"), F.first("shingles").alias("shingles"))
    different = materialize(different.withColumn("shingles", F.array_distinct("shingles")))
    keys = materialize(shared_keys(different.select("id", F.size("shingles").alias("n"), F.explode("keys").alias("key"))))

    def compare(pairs: DataFrame) -> DataFrame:
        left, right = (different.select(F.col("id").alias(i), F.col("shingles").alias(s)) for i, s in (("a", "left"), ("b", "right")))
        common = F.size(F.array_intersect("left", "right"))
        return (pairs.join(left, "a").join(right, "b").withColumn("common", common)
                .withColumn("likeness", F.col("common") / (F.size("left") + F.size("right") - F.col("common"))))

    _, roots = link_by_keys(keys, different.select("id", F.col("shingles").cast("array<long>")), compare, similarity)
    grouped = (found.select("doc_id", "first", "last", "start", "end", "same")
               .join(roots, F.col("same") == F.col("node"), "left").select("*", F.coalesce("root", "same").alias("group")).drop("same", "node", "root"))
    keepers = (grouped.groupBy("group").agg(F.min(F.struct("doc_id", "first")).alias("kept"), F.max("doc_id").alias("latest"))
               .where("kept.doc_id < latest").select("group", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.first").alias("kept_first")))
    later = grouped.join(keepers, "group").where("doc_id > kept_doc_id").drop("group")
    return _runs(later, found.select("doc_id", "first", "before", "after")).where(F.col("n_words") >= least_words)


def cut_paragraphs(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents``, all columns, with the runs that ``repeated_paragraphs`` found cut out of their texts."""
    spans = found.groupBy(F.col("doc_id").alias("of")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts.to_pylist(), gone.to_pylist(), strict=True):
            whole = None if text is None else text.encode()
            for run in reversed(runs or []):
                whole = whole[:run["start"]] + whole[run["end"]:]
            out.append(None if whole is None else whole.decode())
        return pa.array(out, pa.string())

    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id")).join(spans, F.col("id") == F.col("of"), "left")
    return rows.select(F.col("row").withField("text", cut("row.text", "spans")).alias("row")).select("row.*")
