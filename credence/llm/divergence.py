"""Compare how the sources of a language use their terms, to find sources that don't belong.

A term is a run of letters.  Texts are first cut at white space, and each chunk that
occurs anywhere is split into terms only once, however often it occurs: a corpus has far fewer
different chunks than words.  Every source then gives each term a smoothed share of its
words, and shares are compared by their squared difference over their sum.

All figures are whole numbers, so results are exact and the same on every run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.words import NOT_SPACE, SAME, flat, slices, split_many
from credence.session import materialize

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
BLOCK_BYTES = 16_000_000
BUCKET_BYTES = 4_000_000
BATCH_ROWS = 50_000
BLOCK_CELLS = 1_000_000
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each run, end to end."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted ``values``."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1])[:len(values)])


def _packed(values: np.ndarray, starts: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """Each row's 64-bit numbers as bytes, which take less room in a shuffle than Spark's arrays; ``starts`` has each row's first."""
    offsets = np.append(starts, len(values)).astype(np.int64) * values[:1].nbytes if len(values) else np.zeros(len(starts) + 1, np.int64)
    present = None if missing is None else pa.array(~missing).buffers()[1]
    buffers = [present, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers).cast(pa.binary())


def _unpacked(column: pa.ChunkedArray, numbers: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a packed column, of one or more numbers each, and how many each row has."""
    data, offsets = flat(column)
    return data.view(np.int64).reshape(-1, numbers), np.diff(offsets) // (8 * numbers)


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """A number for each text of a column, and the different texts."""
    found = pa.concat_arrays(column.cast(pa.string()).chunks or [pa.array([], pa.string())]).dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), found.dictionary


def _numbered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The number of each chunk of some texts, which text it is in, and how the different chunks are spelt."""
    data, offsets = flat(texts)
    words = split_many(data, offsets, NOT_SPACE, SAME)
    _, first, chunk = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, sizes = words.starts[first], words.ends[first] - words.starts[first]
    buffers = np.concatenate([[0], np.cumsum(sizes)]), data[_runs(starts, sizes)]
    spelt = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, *map(pa.py_buffer, buffers)])
    return chunk, words.owners().astype(np.int32), spelt.cast(pa.large_string()).cast(pa.string())


def _counted(block: pa.Table, least_documents: int) -> pa.Table:
    """The rows of ``count_chunks`` for one block of documents."""
    lang, langs = _codes(block["lang"])
    sources, source = np.unique(block["source"].to_numpy(), return_inverse=True)
    chunk, owner, spelt = _numbered(block["text"])
    # With documents numbered by language and source, one order serves all that is counted.
    order = np.lexsort((source, lang))
    number = np.argsort(order)
    pairs = chunk << 32 | number[owner]
    del chunk, owner
    pairs.sort()
    new = _firsts(pairs)
    times, chunk, doc = np.diff(np.append(new, len(pairs))), pairs[new] >> 32, order[pairs[new] & 0xFFFFFFFF]
    row = chunk * len(langs) + lang[doc]
    rows, uses = _firsts(row), _firsts(row * len(sources) + source[doc])
    # A repeated document has the same chunks as its first copy, which counts for both.
    ids = block["doc"].to_numpy()
    once = np.zeros(len(ids), bool)
    once[np.unique(np.stack([ids, lang]), axis=1, return_index=True)[1]] = True
    many = np.add.reduceat(once[doc].astype(np.int64), rows) if len(rows) else rows
    listed = once[doc] & np.repeat(many < least_documents, np.diff(np.append(rows, len(doc))))
    few = np.where(many < least_documents, many, 0)
    return pa.table({
        "lang": langs.take(pa.array(lang[doc[rows]])), "chunk": spelt.take(pa.array(chunk[rows])),
        "docs": _packed(ids[doc[listed]], np.cumsum(few) - few, many >= least_documents),
        "uses": _packed(np.stack([sources[source[doc[uses]]], np.add.reduceat(times, uses) if len(uses) else times], 1),
                        np.searchsorted(uses, rows))})


def count_chunks(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How often each white-space chunk occurs in a block of texts: (lang, chunk, docs, uses).

    ``uses`` packs a hash of each source's name with the chunk's occurrences there.  ``docs`` packs a 64-bit hash of each document
    of the language that has the chunk; it is null if there are ``least_documents`` or more, which is all that needs to be known.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = documents.select(F.xxhash64("doc_id", "text").alias("doc"), text("lang"), F.xxhash64(text("source")).alias("source"), text("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        pieces = (batch.slice(rows.start, rows.stop - rows.start) for batch in batches for rows, _, _ in slices(batch.column("text"), block_bytes))
        for piece in pieces:
            waiting.append(piece)
            size += pc.sum(pc.binary_length(piece.column("text"))).as_py()
            if size >= block_bytes // 2:
                yield from _counted(pa.Table.from_batches(waiting), least_documents).to_batches(BATCH_ROWS)
                waiting, size = [], 0
        if waiting:
            yield from _counted(pa.Table.from_batches(waiting), least_documents).to_batches(BATCH_ROWS)

    return rows.mapInArrow(count, "lang string, chunk string, docs binary, uses binary")


def split_chunks(chunks: DataFrame, buckets: int, least_documents: int = LEAST_DOCUMENTS, last: bool = False) -> DataFrame:
    """The same figures for terms: (lang, term, docs, uses), one row for each bucket of chunks that has the term.

    All rows of a chunk are in one bucket, so it is split into terms once.  The ``last`` time, the result is
    (lang, term, source, times) of the terms that enough documents have.
    """
    def split(table: pa.Table) -> pa.Table:
        (lang, langs), (chunk, spelt) = _codes(table["lang"]), _codes(table["chunk"])
        own = [re.findall(TERM, text) for text in pc.ascii_lower(spelt).to_pylist()]
        sizes = np.array([len(terms) for terms in own], np.int64)
        term, terms = _codes(pa.chunked_array([pa.array([t for some in own for t in some], pa.string())]))
        row = np.repeat(np.arange(len(chunk)), sizes[chunk])
        key = lang[row] * len(terms) + term[_runs((np.cumsum(sizes) - sizes)[chunk], sizes[chunk])]
        order = np.argsort(key, kind="stable")
        key, row = key[order], row[order]
        new = _firsts(key)
        place = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(key))))

        def spread(many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """For each entry of the rows, the place of its term and where the entry is."""
            return np.repeat(place, many[row]), _runs((np.cumsum(many) - many)[row], many[row])

        entries, many = _unpacked(table["uses"], 2)
        of, at = spread(many)
        sources, source = np.unique(entries[:, 0], return_inverse=True)
        order = np.argsort(of * len(sources) + source[at], kind="stable")
        of, source, times = of[order], source[at][order], entries[at[order], 1]
        uses = _firsts(of * len(sources) + source)
        times = np.add.reduceat(times, uses) if len(uses) else times
        of, source = of[uses], sources[source[uses]]
        ids, many = _unpacked(table["docs"])
        of_doc, at = spread(many)
        doc = ids[at, 0]
        sort = np.lexsort((doc, of_doc))
        of_doc, doc = of_doc[sort], doc[sort]
        different = np.append(True, (of_doc[1:] != of_doc[:-1]) | (doc[1:] != doc[:-1]))[:len(doc)]
        enough = np.bincount(of_doc[different], minlength=len(new)) >= least_documents
        enough[place[pc.is_null(table["docs"]).to_numpy()[row]]] = True
        named = lambda keys: {"lang": langs.take(pa.array(keys // max(len(terms), 1))), "term": terms.take(pa.array(keys % max(len(terms), 1)))}
        if last:
            kept = enough[of]
            return pa.table({**named(key[new][of[kept]]), "source": source[kept], "times": times[kept]})
        listed = different & ~enough[of_doc]
        starts = np.arange(len(new))
        return pa.table({**named(key[new]), "docs": _packed(doc[listed], np.searchsorted(of_doc[listed], starts), enough),
                         "uses": _packed(np.stack([source, times], 1), np.searchsorted(of, starts))})

    schema = "lang string, term string, " + ("source long, times long" if last else "docs binary, uses binary")
    return chunks.groupBy(F.pmod(F.xxhash64("chunk"), F.lit(buckets))).applyInArrow(split, schema)


def count_terms(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Occurrences of the terms that enough documents of a language have: (lang, source, term, times)."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(total // BUCKET_BYTES + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    terms = split_chunks(count_chunks(documents, least_documents, block_bytes), buckets, least_documents)
    # A term has a row in each bucket at most.  It is also a chunk, with itself as its only term, so the same step adds up its rows.
    found = split_chunks(terms.withColumnRenamed("term", "chunk"), buckets, least_documents, last=True).withColumnRenamed("source", "code")
    names = materialize(documents.select(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")).distinct())
    return materialize(found.join(names, F.col("code") == F.xxhash64("source")).select("lang", "source", "term", "times"))


def _share(times: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all words, in parts of ``SCALE``; never 0."""
    wide = lambda c: c.cast("decimal(28,0)")
    return (1 + F.call_function("div", (wide(times) + 2) * SCALE, wide(total) + 2 * wide(terms))).cast("long")


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _between_sources(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """The distances of all terms between each two sources of a language: (lang, source, item, value).

    ``groups`` has ``unseen``, the share of a term that the source lacks.  Terms are dealt into buckets of a
    bounded number of shares, and each bucket adds up its own terms.
    """
    buckets = F.ceil(F.col("terms") * F.col("sources") / BLOCK_CELLS)
    sources = groups.withColumn("sources", F.count("*").over(Window.partitionBy("lang"))).withColumn("buckets", F.greatest(buckets, F.lit(1)))
    many = sources.groupBy("lang").agg(F.max("buckets").alias("buckets"))
    sources = sources.select("lang", "source", "unseen", F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)).alias("bucket"))
    counts = counts.join(many, "lang").select("lang", F.pmod(F.xxhash64("term"), "buckets").alias("bucket"), "source", "term", "share")

    def compare(key: tuple[pa.Scalar, ...], own: pa.Table, used: pa.Table) -> pa.Table:
        names = own.column("source").to_pylist()
        place = {name: i for i, name in enumerate(names)}
        terms = used.column("term").combine_chunks().dictionary_encode()
        shares = np.tile(own.column("unseen").to_numpy(), (len(terms.dictionary), 1))
        shares[terms.indices.to_numpy(), [place[s] for s in used.column("source").to_pylist()]] = used.column("share").to_numpy()
        sums = [((shares - p) ** 2 // (shares + p)).sum(0) for p in (shares[:, [i]] for i in range(len(names)))]
        pairs = [(a, b, int(sums[i][j])) for i, a in enumerate(names) for j, b in enumerate(names) if i != j]
        left, right, value = zip(*pairs, strict=True) if pairs else ((), (), ())
        return pa.table({"lang": pa.array([key[0].as_py()] * len(pairs), pa.string()), "source": pa.array(left, pa.string()),
                         "item": pa.array(right, pa.string()), "value": pa.array(value, pa.int64())})

    sums = sources.groupBy("lang", "bucket").cogroup(counts.groupBy("lang", "bucket")).applyInArrow(
        compare, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How much the sources of each language differ, and by which terms: (lang, source, part, item, value, rank).

    ``documents`` has doc_id, text, lang and source.  Rows of part ``pair`` give the distance from each other source of the language,
    over all terms that at least ``least_documents`` of the language's documents have.  Rows of part ``term`` give
    the ``top`` terms that the source uses more than the language does.  Ranks begin with 1 at the largest value; ties go
    by ``item``.

    A null text, lang or source counts as empty.  A document that is repeated, id and text, counts once towards
    ``least_documents`` and each time towards the shares.
    A source without terms is compared like any other; in a language where no term is kept, all distances are 0.  Texts of any
    length are counted whole.  An empty table gives no rows.
    """
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    counts = count_terms(documents, least_documents, block_bytes)
    in_lang = counts.groupBy("lang", "term").agg(F.sum("times").alias("times"))
    langs = materialize(in_lang.groupBy("lang").agg(F.sum("times").alias("total"), F.count("*").alias("terms")))
    totals = counts.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = (rows.distinct().join(totals, ["lang", "source"], "left").join(langs.select("lang", "terms"), "lang", "left")
              .fillna(0, ["total", "terms"]))
    # Where no term is kept, nothing is divided by.
    unseen = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    groups = materialize(groups.withColumn("unseen", unseen))
    shares = materialize(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("times"), F.col("total"), F.col("terms")).alias("share")))
    pairs = _between_sources(shares, groups)
    usual = in_lang.join(langs, "lang").select("lang", "term", _share(F.col("times"), F.col("total"), F.col("terms")).alias("usual"))
    more = (shares.join(usual, ["lang", "term"]).where("share > usual")
            .select("lang", "source", F.col("term").alias("item"), _distance(F.col("share"), F.col("usual")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, found: found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked("pair", pairs).unionByName(ranked("term", more).where(F.col("rank") <= top))
