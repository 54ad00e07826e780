"""Find passages of benchmark items in documents.

An item is cut into windows of 13 successive words.  A window can only occur where
its rarest shingle occurs, so windows are indexed by that one shingle alone, and
documents are searched for those few shingles.  A match says where the window would
have to start; it is dropped if the window would not fit into the text there, and
compared in full otherwise.  How rare a shingle is, is counted over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.words import LOWER, flat, run_hashes, slices, split_words

WINDOW_WORDS = 13
SHINGLE_WORDS = 2
BLOCK_BYTES = 1_000_000


class Windows(NamedTuple):
    """Distinct windows of a block of items: text, length in words, hashed content, and the items that have them."""

    texts: list[bytes]
    lengths: np.ndarray
    hashes: np.ndarray
    items: list[list[str]]
    shingles: list[np.ndarray]


def _normal(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(LOWER[data[s:e]].tobytes() for s, e in zip(starts, ends, strict=True))


def _sequence_hash(hashes: np.ndarray) -> int:
    return int(run_hashes(hashes, len(hashes))[0])


def item_windows(items: pa.Table, width: int = WINDOW_WORDS) -> Windows:
    """Windows of (item_id, text) rows; an item of fewer words, but not none, is one window."""
    found: dict[bytes, tuple[int, np.ndarray, list[str]]] = {}
    data, offsets = flat(items.column("text"))
    words = split_words(data, offsets)
    for row, name in enumerate(items.column("item_id").to_pylist()):
        first, last = words.first[row], words.first[row + 1]
        size = min(width, last - first)
        for at in range(first, last - size + 1) if size else ():
            text = _normal(data, words.starts[at:at + size], words.ends[at:at + size])
            found.setdefault(text, (size, words.hashes[at:at + size], []))[2].append("" if name is None else str(name))
    return Windows(list(found), np.array([v[0] for v in found.values()], np.int64),
                   np.array([_sequence_hash(v[1]) for v in found.values()], np.uint64),
                   [sorted(set(v[2])) for v in found.values()],
                   [run_hashes(v[1], min(SHINGLE_WORDS, v[0])) for v in found.values()])


def _text_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` words that start at each word; the last ones are of no use."""
    return run_hashes(np.concatenate([hashes, np.zeros(width - 1, np.uint64)]), width)


def _lookup(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``keys`` are among the sorted ``known``, and which one each is."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    where = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    hit = np.flatnonzero(known[where] == keys)
    return hit, where[hit]


def _frequencies(documents: DataFrame, known: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each known shingle of each width occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {width: np.zeros(len(keys), np.int64) for width, keys in known.items()}
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                hashes = split_words(data, offsets).hashes
                for width, keys in known.items():
                    _, which = _lookup(_text_shingles(hashes, width), keys)
                    total[width] += np.bincount(which, minlength=len(keys))
        for width, counts in total.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), width, np.int32)), pa.array(some), pa.array(counts[some])],
                                             ["width", "at", "n"])

    rows = (documents.select("text").mapInArrow(count, "width int, at long, n long")
            .groupBy("width", "at").agg(F.sum("n").alias("n")).toArrow())
    out = {width: np.zeros(len(keys), np.int64) for width, keys in known.items()}
    for width, at, n in zip(*(rows.column(c).to_pylist() for c in ("width", "at", "n")), strict=True):
        out[width][at] = n
    return out


class Index(NamedTuple):
    """For each shingle width: sorted rarest shingles, and the (window, place in it) pairs of each."""

    shingles: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    places: np.ndarray


def build_index(documents: DataFrame, windows: Windows) -> dict[int, Index]:
    """Index each window by the shingle of its own that is rarest in all documents."""
    widths = np.minimum(SHINGLE_WORDS, windows.lengths)
    known = {int(w): np.unique(np.concatenate([s for s, own in zip(windows.shingles, widths, strict=True) if own == w]))
             for w in np.unique(widths)}
    counts = _frequencies(documents, known)
    index = {}
    for width, keys in known.items():
        own = np.flatnonzero(widths == width)
        places = np.array([np.argmin(counts[width][np.searchsorted(keys, windows.shingles[i])]) for i in own], np.int64)
        rarest = np.array([windows.shingles[i][p] for i, p in zip(own, places, strict=True)], np.uint64)
        order = np.argsort(rarest, kind="stable")
        shingles, first = np.unique(rarest[order], return_index=True)
        index[width] = Index(shingles, np.append(first, len(order)), own[order], places[order])
    return index


def occurrences(data: np.ndarray, offsets: np.ndarray, windows: Windows, index: dict[int, Index]):
    """The words of some texts, and each window found in them: (window, its first word)."""
    words = split_words(data, offsets)
    stop = np.repeat(words.first[1:], np.diff(words.first))
    start = np.repeat(words.first[:-1], np.diff(words.first))
    found = []
    for width, own in index.items():
        at, which = _lookup(_text_shingles(words.hashes, width), own.shingles)
        many = own.first[which + 1] - own.first[which]
        row = np.repeat(own.first[which], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        window, first = own.windows[row], np.repeat(at, many) - own.places[row]
        here = np.repeat(at, many)
        fits = (first >= start[here]) & (first + windows.lengths[window] <= stop[here])
        window, first = window[fits], first[fits]
        for length in np.unique(windows.lengths[window]):
            same = windows.lengths[window] == length
            w, f = window[same], first[same]
            total = run_hashes(words.hashes, length)
            sure = total[f] == windows.hashes[w]
            found += [(w, f) for w, f in zip(w[sure].tolist(), f[sure].tolist(), strict=True)
                      if _normal(data, words.starts[f:f + length], words.ends[f:f + length]) == windows.texts[w]]
    return words, found


def _passages(text: Column, windows: Windows, index: dict[int, Index]) -> Column:
    """Of a text: its words, the runs of words that windows cover, and the items found."""

    @F.arrow_udf("n_words long, runs array<array<long>>, items array<string>")
    def search(texts: pa.Array) -> pa.Array:
        counts, runs, items = [], [], []
        for rows, data, offsets in slices(texts):
            words, found = occurrences(data, offsets, windows, index)
            covered: dict[int, list] = {}
            for window, at in found:
                row = int(np.searchsorted(words.first, at, "right")) - 1
                covered.setdefault(row, []).append((window, at - int(words.first[row])))
            counts += np.diff(words.first).tolist()
            for row in range(rows.stop - rows.start):
                hits = covered.get(row, [])
                runs.append(merge_runs((at, at + int(windows.lengths[w])) for w, at in hits))
                items.append(sorted({name for w, _ in hits for name in windows.items[w]}))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(runs, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "runs", "items"])

    return search(text)


def merge_runs(runs) -> list[list[int]]:
    """Join runs (start, end) that touch or overlap."""
    merged: list[list[int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def find_passages(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                  block_bytes: int = BLOCK_BYTES, name: str = "found") -> DataFrame:
    """Add a column ``name``: (n_words, n_hit, items) of each document's text.

    ``n_hit`` counts words inside an occurrence of any window of a benchmark item, and ``items``
    lists the ids, as text, of the items whose windows occur.  The benchmark is
    taken in blocks of about ``block_bytes`` of text, each small enough to send to
    every task, so it may have any size.  Null and empty texts have no words; a null id
    is an empty one; a benchmark without words finds nothing.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = size // block_bytes + 1, []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        windows = item_windows(rows, width)
        found.append(_passages(F.col("text"), windows, build_index(documents, windows)))
    parts = [f"_part{i}_{name}" for i in range(blocks)]
    # The documents' own columns travel in one struct, so that no name can clash.
    searched = documents.select(F.struct("*").alias("_row"), *[column.alias(part) for column, part in zip(found, parts, strict=True)])
    runs = F.flatten(F.array(*[F.col(part).runs for part in parts]))
    # Runs in order of their start: each adds the words beyond the furthest end so far.
    step = lambda so_far, run: F.struct(
        (so_far.words + F.greatest(F.lit(0).cast("long"), run[1] - F.greatest(run[0], so_far.end))).alias("words"),
        F.greatest(so_far.end, run[1]).alias("end"))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
    hit = F.aggregate(F.array_sort(runs), start, step, lambda total: total.words)
    names = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(part)["items"] for part in parts]))))
    return searched.select(*[F.col(f"_row.`{c}`").alias(c) for c in documents.columns if c != name], F.struct(
        F.col(parts[0]).n_words.alias("n_words"), hit.alias("n_hit"), names.alias("items")).alias(name))


def is_contaminated(found: Column) -> Column:
    """At least a twentieth of the words, and at least one, stem from the benchmark."""
    return (found.n_hit > 0) & (20 * found.n_hit >= found.n_words)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, that are not contaminated."""
    found = find_passages(documents.select(F.struct("*").alias("row"), "text"), benchmark)
    return found.where(~is_contaminated(F.col("found"))).select("row.*")
