"""Remove byte strings that an earlier document already has.

Every string of 50 bytes that also starts in a document with a smaller id goes.
Strings are compared by sorting suffixes: on the Burrows-Wheeler transform of a set
of texts, the groups of suffixes that share a prefix of n+1 bytes follow from those
that share n, by stepping back one byte from every boundary.  The steps start from the
longest prefixes that sorting has ranked on its way, and stop at the wanted length, so
longer common prefixes cost nothing more.

To spread the work, each string belongs to the smallest hash of the 20-byte strings in
it.  Equal strings have equal hashes, so runs of neighbouring strings with one hash go
to one bucket together, and only if that hash occurs in more than one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.chunks import by_chunk, has_key, joined, keys_elsewhere
from credence.llm.words import mix, slices, span_hashes, sums

LEAST = 50
KEY_BYTES = 20
#: Text of the corpus for each bucket; few buckets mean few messages between them and the chunks.
BUCKET_BYTES = 4_000_000
#: A bucket sorts its segments in so many parts, which fit into a processor's cache.
PARTS = 20
#: More segments than this with one hash, over 1 MB, are cut up and spread.
CROWDED = 20_000
#: Never part of UTF-8, so it can stand between texts.
BREAK = 0xFF
LAST = np.iinfo(np.int64).max


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number."""
    return np.ndarray((max(len(data) - 7, 0),), np.uint64, np.ascontiguousarray(data), strides=(1,))


def runs(data: np.ndarray, offsets: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring ``least``-byte strings with one smallest hash: first start, last start + 1, hash, text."""
    none = np.zeros(0, np.int64)
    if len(data) < least:
        return none, none, none.astype(np.uint64), none
    eight = _eight_bytes(data)
    count = len(data) - KEY_BYTES + 1
    hashes = eight[:count] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(31)
    hashes += eight[8:8 + count] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(29)
    hashes += eight[12:12 + count] * np.uint64(0x165667B19E3779F9)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    smallest = _sliding_minimum(hashes, least - KEY_BYTES + 1)
    size = np.diff(offsets)
    valid = np.zeros(len(smallest) + 1, np.int8)
    long = np.flatnonzero(size >= least)
    np.add.at(valid, offsets[long], 1)
    np.add.at(valid, offsets[long + 1] - least + 1, -1)
    valid = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
    edge = np.append(True, smallest[1:] != smallest[:-1])
    edge[offsets[long]] = True
    edge[1:] |= valid[1:] != valid[:-1]
    first = np.flatnonzero(edge)
    last = np.append(first[1:], len(smallest))
    kept = valid[first]
    first, last = first[kept], last[kept]
    return first, last, mix(smallest[first]), np.searchsorted(offsets, first, "right") - 1


def _cut_crowded(found, crowded: np.ndarray, buckets: int):
    """Cut the runs of crowded hashes into single strings, which then spread by their own content."""
    first, last, keys, text = found
    single = has_key(keys, crowded, buckets) if len(crowded) else np.zeros(len(keys), bool)
    many = np.where(single, last - first, 1)
    at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    single = np.repeat(single, many)
    first = np.repeat(first, many) + at
    return first, np.where(single, first + 1, np.repeat(last, many)), np.repeat(keys, many), np.repeat(text, many), single


def _sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Starts of all suffixes in the order of their first ``depth`` bytes (or more).

    Also returns, in this order, ranks that tell the suffixes' first bytes apart, and
    how many bytes: the most that sorting had ranked short of ``depth``.
    """
    n = len(text)
    bits = max(n.bit_length(), 1)
    padded = np.append(text, np.full(8, BREAK, np.uint8)).astype(np.uint64)
    code, known = np.zeros(n, np.uint64), 5
    sure, rank = 1, text
    for i in range(known):
        code = (code << np.uint64(8)) | padded[i:i + n]
    width = 40
    while True:
        if width + bits <= 64:  # sorting the values with their places inside is the quickest way
            packed = np.sort((code << np.uint64(bits)) | np.arange(n, dtype=np.uint64))
            order, ranked = (packed & np.uint64((1 << bits) - 1)).astype(np.int64), packed >> np.uint64(bits)
        else:
            order = np.argsort(code, kind="stable")
            ranked = code[order]
        if known >= depth:
            return order, rank[order], sure
        rank = np.empty(n + known, np.uint64)
        rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1])).astype(np.uint64)
        rank[n:] = n
        sure = known
        code, known, width = (rank[:n] << np.uint64(bits)) | rank[known:], known * 2, 2 * bits


def equal_prefixes(text: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of ``text``, and for each whether its first ``least`` bytes differ from the one before.

    Breaks equal nothing, not even each other.
    """
    order, ranks, sure = _sorted_suffixes(text, least)
    before = text[order - 1]  # the transform; the first suffix is preceded by the last byte
    back = np.argsort(before, kind="stable")  # the suffix that is left when one drops its first byte, for each
    broken, breaks = np.zeros(len(text), bool), np.flatnonzero(text == BREAK)
    for ahead in range(sure):
        broken[breaks[breaks >= ahead] - ahead] = True
    boundary = np.append(True, ranks[1:] != ranks[:-1]) | broken[order]
    # ``boundary`` now marks common prefixes shorter than ``sure`` bytes; each step allows for one more.
    open_ = np.flatnonzero(~boundary)
    for _ in range(sure, least):
        if not len(open_):
            break
        group = np.cumsum(boundary, dtype=np.int32)
        apart = group[back[open_]] != group[back[open_ - 1]]
        boundary[open_[apart]] = True
        open_ = open_[~apart]
    return order, boundary


def earliest(segments: list[bytes], documents: np.ndarray, least: int = LEAST):
    """For every ``least``-byte string of the segments, the smallest document of any segment that has it.

    Returned as runs: segment, first start, last start + 1, document.
    """
    text = np.frombuffer(b"".join(s + b"\xff" for s in segments), np.uint8)
    size = np.array([len(s) for s in segments], np.int64)
    start = np.cumsum(size + 1) - size - 1
    owner = np.full(len(text), LAST)
    many = size - least + 1
    segment = np.repeat(np.arange(len(segments)), many)
    at = np.arange(len(segment)) - np.repeat(np.cumsum(many) - many, many)
    place = start[segment] + at
    owner[place] = documents[segment]
    order, boundary = equal_prefixes(text, least)
    smallest = np.minimum.reduceat(owner[order], np.flatnonzero(boundary))
    owner[order] = smallest[np.cumsum(boundary) - 1]
    found = owner[place]
    edge = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (segment[1:] != segment[:-1])))
    ends = np.append(edge[1:], len(found)) - 1
    return segment[edge], at[edge], at[ends] + 1, found[edge]


def remove_repeated(documents: DataFrame, least: int = LEAST, chunk_bytes: int = 2_000_000, crowded: int = CROWDED) -> DataFrame:
    """Texts without the strings of ``least`` bytes that also start in a document with a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the
    other bytes, which need not be valid text).  Overlapping strings go whole, and
    strings are judged on the given texts, not on what is left of them.  A document
    without an id counts as later than all others; rows that share an id do not affect
    each other.  Null texts are empty; texts of fewer bytes than ``least`` stay as they are.
    """
    chunks, total = by_chunk(documents.select(F.coalesce("doc_id", F.lit(int(LAST))).alias("doc_id"), "text"), chunk_bytes)
    each = lambda table: slices(table.column("text"), 1 << 17)

    def keys_of(table: pa.Table) -> np.ndarray:
        """The hash of each different segment, so a hash counts as often as segments would be sent for it."""
        found = []
        for _, data, offsets in each(table):
            first, last, keys, _ = runs(data, offsets, least)
            eight = _eight_bytes(data)  # segments with one hash differ at their ends
            found.append(np.stack([keys ^ mix(eight[first] ^ mix(eight[last + least - 9])), keys]))
        segments, keys = np.concatenate(found, 1)
        return keys[np.unique(segments, return_index=True)[1]]

    elsewhere, key_buckets = keys_elsewhere(chunks, keys_of, total // 18, crowded)
    buckets = total // BUCKET_BYTES + 1

    def send(key, table: pa.Table, marks: pa.Table) -> pa.Table:
        """The different segments of a chunk whose hash occurs in another document."""
        shared, many = np.sort(joined(marks, "shared")), joined(marks, "crowded")
        ids = table.column("doc_id").to_numpy()
        parts = []
        for rows, data, offsets in each(table):
            found = runs(data, offsets, least)
            parts.append((data, ids[rows], found))
        keys, owners = np.concatenate([f[2] for *_, f in parts]), np.concatenate([own[f[3]] for _, own, f in parts])
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        here = keys[new][np.minimum.reduceat(owners, new) < np.maximum.reduceat(owners, new)] if len(keys) else keys
        segments: dict[bytes, list[int]] = {}
        for data, own, found in parts:
            wanted = has_key(found[2], shared, key_buckets) | np.isin(found[2], here)
            first, last, keys, text, single = _cut_crowded([f[wanted] for f in found], many, key_buckets)
            to = keys.copy()
            if single.any():
                to[single] = span_hashes(data, first[single], last[single] + least - 1)
            to %= np.uint64(buckets * PARTS)
            whole = data.tobytes()
            for a, b, document, part in zip(first.tolist(), (last + least - 1).tolist(), own[text].tolist(), to.tolist(), strict=True):
                known = segments.setdefault(whole[a:b], [document, document, part])
                known[0], known[1] = min(known[0], document), max(known[1], document)
        texts = list(segments)
        facts = np.array(list(segments.values()), np.int64).reshape(-1, 3)
        order = np.argsort(facts[:, 2], kind="stable")
        low, high, to = facts[order].T.copy()
        used, start = np.unique(to // PARTS, return_index=True)
        part = (to % PARTS).astype(np.uint8)
        groups = list(zip(start.tolist(), [*start[1:].tolist(), len(order)], strict=False))
        texts = [texts[i] for i in order.tolist()]
        return pa.table({
            "bucket": pa.array(used, pa.int32()), "chunk": pa.array([key[0].as_py()] * len(used), pa.int32()),
            "segments": pa.array([b"\xff".join(texts[a:b]) for a, b in groups], pa.binary()),
            "low": pa.array([low[a:b].tobytes() for a, b in groups], pa.binary()),
            "high": pa.array([high[a:b].tobytes() for a, b in groups], pa.binary()),
            "part": pa.array([part[a:b].tobytes() for a, b in groups], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        """Tell each chunk which strings of its segments an earlier document has."""
        number: dict[bytes, int] = {}
        sent = [[number.setdefault(s, len(number)) for s in blob.split(b"\xff")] for blob in table.column("segments").to_pylist()]
        own, low, high = np.concatenate(sent), joined(table, "low", np.int64), joined(table, "high", np.int64)
        part = np.zeros(len(number), np.uint8)
        part[own] = joined(table, "part", np.uint8)
        order = np.argsort(part, kind="stable")
        texts, part, own = list(number), part[order], np.argsort(order)[own]
        texts = [texts[i] for i in order.tolist()]
        smallest = np.full(len(texts), LAST)
        np.minimum.at(smallest, own, low)
        found, begin = [], np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(texts)], strict=True):
            segment, *others = earliest(texts[a:b], smallest[a:b], least)
            found.append((segment + a, *others))
        segment, first, last, document = (np.concatenate(c) for c in zip(*found, strict=True))
        text = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(s) for s in texts])
        names = span_hashes(text, np.append(0, ends[:-1]), ends)
        start = np.searchsorted(segment, np.arange(len(texts) + 1))
        many = start[own + 1] - start[own]
        row = np.arange(many.sum()) + np.repeat(start[own] - np.cumsum(many) + many, many)
        to = np.repeat(np.repeat(np.arange(len(sent)), [len(s) for s in sent]), many)
        earlier = document[row] < np.repeat(high, many)
        row, to = row[earlier], to[earlier]
        found = np.stack([names[segment[row]].view(np.int64), first[row], last[row], document[row]])
        told, begin = np.unique(to, return_index=True)
        out = [found[:, a:b].tobytes() for a, b in zip(begin, np.append(begin, len(to))[1:], strict=True)]
        return pa.table({"chunk": table.column("chunk").take(pa.array(told, pa.int64())).cast(pa.int32()), "covers": pa.array(out, pa.binary()),
                         "crowded": pa.nulls(len(out), pa.binary())})

    def remove(key, table: pa.Table, answers: pa.Table) -> pa.Table:
        covers = [np.frombuffer(b, np.int64).reshape(4, -1) for b in answers.column("covers").to_pylist() if b]
        names, from_, to, document = np.concatenate(covers, 1) if covers else np.zeros((4, 0), np.int64)
        order = np.argsort(names.view(np.uint64), kind="stable")
        names, from_, to, document = names.view(np.uint64)[order], from_[order], to[order], document[order]
        ids, many, out = table.column("doc_id").to_numpy(), joined(answers, "crowded"), []
        for rows, data, offsets in each(table):
            gone = np.zeros(len(data) + 1, np.int32)
            if len(names):
                first, last, _, text, _ = _cut_crowded(runs(data, offsets, least), many, key_buckets)
                own = span_hashes(data, first, last + least - 1)
                left, right = np.searchsorted(names, own), np.searchsorted(names, own, "right")
                count = right - left
                row = np.arange(count.sum()) + np.repeat(left - np.cumsum(count) + count, count)
                earlier = document[row] < np.repeat(ids[rows][text], count)
                row, begin = row[earlier], np.repeat(first, count)[earlier]
                np.add.at(gone, begin + from_[row], 1)
                np.add.at(gone, begin + to[row] + least - 1, -1)
            gone = np.cumsum(gone[:-1]) > 0
            starts = gone & ~np.append(False, gone[:-1])
            starts[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
            removed = sums(gone, offsets).astype(np.int64)
            left = np.cumsum(np.append(0, np.diff(offsets) - removed))
            kept = pa.Array.from_buffers(pa.binary(), len(removed), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])])
            out.append(pa.table({"doc_id": table.column("doc_id").slice(rows.start, len(removed)), "n_bytes": np.diff(offsets),
                                 "n_removed": removed, "n_spans": sums(starts, offsets).astype(np.int64), "kept": kept}))
        return pa.concat_tables(out)

    sent = chunks.groupBy("chunk").cogroup(elsewhere.groupBy("chunk")).applyInArrow(
        send, "bucket int, chunk int, segments binary, low binary, high binary, part binary")
    covers = sent.groupBy("bucket").applyInArrow(compare, "chunk int, covers binary, crowded binary")
    answers = covers.unionByName(elsewhere.where(F.length("crowded") > 0).select("chunk", F.lit(None).cast("binary").alias("covers"), "crowded"))
    cleaned = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != int(LAST), F.col("doc_id")))
