"""Deal documents into chunks of a few megabytes, and find keys that more than one chunk has.

A chunk is the unit in which texts travel and are worked on.  To learn which of its
keys occur elsewhere, each chunk sends only 32 bits of each different key to the
bucket the other bits name; the buckets answer each chunk with the keys that others
sent too.  A chance match of bits costs a little work and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2_000_000
KEYS_PER_BUCKET = 1_000_000


def by_chunk(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """(chunk, doc_id, text) with about ``chunk_bytes`` of text in each chunk, and the number of bytes in all.

    Null texts are empty ones.  There are at least as many chunks as shuffle partitions.
    """
    spark = documents.sparkSession
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(total // chunk_bytes + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    chunk = F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64)), F.lit(count)).cast("int")
    return documents.select(chunk.alias("chunk"), "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")), total


def _codes(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys & np.uint64(0xFFFFFFFF00000000)) | (keys % np.uint64(buckets))


def has_key(keys: np.ndarray, codes: np.ndarray, buckets: int) -> np.ndarray:
    """Which ``keys`` are among the ``codes`` that ``keys_elsewhere`` returned for their chunk."""
    return np.isin(_codes(keys, buckets), codes)


def keys_elsewhere(chunks: DataFrame, keys_of: Callable[[pa.Table], np.ndarray], expected: int,
                   crowded: int = 1000) -> tuple[DataFrame, int]:
    """For each chunk, which of its keys other chunks have too.

    ``keys_of`` gives the evenly spread 64-bit keys of a chunk's rows; ``expected`` is
    about how many keys there are in all.  Returns rows (chunk, shared, crowded) of
    codes for ``has_key``, and the number of buckets it needs; ``crowded`` has those
    that the chunks gave more than ``crowded`` times in all, repeats within a chunk included.
    """
    buckets = expected // KEYS_PER_BUCKET + 1

    def send(table: pa.Table) -> pa.Table:
        codes = np.sort(_codes(keys_of(table), buckets))
        to = (codes & np.uint64(0xFFFFFFFF)).astype(np.int32)
        order = np.argsort(to, kind="stable")
        used, first = np.unique(to[order], return_index=True)
        parts = np.split((codes[order] >> np.uint64(32)).astype(np.uint32), first[1:]) if len(used) else []
        return pa.table({"bucket": pa.array(used, pa.int32()), "chunk": pa.array([table.column("chunk")[0].as_py()] * len(used), pa.int32()),
                         "bits": pa.array([p.tobytes() for p in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b, np.uint32) for b in table.column("bits").to_pylist()]
        sender = np.repeat(np.arange(len(parts), dtype=np.uint64), [len(p) for p in parts])
        packed = np.sort((np.concatenate(parts).astype(np.uint64) << np.uint64(32)) | sender)
        bits = packed >> np.uint64(32)
        new = np.flatnonzero(np.append(True, bits[1:] != bits[:-1]))
        count = np.diff(np.append(new, len(bits)))
        once = np.append(True, packed[1:] != packed[:-1])  # the first of a key's repeats in a chunk
        shared = once & np.repeat(np.add.reduceat(once, new, dtype=np.int64) > 1, count)
        packed, bits, many = packed[shared], bits[shared], np.repeat(count, count)[shared]
        bucket = np.uint64(table.column("bucket")[0].as_py())
        codes, sender = (bits << np.uint64(32)) | bucket, (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)
        order = np.argsort(sender, kind="stable")
        codes, sender, many = codes[order], sender[order], many[order]
        used, first = np.unique(sender, return_index=True)
        ends = np.append(first, len(sender))[1:]
        return pa.table({
            "chunk": table.column("chunk").take(pa.array(used, pa.int64())).cast(pa.int32()),
            "shared": pa.array([codes[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()),
            "crowded": pa.array([codes[a:b][many[a:b] > crowded].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary())})

    sent = chunks.groupBy("chunk").applyInArrow(send, "bucket int, chunk int, bits binary")
    return sent.groupBy("bucket").applyInArrow(answer, "chunk int, shared binary, crowded binary"), buckets


def joined(table: pa.Table, column: str, kind=np.uint64) -> np.ndarray:
    """The arrays that a binary column holds, end to end."""
    return np.frombuffer(b"".join(b for b in table.column(column).to_pylist() if b), kind)
