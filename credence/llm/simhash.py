"""Group documents whose SimHash fingerprints differ in a few bits, by way of anchor points.

A fingerprint has 64 bits.  A bit is set if it is set in the hashes of more than half of the
text's three-word shingles, so texts with mostly equal shingles have mostly equal bits.

To find fingerprints that differ in two bits at most, the 64 bits are read as blocks of 23, 23, 15 and 3,
each with a perfect code: every block lies within a fixed radius (3, 3, 1 and 1) of exactly one
code word.  The anchors are all combinations of code words.  Half-way between two linked fingerprints is one that differs
from either in one bit; its anchor is at most one bit beyond the radius, in one block, from both.
Each fingerprint is therefore copied to all anchors that near, about 17, and only
fingerprints at the same anchor are compared.  No link is missed.
"""

from __future__ import annotations

import itertools
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.components import components
from credence.session import materialize

WORDS = 3
SEED = 42
BITS_APART = 2
SLICE_WORDS = 1 << 17
# Length, radius and generator polynomial of each block's perfect code: two Golay codes and two Hamming codes.
CODES = ((23, 3, 0b101011100011), (23, 3, 0b101011100011), (15, 1, 0b10011), (3, 1, 0b111))

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes) -> int:
    """The 64-bit SimHash of a text; 0 if it has no words.

    A-Z count as a-z, and words are what ASCII white space parts.  Repeated shingles count each time; a text
    of fewer than three words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - WORDS + 1)
    ones = np.zeros(64, np.int64)
    # A long text is hashed in slices, so memory stays near that of its words.
    for start in range(0, count, SLICE_WORDS):
        own = words[start:start + SLICE_WORDS + WORDS - 1]
        runs = zip(*[own[i:] for i in range(WORDS)]) if len(words) >= WORDS else [own]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
        # How often each byte has each value says how often each bit is set.
        ones += np.concatenate([np.bincount(byte, minlength=256) @ _BITS for byte in hashes.view(np.uint8).reshape(-1, 8).T])
    return int(sum(1 << i for i in np.flatnonzero(2 * ones > count).tolist()))


def simhash(text: Column) -> Column:
    """The fingerprint of each text as a whole number, null texts as empty ones."""

    @F.arrow_udf("long")
    def work(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t.as_py() or b"") for t in texts.cast(pa.large_binary()))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return work(text)


def _remainders(words: np.ndarray, length: int, generator: int) -> np.ndarray:
    """What is left of each word divided by the generator polynomial: 0 for code words, the same for equal errors."""
    degree = generator.bit_length() - 1
    for bit in range(length - 1, degree - 1, -1):
        words = np.where(words >> bit & 1, words ^ (generator << (bit - degree)), words)
    return words


@cache
def _errors(length: int, radius: int, generator: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Error patterns in order of their remainders, where each remainder begins, and which lie beyond the radius.

    The patterns of one remainder lead from a word to the code words within ``radius`` + 1 bits of it.
    """
    patterns = np.array([sum(1 << i for i in bits) for weight in range(radius + 2) for bits in itertools.combinations(range(length), weight)])
    remainders = _remainders(patterns, length, generator)
    order = np.argsort(remainders, kind="stable")
    starts = np.searchsorted(remainders[order], np.arange((1 << generator.bit_length() - 1) + 1))
    return patterns[order], starts, np.bitwise_count(patterns[order]) > radius


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors near each fingerprint, and how many each has; its own anchor comes first."""
    own, homes, shift = [], np.zeros(len(fingerprints), np.uint64), 0
    for length, radius, generator in CODES:
        patterns, starts, beyond = _errors(length, radius, generator)
        block = (fingerprints >> np.uint64(shift) & np.uint64((1 << length) - 1)).astype(np.int64)
        left = _remainders(block, length, generator)
        sizes = starts[left + 1] - starts[left]
        owner = np.repeat(np.arange(len(block)), sizes)
        found = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts[left], sizes)
        home = ~beyond[found]
        # A block has one code word within the radius, so these are in the order of the fingerprints.
        nearest = block ^ patterns[found[home]]
        homes |= nearest.astype(np.uint64) << np.uint64(shift)
        change = nearest[owner[~home]] ^ block[owner[~home]] ^ patterns[found[~home]]
        own.append((owner[~home], change.astype(np.uint64) << np.uint64(shift)))
        shift += length
    owner = np.concatenate([np.arange(len(homes)), *[o for o, _ in own]])
    change = np.concatenate([np.zeros(len(homes), np.uint64), *[c for _, c in own]])
    order = np.argsort(owner, kind="stable")
    return (homes[owner] ^ change)[order], np.bincount(owner, minlength=len(homes))


def _anchors_of(value: Column) -> Column:
    @F.arrow_udf("array<long>")
    def work(values: pa.Array) -> pa.Array:
        found, sizes = anchors(values.to_numpy(zero_copy_only=False).view(np.uint64))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(found.view(np.int64)))

    return work(value)


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """All pairs (a, b), a < b, of the different numbers in column ``fingerprint`` that differ in one or two bits."""
    near = fingerprints.select("fingerprint").distinct().select("fingerprint", F.explode(_anchors_of(F.col("fingerprint"))).alias("anchor"))
    left, right = near.withColumnRenamed("fingerprint", "a"), near.withColumnRenamed("fingerprint", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= BITS_APART)
    return left.join(right, (left["anchor"] == right["anchor"]) & close).select("a", "b").distinct()


def simhash_groups(documents: DataFrame) -> DataFrame:
    """The fingerprint and group of each document: (doc_id, fingerprint, component_id), one row per row.

    ``fingerprint`` is a whole number.  Documents are linked if their fingerprints differ in two bits at most;
    ``component_id`` is the smallest doc_id that links lead to, the document's own included.  Null and empty texts
    have fingerprint 0 and are linked like others.  Texts of any length are hashed whole.  Repeated
    rows share a group; a row without a doc_id joins links, but never names a group, so the group is null if no other
    row is in it.  An empty table gives no rows.
    """
    rows = materialize(documents.select(F.col("doc_id").cast("long"), simhash(F.col("text")).alias("fingerprint")))
    # Equal fingerprints are one node, so a large group of copies costs nothing here.
    nodes = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(linked_fingerprints(nodes))
    nodes = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = materialize(nodes.join(named, "root").select("fingerprint", "component_id"))
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def written(value: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")
