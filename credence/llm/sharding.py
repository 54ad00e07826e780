"""Place rows on shards through a lookup table that the shards fill in turns.

Each shard has its own order of preference over the slots of a table of prime
size: it starts at one slot and steps by a fixed stride, which visits every slot
because the size is prime.  The shards take turns, each claiming its next free
slot, so every shard gets the same number of slots, give or take one.  A row goes
to the slot its key hashes to, and so to that slot's shard.  Adding or removing a
shard moves few other rows, and placing a row costs one hash and one array read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def slot_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (its index in ``shards``) that owns each slot of a table of prime ``size``.

    A shard's preferences depend on its name alone, so the same name keeps most of
    its slots when others come or go.
    """
    if not _is_prime(size):
        raise ValueError(f"the table size must be a prime number, not {size}")
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shard names must be distinct, and between one and the table size in number")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    position = [int.from_bytes(d[:8], "big") % size for d in digests]
    stride = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owner, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while owner[position[shard]] >= 0:
                position[shard] = (position[shard] + stride[shard]) % size
            owner[position[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def slot_of(key: Column, size: int = TABLE_SIZE) -> Column:
    """The slot a key hashes to; a null key has the slot of a fixed value."""
    return F.pmod(F.xxhash64(key), F.lit(size)).cast("int")


def shard_of(key: Column, shards: list[str], size: int = TABLE_SIZE) -> Column:
    """The index of the shard that holds ``key``.

    The table has a fixed size, so it travels to the executors inside the plan, as
    one constant array.
    """
    table = F.split(F.lit(",".join(map(str, slot_table(shards, size)))), ",").cast("array<int>")
    return F.get(table, slot_of(key, size))


def shard_names(count: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(count)]


def place_documents(documents: DataFrame, shards: int = 64, key: str = "doc_id", name: str = "shard") -> DataFrame:
    """``documents`` with the index of each row's shard in a last column ``name``.

    All rows of one key share a shard, repeated rows included; rows whose key is
    null share one too.  A column that is already called ``name`` is replaced.  An
    empty table stays empty.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() != name.lower()]
    return documents.select(*kept, shard_of(F.col(f"`{key}`"), shard_names(shards)).alias(name))
