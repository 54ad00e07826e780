"""Split texts into words and hash them, many documents at a time, with numpy.

A word is a run of digits, letters and non-ASCII characters; A-Z count as a-z.  In
UTF-8 every byte of a non-ASCII character is above 0x7F, so this can be read off
the bytes.  Functions work on whole texts laid end to end, with their offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_INSIDE = (_BYTES >= 128) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
NOT_SPACE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))
SAME = _BYTES.astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64; kept and grown as needed."""
    while len(_powers[0]) < n:
        have = len(_powers[0])
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            _powers[i] = np.concatenate([_powers[i], _powers[i] * np.uint64(pow(base, have, 1 << 64))])
    return _powers[0][:n], _powers[1][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each span; equal contents have equal hashes."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words in order: where they start and end in the bytes, their hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = _INSIDE, letters: np.ndarray = LOWER) -> Words:
    """The words of some texts; best used on a few megabytes at a time.

    ``inside`` says which of the 256 bytes belong to words, and ``letters`` what each counts as.
    """
    inside = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True  # a word never runs on into the next text
    marks = np.flatnonzero(edge)
    within = inside[marks[:-1]] if len(marks) > 1 else np.zeros(0, bool)
    starts, ends = marks[:-1][within], marks[1:][within]
    return Words(starts, ends, span_hashes(letters[data], starts, ends), np.searchsorted(starts, offsets))


def split_many(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = _INSIDE, letters: np.ndarray = LOWER) -> Words:
    """As ``split_words``, for more text than should be worked on at once."""
    parts, start = [], 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        found = split_words(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start], inside, letters)
        parts.append((found.starts + offsets[start], found.ends + offsets[start], found.hashes, np.diff(found.first)))
        start = stop
    if not parts:
        return split_words(data, offsets, inside, letters)
    starts, ends, hashes, counts = (np.concatenate(p) for p in zip(*parts, strict=True))
    return Words(starts, ends, hashes, np.concatenate([[0], np.cumsum(counts)]))


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` successive hashes."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + hashes[i:i + count]
    return mix(total)


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and each text's first one.

    A text with fewer words, but not none, is one shingle.
    """
    counts = np.diff(words.first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    index = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], sizes)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    hashes = run_hashes(padded, width)[index]
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        own = words.hashes[words.first[text]:words.first[text + 1]]
        hashes[first[text]] = run_hashes(np.concatenate([own, np.zeros(width - len(own), np.uint64)]), width)[0]
    return hashes, first


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and where each text starts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()).cast(pa.large_binary())
    binary = binary.fill_null(b"")
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``limit`` bytes: (rows, bytes, offsets)."""
    data, offsets = flat(texts)
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield slice(start, stop), data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]
