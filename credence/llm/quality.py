"""Judge the quality of texts with a regularised quadratic discriminant.

Each text becomes a few statistics - length, word lengths, repetition, capitals,
symbols, lines - transformed so that they spread evenly.  Each class is a normal
distribution over them whose covariance is shrunk towards that of both classes and
towards a multiple of the identity.  The score compares the two log densities,
which need only the classes' Cholesky factors, worked out once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.labelled import training_texts
from credence.llm.words import LOWER, slices, split_words, sums

TRAINING_ROWS = 20_000
_BYTE = np.arange(256)
_SYMBOL = np.isin(_BYTE, list(b"!#$%&*+/<=>@[]^_{|}~\\"))
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)


def _distinct(keys: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """Number of different keys of each owner."""
    own = keys ^ (owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, where = np.unique(own, return_index=True)
    return np.bincount(owners[where], minlength=count)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics for each text."""
    words, n = split_words(data, offsets), len(offsets) - 1
    owners, count = words.owners(), np.diff(words.first)
    size, some = np.maximum(np.diff(offsets), 1), np.maximum(count, 1)
    length = words.ends - words.starts
    mean = sums(length, words.first) / some
    spread = np.sqrt(np.maximum(sums(length.astype(float) ** 2, words.first) / some - mean**2, 0))
    again = np.zeros(len(owners), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owners[1:] == owners[:-1])
    pairs = words.hashes * np.uint64(3) + np.roll(words.hashes, -1)
    lines = sums(data == 10, offsets) + 1
    share = lambda flags: np.sqrt(sums(flags, offsets) / size)
    return np.column_stack([
        np.log1p(count), np.log1p(mean), np.log1p(spread), np.log1p(count / lines),
        np.sqrt(_distinct(words.hashes, owners, n) / some) * np.log1p(some), np.sqrt(sums(again, words.first) / some),
        np.sqrt(1 - np.minimum(_distinct(pairs, owners, n) / some, 1)),
        share(LOWER[data] != data), share(_SYMBOL[data]), share(_DIGIT[data]), share((data == 46) | (data == 44)),
    ])


class Discriminant(NamedTuple):
    """For class 0 and class 1: mean, inverse Cholesky factor, and the constant of the log density."""

    means: list[np.ndarray]
    whiten: list[np.ndarray]
    constants: list[float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [c - 0.5 * (((rows - m) @ w.T) ** 2).sum(1)
                   for m, w, c in zip(self.means, self.whiten, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(rows: np.ndarray, labels: np.ndarray, pooled: float = 0.1, ridge: float = 0.01) -> Discriminant:
    """Fit both classes; ``pooled`` and ``ridge`` are the shares of the common covariance and of the identity.

    A class with no rows takes the mean and covariance of all rows; with no rows at
    all, every score is one half.
    """
    width = rows.shape[1]
    if not len(rows):
        return Discriminant([np.zeros(width)] * 2, [np.eye(width)] * 2, [0.0, 0.0])
    classes = [rows[labels == k] if (labels == k).any() else rows for k in (0, 1)]
    covariance = [np.cov(c.T, bias=True) for c in classes]
    common = sum(len(c) * s for c, s in zip(classes, covariance, strict=True)) / sum(map(len, classes))
    means, whiten, constants = [], [], []
    for own, spread in zip(classes, covariance, strict=True):
        shrunk = (1 - pooled) * spread + pooled * common
        shrunk = (1 - ridge) * shrunk + ridge * max(np.trace(common) / width, 1e-6) * np.eye(width)
        factor = np.linalg.cholesky(shrunk)
        means.append(own.mean(0))
        whiten.append(np.linalg.inv(factor))
        constants.append(float(np.log(len(own) / len(rows)) - np.log(np.diag(factor)).sum()))
    return Discriminant(means, whiten, constants)


def train_quality(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int | None = 1,
                  limit: int = TRAINING_ROWS) -> Discriminant:
    """Learn from at most ``limit`` labelled documents outside the fold ``held_out``.

    The statistics are worked out on the executors; only they reach the driver.
    """
    texts = training_texts(documents, labels, "quality", folds, held_out, limit)

    def measured(batches):
        for batch in batches:
            for rows, data, offsets in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(statistics(data, offsets).tolist()), batch.column("label").slice(rows.start, rows.stop - rows.start)],
                    ["row", "label"])

    sample = texts.select("text", F.col("label").cast("int")).mapInArrow(measured, "row array<double>, label int").toArrow()
    width = statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
    rows = np.array(sample.column("row").to_pylist(), float).reshape(-1, width)
    return fit_discriminant(rows, sample.column("label").to_numpy())


def quality_score(text: Column, model: Discriminant) -> Column:
    """Probability that a text is of good quality; null and empty texts are judged like any other."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(statistics(data, offsets)) for _, data, offsets in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)


def keep_good(documents: DataFrame, model: Discriminant, at_least: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns, whose text scores ``at_least`` so much."""
    return documents.where(quality_score(F.col("text"), model) >= at_least)
