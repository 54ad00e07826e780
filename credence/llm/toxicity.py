"""Score texts for toxicity with a small recurrent network, trained here with numpy.

A text is read in windows of 32 words, each overlapping the one before by a quarter.
Every word enters as a learnt vector of its own, if it is common enough, and as the
mean of the learnt vectors of its letter triples.  A gated recurrent network reads
each window in both directions, attention weighs what it has read, and the result is
the window's score.  A text is as toxic as its worst window, set against how many it has.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.labelled import training_texts
from credence.llm.words import LOWER, Words, flat, slices, split_many, split_words

WINDOW, STEP = 32, 24
TRAINING_ROWS = 4_000
UNITS, WORD_DIM, LETTER_DIM, LETTER_ROWS = 8, 8, 8, 4096
COMMON = 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def letter_triples(data: np.ndarray, words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the letter table for some words: all their runs of three bytes, ends marked; and each word's first one."""
    starts, size = words.starts[which], words.ends[which] - words.starts[which]
    first = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - starts, size)
    low = LOWER[data]
    begins, ends = np.repeat(starts, size), np.repeat(starts + size, size)
    left = np.where(at > begins, low[at - 1], 1).astype(np.int64)
    right = np.where(at + 1 < ends, low[np.minimum(at + 1, len(low) - 1)], 2).astype(np.int64)
    return (left * 31 + low[at].astype(np.int64) * 1009 + right * 65_599) % LETTER_ROWS, first


def windows_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of each window; the last window of a text ends where the text does."""
    counts = np.diff(words.first)
    many = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STEP)) + 1, 0)
    text = np.repeat(np.arange(len(counts)), many)
    order = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    start = np.minimum(order * STEP, np.maximum(counts[text] - WINDOW, 0))
    return words.first[text] + start, np.minimum(counts[text], WINDOW), text


class Network(NamedTuple):
    """All weights: vectors of common words (row 0: any other) and of letter triples, two readers, attention, output."""

    common: np.ndarray
    word: np.ndarray
    letter: np.ndarray
    enter: np.ndarray
    recur: np.ndarray
    bias: np.ndarray
    attend: np.ndarray
    focus: np.ndarray
    out: np.ndarray
    text: np.ndarray

    def vectors(self, hashes: np.ndarray, triples: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Input vectors of different words, and their rows among the common words."""
        row = np.searchsorted(self.common, hashes)
        row = np.where(self.common[np.minimum(row, len(self.common) - 1)] == hashes, row + 1, 0) if len(self.common) else row * 0
        letters = np.add.reduceat(self.letter[triples], first[:-1], axis=0) / np.diff(first)[:, None] if len(row) else self.letter[:0]
        return np.concatenate([self.word[row], letters], 1).astype(np.float32), row


def read(net: Network, inputs: np.ndarray, places: np.ndarray, lengths: np.ndarray, keep: bool = False):
    """Score windows.  ``places`` names each window's words among ``inputs``, time first; ``keep`` also returns all steps."""
    steps, count = places.shape
    states, trace = np.empty((2, steps, count, UNITS), np.float32), []
    full = (lengths == steps).all()
    for way in (0, 1):
        # The first two gates are logistic, worked out as half a hyperbolic tangent of half their input.
        half = np.array([0.5, 0.5, 1], np.float32)[:, None, None]
        entered = (inputs @ net.enter[way] + net.bias[way][:, None]) * half
        recur = net.recur[way] * half
        state = np.zeros((count, UNITS), np.float32)
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            hold, reset = (np.tanh(entered[g].take(places[t], 0) + state @ recur[g]) for g in (0, 1))
            for gate in (hold, reset):
                gate *= 0.5
                gate += 0.5
            back = state @ recur[2]
            new = np.tanh(entered[2].take(places[t], 0) + reset * back)
            after = new + hold * (state - new)
            if not full:
                after = np.where((t < lengths)[:, None], after, state)
            if keep:
                trace.append((way, t, state, hold, reset, new, back))
            states[way, t] = state = after
    both = np.concatenate([states[0], states[1]], 2)
    looked = np.tanh(both @ net.attend)
    weight = looked @ net.focus
    if not full:
        weight = np.where(np.arange(steps)[:, None] < lengths, weight, -1e9)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tb,tbu->bu", weight, both)
    score = pooled @ net.out[:-1] + net.out[-1]
    return (score, (trace, both, looked, weight, pooled)) if keep else score


def gradients(net: Network, inputs: np.ndarray, places: np.ndarray, lengths: np.ndarray, labels: np.ndarray, weights: np.ndarray):
    """Gradients of the weighted log loss for all weights that windows use, and for ``inputs``."""
    score, (trace, both, looked, weight, pooled) = read(net, inputs, places, lengths, keep=True)
    error = ((_sigmoid(score) - labels) * weights / len(labels)).astype(np.float32)
    out = np.append(pooled.T @ error, error.sum())
    d_pooled = error[:, None] * net.out[:-1]
    d_weight = np.einsum("bu,tbu->tb", d_pooled, both)
    d_focus = weight * (d_weight - (weight * d_weight).sum(0))
    d_looked = d_focus[:, :, None] * net.focus * (1 - looked**2)
    d_both = weight[:, :, None] * d_pooled + d_looked @ net.attend.T
    focus = np.einsum("tb,tba->a", d_focus, looked)
    attend = np.einsum("tbu,tba->ua", both, d_looked)
    enter, recur, bias = np.zeros_like(net.enter), np.zeros_like(net.recur), np.zeros_like(net.bias)
    d_inputs, carried = np.zeros_like(inputs), [np.zeros((len(labels), UNITS), np.float32) for _ in range(2)]
    for way, t, state, hold, reset, new, back in reversed(trace):
        d_after = carried[way] + d_both[t][:, way * UNITS:(way + 1) * UNITS]
        live = (t < lengths)[:, None]
        d_new = d_after * (1 - hold) * live
        into_new = d_new * (1 - new**2)
        into_hold = d_after * (state - new) * hold * (1 - hold) * live
        into_reset = into_new * back * reset * (1 - reset)
        entering, returning = (into_hold, into_reset, into_new), (into_hold, into_reset, into_new * reset)
        carried[way] = np.where(live, d_after * hold, d_after)
        entered, d_entered = inputs[places[t]], 0
        for gate in range(3):
            carried[way] += returning[gate] @ net.recur[way, gate].T
            recur[way, gate] += state.T @ returning[gate]
            bias[way, gate] += entering[gate].sum(0)
            enter[way, gate] += entered.T @ entering[gate]
            d_entered = d_entered + entering[gate] @ net.enter[way, gate].T
        np.add.at(d_inputs, places[t], d_entered)
    return {"enter": enter, "recur": recur, "bias": bias, "attend": attend, "focus": focus, "out": out}, d_inputs


def _new_network(common: np.ndarray, leaning: np.ndarray, rng: np.random.Generator) -> Network:
    """A network to train; the first number of each common word's vector says how it leans in the labels."""
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)
    word = 0.1 * rng.normal(size=(len(common) + 1, WORD_DIM)).astype(np.float32)
    word[:, 0] = np.append(0, leaning)
    return Network(common, word, 0.1 * draw(1, LETTER_ROWS, LETTER_DIM)[0] * np.sqrt(LETTER_ROWS),
                   draw(2, 3, WORD_DIM + LETTER_DIM, UNITS), draw(2, 3, UNITS, UNITS), np.zeros((2, 3, UNITS), np.float32),
                   draw(2 * UNITS, UNITS), draw(UNITS), np.append(draw(2 * UNITS), 0).astype(np.float32) * 0.5,
                   np.array([1.0, 0.0, 0.0]))


def _leaning(words: Words, owners: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in at least ``COMMON`` texts, and by how many standard errors each is commoner in toxic ones."""
    pairs = np.unique(np.stack([words.hashes, owners.astype(np.uint64)], 1), axis=0)
    common, where, texts = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
    toxic = np.bincount(where, labels[pairs[:, 1].astype(np.int64)], minlength=len(common))
    length = np.diff(words.first)
    # A long text has many words by chance, so toxic texts are expected to have a word in proportion to their length.
    expected = texts * (length[labels == 1].sum() / max(length.sum(), 1))
    often = texts >= COMMON
    return common[often], np.clip((toxic - expected) / np.sqrt(expected + 1), -2, 6)[often].astype(np.float32)


def _worst(score: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """The highest score of each text's windows; texts without any have a very low one."""
    worst = np.full(count, -20.0)
    np.maximum.at(worst, text, score)
    return worst


def _calibrate(worst: np.ndarray, many: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit label ~ a * worst + b + c * log(many) by Newton steps with a light penalty."""
    rows = np.column_stack([np.clip(worst, -8, 8), np.ones(len(worst)), np.log(np.maximum(many, 1))])
    fit, prior = np.array([1.0, 0.0, 0.0]), np.array([1.0, 0.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ fit, -30, 30)))
        slope = rows.T @ (p - labels) + 0.5 * (fit - prior)
        bend = rows.T @ (rows * (p * (1 - p))[:, None]) + 0.5 * np.eye(3)
        fit = fit - np.clip(np.linalg.solve(bend, slope), -0.5, 0.5)
    return fit if fit[0] > 0 else prior


def fit_network(texts: pa.Array, labels: np.ndarray, rounds: int = 8, seed: int = 5) -> Network:
    """Train on whole texts and their labels; a toxic text teaches through its worst window, others through all kinds.

    A fifth of the texts is set aside to turn window scores into text scores.  Without
    both labels every text gets the share of toxic ones.
    """
    rng = np.random.default_rng(seed)
    data, offsets = flat(texts)
    words = split_many(data, offsets)
    owners = words.owners()
    taught = rng.random(len(labels)) < 0.8
    lean = Words(words.starts[taught[owners]], words.ends[taught[owners]], words.hashes[taught[owners]],
                 np.concatenate([[0], np.cumsum(np.diff(words.first)[taught])]))
    common, leaning = _leaning(lean, lean.owners(), labels[taught]) if len(lean.hashes) else (words.hashes[:0], np.zeros(0, np.float32))
    net = _new_network(common, leaning, rng)
    if len(np.unique(labels)) < 2 or not len(common):
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        return net._replace(text=np.array([0.0, np.log(share / (1 - share)), 0.0]))
    different, sample, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    triples, first = letter_triples(data, words, sample)
    start, length, text = windows_of(words)
    inputs, row = net.vectors(different, triples, first)
    lean_total = np.concatenate([[0], np.cumsum(np.maximum(inputs[:, 0][place], 0) ** 2)])
    score = lean_total[start + length] - lean_total[start] + 1e-3 * rng.random(len(start))
    moments = {}
    for turn in range(rounds):
        order = np.lexsort((-score, text))
        top = order[np.append(True, text[order][1:] != text[order][:-1])]
        others = rng.permutation(np.flatnonzero(labels[text] == 0))[:len(top)]
        chosen = rng.permutation(np.concatenate([top, others]))
        chosen = chosen[taught[text[chosen]]]
        for at in range(0, len(chosen), 64):
            some = chosen[at:at + 64]
            steps = place[np.minimum(start[some] + np.arange(WINDOW)[:, None], len(place) - 1)]
            used, local = np.unique(steps, return_inverse=True)
            spans = np.diff(first)[used]
            own_first = np.concatenate([[0], np.cumsum(spans)])
            own = triples[np.arange(own_first[-1]) - np.repeat(own_first[:-1] - first[:-1][used], spans)]
            inputs, row = net.vectors(different[used], own, own_first)
            mask = (rng.random(inputs.shape[0]) > 0.1)[:, None]
            grads, d_inputs = gradients(net, inputs * mask, local.reshape(steps.shape), length[some],
                                        labels[text[some]], np.where(labels[text[some]] == 1, 2.0, 1.0))
            d_inputs *= mask
            grads["word"], grads["letter"] = np.zeros_like(net.word), np.zeros_like(net.letter)
            np.add.at(grads["word"], row, d_inputs[:, :WORD_DIM])
            np.add.at(grads["letter"], own, np.repeat(d_inputs[:, WORD_DIM:] / spans[:, None], spans, 0))
            for name, grad in grads.items():
                value = getattr(net, name)
                fast, slow = moments.setdefault(name, (np.zeros_like(value), np.zeros_like(value)))
                fast += 0.1 * (grad - fast)
                slow += 0.01 * (grad**2 - slow)
                value -= (0.01 * 0.85**turn * fast / (np.sqrt(slow) + 1e-6)).astype(value.dtype)
        # Toxic texts are read again each time, for their worst windows, and some of the others.
        again = np.flatnonzero((labels[text] == 1) | (text % rounds == turn) | (turn == rounds - 1))
        score[again] = _read_all(net, net.vectors(different, triples, first)[0], place, start[again], length[again])
    count, aside = np.bincount(text, minlength=len(labels)), ~taught
    worst = _worst(score, text, len(labels))
    fair = aside if len(np.unique(labels[aside])) > 1 else taught
    return net._replace(text=_calibrate(worst[fair], count[fair], labels[fair]))


def _read_all(net: Network, inputs: np.ndarray, place: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The score of each window; ``place`` names every word's row in ``inputs``."""
    score = np.zeros(len(start), np.float32)
    for whole in (True, False):
        own = np.flatnonzero((length == WINDOW) == whole)
        for at in range(0, len(own), 2048):
            some = own[at:at + 2048]
            steps = np.minimum(start[some] + np.arange(WINDOW)[:, None], len(place) - 1)
            score[some] = read(net, inputs, place[steps], length[some])
    return score


def text_scores(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic."""
    words = split_words(data, offsets)
    start, length, text = windows_of(words)
    different, sample, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    inputs, _ = net.vectors(different, *letter_triples(data, words, sample))
    score = _read_all(net, inputs, place, start, length)
    worst = _worst(score, text, len(offsets) - 1)
    many = np.maximum(np.bincount(text, minlength=len(worst)), 1)
    return 1 / (1 + np.exp(-np.clip(net.text[0] * np.clip(worst, -8, 8) + net.text[1] + net.text[2] * np.log(many), -30, 30)))


def train_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int | None = 0,
                   limit: int = TRAINING_ROWS) -> Network:
    """Train on at most ``limit`` labelled documents outside the fold ``held_out``."""
    sample = training_texts(documents, labels, "toxic", folds, held_out, limit).orderBy("text", "label").toArrow()
    return fit_network(sample.column("text"), sample.column("label").to_numpy().astype(np.int64))


def toxicity_score(text: Column, net: Network) -> Column:
    """Probability that a text is toxic; null, empty and wordless texts score low."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [text_scores(net, data, offsets) for _, data, offsets in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
