"""Whitening, SimHash groups and the source audit against plain numpy and Python, on small made-up tables with odd rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from credence.llm import divergence, queries, simhash, whitening

DOCUMENTS = "doc_id long, text string, lang string, source string, chunk string, part int, `times` string, fingerprint string, root string"
VECTORS = "vec_id long, embedding array<float>, n string, vector string"


def documents(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, "y", "z", "r") for row in rows], DOCUMENTS)


@pytest.mark.parametrize("matrix", [np.zeros((5, 5)), np.eye(4), np.diag([5.0, 2, 2, 2, 1]), np.ones((6, 6)), np.array([[3.0]]),
                                    np.cov(np.random.default_rng(1).standard_normal((40, 90)))])
def test_eigenvectors(matrix):
    values, found = whitening.leading_components(matrix, 8)
    count = min(8, len(matrix))
    assert np.allclose(values, np.sort(np.linalg.eigvalsh(matrix))[::-1][:count], atol=1e-12)
    assert np.allclose(found @ found.T, np.eye(count), atol=1e-12)
    assert np.allclose(found @ matrix, values[:, None] * found, atol=1e-12)


def test_whitening_equals_numpy(spark, tmp_path):
    rng = np.random.default_rng(0)
    good = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0, 2.0]]
    rows = [(i, v, "a", "b") for i, v in enumerate(good + [good[0]])] + [(None, good[1], "a", "b")] + [(1000 + i, v, "a", "b") for i, v in enumerate(odd)]
    spark.createDataFrame(rows, VECTORS).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.whiten_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(np.array([*good, good[0], good[1]], float) * 64).astype(int) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    expected = (x - x.mean(0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 302 * 6 and {r.n for r in found} == {302} and {r.identity_error < 1e-9 for r in found} == {True}
    deviation = ((302 * x - x.sum(0)) ** 2).sum(1)
    for r in found:
        row = 301 if r.vec_id is None else r.vec_id
        assert r.deviation == deviation[row]
        assert abs(r.whitened) == pytest.approx(abs(expected[row, r.component - 1]), abs=1e-7)
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())


def test_whitening_of_few_or_equal_vectors(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0], "a", "b"), (2, [0.5, 1.0], "a", "b")], VECTORS)).collect()
    assert [(r.deviation, r.whitened) for r in same] == [(0, [])] * 2
    line = whitening.whiten(spark.createDataFrame([(1, [0.0, 0.0], "a", "b"), (2, [1.0, 1.0], "a", "b")], VECTORS)).collect()
    assert sorted(r.whitened[0] for r in line) == pytest.approx([-1, 1]) and line[0].explained == pytest.approx([1])


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    words = [f"Wörd{i}" for i in range(400)]
    rows = [(None, "rows without an id"), (500, None), (501, ""), (502, " \t"), (503, "one"), (503, "one"), (504, "É two"), (505, "a b c " * 60_000)]
    for i in range(12):
        text = list(rng.choice(words, 400))
        for copy in range(12):
            rows.append((i * 12 + copy, " ".join(text)))
            text[rng.integers(400)] = f"edit{copy}"
    rows = [(number, text, "en", "s") for number, text in rows]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(documents(spark, rows)).select(
        "doc_id", simhash.written(F.col("fingerprint")).alias("fingerprint"), "component_id").collect()}
    prints = np.array([plain_fingerprint(r[1]) if r[0] != 505 else simhash.fingerprint(r[1].encode()) for r in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    least = np.array([10**9 if r[0] is None else r[0] for r in rows])
    for _ in rows:
        least = np.where(near, least, 10**9).min(1)
    assert found == {r[0]: (f"{p:016x}", None if low == 10**9 else low) for r, p, low in zip(rows, prints.tolist(), least.tolist(), strict=True)}
    assert len(set(least.tolist())) < len(set(prints.tolist())) and simhash.simhash_groups(documents(spark, [])).count() == 0


def test_every_close_pair_shares_an_anchor():
    rng = np.random.default_rng(0)
    one = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    other = one ^ (np.uint64(1) << rng.integers(0, 64, 3000, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 3000, dtype=np.uint64))
    left, right = ([set(part.tolist()) for part in np.split(found, np.cumsum(sizes)[:-1])] for found, sizes in map(simhash.anchors, (one, other)))
    assert all(a & b for a, b in zip(left, right, strict=True))


@pytest.mark.parametrize("block_bytes,cells", [(16_000_000, 1_000_000), (500, 7)])
def test_source_audit_equals_brute_force(spark, monkeypatch, block_bytes, cells):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", cells)
    rng = np.random.default_rng(0)
    words = ["Ab", "ab,", "x-x", "née", "Née", "É", "a1b", "12", "--", "d e", "rare", "z", "Z."]
    rows = [(i, " ".join(rng.choice(words, 8)), ["en", "de", None][i % 3], ["s1", "s2", "", None, "S3"][i % 5]) for i in range(90)]
    rows += [(90, None, "en", "s9"), (91, "", "fr", "s1"), (92, "alone", "fr", "s2"), (93, "ab " * 50_000, "de", "s1"), (93, "ab", "de", "s1"), (None, "ab", "de", "s1")]
    term, lower = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    documents_with, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        own = [t.translate(lower) for t in term.findall(text or "")]
        counts[lang or "", source or ""].update(own)
        documents_with[lang or ""].update(set(own))
    expected = []
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in documents_with:
        kept = [t for t, n in documents_with[lang].items() if n >= 10]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        shares = {source: share(c) for (of, source), c in counts.items() if of == lang}
        usual = share(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, own in shares.items():
            pairs = [(-sum(distance(own[t], p[t]) for t in kept), other) for other, p in shares.items() if other != source]
            terms = [(-distance(own[t], usual[t]), t) for t in kept if counts[lang, source][t] and own[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                expected += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    found = divergence.source_divergence(documents(spark, rows), block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert divergence.source_divergence(documents(spark, [])).count() == 0
