"""Passages set into other texts, made up for the tests from random words, must be found nearly whole."""

import random

from credence.llm.repeated_paragraphs import repeated_paragraphs


def _hidden(spark, kinds, each=60):
    """Pairs of documents that share one passage only, and for each second one its kind and where the passage stands."""
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, places = [], {}
    for length, changed in kinds:
        for turn in range(each):
            passage = [f"again{turn}"] * length if changed is None else words(length)
            copy = list(passage)
            for at in rng.sample(range(length), changed or 0):
                copy[at] = f"changed{turn}"
            before, doc_id = " ".join(words(80)) + " ", len(rows)
            rows += [(doc_id, " ".join([*words(80), *passage, *words(80)])), (doc_id + 1, " ".join([before + " ".join(copy), *words(80)]))]
            places[doc_id + 1] = (length, changed), len(before), len(before + " ".join(copy))
    return spark.createDataFrame(rows, "doc_id long, text string"), places


def test_hidden_passages_are_found(spark):
    documents, places = _hidden(spark, [(40, 0), (40, 1), (80, 1), (60, None)])
    covered = {doc_id: 0 for doc_id in places}
    for r in repeated_paragraphs(documents).collect():
        _, start, end = places[r.doc_id]
        covered[r.doc_id] = max(covered[r.doc_id], (min(r.end, end) - max(r.start, start)) / (end - start))
    shares = {}
    for doc_id, (kind, *_) in places.items():
        shares.setdefault(kind, []).append(covered[doc_id])
    for (_, changed), found in shares.items():
        assert sum(c > 0 for c in found) >= 0.95 * len(found)
        assert sum(found) / len(found) >= (0.75 if changed else 0.95)
    # An unchanged passage is found to the byte.
    assert sum(c == 1 for c in shares[40, 0]) >= 0.9 * len(shares[40, 0])
