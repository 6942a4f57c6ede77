"""Neighbour votes against a plain loop, and on held-out texts."""

import random

import numpy as np
import pyarrow as pa

from chatframe.llm import neighbours


def test_terms_and_blocks(monkeypatch):
    texts = ["One one TWO!!", None, "", "a b a b", "x " * 4000, "é é"]
    whole = np.concatenate(list(neighbours.count_terms(pa.array(texts, pa.string()))))
    assert whole.sum(axis=1).tolist() == [7, 0, 0, 8, 4000 * 3 - 1, 5]  # each word, its shape, each repetition
    assert whole[:, 0].tolist() == [1, 0, 0, 0, 3999, 1]
    monkeypatch.setattr(neighbours, "BLOCK", 2)
    assert (np.concatenate(list(neighbours.count_terms(pa.array(texts, pa.string())))) == whole).all()


def test_votes_equal_a_loop():
    rng = np.random.default_rng(1)
    known = neighbours.Neighbours(np.ones(0), np.ones(0), neighbours._length_one(rng.normal(size=(80, 5))), rng.integers(0, 2, 80))
    places = neighbours._length_one(rng.normal(size=(30, 5)))
    score, nearest = neighbours.vote(places, known)
    for k, p in enumerate(places):
        ranked = sorted(((float(p @ q), int(y)) for q, y in zip(known.places, known.labels)), reverse=True)[: neighbours.VOTERS]
        weights = [max(c, 0) ** neighbours.SHARPNESS for c, _ in ranked]
        wanted = sum(w * y for w, (_, y) in zip(weights, ranked)) + 0.01 * known.labels.mean()
        assert abs(score[k] - wanted / (sum(weights) + 0.01)) < 1e-9 and abs(nearest[k] - ranked[0][0]) < 1e-9


def test_held_out_texts(spark):
    """Good texts are plain words, bad ones shout or repeat one word."""
    rng, rows = random.Random(2), []
    for k in range(400):
        words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40)]
        bad = k % 4 == 0
        if bad:
            words = [w.upper() + "!!" for w in words] if k % 8 else [w for w in words[:4] for _ in range(10)]
        rows.append((k, " ".join(words), 0 if bad else 1))
    docs = spark.createDataFrame([(k, t, 3) for k, t, _ in rows] + [(900, None, 3), (900, "", 3), (None, "x", 3)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k % 3] + [(None, 1), (3, None), (901, 1)], "doc_id long, label int")
    got = neighbours.neighbour_scores(docs, neighbours.fit_neighbours(docs, labels)).collect()
    assert len(got) == len(rows) + 3 and all(0 <= r.score <= 1 for r in got)
    scores = {r.doc_id: r.score for r in got}
    held = [(k, y) for k, _, y in rows if k % 3 == 0]
    assert sum((scores[k] >= 0.5) == (y == 1) for k, y in held) >= 0.97 * len(held)
    none = neighbours.fit_neighbours(docs, labels.limit(0))
    assert {r.score for r in neighbours.neighbour_scores(docs, none).collect()} == {0.5}
    assert neighbours.neighbour_scores(docs.limit(0), none).count() == 0
