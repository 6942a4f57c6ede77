"""Inputs that are long, short or odd: each must stay quick and right."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from chatframe.llm import decontaminate, personal_data, prefix_counts, quality, toxicity


def test_special_strings_in_prefixes():
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(file)
    special = [t.content for t in library.get_added_tokens_decoder().values()][0]
    texts = [f"One  {special}two{special}{special} it's  \n", special, f"{special[:-1]} {special} é", f"naïve x {special} "]
    for text, steps in zip(texts, prefix_counts.prefix_steps(file, pa.array(texts))):
        wanted = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]
        assert np.cumsum(steps).tolist() == wanted
    long = "some words, " * 80_000 + special + " and more" * 10_000
    (steps,) = prefix_counts.prefix_steps(file, pa.array([long]))
    assert steps.sum() == len(library.encode(long, add_special_tokens=False).ids)


def test_very_many_addresses(spark):
    """Made-up addresses, a hundred thousand in one text."""
    text = " ".join(f"u{k}@example.org" for k in range(100_000))
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string")).select("email").first()
    assert len(row.email) == 100_000
    for k in (0, 255, 256, 257, 511, 512, 99_999):
        assert text[row.email[k].start : row.email[k].end] == f"u{k}@example.org"


def test_few_distinct_words_at_every_length():
    rng = random.Random(5)
    bit = quality.RULES.index("few_distinct_words")
    for size, vocabulary, fails in [(1999, 50, True), (2000, 50, True), (20_000, 50, True), (60, 4, True), (60, 20, False), (20_000, 3000, False)]:
        text = " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(size))
        measured = quality.measure_texts(pa.array([text]))
        assert bool(quality.failures(measured.__getitem__)[bit][0]) == fails, (size, vocabulary)


def test_common_phrases_are_no_leaks(spark):
    rng = random.Random(6)
    common = ["who", "was", "he", "the", "of", "and", "in", "a", "to", "is", "it", "that"]
    words = lambda n: [rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(3000)}" for _ in range(n)]
    rows = [(k, words(200)) for k in range(60)]
    items = [common[:n] for n in range(1, 11)] + [[f"w{k}" for k in range(8)], words(40)]
    long = items[-1]
    rows += [(100, words(60) + items[-2] + words(60)), (101, words(50) + long + words(50)), (102, words(50) + [w if k % 7 else "x" for k, w in enumerate(long)] + words(9))]
    spread = [w for word in long for w in (word, *words(6))]  # the same words, far apart
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in [*rows, (103, spread)]], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(100, 10), (101, 11), (102, 11)}
    assert decontaminate.drop_leaking(docs, benchmark).count() == docs.count() - 3


def test_whole_texts_are_tagged():
    """Chances equal forward-backward word by word, wherever lexicon words stand."""
    rng = np.random.default_rng(3)
    weights, moves = np.array([-1.5, 2.0, -0.5, 3.0]), np.array([[0.4, -0.6], [-0.3, 0.9]])
    texts = [rng.choice(4, n, p=[0.7, 0.1, 0.1, 0.1]) for n in (1, 2, 5, 40, 300)] + [np.array(x, int) for x in ([], [1], [0, 0, 0], [2, 2, 2], [0, 0, 3], [3, 0, 0])]
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    ids = np.concatenate(texts)
    at = np.flatnonzero(ids)
    want = np.concatenate([toxicity.marginals(weights[t][None, :], moves)[0][0][t > 0] for t in texts if len(t)])
    assert np.allclose(toxicity.chances(at, ids[at], first, weights, moves), want)


def test_a_million_toxic_words_take_one_pass():
    ids = np.ones(1_000_000, int)
    got = toxicity.chances(np.arange(len(ids)), ids, np.array([0, len(ids)]), np.array([-4.0, 1.0]), np.zeros((2, 2)))
    assert np.allclose(got, 1 / (1 + np.exp(-1)))
