"""Importance resampling against a plain loop over words and pairs."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from chatframe.llm import importance

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TEXTS = [
    "The cat sat on the mat, and the Cat left.",
    "the the the\tthe\nthe",
    None,
    "",
    " .,;! ",
    "ÀÉ naïve 漢字かな １２ x",
    "long" * 300 + " after " + "other" * 200 + " after " + "long" * 300,
    "\x01 \x02 0 \x020 end",
    "word " * 5000,
    " ".join(f"w{k % 17}" for k in range(40)),
]


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_buckets_equal_those_of_spelled_out_pairs():
    keys, first, words = importance.text_features(pa.array(TEXTS))
    for k, text in enumerate(TEXTS):
        own, wanted = features(text)
        assert words[k] == len(own)
        assert Counter(keys[first[k] : first[k + 1]].tolist()) == Counter(wanted)


def expected(rows, target, percent, least):
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s_all, t_all = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = {k: math.floor(1000 * math.log((wanted[k] + 1) * s_all / ((corpus[k] + 1) * t_all))) for k in range(10_000)}
    out = []
    for doc_id, text in rows:
        words, keys = features(text)
        weight = sum(gain[k] for k in keys) // len(keys) if keys else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(keys), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)))
    able = sorted((r for r in out if r[4] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return {(*r[:4], rank.get(r[0])) for r in out}


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_draw(spark, percent):
    rows = [(k, TEXTS[k % len(TEXTS)]) for k in range(60)]
    target = ["the cat sat", None, "w1 w2 w3"]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, rank int, weight string").repartition(5)
    drawn = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    got = {(r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in drawn.collect()}
    assert got == expected(rows, target, percent, 20)


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (1, None)], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    assert importance.resample(docs.limit(0), target, 25).count() == 0
    assert sorted(r["rank"] or 0 for r in importance.resample(docs, target, 50).collect()) == [0, 0, 1]
