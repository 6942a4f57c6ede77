"""Scoring, quality, personal data, licenses and toxicity on small tables."""

import collections
import math
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatframe.llm import interpolation, licenses, personal_data, quality, toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")
# Made up for these tests.
TEXTS = [
    None,
    "",
    " \n\t",
    "The cat sat. The cat sat. The cat ran.",
    "the dog sat\nthe dog sat\n\nthe dog sat\n",
    "a b\x0bc d\x0ce ÀÉ é 你好",
    "x" * 3000 + " y",
    "### *** $$$ &&& one two",
    "The cat sat. The cat sat. The cat ran.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i else None, t, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int").cache()


def tokens(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")] + [None]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_follow_the_counts(spark, docs, order):
    role = F.when(F.col("doc_id") == 8, interpolation.SCORING).when(F.col("doc_id") == 4, interpolation.TUNING).otherwise(interpolation.TRAINING)
    got = {r.doc_id: r for r in interpolation.interpolated_scores(docs, role, order).collect()}
    counts = collections.Counter(w for i, t in enumerate(TEXTS) if i != 8 for w in tokens(t))
    total, types = sum(counts.values()), len(counts)
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        row, own = got[i or None], tokens(text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in own))
        assert row.score < 0 and math.isfinite(row.score)


def test_weights_prefer_the_better_estimate():
    p = np.array([[0.001, 0.5], [0.001, 0.4]])
    weights = interpolation.learn_weights(np.array([3, 3]), p, np.array([900.0, 100.0]), 1)
    assert weights[3, 1] > 0.9 and np.allclose(weights.sum(axis=1), 1)


def test_measurements(docs):
    got = {r.doc_id: r for r in quality.quality_ledger(docs).collect()}
    for i, text in enumerate(TEXTS):
        text, row = text or "", got[i or None]
        words = WORD.findall(text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text[:40]


def test_policies_and_ablations(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "fail_bits long")
    assert ledger.filter(quality.passes("v1")).count() == 2
    assert ledger.filter(quality.passes("v2")).count() == 1
    got = {r.rule: (r.failed, r.only_this_rule) for r in quality.ablations(ledger, "v1").collect()}
    assert got == {"too_few_words": (3, 2), "repeated_phrases": (1, 0)}


def test_personal_data_positions_and_redaction(spark):
    # Made up for this test: no real person, card or account.
    text = "é😀 mail a@b.example, card 4111 1111 1111 1111, not 4111 1111 1111 1112; IBAN DE89370400440532013000, 10.0.0.256 10.0.0.25 +1 (555) 010-9999."
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (2, "", "x")], "doc_id long, text string, gaps string")
    found = personal_data.find_personal_data(docs).filter("doc_id = 1").first()
    spans = {k: [text[s.start : s.end] for s in found[k]] for k in ("email", "ip", "card", "phone", "iban", "ssn")}
    assert spans == {
        "email": ["a@b.example"], "ip": ["10.0.0.25"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-9999"],
        "iban": ["DE89370400440532013000"], "ssn": [],
    }
    kinds = [k.name for k in personal_data.KINDS]
    listed = personal_data.find_personal_data(docs).select("doc_id", personal_data.span_text(kinds).alias("spans")).collect()
    assert {r.spans for r in listed if r.doc_id == 2} == {""}
    assert [r.spans for r in listed if r.doc_id == 1] == [",".join(f"{k}:{s.start}:{s.end}" for k in kinds for s in found[k])]
    clean = personal_data.redact(docs).orderBy("doc_id", F.col("text").isNotNull()).collect()
    assert [r.gaps for r in clean] == ["x"] * 3 and [r.text for r in clean[1:]] == [None, ""]
    assert "<card>, not 4111 1111 1111 1112; IBAN <iban>, 10.0.0.256 <ip> <phone>." in clean[0].text


def test_long_runs_do_not_break_the_patterns(spark):
    texts = ["a" * 200_000, "1." * 50_000, "x@" + "b." * 50_000 + "c", "9" * 100_000, "+" + "1(" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [len(r.email) for r in personal_data.find_personal_data(docs).orderBy("doc_id").collect()] == [0, 0, 1, 0, 0]


def test_licenses_are_told_apart(spark):
    texts = [
        "intro\nLicensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 2.",
        "Released under the terms of the MIT License",
        "A driving license is needed, version 2.0.",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = licenses.license_notices(docs).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(0, "CC-BY-NC-4.0"), (0, "GPL-2.0"), (1, "MIT")]
    assert all(texts[r.doc_id][r.start : r.end] for r in rows)


def test_every_license_of_a_line_is_reported():
    line = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    assert [n.license for n in licenses.find_notices(line)] == ["MIT", "Apache-2.0"]
    for gap in (1, 90, 117, 118, 119, 900):
        text = ("some words " * gap + line + " ") * 9
        found = licenses.find_notices(text)
        assert [n.license for n in found] == ["MIT", "Apache-2.0"] * 9
        assert {text[n.begin : n.end] for n in found} == {"Released under the MIT License", "Licensed under the Apache License, Version 2.0"}


def wrapped(text, mark=""):
    return "\n".join(mark + line for line in textwrap.wrap(text, 70))


@pytest.mark.parametrize(
    "text, expected",
    [
        (wrapped(licenses._MIT + licenses._MIT_TERMS) + "\n\n" + wrapped(licenses._WARRANTY), ["MIT"]),
        (wrapped(licenses._BSD, "# "), ["BSD-2-Clause"]),
        (wrapped(licenses._BSD + licenses._BSD_NAMES.replace("the copyright holder", "Example University"), " * "), ["BSD-3-Clause"]),
        (wrapped(licenses._ISC + licenses._ISC_TERMS), ["ISC"]),
        (wrapped(licenses._GNU.format("General Public License", "3"), "// "), ["GPL-3.0"]),
        (wrapped(licenses._GNU.format("Lesser General Public License", "2.1")).replace("program", "library"), ["LGPL-2.1"]),
        ("// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;", ["MIT", "Apache-2.0"]),
        ("# SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0", ["GPL-2.0-only"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        ("This work is licensed under a Creative Commons\nAttribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ],
)
def test_usual_forms_of_licenses(text, expected):
    assert [n.license for n in licenses.find_notices("Some words before.\n\n" + text + "\n\nAnd after.")] == expected


def test_toxic_words_are_learned_and_located(spark):
    words = np.random.default_rng(5)
    draw = lambda n: " ".join(f"w{k}" for k in words.integers(0, 300, n))
    rows = [(i, f"{draw(20)} Grumble! {draw(9)} snarl {draw(20)}" if i % 4 == 0 else draw(50)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1, None)], "doc_id long, toxic int")
    tagger = toxicity.train_tagger(docs, labels)
    got = {r.doc_id: r for r in toxicity.toxic_spans(docs, tagger).collect()}
    held = [i for i in range(300, 400)]
    assert all((got[i].score >= 0.5) == (i % 4 == 0) for i in held)
    assert {rows[300][1][s.start : s.end] for s in got[300].spans} == {"Grumble", "snarl"}
    assert got[401].score < 0.5 and got[None].score == got[401].score


def test_marginals_equal_enumeration():
    emission, moves = np.array([[0.3, -1.0, 2.0]]), np.array([[0.0, -0.5], [0.2, 1.0]])
    total, toxic = 0.0, np.zeros(3)
    for k in range(8):
        path = [(k >> t) & 1 for t in range(3)]
        weight = math.exp(sum(emission[0, t] for t in range(3) if path[t]) + moves[path[0], path[1]] + moves[path[1], path[2]])
        total, toxic = total + weight, toxic + weight * np.array(path)
    assert np.allclose(toxicity.marginals(emission, moves)[0][0], toxic / total)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert interpolation.interpolated_scores(none, F.lit(interpolation.TRAINING)).count() == 0
    assert quality.quality_ledger(none).count() == quality.keep_passing(none, "v2").count() == 0
    assert licenses.license_notices(none).count() == personal_data.redact(none).count() == 0
    tagger = toxicity.train_tagger(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.toxic_spans(docs, tagger).count() == len(TEXTS)


@pytest.mark.parametrize(
    ("text", "license"),
    [
        ("MIT License", "MIT"), ("License: MIT", "MIT"), ("This project is MIT licensed.", "MIT"), ("Apache License 2.0", "Apache-2.0"),
        ("Licensed under Apache 2.0", "Apache-2.0"), ("Released under the Apache-2.0 license", "Apache-2.0"),
        ("Distributed under the GPLv3 license", "GPL-3.0"), ("This file is licensed under the GNU GPL v3.", "GPL-3.0"), ("License: LGPL-2.1", "LGPL-2.1"),
        ("CC BY 4.0 license", "CC-BY-4.0"), ("CC BY-NC-SA 4.0 license", "CC-BY-NC-SA-4.0"),
        ("He went to MIT to license a patent.", None), ("Apache helicopters need a license, version 2.0 too.", None), ("GPL v2 or later; license 3", None),
    ],
)
def test_short_forms_of_licenses(text, license):
    found = [n.license for n in licenses.find_notices(f"Some words before. {text} And after.")]
    assert found == ([license] if license else [])
