"""Near duplicates and benchmark leaks against brute force."""

import random

import pytest

from chatframe.llm import decontaminate, near_duplicates
from chatframe.llm.components import components


def draw(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Unrelated texts, copies in other case, and a cloud of edited texts."""
    rng = random.Random(4)
    out = [" ".join(draw(rng, 120)) for _ in range(40)]
    out += [out[0].upper(), out[0], out[1] + "\n", None, "", "one two", "One Two", "three"]
    base = draw(rng, 150)
    for _ in range(60):
        own = list(base)
        for _ in range(rng.randrange(1, 5)):
            own[rng.randrange(len(own))] = f"e{rng.randrange(10**6)}"
        out.append(" ".join(own))
    return out


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("block", [1000, 16])
def test_links_and_classes(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, root string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    words = {i: tuple((t or "").lower().split()) for i, t in enumerate(texts)}
    root = {i: i for i in sets}
    for a in sets:
        linked = set()
        for b in sets:
            same = words[a] == words[b]
            alike = sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
            if same or alike:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
            if alike and not same:
                linked.add(words[b])
        assert got[a].n_links == len(linked)
        assert got[a].n_copies == sum(w == words[a] for w in words.values())
    assert {i: r.class_id for i, r in got.items()} == root
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(root.values())) and kept[0].root == "x"


def test_repeated_and_null_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (5, "d e"), (5, "d e"), (5, "f g")], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).count() == 5
    assert sorted(r.text for r in near_duplicates.keep_one_of_each(docs).collect()) == ["a b c", "d e", "f g"]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90)], "a long, b long")
    assert {(r.node, r.root) for r in components(edges).collect()} == {(k, 0) for k in range(1, 41)} | {(100, 90)}


def test_leaks_and_paraphrases(spark):
    rng = random.Random(9)
    items = [draw(rng, 30) for _ in range(20)]
    rows = []
    for k, item in enumerate(items):
        changed = [w if j % 6 else "other" for j, w in enumerate(item)]
        rows += [(3 * k, draw(rng, 100) + item + draw(rng, 70)), (3 * k + 1, changed + draw(rng, 200)), (3 * k + 2, draw(rng, 150))]
    docs = spark.createDataFrame([(i, " ".join(w), 1) for i, w in rows] + [(None, None, 1)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(k, " ".join(w).upper()) for k, w in enumerate(items)] + [(99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(3 * k + j, k) for k in range(20) for j in (0, 1)}
    kept = decontaminate.drop_leaking(docs, benchmark).collect()
    assert {r.doc_id for r in kept} == {3 * k + 2 for k in range(20)} | {None}
    assert decontaminate.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("n, every", [(900, 3), (6, 3)])
def test_an_item_copied_many_times_is_found_each_time(spark, n, every):
    rng = random.Random(12)
    items = [draw(rng, 30) for _ in range(20)]
    rows = [(i, " ".join(draw(rng, 60) + (items[0] if i % every == 0 else []) + draw(rng, i % 50))) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(i, 0) for i in range(0, n, every)}
    assert {r.doc_id for r in decontaminate.drop_leaking(docs, benchmark).collect()} == {i for i in range(n) if i % every}


@pytest.mark.parametrize("group", [2000, 20])
def test_long_items_are_found_whole(spark, monkeypatch, group):
    monkeypatch.setattr(decontaminate, "GROUP", group)
    rng = random.Random(15)
    items = [draw(rng, n) for n in (64, 65, 500, 1000, 2000, 3000)]
    rows = []
    for k, item in enumerate(items):
        changed = [w if j % 6 else "other" for j, w in enumerate(item)]
        rows += [(3 * k, draw(rng, 45) + item + draw(rng, 70)), (3 * k + 1, changed + draw(rng, 200)), (3 * k + 2, draw(rng, 90) + item[: len(item) // 2])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, benchmark).collect()]
    assert sorted(found) == [(3 * k + j, k) for k in range(len(items)) for j in (0, 1)]
    assert {r.doc_id for r in decontaminate.drop_leaking(docs, benchmark).collect()} == {3 * k + 2 for k in range(len(items))}


def test_common_subsequence():
    import numpy as np

    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b = rng.integers(0, 6, rng.integers(1, 12)), rng.integers(0, 6, rng.integers(0, 30))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontaminate.common_words(a, b) == table[-1, -1]
