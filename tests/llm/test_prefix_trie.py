"""The prefix trie against a dictionary of all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from chatframe.llm import prefix_trie


def expected(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out, leaves, saved = set(), defaultdict(int), defaultdict(int)
    children = defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        ids = members[path]
        leaves[path] = leaves[path] or 1
        saved[path] += (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        above = min(members[path[:-1]]) if path else None
        out.add((min(ids), len(path), above, len(ids), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [1, 7, 60, 200_000])
def test_nodes(spark, shard):
    """Made-up chats: few different turns, so that openings are often shared."""
    rng = random.Random(shard)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["a", "é", "", "long " * 9])) for _ in range(rng.randrange(1, 6))] for c in range(150)}
    conversations |= {c: [("user", "same"), ("", "copy")] for c in range(150, 230)}
    rows = [(c, k or None, r or None, t or None, 1) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    conversations |= {c: [] for c in range(230, 240)}
    table = spark.createDataFrame(rows + [(None, 3, "user", "nobody's", 1)], "conv_id long, turn int, role string, text string, depth int")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = prefix_trie.conversation_trie(table, members, shard).collect()
    assert {tuple(r) for r in nodes} == expected(conversations) and len(nodes) == len(expected(conversations))


def test_deep_chat_repeated_rows_and_no_rows(spark):
    """A made-up chat of 3,000 turns, twice, and one whose only turn is stored twice."""
    deep = [("user", str(k)) for k in range(3000)]
    rows = [(c, k, *turn) for c in (4, 5) for k, turn in enumerate(deep)] + [(6, 1, "user", "x")] * 2
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    nodes = prefix_trie.conversation_trie(table, shard=4000).collect()
    assert {tuple(r) for r in nodes} == expected({4: deep, 5: deep, 6: [("user", "x")] * 2})
    assert prefix_trie.conversation_trie(table.limit(0)).count() == 0


def test_medians_first_keeps_siblings_shallow():
    tree, _ = prefix_trie.build_tree([[k] for k in range(1000)])
    height, level = 0, [tree.down[0]]
    while level:
        height, level = height + 1, [n for k in level for n in (tree.low[k], tree.high[k]) if n]
    assert height == 10
