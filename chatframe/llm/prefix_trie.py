"""The prefix trie of a conversation table: which openings are shared, by how
many conversations, and how much text a shared prefix would save.

Conversations are sorted by their turns and cut into shards. In each shard the
turns get small numbers, and the distinct conversations go into a ternary search
tree, medians first, so that it is balanced. One walk over the tree, without
recursion, sums members, leaves and savings of every node.

A node whose conversations lie in several shards is split at their edges. Only
nodes on a shard's first or last path can be, so only these are merged: counts
add up, and what two neighbouring shards both counted is taken off once.

Null roles and texts count as empty. Turns are ordered by ``turn``, null first;
those with the same ``turn`` by a digest of role and text. Rows without
``conv_id`` belong to no conversation and are left out; repeated rows are turns of
their own. An empty table has no nodes. A conversation's turns take 20 bytes each
and must fit into one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatframe.llm.stored import stored

#: Turns and conversations in one search tree.
SHARD = 200_000
TURNS = "array<struct<key:binary,size:int>>"
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
#: ``node`` and ``parent`` name nodes that other shards may hold too.
NODES = (
    "shard long, node binary, parent binary, conv_id long, depth long, parent_conv_id long, "
    + ", ".join(f"{c} long" for c in COUNTS)
    + f", ends string, ends_sha256 string, edge {TURNS}"
)
ARROW_TURNS = pa.list_(pa.struct([("key", pa.binary()), ("size", pa.int32())]))
NO_ENDS = hashlib.sha256().hexdigest()


def turn_arrays(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and its ``turns`` in order: a digest of role and text, and the
    text's bytes. Texts are digested before the shuffle. ``members`` may name
    conversations that count even without turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", digest.alias("key"), F.octet_length(text).alias("size"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size"))).alias("turns"))


class Tree(NamedTuple):
    """A ternary search tree; each entry of the lists is one node, the first the root."""

    turn: list[int]
    low: list[int]  # sibling with smaller turn numbers, 0 for none
    high: list[int]
    down: list[int]  # first child met, 0 for none
    parent: list[int]
    depth: list[int]


def build_tree(paths: list[list[int]]) -> tuple[Tree, list[int]]:
    """Insert sorted distinct paths, medians first; returns each one's node too."""
    tree, at = Tree([-1], [0], [0], [0], [-1], [0]), [0] * len(paths)
    turn, low, high, down, parent, depth = tree
    ranges = [(0, len(paths))]
    while ranges:
        begin, end = ranges.pop()
        if begin == end:
            continue
        middle = (begin + end) // 2
        ranges += [(begin, middle), (middle + 1, end)]
        node = 0
        for wanted in paths[middle]:
            above, side, node = node, down, down[node]
            last = above
            while node and turn[node] != wanted:
                last, side = node, low if wanted < turn[node] else high
                node = side[node]
            if not node:
                node = side[last] = len(turn)
                for column, value in zip(tree, (wanted, 0, 0, 0, above, depth[above] + 1)):
                    column.append(value)
        at[middle] = node
    return tree, at


def path_names(turns: list[dict]) -> list[bytes]:
    """A name for the root and each further node on a path, equal in all shards."""
    names = [b""]
    for turn in turns:
        names.append(hashlib.md5(names[-1] + turn["key"]).digest())
    return names


def seam(left: list[dict], right: list[dict]) -> list[dict]:
    """What to add where two neighbouring shards both hold a node: ``left`` is the
    last path of one, ``right`` the first of the next."""
    shared = 0
    while shared < min(len(left), len(right)) and left[shared]["key"] == right[shared]["key"]:
        shared += 1
    names, saved, rows = path_names(left[:shared]), 0, []
    for depth in range(shared, -1, -1):
        saved += left[depth - 1]["size"] if depth else 0
        rows.append(
            {
                "node": names[depth],
                "parent": names[depth - 1] if depth else None,
                "depth": depth,
                "n_convs": 0,
                "n_children": -1 if depth < shared else 0,
                "n_leaves": -1 if shared == len(left) else 0,  # the path goes on in the next shard
                "saved_tokens": saved,
            }
        )
    return rows


def shard_nodes(shard: int, rows: list[tuple[int, list[dict]]]) -> list[dict]:
    """All nodes of conversations (``conv_id``, ``turns``) sorted by turns, then id."""
    numbers = {key: n for n, key in enumerate(sorted({t["key"] for _, turns in rows for t in turns}))}
    sizes = {numbers[t["key"]]: t["size"] for _, turns in rows for t in turns}
    paths: list[list[int]] = []
    ends: list[list[int]] = []
    for conv_id, turns in rows:
        path = [numbers[t["key"]] for t in turns]
        if not paths or path != paths[-1]:
            paths.append(path)
            ends.append([])
        ends[-1].append(conv_id)
    tree, at = build_tree(paths)

    size = len(tree.turn)
    least: list[int | None] = [None] * size
    members, children, leaves, saved = ([0] * size for _ in range(4))
    ending: list[str | None] = [None] * size
    for node, own in zip(at, ends):
        least[node], members[node], ending[node] = own[0], len(own), ",".join(map(str, own))
    for node in range(size - 1, 0, -1):  # parents come before their children
        above = tree.parent[node]
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * sizes[tree.turn[node]]
        least[above] = least[node] if least[above] is None else min(least[above], least[node])
        members[above] += members[node]
        children[above] += 1
        leaves[above] += leaves[node]
        saved[above] += saved[node]
    leaves[0] = leaves[0] or 1

    names: dict[int, bytes] = {}
    for node, turns in ((at[0], rows[0][1]), (at[-1], rows[-1][1])):
        for name in reversed(path_names(turns)):
            names[node], node = name, tree.parent[node]
    out = []
    for node in range(size):
        above, shared = tree.parent[node], node in names
        text = ending[node]
        out.append(
            {
                "shard": shard,
                "node": names.get(node),
                "parent": names.get(above),
                "conv_id": least[node],
                "depth": tree.depth[node],
                "parent_conv_id": least[above] if above >= 0 and above not in names else None,
                "n_convs": members[node],
                "n_children": children[node],
                "n_leaves": leaves[node],
                "saved_tokens": saved[node],
                "ends": text if shared else None,
                "ends_sha256": hashlib.sha256(text.encode()).hexdigest() if text and not shared else None,
            }
        )
    return out


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[tuple[int, list[dict]]]]:
    rows: list[tuple[int, list[dict]]] = []
    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            for conv_id, turns in zip(part.column("conv_id").to_pylist(), part.column("turns").to_pylist()):
                if rows and size + len(turns) + 1 > most:
                    yield rows
                    rows, size = [], 0
                rows.append((conv_id, turns))
                size += len(turns) + 1
    if rows:
        yield rows


def _table(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    fields = [c.split(" ", 1) for c in NODES.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r.get(name) for r in rows], kinds.get(kind, ARROW_TURNS)) for name, kind in fields], [name for name, _ in fields]
    )


def _grow(most: int):
    """The nodes of all shards of one partition, the seams between them, and the
    partition's own first and last path."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, last = TaskContext.get().partitionId() << 32, None
        for rows in _shards(batches, most):
            first = rows[0][1]
            yield _table([{"shard": shard, "depth": 0, "edge": first}] if last is None else seam(last, first))
            last = rows[-1][1]
            yield _table(shard_nodes(shard, rows))
            shard += 1
        if last is not None:
            yield _table([{"shard": shard, "depth": 1, "edge": last}])

    return run


def _sew(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _table(seam(row["edge"], row["next_edge"]))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the pieces of each node's list of ids, one after the other."""
    node, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    for batch in batches:
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if name != node:
                if node is not None:
                    yield row()
                node, digest = name, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if node is not None:
        yield row()


def conversation_trie(conversations: DataFrame, members: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row for each distinct opening of ``conversations`` (``conv_id``, ``turn``,
    ``role``, ``text``), from the empty one on.

    ``conv_id``: the smallest conversation that starts so; ``depth``: its turns;
    ``parent_conv_id``: that of the opening one turn shorter; ``n_convs``;
    ``n_children``: different next turns; ``n_leaves``: openings below it that
    nothing continues; ``saved_tokens``: bytes saved, over all nodes below it, by
    keeping each turn once; ``ends_sha256``: digest of the ids that end here, in
    order, comma-joined.
    """
    order = ["turns", "conv_id"]
    ranged = turn_arrays(conversations, members).repartitionByRange(*order).sortWithinPartitions(*order)
    parts = stored(ranged.mapInArrow(_grow(shard), NODES), "conversation-trie")

    edges = parts.where("edge is not null").select("shard", "depth", "edge")  # two for each partition
    following = edges.withColumn("next_edge", F.lead("edge").over(Window.orderBy("shard", "depth")))
    seams = following.where("depth = 1 and next_edge is not null").select("edge", "next_edge").mapInArrow(_sew, NODES)

    inner = parts.where("edge is null and node is null")
    split = parts.where("edge is null and node is not null").unionByName(seams)
    merged = split.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in COUNTS]
    )
    # An id list is one digest, so its pieces pass through one task, one at a time.
    pieces = split.where("ends is not null").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    merged = stored(
        merged.join(pieces.select("node", "ends").mapInArrow(_digest_ends, "node binary, ends_sha256 string"), "node", "left"), "conversation-trie"
    )
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    # A shared parent may have very many children: look it up by shard, not by parent alone.
    local = split.where("shard is not null").select("shard", F.col("node").alias("parent")).join(names, "parent")
    below = inner.where("parent is not null").drop("parent_conv_id").join(local, ["shard", "parent"])
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    return (
        inner.where("parent is null").select(*columns)
        .unionByName(below.select(*columns))
        .unionByName(merged.join(names, "parent", "left").select(*columns))
    )
