"""Near-duplicate join: texts whose five-word shingles have a Jaccard
similarity of 0.8 or more.

Candidates come from a MinHash forest. Every tree orders the texts by a
sequence of minima; texts that share a prefix are candidates. Prefixes start at
full length and are shortened until a pair at the threshold is found with the
target probability. Texts in one bucket are held against a few leaders by their
signatures, which groups likely partners without making pairs. Inside a group,
exact shingle sets decide; large groups are verified block against block.

Copies (the same words in the same order, ASCII case ignored) count as one
text throughout, so a text copied a million times costs one comparison. Texts of one
to four words have one shingle; texts without words, null included, are copies
of each other. Every input row gives one row, repeated and null ids too; an
empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframe.llm.components import components
from chatframe.llm.words import Words, chain, mix, slices, split_words, windows
from chatframe.operators.common import cut_lineage

SHINGLE = 5
TREES, DEPTH = 16, 5
TARGET = 0.999
#: Estimated similarity at which a text follows a leader, and at which it may be a follower's partner.
FOLLOWS, LINKED = 0.8, 0.5
#: Texts of a group that one task holds against as many others.
BLOCK = 1_000
FACTORS = np.random.default_rng(11).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(similarity: float, target: float) -> int:
    """The longest prefix with which the trees find a pair often enough."""
    for depth in range(DEPTH, 1, -1):
        if 1 - (1 - similarity**depth) ** TREES >= target:
            return depth
    return 1


def shingles(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and where each text's begin."""
    sizes = np.diff(w.first)
    counts = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(first[-1], np.uint64)
    long = np.repeat(sizes >= SHINGLE, counts)
    at = np.arange(first[-1]) - np.repeat(first[:-1] - w.first[:-1], counts)
    out[long] = windows(w.hashes, SHINGLE)[at[long]]
    for k in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
        own = w.hashes[w.first[k] : w.first[k + 1]]
        out[first[k]] = windows(own, len(own))[0]
    return out, first


def signatures(w: Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its prefix in every tree and one byte of every minimum."""
    values, first = shingles(w)
    filled = np.flatnonzero(np.diff(first))
    minima = np.zeros((len(first) - 1, TREES * DEPTH), np.uint64)
    for k, factor in enumerate(FACTORS):
        if len(filled):
            minima[filled, k] = np.minimum.reduceat(values * factor, first[:-1][filled])
    spread = mix(minima)
    prefixes = np.repeat(np.arange(TREES, dtype=np.uint64)[None, :], len(minima), axis=0)
    for k in range(depth):
        prefixes = chain(prefixes, spread[:, k::DEPTH])
    return prefixes, (spread & np.uint64(255)).astype(np.uint8)


def text_keys(w: Words) -> np.ndarray:
    """A digest of each text's words in order."""
    raw, edges = w.hashes.tobytes(), (w.first * 8).tolist()
    return np.array([int.from_bytes(blake2b(raw[a:b], digest_size=8).digest(), "little", signed=True) for a, b in zip(edges, edges[1:])], np.int64)


def _sign(depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 22):
            w = split_words(batch.column("text"))
            prefixes, signs = signatures(w, depth)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(text_keys(w)),
                    batch.column("wording"),
                    pa.FixedSizeListArray.from_arrays(pa.array(prefixes.view(np.int64).ravel()), TREES).cast(pa.list_(pa.int64())),
                    pa.array([x.tobytes() for x in signs], pa.binary()),
                ],
                ["doc_id", "text_key", "wording", "prefixes", "signs"],
            )

    return run


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the texts of every bucket through leaders. Rows come ordered by
    prefix; only the current bucket's leaders are kept between batches."""
    current, leaders, leader_keys = None, np.zeros((0, TREES * DEPTH), np.uint8), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        prefix, keys = batch.column("prefix").to_numpy(), batch.column("text_key").to_numpy()
        signs = np.frombuffer(b"".join(batch.column("signs").to_pylist()), np.uint8).reshape(len(keys), -1)
        starts = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
        ends = np.append(starts[1:], len(prefix))
        edges: list[tuple[np.ndarray, np.ndarray]] = []
        for a, b in zip(starts.tolist(), ends.tolist()):
            if prefix[a] != current:
                current, leaders, leader_keys = prefix[a], leaders[:0], leader_keys[:0]
                if b - a == 1:
                    leaders, leader_keys = signs[a:b], keys[a:b]
                    continue
            own, own_keys = signs[a:b], keys[a:b]
            alone = np.ones(b - a, bool)
            for k in range(len(leaders)):
                alike = (own == leaders[k]).mean(axis=1)
                edges.append((own_keys[alike >= LINKED], leader_keys[k : k + 1]))
                alone &= alike < FOLLOWS
            new = []
            while alone.any():
                k = int(np.argmax(alone))
                alike = (own == own[k]).mean(axis=1)
                edges.append((own_keys[alike >= LINKED], own_keys[k : k + 1]))
                alone &= alike < FOLLOWS
                alone[k] = False
                new.append(k)
            leaders, leader_keys = np.concatenate([leaders, own[new]]), np.concatenate([leader_keys, own_keys[new]])
        left = np.concatenate([x for x, _ in edges]) if edges else keys[:0]
        right = np.concatenate([np.repeat(y, len(x)) for x, y in edges]) if edges else keys[:0]
        left, right = _spanning(left, right)
        yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])


def _spanning(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace edges by one for each node, to the least node it is connected with."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of hash sets have at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        own = slice(*np.searchsorted(column, [low, low + 4096]))
        held = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - low)), np.float32)
        held[row[own], column[own] - low] = 1
        common += held @ held.T
    either = sizes[:, None] + sizes[None, :] - common
    return (common >= threshold * either - 1e-3) & (sizes[:, None] > 0) & (sizes[None, :] > 0)


def _verify(threshold: float):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        rows = rows.combine_chunks().sort_by("text_key")
        keys, part = rows.column("text_key").to_numpy(), rows.column("part").to_numpy()
        w = split_words(rows.column("text").chunk(0))
        values, first = shingles(w)
        alike = similar_pairs([np.unique(values[a:b]) for a, b in zip(first, first[1:])], threshold)
        np.fill_diagonal(alike, False)
        if low != high:
            alike &= part[:, None] != part[None, :]
        a, b = np.nonzero(alike)
        moved, roots = _spanning(keys[a], keys[b])
        root = keys.copy()
        root[np.searchsorted(keys, moved)] = roots
        return pa.table({"text_key": keys, "root": root, "links": alike.sum(axis=1).astype(np.int64)})

    return run


def _linked(documents: DataFrame, threshold: float) -> DataFrame:
    """Every row's ``doc_id``, ``wording`` (hash of its text), ``root`` (its
    class), and the columns of ``near_duplicates``."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    wording = F.xxhash64("text").alias("wording")
    depth = prefix_length(threshold, TARGET)
    signed = cut_lineage(
        texts.select("doc_id", "text", wording).mapInArrow(
            _sign(depth), f"doc_id {kind}, text_key long, wording long, prefixes array<long>, signs binary"
        )
    )
    distinct = signed.groupBy("text_key").agg(F.first("prefixes").alias("prefixes"), F.first("signs").alias("signs"))
    buckets = distinct.select("text_key", "signs", F.explode("prefixes").alias("prefix"))
    maybe = components(buckets.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(_follow, "a long, b long"))
    members = maybe.unionByName(maybe.select(F.col("root").alias("node"), "root").distinct())
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    wordings = signed.groupBy("text_key").agg(F.min("wording").alias("wording"))
    chosen = members.join(sizes, "root").join(wordings, F.col("node") == F.col("text_key")).select("root", "parts", "text_key", "wording")
    # One row for each distinct text: partial aggregation comes before the exchange.
    once = texts.select(wording, "text").groupBy("wording").agg(F.first("text").alias("text"))
    part = F.pmod(F.xxhash64("text_key"), "parts").cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(k, "part").alias("low"), F.greatest(k, "part").alias("high")))
    held = chosen.join(once, "wording").withColumn("part", part).select("root", "text_key", "text", "part", F.explode(others).alias("pair"))
    verified = cut_lineage(
        held.select("root", F.col("pair.low").alias("low"), F.col("pair.high").alias("high"), "text_key", "text", "part")
        .groupBy("root", "low", "high")
        .applyInArrow(_verify(threshold), "text_key long, root long, links long")
    )
    links = verified.groupBy("text_key").agg(F.sum("links").alias("n_links"))
    roots = components(verified.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    counted = signed.groupBy("text_key").agg(F.min("doc_id").alias("least"), F.count("*").alias("n_copies"))
    placed = counted.join(roots, F.col("text_key") == F.col("node"), "left").select(
        "text_key", "least", "n_copies", F.coalesce("root", "text_key").alias("root")
    )
    classes = placed.groupBy("root").agg(F.min("least").alias("class_id"))
    facts = placed.join(classes, "root").join(links, "text_key", "left")
    return (
        signed.select("doc_id", "text_key", "wording")
        .join(facts, "text_key")
        .select("doc_id", "wording", "root", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    )


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id`` (least id of the documents connected by copies
    and links), ``n_links`` (other texts at the threshold or above) and
    ``n_copies`` (rows with the same text, this one included)."""
    return _linked(documents, threshold).select("doc_id", "class_id", "n_links", "n_copies")


def keep_one_of_each(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of every class, the one with the least id; all columns
    unchanged. Ids that are null come last."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "wording")).alias("first")
    kept = _linked(documents, threshold).groupBy("root").agg(first).select(F.col("first.doc_id").alias("kept_id"), F.col("first.wording").alias("kept_wording"))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("wording"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("wording") == F.col("kept_wording"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "wording"]).select("row.*")
