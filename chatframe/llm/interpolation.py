"""Deleted interpolation: an n-gram language model trained and applied on Spark.

The probability of a token is a mixture of maximum-likelihood estimates of
every order down to a uniform one. The mixture weights depend on how often the
context was seen (in octaves) and are learned by expectation-maximisation on
documents that were deleted from the counts.

Counting works in two exchanges. Documents are dealt into blocks; each block
sends its distinct n-grams, with their counts, to the part of the key range
that owns them, and gets corpus-wide totals back in the same order. A frequent
n-gram therefore costs one entry for each block, however often it occurs, and
no table of the vocabulary has to fit into one place.

Null texts count as empty: they hold the end token only. Rows with a null or a
repeated ``doc_id`` are scored each on its own. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatframe.llm.planes import pack, unpack
from chatframe.llm.words import chain, split_words
from chatframe.operators.common import cut_lineage

START = np.uint64(0x1F3D5B79A8C6E402)
END = np.uint64(0x7A1C93E5D02B4F68)
SCORING, TUNING, TRAINING = 0, 1, 2
OCTAVES = 64
STEPS = 128  # half octaves of a rounded probability; the last one stands for zero


def token_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A start mark, the words and an end mark of each text, as hashes, and
    where each text begins."""
    w = split_words(texts)
    first = w.first + 2 * np.arange(len(w.first))
    tokens = np.empty(first[-1], np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[first[:-1]] = inner[first[1:] - 1] = False
    tokens[first[:-1]], tokens[first[1:] - 1], tokens[inner] = START, END, w.hashes
    return tokens, first


def grams(tokens: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """For each order, the key of the n-gram that ends at each token; beyond a
    text's start stand more start marks."""
    out, back = [tokens], tokens
    for _ in range(1, order):
        back = np.concatenate([[START], back[:-1]])
        back[first[:-1]] = START
        out.append(chain(back, out[-1]) if len(out) == 1 else chain(back, out[-1] ^ np.uint64(len(out))))
    return out


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the key range begins in sorted keys."""
    edges = np.array([(k << 64) // parts for k in range(parts)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _requests(order: int, parts: int):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        tokens, first = token_rows(_column(rows, "text"))
        role = np.repeat(rows.column("role").to_numpy(), np.diff(first))
        out: dict[str, list] = {"block": [], "part": [], "keys": [], "trained": [], "tuned": []}
        for level, own in enumerate(grams(tokens, first, order)):
            keys, at = np.unique(own, return_inverse=True)
            trained = np.bincount(at[role == TRAINING], minlength=len(keys))
            tuned = np.bincount(at[role == TUNING], minlength=len(keys))
            cut = _parts(keys, parts)
            for k in range(parts):
                part = slice(cut[k], cut[k + 1])
                out["block"].append(key[0].as_py())
                out["part"].append(level * parts + k)
                out["keys"].append(pack(np.diff(keys[part], prepend=np.uint64(0))))
                out["trained"].append(pack(trained[part]))
                out["tuned"].append(pack(tuned[part]))
        return pa.table(out, schema=pa.schema([("block", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("trained", pa.binary()), ("tuned", pa.binary())]))

    return run


def _column(rows: pa.Table, name: str) -> pa.Array:
    column = rows.column(name)
    return column.chunk(0) if column.num_chunks else pa.array([], column.type)


def _totals(key: tuple, rows: pa.Table) -> pa.Table:
    """Add up one part of the key range and answer every block that asked."""
    each = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in rows.column("keys").to_pylist()]
    keys, at = np.unique(np.concatenate(each), return_inverse=True)
    cuts = np.cumsum([len(x) for x in each])[:-1]
    sums, answers = [], []
    for name in ("trained", "tuned"):
        own = np.concatenate([unpack(x) for x in rows.column(name).to_pylist()])
        total = np.bincount(at, weights=own, minlength=len(keys)).astype(np.int64)
        sums.append(total)
        answers.append([pack(x) for x in np.split(total[at], cuts)])
    words = keys != START
    seen, n = sums[0] + sums[1], len(each)
    return pa.table(
        {
            "block": rows.column("block"),
            "part": rows.column("part"),
            "trained": pa.array(answers[0], pa.binary()),
            "tuned": pa.array(answers[1], pa.binary()),
            "tokens": pa.array([int(seen[words].sum())] * n, pa.int64()),
            "types": pa.array([int((seen[words] > 0).sum())] * n, pa.int64()),
            "kept": pa.array([int(sums[0][words].sum())] * n, pa.int64()),
        }
    )


def _counted(order: int, parts: int, doc_type: pa.DataType):
    """Lay the totals beside each text's tokens, and give the unigram score."""

    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        tokens, first = token_rows(_column(rows, "text"))
        role = rows.column("role").to_numpy()
        answers = answers.sort_by("part")
        level = answers.column("part").to_numpy() // parts
        words = level == 0
        n, v, kept = (int(answers.column(c).to_numpy()[words].sum()) for c in ("tokens", "types", "kept"))
        trained, tuned = ([unpack(x) for x in answers.column(c).to_pylist()] for c in ("trained", "tuned"))
        counts, without = [], []
        for k, own in enumerate(grams(tokens, first, order)):
            _, at = np.unique(own, return_inverse=True)
            t = np.concatenate([trained[i] for i in np.flatnonzero(level == k)])[at]
            without.append(t)
            counts.append(t + np.concatenate([tuned[i] for i in np.flatnonzero(level == k)])[at])
        logs = np.log10((counts[0] + 1.0) / (n + v + 1))
        logs[first[:-1]] = 0
        known = counts[0] > 0
        known[first[:-1]] = False
        made = [pack(np.concatenate([(without if r == TUNING else counts)[k][a:b] for k in range(order)])) for r, a, b in zip(role, first[:-1], first[1:])]
        full = [pack(np.concatenate([counts[k][a:b] for k in range(order)])) if r == TUNING else None for r, a, b in zip(role, first[:-1], first[1:])]
        size = len(rows)
        return pa.table(
            {
                "doc_id": rows.column("doc_id").cast(doc_type),
                "role": rows.column("role"),
                "n_tokens": np.diff(first) - 1,
                "n_known": np.add.reduceat(known.astype(np.int64), first[:-1]),
                "train_tokens": np.full(size, n),
                "train_types": np.full(size, v),
                "kept_tokens": np.full(size, kept),
                "base_score": np.add.reduceat(logs, first[:-1]),
                "deleted": pa.array([x if r == TUNING else None for x, r in zip(made, role)], pa.binary()),
                "counts": pa.array([f or x for f, x in zip(full, made)], pa.binary()),
            }
        )

    return run


def estimates(data: bytes, order: int, tokens: int, types: int) -> tuple[np.ndarray, np.ndarray]:
    """The context's octave for each token of one text, and its probability by
    each order, the uniform one first."""
    counts = unpack(data).reshape(order, -1)
    out = [np.full(counts.shape[1] - 1, 1.0 / (types + 1)), counts[0, 1:] / max(tokens, 1)]
    for k in range(1, order):
        out.append(counts[k, 1:] / np.maximum(counts[k - 1, :-1], 1))
    context = counts[max(order - 2, 0), :-1] if order > 1 else np.zeros(counts.shape[1] - 1, np.int64)
    return np.frexp(context.astype(float))[1], np.array(out)


def _evidence(order: int):
    """Count tuning tokens by octave and by estimates rounded to half octaves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            cells = []
            for data, n, v in zip(*(batch.column(c).to_pylist() for c in ("deleted", "kept_tokens", "train_types"))):
                octave, p = estimates(data, order, n, v)
                cell = octave.astype(np.int64)
                for row in p:
                    with np.errstate(divide="ignore"):
                        cell = cell * STEPS + np.where(row > 0, np.clip(np.rint(-2 * np.log2(row)), 0, STEPS - 2), STEPS - 1).astype(np.int64)
                cells.append(cell)
            for cell, k in zip(*(x.tolist() for x in np.unique(np.concatenate(cells), return_counts=True))):
                seen[cell] = seen.get(cell, 0) + k
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], ["cell", "n"])

    return run


def read_cells(cells: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The octave and the probabilities that a cell's number stands for."""
    p = np.empty((len(cells), order + 1))
    for k in reversed(range(order + 1)):
        cells, step = np.divmod(cells, STEPS)
        p[:, k] = np.where(step == STEPS - 1, 0.0, 2.0 ** (-step / 2))
    return cells, p


def learn_weights(octave: np.ndarray, p: np.ndarray, times: np.ndarray, order: int, rounds: int = 50) -> np.ndarray:
    """Mixture weights of each octave by expectation-maximisation. One imagined
    token for each order keeps every weight above zero."""
    weights = np.full((OCTAVES, order + 1), 1.0 / (order + 1))
    for _ in range(rounds):
        share = weights[octave] * p
        share *= (times / np.maximum(share.sum(axis=1), 1e-300))[:, None]
        sums = np.ones_like(weights)
        np.add.at(sums, octave, share)
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _scored(order: int, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "role", "n_tokens", "n_known", "train_tokens", "base_score"]
        for batch in batches:
            score = []
            for data, n, v in zip(*(batch.column(c).to_pylist() for c in ("counts", "train_tokens", "train_types"))):
                octave, p = estimates(data, order, n, v)
                score.append(float(np.log10((weights[octave].T * p).sum(axis=0)).sum()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(score, pa.float64())], [*names, "score"])

    return run


def interpolated_scores(documents: DataFrame, role: Column, order: int = 2) -> DataFrame:
    """Score every text with a model trained on some of them.

    ``role`` tells what a document serves for: ``TRAINING`` (counts),
    ``TUNING`` (mixture weights first, then counts too) or ``SCORING``
    (nothing; held out). Returns ``doc_id``, ``role``, ``n_tokens`` (with the
    end token), ``n_known``, ``train_tokens``, ``base_score`` (add-one
    unigrams) and ``score``, both as log10 of the text's probability.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    docs = documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("block"),
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        role.cast("int").alias("role"),
    )
    asked = docs.groupBy("block").applyInArrow(_requests(order, parts), "block int, part int, keys binary, trained binary, tuned binary")
    answered = asked.groupBy("part").applyInArrow(_totals, "block int, part int, trained binary, tuned binary, tokens long, types long, kept long")
    doc_type = pa.string() if kind == "string" else {"int": pa.int32()}.get(kind, pa.int64())
    counted = cut_lineage(
        docs.groupBy("block")
        .cogroup(answered.groupBy("block"))
        .applyInArrow(
            _counted(order, parts, doc_type),
            f"doc_id {kind}, role int, n_tokens long, n_known long, train_tokens long, train_types long, "
            "kept_tokens long, base_score double, deleted binary, counts binary",
        )
    )
    evidence = (
        counted.where(F.col("deleted").isNotNull())
        .select("deleted", "kept_tokens", "train_types")
        .mapInArrow(_evidence(order), "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .collect()  # at most one row for each octave and rounded estimates
    )
    octave, p = read_cells(np.array([r.cell for r in evidence], np.int64), order)
    weights = learn_weights(octave, p, np.array([r.n for r in evidence], float), order)
    return counted.drop("deleted", "kept_tokens").mapInArrow(
        _scored(order, weights),
        f"doc_id {kind}, role int, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
