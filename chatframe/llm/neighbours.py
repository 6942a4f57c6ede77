"""Quality votes of the nearest labelled documents.

A bounded sample of labelled documents is placed in a latent space: TF-IDF of
words, word shapes and repetitions, reduced by a randomised singular value
decomposition. The labelled vectors travel to every task. Each document is
compared with all of them, in blocks of exact cosine products, and its nearest
neighbours vote, the closer the more.

Null texts count as empty. Each row is scored on its own, repeated ones alike; an
empty table gives no rows. Null labels are ignored, repeated ones count as bad if
any is; without labels every score is one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframe.llm.decontaminate import randomised_axes
from chatframe.llm.stored import stored
from chatframe.llm.words import chain, owners, slices, split_words

#: At most so many labelled documents are neighbours.
SAMPLE = 6_000
#: Terms are hashed into so many columns, and reduced to so many.
WIDTH, RANK = 4_096, 64
#: Neighbours that vote, and how fast a vote falls with distance.
VOTERS, SHARPNESS = 15, 8
#: Documents compared at once.
BLOCK = 256

#: What a byte adds to a word's shape: digit, capital, small letter, or the sign itself.
KINDS = np.arange(256, dtype=np.uint64)
KINDS[48:58], KINDS[65:91], KINDS[97:123], KINDS[128:] = 1, 2, 3, 3


class Neighbours(NamedTuple):
    weights: np.ndarray  # inverse document frequency of each column
    axes: np.ndarray  # each column in the latent space
    places: np.ndarray  # labelled documents there, of length 1
    labels: np.ndarray


def count_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """How often each text has each term, for a block of texts at a time: its words,
    their shapes (first, second and last sign) and whether one repeats the last."""
    w = split_words(texts)
    of = owners(w.first)
    second = np.minimum(w.begins + 1, w.ends - 1)
    shapes = chain(KINDS[w.data[w.begins]] << np.uint64(8) | KINDS[w.data[second]], KINDS[w.data[w.ends - 1]])
    again = np.flatnonzero((w.hashes[1:] == w.hashes[:-1]) & (of[1:] == of[:-1])) + 1
    width = np.uint64(WIDTH - 1)
    for low in range(0, len(texts), BLOCK):
        high = min(low + BLOCK, len(texts))
        a, b = w.first[low], w.first[high]
        row = (of[a:b] - low) * WIDTH
        repeats = of[again[np.searchsorted(again, a) : np.searchsorted(again, b)]] - low
        cells = [row + (1 + w.hashes[a:b] % width).astype(np.int64), row + (1 + shapes[a:b] % width).astype(np.int64), repeats * WIDTH]
        yield np.bincount(np.concatenate(cells), minlength=(high - low) * WIDTH).reshape(-1, WIDTH).astype(np.float32)


def _length_one(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def place(counts: np.ndarray, weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Documents in the latent space, of length 1 (0 for those without words)."""
    return _length_one((np.sqrt(counts) * weights) @ axes)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [r for counts in count_terms(batch.column("text")) for r in counts]
        terms = [np.flatnonzero(r).astype(np.int32) for r in rows]
        sizes = [np.sqrt(r[t]) for r, t in zip(rows, terms)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(terms, pa.list_(pa.int32())), pa.array(sizes, pa.list_(pa.float32()))], ["label", "terms", "weights"]
        )


def fit_neighbours(documents: DataFrame, labels: DataFrame) -> Neighbours:
    """Place at most ``SAMPLE`` documents with a ``label`` (0 or 1, by ``doc_id``)."""
    chosen = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE)
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    rows = stored(sample.mapInArrow(_terms, "label int, terms array<int>, weights array<float>").limit(SAMPLE), "labelled-terms")
    seen = np.zeros(WIDTH)
    for r in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each column
        seen[r.term] = r["count"]
    total = rows.count()
    weights = np.log1p((total + 1) / (seen + 1)).astype(np.float32)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, sizes = batch.column("terms"), batch.column("weights").flatten().to_numpy()
            weighted = pa.ListArray.from_arrays(terms.offsets, pa.array(sizes * weights[terms.flatten().to_numpy()]))
            yield pa.RecordBatch.from_arrays([terms, weighted], ["terms", "weights"])

    weighted = rows.select("terms", "weights").mapInArrow(weigh, "terms array<int>, weights array<float>")
    axes = randomised_axes(weighted.coalesce(8), WIDTH, RANK)
    places, voted = np.zeros((total, RANK), np.float32), np.zeros(total, np.float32)
    for k, r in enumerate(rows.toLocalIterator()):
        places[k] = (np.array(r.weights, np.float32) * weights[r.terms]) @ axes[r.terms] if r.terms else 0
        voted[k] = r.label
    return Neighbours(weights, axes, _length_one(places), voted)


def vote(places: np.ndarray, known: Neighbours) -> tuple[np.ndarray, np.ndarray]:
    """Each document's score, and the cosine of its nearest neighbour."""
    if not len(known.labels):
        return np.full(len(places), 0.5), np.zeros(len(places))
    near = places @ known.places.T
    voters = min(VOTERS, near.shape[1])
    at = np.argpartition(near, -voters, axis=1)[:, -voters:]
    cosine = np.clip(np.take_along_axis(near, at, axis=1), 0, 1).astype(np.float64)
    weight = cosine**SHARPNESS
    base = float(known.labels.mean())
    return ((weight * known.labels[at]).sum(axis=1) + 0.01 * base) / (weight.sum(axis=1) + 0.01), cosine.max(axis=1)


def neighbour_scores(documents: DataFrame, known: Neighbours) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``nearest``, the best cosine."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            votes = [vote(place(c, known.weights, known.axes), known) for c in count_terms(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(np.concatenate(v)) for v in zip(*votes))], ["doc_id", "score", "nearest"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, nearest double")
