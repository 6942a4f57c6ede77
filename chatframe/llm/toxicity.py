"""Toxic spans by a linear-chain conditional random field.

Training has three steps on a bounded sample of labelled documents:

1. Words that toxic documents use in far more contexts than others form the
   lexicon. Contexts are counted, not occurrences, so that copies of one
   document do not make its words suspicious.
2. In toxic documents those words are the labelled tokens; a random field learns
   from the words around them how far each word, and its neighbours, can be
   trusted.
3. A logistic curve turns a document's token marginals into its score.

Scoring runs forward-backward over all words of every text. A text
without such words, empty and null ones too, gets the score of no evidence.
Each row is scored on its own; an empty table gives no rows. Labels that are
null are ignored; without any labels every score is the smoothed base rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframe.llm.words import SPACE, Words, chain, hash_spans, owners, per_text, slices, split_words

#: At most so many labelled documents and lexicon words take part in training.
SAMPLE = 12_000
LEXICON = 2_000
#: Words on either side of a lexicon word that the field learns from.
REACH = 8


class Tagger(NamedTuple):
    lexicon: np.ndarray  # sorted word hashes
    weights: np.ndarray  # toxic state's weight for other words, then for each lexicon word
    moves: np.ndarray  # weight of each step between states (clean, toxic)
    curve: np.ndarray  # score from document evidence


def letters_only(texts: pa.Array) -> Words:
    """Words of the texts without the signs around them."""
    w = split_words(texts)
    sign = np.ones(256, bool)
    sign[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
    begins, ends = w.begins.copy(), w.ends.copy()
    if not len(begins):
        return w
    letter = np.flatnonzero(~sign[w.data] & ~SPACE[w.data])
    first = np.searchsorted(letter, begins)
    last = np.searchsorted(letter, ends) - 1
    some = last >= first
    begins[some], ends[some] = letter[first[some]], letter[last[some]] + 1
    return w._replace(hashes=hash_spans(w.data, begins, ends), begins=begins, ends=ends)


def marginals(emission: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward for many chains of one length: the chance of the toxic
    state at each place, and of each pair of states summed over the places."""
    n, size = emission.shape
    step, seen = np.exp(moves), np.stack([np.ones_like(emission), np.exp(emission)], axis=2)
    ahead, back = np.empty((n, size, 2)), np.ones((n, size, 2))
    ahead[:, 0] = seen[:, 0]
    for t in range(1, size):
        ahead[:, t] = (ahead[:, t - 1] @ step) * seen[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(size - 2, -1, -1):
        back[:, t] = (back[:, t + 1] * seen[:, t + 1]) @ step.T
        back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
    node = ahead * back
    node /= node.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (seen * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return node[:, :, 1], pairs.sum(axis=(0, 1))


def running_products(links: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each matrix the product of all from its chain's first (index ``begin``)
    up to it, each scaled to a sum of one. Every pass doubles the stretch covered."""
    at, reach = np.arange(len(links)), 1
    done = np.ascontiguousarray(links.reshape(-1, 4).T)
    done /= done.sum(axis=0)
    while (more := at[at - reach >= begin]).size:
        (a, b, c, d), (e, f, g, h) = done[:, more - reach], done[:, more]
        joined = np.stack([a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h])
        done[:, more] = joined / joined.sum(axis=0)
        reach *= 2
    return done.T.reshape(-1, 2, 2)


def chances(at: np.ndarray, ids: np.ndarray, first: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward-backward over whole texts: the chance that each lexicon word is toxic.

    ``at``: places of the lexicon words, ``ids`` theirs, ``first``: where texts begin.
    All words between two of them weigh the same, so a matrix power steps over them.
    """
    if not len(at):
        return np.zeros(0)
    step, plain = np.exp(moves), np.diag([1.0, np.exp(weights[0])])
    values, sides = np.linalg.eig(step @ plain)
    main = int(np.argmax(values))
    steady = np.outer(sides[:, main], np.linalg.inv(sides)[main])
    fading, ratio = np.eye(2) - steady, values[1 - main] / values[main]

    def over(words: np.ndarray) -> np.ndarray:
        return np.maximum(steady + (ratio**words)[:, None, None] * fading, 0)

    of, here = owners(first)[at], np.arange(len(at))
    begin, end = np.searchsorted(at, first[of]), np.searchsorted(at, first[of + 1]) - 1
    opens, closes = begin == here, end == here
    links = over(np.where(opens, 0, at - np.roll(at, 1) - 1)) @ step
    before = (at - first[of])[opens]
    links[opens] = np.where((before > 0)[:, None, None], plain @ over(np.maximum(before - 1, 0)) @ step, np.eye(2))
    links *= np.stack([np.ones(len(at)), np.exp(weights[ids])], axis=1)[:, None, :]
    onward = np.roll(links, -1, axis=0)
    onward[closes] = over((first[of + 1] - 1 - at)[closes])
    ahead = running_products(links, begin).sum(axis=1)
    back = running_products(onward[::-1].transpose(0, 2, 1), len(at) - 1 - end[::-1])[::-1].sum(axis=1)
    node = ahead * back
    return node[:, 1] / node.sum(axis=1)


def train_field(ids: np.ndarray, tags: np.ndarray, words: int, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights by gradient ascent on the likelihood of the tags."""
    weights, moves = np.zeros(words + 1), np.zeros((2, 2))
    weights[0] = -4.0
    if not len(ids):
        return weights, moves
    seen = np.bincount(ids.ravel(), minlength=words + 1)
    wanted = np.bincount(ids.ravel(), weights=tags.ravel(), minlength=words + 1)
    steps = np.zeros((2, 2))
    np.add.at(steps, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
    for _ in range(rounds):
        toxic, pairs = marginals(weights[ids], moves)
        weights += 2.0 * (wanted - np.bincount(ids.ravel(), weights=toxic.ravel(), minlength=words + 1) - 0.5 * weights) / (seen + 2)
        moves += (steps - pairs - 0.5 * moves) / steps.sum()
    return weights, moves


def _around(ids: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the lexicon words, and the ids around each; other texts' words count as none."""
    at = np.flatnonzero(ids)
    near = at[:, None] + np.arange(-REACH, REACH + 1)
    inside = (near >= 0) & (near < len(ids))
    near = np.clip(near, 0, max(0, len(ids) - 1))
    return at, np.where(inside & (of[near] == of[at][:, None]), ids[near], 0) if len(at) else near


def lookup(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """1 and up for lexicon words, 0 for others."""
    if not len(lexicon):
        return np.zeros(len(hashes), np.int64)
    place = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
    return np.where(lexicon[place] == hashes, place + 1, 0)


def evidence(marginal: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text: a constant, the certainty that any word is toxic, and the surest word."""
    values = np.zeros(first[-1])
    values[words] = marginal
    any_word = np.minimum(per_text(-np.log1p(-np.minimum(values, 1 - 1e-9)), first), 20.0)
    surest = np.zeros(len(first) - 1)
    np.maximum.at(surest, owners(first)[words], marginal)
    return np.stack([np.ones(len(surest)), any_word, surest], axis=1)


def fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly regularised."""
    curve = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (y - p) - 0.1 * curve
        curve += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), slope)
    return curve


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        w = letters_only(batch.column("text"))
        near = chain(np.concatenate([[np.uint64(7)], w.hashes[:-1]]), np.append(w.hashes[1:], np.uint64(7))) if len(w.hashes) else w.hashes
        toxic = np.repeat(batch.column("toxic").to_numpy(), np.diff(w.first)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(w.hashes.view(np.int64)), pa.array(near.view(np.int64)), pa.array(toxic)], ["word", "near", "toxic"])


def find_lexicon(sample: DataFrame) -> np.ndarray:
    """Words with a significantly larger share of their contexts in toxic texts."""
    counts = (
        sample.select("text", "toxic")
        .mapInArrow(_contexts, "word long, near long, toxic int")
        .distinct()
        .groupBy("word")
        .agg(F.sum("toxic").cast("double").alias("bad"), F.count("*").cast("double").alias("n"))
    )
    total = counts.agg(F.sum("bad").alias("bad_all"), F.sum("n").alias("n_all"))
    rate = F.col("bad_all") / F.col("n_all")
    # How far the count lies above what chance gives, as a signed log-likelihood ratio.
    gain = F.col("bad") * F.log(F.col("bad") / (F.col("n") * rate)) + (F.col("n") - F.col("bad")) * F.log(
        F.greatest(F.col("n") - F.col("bad"), F.lit(0.5)) / (F.col("n") * (1 - rate))
    )
    rows = (
        counts.where("bad >= 5")
        .join(F.broadcast(total))  # one row
        .where((F.col("bad") > 3 * rate * F.col("n")) & (gain > 15))
        .orderBy(gain.desc(), "word")
        .limit(LEXICON)
        .select("word")
        .collect()
    )
    return np.sort(np.array([r.word for r in rows], np.int64).view(np.uint64))


def _sequences(lexicon: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = letters_only(batch.column("text"))
            at, near = _around(lookup(w.hashes, lexicon), owners(w.first))
            edges = np.searchsorted(at, w.first)
            rows = [near[a:b].astype(np.int32).tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.binary())], ["toxic", "near"])

    return run


def find_toxic(w: Words, tagger: Tagger) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the lexicon words, their chances, and each text's evidence."""
    ids = lookup(w.hashes, tagger.lexicon)
    at = np.flatnonzero(ids)
    marginal = chances(at, ids[at], w.first, tagger.weights, tagger.moves)
    return at, marginal, evidence(marginal, at, w.first)


def _evidence(tagger: Tagger):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seen = find_toxic(letters_only(batch.column("text")), tagger)[2]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *(pa.array(x) for x in seen.T)], ["toxic", "a", "b", "c"])

    return run


def train_tagger(documents: DataFrame, labels: DataFrame) -> Tagger:
    """Train on at most ``SAMPLE`` documents; ``labels`` has ``doc_id`` and ``toxic``."""
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE)
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    lexicon = find_lexicon(sample)
    rows = sample.select("toxic", "text").mapInArrow(_sequences(lexicon), "toxic int, near binary").collect()
    toxic = np.array([r.toxic for r in rows], np.int64)
    near = [np.frombuffer(r.near, np.int32).reshape(-1, 2 * REACH + 1) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(x) for x in near])]).astype(np.int64)
    ids = np.concatenate([*near, np.zeros((0, 2 * REACH + 1), np.int32)])
    tags = (ids > 0) & (np.repeat(toxic, np.diff(first)) == 1)[:, None]
    weights, moves = train_field(ids, tags.astype(np.int64), len(lexicon))
    tagger = Tagger(lexicon, weights, moves, np.array([-2.0, 0, 0]))
    seen = np.array(sample.select("toxic", "text").mapInArrow(_evidence(tagger), "toxic int, a double, b double, c double").collect())
    return tagger._replace(curve=fit_curve(seen[:, 1:], seen[:, 0])) if len(seen) else tagger


def score_texts(texts: pa.Array, tagger: Tagger) -> tuple[np.ndarray, list[list[dict]]]:
    """Each text's score, and its words that are more likely toxic than not."""
    w = letters_only(texts)
    at, marginal, seen = find_toxic(w, tagger)
    score = 1 / (1 + np.exp(-seen @ tagger.curve))
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    bad = at[marginal >= 0.5]
    if len(bad):
        characters = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
        of = owners(w.first)[bad]
        begin = characters[w.begins[bad]] - characters[w.offsets[of]]
        size = characters[w.ends[bad]] - characters[w.begins[bad]]
        for k, a, n, p in zip(of.tolist(), begin.tolist(), size.tolist(), marginal[marginal >= 0.5].tolist()):
            spans[k].append({"start": a, "end": a + n, "chance": p})
    return score, spans


def toxic_spans(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` (characters, end exclusive)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())]))
        for batch in slices(batches):
            score, spans = score_texts(batch.column("text"), tagger)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, score double, spans array<struct<start:long,end:long,chance:double>>"
    )
