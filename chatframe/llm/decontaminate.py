"""Benchmark passages in documents, paraphrases included.

Documents are read in overlapping windows of words, and benchmark items are cut
into passages no longer than a window. A window and a passage are compared as
TF-IDF vectors in a latent space, which a randomised singular value decomposition
of the passages gives. Where a window is near a passage, or holds much of it, the
whole item is compared: the longest common subsequence of words, within a stretch
not much longer than the item, and a check of its last words (where answers stand)
decide. An item of a few words must stand there word for word, and be too unlikely
to stand there by chance; common phrases such as "who was he" prove nothing. Every
word keeps some weight, so an item is found however often it was copied.

Only the benchmark travels to the tasks, in groups of bounded size (or of one item
that is longer); every further group means one more pass over the documents. Items and texts that are
null or have no words match nothing. Repeated rows are judged alike; an empty
table or benchmark gives no findings and keeps every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframe.llm.words import Words, slices, split_words

#: Benchmark passages searched for in one pass.
GROUP = 2_000
#: A window is two chunks of so many words; the next window starts a chunk later.
CHUNK = 32
#: Every passage keeps this share of its length in the latent space.
KEPT = 0.9
#: Least cosine of a candidate, or least share of a passage's weight in it (rarer
#: words of other passages lower the cosine of a much copied one); least share of an item's words, in order, of a
#: finding; the share from which the wording alone decides; and the last words
#: of an item that a paraphrase must contain by half.
NEAR, HELD, COMMON_WORDS, VERBATIM, ANSWER = 0.3, 0.4, 0.6, 0.85, 8
WORDS_AT_ONCE = 50_000
#: Items with fewer words are looked for word for word.
SHORT = 12
#: A longer item's words must lie within this many times its length.
STRETCH = 1.5
#: How much rarer than once in the corpus (as a logarithm) a short item must be by
#: chance, and what each word adds to its rarity in a chunk.
SURPRISE, PER_WORD = 5.0, 2.0


class Space(NamedTuple):
    terms: np.ndarray  # sorted word hashes
    maybe: np.ndarray  # quick test for a term by the hash's low bits
    weights: np.ndarray  # inverse document frequency, above 0 for every term
    axes: np.ndarray  # each weighted term in the latent space
    passages: np.ndarray  # each passage in the latent space, of length 1 before it was projected
    lengths: np.ndarray  # each passage's length before that
    items: np.ndarray  # the item that each passage belongs to
    telling: np.ndarray  # whether each item's exact words are unlikely by chance
    wordings: list[np.ndarray]
    ids: list


LOW = np.uint64((1 << 18) - 1)


def find_terms(hashes: np.ndarray, terms: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are terms, and which ones."""
    at = np.flatnonzero(maybe[(hashes & LOW).astype(np.int64)])
    place = np.minimum(np.searchsorted(terms, hashes[at]), len(terms) - 1)
    same = terms[place] == hashes[at]
    return at[same], place[same]


def _quick(terms: np.ndarray) -> np.ndarray:
    maybe = np.zeros(int(LOW) + 1, bool)
    maybe[(terms & LOW).astype(np.int64)] = True
    return maybe


def chunks(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chunk, and each text's first chunk; every text has one at least."""
    sizes = np.diff(w.first)
    first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-sizes // CHUNK)))])
    within = np.arange(w.first[-1]) - np.repeat(w.first[:-1], sizes)
    return np.repeat(first[:-1], sizes) + within // CHUNK, first


def count_chunks(documents: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many chunks of the corpus each term occurs, and all chunks."""
    maybe = _quick(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(terms) + 1, np.int64)
        for batch in slices(batches):
            w = split_words(batch.column("text"))
            chunk, first = chunks(w)
            at, term = find_terms(w.hashes, terms, maybe)
            pairs = np.unique(chunk[at] * len(terms) + term)
            seen[:-1] += np.bincount(pairs % len(terms), minlength=len(terms))
            seen[-1] += first[-1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["term", "n"])

    rows = documents.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(terms) + 1, np.int64)
    for r in rows:  # one row for each benchmark term
        counts[r.term] = r.n
    return counts[:-1], int(counts[-1])


def randomised_axes(passages: DataFrame, width: int, rank: int, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of the matrix whose sparse rows are
    ``terms array<int>, weights array<float>``. Each round is one distributed
    product with the matrix and its transpose."""
    basis = np.random.default_rng(3).normal(size=(width, min(width, rank + 16))).astype(np.float32)

    def product(basis: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for terms, weights in zip(batch.column("terms").to_pylist(), batch.column("weights").to_pylist()):
                    row = np.array(weights, np.float32)
                    total[terms] += np.outer(row, row @ basis[terms])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

        out = np.zeros_like(basis)
        for r in passages.mapInArrow(run, "part binary").toLocalIterator():
            out += np.frombuffer(r.part, np.float32).reshape(basis.shape)
        return out

    for _ in range(rounds):
        basis = np.linalg.qr(product(basis))[0].astype(np.float32)
    small = basis.T @ product(basis)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return (basis @ turn[:, np.argsort(-values)])[:, :rank]


def cut_passages(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages of even size, at most a window long: each one's item, and the
    word where it begins, with the number of words at the end."""
    sizes = np.diff(first)
    parts = np.maximum(1, -(-sizes // (2 * CHUNK)))
    item = np.repeat(np.arange(len(sizes)), parts)
    number = np.arange(len(item)) - np.repeat(np.cumsum(parts) - parts, parts)
    return item, np.append(first[item] + number * sizes[item] // parts[item], first[-1])


def latent_space(documents: DataFrame, items: list) -> Space | None:
    """Fit the space for one group of items (``item_id``, ``text``)."""
    w = split_words(pa.array([r.text for r in items], pa.string()))
    if not len(w.hashes):
        return None
    terms, term = np.unique(w.hashes, return_inverse=True)
    seen, total = count_chunks(documents, terms)
    weights = np.log1p((total + 1) / (seen + 1)).astype(np.float32)
    item, begins = cut_passages(w.first)
    rows, lengths = [], []
    for a, b in zip(begins, begins[1:]):
        own = np.unique(term[a:b])
        lengths.append(max(float(np.linalg.norm(weights[own])), 1e-9))
        rows.append((own, weights[own] / lengths[-1]))
    spark = documents.sparkSession
    passages = spark.createDataFrame([(t.tolist(), v.tolist()) for t, v in rows], "terms array<int>, weights array<float>").repartition(4)
    axes = randomised_axes(passages, len(terms), len(rows))
    placed = np.array([v @ axes[t] if len(t) else np.zeros(axes.shape[1]) for t, v in rows], np.float32)
    kept = np.sqrt(np.cumsum(placed**2, axis=1))
    filled = np.array([len(t) > 0 for t, _ in rows])
    enough = (kept[filled] >= KEPT * kept[filled][:, -1:]).all(axis=0) if filled.any() else np.ones(1, bool)
    rank = int(np.argmax(enough)) + 1
    wordings = [w.hashes[a:b] for a, b in zip(w.first, w.first[1:])]
    rarity = np.array([weights[term[a:b]].sum() + PER_WORD * (b - a) for a, b in zip(w.first, w.first[1:])])
    return Space(
        terms,
        _quick(terms),
        weights,
        axes[:, :rank] * weights[:, None],
        placed[:, :rank],
        np.array(lengths, np.float32),
        item,
        rarity >= np.log(CHUNK * (total + 1)) + SURPRISE,
        wordings,
        [r.item_id for r in items],
    )


def near_windows(w: Words, space: Space) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, item and cosine of every window near a passage or holding much of it."""
    chunk, first = chunks(w)
    at, term = find_terms(w.hashes, space.terms, space.maybe)
    pairs = np.unique(chunk[at] * len(space.terms) + term)
    chunk_of, term = np.divmod(pairs, len(space.terms))
    edges = np.searchsorted(chunk_of, np.arange(first[-1] + 1))
    last = np.zeros(first[-1], bool)
    last[first[1:] - 1] = True
    found, low = [], 0
    while low < first[-1]:
        high = max(low + 1, int(np.searchsorted(edges, edges[low] + WORDS_AT_ONCE, side="right")) - 1)
        upto = min(high + 1, int(first[-1]))  # one more chunk completes the last window
        sums = np.zeros((upto - low, space.axes.shape[1]), np.float32)
        length = np.zeros(upto - low, np.float32)
        sizes, starts = np.diff(edges[low : upto + 1]), edges[low:upto]
        for k in range(int(sizes.max(initial=0))):  # every chunk's k-th term at once
            rows = np.flatnonzero(sizes > k)
            terms = term[starts[rows] + k]
            sums[rows] += space.axes[terms]
            length[rows] += space.weights[terms] ** 2
        joined = np.flatnonzero(~last[low : upto - 1])  # chunks with a next one in their text
        sums[joined] += sums[joined + 1]
        length[joined] += length[joined + 1]
        shared = sums[: high - low] @ space.passages.T
        cosine = shared / np.sqrt(np.maximum(length[: high - low, None], 1e-9))
        window, passage = np.nonzero((cosine >= NEAR) | (shared >= HELD * space.lengths))
        found.append((window + low, space.items[passage], cosine[window, passage]))
        low = high
    window, item, cosine = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    text = np.searchsorted(first, window, side="right") - 1
    return text, w.first[text] + (window - first[text]) * CHUNK, item, cosine


def common_words(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    free = full
    for word in words.tolist():
        hit = free & places.get(word, 0)
        free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


def in_a_row(item: np.ndarray, words: np.ndarray) -> bool:
    """Whether the words hold the item without a gap."""
    begins = np.flatnonzero(words[: len(words) - len(item) + 1] == item[0]) if len(words) >= len(item) else []
    return any((words[k : k + len(item)] == item).all() for k in begins)


def compare(item: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """The best stretch's share of the item's words, in order, and of its last words."""
    size, step = int(STRETCH * len(item)), max(1, len(item) // 4)
    best = (common_words(item, words) / len(item), 1.0)
    if best[0] < COMMON_WORDS:
        return best
    found = []
    for begin in range(0, max(1, len(words) - size + step), step):
        part = words[begin : begin + size]
        found.append((common_words(item, part) / len(item), float(np.isin(item[-ANSWER:], part).mean())))
    return max(found)


def stretches(w: Words, space: Space) -> Iterator[tuple[int, int, int, int, float]]:
    """Text, item, first words of the first and last window, and best cosine of
    near windows that lie within half the item's length, which are compared once."""
    text, begin, item, cosine = near_windows(w, space)
    order = np.lexsort((begin, item, text))
    last: tuple | None = None
    for t, i, b, c in zip(*(x[order].tolist() for x in (text, item, begin, cosine))):
        if last and last[:2] == (t, i) and (b == last[3] or 2 * (b - last[2]) < len(space.wordings[i])):
            last = (t, i, last[2], b, max(last[4], c))
            continue
        if last:
            yield last
        last = (t, i, b, b, c)
    if last:
        yield last


def find_leaks(texts: pa.Array, space: Space) -> dict[tuple[int, int], tuple[float, float, float]]:
    """By text and item: cosine, share of the item's words in order, share of its last words."""
    w = split_words(texts)
    leaks: dict[tuple[int, int], tuple[float, float, float]] = {}
    if not len(w.hashes):
        return leaks
    for text, item, begin, end, cosine in stretches(w, space):
        wording = space.wordings[item]
        around = w.hashes[max(w.first[text], begin - len(wording)) : min(w.first[text + 1], end + 2 * CHUNK + len(wording))]
        if len(wording) < SHORT:
            share, answer = (1.0, 1.0) if space.telling[item] and in_a_row(wording, around) else (0.0, 0.0)
        else:
            share, answer = compare(wording, around)
        if share >= VERBATIM or share >= COMMON_WORDS and answer >= 0.5:
            leaks[text, item] = max(leaks.get((text, item), (0, 0, 0)), (share, answer, cosine))
    return leaks


def _groups(benchmark: DataFrame) -> Iterator[list]:
    """The items in groups, read one after the other."""
    group: list = []
    size = 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        own = max(1, -(-len((row.text or "").encode().split()) // (2 * CHUNK)))
        if group and size + own > GROUP:
            yield group
            group, size = [], 0
        group.append(row)
        size += own
    if group:
        yield group


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item found in it: ``doc_id``, ``item_id``,
    ``shared`` and ``answer`` (shares of the item's words and last words) and ``cosine``."""
    kind, item_kind = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id {item_kind}, shared double, answer double, cosine double"
    found = documents.sparkSession.createDataFrame([], schema)

    def search(space: Space):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                leaks = find_leaks(batch.column("text"), space)
                docs = batch.column("doc_id").take(pa.array([t for t, _ in leaks], pa.int64()))
                shares = [pa.array([v[k] for v in leaks.values()], pa.float64()) for k in range(3)]
                yield pa.RecordBatch.from_arrays([docs, pa.array([space.ids[i] for _, i in leaks]).cast(item_type), *shares], names)

        return run

    names = ["doc_id", "item_id", "shared", "answer", "cosine"]
    item_type = pa.string() if item_kind == "string" else pa.int32() if item_kind == "int" else pa.int64()
    for items in _groups(benchmark):
        if space := latent_space(documents, items):
            found = found.unionByName(documents.select("doc_id", "text").mapInArrow(search(space), schema))
    return found


def drop_leaking(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark item."""

    def search(space: Space):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[text for text, _ in find_leaks(batch.column("text"), space)]] = False
                yield batch.filter(pa.array(clean))

        return run

    kept = documents
    for items in _groups(benchmark):
        if space := latent_space(documents, items):
            kept = kept.mapInArrow(search(space), documents.schema)
    return kept
