"""Importance resampling: draw the documents whose words look like a target's.

Features are single words and pairs of adjacent words, hashed into buckets. A
bucket gains where the target uses it more than the corpus does; a document's
weight is the mean gain of its features, and Gumbel noise on top of the weights
makes the highest scores a random draw in proportion to them.

The distinct words of a piece of text form an Aho-Corasick automaton. Every word
is bounded by delimiters, so it matches as a whole only, and carries its checksum
and length. One scan turns the text into those payloads; the checksum of a pair
follows from its two payloads alone, so pairs are never spelled out or stored.

Words are runs of ASCII letters and digits and of all characters outside ASCII,
with A-Z lower-cased. Null and empty texts have no features and weight 0. Repeated
rows are scored alike and drawn each on its own; documents of equal score rank by
``doc_id``, null first. An empty corpus gives no rows, an empty target equal counts
of 0 in every bucket. A share of 0 draws nothing.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframe.llm.stored import stored
from chatframe.llm.words import slices
from chatframe.operators.ordinals import global_ordinal

BUCKETS = 10_000
#: Text bytes in one automaton's reach, which bounds its size.
PIECE = 1 << 23
#: Lower-case ASCII letters, and a space for every delimiter.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Stands between two texts; no folded text holds it.
MARK = b"\1"
#: Longer words stand in the automaton under a short name.
LONG = 256
FOUND = np.dtype([("end", np.int64), ("payload", np.int64)])


def _zero_byte_tables() -> np.ndarray:
    """``tables[k]`` moves a checksum over ``2**k`` zero bytes: the results for
    each of its four bytes, to be joined by exclusive or."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0xEDB88320), crc >> 1)
    bits = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [(bits >> 8) ^ crc[bits & 255]]
    for _ in range(31):
        tables.append(_move(tables[-1], tables[-1]))
    return np.stack(tables)


def _move(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


MOVES = _zero_byte_tables()
SPACE_CRC = np.uint32(zlib.crc32(b" "))


def joined_crc(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Checksums of joined strings, from both parts' checksums and the right one's size."""
    out = left.copy()
    for k in range(int(sizes.max(initial=0)).bit_length()):
        at = np.flatnonzero(sizes >> k & 1)
        out[at] = _move(out[at], MOVES[k])
    return out ^ right


def scan_words(text: bytes) -> np.ndarray:
    """Checksum and size in one number for each word of a folded text that begins
    and ends with a delimiter; 0 for each ``MARK``."""
    words = set(text.split())
    names = {word: b"\2%d" % k for k, word in enumerate(w for w in words if len(w) > LONG)}
    if names:
        text = re.sub(rb"[^ ]{%d,}" % (LONG + 1), lambda found: names[found[0]], text)
    automaton = ahocorasick.Automaton()
    for word in words:
        payload = 0 if word == MARK else len(word) << 32 | zlib.crc32(word)
        automaton.add_word(f" {names.get(word, word).decode('latin-1')} ", payload)
    automaton.make_automaton()
    return np.fromiter(automaton.iter(text.decode("latin-1")), FOUND)["payload"]


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features, text after text; each text's first feature (and
    the number of features at the end); each text's number of words."""
    raw = [(t or b"").translate(FOLD) for t in texts.cast(pa.large_binary()).to_pylist()]
    found = scan_words(b" %b " % b" ".join(part for t in raw for part in (t, MARK)))
    words = np.diff(np.flatnonzero(found == 0), prepend=-1) - 1
    found = found[found > 0]
    crc, size = (found & 0xFFFFFFFF).astype(np.uint32), found >> 32
    of = np.repeat(np.arange(len(raw)), words)
    next_to = np.flatnonzero(of[1:] == of[:-1])
    one = np.ones(len(next_to), np.int64)
    spaced = joined_crc(crc[next_to], np.full(len(next_to), SPACE_CRC), one)
    keys = np.concatenate([crc, joined_crc(spaced, crc[next_to + 1], size[next_to + 1])]) % np.uint32(BUCKETS)
    order = np.argsort(np.concatenate([of, of[next_to]]), kind="stable")
    return keys[order].astype(np.uint16), np.concatenate([[0], np.cumsum(np.maximum(0, 2 * words - 1))]), words


def hashed_features(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``buckets`` (two bytes for each feature)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=PIECE):
            keys, first, words = text_features(batch.column("text"))
            rows = [keys[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(rows, pa.binary())], ["doc_id", "n_words", "buckets"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, buckets binary")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of a batch, and each row's first one with the end."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint16), np.concatenate([[0], np.cumsum([len(r) // 2 for r in rows])]).astype(np.int64)


def count_buckets(features: DataFrame) -> np.ndarray:
    """How often each bucket occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            seen += np.bincount(_flat(batch.column("buckets"))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(seen)], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    rows = features.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # one row for each bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs], np.int64)


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace ``buckets`` by ``n_features`` and ``weight``, their mean gain rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first = _flat(batch.column("buckets"))
            sums, n = np.concatenate([[0], np.cumsum(gains[keys])]), np.diff(first)
            weight = (sums[first[1:]] - sums[first[:-1]]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(n), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"]
            )

    kind = features.schema["doc_id"].dataType.simpleString()
    return features.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Weigh every document against ``target`` (``text``) and draw ``percent`` of
    those with ``least_words`` or more, without replacement.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (from 1 by falling score; null where a document was not drawn).
    """
    features = stored(hashed_features(documents), "word-buckets")
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"))
    weighed = weigh(features, bucket_gains(count_buckets(features), count_buckets(wanted)))

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(draw))))
    able = F.col("n_words") >= least_words
    ranked = global_ordinal(scored.where(able), [F.col("score").desc(), F.col("doc_id").asc()], "rank")
    taken = ranked.agg(F.floor(F.count("*") * percent / 100)).first()[0]
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= taken, F.col("rank")))
    return drawn.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
