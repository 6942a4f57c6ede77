"""Quality rules as a ledger of bits.

Each rule is evaluated once for every document. The ledger keeps the
measurements and one bit for each failed rule, so that a new policy (a set of
rules that matter) or an ablation (what one rule alone removes) needs no text
again: both are bitwise operations on one integer column.

Nulls count as empty texts. Empty texts fail ``too_few_words`` only. Repeated
rows are judged alike, each on its own; an empty table gives an empty ledger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframe.llm.words import chain, hash_spans, mix, owners, per_text, slices, split_words, windows

#: Bit of each rule, by position.
RULES = [
    "too_few_words",
    "repeated_phrases",
    "many_symbols",
    "repeated_lines",
    "odd_word_length",
    "shouting",
    "few_distinct_words",
    "few_letters",
]
#: A policy names the rules that reject a document.
POLICIES = {
    "v1": ["too_few_words", "repeated_phrases"],
    "v2": RULES,
}
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_upper long, n_letters long, n_distinct long, n_lines long"
)
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LETTER = UPPER.copy()
LETTER[97:123] = True
LETTER[192:] = True  # the first byte of each character outside ASCII


def _count(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs twice or more, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    before[order[1:]] = same
    return twice, before


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text."""
    w = split_words(texts, lower=False)
    of, n = owners(w.first), len(texts)
    own = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    lengths = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80, dtype=np.int64)])

    covered = np.zeros(len(of), bool)
    if len(of) > 2:
        inside = of[2:] == of[:-2]
        at = np.flatnonzero(inside)
        twice, _ = _repeated(chain(own[of[at]], windows(w.hashes, 3)[at]))
        for k in range(3):
            covered[at[twice] + k] = True
    _, seen = _repeated(chain(own[of], w.hashes))

    breaks = np.flatnonzero(w.data == 10)
    begins = np.union1d(w.offsets[:-1], breaks + 1)
    begins = begins[begins < len(w.data)]
    ends = np.append(begins[1:], len(w.data))
    if len(breaks):
        ends -= np.isin(ends - 1, breaks, assume_unique=True)
    first = np.searchsorted(w.begins, begins)
    filled = (first < len(w.begins)) & (np.append(w.begins, 0)[first] < ends)
    begins, ends = begins[filled], ends[filled]
    line_of = np.searchsorted(w.offsets, begins, side="right") - 1
    _, dup = _repeated(chain(own[line_of], hash_spans(w.data, begins, ends, lower=False)))
    return {
        "n_words": np.diff(w.first),
        "word_chars": per_text(lengths[w.ends] - lengths[w.begins], w.first),
        "n_symbols": _count(SYMBOLS[w.data], w.offsets),
        "n_dup_lines": np.bincount(line_of[dup], minlength=n),
        "n_repeat_words": per_text(covered, w.first),
        "n_upper": _count(UPPER[w.data], w.offsets),
        "n_letters": _count(LETTER[w.data], w.offsets),
        "n_distinct": per_text(~seen, w.first),
        "n_lines": np.bincount(line_of, minlength=n),
    }


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of each whole text, in one pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = measure_texts(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v.astype(np.int64)) for v in found.values())],
                ["doc_id", *found],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {MEASURES}")


def failures(c: Callable) -> list:
    """The condition of each rule of ``RULES``; ``c`` gives a measurement by
    name, as a column or as an array."""
    enough = c("n_words") > 0
    return [
        c("n_words") < 50,
        100 * c("n_repeat_words") > 50 * c("n_words"),
        enough & (10 * c("n_symbols") > 3 * c("n_words")),
        2 * c("n_dup_lines") > c("n_lines"),
        enough & ((c("word_chars") < 2 * c("n_words")) | (c("word_chars") > 20 * c("n_words"))),
        (c("n_letters") > 0) & (10 * c("n_upper") > 6 * c("n_letters")),
        # A tenth of the words, but only some root of their number in longer texts, which repeat more.
        (c("n_words") >= 50) & (10 * c("n_distinct") < c("n_words")) & (c("n_distinct") * c("n_distinct") < 2 * c("n_words")),
        enough & (2 * c("n_letters") < c("word_chars")),
    ]


def quality_ledger(documents: DataFrame) -> DataFrame:
    """Measurements and ``fail_bits`` (bit ``i`` set: ``RULES[i]`` failed)."""
    bits = F.lit(0).cast("long")
    for i, failed in enumerate(failures(F.col)):
        bits = bits.bitwiseOR(F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measure(documents).withColumn("fail_bits", bits)


def policy_mask(policy: str) -> int:
    return sum(1 << RULES.index(rule) for rule in POLICIES[policy])


def passes(policy: str):
    """Whether a ledger row passes a policy."""
    return F.col("fail_bits").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def keep_passing(documents: DataFrame, policy: str) -> DataFrame:
    """The documents that pass a policy, all columns unchanged."""
    enforced = [RULES.index(rule) for rule in POLICIES[policy]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            failed = failures(measure_texts(batch.column("text")).__getitem__)
            yield batch.filter(pa.array(~np.any([failed[k] for k in enforced], axis=0)))

    return documents.mapInArrow(run, documents.schema)


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: the documents that fail it, and those that
    only this rule rejects and that would stay without it."""
    enforced = F.col("fail_bits").bitwiseAND(F.lit(policy_mask(policy)).cast("long"))
    counts = ledger.groupBy(enforced.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]])
    return (
        counts.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule"),
        )
    )
