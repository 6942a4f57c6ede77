"""Exact token counts of every prefix of every text.

For byte-pair encoding, the last token of a prefix and the encoding of what
comes before it determine each other. So the counts of all prefixes follow
from left to right: the last token of a prefix is the one that may stand after
the last token of the shorter prefix, and the count is one more. Each distinct
word goes through this table once; a text's table is the sum along its words.

Stored are the differences between neighbouring prefixes, a byte each before
compression. They answer how many tokens a text has, how many a truncated text
would have, and where to cut for a budget, without encoding again.

Null texts count as empty and have no tokens. Each row is counted on its own,
repeated or not; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatframe.llm.pieces import Memo, apply_cuts, sign_cuts, space_cuts
from chatframe.llm.planes import pack, unpack
from chatframe.llm.words import flat_bytes, hash_spans, slices

CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
#: White space that a text rarely holds; a text that does is counted as one piece.
RARE_SPACE = [chr(c) for c in range(28, 0x3001) if chr(c).isspace() and c != 32]
GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")


#: Prefixes up to this length are kept, as many words begin alike.
SHARED = 12
#: The alphabet of byte-level vocabularies: visible bytes are their own Latin-1
#: characters, the others follow from 256 on.
_SEEN = [*range(33, 127), *range(161, 173), *range(174, 256)]
SYMBOLS = {b: b for b in _SEEN} | {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(_SEEN)))}


class PrefixTable:
    """Counts of all prefixes of a string under one byte-level tokenizer."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special_strings = re.compile("|".join(re.escape(s) for s in sorted(self.special, key=len, reverse=True)))
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, str]] = {}  # count and last token by prefix

    def may_follow(self, left: str, right: str) -> bool:
        """Whether encoding both together keeps the border between them."""
        known = self.adjacent.get((left, right))
        if known is None:
            if len(self.adjacent) > 2_000_000:
                self.adjacent.clear()
            known = self.adjacent[left, right] = [t.value for t in self.tokenizer.model.tokenize(left + right)] == [left, right]
        return known

    def word(self, symbols: str) -> list[int]:
        """Counts after each byte of a word, given in the vocabulary's alphabet."""
        counts, last, vocabulary, adjacent, known = [0], [""], self.vocabulary, self.adjacent, self.known
        if len(known) > 1_000_000:
            known.clear()
        for end in range(1, len(symbols) + 1):
            state = known.get(symbols[:end]) if end <= SHARED else None
            if state is None:
                for begin in range(max(0, end - self.longest), end):
                    token = symbols[begin:end]
                    if token in vocabulary:
                        fits = not begin or adjacent.get((last[begin], token))
                        if fits or fits is None and self.may_follow(last[begin], token):
                            break
                state = counts[begin] + 1, token
                if end <= SHARED:
                    known[symbols[:end]] = state
            counts.append(state[0])
            last.append(state[1])
        return counts[1:]

    def counts(self, text: str) -> np.ndarray:
        """Counts after each character of a piece. A special string is one token
        once it is complete, and plain text up to its last character."""
        if not any(s in text for s in self.special):
            return self.plain_counts(text)
        out, before, at = [], 0, 0
        for found in self.special_strings.finditer(text):
            own = self.plain_counts(text[at : found.end() - 1])
            out += [own + before, np.array([before + 1 + (own[found.start() - at - 1] if found.start() > at else 0)])]
            before, at = int(out[-1][0]), found.end()
        return np.concatenate([*out, self.plain_counts(text[at:]) + before])

    def plain_counts(self, text: str) -> np.ndarray:
        """Counts after each character of a text without special strings."""
        if not text:
            return np.zeros(0, np.int64)
        out, before = [], 0
        for symbols, (begin, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            own = self.word(symbols)
            if text[begin:end] in CONTRACTIONS:
                own[1:-1] = [k + 2 for k in range(len(own) - 2)]  # an unfinished one falls apart
            out.extend(before + k for k in own)
            before += own[-1]
        ends = np.flatnonzero((np.frombuffer(text.encode() + b" ", np.uint8) & 0xC0) != 0x80)[1:] - 1
        counts = np.array(out, np.int64)[ends]
        for gap in GAP.finditer(text):  # a prefix that ends within white space has it in one piece
            begin, end = gap.span()
            (symbols, _), *_ = self.tokenizer.pre_tokenizer.pre_tokenize_str(gap[0])
            sizes = np.cumsum([len(c.encode()) for c in gap[0]])
            counts[begin:end] = (counts[begin - 1] if begin else 0) + np.array(self.word(symbols))[sizes - 1]
        return counts

    def steps(self, piece: bytes) -> list[int]:
        """How the count changes with each character of a piece."""
        text = piece.decode()
        if (text[1:] if text[:1] == " " else text).isalpha():  # most pieces are one plain word
            counts = self.word(piece.decode("latin-1").translate(SYMBOLS))
            if len(counts) > len(text):
                counts = [n for n, after in zip(counts, piece[1:] + b" ") if after & 0xC0 != 0x80]
        else:
            counts = self.counts(text).tolist()
        return [n - before for before, n in zip([0, *counts], counts)]


_memos: dict[str, tuple[PrefixTable, Memo]] = {}


def _table(path: str) -> tuple[PrefixTable, Memo]:
    if path not in _memos:
        table = PrefixTable(path)
        _memos[path] = table, Memo(lambda pieces: [table.steps(p) for p in pieces], np.int16)
    return _memos[path]


def prefix_steps(path: str, texts: pa.Array) -> list[np.ndarray]:
    """For each text, how the count changes with each further character."""
    table, memo = _table(path)
    data, offsets = flat_bytes(texts)
    raw = data.tobytes()
    whole = any(c.encode() in raw for c in RARE_SPACE) or any(s.encode() in raw for s in table.special)
    cuts = space_cuts(data) | sign_cuts(data)
    if whole:
        ordinary = [not any(c in (text or "") for c in [*RARE_SPACE, *table.special]) for text in texts.to_pylist()]
        cuts &= np.repeat(ordinary, np.diff(offsets))
    begins, ends, first = apply_cuts(data, offsets, cuts)
    slots = memo.entries(hash_spans(data, begins, ends, lower=False), data, begins, ends)
    sums = np.concatenate([[0], np.cumsum(memo.sizes[slots])])[first]
    return np.split(memo.gather(slots), sums[1:-1])


def prefix_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``steps``, the packed
    differences that ``count_prefix`` and ``cut_for_budget`` read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 22):
            texts = batch.column("text")
            steps = prefix_steps(tokenizer, texts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(flat_bytes(texts)[1])),
                    pa.array([int(s.sum()) for s in steps], pa.int64()),
                    pa.array([pack(s) for s in steps], pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "steps"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, steps binary")


def count_prefix(steps: bytes, characters: int) -> int:
    """Tokens of the text cut after so many characters."""
    return int(unpack(steps, np.int16)[:characters].sum())


def cut_for_budget(steps: bytes, tokens: int) -> int:
    """The most characters whose encoding takes at most so many tokens."""
    counts = np.concatenate([[0], np.cumsum(unpack(steps, np.int16), dtype=np.int64)])
    return int(np.flatnonzero(counts <= tokens)[-1])
