"""SentencePiece encoding and decoding for merge-type vocabularies.

Encoding keeps an agenda of adjacent symbol pairs, best score first and
leftmost among equals, and merges until no pair is a piece of the vocabulary.
Merges never cross the start of a space run, so each distinct word is encoded
once in a worker. Every new word of an Arrow batch is also encoded by the
``sentencepiece`` library; a difference stops the job.

Null texts count as empty: begin and end ids only, decoded to an empty text.
Each row is encoded on its own, repeated or not; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatframe.llm.pieces import Memo, apply_cuts, ranges
from chatframe.llm.words import flat_bytes, hash_spans, slices

SPACE_SIGN = "▁"


class Vocabulary:
    """Pieces, scores and surfaces of a SentencePiece model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.scores: dict[str, tuple[float, int]] = {}
        self.bytes: dict[int, int] = {}
        surfaces = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                surfaces.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i):
                surfaces.append(b"")
            else:
                self.scores[piece] = (-library.get_score(i), i)
                surfaces.append(piece.replace(SPACE_SIGN, " ").encode())
        if any("\n" in piece for piece in self.scores):
            raise ValueError("pieces with line breaks are not supported")
        self.sizes = np.array([len(s) for s in surfaces], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.memo = Memo(self.encode_words, np.int32)

    def encode_word(self, text: str) -> list[int]:
        """Ids of a text whose spaces are signs, by merging from the agenda."""
        symbols: list[str] = list(text)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def consider(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                both = symbols[left] + symbols[right]
                if both in self.scores:
                    heapq.heappush(agenda, (self.scores[both][0], left, right, both))

        for k in range(len(symbols) - 1):
            consider(k, k + 1)
        while agenda:
            _, left, right, both = heapq.heappop(agenda)
            if not symbols[left] or after[left] != right or symbols[left] + symbols[right] != both:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = both, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            consider(before[left], left)
            consider(left, after[left])
        ids: list[int] = []
        for symbol in filter(None, symbols):
            known = self.scores.get(symbol)
            ids.extend([known[1]] if known else (self.bytes[b] for b in symbol.encode()))
        return ids

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        texts = [w.decode() for w in words]
        ids = [self.encode_word(t.replace(" ", SPACE_SIGN)) for t in texts]
        expected = [*self.encode_word(SPACE_SIGN)]
        for own in ids:
            expected += [self.bytes[10], *own]
        if self.library.encode("\n" + "\n".join(texts)) != expected:
            raise RuntimeError("the agenda and the sentencepiece library disagree")
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with begin and end ids, and each text's number."""
        data, offsets = flat_bytes(texts)
        filled = np.diff(offsets) > 0
        # Each text starts with one more space.
        data = np.insert(data, offsets[:-1][filled], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        cuts = data == 10
        cuts[1:] |= (data[:-1] == 10) | (data[1:] == 32) & (data[:-1] != 32)
        if SPACE_SIGN.encode() in data.tobytes():  # such a text may hold sign runs of its own
            plain = np.array([SPACE_SIGN not in (t or "") for t in texts.to_pylist()])
            cuts &= np.repeat(plain, np.diff(offsets))
        begins, ends, first = apply_cuts(data, offsets, cuts)
        slots = self.memo.entries(hash_spans(data, begins, ends, lower=False), data, begins, ends)
        sums = np.concatenate([[0], np.cumsum(self.memo.sizes[slots])])[first]
        sizes = np.diff(sums) + 2
        out = np.empty(int(sizes.sum()), np.int32)
        last = np.cumsum(sizes) - 1
        inner = np.ones(len(out), bool)
        inner[last] = inner[last - sizes + 1] = False
        out[last - sizes + 1], out[last], out[inner] = self.begin, self.end, self.memo.gather(slots)
        return out, sizes

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of the texts behind the ids, and each text's size."""
        lengths = self.sizes[ids]
        data = self.surface[ranges(self.starts[ids], lengths)]
        edges = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
        filled = np.flatnonzero(np.diff(edges) > 0)
        added = filled[data[edges[filled]] == 32]  # the space that encoding put in front
        own = np.diff(edges)
        own[added] -= 1
        return np.delete(data, edges[added]), own


_vocabularies: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    if path not in _vocabularies:
        _vocabularies[path] = Vocabulary(path)
    return _vocabularies[path]


def cut_bytes(data: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    raw, edges = data.tobytes(), np.concatenate([[0], np.cumsum(sizes)]).tolist()
    return [raw[a:b] for a, b in zip(edges, edges[1:])]


def encode_and_decode(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit, with
    begin and end ids) and ``decoded``, the text that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 22):
            words = vocabulary(model)
            ids, sizes = words.encode(batch.column("text"))
            decoded, lengths = words.decode(ids, sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    pa.array(cut_bytes(ids.astype("<u4"), sizes * 4), pa.binary()),
                    pa.array(cut_bytes(decoded, lengths), pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary, decoded string")
