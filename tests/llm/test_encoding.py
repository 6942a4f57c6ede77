"""Token ids, prefix counts and decoding against the libraries themselves."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from chatframe.llm import agenda, planes, prefix_counts, token_store

FOLDER = os.environ.get("TOKENIZER_DIR", "")
# Made up for these tests: texts that are easy to get wrong.
ODD = [
    None,
    "",
    " ",
    "  two  spaces ",
    "\n\n line\r\n\tbreaks \n",
    "It's we'll they'RE o'clock dogs'. 'quoted' !!'ll x'",
    "a b 　 c  d  e",
    "▁sign ▁▁ a▁b  ▁",
    "naïve café café ÀÉ Straße ΑΣ 你好，世界 🙂🙂 ﬁ",
    "x <|endoftext|> y<|endoftext|><|ENDOFTEXT|>!!<|endo",
    "word,word;(word)[3.14] 1,000*** a&&&b --- #tag @user",
    "the end\x00 of\x1f it",
    "q" * 5000 + " " * 300 + "tail",
    "The cat. the cat. THE CAT",
    "The cat. the cat. THE CAT",
]


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(FOLDER, name))


def test_word_ids_equal_the_library():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    expected = [e.ids + [2] for e in library("word_bpe_49k.json").encode_batch([t or "" for t in ODD], add_special_tokens=False)]
    for texts in (ODD, [t for t in ODD if "<|" not in (t or "")]):
        ids, sizes = token_store.encode_texts(path, pa.array(texts, pa.string()), 2)
        own = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
        assert own == [e for e, t in zip(expected, ODD) if t in texts]


def test_prefix_counts_equal_the_library_at_every_prefix():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = library("byte_bpe_50k.json")
    for texts in (ODD, [t for t in ODD if t and "<|" not in t and t.isascii()]):
        for text, steps in zip(texts, prefix_counts.prefix_steps(path, pa.array(texts, pa.string()))):
            text = text or ""
            assert len(steps) == len(text)
            ends = range(1, len(text) + 1) if len(text) < 1000 else [4, 4999, 5000, 5001, 5100, 5299, 5300, 5301, len(text)]
            expected = [len(e.ids) for e in tokenizer.encode_batch([text[:k] for k in ends], add_special_tokens=False)]
            counts = np.cumsum(steps)
            assert [int(counts[k - 1]) for k in ends] == expected, text[:60]


def test_budget_and_truncation():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    text = "Some words, and then some more of them."
    (steps,) = prefix_counts.prefix_steps(path, pa.array([text]))
    packed = planes.pack(steps)
    tokenizer = library("byte_bpe_50k.json")
    assert prefix_counts.count_prefix(packed, 10) == len(tokenizer.encode(text[:10]).ids)
    cut = prefix_counts.cut_for_budget(packed, 5)
    assert len(tokenizer.encode(text[:cut]).ids) <= 5
    assert all(len(tokenizer.encode(text[:k]).ids) > 5 for k in range(cut + 1, len(text) + 1))


def test_agenda_equals_the_library():
    words = agenda.vocabulary(os.path.join(FOLDER, "piece_bpe_32k.model"))
    ids, sizes = words.encode(pa.array(ODD, pa.string()))
    own = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    expected = [words.library.encode(t or "", add_bos=True, add_eos=True) for t in ODD]
    assert own == expected
    decoded = agenda.cut_bytes(*words.decode(ids, sizes))
    assert [d.decode() for d in decoded] == [words.library.decode(e) for e in expected]


@pytest.mark.parametrize("dtype", ["u2", "u4"])
def test_planes_round_trip(dtype):
    values = np.random.default_rng(1).integers(0, 60_000, 1001).astype(dtype)
    assert (planes.from_byte_planes(planes.byte_planes(values), dtype) == values).all()
    assert (planes.from_bit_planes(planes.bit_planes(values), len(values), dtype) == values).all()
    assert (planes.unpack(planes.pack(values), dtype) == values).all()


@pytest.mark.parametrize("bits", [False, True])
def test_store_round_trip(spark, tmp_path, bits):
    rows = [(10 - i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (3, "the same id again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    token_store.write_tokens(docs, str(tmp_path / "ids"), path, 2, bits)
    got = sorted(token_store.read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted([r[0] for r in rows], key=lambda i: (i is not None, i))
    tokenizer, at = library("word_bpe_49k.json"), 0
    texts = {}
    for i, t, _ in rows:
        texts.setdefault(i, []).append(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_tokens) == (at, len(ids)) and ids in texts[r.doc_id]
        at += len(ids)


def test_store_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_tokens(docs, str(tmp_path / "none"), os.path.join(FOLDER, "word_bpe_49k.json"), 2)
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_frames_hold_one_row_for_each_document(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id int, text string, n_tokens int")
    rows = agenda.encode_and_decode(docs, os.path.join(FOLDER, "piece_bpe_32k.model")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD)))
    counts = prefix_counts.prefix_counts(docs, os.path.join(FOLDER, "byte_bpe_50k.json")).collect()
    assert {r.doc_id: r.n_bytes for r in counts} == {i: len((t or "").encode()) for i, t in enumerate(ODD)}
    assert zlib.crc32(rows[0].ids) == zlib.crc32(np.array([1, 2], "<u4").tobytes())
