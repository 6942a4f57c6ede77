"""Token ids on disk as compressed planes.

``write_tokens`` encodes documents in ascending ``doc_id`` order. The ids of a
segment (a run of whole documents) are cut into blocks of fixed size; each
block is transposed into byte or bit planes, and each plane is a zstandard
frame of its own. Segments are rows of a Parquet table beside their index
(document ids and lengths, position in the shard), so any store that Spark can
read and write will do, and a reader can fetch the index alone.

Null texts count as empty and hold the end id only. Rows with a null
``doc_id`` come first; repeated ids keep a stable order by text. An empty
table makes an empty store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chatframe.llm.pieces import Memo, apply_cuts, sign_cuts
from chatframe.llm.planes import bit_planes, byte_planes, from_bit_planes, from_byte_planes
from chatframe.llm.words import SPACE, flat_bytes, hash_spans, slices

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
SEGMENT = (
    "shard int, segment int, shard_start long, n_ids long, width int, bits boolean, "
    "doc_ids array<long>, doc_sizes array<long>, blocks array<array<binary>>"
)
_memos: dict[str, Memo] = {}


def word_memo(path: str) -> Memo:
    """The ids of words by a tokenizer file that ignores white space."""
    if path not in _memos:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        def make(words: list[bytes]) -> list[list[int]]:
            texts = [w.decode() for w in words]
            return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        _memos[path] = Memo(make, np.uint32)
    return _memos[path]


def encode_texts(path: str, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts with an end id after each, and each text's number."""
    data, offsets = flat_bytes(texts)
    # Strings like <|name|> may be special tokens, whose case matters and which are never cut.
    special = b"<|" in data.tobytes()
    cuts = np.zeros(len(data), bool) if special else sign_cuts(data)
    if len(data):
        inside = ~SPACE[data]
        cuts[0] = True
        cuts[1:] |= inside[1:] != inside[:-1]
    begins, ends, _ = apply_cuts(data, offsets, cuts)
    words = ~SPACE[data[begins]]
    begins, ends = begins[words], ends[words]
    memo = word_memo(path)
    slots = memo.entries(hash_spans(data, begins, ends, lower=not special), data, begins, ends)
    sums = np.concatenate([[0], np.cumsum(memo.sizes[slots])])
    first = np.searchsorted(begins, offsets)
    sizes = sums[first[1:]] - sums[first[:-1]] + 1
    out = np.full(int(sizes.sum()), end_id, np.uint32)
    inner = np.ones(len(out), bool)
    inner[np.cumsum(sizes) - 1] = False
    out[inner] = memo.gather(slots)
    return out, sizes


def pack_blocks(ids: np.ndarray, width: int, bits: bool) -> list[list[bytes]]:
    """The compressed planes of each block of ``BLOCK_IDS`` ids."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    planes = bit_planes if bits else byte_planes
    ids = ids.astype(np.dtype(f"u{width}"))
    return [[squeeze(row.tobytes()) for row in planes(ids[at : at + BLOCK_IDS])] for at in range(0, len(ids), BLOCK_IDS)]


def unpack_blocks(blocks: list[list[bytes]], n_ids: int, width: int, bits: bool) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    out = []
    for k, block in enumerate(blocks):
        planes = np.stack([np.frombuffer(expand(x), np.uint8) for x in block])
        dtype = np.dtype(f"u{width}")
        count = min(BLOCK_IDS, n_ids - k * BLOCK_IDS)
        out.append(from_bit_planes(planes, count, dtype) if bits else from_byte_planes(planes, dtype))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def _encoder(tokenizer: str, end_id: int, width: int, bits: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, segment, start = TaskContext.get().partitionId(), 0, 0
        ids, sizes, docs, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            values = np.concatenate(ids)
            cells = [shard, segment, start, len(values), width, bits, docs, np.concatenate(sizes).tolist(), pack_blocks(values, width, bits)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.list_(pa.binary()))]
            return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(cells, types)], [x.split()[0] for x in SEGMENT.split(", ")])

        for batch in slices(batches, most=1 << 22):
            own, n = encode_texts(tokenizer, batch.column("text"), end_id)
            ids.append(own)
            sizes.append(n)
            docs.extend(batch.column("doc_id").to_pylist())
            held += len(own)
            if held >= SEGMENT_IDS:
                yield row()
                segment, start = segment + 1, start + held
                ids, sizes, docs, held = [], [], [], 0
        if docs:
            yield row()

    return run


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int, bits: bool = False) -> None:
    """Encode every text with a ``tokenizers`` file and store the ids at ``path``."""
    from tokenizers import Tokenizer

    spark = documents.sparkSession
    width = 2 if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (
        docs.repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(_encoder(tokenizer, end_id, width, bits), SEGMENT)
        .write.option("compression", "none")
        .parquet(path)
    )


def _decoder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_blocks(row["blocks"], row["n_ids"], row["width"], row["bits"]).astype("<u4")
            sizes = np.array(row["doc_sizes"], np.int64)
            starts = np.cumsum(sizes) - sizes
            raw, edges = ids.tobytes(), np.append(starts, len(ids)) * 4
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["shard_start"] + row["before"]),
                    pa.array(sizes),
                    pa.array([raw[a:b] for a, b in zip(edges, edges[1:])], pa.binary()),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit) of every stored document."""
    store = spark.read.schema(SEGMENT).parquet(path)
    # One row for each partition that the writer had, so the running sum and the broadcast stay small.
    shards = (
        store.groupBy("shard")
        .agg(F.sum("n_ids").alias("n"))
        .select("shard", (F.sum("n").over(W.orderBy("shard")) - F.col("n")).alias("before"))
    )
    return store.join(F.broadcast(shards), "shard").mapInArrow(_decoder, "doc_id long, start long, n_tokens long, ids binary")
