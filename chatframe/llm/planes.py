"""Integer arrays as compressed planes.

Integers that are close in size share their high bytes. Transposing a block
into byte planes (or bit planes) puts equal bytes side by side, where
zstandard shrinks them to almost nothing.
"""

from __future__ import annotations

import numpy as np
import zstandard


def byte_planes(values: np.ndarray) -> np.ndarray:
    """One row for each byte of the integers, lowest first."""
    little = np.ascontiguousarray(values, values.dtype.newbyteorder("<"))
    return np.ascontiguousarray(little.view(np.uint8).reshape(len(values), values.dtype.itemsize).T)


def from_byte_planes(planes: np.ndarray, dtype) -> np.ndarray:
    return np.ascontiguousarray(planes.T).view(np.dtype(dtype).newbyteorder("<")).reshape(-1)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """One row of packed bits for each bit of the integers, lowest first."""
    planes = byte_planes(values)
    bits = [np.packbits((row >> k) & 1, bitorder="little") for row in planes for k in range(8)]
    return np.stack(bits)


def from_bit_planes(planes: np.ndarray, count: int, dtype) -> np.ndarray:
    bits = np.unpackbits(planes, axis=1, count=count, bitorder="little")
    rows = bits.reshape(np.dtype(dtype).itemsize, 8, count)
    return from_byte_planes((rows << np.arange(8, dtype=np.uint8)[None, :, None]).sum(axis=1, dtype=np.uint8), dtype)


def pack(values: np.ndarray, level: int = 1) -> bytes:
    """Byte planes of one array in one zstandard frame."""
    return zstandard.ZstdCompressor(level=level).compress(byte_planes(values).tobytes())


def unpack(data: bytes, dtype=np.int64) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return from_byte_planes(raw.reshape(np.dtype(dtype).itemsize, -1), dtype)
