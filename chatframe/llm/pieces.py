"""Encode many texts through their distinct pieces.

A tokenizer never looks across certain places in a text, such as the end of a
word. Cutting there leaves pieces that recur: each distinct piece is encoded
once in a Python worker and looked up afterwards, with numpy for whole batches.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from chatframe.llm.words import SPACE

ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
MARK = np.zeros(256, bool)  # ASCII signs but for the apostrophe, which may start a contraction
MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
MARK[39] = False


def apply_cuts(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every piece when ``cuts`` marks the bytes that start
    one, and the index of each text's first piece."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    cuts[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins = np.flatnonzero(cuts)
    return begins, np.append(begins[1:], len(data)), np.searchsorted(begins, offsets)


def sign_cuts(data: np.ndarray) -> np.ndarray:
    """True where an ASCII letter or digit meets an ASCII sign, from either side."""
    cuts = np.zeros(len(data), bool)
    cuts[1:] = ALNUM[data[:-1]] & MARK[data[1:]] | MARK[data[:-1]] & ALNUM[data[1:]]
    return cuts


def space_cuts(data: np.ndarray) -> np.ndarray:
    """True where white space begins after a word: it belongs to the next one."""
    cuts = np.zeros(len(data), bool)
    cuts[1:] = SPACE[data[1:]] & ~SPACE[data[:-1]]
    return cuts


class Memo:
    """Integer arrays by 64-bit key, kept as flat numpy arrays.

    ``make`` gets the byte strings of new pieces and returns a list for
    each. Beyond ``most`` keys, or ten values for each, the memo starts afresh,
    so its memory is bounded whatever the corpus holds.
    """

    def __init__(self, make: Callable[[list[bytes]], list], dtype, most: int = 3_000_000):
        self.make, self.dtype, self.most = make, dtype, most
        self.clear()

    def clear(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begins, self.sizes, self.values = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.dtype)

    def entries(self, hashes: np.ndarray, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The memo's slot for each piece; new pieces are made first."""
        if len(self.keys) > self.most or len(self.values) > 10 * self.most:
            self.clear()
        own, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, own)
        new = np.append(self.keys, np.uint64(0))[place] != own
        new |= place == len(self.keys)
        if new.any():
            raw = data.tobytes()
            made = self.make([raw[begins[i] : ends[i]] for i in first[new]])
            sizes = np.array([len(x) for x in made], np.int64)
            self.begins = np.append(self.begins, len(self.values) + np.cumsum(sizes) - sizes)
            slots = len(self.sizes) + np.arange(len(made))
            self.sizes = np.append(self.sizes, sizes)
            self.values = np.append(self.values, np.fromiter(chain.from_iterable(made), self.dtype, int(sizes.sum())))
            self.keys, self.slots = np.insert(self.keys, place[new], own[new]), np.insert(self.slots, place[new], slots)
            place = np.searchsorted(self.keys, own)
        return self.slots[place][at] if len(own) else np.zeros(0, np.int64)

    def gather(self, slots: np.ndarray) -> np.ndarray:
        """The arrays of the given slots, one after the other."""
        return self.values[ranges(self.begins[slots], self.sizes[slots])]


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers ``begin .. begin + size`` of every pair, joined."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
