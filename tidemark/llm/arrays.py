"""Numpy views of Arrow text columns, and tokenizing them unit by unit.

A *unit* starts where white space follows another character, or where a sign
such as a comma follows a letter or digit.  No pre-token of the supported
tokenizers reaches across the start of a unit, so a text's ids are its units'
ids in order, and a batch needs to tokenize each distinct unit only once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The ASCII white-space bytes: space, tab, newline, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))
IS_WORD = np.isin(np.arange(256), list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
IS_SIGN = (np.arange(256) > 32) & (np.arange(256) < 127) & ~IS_WORD

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: For hashing words: a number for each byte, a base and its inverse modulo 2**64.
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: Bytes that are hashed at a time.
SPAN = 1 << 19


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the row offsets into them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(column) else (0, 0)
    data = np.frombuffer(data, np.uint8)[first:last] if data is not None else np.zeros(0, np.uint8)
    return data, (offsets - first if len(column) else np.zeros(1, np.int64))


def unit_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units start, in ascending order, and the end of the last one."""
    space = IS_SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    # A non-ASCII white-space character before the space belongs to the same run.
    last, middle, lead = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    wide = (last >= 0x80) & (((middle == 0xC2) & ((last == 0x85) | (last == 0xA0)))
                             | ((lead >= 0xE1) & (lead <= 0xE3)))
    signs = np.flatnonzero(IS_SIGN[data[1:]] & IS_WORD[data[:-1]]) + 1
    start = np.zeros(len(data) + 1, bool)
    start[at[~wide]] = start[signs] = start[offsets] = True
    return np.flatnonzero(start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


@lru_cache(maxsize=2)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(BASE, size), _powers(BASE_INVERSE, size)


def string_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the bytes from each start up to, not including, each end."""
    up, down = _power_tables(1 << max(len(data), 1).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * down[:len(data)])])
    return lambda starts, ends: scramble((sums[ends] - sums[starts]) * up[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE,
                longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the number of words before each row.

    ``breaks`` says for each byte whether it parts words; only the first
    ``longest`` bytes of a word count if that is given.  A to Z count as a to z.  The hash of a word is a polynomial in its bytes,
    read off a running sum, so there is no loop over words.
    """
    word = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], word[:-1]]) if len(word) else word
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    after = np.concatenate([word[1:], [False]]) if len(word) else word
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    if longest:
        ends = np.minimum(ends, starts + longest)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + SPAN, "right")))
        first, last = int(starts[at]), int(ends[upto - 1])
        values = BYTE_VALUES[LOWER[data[first:last]]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(BASE_INVERSE, last - first))])
        s, e = starts[at:upto] - first, ends[at:upto] - first
        hashes[at:upto] = (sums[e] - sums[s]) * _powers(BASE, last - first)[s]
        at = upto
    return scramble(hashes), np.searchsorted(starts, offsets)


class UnitTokenizer:
    """Tokenizes text columns, remembering the ids of the units met so far.

    ``encode`` turns a list of strings into a list of id lists.  The memory is
    emptied once it holds ``remember`` units, which bounds its size.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], remember: int = 500_000):
        self.encode, self.remember = encode, remember
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column and the row offsets into them."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        bounds = unit_bounds(data, offsets)
        units = pa.Array.from_buffers(
            pa.large_string(), len(bounds) - 1,
            [None, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(np.ascontiguousarray(data))],
        ).dictionary_encode()
        which = self._places(units.dictionary.to_pylist())[units.indices.to_numpy()]
        starts = self.ends[which]
        taken = self.ends[which + 1] - starts
        ends = np.concatenate([[0], np.cumsum(taken)])
        return self.ids[ranges(starts, taken)], ends[np.searchsorted(bounds, offsets)]

    def _places(self, units: list[str]) -> np.ndarray:
        if len(self.known) > self.remember:
            self._forget()
        places = np.fromiter(map(self.known.get, units, repeat(-1)), np.int64, len(units))
        new = np.flatnonzero(places < 0)
        if len(new):
            names = [units[i] for i in new]
            ids = self.encode(names)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            places[new] = len(self.known) + np.arange(len(new))
            self.known.update(zip(names, places[new].tolist(), strict=True))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum()))])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        return places
