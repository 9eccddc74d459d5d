"""Hashes of the words of whole Arrow text columns, computed with NumPy inside Spark tasks.

A word's hash is a polynomial over its bytes modulo 2**64, read off one running sum over the
text, so its cost per byte is a few array operations whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES, LARGE_CHUNK = 1 << 19, 1 << 21

#: Lower case for A-Z; every other byte stays.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
#: Space and the control characters tab to carriage return separate words.
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
#: Everything but ASCII letters, digits and the bytes of non-ASCII characters.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Words(NamedTuple):
    """The words of consecutive texts: text i has counts[i] of them, in order."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(self.counts)))

    def strings(self, picked: np.ndarray) -> list[str]:
        """The picked words as written."""
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(self.starts[picked].tolist(), self.ends[picked].tolist())]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(number: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of BASE and of its inverse."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(number, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


@cache
def usual_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers for any chunk of up to LARGE_CHUNK bytes, kept by the process. Longer texts get their own."""
    return powers(LARGE_CHUNK + 1)


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about `size` bytes of text (one row at least): first, end, bytes, offsets. Null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which `span_hash` reads the hash of any byte span, and the inverse powers."""
    up, down = usual_powers() if len(data) <= LARGE_CHUNK else powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums, down


def span_hash(sums: np.ndarray, down: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def unspaced(data: np.ndarray) -> np.ndarray:
    """Places of the characters of scripts written without spaces: Thai, Lao, kana and Chinese characters, three bytes each."""
    lead = np.flatnonzero((data[:-2] == 0xE0) | ((data[:-2] >= 0xE3) & (data[:-2] <= 0xE9)))
    a, b = data[lead], data[lead + 1]
    return lead[np.where(a == 0xE0, (b >= 0xB8) & (b <= 0xBB), (a > 0xE3) | (b > 0x80))]


def words_of(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANK, characters: bool = False) -> Words:
    """Lower-cased word hashes of the texts data[offsets[i]:offsets[i + 1]].

    With `characters`, each character of a script without spaces is a word.
    """
    folded = FOLD[data]
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    alone = unspaced(data) if characters else np.zeros(0, int)
    if len(alone):
        first[alone] = last[alone + 2] = True
        before, after = alone[alone > 0] - 1, alone[alone + 3 < len(data)] + 3
        last[before], first[after] = inside[before], inside[after]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = span_hash(*running_hash(folded), starts, ends)
    return Words(hashes, np.diff(np.searchsorted(starts, offsets)), starts, ends, folded)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` consecutive words inside a text, and their number per text.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    h, n = words.hashes, words.counts
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    rolled = np.zeros(len(h), np.uint64)
    for j in range(size):
        rolled[: len(h) - j] += h[j:] * factors[j]
    begin = words.bounds[:-1]
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        whole = n[short].astype(np.uint64) * np.uint64(BASE)
        for j in range(size - 1):
            has = n[short] > j
            whole[has] += h[begin[short[has]] + j] * factors[j]
        rolled[begin[short]] = whole
    counts = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    place = np.arange(len(h)) - np.repeat(begin, n)
    return mix(rolled[place < np.repeat(counts, n)]), counts


def distinct_sets(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, one text after another, and their numbers."""
    bounds = np.concatenate(([0], np.cumsum(counts)))
    sets = [np.unique(values[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return np.concatenate(sets) if sets else values, np.array([len(s) for s in sets], np.int64)


def minima(values: np.ndarray, counts: np.ndarray, hashes: int, seed: int = 7) -> np.ndarray:
    """MinHash signatures: per text the least value under each of `hashes` universal (multiply-add) functions.

    Texts without values must be left out by the caller.
    """
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 1 << 63, hashes, np.uint64) << np.uint64(1) | np.uint64(1)
    b = rng.integers(0, 1 << 63, hashes, np.uint64)
    begin = np.cumsum(counts) - counts
    out = np.empty((len(counts), hashes), np.uint32)
    for j in range(hashes if len(counts) else 0):
        out[:, j] = np.minimum.reduceat(values * a[j] + b[j], begin) >> np.uint64(32)
    return out


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of `rows` minima."""
    parts = signatures.reshape(len(signatures), signatures.shape[1] // rows, rows).astype(np.uint64)
    key = np.zeros(parts.shape[:2], np.uint64)
    for j in range(rows):
        key = mix(key + parts[:, :, j] + np.uint64(j + 1))
    return key


def list_column(table: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A two-dimensional array as an Arrow list column."""
    step = table.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * step), pa.array(np.ascontiguousarray(table).reshape(-1), kind))
