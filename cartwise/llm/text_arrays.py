"""Words, hashes and windows of a batch of texts as numpy arrays.

A batch is one byte buffer plus the offsets of its texts, as Arrow stores it,
so that millions of words are handled by a few vector operations.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow text column; NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most_bytes: int):
    """Ranges of texts that hold about ``most_bytes`` together; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a range."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=1)
def _power_tables(size_log2: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << size_log2
    return powers(int(MULTIPLIER), n), powers(pow(int(MULTIPLIER), -1, 1 << 64), n)


class PrefixHash:
    """Polynomial hash of any byte range of a buffer, from one pass over its prefixes."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverse = _power_tables(max(19, int(len(data) + 1).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]


class Words:
    """Words of a batch: maximal runs of bytes other than ASCII white space."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = ~IS_SPACE[data]
        breaks = np.zeros(len(data) + 1, dtype=bool)
        breaks[offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | breaks[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | breaks[1:-1]
        self.data = data
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)  # first word of each text, and the total
        self.counts = np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return mixed(PrefixHash(self.data).of(self.starts, self.ends))


def windows(words: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive words of one text, and the window's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= MULTIPLIER
        total += words[k : k + n]
    at = np.flatnonzero(texts[:n] == texts[size - 1 :])
    return mixed(total[at]), at


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in at least one of the ranges."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def word_hashes(data: np.ndarray, offsets: np.ndarray, slice_bytes: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a large batch, and the text it belongs to."""
    hashes, texts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, last in slices(offsets, slice_bytes):
        words = Words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        hashes.append(words.hashes())
        texts.append(words.texts() + first)
    return np.concatenate(hashes), np.concatenate(texts)


def as_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow text column over the bytes of each text."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    )


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    lengths = (words.ends - words.starts)[keep]
    texts = words.texts()[keep]
    gap = np.zeros(len(texts), np.int64)
    gap[1:] = texts[1:] == texts[:-1]
    ends = np.cumsum(lengths + gap)
    out = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(ends - lengths, lengths) + within] = words.data[np.repeat(words.starts[keep], lengths) + within]
    bounds = np.searchsorted(texts, np.arange(len(words.counts) + 1))
    return as_texts(out, np.r_[0, ends][bounds])
