"""Words and span hashes of many texts at once, as numpy arrays over one byte buffer.

The texts of a batch lie one after another in a buffer, each closed by a line feed, so no word
reaches from one text into the next. Words are runs of bytes other than space and 0x09-0x0D.
Hashes are polynomials over random byte values modulo 2**64, taken from prefix sums, and mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
CHECK_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Start and end byte of every word, its text's number, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray


def buffer_of(texts) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each followed by a line feed, and the offsets of the texts (n + 1)."""
    col = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(col, pa.ChunkedArray):
        col = pa.concat_arrays(col.chunks) if col.num_chunks else pa.array([], pa.large_string())
    col = pc.binary_join_element_wise(col, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    if not len(col):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = col.buffers()
    at = np.frombuffer(offsets, np.int64)[col.offset:col.offset + len(col) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts with about ``size`` bytes of text, so arrays over bytes stay small."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(total // size, prepend=0))
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if a < b:
            yield batch.slice(a, b - a)


def lower_ascii(buf: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return buf + ((buf - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)


def words_of(buf: np.ndarray, offsets: np.ndarray) -> Words:
    space = (buf == 32) | ((buf - np.uint8(9)) < 5)
    edges = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edges[0::2], edges[1::2]
    first = np.searchsorted(start, offsets)
    return Words(start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(buf: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each span ``buf[start:end]``."""
    return run_hashes(values[buf], start, end)


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]`` of 64-bit values."""
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=prefix[1:])
    shift = powers(INVERSE, len(values) + 1)
    return mix((prefix[end] - prefix[start]) * shift[start] + (end - start).astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int, factor: int = 0xA0761D6478BD642F) -> np.ndarray:
    """A hash of every run of ``size`` word hashes; the runs ignore where texts end."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= np.uint64(factor)
        out += words[k:k + n]
    return mix(out)


def joined_words(buf: np.ndarray, words: Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by one space."""
    edge = np.zeros(len(buf) + 1, np.int8)
    edge[words.start[keep]] += 1
    edge[words.end[keep] + 1] -= 1
    out = buf.copy()
    out[words.end] = 32  # each kept word goes out with one space after it
    out = out[np.cumsum(edge, dtype=np.int8)[:-1] > 0].tobytes()
    ends = np.concatenate([[0], np.cumsum(np.where(keep, words.end - words.start + 1, 0))])[words.first]
    return [out[a:max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:], strict=True)]
