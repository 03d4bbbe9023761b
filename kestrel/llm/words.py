"""Words of whole Arrow string columns as NumPy arrays.

A word is a run of digits, letters and non-ASCII characters; A-Z count as
a-z. Python never loops over words: positions and 64-bit hashes come from a
few array passes over the text's bytes, in chunks that bound memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
STEP = 0xD6E8FEB86659FD93

_byte = np.arange(256, dtype=np.uint8)
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
IS_WORD = (_byte >= 0x80) | ((LOWER >= 97) & (LOWER <= 122)) | ((_byte >= 48) & (_byte <= 57))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of an odd base modulo 2**64, extended when a longer text arrives."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, CHUNK_BYTES + 1), self.base, np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_up, _down, _steps = _Powers(BASE), _Powers(BASE_INVERSE), _Powers(STEP)


@dataclass
class Words:
    """Words of consecutive texts; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    data: np.ndarray  # lower-cased bytes of all texts
    text_starts: np.ndarray  # byte offsets of the texts, and the end
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hashes, from which ``span_hashes`` reads any span."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _up.upto(len(data)), out=total[1:])
    return total


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes hash alike wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * _down.upto(len(prefix))[starts])


def words_of(texts: pa.Array) -> Words:
    raw, at = string_bytes(texts)
    data, inside = LOWER[raw], IS_WORD[raw]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[at[:-1][at[:-1] < len(data)]] = False
    after[at[1:][at[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, at, starts, ends, np.searchsorted(starts, at), span_hashes(prefix_hashes(data), starts, ends))


def text_chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``size`` bytes (or one text that is longer)."""
    if not batch.num_rows:
        return
    _, at = string_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words and their texts.

    A text with fewer words is one shingle; a text without words has none.
    """
    counts = words.counts
    total = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * _steps.upto(len(words.hashes)), out=total[1:])
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), per_text)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + words.bounds[:-1][owner]
    last = np.minimum(first + size, words.bounds[1:][owner])
    return mix((total[last] - total[first]) * _inverse_steps.upto(len(total))[first]), owner


_inverse_steps = _Powers(pow(STEP, -1, 1 << 64))


class WordTable:
    """Remembers what a costly function returns for each distinct word.

    ``compute`` gets a list of words (bytes) and returns one row of numbers
    for each. The table is emptied when it holds ``limit`` words, so memory
    stays bounded and results never depend on it.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = 500_000):
        self.compute, self.limit = compute, limit
        self.keys, self.rows = np.zeros(0, np.uint64), None

    def lookup(self, words: Words) -> np.ndarray:
        keys, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        slot = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = slot < len(self.keys)
        known[inside] = self.keys[slot[inside]] == keys[inside]
        fresh = self.compute([words.word(i) for i in first[~known]])
        rows = np.zeros((len(keys), *fresh.shape[1:]), fresh.dtype)
        rows[~known] = fresh
        if known.any():
            rows[known] = self.rows[slot[known]]
        if len(self.keys) + len(fresh) > self.limit or self.rows is None:
            self.keys, self.rows = keys, rows
        elif len(fresh):
            merged = np.concatenate([self.keys, keys[~known]])
            order = np.argsort(merged)
            self.keys, self.rows = merged[order], np.concatenate([self.rows, fresh])[order]
        return rows[back]
