"""Whole texts as NumPy arrays: words, hashes of words and of word runs, a block of texts at a time.

A word is a maximal run of characters other than the space and U+0009 to U+000D. Null texts count as
empty. A block holds about `BLOCK_BYTES` of text, or one longer text; the arrays take some 60 bytes
for each byte of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one-to-one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 2 * len(self.up))
            for name, base in (("up", int(_FACTOR)), ("down", pow(int(_FACTOR), -1, 1 << 64))):
                powers = np.full(n, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up, self.down


POWERS = Powers()


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of codes[start:end] for each span; equal spans have equal hashes."""
    up, down = POWERS.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Block:
    """Some whole texts: `data` holds their bytes, text i being data[bounds[i]:bounds[i + 1]]."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, at: np.ndarray) -> np.ndarray:
        """How many of the ascending byte positions fall in each text."""
        return np.diff(np.searchsorted(at, self.bounds))

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of True within single texts."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        before, after = np.concatenate(([False], inside)), np.concatenate((inside, [False]))
        return np.flatnonzero(after & (edge | ~before)), np.flatnonzero(before & (edge | ~after))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(~_SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hashes of byte spans; `lower` takes A-Z as a-z."""
        return span_hashes((_LOWER_CODES if lower else _BYTE_CODES)[self.data], starts, ends)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of `size` consecutive words, by first word; runs past the end are left out."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _FACTOR + words[k : k + n]
    return mix(total)


def grouped_order(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by (group, hash), and whether each place in it begins another (group, hash)."""
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(groups[order].astype(np.uint32), kind="stable")]
    first = np.ones(len(order), bool)
    first[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (groups[order[1:]] != groups[order[:-1]])
    return order, first


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The spans data[start:end], one after another."""
    lengths = ends - starts
    places = np.cumsum(lengths)
    total = int(places[-1]) if len(places) else 0
    return data[np.repeat(starts - places + lengths, lengths) + np.arange(total)]


def text_bounds(texts: pa.Array) -> np.ndarray:
    """Where each text starts in the column's bytes, and where the last one ends; null texts are empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    if not len(texts):
        return np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """Blocks of the batch's texts with the row range that each covers."""
    texts = batch.column(column)
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    if not len(texts):
        return
    bounds = text_bounds(texts)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield start, end, Block(data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start])
        start = end
