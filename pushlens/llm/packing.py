"""Packing documents into fixed-length training sequences by fitted length patterns.

How full the sequences get depends only on how many pieces there are of each length. So the histogram of
lengths, never longer than a sequence, is packed on the driver: patterns of two to four lengths that fill
a sequence exactly get repeat counts by non-negative least squares, the counts are rounded, and what is
left is packed by best fit. Each piece then takes its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushlens.llm.byte_pairs import encoder, vocabulary_path
from pushlens.llm.storage import stored
from pushlens.llm.text_arrays import blocks

END_OF_TEXT = 2
#: Parts in which the pieces of one length are ranked, so that a common length is no single task.
SLICES = 256

Pattern = tuple[int, ...]


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Patterns of two to four lengths, padded with 0, that fill a sequence exactly and whose lengths occur.

    The four-length ones repeat a length or two, which keeps them to some hundred thousand.
    """
    size = len(histogram) - 1
    lengths = np.flatnonzero(histogram[:size])
    occurs = np.append(histogram > 0, False)
    occurs[0] = False
    found = []
    for twice in (False, True):
        a, b = np.meshgrid(lengths, np.append(0, lengths), indexing="ij")
        a, b = a.ravel(), b.ravel()
        rest = size - a * (1 + twice) - b
        whole = (rest >= b) & (rest > 0) & (twice | (a <= b) | (b == 0))
        whole &= occurs[np.where(whole, rest, 0)]
        a, b, rest = a[whole], b[whole], rest[whole]
        found.append(np.stack((a, b, rest, a * twice), 1))
    return np.unique(np.sort(np.concatenate(found), 1), axis=0)


def fitted_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 150) -> np.ndarray:
    """Repeat counts x >= 0 that minimise |Ax - histogram|, column p of A counting the lengths of pattern p.

    Longer lengths weigh more, as little else fits beside them. Accelerated projected gradient steps.
    """
    size = len(histogram) - 1
    weight = np.arange(size + 1) / size
    weight[0] = 0
    target = histogram * weight

    def lengths_of(x: np.ndarray) -> np.ndarray:
        return weight * sum(np.bincount(column, x, size + 1) for column in patterns.T)

    def back(r: np.ndarray) -> np.ndarray:
        return (r * weight)[patterns].sum(1)

    direction = np.ones(len(patterns))
    for _ in range(20):
        direction = back(lengths_of(direction))
        norm = np.linalg.norm(direction)
        direction /= norm
    x = ahead = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - back(lengths_of(ahead) - target) / (1.05 * norm))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead, x, t = new + (t - 1) / t_new * (new - x), new, t_new
    return x


def best_fit(left: np.ndarray) -> dict[Pattern, int]:
    """Pack a histogram, longest first, each piece where it leaves the least room."""
    size = len(left) - 1
    open_bins: dict[int, dict[Pattern, int]] = defaultdict(dict)
    for length in range(size, 0, -1):
        count = int(left[length])
        while count:
            room = next((r for r in range(length, size) if open_bins[r]), size)
            if room == size:
                pattern, bins = (), count
            else:
                pattern, bins = open_bins[room].popitem()
            taken = min(bins, count)
            if taken < bins:
                open_bins[room][pattern] = bins - taken
            if room == size:  # as many of this length as a new sequence holds
                copies = min(size // length, count)
                taken = count // copies
                pattern, count, room = (length,) * (copies - 1), count - taken * (copies - 1), size - length * (copies - 1)
            grown = (*pattern, length)
            open_bins[room - length][grown] = open_bins[room - length].get(grown, 0) + taken
            count -= taken
    packed: dict[Pattern, int] = defaultdict(int)
    for bins in open_bins.values():
        for pattern, count in bins.items():
            packed[pattern] += count
    return packed


def pack_histogram(histogram: np.ndarray) -> dict[Pattern, int]:
    """Patterns of lengths with their repeat counts, which use up histogram[length] pieces of each length."""
    size = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    packed: dict[Pattern, int] = defaultdict(int)
    patterns = exact_patterns(left)
    if len(patterns):
        fitted = fitted_counts(patterns, left)
        for p in np.argsort(-fitted, kind="stable"):
            if fitted[p] < 1:
                break
            pattern = tuple(sorted((x for x in patterns[p].tolist() if x), reverse=True))
            count = min(int(fitted[p]), *(int(left[x]) // pattern.count(x) for x in pattern))
            if count:
                packed[pattern] += count
                for x in pattern:
                    left[x] -= count
    for pattern, count in best_fit(left).items():
        packed[pattern] += count
    assert sum(sum(p) * c for p, c in packed.items()) == int((np.arange(size + 1) * histogram).sum())
    return packed


def cut_documents(docs: DataFrame, keys: list[str], size: int, vocabulary: str | None = None) -> DataFrame:
    """`keys`, piece, start, length and ids_crc32 of each document's pieces; only the first may be shorter than `size`."""
    path = vocabulary_path(vocabulary)
    end_bytes = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(path)
        for batch in batches:
            for first, _, block in blocks(batch):
                ids, bounds = model.encode(block)
                ids = ids.astype("<u4")
                lengths = np.diff(bounds) + 1
                pieces = -(-lengths // size)
                rows = np.repeat(np.arange(len(block)), pieces)
                piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = lengths[rows] - (pieces[rows] - 1 - piece) * size
                start = np.maximum(0, end - size)
                checks = []
                for a, b, last in zip((bounds[rows] + start).tolist(), (bounds[rows] + end).tolist(), (bounds[rows + 1]).tolist(), strict=True):
                    check = zlib.crc32(ids[a : min(b, last)])
                    checks.append(zlib.crc32(end_bytes, check) if b > last else check)
                columns = [batch.column(k).take(pa.array(first + rows)) for k in keys]
                yield pa.record_batch([*columns, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(end - start), pa.array(checks, pa.int64())],
                                      names=[*keys, "piece", "start", "length", "ids_crc32"])

    types = dict(docs.dtypes)
    columns = ", ".join(f"`{k}` {types[k]}" for k in keys)
    return docs.select(*keys, "text").mapInArrow(cut, f"{columns}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, keys: list[str], size: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Place all documents, each ended by END_OF_TEXT, in as few sequences of `size` tokens as the fit finds.

    Returns one row per piece: `keys`, piece, start, length, ids_crc32, sequence_id and offset. A null or
    empty text is a piece of one token; repeated rows are packed each; an empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, keys, size, vocabulary), "pieces")
    pieces = pieces.withColumn("slice", F.pmod(F.xxhash64("ids_crc32", "piece", *keys), F.lit(SLICES)).cast("int"))
    counts = np.zeros((size + 1, SLICES), np.int64)
    for length, part, count in pieces.groupBy("length", "slice").count().collect():  # at most size * SLICES rows
        counts[length, part] = count
    ranks = np.cumsum(counts, 1) - counts

    slots, sequences = [], 0
    taken = np.zeros(size + 1, np.int64)
    for pattern, count in pack_histogram(counts.sum(1)).items():
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], sequences, offset))
            taken[length] += count
            offset += length
        sequences += count
    length, rank, sequence, offset = np.array(sorted(slots), np.int64).reshape(-1, 4).T
    places = (length << 48) + rank

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, parts, numbers = (batch.column(c).to_numpy() for c in ("length", "slice", "number"))
            own = ranks[lengths, parts] + numbers - 1
            slot = np.searchsorted(places, (lengths << 48) + own, "right") - 1
            kept = batch.select([*keys, "piece", "start", "length", "ids_crc32"])
            yield pa.record_batch([*kept.columns, pa.array(sequence[slot] + own - rank[slot]), pa.array(offset[slot])],
                                  names=[*kept.schema.names, "sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("length", "slice").orderBy("ids_crc32", "piece", *keys))
    types = dict(docs.dtypes)
    columns = ", ".join(f"`{k}` {types[k]}" for k in keys)
    return pieces.withColumn("number", number).mapInArrow(
        place, f"{columns}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, `offset` bigint")
