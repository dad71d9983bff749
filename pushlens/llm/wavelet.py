"""Token files as wavelet matrices: every id of a corpus, with counting and lookup on the compressed form.

A shard holds the ids of some consecutive documents as bit planes. Plane by plane, from the highest bit
down, ids whose bit is 0 move before the others and keep their order. The running number of ones,
kept for every RANK_BYTES bytes, then gives any token (`access`), how often an id occurs before a place
(`rank`) and where it occurs (`select`) without decoding the shard. Shards are rows of Parquet files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushlens.llm.byte_pairs import encoder, vocabulary_path
from pushlens.llm.text_arrays import blocks

#: Ids in a shard, unless a single document has more.
SHARD_IDS = 1 << 20
RANK_BYTES = 64

_ONES = np.array([bin(x).count("1") for x in range(256)], np.uint8)


class WaveletMatrix:
    """`planes` holds packed bits, highest first; `zeros` each plane's number of zeros; `ranks` its running ones."""

    def __init__(self, length: int, planes: list[np.ndarray], zeros: list[int], ranks: list[np.ndarray]) -> None:
        self.length, self.planes, self.zeros, self.ranks = length, planes, zeros, ranks

    @classmethod
    def build(cls, ids: np.ndarray, n_bits: int) -> WaveletMatrix:
        ids = ids.astype(np.uint16 if n_bits <= 16 else np.uint32)
        planes, zeros, ranks = [], [], []
        for bit in range(n_bits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << bit)).astype(bool)
            planes.append(np.packbits(ones))
            low = ids[~ones]
            zeros.append(len(low))
            ids = np.concatenate((low, ids[ones]))
            sums = np.add.reduceat(_ONES[planes[-1]], np.arange(0, len(planes[-1]), RANK_BYTES), dtype=np.uint32) if len(ids) else []
            ranks.append(np.concatenate(([0], np.cumsum(sums))).astype(np.uint32))
        return cls(len(ids), planes, zeros, ranks)

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            values[zeros:] |= values.dtype.type(1 << bit)
            before = np.empty_like(values)
            before[~ones], before[ones] = values[:zeros], values[zeros:]
            values = before
        return values

    def ones_before(self, level: int, place: int) -> int:
        byte, rest = divmod(place, 8)
        block = byte // RANK_BYTES
        plane = self.planes[level]
        count = int(self.ranks[level][block]) + int(_ONES[plane[block * RANK_BYTES : byte]].sum())
        return count + (bin(int(plane[byte]) >> (8 - rest)).count("1") if rest else 0)

    def access(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place // 8]) >> (7 - place % 8) & 1
            ones = self.ones_before(level, place)
            place = self.zeros[level] + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def span(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before `end` lie after the last plane."""
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self.ones_before(level, start), self.ones_before(level, end)
            one = token >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int) -> int:
        """How often an id occurs before a place."""
        start, end = self.span(token, end)
        return end - start

    def select(self, token: int, number: int) -> int:
        """The place of an id's occurrence `number`, from 0."""
        start, end = self.span(token, self.length)
        if not 0 <= number < end - start:
            raise IndexError(number)
        place = start + number
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            wanted = place - self.zeros[level] if one else place
            low, high = 0, self.length  # the first place with more than `wanted` such bits up to it
            while low < high:
                middle = (low + high) // 2
                ones = self.ones_before(level, middle + 1)
                low, high = (low, middle) if (ones if one else middle + 1 - ones) > wanted else (middle + 1, high)
            place = low
        return place


def shard_schema(docs: DataFrame, keys: list[str]) -> str:
    types = dict(docs.dtypes)
    documents = ", ".join(f"`{k}`: {types[k]}" for k in keys)
    return (f"part int, number int, n_ids bigint, documents array<struct<{documents}>>, lengths array<bigint>, "
            "planes array<binary>, zeros array<bigint>, ranks array<binary>")


def write_token_shards(docs: DataFrame, keys: list[str], folder: str, end_id: int = 0, vocabulary: str | None = None) -> None:
    """Write the ids of all whole texts to `folder`, in ascending order of `keys`, each text ended by `end_id`.

    Null texts count as empty. Rows with equal keys lie in order of their text's hash.
    """
    path = vocabulary_path(vocabulary)

    def shard(number: int, documents: list[pa.Array], ids: list[np.ndarray], n_bits: int) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.concatenate(ids), n_bits)
        row = {"part": [TaskContext.get().partitionId()], "number": [number], "n_ids": [matrix.length], "documents": None,
               "lengths": [list(map(len, ids))], "planes": [[x.tobytes() for x in matrix.planes]],
               "zeros": [matrix.zeros], "ranks": [[x.tobytes() for x in matrix.ranks]]}
        whole = pa.concat_arrays(documents)
        row["documents"] = pa.ListArray.from_arrays(pa.array([0, len(whole)], pa.int32()), whole)
        kinds = {"part": pa.int32(), "number": pa.int32(), "planes": pa.list_(pa.binary()), "ranks": pa.list_(pa.binary())}
        return pa.record_batch([v if k == "documents" else pa.array(v, kinds.get(k)) for k, v in row.items()], names=list(row))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(path)
        n_bits = max(end_id, model.tokenizer.get_vocab_size() - 1).bit_length()
        number, documents, ids, held = 0, [], [], 0
        for batch in batches:
            for start, end, block in blocks(batch):
                values, bounds = model.encode(block)
                documents.append(batch.select(keys).slice(start, end - start).to_struct_array())
                parts = [np.append(values[a:b], end_id) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                ids += parts
                held += sum(map(len, parts))
                if held >= SHARD_IDS:
                    yield shard(number, documents, ids, n_bits)
                    number, documents, ids, held = number + 1, [], [], 0
        if ids:
            yield shard(number, documents, ids, n_bits)

    rows = docs.select(*keys, "text")
    order = [*keys, F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(build, shard_schema(docs, keys))
     .write.option("compression", "zstd").parquet(folder))


def matrix_of(row: dict[str, pa.Scalar]) -> WaveletMatrix:
    """The matrix of one row of a token file."""
    planes = [np.frombuffer(x.as_buffer(), np.uint8) for x in row["planes"].values]
    ranks = [np.frombuffer(x.as_buffer(), np.uint32) for x in row["ranks"].values]
    return WaveletMatrix(row["n_ids"].as_py(), planes, row["zeros"].as_py(), ranks)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the token files: its keys, start, n_tokens and the CRC-32 of its ids as 32-bit numbers."""
    shards = spark.read.parquet(folder)
    fields = shards.schema["documents"].dataType.elementType.fields
    keys = [f.name for f in fields]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = matrix_of(row).ids().astype("<u4")
                lengths = row["lengths"].values.to_numpy()
                starts = np.cumsum(lengths) - lengths
                checks = [zlib.crc32(ids[a : a + n]) for a, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
                repeat = pa.array(np.zeros(len(lengths), np.int64))
                yield pa.record_batch([*row["documents"].values.flatten(), batch.column("part").slice(i, 1).take(repeat),
                                       batch.column("number").slice(i, 1).take(repeat), pa.array(starts), pa.array(lengths), pa.array(checks, pa.int64())],
                                      names=[*keys, "part", "number", "place", "n_tokens", "ids_crc32"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    documents = shards.mapInArrow(decode, f"{columns}, part int, number int, place bigint, n_tokens bigint, ids_crc32 bigint")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = shards.groupBy("part", "number").agg(F.sum("n_ids").alias("n_ids"))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    within = F.coalesce(F.sum("n_ids").over(before.partitionBy("part").orderBy("number")), F.lit(0))
    starts = sizes.select("part", "number", within.alias("shard_start")).join(parts, "part")
    start = F.col("part_start") + F.col("shard_start") + F.col("place")
    return documents.join(starts, ["part", "number"]).select(*keys, start.alias("start"), "n_tokens", "ids_crc32")


def count_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """How often an id occurs in each shard and where first (null: nowhere), from the bit planes alone."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = [matrix_of({n: batch.column(n)[i] for n in batch.schema.names}) for i in range(batch.num_rows)]
            counts = [m.rank(token, m.length) for m in matrices]
            first = [m.select(token, 0) if n else None for m, n in zip(matrices, counts, strict=True)]
            yield pa.record_batch([batch.column("part"), batch.column("number"), pa.array(counts, pa.int64()), pa.array(first, pa.int64())],
                                  names=["part", "number", "occurrences", "first_place"])

    shards = spark.read.parquet(folder).select("part", "number", "n_ids", "planes", "zeros", "ranks")
    return shards.mapInArrow(count, "part int, number int, occurrences bigint, first_place bigint")
