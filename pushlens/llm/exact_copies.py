"""Exact duplicates by full content, combined locally, then in salted groups, then globally.

Texts are equal when identical after lower-casing A-Z. Each task first reduces its own copies to one
row, so a text that a third of the corpus repeats reaches the shuffle a few times per task; salts spread
those rows over tasks, and one row per salt meets at the end. Every stage groups by the content itself,
never by a digest alone. Contents travel compressed: compression is lossless and always gives the same
bytes for the same text, so comparing the compressed bytes compares the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlens.llm.storage import stored

SALTS = 32


def digests(docs: DataFrame, key: str) -> DataFrame:
    """`key` and the SHA-256 of each row's normalised text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (normalised(x) for x in batch.column("text"))
            yield pa.record_batch([batch.column(key), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())],
                                  names=[key, "digest"])

    return docs.select(key, "text").mapInArrow(digest, f"`{key}` {dict(docs.dtypes)[key]}, digest binary")


def normalised(text: pa.Scalar) -> bytes:
    """The text's bytes with A-Z in lower case; null is empty."""
    return text.as_buffer().to_pybytes().lower() if text.is_valid else b""


def local_copies(docs: DataFrame, key: str) -> DataFrame:
    """Each batch's distinct contents with digest, largest key and number of rows."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list] = {}
            for value, text in zip(batch.column(key).to_pylist(), batch.column("text"), strict=True):
                group = found.setdefault(normalised(text), [None, 0])
                group[0] = value if group[0] is None or value is not None and value > group[0] else group[0]
                group[1] += 1
            if found:
                yield pa.record_batch([
                    pa.array([hashlib.sha256(t).digest() for t in found], pa.binary()), pa.array([pa.compress(t, "zstd", asbytes=True) for t in found], pa.binary()),
                    pa.array([g[0] for g in found.values()], batch.column(key).type), pa.array([g[1] for g in found.values()], pa.int64()),
                ], names=["digest", "content", "keep", "copies"])

    schema = f"digest binary, content binary, keep {dict(docs.dtypes)[key]}, copies bigint"
    return docs.select(key, "text").mapInArrow(combine, schema)


def equal_texts(docs: DataFrame, key: str) -> DataFrame:
    """The digest, largest key and group size of every different text."""
    salted = local_copies(docs, key).withColumn("salt", F.pmod(F.xxhash64("keep", "copies"), F.lit(SALTS)).cast("int"))
    totals = F.max("keep").alias("keep"), F.sum("copies").alias("copies")
    combined = salted.groupBy("digest", "salt", "content").agg(*totals)
    return combined.groupBy("digest", "content").agg(*totals).drop("content")


def exact_copies(docs: DataFrame, key: str) -> DataFrame:
    """Each row's `key`, keep_id, group_size, kept and text_sha256 (of the normalised text).

    Of equal texts, the row with the largest key stays; of rows that repeat that key too, one. Null
    texts equal empty ones; a null key stays only where all of its group are null; an empty table
    gives no rows.
    """
    ids = stored(digests(docs, key).groupBy("digest", key).agg(F.count("*").alias("rows")), "text-digests")
    groups = stored(equal_texts(docs, key), "equal-texts")
    if not groups.groupBy("digest").count().where("count > 1").isEmpty():
        raise ValueError("different texts share a SHA-256 digest")
    same = ids[key].eqNullSafe(F.coalesce("keep", ids[key]))
    copies = ids.join(groups.where("copies > 1"), "digest", "left").select(
        key, "digest", F.coalesce("keep", key).alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
        same.alias("largest"), F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row"))
    return copies.select(key, "keep_id", "group_size", (F.col("largest") & (F.col("row") == 1)).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))
