"""Removal of passages of LENGTH bytes or more that an earlier document holds too, exact to the byte.

Comparing every byte position of a corpus would shuffle many times its size. So each window of LENGTH
bytes is represented by its anchor, the run of GRAM bytes in it with the smallest hash. Equal windows
have equal anchors, and neighbouring windows mostly share one, which leaves a stretch of windows for
about 14 bytes. Stretches are compared first, one row each: where an earlier document holds all of a
stretch, all of it goes. Single windows are compared only for the first document of each stretch, and
only where its anchor also occurs in other surroundings.

A stretch is named by its document's id, its `span` and the hash of its bytes (`content`). `span` holds its
place and its number of windows in one number, as these rows are the bulk of what is shuffled. Rows that
share an id are told apart by looking whether a text has those bytes in that place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushlens.llm.storage import release_shuffles, stored
from pushlens.llm.text_arrays import Block, blocks

LENGTH, GRAM = 50, 25
#: The anchors are compared in so many parts, one after another: reading the texts again costs less than the disk for all at once.
PARTS = 3


def windows(block: Block, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The start of every window of `length` bytes within a text, and the hash of its anchor."""
    n = len(block.data)
    text = np.repeat(np.arange(len(block)), np.diff(block.bounds))
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(n - gram + 1)
    smallest = block.hashes(starts, starts + gram)
    covered, wanted = 1, length - gram + 1
    while covered < wanted:  # minima over runs of grams, doubling their length
        step = min(covered, wanted - covered)
        smallest = np.minimum(smallest[: len(smallest) - step], smallest[step:])
        covered += step
    whole = np.flatnonzero(text[: n - length + 1] == text[length - 1 :])
    return whole, smallest[whole]


def stretches(docs: DataFrame, length: int, gram: int, part: int) -> DataFrame:
    """doc_id, span, content and anchor of every run of neighbouring windows with one anchor, for one of PARTS parts of the anchors.

    Runs end after as many windows as can share one place of an anchor, also in texts that repeat themselves.
    """
    most = length - gram + 1

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, block in blocks(batch):
                places, found = windows(block, length, gram)
                new = np.ones(len(places), bool)
                new[1:] = (found[1:] != found[:-1]) | (places[1:] != places[:-1] + 1)
                runs = np.flatnonzero(new)
                since = np.arange(len(places)) - np.repeat(runs, np.diff(np.append(runs, len(places))))
                runs = np.flatnonzero(since % most == 0)
                n = np.diff(np.append(runs, len(places)))
                chosen = found[runs] % np.uint64(PARTS) == part
                runs, n = runs[chosen], n[chosen]
                places, found = places[runs], found[runs]
                text = np.searchsorted(block.bounds, places, "right") - 1
                content = block.hashes(places, places + n + length - 1)
                yield pa.record_batch([batch.column("doc_id").take(pa.array(text + start)), pa.array((places - block.bounds[text]) * (most + 1) + n),
                                       pa.array(content.view(np.int64)), pa.array(found.view(np.int64))], names=["doc_id", "span", "content", "anchor"])

    return docs.mapInArrow(collect, "doc_id bigint, span bigint, content bigint, anchor bigint")


def held(block: Block, runs: pa.ListArray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the texts' `runs` (span, content, ...) they do hold, where those start, and their numbers of windows."""
    text = np.repeat(np.arange(len(block)), pc.fill_null(runs.value_lengths(), 0).to_numpy())
    span, content = (x.to_numpy() for x in runs.flatten().flatten()[:2])
    place, n = np.divmod(span, length - gram + 2)
    starts = block.bounds[text] + place
    ends = starts + n + length - 1
    inside = np.flatnonzero(ends <= block.bounds[text + 1])
    same = inside[block.hashes(starts[inside], ends[inside]).view(np.int64) == content[inside]]
    return same, starts[same], n[same]


def single_windows(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """doc_id, span and anchor of each run in `runs` (span, content, anchor), with the hashes of its windows."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in blocks(batch):
                runs = batch.column("runs").slice(start, end - start)
                found, starts, n = held(block, runs, length, gram)
                bounds = np.concatenate(([0], np.cumsum(n)))
                places = np.repeat(starts - bounds[:-1], n) + np.arange(bounds[-1])
                hashes = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(block.hashes(places, places + length).view(np.int64)))
                span, _, anchor = runs.flatten().flatten()
                row = pa.array(np.searchsorted(block.bounds, starts, "right") - 1 + start)
                yield pa.record_batch([batch.column("doc_id").take(row), span.take(pa.array(found)), anchor.take(pa.array(found)), hashes],
                                      names=["doc_id", "span", "anchor", "windows"])

    return docs.mapInArrow(collect, "doc_id bigint, span bigint, anchor bigint, windows array<bigint>")


def by_document(runs: DataFrame, *columns: str) -> DataFrame:
    """The different runs of each document as one array of structs."""
    return runs.groupBy("doc_id").agg(F.collect_set(F.struct(*columns)).alias("runs"))


def without_shared_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and `kept` (the bytes that stay) of every document.

    Removed is each byte covered by a string of `length` bytes that also starts in a document with a
    smaller doc_id. A null text is empty. A document without an id comes after all others and takes
    nothing from them; rows that share an id take nothing from each other.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = rows.where("doc_id IS NOT NULL")
    same_anchor, same_content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    parts = []
    for part in range(PARTS):
        # Dealt by anchor, equal contents lie together too.
        runs = stretches(known, length, gram, part).repartition("anchor").select(
            "*", (F.col("doc_id") > F.min("doc_id").over(same_content)).alias("gone"),
            ((F.min("content").over(same_anchor) != F.max("content").over(same_anchor))
             & (F.min("doc_id").over(same_anchor) != F.max("doc_id").over(same_anchor))).alias("varied"))
        parts.append(stored(runs.where("gone OR varied").drop("varied"), "stretches"))
        release_shuffles(docs.sparkSession)
    compared = reduce(DataFrame.union, parts)

    unsettled = by_document(compared.where("NOT gone"), "span", "content", "anchor")
    single = single_windows(known.join(unsettled, "doc_id"), length, gram).repartition("anchor")
    single = single.select("doc_id", "span", "anchor", F.posexplode("windows").alias("at", "content"))
    single = single.withColumn("first", F.min("doc_id").over(Window.partitionBy("anchor", "content"))).where("doc_id > first")
    # The span of the one window that lies `at` windows after the start of its run.
    step = length - gram + 2
    span = (F.col("span") - F.col("span") % step) + F.col("at") * step + 1
    single = stored(single.select("doc_id", span.alias("span"), "content"), "windows")
    release_shuffles(docs.sparkSession)
    removed = by_document(compared.where("gone").select("doc_id", "span", "content").union(single), "span", "content")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in blocks(batch):
                size = len(block.data)
                _, starts, n = held(block, batch.column("runs").slice(start, end - start), length, gram)
                depth = np.bincount(starts, minlength=size + 1) - np.bincount(starts + n + length - 1, minlength=size + 1)
                gone = np.cumsum(depth)[:-1] > 0
                data = block.data[~gone].tobytes()
                removed = block.per_text(np.flatnonzero(gone))
                bounds = (block.bounds - np.concatenate(([0], np.cumsum(removed)))).tolist()
                kept = [data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.record_batch([
                    batch.column("doc_id").slice(start, end - start), pa.array(np.diff(block.bounds)), pa.array(removed),
                    pa.array(block.per_text(block.runs(gone)[0])), pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                    pa.array(kept, pa.binary()),
                ], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return rows.join(removed, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
