"""Token counts of whole texts, with each distinct pre-token of the corpus encoded once.

A pre-token's number of pieces does not depend on its neighbours. So the texts are turned into
pre-token frequencies by blocks of a few thousand documents, the distinct pre-tokens of all blocks meet
by hash and are encoded once, and their piece counts return to the blocks, where frequencies times
counts add up to one number per document. No token ids are ever built.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlens.llm.byte_pairs import Encoder, encoder, vocabulary_path
from pushlens.llm.storage import stored
from pushlens.llm.text_arrays import blocks, gathered, grouped_order, span_hashes, text_bounds

#: Text that shares one list of pre-tokens, and the most documents there (their numbers take two bytes).
SHARED_BYTES, SHARED_ROWS = 8 << 20, 1 << 16
#: Groups of pre-tokens for each shuffle partition; a group is what one call encodes.
GROUPS_PER_PARTITION = 16


def frequencies(batch: pa.RecordBatch, model: Encoder) -> tuple[list[np.ndarray], tuple[np.ndarray, np.ndarray], np.ndarray]:
    """The batch's (pre-token hash, document number, frequency), each hash's text, and counts of special texts."""
    parts, keys, lengths, texts = [], [], [], []
    special_counts = np.zeros(batch.num_rows, np.int64)
    for first, _, block in blocks(batch):
        starts = model.pre_tokens(block)
        ends = np.append(starts[1:], len(block.data))
        rows = np.searchsorted(block.bounds, starts, "right") - 1
        for text in model.special_texts(block).tolist():
            whole = block.data[block.bounds[text] : block.bounds[text + 1]].tobytes().decode()
            special_counts[first + text] = len(model.encode_whole(whole))
            starts, ends, rows = (x[rows != text] for x in (starts, ends, rows))
        hashes = block.hashes(starts, ends)
        order, new = grouped_order(rows, hashes)
        at = np.flatnonzero(new)
        counts = np.diff(np.append(at, len(order)))
        parts.append((hashes[order[at]], first + rows[order[at]], counts))
        unique, where = np.unique(hashes, return_index=True)
        keys.append(unique)
        lengths.append((ends - starts)[where])
        texts.append(gathered(block.data, starts[where], ends[where]))
    if not parts:
        return [np.zeros(0, np.uint64)] * 3, (np.zeros(0, np.int64), np.zeros(0, np.uint8)), special_counts
    unique, where = np.unique(np.concatenate(keys), return_index=True)
    lengths = np.concatenate(lengths)
    ends = np.cumsum(lengths)[where]
    texts = gathered(np.concatenate(texts), ends - lengths[where], ends)
    return [np.concatenate(x) for x in zip(*parts, strict=True)], (lengths[where], texts), special_counts


def shared_rows(batch: pa.RecordBatch, keys: list[str], model: Encoder, groups: int) -> dict[str, pa.Array]:
    """One row for the whole batch: its documents, their frequencies by pre-token, and the pre-tokens by group."""
    (hashes, rows, counts), (lengths, texts), special_counts = frequencies(batch, model)
    # Pre-tokens in order of their hash; frequencies over 255 take several entries.
    order = np.argsort(hashes, kind="stable")
    hashes, rows, counts = hashes[order], rows[order], counts[order].astype(np.int64)
    times = (counts + 254) // 255
    left = np.repeat(counts, times) - 255 * (np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times))
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    unique = hashes[new]
    entries = np.add.reduceat(times, np.flatnonzero(new)) if len(unique) else times
    group = ((unique >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
    text_ends = np.concatenate(([0], np.cumsum(lengths)))
    words = [{"group": int(group[a]), "lengths": lengths[a:b].astype(np.uint32).tobytes(),
              "texts": texts[text_ends[a] : text_ends[b]].tobytes()}
             for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(group)], strict=False)]
    return {
        "block": uuid.uuid4().hex,
        "documents": batch.select(keys).to_struct_array(),
        "n_bytes": np.diff(text_bounds(batch.column("text"))),
        "special_counts": special_counts,
        "entries": entries.astype(np.uint32).tobytes(),
        "rows": np.repeat(rows, times).astype(np.uint16).tobytes(),
        "counts": np.minimum(left, 255).astype(np.uint8).tobytes(),
        "words": words,
    }


def count_tokens(docs: DataFrame, keys: list[str], vocabulary: str | None = None) -> DataFrame:
    """`keys`, n_bytes and n_tokens of every whole text, as the vocabulary's library counts them.

    Null texts count as empty and have no tokens; special strings inside a text count as the library
    takes them by default; repeated rows return as often as they came; an empty table gives no rows.
    """
    spark, path = docs.sparkSession, vocabulary_path(vocabulary)
    groups = GROUPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    types = dict(docs.dtypes)
    key_types = ", ".join(f"`{k}`: {types[k]}" for k in keys)
    schema = (f"block string, documents array<struct<{key_types}>>, n_bytes array<bigint>, special_counts array<bigint>, "
              "entries binary, rows binary, counts binary, "
              "words array<struct<`group`: bigint, lengths: binary, texts: binary>>")

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(path)
        for batch in batches:
            for start, end, _ in blocks(batch, size=SHARED_BYTES):
                for at in range(start, end, SHARED_ROWS):
                    row = shared_rows(batch.slice(at, min(SHARED_ROWS, end - at)), keys, model, groups)
                    yield pa.record_batch([as_list(v) if isinstance(v, (np.ndarray, pa.Array)) else pa.array([v])
                                           if k != "words" else words_array(v) for k, v in row.items()], names=list(row))

    def encode(table: pa.Table) -> pa.Table:
        model = encoder(path)
        lengths = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("lengths")]
        data = np.frombuffer(b"".join(x.as_buffer() for x in table.column("texts")), np.uint8)
        pieces = model.piece_counts(data, np.concatenate(lengths).astype(np.int64))
        cuts = np.cumsum([len(x) for x in lengths])[:-1]
        return table.select(["block", "group"]).append_column(
            "pieces", pa.array([x.astype(np.uint32).tobytes() for x in np.split(pieces, cuts)], pa.binary()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                values = {k: np.frombuffer(row[k].as_buffer(), t) for k, t in
                          (("entries", np.uint32), ("rows", np.uint16), ("counts", np.uint8))}
                parts = row["pieces"].values if row["pieces"].is_valid else []
                pieces = np.frombuffer(b"".join(x["pieces"].as_buffer() for x in parts), np.uint32)
                weights = np.repeat(pieces, values["entries"]).astype(np.int64) * values["counts"]
                n_bytes = row["n_bytes"].values
                totals = np.bincount(values["rows"], weights, len(n_bytes)).astype(np.int64)
                documents = row["documents"].values
                yield pa.record_batch([*documents.flatten(), n_bytes,
                                       pa.array(totals + row["special_counts"].values.to_numpy())], names=[*keys, "n_bytes", "n_tokens"])

    shared = stored(docs.select(*keys, "text").mapInArrow(share, schema), "pre-tokens")
    words = shared.select("block", F.inline("words"))
    pieces = (words.groupBy("group").applyInArrow(encode, "block string, `group` bigint, pieces binary")
              .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("group", "pieces"))).alias("pieces")))
    columns = ", ".join(f"`{k}` {types[k]}" for k in keys)
    return (shared.drop("words").join(pieces, "block", "left")
            .mapInArrow(add_up, f"{columns}, n_bytes bigint, n_tokens bigint"))


def as_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """One row that holds all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values) if isinstance(values, np.ndarray) else values)


def words_array(words: list[dict]) -> pa.ListArray:
    fields = pa.struct([("group", pa.int64()), ("lengths", pa.binary()), ("texts", pa.binary())])
    return as_list(pa.array(words, fields))
