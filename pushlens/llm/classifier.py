"""A quality classifier: word vectors by random indexing, pooled per document, under a small network.

Random indexing gives every word a fixed random index vector, a few +1 and -1 among zeros, and describes a
word by the sum of the index vectors beside it over the whole corpus. Words used alike get similar vectors
without a vocabulary or a matrix factorisation. A word here is a run of letters, digits and non-ASCII
characters, or a run of other marks, so that marks stuck to words are seen for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlens.llm.storage import stored
from pushlens.llm.text_arrays import Block, blocks, mix

DIMENSIONS = 32
#: Words share this many vectors by hash, which bounds the table that every task holds to 2 MB.
BUCKETS = 1 << 14
#: Places of an index vector that are +1 or -1.
NONZERO = 2
#: The network learns from about this many labelled documents at most, drawn by a hash of their id.
LEARN_FROM = 20_000
HIDDEN = 24
STEPS = 1500
BATCH = 256
#: Pull of the weights towards zero, shared by the rows learned from.
PRIOR = 0.3
#: Features per document: the mean word vector, and the mean product of neighbouring words' vectors.
WIDTH = 2 * DIMENSIONS
_SLICE = 1 << 12  # words of a text whose vectors are looked up at a time

_KIND = np.full(256, 1, np.uint8)  # 0 white space, 1 part of a word, 2 other marks
_KIND[:128] = 2
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
_KIND[[0x20, *range(0x09, 0x0E)]] = 0


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For every bucket, the places of its index vector's nonzero entries and their signs."""
    codes = mix(np.arange(1, BUCKETS * NONZERO + 1, dtype=np.uint64)).reshape(BUCKETS, NONZERO)
    return (codes % np.uint64(DIMENSIONS)).astype(np.int64), np.where(codes >> np.uint64(63), 1.0, -1.0)


def word_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word of the block, and where each text's words begin and end among them."""
    kind = _KIND[block.data]
    edge = np.ones(len(kind) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[block.bounds] = True
    cuts = np.flatnonzero(edge)
    word = kind[cuts[:-1]] > 0
    starts, ends = cuts[:-1][word], cuts[1:][word]
    buckets = (block.hashes(starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
    return buckets, np.searchsorted(starts, block.bounds)


def followed(bounds: np.ndarray) -> np.ndarray:
    """Places of the words that have a next word in the same text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return np.flatnonzero(text[1:] == text[:-1])


def float_lists(rows: np.ndarray) -> pa.Array:
    flat = pa.array(rows.astype(np.float32).ravel())
    return pa.FixedSizeListArray.from_arrays(flat, rows.shape[1]).cast(pa.list_(pa.float32()))


def bucket_rows(vectors: np.ndarray) -> pa.RecordBatch:
    """The buckets that hold anything, with their sums."""
    seen = np.flatnonzero(vectors.any(axis=1))
    return pa.record_batch({"bucket": seen.astype(np.int32), "vector": float_lists(vectors[seen])})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The unit vector of every bucket, from the words beside its words in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        total = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for _, _, block in blocks(batch):
                words, bounds = word_buckets(block)
                at = followed(bounds)
                for word, beside in ((words[at], words[at + 1]), (words[at + 1], words[at])):
                    for k in range(NONZERO):
                        total += np.bincount(word * DIMENSIONS + places[beside, k], signs[beside, k], len(total))
        yield bucket_rows(total.reshape(BUCKETS, DIMENSIONS))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, DIMENSIONS))
        for batch in batches:
            np.add.at(total, batch.column("bucket").to_numpy(), np.reshape(batch.column("vector").flatten(), (-1, DIMENSIONS)))
        yield bucket_rows(total)

    schema = "bucket int, vector array<float>"
    found = docs.select("text").mapInArrow(count, schema).repartition("bucket").mapInArrow(add, schema).toArrow()
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    if len(found):
        vectors[found["bucket"].to_numpy()] = np.reshape(found["vector"].combine_chunks().flatten(), (-1, DIMENSIONS))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(docs: DataFrame, keys: list[str], vectors: np.ndarray) -> DataFrame:
    """`keys` and the `features` of every whole text; a text without words has zeros."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for start, end, block in blocks(batch):
                words, bounds = word_buckets(block)
                found = np.zeros((len(block), WIDTH), np.float32)
                for text, (first, last) in enumerate(zip(bounds[:-1], bounds[1:])):
                    for at in range(first, last, _SLICE):
                        part = table[words[at : min(at + _SLICE + 1, last)]]
                        found[text, :DIMENSIONS] += part[:_SLICE].sum(axis=0)
                        found[text, DIMENSIONS:] += np.einsum("ij,ij->j", part[1:], part[:-1])
                found /= np.maximum(np.diff(bounds), 1)[:, None]
                kept = [batch.column(k).slice(start, end - start) for k in keys]
                yield pa.record_batch([*kept, float_lists(found)], names=[*keys, "features"])

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keys), "features array<float>"])
    return docs.select(*keys, "text").mapInArrow(pool, schema)


@dataclass(frozen=True)
class Network:
    """One hidden layer over standardised features; `temperature` scales its output to honest probabilities."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.tanh((features - self.centre) / self.spread @ self.weights[0] + self.weights[1])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        found = self.hidden(features) @ self.weights[2] + self.weights[3]
        return 1 / (1 + np.exp(-np.clip(found / self.temperature, -50, 50)))


def log_loss(found: np.ndarray, labels: np.ndarray) -> float:
    found = np.clip(found, 1e-9, 1 - 1e-9)
    return float(-np.mean(labels * np.log(found) + (1 - labels) * np.log(1 - found)))


def trained(features: np.ndarray, labels: np.ndarray, seed: int = 7) -> Network:
    """A network fitted by Adam on four fifths of the rows; the rest sets its temperature."""
    draw = np.random.default_rng(seed)
    mixed = draw.permutation(len(labels))
    aside, fitted = mixed[: len(labels) // 5], mixed[len(labels) // 5 :]
    weights = [draw.normal(size=(WIDTH, HIDDEN)) / np.sqrt(WIDTH), np.zeros(HIDDEN), draw.normal(size=HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)]
    network = Network(features[fitted].mean(axis=0), features[fitted].std(axis=0) + 1e-6, weights)
    slopes, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        rows = fitted[draw.integers(0, len(fitted), BATCH)]
        hidden = network.hidden(features[rows])
        error = (network.probabilities(features[rows]) - labels[rows]) / BATCH
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        scaled = (features[rows] - network.centre) / network.spread
        for k, slope in enumerate((scaled.T @ back + PRIOR / len(fitted) * weights[0], back.sum(axis=0),
                                   hidden.T @ error + PRIOR / len(fitted) * weights[2], error.sum(keepdims=True))):
            slopes[k] += 0.1 * (slope - slopes[k])
            squares[k] += 0.001 * (slope**2 - squares[k])
            weights[k] -= 0.01 * slopes[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
    if not len(aside):
        return network
    # A few rows without an error don't prove certainty: each class keeps room for one unseen exception.
    ones = labels[aside].sum()
    aims = np.where(labels[aside] == 1, (ones + 1) / (ones + 2), 1 / (len(aside) - ones + 2))
    choices = [Network(network.centre, network.spread, weights, t) for t in np.geomspace(0.25, 8, 41)]
    return min(choices, key=lambda n: log_loss(n.probabilities(features[aside]), aims))


def quality_scores(docs: DataFrame, key: str, labels: DataFrame, label: str) -> DataFrame:
    """`key` and the `score` of every row of `docs`: the probability that its text is labelled 1.

    Word vectors come from all texts, the network from up to `LEARN_FROM` labelled ones. Labels other than 0 and 1
    are ignored; a document labelled twice counts twice. Only the text enters a score, so rows with equal texts score
    alike. Null, empty and blank texts share one score. Rows with a null or repeated key stay. Where all labels
    agree, or none is given, every score is their mean, or 0.5. An empty table has no scores. Texts are read a block
    at a time, and a text longer than a block as one.
    """
    features = stored(pooled(docs, [key], word_vectors(docs)), "pooled-texts")
    known = features.join(labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("_label")), key)
    classes = {int(r["_label"]): r["count"] for r in known.groupBy("_label").count().collect()}
    network, mean = None, float(classes.get(1, 0) / sum(classes.values())) if classes else 0.5
    if len(classes) == 2:
        share = F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * min(1, LEARN_FROM / sum(classes.values())))
        sample = known.where(share).select(key, "features", "_label").toArrow().sort_by([(key, "ascending"), ("_label", "ascending")])
        network = trained(np.reshape(sample["features"].combine_chunks().flatten(), (-1, WIDTH)).astype(float),
                          sample["_label"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.reshape(batch.column("features").flatten(), (-1, WIDTH))
            scores = np.full(len(found), mean) if network is None else network.probabilities(found)
            yield pa.record_batch([batch.column(key), pa.array(scores)], names=[key, "score"])

    return features.mapInArrow(score, f"`{key}` {dict(docs.dtypes)[key]}, score double")
