"""Quality rules: text statistics, and multivariate outliers by language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushlens.llm.storage import stored
from pushlens.llm.text_arrays import Block, blocks, grouped_order, shingle_hashes

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
WINDOW = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS.encode())] = True


def block_statistics(block: Block) -> list[np.ndarray]:
    """The STATISTICS of each text of the block."""
    starts, ends = block.words()
    word_bounds = np.searchsorted(starts, block.bounds)
    n_words = np.diff(word_bounds)
    characters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    word_chars = np.diff(np.concatenate(([0], np.cumsum(characters[ends] - characters[starts])))[word_bounds])

    line_starts, line_ends = block.runs(block.data != 0x0A)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    text_of_line = np.searchsorted(block.bounds, line_starts, "right") - 1
    order, first = grouped_order(text_of_line, block.hashes(line_starts, line_ends))
    n_dup_lines = np.bincount(text_of_line[order[~first]], minlength=len(block))

    text_of_word = np.repeat(np.arange(len(block)), n_words)
    windows = shingle_hashes(block.hashes(starts, ends), WINDOW)
    whole = np.flatnonzero(text_of_word[: len(windows)] == text_of_word[len(text_of_word) - len(windows) :])
    order, first = grouped_order(text_of_word[whole], windows[whole])
    repeated = whole[order[~first | ~np.append(first[1:], True)]]
    depth = np.bincount(repeated, minlength=len(starts) + 1)[: len(starts) + 1]
    depth -= np.bincount(repeated + WINDOW, minlength=len(starts) + 1)[: len(starts) + 1]
    covered = np.concatenate(([0], np.cumsum(np.cumsum(depth[: len(starts)]) > 0)))
    return [n_words, word_chars, block.per_text(np.flatnonzero(_SYMBOL[block.data])), n_dup_lines, np.diff(covered[word_bounds])]


def text_statistics(docs: DataFrame, keys: list[str]) -> DataFrame:
    """`keys` and the STATISTICS of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in blocks(batch):
                kept = [batch.column(k).slice(start, end - start) for k in keys]
                yield pa.record_batch(kept + [pa.array(x.astype(np.int64)) for x in block_statistics(block)],
                                      names=[*keys, *STATISTICS])

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keys), *(f"{s} bigint" for s in STATISTICS)])
    return docs.select(*keys, "text").mapInArrow(measure, schema)


#: Standard deviations that a transformed statistic is given at least; uniform groups then stay tolerant.
FLOORS = {"word_length": 0.06, "symbols": 0.1, "line_repeats": 0.02, "word_repeats": 0.1}
FEATURES = tuple(FLOORS)
PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
CORE = 0.75
#: Makes the covariance of the closest 75% consistent for normal data in four dimensions.
CORE_SCALE = 1.486
MAX_DISTANCE = 4.5
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def features() -> dict[str, Column]:
    """The transformed statistics; 20 added words of average length steady those of short texts."""
    n = F.col("n_words") + 20
    return {"word_length": F.log((F.col("word_chars") + 100) / n), "symbols": F.sqrt(F.col("n_symbols") / n),
            "line_repeats": F.col("n_dup_lines") / n, "word_repeats": F.col("n_repeat_words") / n}


def base_failed() -> Column:
    """Fewer than 20 words, or over 30% of them in repeated windows of eight."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def distance_squared(values: dict[str, Column]) -> Column:
    """The squared Mahalanobis distance of the features to the model's centre."""
    off = [values[f] - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    return sum(((1 if i == j else 2) * F.col("inverse")[k] * off[i] * off[j] for k, (i, j) in enumerate(PAIRS)), F.lit(0.0))


def with_inverse(moments: DataFrame) -> DataFrame:
    """Turn each group's centre and covariance (upper triangle) into the centre and the inverse."""

    def invert(frames):
        for frame in frames:
            out = []
            for covariance in frame["covariance"]:
                matrix = np.zeros((len(FEATURES), len(FEATURES)))
                for value, (i, j) in zip(covariance, PAIRS, strict=True):
                    matrix[i, j] = matrix[j, i] = value
                floor = np.array(list(FLOORS.values()))
                values, vectors = np.linalg.eigh(matrix * CORE_SCALE / np.outer(floor, floor))
                inverse = (vectors / np.maximum(values, 1.0)) @ vectors.T / np.outer(floor, floor)
                out.append([inverse[i, j] for i, j in PAIRS])
            yield frame[["group", "centre"]].assign(inverse=out)

    return moments.mapInPandas(invert, "group string, centre array<double>, inverse array<double>")


def fit_outlier_model(measured: DataFrame, steps: int = 3) -> DataFrame:
    """A minimum-covariance-determinant estimate for each language and source, over all rows.

    `measured` holds lang, source and the STATISTICS. From the medians and quartile ranges, each
    concentration step takes the 75% of a group's rows that lie closest and estimates anew; the
    determinant never grows. Rows that fail the base rules are left out. One row per group returns.
    """
    rows = measured.where(~base_failed()).select(group_key(), *(c.alias(f) for f, c in features().items()))
    quartiles = rows.groupBy("group").agg(*(F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f) for f in FEATURES))
    spread = [F.pow((F.col(f)[2] - F.col(f)[0]) / 1.349, F.lit(2)) / CORE_SCALE for f in FEATURES]
    model = with_inverse(quartiles.select(
        "group", F.array(*(F.col(f)[1] for f in FEATURES)).alias("centre"),
        F.array(*(spread[i] if i == j else F.lit(0.0) for i, j in PAIRS)).alias("covariance")))
    model = stored(model, "outlier-start")
    for _ in range(steps):
        named = {f: F.col(f) for f in FEATURES}
        near = rows.join(model, "group").select("group", *FEATURES, distance_squared(named).alias("distance"))
        limits = near.groupBy("group").agg(F.percentile_approx("distance", CORE).alias("limit"))
        core = near.join(limits, "group").where("distance <= limit")
        moments = core.groupBy("group").agg(
            F.array(*(F.avg(f) for f in FEATURES)).alias("centre"),
            F.array(*(F.covar_pop(FEATURES[i], FEATURES[j]) for i, j in PAIRS)).alias("covariance"))
        model = stored(with_inverse(moments), "outlier-model")
    return model


def group_key() -> Column:
    """Language and source as one string; null differs from every value."""
    return F.to_json(F.struct("lang", "source")).alias("group")


def judge(measured: DataFrame, model: DataFrame) -> DataFrame:
    """Add `base_failed`, `distance` and `kept` to measured rows.

    Rows that pass the base rules are kept within MAX_DISTANCE of their group's centre.
    """
    model = model.select(F.col("group").alias("_group"), "centre", "inverse")
    return (measured.join(model, group_key() == F.col("_group"), "left")
            .select(*measured.columns, base_failed().alias("base_failed"),
                    F.sqrt(distance_squared(features())).alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The STATISTICS of every document with its verdict: doc_id, lang, source, ..., base_failed, distance, kept.

    A null or empty text has no words and fails; documents without a language or source form groups
    of their own; repeated rows are judged one by one; an empty table gives no rows.
    """
    measured = stored(text_statistics(docs, ["doc_id", "lang", "source"]), "text-statistics")
    return judge(measured, fit_outlier_model(measured))


def without_outliers(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns; texts are measured twice rather than shuffled."""
    model = fit_outlier_model(stored(text_statistics(docs, ["lang", "source"]), "text-statistics"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "lang", "source", "text")
    return judge(text_statistics(rows, ["row", "lang", "source"]), model).where("kept").select("row.*")
