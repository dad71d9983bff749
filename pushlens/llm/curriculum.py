"""Mixing sources to target weights along a training run whose mixture changes over time.

A source's weight at progress t, from 0 to 1, is weight * (1 + tilt * (1 - 2t)): a positive tilt brings it
early, a negative one late, and either way the weight over the whole run stays. Integrated, this gives
the words the source has delivered by t; inverted, it gives each document, at its place in the source's
shuffled order, the progress at which it is due. Sorting by that progress interleaves the sources.

Everything is built-in column functions. Running sums within a source go by SLICES parts, so that a
source with a third of all rows is no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights and tilts by turns, for the sources in ascending order of their names.
WEIGHTS, TILTS = (5.0, 2.0, 1.0), (0.5, 0.0, -0.5)
MAX_REPEATS = 3
SLICES = 1024


def by_turns(values: tuple[float, ...]) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.col("turn") % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, tilts: tuple[float, ...] = TILTS) -> DataFrame:
    """source, source_size, target and tilt, from the words (`size`) of parts of the sources.

    The targets share all words by weight. None exceeds MAX_REPEATS times its source: in order of that
    limit per weight, a source reaches its limit if the level, which is what the sources not yet at theirs
    get per weight, is no lower. The highest level is the final one.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("turn", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    sources = sources.select("*", by_turns(weights).alias("weight"), by_turns(tilts).alias("tilt"), (MAX_REPEATS * F.col("source_size")).alias("most"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), "turn").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("level", rest / weight)
    target = F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"), "tilt")


def due(share: Column, tilt: Column) -> Column:
    """The progress at which a source has delivered the given share of its words."""
    return 2 * share / (1 + tilt + F.sqrt(F.greatest(F.lit(0.0), (1 + tilt) * (1 + tilt) - 4 * tilt * share)))


def mix_sources(docs: DataFrame, columns: list[str], weights: tuple[float, ...] = WEIGHTS, tilts: tuple[float, ...] = TILTS) -> DataFrame:
    """Every document's `row` (a struct of `columns`), size, source_size, target, copies and position.

    Copies of a source's documents are laid end to end, all first copies before all second ones; those
    whose middle lies within the target are taken. `position` is the progress at which the first is due,
    null without any. Whole documents are taken, so a source misses its target by half a document at
    most. A null text has no words, a null source is a source of its own, and repeated rows count each.
    """
    order = F.xxhash64("doc_id", "text")
    rows = docs.select(F.struct(*columns).alias("row"), "source", order.alias("order"), F.pmod(order, F.lit(SLICES)).alias("slice"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = stored(rows.groupBy("source", "slice").agg(F.sum("size").alias("size")), "source-sizes")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sizes.select(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"),
                          F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("slice_start"))
    targets = source_targets(sizes, weights, tilts).withColumnRenamed("source", "target_source")
    plan = stored(slices.join(targets, F.col("of_source").eqNullSafe(F.col("target_source"))).drop("target_source"), "mixture")

    within = Window.partitionBy("source", "slice").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
    middle = F.col("slice_start") + F.col("start") + F.col("size") / 2
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.floor((F.col("target") - middle) / F.col("source_size")) + 1)).otherwise(0)
    rows = rows.select("row", "size", "source_size", "target", "tilt", copies.cast("int").alias("copies"), middle.alias("middle"))
    return rows.withColumn("position", F.when(F.col("copies") > 0, due(F.col("middle") / F.col("target"), F.col("tilt"))))


def training_order(docs: DataFrame) -> DataFrame:
    """The documents in the order of training, each as often as it is taken."""
    mixed = mix_sources(docs, docs.columns).where("copies > 0")
    repeats = mixed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    share = (F.col("middle") + F.col("copy") * F.col("source_size")) / F.col("target")
    return repeats.select("row", due(share, F.col("tilt")).alias("position")).orderBy("position").select("row.*")
