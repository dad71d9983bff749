"""Numbering rows within a key without sending a whole key to one task.

``row_number().over(Window.partitionBy(key))`` sorts every row of a key in a
single task, so one huge visit (a shared fallback cookie, a bot) stalls the
stage.  ``number_within`` cuts each key into slices by a value that follows
the order, such as the hour, numbers rows inside each slice, and adds the row
count of the key's earlier slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, key: str, order: list[Column], slices: Column, name: str = "row_num") -> DataFrame:
    """Add ``name``: 1, 2, 3 ... within each ``key`` in ``order`` (a total order); NULL keys are one group.

    ``order`` holds sort expressions such as ``F.col('ts').asc_nulls_first()``.  ``slices`` is never
    NULL and never falls along that order.  The rows are shuffled once, by key and slice; the counts
    come from a second scan of those two columns, one row per slice after partial aggregation.
    """
    sliced = df.withColumn("_slice", slices)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_size")).select(
        F.col(key).alias("_key"), F.col("_slice").alias("_of"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    local = sliced.withColumn("_local", F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*order)))
    return (
        local.join(offsets, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_slice") == F.col("_of")))
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_slice", "_local", "_offset", "_key", "_of")
    )


def first_by_order(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """The first row of each key by ``order`` (ascending, NULL first), as an aggregate.

    ``min`` over a struct whose leading fields are the order columns is a
    mergeable aggregate, so partial aggregation shrinks a hot key map-side.
    NULLs sort first through a leading ``isNotNull`` flag per order column.
    """
    fields = []
    for c in order:
        fields += [F.col(c).isNotNull().alias(f"_nn_{c}"), F.col(c).alias(f"_o_{c}")]
    fields += [F.col(c).alias(c) for c in payload]
    best = df.groupBy(key).agg(F.min(F.struct(*fields)).alias("_first"))
    return best.select(key, *[F.col(f"_first.{c}").alias(c) for c in payload])


def successors(df: DataFrame, key: str, order: list[str], slices: Column, value: str) -> DataFrame:
    """Each step from one row's ``value`` to the next within a key: ``key``, ``from_value``, ``to_value``.

    Rows are in ``order`` (ascending, NULL first; together unique within a key).  A key's first row is
    reached from NULL and its last row leads to NULL, so n rows give n + 1 steps.  As in
    ``number_within``, keys are cut into ``slices``: rows meet their successors inside a slice, and
    slices are linked through their first and last rows alone.
    """
    at = F.struct(*[f.alias(f"_{i}") for i, f in enumerate(
        f for c in order for f in (F.col(c).isNotNull(), F.col(c)))])
    rows = df.select(key, slices.alias("_slice"), at.alias("_at"), F.struct(F.col(value).alias("v")).alias("_value"))
    following = F.lead("_value").over(Window.partitionBy(key, "_slice").orderBy("_at"))
    inside = rows.select(key, F.col("_value.v").alias("from_value"), following.alias("_next")).where(
        F.col("_next").isNotNull()).select(key, "from_value", F.col("_next.v").alias("to_value"))
    ends = rows.groupBy(key, "_slice").agg(F.min(F.struct("_at", "_value")).alias("_first"),
                                           F.max(F.struct("_at", "_value")).alias("_last"))
    by_slice = Window.partitionBy(key).orderBy("_slice")
    linked = ends.withColumns({"_before": F.lag("_last._value.v").over(by_slice),
                               "_ended": F.lead("_slice").over(by_slice).isNull()})
    none = F.lit(None).cast(df.schema[value].dataType)
    entered = F.struct(F.col("_before").alias("from_value"), F.col("_first._value.v").alias("to_value"))
    left = F.when(F.col("_ended"), F.struct(F.col("_last._value.v").alias("from_value"), none.alias("to_value")))
    between = linked.select(key, F.explode(F.array(entered, left)).alias("_step")).where(F.col("_step").isNotNull())
    return inside.unionByName(between.select(key, "_step.from_value", "_step.to_value"))


def hour_of(time: str) -> Column:
    """The hours from 1970 to ``time``, to slice keys that are ordered by it; NULL times come first."""
    return F.coalesce(F.unix_date(F.to_date(time)) * 24 + F.hour(time), F.lit(-(2**31)))
