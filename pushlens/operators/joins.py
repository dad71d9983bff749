"""Join helpers. Which side is broadcast is left to Spark, by bytes (``spark.sql.autoBroadcastJoinThreshold``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_before(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    left_time: str,
    right_time: str,
    window: Column,
    left_id: str,
    right_fields: list[str],
    carried: list[str] = [],
) -> DataFrame:
    """As-of join: for each left row, the right row with equal ``on`` keys and the latest time in the window.

    A right row qualifies when ``right_time <= left_time < right_time + window``.  It is listed under
    every day that its window touches and the join includes the day, so a key that recurs through
    all history meets only the right rows of its own days.  The latest candidate per ``left_id`` is a
    ``max`` over a struct led by the time, a mergeable aggregate, so no left key is sorted whole.
    Ties on time go to the largest remaining fields.  Left rows without a candidate are dropped.
    ``carried`` left columns, constant per ``left_id``, come along, so the left side need not be read again.
    """
    days = F.sequence(F.to_date(right_time), F.to_date(F.col(right_time) + window))
    small = right.select(*on, right_time, *right_fields, F.explode(days).alias("_day"))
    cond = F.to_date(left[left_time]) == small["_day"]
    for c in on:
        cond = cond & (left[c] == small[c])
    cond = cond & (small[right_time] <= left[left_time]) & (left[left_time] < small[right_time] + window)
    candidates = left.select(*dict.fromkeys([left_id, *on, left_time, *carried])).join(small, cond, "inner").select(
        left[left_id].alias(left_id), *[left[c].alias(c) for c in carried], F.struct(small[right_time].alias(right_time),
                                               *[small[f].alias(f) for f in right_fields]).alias("_m"))
    best = candidates.groupBy(left_id).agg(F.max("_m").alias("_m"), *[F.max(c).alias(c) for c in carried])
    return best.select(left_id, *carried, *[F.col(f"_m.{f}").alias(f) for f in [right_time, *right_fields]])
