"""Aggregate expressions: delivery counters and the seven consumption measures.

Exact distinct counts are kept exact.  Spark plans two of them in one
aggregate with an ``Expand`` and partial aggregation on (group, value), so a
hot group is spread over reducers by visitor or visit before the final count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pushlens.functions import qualifies_web_visit


def alert_counters() -> list[Column]:
    """Opens, deliveries and open rate as three independent maxima."""
    return [F.max("opens").alias("opens"), F.max("deliveries").alias("deliveries"),
            F.max("open_rate_pct").alias("open_rate_pct")]


def unique_visitors(col: str = "visitor_id") -> Column:
    return F.count_distinct(F.col(col)).alias("uniques")


def visits(col: str = "visit_id") -> Column:
    return F.count_distinct(F.col(col)).alias("visits")


def platform_visits(platform: str = "platform", web=("desktop", "mweb", "amp")) -> Column:
    """Distinct visits; on web platforms only those with a qualifying hit."""
    qualifying = F.when(qualifies_web_visit(), F.col("visit_id"))
    return F.count_distinct(
        F.when(F.col(platform).isin(list(web)), qualifying).otherwise(F.col("visit_id"))
    ).alias("visits")


def page_views() -> Column:
    """Hits of type 0."""
    return F.count_if(F.coalesce(F.col("hit_type") == 0, F.lit(False))).alias("page_views")


def count_flag(flag: str, name: str) -> Column:
    return F.count_if(F.col(flag)).alias(name)


def minutes(seconds: str, name: str) -> Column:
    """Summed whole seconds divided once by 60, unrounded."""
    return (F.coalesce(F.sum(seconds), F.lit(0)) / 60.0).alias(name)


def consumption_measures() -> list[Column]:
    """uniques, visits, page_views, video_plays, video_ad_plays and the two minute totals."""
    return [
        unique_visitors(), visits(), page_views(),
        count_flag("is_video_play", "video_plays"), count_flag("is_ad_play", "video_ad_plays"),
        minutes("video_seconds", "video_time_spent_mins"), minutes("ad_seconds", "video_ad_time_spent_mins"),
    ]


def estimated_distinct(column: str, lg_k: int) -> Column:
    """Estimated count of distinct non-NULL values, from a sketch that grows with the group up to 2**lg_k registers."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0))
