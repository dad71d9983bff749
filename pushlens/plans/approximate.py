"""Dashboard queries that trade exactness of a column for one pass over the hit log.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are mergeable
sketches: executors build partial sketches and only those are shuffled, so
neither a popular group nor a hot visitor lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushlens.functions import VIDEO_SECONDS, device_os, event_seconds
from pushlens.operators.filters import DateLike, push_app_hits
from pushlens.operators.measures import estimated_distinct
from pushlens.plans.consumption import MAIN_SUITE
from pushlens.sources import load_tables

# Size of the distinct-count sketches, for a relative standard error of about 0.7%.
# Small groups take small sketches.
DISTINCT_LG_K = 14
# Accuracy of percentile_approx: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_daily_uniques(hits: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per day, property and OS: exact rows and estimated distinct visitors and visits."""
    return hits.withColumn("device_os", device_os("app_id")).groupBy("hit_date", "suite", "device_os").agg(
        F.count(F.lit(1)).alias("rows"),
        estimated_distinct("visitor_id", lg_k).alias("approx_visitors"),
        estimated_distinct("visit_id", lg_k).alias("approx_visits"))


def top_alert_texts(hits: DataFrame, suite: str = MAIN_SUITE, date_from: DateLike = "2024-03-01",
                    date_to: DateLike = "2024-07-01", n: int = 100) -> DataFrame:
    """The ``n`` alert texts with the most attributable hit rows, ranked.

    Texts are counted with partial aggregation, so a text holding a third of
    all rows is one pre-aggregated row per task; the count is exact, which is
    within any error bound a sketch would allow, and only the top ``n`` rows
    are ordered.
    """
    counts = (push_app_hits(hits, suite, date_from, date_to).where(F.col("alert_text").isNotNull())
              .groupBy("alert_text").agg(F.count(F.lit(1)).alias("est_rows")))
    top = counts.orderBy(F.col("est_rows").desc(), F.col("alert_text")).limit(n)
    # At most n rows remain, so the ranking window runs over a bounded set.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("est_rows").desc(),
                                                                        F.col("alert_text"))))
    return ranked.select("rank", "alert_text", "est_rows")


def visit_video_quantiles(hits: DataFrame, suite: str = MAIN_SUITE, date_from: DateLike = "2024-03-01",
                          date_to: DateLike = "2024-07-01", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day: push-opened visits and the approximate median and 90th percentile of their video minutes.

    Repeated deliveries of a hit count once: seconds are taken per hit id
    before they are summed per visit and day.
    """
    per_hit = (push_app_hits(hits, suite, date_from, date_to)
               .select("hit_date", "visit_id", "hit_id", event_seconds("event_list", VIDEO_SECONDS).alias("s"))
               .groupBy("hit_date", "visit_id", "hit_id").agg(F.max("s").alias("s")))
    per_visit = per_hit.groupBy("hit_date", "visit_id").agg((F.sum("s") / 60.0).alias("video_mins"))
    q = F.percentile_approx("video_mins", [0.5, 0.9], accuracy)
    return per_visit.groupBy("hit_date").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q")).select(
        "hit_date", "visits", F.col("_q")[0].alias("p50_video_mins"), F.col("_q")[1].alias("p90_video_mins"))


def approx_daily_uniques_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return approx_daily_uniques(hits)


def approx_top_alert_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return top_alert_texts(hits)


def approx_visit_video_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return visit_video_quantiles(hits)
