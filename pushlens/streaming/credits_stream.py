"""Window credits kept current as hits land: each visit belongs to the latest matching send before it opened.

A hit that lands late can turn out to be the one that opened its visit, which then moves, with all its
hits, from one send to another.  The stream therefore keeps every visit's opening hit and totals as state,
and each micro-batch passes on the visits that it changed, as they are now.  Repeated deliveries are
dropped by hit id before they reach a visit.

A changed visit is staged under every day that it has hits on, since any of them may have been its
opening day before; only under its present one does it count.  Of a visit's staged rows on a day, the one
with the most hits is the latest.  After each micro-batch, the sends of those days and the days before are
credited anew from the visits that opened then.  The state holds one entry per hit id and per visit;
choose Spark's RocksDB state store for it on a cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pushlens.operators.filters import DateLike, as_date, push_app_hits
from pushlens.plans.consumption import MAIN_SUITE
from pushlens.plans.send_reports import SEND, VISIT_TOTALS, credited_to_sends, visit_hits, window_sends, with_totals
from pushlens.sources import HITS_SCHEMA
from pushlens.streaming.common import (
    FOLD_AFTER_BATCHES,
    batch_days,
    fold_days,
    follow_changes,
    stage_batch,
    staged_or_empty,
    start,
    write_partitions,
)
from pushlens.streaming.hits_streams import hit_stream

VISIT = ["visitor_id", "open_ts", "platform_key", "letters_key", "page_views", "video_seconds"]
STAGED = ("visit_id string, hits bigint, counts boolean, visitor_id string, open_ts timestamp_ntz, platform_key string, "
          "letters_key string, page_views bigint, video_seconds bigint, day date")


def changed_visits(hits: DataFrame) -> DataFrame:
    """The visits that a micro-batch changed, under each day of their hits; ``counts`` marks a push-opened visit's first."""
    opening = F.min(F.when(F.col("hit_ts").isNotNull(), F.struct("hit_ts", "hit_id", "platform_key", "letters_key", "pushed")))
    visits = hits.groupBy("visit_id").agg(
        opening.alias("_open"), F.collect_set(F.to_date("hit_ts")).alias("_days"), F.max("visitor_id").alias("visitor_id"),
        F.count(F.lit(1)).alias("hits"), F.count_if("is_page_view").alias("page_views"), F.sum("video_seconds").alias("video_seconds"))
    return visits.withColumn("day", F.explode("_days")).select(
        "visit_id", "hits", (F.col("_open.pushed") & (F.col("day") == F.to_date("_open.hit_ts"))).alias("counts"), "visitor_id",
        F.col("_open.hit_ts").alias("open_ts"), "_open.platform_key", "_open.letters_key", "page_views", "video_seconds", "day")


def latest_visits(staged: DataFrame) -> DataFrame:
    """Each visit's latest row of each day."""
    latest = staged.groupBy("day", "visit_id").agg(F.max(F.struct("hits", "counts", *VISIT)).alias("_visit"))
    return latest.select("visit_id", "_visit.*", "day")


def window_credits_stream(spark: SparkSession, landing_dir: str, alerts: DataFrame, state_dir: str, day_from: DateLike,
                          day_to: DateLike, suite: str = MAIN_SUITE, window_hours: int = 6, files_per_batch: int = 1,
                          available_now: bool = True, fold_after: int = FOLD_AFTER_BATCHES) -> StreamingQuery:
    """Keep the visits credited to each send equal to ``window_attribution`` over all hits landed so far.

    Each start also credits anew the days whose alerts have changed since the last one.
    """
    visits = f"{state_dir}/visits"
    reach = range(-(-window_hours // 24) + 1)

    def revise(sends: DataFrame, days: list[dt.date]) -> None:
        """Credit the sends of ``days`` from the visits that opened on those days and within the window after."""
        opened_on = sorted({d + dt.timedelta(days=n) for d in days for n in reach})
        opened = latest_visits(staged_or_empty(spark, visits, "day", opened_on, STAGED)).where("counts")
        credits = credited_to_sends(opened, sends, "visit_id", ["visitor_id", *VISIT_TOTALS], window_hours)
        totals = credits.where(F.col("send_date").isin(days)).groupBy(*SEND).agg(
            F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("visitors"),
            *[F.sum(c).alias(c) for c in VISIT_TOTALS])
        write_partitions(with_totals(sends.where(F.col("send_date").isin(days)), totals), f"{state_dir}/result", ["send_date"])

    sends = follow_changes(spark, window_sends(alerts), f"{state_dir}/sends", "send_date", revise)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch.persist()
        try:
            days = batch_days(changes, "day")
            if days:
                stage_batch(changes, visits, batch_id, "day")
                revise(sends, sorted({d - dt.timedelta(days=n) for d in days for n in reach}))
                fold_days(spark, visits, "day", days, batch_id, latest_visits, fold_after)
        finally:
            changes.unpersist()

    hits = visit_hits(push_app_hits(hit_stream(spark, landing_dir, files_per_batch), suite, as_date(day_from), as_date(day_to)))
    return start(changed_visits(hits.dropDuplicates(["hit_id"])), handle, f"{state_dir}/checkpoint", available_now, landing_dir,
                 HITS_SCHEMA, "update")


def window_credits_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every send with its credited visits as of the last micro-batch."""
    return spark.read.parquet(f"{state_dir}/result").select(
        *SEND, "message", "visits", "visitors", "hits", "page_views", "video_time_spent_mins")
