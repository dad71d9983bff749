"""Scheduled jobs that keep the metrics table current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlens.functions import late_cutoff
from pushlens.operators.filters import DateLike, as_date, previous_day, push_app_hits
from pushlens.plans.consumption import MAIN_SUITE, consumption_daily, consumption_for_days
from pushlens.session import fresh_work_dir
from pushlens.sinks.metrics_table import (
    append_metrics,
    delete_day,
    read_metrics,
    refresh_day,
    replace_days,
    stage,
    stored_days,
)


def stage_report(report: DataFrame, spark: SparkSession) -> DataFrame:
    """Write a small report to the shared work folder and read it back, fixing it before tables change."""
    path = fresh_work_dir(spark, "report")
    report.write.parquet(path)
    return spark.read.parquet(path)


def _days(day_from: DateLike, day_to: DateLike) -> list[dt.date]:
    lo, hi = as_date(day_from), as_date(day_to)
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def append_day(spark: SparkSession, hits: DataFrame, alerts: DataFrame, table: str, run_date: DateLike,
               suite: str = MAIN_SUITE) -> DataFrame:
    """Append yesterday's computed rows to the table (the insert half of the daily job)."""
    append_metrics(consumption_daily(hits, alerts, run_date, suite), table)
    return read_metrics(spark, table)


def remove_day(spark: SparkSession, table: str, day: DateLike) -> DataFrame:
    """Delete one send day (the delete half of the daily job)."""
    delete_day(spark, table, day)
    return read_metrics(spark, table)


def daily_metrics_refresh(spark: SparkSession, hits: DataFrame, alerts: DataFrame, table: str,
                          run_date: DateLike, suite: str = MAIN_SUITE) -> DataFrame:
    """The scheduled job: compute yesterday's report and replace that day; reruns are harmless."""
    refresh_day(spark, consumption_daily(hits, alerts, run_date, suite), table, previous_day(run_date))
    return read_metrics(spark, table)


def metrics_history_load(spark: SparkSession, hits: DataFrame, alerts: DataFrame, table: str,
                         day_from: DateLike, day_to: DateLike, suite: str = MAIN_SUITE) -> DataFrame:
    """Fill a range of past days with the daily key set, each day its own partition.

    The whole range is computed in one job, then written with one dynamic
    partition overwrite; days of the range without rows are emptied.
    Restarting after a stop repeats the same replacement.
    """
    days = _days(day_from, day_to)
    replace_days(spark, consumption_for_days(hits, alerts, days, suite), table, days)
    return read_metrics(spark, table)


def missing_days(spark: SparkSession, table: str, run_date: DateLike) -> list[dt.date]:
    """Days from the table's first day to the day before ``run_date`` that hold no rows."""
    present = stored_days(spark, table)
    if not present:
        return []
    return [d for d in _days(min(present), previous_day(run_date)) if d not in present]


def missed_days_catch_up(spark: SparkSession, hits: DataFrame, alerts: DataFrame, table: str,
                         run_date: DateLike, suite: str = MAIN_SUITE) -> DataFrame:
    """Load every day missing from the table, leaving loaded days alone.

    Only absent days are written, so a restart after a stop finds the days
    already loaded present and skips them.
    """
    days = missing_days(spark, table, run_date)
    if days:
        replace_days(spark, consumption_for_days(hits, alerts, days, suite), table, days)
    return read_metrics(spark, table)


def late_hit_days(hits: DataFrame, suite: str = MAIN_SUITE, run_hour: int = 6) -> DataFrame:
    """Days whose attributable hits landed after that day's scheduled run."""
    kept = push_app_hits(hits, suite, None, None)
    late = kept.where(F.col("loaded_at") > late_cutoff("hit_date", run_hour))
    return late.groupBy("hit_date").agg(F.count(F.lit(1)).alias("late_rows"),
                                        F.max("loaded_at").alias("last_loaded_at"))


def late_hits_rerun(spark: SparkSession, hits: DataFrame, alerts: DataFrame, table: str,
                    suite: str = MAIN_SUITE) -> DataFrame:
    """Refresh every day that received late hits; returns the late days found."""
    report = late_hit_days(hits, suite)
    days = [r[0] for r in report.select("hit_date").collect()]
    if days:
        replace_days(spark, consumption_for_days(hits, alerts, days, suite), table, days)
    return report


def metrics_table_repair(spark: SparkSession, hits: DataFrame, alerts: DataFrame, table: str,
                         day_from: DateLike, day_to: DateLike, suite: str = MAIN_SUITE) -> DataFrame:
    """Compare every day of a range with a fresh computation and replace only the days that differ.

    Rows are compared as whole rows, repeats counted: a day differs when the stored and fresh
    multisets are not equal (a missing day, a day loaded twice, changed values).  The fresh rows are
    staged first, so the comparison and the replacement read the same computation.  Returns, per
    day present on either side, the stored and fresh row counts, the rows in the symmetric
    difference and whether the day was replaced.
    """
    days = _days(day_from, day_to)
    fresh = stage(consumption_for_days(hits, alerts, days, suite), spark, "repair")
    stored = read_metrics(spark, table).where(F.col("send_date").isin(days))
    differing = stored.exceptAll(fresh).unionByName(fresh.exceptAll(stored)).groupBy("send_date").agg(
        F.count(F.lit(1)).alias("differing_rows"))
    counts = (stored.groupBy("send_date").agg(F.count(F.lit(1)).alias("stored_rows"))
              .join(fresh.groupBy("send_date").agg(F.count(F.lit(1)).alias("fresh_rows")), "send_date", "full"))
    report = counts.join(differing, "send_date", "left").select(
        "send_date", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        F.coalesce("fresh_rows", F.lit(0)).alias("fresh_rows"),
        F.coalesce("differing_rows", F.lit(0)).alias("differing_rows"),
        (F.coalesce("differing_rows", F.lit(0)) > 0).alias("repaired"))
    report = stage_report(report, spark)
    to_replace = [r[0] for r in report.where("repaired").select("send_date").collect()]
    if to_replace:
        replace_days(spark, fresh.where(F.col("send_date").isin(to_replace)), table, to_replace)
    return report
