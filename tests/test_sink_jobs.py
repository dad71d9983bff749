"""Scheduled jobs on the metrics table: history load, catch-up of missed days and late-hit reruns.

Uses the made-up tables of ``made_up_tables``; stored rows for other days are made up here too.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from helpers import spark_rows
from made_up_tables import DAYS, made_up_alerts, made_up_hits
from pushlens.plans.consumption import consumption_daily, consumption_for_days
from pushlens.session import fresh_work_dir
from pushlens.sinks import jobs
from pushlens.sinks.metrics_table import create_metrics_table, read_metrics
from pushlens.sources import METRICS_SCHEMA

OLD_DAY = dt.date(2024, 4, 28)


def _stored_row(day, message):
    return (day, "iOS", "nfl", "old", False, "news,nfl", "nfl", "all", message, "iOS", 17, None, "12:00:00",
            "Sunday", 5, 100, 5.0, 1, 1, 1, 0, 0, 0.0, 0.0)


def _table(spark, rows):
    name = f"jobs_test_{uuid.uuid4().hex[:8]}"
    create_metrics_table(spark, name, fresh_work_dir(spark, "test-jobs"),
                         spark.createDataFrame(rows, METRICS_SCHEMA))
    return name


def test_history_load_replaces_the_range_and_survives_a_rerun(spark):
    hits, alerts = made_up_hits(spark), made_up_alerts(spark)
    outside = _stored_row(OLD_DAY, "kept")
    table = _table(spark, [outside, outside, _stored_row(DAYS[1], "stale")])
    jobs.metrics_history_load(spark, hits, alerts, table, DAYS[0], DAYS[-1])
    first = spark_rows(read_metrics(spark, table))
    jobs.metrics_history_load(spark, hits, alerts, table, DAYS[0], DAYS[-1])
    assert spark_rows(read_metrics(spark, table)) == first
    want = consumption_for_days(hits, alerts, DAYS).unionByName(
        spark.createDataFrame([outside, outside], METRICS_SCHEMA))
    assert first == spark_rows(want)


def test_catch_up_loads_only_missing_days_and_restarts_cleanly(spark):
    hits, alerts = made_up_hits(spark), made_up_alerts(spark)
    kept = _stored_row(DAYS[1], "already loaded")
    table = _table(spark, [_stored_row(DAYS[0] - dt.timedelta(days=1), "first day"), kept])
    run_date = DAYS[-1] + dt.timedelta(days=1)
    assert jobs.missing_days(spark, table, run_date) == [DAYS[0], DAYS[2]]
    jobs.missed_days_catch_up(spark, hits, alerts, table, run_date)
    once = spark_rows(read_metrics(spark, table))
    jobs.missed_days_catch_up(spark, hits, alerts, table, run_date)
    assert spark_rows(read_metrics(spark, table)) == once
    day1 = read_metrics(spark, table).where(F.col("send_date") == DAYS[1])
    assert spark_rows(day1) == spark_rows(spark.createDataFrame([kept], METRICS_SCHEMA))
    day2 = read_metrics(spark, table).where(F.col("send_date") == DAYS[2])
    assert spark_rows(day2) == spark_rows(consumption_daily(hits, alerts, DAYS[2] + dt.timedelta(days=1)))


def test_late_hit_rerun_refreshes_the_listed_days(spark):
    hits, alerts = made_up_hits(spark), made_up_alerts(spark)
    table = _table(spark, [_stored_row(d, "stale") for d in DAYS])
    report = jobs.late_hits_rerun(spark, hits, alerts, table)
    late_days = sorted(r.hit_date for r in report.collect())
    assert late_days
    for day in DAYS:
        stored = read_metrics(spark, table).where(F.col("send_date") == day)
        if day in late_days:
            assert spark_rows(stored) == spark_rows(consumption_daily(hits, alerts, day + dt.timedelta(days=1)))
        else:
            assert [r.message for r in stored.collect()] == ["stale"]


def test_repair_replaces_only_days_that_differ(spark):
    hits, alerts = made_up_hits(spark), made_up_alerts(spark)
    good_day = consumption_daily(hits, alerts, DAYS[0] + dt.timedelta(days=1)).collect()
    stale = _stored_row(DAYS[1], "stale")
    table = _table(spark, [tuple(r) for r in good_day] + [stale, stale, _stored_row(OLD_DAY, "outside")])
    report = {r.send_date: r for r in jobs.metrics_table_repair(spark, hits, alerts, table, DAYS[0], DAYS[-1])
              .collect()}
    assert not report[DAYS[0]].repaired and report[DAYS[0]].differing_rows == 0
    assert report[DAYS[1]].repaired and report[DAYS[1]].stored_rows == 2
    assert report[DAYS[2]].repaired and report[DAYS[2]].stored_rows == 0
    want = consumption_for_days(hits, alerts, DAYS).unionByName(
        spark.createDataFrame([_stored_row(OLD_DAY, "outside")], METRICS_SCHEMA))
    assert spark_rows(read_metrics(spark, table)) == spark_rows(want)
