"""The attribution reports: history backfill, the daily report, and an approximate backfill.

Each report has three layers: a pure DataFrame function over hits and
alerts, a job that scans a folder of Parquet tables and applies the
product's default parameters, and reference SQL that states the same result in
the plain left-join-then-group-by form, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlens.functions import duckdb_sql as q
from pushlens.operators.attribution import consumption_report
from pushlens.operators.filters import (
    DateLike,
    as_date,
    filter_date_range,
    filter_previous_day,
    previous_day,
    push_app_hits,
)
from pushlens.operators.measures import estimated_distinct
from pushlens.sources import METRICS_COLUMNS, load_tables

# The main analytics property.
MAIN_SUITE = "scorelineglobal"
# Size of the approximate backfill's visitor and visit sketches, for a relative standard error of about 1%.
BACKFILL_DISTINCT_LG_K = 13

BACKFILL_COLUMNS = [
    "ds", "device_os", "tracking_arena", "alert_text_ascii", "has_emojis", "category", "category_arena",
    "message", "alert_platform", "send_week", "send_timestamp", "opens", "deliveries", "open_rate_pct",
    "uniques", "visits", "page_views", "video_plays", "video_ad_plays", "video_time_spent_mins",
    "video_ad_time_spent_mins",
]
BACKFILL_ALERT_KEYS = ["send_date", "category", "category_arena", "message", "alert_platform", "send_week"]
DAILY_ALERT_KEYS = ["send_date", "category", "category_arena", "audience", "message", "alert_platform",
                    "send_week", "send_time_hms", "send_weekday"]


def consumption_backfill(
    hits: DataFrame,
    alerts: DataFrame,
    suite: str = MAIN_SUITE,
    hits_from: DateLike = "2024-03-15",
    alerts_from: DateLike = "2024-01-01",
    run_date: DateLike = "2024-07-01",
    approximate: bool = False,
) -> DataFrame:
    """Delivery counters and consumption for every alert sent over history.

    Alerts are read from ``alerts_from`` and hits from ``hits_from``, both up
    to the day before ``run_date``; alerts older than the first hit day show
    zero consumption.  With ``approximate``, visitors and visits are HyperLogLog
    estimates, which drop the exact-distinct expansion of the input.
    """
    last = previous_day(run_date)
    report = consumption_report(
        filter_date_range(alerts, "send_date", alerts_from, last),
        push_app_hits(hits, suite, hits_from, last),
        BACKFILL_ALERT_KEYS,
        distinct_count=(lambda c: estimated_distinct(c, BACKFILL_DISTINCT_LG_K)) if approximate
        else F.count_distinct,
    )
    return report.withColumnRenamed("send_date", "ds").select(*BACKFILL_COLUMNS)


def consumption_daily(hits: DataFrame, alerts: DataFrame, run_date: DateLike, suite: str = MAIN_SUITE) -> DataFrame:
    """Yesterday's alerts with counters and consumption: the rows of the metrics table."""
    day = previous_day(run_date)
    report = consumption_report(
        filter_previous_day(alerts, "send_date", run_date),
        push_app_hits(hits, suite, day, day),
        DAILY_ALERT_KEYS,
    )
    return report.select(*METRICS_COLUMNS)


def consumption_for_days(hits: DataFrame, alerts: DataFrame, days: list[DateLike], suite: str = MAIN_SUITE) -> DataFrame:
    """The daily report for a set of days in one job.

    The daily report groups by ``send_date`` and pairs hits only with alerts
    of their own day, so the rows for several days are exactly the union of
    the single-day reports.  The day list reaches both scans as an ``IN``
    filter.
    """
    wanted = sorted({as_date(d) for d in days})
    report = consumption_report(
        alerts.where(F.col("send_date").isin(wanted)),
        push_app_hits(hits, suite, wanted[0], wanted[-1]).where(F.col("hit_date").isin(wanted)),
        DAILY_ALERT_KEYS,
    )
    return report.select(*METRICS_COLUMNS)


def consumption_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits, alerts = load_tables(spark, tables_dir, "hits", "alerts")
    return consumption_backfill(hits, alerts)


def approx_consumption_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits, alerts = load_tables(spark, tables_dir, "hits", "alerts")
    return consumption_backfill(hits, alerts, approximate=True)


def consumption_daily_job(spark: SparkSession, tables_dir: str, run_date: DateLike = "2024-05-16") -> DataFrame:
    hits, alerts = load_tables(spark, tables_dir, "hits", "alerts")
    return consumption_daily(hits, alerts, run_date)


# --- Reference SQL (DuckDB): a left join followed by GROUP BY -----------------------

def _hit_measures_sql() -> str:
    return f""",
    max(a.opens) AS opens, max(a.deliveries) AS deliveries, max(a.open_rate_pct) AS open_rate_pct,
    count(DISTINCT h.visitor_id) AS uniques, count(DISTINCT h.visit_id) AS visits,
    {q.count_where('h.hit_type = 0')} AS page_views,
    {q.count_where(q.has_event('h.event_list', '251'))} AS video_plays,
    {q.count_where(q.has_event('h.event_list', '723'))} AS video_ad_plays,
    CAST(coalesce(sum({q.event_seconds('h.event_list', '722')}), 0) AS DOUBLE) / 60 AS video_time_spent_mins,
    CAST(coalesce(sum({q.event_seconds('h.event_list', '725')}), 0) AS DOUBLE) / 60 AS video_ad_time_spent_mins"""


def consumption_sql(alerts_where: str, hits_from: str, hits_to: str, daily: bool, suite: str = MAIN_SUITE,
                    hits_where: str = "TRUE") -> str:
    """The report as one left join and one GROUP BY over views ``hits`` and ``alerts``."""
    hms = q.send_time_hms("a.send_time")
    keys = [
        ("send_date" if daily else "ds", "a.send_date"),
        ("device_os", q.device_os("h.app_id")),
        ("tracking_arena", q.tracking_arena("h.tracking_code")),
        ("alert_text_ascii", q.ascii_text("h.alert_text")),
        ("has_emojis", q.has_non_ascii("h.alert_text")),
        ("category", "a.category"),
        ("category_arena", q.category_arena("a.category")),
        *([("audience", "a.audience")] if daily else []),
        ("message", "a.message"),
        ("alert_platform", "a.alert_platform"),
        ("send_week", "a.send_week"),
        ("send_timestamp", q.send_timestamp("h.hit_date", hms)),
        *([("send_time_hms", hms), ("send_weekday", q.weekday_name("a.send_date"))] if daily else []),
    ]
    select = ",\n    ".join(f"{expr} AS {name}" for name, expr in keys)
    group = ", ".join(str(i + 1) for i in range(len(keys)))
    return f"""
WITH h AS ({q.push_app_hits(suite, hits_from, hits_to)} AND {hits_where}),
a AS (SELECT * FROM alerts WHERE {alerts_where})
SELECT
    {select}{_hit_measures_sql()}
FROM a LEFT JOIN h
  ON {q.letters_key('a.message')} = {q.letters_key('h.alert_text')}
 AND a.send_date = h.hit_date
 AND {q.platform_key('h.app_id')} = lower(a.alert_platform)
GROUP BY {group}
"""


CONSUMPTION_BACKFILL_SQL = consumption_sql(
    "send_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'", "2024-03-15", "2024-06-30", daily=False)
CONSUMPTION_DAILY_SQL = consumption_sql("send_date = DATE '2024-05-15'", "2024-05-15", "2024-05-15", daily=True)


def consumption_daily_sql(day: str) -> str:
    """Reference SQL for the daily report of one day."""
    return consumption_sql(f"send_date = DATE '{day}'", day, day, daily=True)


def consumption_days_sql(day_from: str, day_to: str) -> str:
    """Reference SQL for the daily report over a range of days."""
    return consumption_sql(f"send_date BETWEEN DATE '{day_from}' AND DATE '{day_to}'", day_from, day_to, daily=True)


def consumption_day_set_sql(day_set: str, day_from: str, day_to: str) -> str:
    """Reference SQL for the daily report over the days a subquery ``day_set`` lists (column ``d``)."""
    return consumption_sql(f"send_date IN (SELECT d FROM {day_set})", day_from, day_to, daily=True,
                           hits_where=f"hit_date IN (SELECT d FROM {day_set})")
