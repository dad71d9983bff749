"""Hits-only engagement reports: consumption by OS, platform, tracking code and arena.

None of these joins alerts, so none has the attribution fan-out.  Each is a
filter pushed to the scan followed by one grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlens.functions import ascii_text, device_os, duckdb_sql as q, platform_key, tracking_arena, web_platform
from pushlens.operators.enrich import hit_event_columns, tag_segment, with_event_values
from pushlens.operators.filters import (
    DateLike,
    filter_previous_day,
    filter_suite,
    push_app_hits,
    search_ordered_terms,
    segment_app,
)
from pushlens.operators.reports import filter_report, group_metrics, sort_report
from pushlens.operators.measures import consumption_measures, count_flag, minutes, page_views, platform_visits
from pushlens.plans.consumption import MAIN_SUITE
from pushlens.sources import load_tables

ENGAGEMENT_COLUMNS = ["ds", "brand", "platform", "device_os", "tracking_code", "alert_text_ascii", "project",
                      "uniques", "visits", "page_views", "video_plays", "video_ad_plays", "video_time_spent_mins",
                      "video_ad_time_spent_mins"]


def engagement_report(hits: DataFrame, suite: str = MAIN_SUITE, terms: tuple[str, ...] = ("Top", "th"),
                      run_date: DateLike = "2024-05-16", platform: str = "app") -> DataFrame:
    """Yesterday's app consumption for alert texts holding ``terms`` in order (case-sensitive)."""
    kept = segment_app(search_ordered_terms(filter_previous_day(filter_suite(hits, suite), "hit_date", run_date),
                                            "alert_text", list(terms), ignore_case=False))
    narrowed = with_event_values(kept).select(
        F.col("hit_date").alias("ds"), device_os("app_id").alias("device_os"), "tracking_code",
        ascii_text("alert_text").alias("alert_text_ascii"),
        "visitor_id", "visit_id", "hit_type", "page_name", "is_video_play", "is_ad_play", "video_seconds",
        "ad_seconds",
    )
    tagged = tag_segment(narrowed, narrowed.columns, brand=suite, platform=platform, project="total")
    keys = ENGAGEMENT_COLUMNS[:7]
    measures = consumption_measures()
    measures[1] = platform_visits("platform")
    report = filter_report(group_metrics(tagged, keys, measures), F.col("project") == "total")
    return sort_report(report, [F.col("page_views").desc(), *[F.col(k).asc_nulls_first() for k in keys[:5]]])


def engagement_report_web(hits: DataFrame, suite: str = MAIN_SUITE, run_date: DateLike = "2024-05-16") -> DataFrame:
    """Yesterday's consumption across app and web; web visits count only with a qualifying hit."""
    kept = filter_previous_day(filter_suite(hits, suite), "hit_date", run_date)
    tagged = with_event_values(kept).select(
        F.col("hit_date").alias("ds"), web_platform("app_id").alias("platform"),
        device_os("app_id").alias("device_os"), tracking_arena("tracking_code").alias("tracking_arena"),
        "visitor_id", "visit_id", "hit_type", "page_name", "is_video_play", "is_ad_play", "video_seconds",
        "ad_seconds",
    )
    keys = ["ds", "platform", "device_os", "tracking_arena"]
    measures = consumption_measures()
    measures[1] = platform_visits("platform")
    return tagged.groupBy(*keys).agg(*measures).orderBy(
        F.col("page_views").desc(), *[F.col(k).asc_nulls_first() for k in keys])


def platform_visits_report(hits: DataFrame, suite: str = MAIN_SUITE) -> DataFrame:
    """Visits per day and platform; web platforms count only visits with a qualifying hit."""
    return (
        filter_suite(hits, suite)
        .withColumn("platform", web_platform("app_id"))
        .groupBy("hit_date", "platform")
        .agg(platform_visits("platform"), F.count(F.lit(1)).alias("hits"))
    )


def arena_consumption(hits: DataFrame, suite: str = MAIN_SUITE, date_from: DateLike = "2024-03-01",
                      date_to: DateLike = "2024-07-01") -> DataFrame:
    """Daily push app consumption per tracking arena, without the alert join."""
    return (
        with_event_values(push_app_hits(hits, suite, date_from, date_to))
        .withColumn("tracking_arena", tracking_arena("tracking_code"))
        .groupBy("hit_date", "tracking_arena")
        .agg(*consumption_measures())
    )


def device_os_split(hits: DataFrame, suite: str = MAIN_SUITE, date_from: DateLike = "2024-03-01",
                    date_to: DateLike = "2024-07-01") -> DataFrame:
    """Daily attributable traffic per OS label and platform key."""
    return (
        push_app_hits(hits, suite, date_from, date_to)
        .withColumns({"device_os": device_os("app_id"), "platform_key": platform_key("app_id")})
        .groupBy("hit_date", "device_os", "platform_key")
        .agg(F.count(F.lit(1)).alias("hit_rows"), F.count_distinct("visitor_id").alias("visitors"),
             F.count_distinct("visit_id").alias("visits"), page_views())
    )


def media_starts(hits: DataFrame, suite: str = MAIN_SUITE, date_from: DateLike = "2024-03-01",
                 date_to: DateLike = "2024-07-01") -> DataFrame:
    """Media starts next to video plays, per day and OS."""
    ev = hit_event_columns()
    return (
        push_app_hits(hits, suite, date_from, date_to)
        .select("hit_date", device_os("app_id").alias("device_os"),
                ev["is_video_play"].alias("is_video_play"), ev["is_media_start"].alias("is_media_start"))
        .groupBy("hit_date", "device_os")
        .agg(F.count(F.lit(1)).alias("hits"), count_flag("is_video_play", "video_plays"),
             count_flag("is_media_start", "media_starts"))
    )


def video_engagement_daily(hits: DataFrame, suite: str = MAIN_SUITE) -> DataFrame:
    """Daily video and ad viewing in the sports apps per OS, all traffic."""
    return (
        with_event_values(segment_app(filter_suite(hits, suite)))
        .withColumn("device_os", device_os("app_id"))
        .groupBy("hit_date", "device_os")
        .agg(count_flag("is_video_play", "video_plays"), count_flag("is_ad_play", "video_ad_plays"),
             F.count_distinct(F.when(F.col("is_video_play"), F.col("visitor_id"))).alias("video_viewers"),
             minutes("video_seconds", "video_time_spent_mins"), minutes("ad_seconds", "video_ad_time_spent_mins"))
    )


def engagement_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return engagement_report(hits)


def engagement_report_web_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return engagement_report_web(hits)


def platform_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return platform_visits_report(hits)


def arena_consumption_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return arena_consumption(hits)


def device_os_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return device_os_split(hits)


def media_starts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return media_starts(hits)


def video_engagement_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return video_engagement_daily(hits)


# --- Reference SQL (DuckDB) --------------------------------------------------------------------

def _measures_sql(visits: str = "count(DISTINCT visit_id)") -> str:
    return f"""count(DISTINCT visitor_id) AS uniques, {visits} AS visits,
    {q.count_where('hit_type = 0')} AS page_views,
    {q.count_where(q.has_event('event_list', '251'))} AS video_plays,
    {q.count_where(q.has_event('event_list', '723'))} AS video_ad_plays,
    CAST(coalesce(sum({q.event_seconds('event_list', '722')}), 0) AS DOUBLE) / 60 AS video_time_spent_mins,
    CAST(coalesce(sum({q.event_seconds('event_list', '725')}), 0) AS DOUBLE) / 60 AS video_ad_time_spent_mins"""


_WEB = ("CASE app_id WHEN 'scoreline_web' THEN 'desktop' WHEN 'scoreline_mweb' THEN 'mweb' "
        "WHEN 'scoreline_amp' THEN 'amp' ELSE 'app' END")
_WEB_VISITS = ("count(DISTINCT CASE WHEN platform IN ('desktop', 'mweb', 'amp') THEN "
               "CASE WHEN hit_type IN (0, 10, 11, 12) OR page_name IS NOT NULL THEN visit_id END "
               "ELSE visit_id END)")

def engagement_report_sql(day: str = "2024-05-15", pattern: str = "%Top%th%") -> str:
    return f"""
SELECT hit_date AS ds, 'scorelineglobal' AS brand, 'app' AS platform, {q.device_os('app_id')} AS device_os,
       tracking_code, {q.ascii_text('alert_text')} AS alert_text_ascii, 'total' AS project,
       {_measures_sql()}
FROM hits
WHERE suite = 'scorelineglobal' AND hit_date = DATE '{day}' AND alert_text LIKE '{pattern}'
  AND app_id LIKE '%app%' AND app_id NOT LIKE '%fantasy_app%'
GROUP BY 1, 2, 3, 4, 5, 6, 7"""


ENGAGEMENT_REPORT_SQL = engagement_report_sql()
ENGAGEMENT_REPORT_WEB_SQL = f"""
WITH h AS (SELECT *, {_WEB} AS platform FROM hits WHERE suite = 'scorelineglobal' AND hit_date = DATE '2024-05-15')
SELECT hit_date AS ds, platform, {q.device_os('app_id')} AS device_os,
       {q.tracking_arena('tracking_code')} AS tracking_arena, {_measures_sql(_WEB_VISITS)}
FROM h GROUP BY 1, 2, 3, 4"""
PLATFORM_VISITS_SQL = f"""
WITH h AS (SELECT *, {_WEB} AS platform FROM hits WHERE suite = 'scorelineglobal')
SELECT hit_date, platform, {_WEB_VISITS} AS visits, count(*) AS hits FROM h GROUP BY 1, 2"""
_PUSH = q.push_app_hits(MAIN_SUITE, "2024-03-01", "2024-07-01")
ARENA_CONSUMPTION_SQL = f"""
SELECT hit_date, {q.tracking_arena('tracking_code')} AS tracking_arena, {_measures_sql()}
FROM ({_PUSH}) GROUP BY 1, 2"""
DEVICE_OS_SPLIT_SQL = f"""
SELECT hit_date, {q.device_os('app_id')} AS device_os, {q.platform_key('app_id')} AS platform_key,
       count(*) AS hit_rows, count(DISTINCT visitor_id) AS visitors, count(DISTINCT visit_id) AS visits,
       {q.count_where('hit_type = 0')} AS page_views
FROM ({_PUSH}) GROUP BY 1, 2, 3"""
MEDIA_STARTS_SQL = f"""
SELECT hit_date, {q.device_os('app_id')} AS device_os, count(*) AS hits,
       {q.count_where(q.has_event('event_list', '251'))} AS video_plays,
       {q.count_where(q.has_event('event_list', '718'))} AS media_starts
FROM ({_PUSH}) GROUP BY 1, 2"""
VIDEO_ENGAGEMENT_DAILY_SQL = f"""
SELECT hit_date, {q.device_os('app_id')} AS device_os,
       {q.count_where(q.has_event('event_list', '251'))} AS video_plays,
       {q.count_where(q.has_event('event_list', '723'))} AS video_ad_plays,
       count(DISTINCT CASE WHEN {q.has_event('event_list', '251')} THEN visitor_id END) AS video_viewers,
       CAST(coalesce(sum({q.event_seconds('event_list', '722')}), 0) AS DOUBLE) / 60 AS video_time_spent_mins,
       CAST(coalesce(sum({q.event_seconds('event_list', '725')}), 0) AS DOUBLE) / 60 AS video_ad_time_spent_mins
FROM hits WHERE suite = 'scorelineglobal' AND app_id LIKE '%app%' AND app_id NOT LIKE '%fantasy_app%'
GROUP BY 1, 2"""
