"""Row-level views of the hit log and alert table: typed scans, filters and enrichments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlens.functions import duckdb_sql as q
from pushlens.operators.attribution import ALERT_COLUMNS, attribute_hits
from pushlens.operators.enrich import alert_label_columns, flag_page_event, hit_event_columns, hit_label_columns
from pushlens.operators.filters import filter_country, push_app_hits, segment_allowlist
from pushlens.operators.windows import hour_of, number_within
from pushlens.plans.consumption import MAIN_SUITE
from pushlens.sources import load_tables, scan_alerts, scan_hits, table_path

PUSH_APP_COLUMNS = ["hit_id", "hit_date", "hit_ts", "visitor_id", "visit_id", "hit_type", "page_name", "app_id",
                    "tracking_code", "alert_text", "event_list"]
SEGMENT_COLUMNS = ["hit_id", "hit_date", "visitor_id", "visit_id", "app_id", "app_build", "raw_page_name", "country"]
# The sports-app segment by allow-list: builds and app ids of the sports apps.
SEGMENT_BUILDS = ["scorelineapp-iphone", "scorelineapp-ipad", "scorelineapp-android", "scorelineapp-atablet",
                  "scorelineapp"]
SEGMENT_APP_IDS = ["scoreline_app_ios", "scoreline_app_android"]
# Pages that are not engagement: the launch screen and the navigation drawer.
SKIPPED_PAGES = ["launch screen", "left drawer"]


def scan_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_hits(spark, table_path(tables_dir, "hits"))


def scan_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_alerts(spark, table_path(tables_dir, "alerts"))


def push_app_hits_job(spark: SparkSession, tables_dir: str, suite: str = MAIN_SUITE,
                      date_from: str = "2024-03-15", date_to: str = "2024-06-30") -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return push_app_hits(hits, suite, date_from, date_to).select(*PUSH_APP_COLUMNS)


def enrich_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    labels = hit_label_columns()
    return hits.select("hit_id", *[labels[c].alias(c) for c in
                                   ["device_os", "platform_key", "alert_text_ascii", "has_emojis", "ascii_key",
                                    "letters_key", "tracking_arena"]])


def hit_event_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    ev = hit_event_columns()
    return hits.select("hit_id", *[ev[c].alias(c) for c in
                                   ["event_ids_text", "is_video_play", "is_ad_play", "is_media_start",
                                    "video_seconds", "ad_seconds"]])


def enrich_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (alerts,) = load_tables(spark, tables_dir, "alerts")
    return alerts.withColumns(alert_label_columns())


def attribute_hits_job(spark: SparkSession, tables_dir: str, suite: str = MAIN_SUITE,
                       date_from: str = "2024-03-01", date_to: str = "2024-07-01") -> DataFrame:
    hits, alerts = load_tables(spark, tables_dir, "hits", "alerts")
    return attribute_hits(alerts, push_app_hits(hits, suite, date_from, date_to))


def flag_page_event_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return flag_page_event(hits).select("hit_id", "hit_type", "page_name", "pv_event")


def rank_hits(hits: DataFrame) -> DataFrame:
    """Number each visit's hits by time (NULL first), ties broken by hit id."""
    return number_within(
        hits.select("hit_id", "visit_id", "hit_ts"), "visit_id",
        [F.col("hit_ts").asc_nulls_first(), F.col("hit_id").asc_nulls_first()],
        slices=hour_of("hit_ts"), name="hit_rank",
    ).select("hit_id", "visit_id", "hit_ts", "hit_rank")


def rank_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return rank_hits(hits)


def segment_allowlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return segment_allowlist(hits, SEGMENT_BUILDS, SEGMENT_APP_IDS, SKIPPED_PAGES).select(*SEGMENT_COLUMNS)


def filter_country_job(spark: SparkSession, tables_dir: str, code: str = "usa") -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return filter_country(hits, code).select(*SEGMENT_COLUMNS)


# --- Reference SQL (DuckDB) --------------------------------------------------------------------

SCAN_HITS_SQL = "SELECT * FROM hits"
SCAN_ALERTS_SQL = "SELECT * FROM alerts"
PUSH_APP_HITS_SQL = (f"SELECT {', '.join(PUSH_APP_COLUMNS)} FROM ("
                     f"{q.push_app_hits(MAIN_SUITE, '2024-03-15', '2024-06-30')})")
ENRICH_HITS_SQL = f"""
SELECT hit_id, {q.device_os('app_id')} AS device_os, {q.platform_key('app_id')} AS platform_key,
       {q.ascii_text('alert_text')} AS alert_text_ascii, {q.has_non_ascii('alert_text')} AS has_emojis,
       {q.ascii_key('alert_text')} AS ascii_key, {q.letters_key('alert_text')} AS letters_key,
       {q.tracking_arena('tracking_code')} AS tracking_arena
FROM hits"""
HIT_EVENT_VALUES_SQL = f"""
SELECT hit_id, {q.event_ids_text('event_list')} AS event_ids_text,
       {q.has_event('event_list', '251')} AS is_video_play, {q.has_event('event_list', '723')} AS is_ad_play,
       {q.has_event('event_list', '718')} AS is_media_start,
       {q.event_seconds('event_list', '722')} AS video_seconds, {q.event_seconds('event_list', '725')} AS ad_seconds
FROM hits"""
ENRICH_ALERTS_SQL = f"""
SELECT *, {q.category_arena('category')} AS category_arena, {q.send_time_hms('send_time')} AS send_time_hms,
       {q.weekday_name('send_date')} AS send_weekday, {q.letters_key('message')} AS letters_key,
       lower(alert_platform) AS platform_key
FROM alerts"""
ATTRIBUTE_HITS_SQL = f"""
WITH h AS ({q.push_app_hits(MAIN_SUITE, '2024-03-01', '2024-07-01')})
SELECT {', '.join('a.' + c for c in ALERT_COLUMNS)}, h.hit_id, h.visitor_id, h.visit_id, h.hit_date, h.hit_type,
       h.app_id, h.tracking_code, h.alert_text, h.event_list
FROM alerts a LEFT JOIN h
  ON {q.letters_key('a.message')} = {q.letters_key('h.alert_text')}
 AND a.send_date = h.hit_date AND {q.platform_key('h.app_id')} = lower(a.alert_platform)"""
FLAG_PAGE_EVENT_SQL = ("SELECT hit_id, hit_type, page_name, "
                       "CAST(CASE WHEN hit_type = 0 OR page_name IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) "
                       "AS pv_event FROM hits")
RANK_HITS_SQL = ("SELECT hit_id, visit_id, hit_ts, CAST(row_number() OVER (PARTITION BY visit_id "
                 "ORDER BY hit_ts ASC NULLS FIRST, hit_id ASC NULLS FIRST) AS INTEGER) AS hit_rank FROM hits")
SEGMENT_ALLOWLIST_SQL = f"""
SELECT {', '.join(SEGMENT_COLUMNS)} FROM hits
WHERE (app_build IN ({', '.join(repr(b) for b in SEGMENT_BUILDS)})
       OR app_id IN ({', '.join(repr(a) for a in SEGMENT_APP_IDS)}))
  AND (raw_page_name IS NULL OR (raw_page_name NOT LIKE '%launch screen%' AND raw_page_name NOT LIKE '%left drawer%'))"""
FILTER_COUNTRY_SQL = f"SELECT {', '.join(SEGMENT_COLUMNS)} FROM hits WHERE lower(country) = 'usa'"
