"""Text audits: which hit texts match which alert messages, and why others do not.

These jobs follow one alert through both inputs and expose the bytes of its
texts, the way an analyst checks a failed match by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushlens.functions import ascii_key, ascii_text, duckdb_sql as q, utf8_hex
from pushlens.operators.attribution import ALERT_COLUMNS
from pushlens.operators.filters import (
    DateLike,
    filter_previous_day,
    filter_suite,
    search_keyword,
    search_ordered_terms,
    segment_app,
)
from pushlens.operators.reports import distinct_rows, join_on_text, limit_rows
from pushlens.plans.consumption import MAIN_SUITE
from pushlens.sources import load_tables


def _keyword_hits(hits: DataFrame, suite: str, word: str, run_date: DateLike) -> DataFrame:
    """Yesterday's sports-app hits of one property whose text holds ``word`` (no fantasy exclusion)."""
    day_hits = filter_previous_day(filter_suite(hits, suite), "hit_date", run_date)
    return search_keyword(segment_app(day_hits, exclude=None), "alert_text", word)


def match_audit(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE, word: str = "final",
                run_date: DateLike = "2024-05-16") -> DataFrame:
    """Distinct (day, app, tracking code, hit text, message) matching on the strict ASCII key."""
    h = _keyword_hits(hits, suite, word, run_date).select("hit_date", "app_id", "tracking_code", "alert_text")
    a = search_keyword(filter_previous_day(alerts, "send_date", run_date), "message", word).select("message")
    return distinct_rows(join_on_text(h, a.distinct()),
                         ["hit_date", "app_id", "tracking_code", "alert_text", "message"])


def encoding_audit(hits: DataFrame, suite: str = MAIN_SUITE, word: str = "final",
                   run_date: DateLike = "2024-05-16") -> DataFrame:
    """Distinct hit texts with their UTF-8 bytes, hex form and ASCII-only form."""
    distinct = distinct_rows(_keyword_hits(hits, suite, word, run_date), ["hit_date", "app_id", "tracking_code", "alert_text"])
    return distinct.select(
        "*", F.encode("alert_text", "UTF-8").alias("text_bytes"), utf8_hex("alert_text").alias("text_hex"),
        ascii_text("alert_text").alias("sans_ascii"))


def hit_drilldown(hits: DataFrame, suite: str = MAIN_SUITE, word: str = "final",
                  run_date: DateLike = "2024-05-16") -> DataFrame:
    """The encoding audit at hit level; repeated deliveries of a hit collapse to one row."""
    cols = ["hit_id", "hit_date", "hit_ts", "visitor_id", "visit_id", "app_id", "tracking_code", "alert_text"]
    one_per_hit = _keyword_hits(hits, suite, word, run_date).select(*cols).dropDuplicates(["hit_id"])
    return one_per_hit.select(*cols, utf8_hex("alert_text").alias("text_hex"),
                              ascii_text("alert_text").alias("sans_ascii"))


def alert_sample(alerts: DataFrame, word: str = "final", run_date: DateLike = "2024-05-16", n: int = 100) -> DataFrame:
    """Up to ``n`` of yesterday's alerts whose message holds ``word``; which ones is open."""
    return limit_rows(search_keyword(filter_previous_day(alerts, "send_date", run_date), "message", word), n)


def alert_encoding_audit(alerts: DataFrame) -> DataFrame:
    """Every distinct message with its hexadecimal bytes, ASCII-only form and row count."""
    return alerts.groupBy("message").agg(F.count(F.lit(1)).alias("rows")).select(
        "message", utf8_hex("message").alias("message_hex"), ascii_text("message").alias("message_ascii"), "rows")


def text_match_pairs(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE) -> DataFrame:
    """Per day, hit texts and alert messages equal on the strict ASCII key, with row counts of each side.

    Both sides are counted per exact text before the join, so neither count is
    multiplied by the other side.
    """
    h = (segment_app(filter_suite(hits, suite), exclude=None)
         .where(F.col("alert_text").isNotNull())
         .groupBy("hit_date", "alert_text").agg(F.count(F.lit(1)).alias("hit_rows"))
         .withColumn("_key", ascii_key("alert_text")))
    a = (alerts.where(F.col("message").isNotNull())
         .groupBy("send_date", "message").agg(F.count(F.lit(1)).alias("alert_rows"))
         .withColumn("_key", ascii_key("message")))
    return h.join(a, (h["_key"] == a["_key"]) & (h["hit_date"] == a["send_date"])).select(
        F.col("hit_date").alias("match_date"), "alert_text", "message", "hit_rows", "alert_rows")


def search_ordered_terms_report(alerts: DataFrame, terms: tuple[str, ...] = ("walk", "off", "past")) -> DataFrame:
    """Alerts whose message holds the terms in order, ignoring letter case."""
    return search_ordered_terms(alerts, "message", list(terms), ignore_case=True)


# Sort order of the top-alerts report after opens: every column, so ties are fully broken.
TOP_ALERT_TIEBREAK = ["message", "alert_platform", "audience", "send_time", "category", "send_week", "open_rate_pct"]


def top_alerts(alerts: DataFrame, run_date: DateLike = "2024-05-16", n: int = 10) -> DataFrame:
    """Yesterday's alert rows ranked by direct opens; the first ``n`` with their rank."""
    order = [F.col("opens").desc_nulls_last(), F.col("deliveries").desc_nulls_last(),
             *[F.col(c).asc_nulls_first() for c in TOP_ALERT_TIEBREAK]]
    top = limit_rows(filter_previous_day(alerts, "send_date", run_date), n, order)
    # The window runs over at most n rows, already in one partition after the limit.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(*ALERT_COLUMNS, "rank")


def match_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits, alerts = load_tables(spark, tables_dir, "hits", "alerts")
    return match_audit(hits, alerts)


def encoding_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return encoding_audit(hits)


def hit_drilldown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return hit_drilldown(hits)


def alert_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (alerts,) = load_tables(spark, tables_dir, "alerts")
    return alert_sample(alerts)


def alert_encoding_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (alerts,) = load_tables(spark, tables_dir, "alerts")
    return alert_encoding_audit(alerts)


def text_match_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits, alerts = load_tables(spark, tables_dir, "hits", "alerts")
    return text_match_pairs(hits, alerts)


def search_ordered_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (alerts,) = load_tables(spark, tables_dir, "alerts")
    return search_ordered_terms_report(alerts)


def top_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (alerts,) = load_tables(spark, tables_dir, "alerts")
    return top_alerts(alerts)


# --- Reference SQL (DuckDB) --------------------------------------------------------------------

def _keyword_hits_sql(day: str, word: str) -> str:
    return ("SELECT * FROM hits WHERE suite = 'scorelineglobal' "
            f"AND hit_date = DATE '{day}' AND app_id LIKE '%app%' AND contains(lower(alert_text), '{word}')")


def match_audit_sql(day: str = "2024-05-15", word: str = "final") -> str:
    return f"""
SELECT DISTINCT h.hit_date, h.app_id, h.tracking_code, h.alert_text, a.message
FROM ({_keyword_hits_sql(day, word)}) h
JOIN (SELECT * FROM alerts WHERE send_date = DATE '{day}' AND contains(lower(message), '{word}')) a
  ON {q.ascii_key('a.message')} = {q.ascii_key('h.alert_text')}"""


def encoding_audit_sql(day: str = "2024-05-15", word: str = "final") -> str:
    return f"""
SELECT hit_date, app_id, tracking_code, alert_text, encode(alert_text) AS text_bytes,
       {q.utf8_hex('alert_text')} AS text_hex, {q.ascii_text('alert_text')} AS sans_ascii
FROM (SELECT DISTINCT hit_date, app_id, tracking_code, alert_text FROM ({_keyword_hits_sql(day, word)}))"""


def hit_drilldown_sql(day: str = "2024-05-15", word: str = "final") -> str:
    return f"""
SELECT DISTINCT hit_id, hit_date, hit_ts, visitor_id, visit_id, app_id, tracking_code, alert_text,
       {q.utf8_hex('alert_text')} AS text_hex, {q.ascii_text('alert_text')} AS sans_ascii
FROM ({_keyword_hits_sql(day, word)})"""


MATCH_AUDIT_SQL = match_audit_sql()
ENCODING_AUDIT_SQL = encoding_audit_sql()
HIT_DRILLDOWN_SQL = hit_drilldown_sql()
ALERT_ENCODING_AUDIT_SQL = f"""
SELECT message, {q.utf8_hex('message')} AS message_hex, {q.ascii_text('message')} AS message_ascii,
       count(*) AS rows
FROM alerts GROUP BY message"""
TEXT_MATCH_PAIRS_SQL = f"""
WITH h AS (SELECT hit_date, alert_text, count(*) AS hit_rows FROM hits
           WHERE suite = 'scorelineglobal' AND app_id LIKE '%app%' AND alert_text IS NOT NULL GROUP BY 1, 2),
a AS (SELECT send_date, message, count(*) AS alert_rows FROM alerts WHERE message IS NOT NULL GROUP BY 1, 2)
SELECT h.hit_date AS match_date, h.alert_text, a.message, h.hit_rows, a.alert_rows
FROM h JOIN a ON h.hit_date = a.send_date AND {q.ascii_key('h.alert_text')} = {q.ascii_key('a.message')}"""
SEARCH_ORDERED_TERMS_SQL = "SELECT * FROM alerts WHERE lower(message) LIKE '%walk%off%past%'"
TOP_ALERTS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY opens DESC NULLS LAST, deliveries DESC NULLS LAST,
    message ASC NULLS FIRST, alert_platform ASC NULLS FIRST, audience ASC NULLS FIRST, send_time ASC NULLS FIRST,
    category ASC NULLS FIRST, send_week ASC NULLS FIRST, open_rate_pct ASC NULLS FIRST) AS INTEGER) AS rank
FROM alerts WHERE send_date = DATE '2024-05-15'
QUALIFY rank <= 10"""
