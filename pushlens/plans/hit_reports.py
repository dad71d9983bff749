"""Hit-log monitoring: feed duplicates, daily volume, defect counts and duration-value profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlens.functions import AD_SECONDS, VIDEO_SECONDS, duckdb_sql as q, late_cutoff, parse_whole_number, value_class
from pushlens.operators.windows import first_by_order
from pushlens.plans.consumption import MAIN_SUITE
from pushlens.sources import load_tables


def duplicate_hits_audit(hits: DataFrame) -> DataFrame:
    """Per day: rows, distinct hit ids, ids delivered more than once, and extra rows."""
    per_id = hits.groupBy("hit_date", "hit_id").agg(F.count(F.lit(1)).alias("_copies"))
    return per_id.groupBy("hit_date").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_hits"),
        F.count_if(F.col("_copies") > 1).alias("repeated_ids"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("extra_rows"),
    )


def daily_hit_volume(hits: DataFrame) -> DataFrame:
    """Per day and property: rows, distinct hits, visitors and the busiest visitor's share.

    One scan feeds three chained aggregates: copies per hit, then rows and
    distinct hits per visitor, then the day.  Rows sharing a hit id are copies,
    so a hit id belongs to one visitor and distinct hits add up across
    visitors.  Each level aggregates map-side first, so the hot fallback
    cookie reaches the shuffle as one partial row per task.
    """
    per_hit = hits.groupBy("hit_date", "suite", "visitor_id", "hit_id").agg(F.count(F.lit(1)).alias("_copies"))
    per_visitor = per_hit.groupBy("hit_date", "suite", "visitor_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_hits"))
    return per_visitor.groupBy("hit_date", "suite").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_hits").cast("long").alias("distinct_hits"),
        F.count("visitor_id").alias("visitors"),
        F.max(F.when(F.col("visitor_id").isNotNull(), F.col("_rows"))).alias("top_visitor_rows"),
    ).withColumn("top_visitor_share", F.col("top_visitor_rows") / F.col("rows"))


def _bad_seconds(events: str, code: str):
    entry = F.filter(F.col(events), lambda e: e["id"] == code)
    return F.exists(entry, lambda e: parse_whole_number(e["value"]).isNull())


def hits_quality_report(hits: DataFrame) -> DataFrame:
    """Per day: rows and counts of each known defect, dropping nothing.

    Hit ids are never NULL, so the distinct hits of a day are its (day, hit id) groups.
    """
    tc = F.col("tracking_code")
    bad_tracking = tc.isNotNull() & ((F.size(F.split(tc, r"\|", -1)) < 5) | tc.contains("\n"))
    flags = hits.select(
        "hit_date", "hit_id",
        F.col("hit_ts").isNull().alias("null_ts"),
        F.col("hit_type").isNull().alias("null_hit_type"),
        bad_tracking.alias("bad_tracking"),
        F.col("event_list").isNull().alias("null_events"),
        F.coalesce(F.size("event_list") == 0, F.lit(False)).alias("empty_events"),
        F.coalesce(_bad_seconds("event_list", VIDEO_SECONDS), F.lit(False)).alias("bad_video_seconds"),
        (F.col("loaded_at") > late_cutoff("hit_date")).alias("late_rows"),
    )
    names = ["null_ts", "null_hit_type", "bad_tracking", "null_events", "empty_events", "bad_video_seconds",
             "late_rows"]
    # Rows are first counted per (day, hit id), with each defect counted per row, so repeats are
    # neither lost nor expanded; the day totals then add these up.
    per_hit = flags.groupBy("hit_date", "hit_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.coalesce(F.col(n), F.lit(False))).alias(n) for n in names])
    return per_hit.groupBy("hit_date").agg(
        F.sum("_rows").cast("long").alias("rows"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        *[F.sum(n).cast("long").alias(n) for n in names],
    )


def event_value_quality(hits: DataFrame) -> DataFrame:
    """Entries of the duration events by value class, with the seconds each class contributes."""
    # Keep only the duration entries inside each list before exploding, so one row is made per
    # duration entry rather than per event.
    durations = F.filter("event_list", lambda e: e["id"].isin(VIDEO_SECONDS, AD_SECONDS))
    entries = hits.select(F.explode(durations).alias("e"))
    classified = entries.select(F.col("e.id").alias("event_id"), value_class("e.value").alias("value_class"),
                                parse_whole_number("e.value").alias("_seconds"))
    return classified.groupBy("event_id", "value_class").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum(F.when(F.col("value_class") == "integer", F.col("_seconds"))), F.lit(0)).cast("long")
        .alias("seconds"))


def visit_summary(hits: DataFrame, suite: str = MAIN_SUITE) -> DataFrame:
    """Each visit of one property: visitor, first day, time span, depth, page views, push origin.

    Repeated deliveries collapse per (visit, hit) first; the visit totals are
    then plain counts, so no expansion for distinct counts is needed and a
    huge visit is spread by hit id before its final aggregate.
    """
    per_hit = hits.where(F.col("suite") == suite).groupBy("visit_id", "hit_id").agg(
        F.min("visitor_id").alias("visitor_id"), F.min("hit_date").alias("hit_date"),
        F.min("hit_ts").alias("t0"), F.max("hit_ts").alias("t1"),
        F.max(F.col("hit_type") == 0).alias("is_page_view"),
        F.max(F.col("tracking_code").startswith("push|")).alias("push"))
    return per_hit.groupBy("visit_id").agg(
        F.min("visitor_id").alias("visitor_id"),
        F.min("hit_date").alias("first_date"),
        F.min("t0").alias("first_hit_ts"),
        F.max("t1").alias("last_hit_ts"),
        F.count("hit_id").alias("hit_count"),
        F.count_if(F.coalesce(F.col("is_page_view"), F.lit(False))).alias("page_views"),
        F.coalesce(F.max("push"), F.lit(False)).alias("from_push"),
    )


VISIT_FIRST_COLUMNS = ["hit_id", "hit_ts", "hit_date", "app_id", "raw_page_name", "tracking_code", "alert_text"]


def visit_first_hits(hits: DataFrame, suite: str = MAIN_SUITE) -> DataFrame:
    """The opening hit of each visit that a push alert started.

    The first hit is a mergeable minimum per visit, so no visit is sorted
    in one task.
    """
    first = first_by_order(hits.where(F.col("suite") == suite), "visit_id", ["hit_ts", "hit_id"],
                           VISIT_FIRST_COLUMNS)
    return first.where(F.col("tracking_code").startswith("push|")).select("visit_id", *VISIT_FIRST_COLUMNS)


def duplicate_hits_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return duplicate_hits_audit(hits)


def daily_hit_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return daily_hit_volume(hits)


def hits_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return hits_quality_report(hits)


def event_value_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return event_value_quality(hits)


def visit_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return visit_summary(hits)


def visit_first_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = load_tables(spark, tables_dir, "hits")
    return visit_first_hits(hits)


# --- Reference SQL (DuckDB) --------------------------------------------------------------------

DUPLICATE_HITS_AUDIT_SQL = """
SELECT hit_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_hits,
       count(*) FILTER (WHERE n > 1) AS repeated_ids, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT hit_date, hit_id, count(*) AS n FROM hits GROUP BY 1, 2) GROUP BY 1"""
DAILY_HIT_VOLUME_SQL = """
WITH v AS (SELECT hit_date, suite, visitor_id, count(*) AS n FROM hits GROUP BY 1, 2, 3),
t AS (SELECT hit_date, suite, max(n) AS top_visitor_rows FROM v GROUP BY 1, 2)
SELECT h.hit_date, h.suite, count(*) AS rows, count(DISTINCT h.hit_id) AS distinct_hits,
       count(DISTINCT h.visitor_id) AS visitors, t.top_visitor_rows,
       CAST(t.top_visitor_rows AS DOUBLE) / count(*) AS top_visitor_share
FROM hits h JOIN t ON h.hit_date = t.hit_date AND h.suite = t.suite
GROUP BY h.hit_date, h.suite, t.top_visitor_rows"""
_BAD_722 = (f"len(list_filter(event_list, lambda e: e.id = '722' AND "
            f"({q.whole_number('e.value')}) IS NULL)) > 0")
HITS_QUALITY_REPORT_SQL = f"""
SELECT hit_date, count(*) AS rows, count(*) - count(DISTINCT hit_id) AS repeated_rows,
       {q.count_where('hit_ts IS NULL')} AS null_ts, {q.count_where('hit_type IS NULL')} AS null_hit_type,
       {q.count_where("tracking_code IS NOT NULL AND (len(string_split(tracking_code, '|')) < 5 "
                      "OR contains(tracking_code, chr(10)))")} AS bad_tracking,
       {q.count_where('event_list IS NULL')} AS null_events,
       {q.count_where('len(event_list) = 0')} AS empty_events,
       {q.count_where(_BAD_722)} AS bad_video_seconds,
       {q.count_where("loaded_at > CAST(hit_date AS TIMESTAMP) + INTERVAL 30 HOUR")} AS late_rows
FROM hits GROUP BY hit_date"""
_WN = q.whole_number("e.value")
EVENT_VALUE_QUALITY_SQL = f"""
WITH e AS (SELECT unnest(event_list) AS e FROM hits),
c AS (SELECT e.id AS event_id,
        CASE WHEN e.value IS NULL THEN 'null'
             WHEN regexp_full_match(e.value, '{q.WS}*[+-]?[0-9]+{q.WS}*') AND ({_WN}) IS NOT NULL THEN 'integer'
             WHEN regexp_full_match(e.value, '{q.WS}*[+-]?[0-9]+{q.WS}*') THEN 'out_of_range'
             WHEN regexp_full_match(e.value, '{q.WS}*[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+){q.WS}*') THEN 'decimal'
             ELSE 'other' END AS value_class,
        {_WN} AS seconds
      FROM e WHERE e.id IN ('722', '725'))
SELECT event_id, value_class, count(*) AS entries,
       CAST(coalesce(sum(seconds) FILTER (WHERE value_class = 'integer'), 0) AS BIGINT) AS seconds
FROM c GROUP BY 1, 2"""
VISIT_SUMMARY_SQL = """
SELECT visit_id, min(visitor_id) AS visitor_id, min(hit_date) AS first_date, min(hit_ts) AS first_hit_ts,
       max(hit_ts) AS last_hit_ts, count(DISTINCT hit_id) AS hit_count,
       count(DISTINCT CASE WHEN hit_type = 0 THEN hit_id END) AS page_views,
       coalesce(bool_or(starts_with(tracking_code, 'push|')), false) AS from_push
FROM hits WHERE suite = 'scorelineglobal' GROUP BY visit_id"""
VISIT_FIRST_HITS_SQL = """
SELECT visit_id, hit_id, hit_ts, hit_date, app_id, raw_page_name, tracking_code, alert_text FROM (
  SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY hit_ts ASC NULLS FIRST, hit_id ASC NULLS FIRST) AS r
  FROM hits WHERE suite = 'scorelineglobal')
WHERE r = 1 AND starts_with(tracking_code, 'push|')"""
