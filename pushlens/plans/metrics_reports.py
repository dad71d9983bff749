"""Reports over the stored metrics table: trends, weekday profile, re-summing and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlens.operators.filters import DateLike, filter_day, previous_day
from pushlens.plans.consumption import consumption_daily, consumption_daily_sql
from pushlens.sources import COUNTER_COLUMNS, MEASURE_COLUMNS, METRICS_COLUMNS, METRICS_KEYS, load_tables


def _sum0(c: str, name: str | None = None):
    return F.coalesce(F.sum(c), F.lit(0)).alias(name or c)


def weekly_consumption(metrics: DataFrame) -> DataFrame:
    """Weekly totals per alert platform; summed distinct counts are upper bounds."""
    return metrics.groupBy("send_week", "alert_platform").agg(
        F.count(F.lit(1)).alias("rows"), _sum0("opens"), _sum0("deliveries"),
        _sum0("uniques", "uniques_sum"), _sum0("visits", "visits_sum"), _sum0("page_views"),
        _sum0("video_plays"), _sum0("video_ad_plays"),
        F.coalesce(F.sum("video_time_spent_mins"), F.lit(0.0)).alias("video_time_spent_mins"),
        F.coalesce(F.sum("video_ad_time_spent_mins"), F.lit(0.0)).alias("video_ad_time_spent_mins"))


def weekday_profile(metrics: DataFrame) -> DataFrame:
    """Totals per send weekday, with page views per distinct day."""
    out = metrics.groupBy("send_weekday").agg(
        F.count_distinct("send_date").alias("days"), F.count(F.lit(1)).alias("rows"),
        _sum0("opens"), _sum0("page_views"), _sum0("video_plays"))
    return out.withColumn("page_views_per_day", F.col("page_views") / F.col("days"))


def resum_metrics(metrics: DataFrame) -> DataFrame:
    """One row per descriptive key with the seven measures summed again."""
    keys = METRICS_KEYS + COUNTER_COLUMNS
    return metrics.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in MEASURE_COLUMNS]).select(*METRICS_COLUMNS)


def metrics_table_audit(metrics: DataFrame) -> DataFrame:
    """Every calendar day between the first and last stored day: rows, distinct rows, repeats, presence.

    The calendar comes from ``sequence`` over the table's own date bounds, one
    row per day, so it grows with the span of the table, not with its rows.
    """
    per_day = (metrics.groupBy(*METRICS_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
               .groupBy("send_date").agg(F.sum("_copies").cast("long").alias("rows"),
                                         F.count(F.lit(1)).alias("distinct_rows")))
    calendar = metrics.agg(F.min("send_date").alias("lo"), F.max("send_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("send_date"))
    return calendar.join(per_day, "send_date", "left").select(
        "send_date", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).alias("repeated_rows"),
        (F.coalesce("rows", F.lit(0)) > 0).alias("present"))


def _same_values(stored: str, fresh: str):
    """Counter and measure columns equal; doubles within 1e-9 relative, NULL equal to NULL."""
    cond = F.lit(True)
    for c in COUNTER_COLUMNS + MEASURE_COLUMNS:
        s, f = F.col(f"{stored}.{c}"), F.col(f"{fresh}.{c}")
        if c in ("open_rate_pct", "video_time_spent_mins", "video_ad_time_spent_mins"):
            close = F.abs(s - f) <= F.lit(1e-9) * F.greatest(F.abs(s), F.abs(f))
            cond = cond & ((s.isNull() & f.isNull()) | F.coalesce(close, F.lit(False)))
        else:
            cond = cond & s.eqNullSafe(f)
    return cond


def metrics_day_diff(metrics: DataFrame, fresh: DataFrame, day: DateLike) -> DataFrame:
    """Per row key of one day: how many stored rows it has and whether fresh rows add, drop or change it."""
    stored = filter_day(metrics, "send_date", day).alias("s")
    new = fresh.alias("f")
    on = None
    for k in METRICS_KEYS:
        term = F.col(f"s.{k}").eqNullSafe(F.col(f"f.{k}"))
        on = term if on is None else on & term
    joined = stored.join(new, on, "full")
    in_stored = F.col("s.send_date").isNotNull()
    in_fresh = F.col("f.send_date").isNotNull()
    key_cols = [F.coalesce(F.col(f"s.{k}"), F.col(f"f.{k}")).alias(k) if k == "send_date" else
                F.when(in_stored, F.col(f"s.{k}")).otherwise(F.col(f"f.{k}")).alias(k) for k in METRICS_KEYS]
    flagged = joined.select(*key_cols, in_stored.alias("_s"), in_fresh.alias("_f"),
                            (in_stored & in_fresh & _same_values("s", "f")).alias("_same"))
    out = flagged.groupBy(*METRICS_KEYS).agg(
        F.count_if("_s").alias("_stored_pairs"), F.max("_s").alias("_any_s"), F.max("_f").alias("_any_f"),
        F.max("_same").alias("_any_same"))
    # Fresh rows are one per key, so every stored row of a key joins at most one fresh row.
    stored_rows = F.col("_stored_pairs")
    status = (F.when(~F.col("_any_s"), "added").when(~F.col("_any_f"), "removed")
              .when(F.col("_any_same"), "same").otherwise("changed"))
    return out.select(*METRICS_KEYS, stored_rows.cast("long").alias("stored_rows"), status.alias("status"))


def weekly_consumption_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (metrics,) = load_tables(spark, tables_dir, "consumption_metrics")
    return weekly_consumption(metrics)


def weekday_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (metrics,) = load_tables(spark, tables_dir, "consumption_metrics")
    return weekday_profile(metrics)


def resum_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (metrics,) = load_tables(spark, tables_dir, "consumption_metrics")
    return resum_metrics(metrics)


def metrics_table_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (metrics,) = load_tables(spark, tables_dir, "consumption_metrics")
    return metrics_table_audit(metrics)


def metrics_day_diff_job(spark: SparkSession, tables_dir: str, run_date: DateLike = "2024-05-16") -> DataFrame:
    hits, alerts, metrics = load_tables(spark, tables_dir, "hits", "alerts", "consumption_metrics")
    return metrics_day_diff(metrics, consumption_daily(hits, alerts, run_date), previous_day(run_date))


# --- Reference SQL (DuckDB) --------------------------------------------------------------------

def _s(c: str, name: str | None = None) -> str:
    return f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {name or c}"


WEEKLY_CONSUMPTION_SQL = f"""
SELECT send_week, alert_platform, count(*) AS rows, {_s('opens')}, {_s('deliveries')},
       {_s('uniques', 'uniques_sum')}, {_s('visits', 'visits_sum')}, {_s('page_views')}, {_s('video_plays')},
       {_s('video_ad_plays')}, coalesce(sum(video_time_spent_mins), 0.0) AS video_time_spent_mins,
       coalesce(sum(video_ad_time_spent_mins), 0.0) AS video_ad_time_spent_mins
FROM consumption_metrics GROUP BY 1, 2"""
WEEKDAY_PROFILE_SQL = f"""
SELECT send_weekday, count(DISTINCT send_date) AS days, count(*) AS rows, {_s('opens')}, {_s('page_views')},
       {_s('video_plays')}, CAST(coalesce(sum(page_views), 0) AS DOUBLE) / count(DISTINCT send_date) AS page_views_per_day
FROM consumption_metrics GROUP BY 1"""
_KEYS17 = ", ".join(METRICS_KEYS + COUNTER_COLUMNS)
RESUM_METRICS_SQL = f"""
SELECT {_KEYS17}, CAST(sum(uniques) AS BIGINT) AS uniques, CAST(sum(visits) AS BIGINT) AS visits,
       CAST(sum(page_views) AS BIGINT) AS page_views, CAST(sum(video_plays) AS BIGINT) AS video_plays,
       CAST(sum(video_ad_plays) AS BIGINT) AS video_ad_plays, sum(video_time_spent_mins) AS video_time_spent_mins,
       sum(video_ad_time_spent_mins) AS video_ad_time_spent_mins
FROM consumption_metrics GROUP BY {_KEYS17}"""
METRICS_TABLE_AUDIT_SQL = f"""
WITH d AS (SELECT CAST(unnest(generate_series(min(send_date), max(send_date), INTERVAL 1 DAY)) AS DATE) AS send_date
           FROM consumption_metrics),
r AS (SELECT send_date, count(*) AS rows, count(DISTINCT ({', '.join(METRICS_COLUMNS)})) AS distinct_rows
      FROM consumption_metrics GROUP BY 1)
SELECT d.send_date, coalesce(rows, 0) AS rows, coalesce(distinct_rows, 0) AS distinct_rows,
       coalesce(rows, 0) - coalesce(distinct_rows, 0) AS repeated_rows, coalesce(rows, 0) > 0 AS present
FROM d LEFT JOIN r ON d.send_date = r.send_date"""


def _diff_sql(day: str) -> str:
    keys = ", ".join(METRICS_KEYS)
    on = " AND ".join(f"s.{k} IS NOT DISTINCT FROM f.{k}" for k in METRICS_KEYS)
    on_sk = " AND ".join(f"sk.{k} IS NOT DISTINCT FROM fk.{k}" for k in METRICS_KEYS)
    on_same = " AND ".join(f"x.{k} IS NOT DISTINCT FROM sk.{k}" for k in METRICS_KEYS)
    same = " AND ".join(
        f"(s.{c} IS NULL AND f.{c} IS NULL OR abs(s.{c} - f.{c}) <= 1e-9 * greatest(abs(s.{c}), abs(f.{c})))"
        if c in ("open_rate_pct", "video_time_spent_mins", "video_ad_time_spent_mins")
        else f"s.{c} IS NOT DISTINCT FROM f.{c}" for c in COUNTER_COLUMNS + MEASURE_COLUMNS)
    pick = ", ".join(f"CASE WHEN sk.send_date IS NOT NULL THEN sk.{k} ELSE fk.{k} END AS {k}" for k in METRICS_KEYS)
    return f"""
WITH f AS ({consumption_daily_sql(day)}),
s AS (SELECT * FROM consumption_metrics WHERE send_date = DATE '{day}'),
sk AS (SELECT {keys}, count(*) AS n FROM s GROUP BY ALL),
fk AS (SELECT DISTINCT {keys} FROM f),
x AS (SELECT DISTINCT {', '.join('s.' + k for k in METRICS_KEYS)} FROM s JOIN f ON {on} WHERE {same})
SELECT {pick}, coalesce(sk.n, 0) AS stored_rows,
       CASE WHEN sk.send_date IS NULL THEN 'added' WHEN fk.send_date IS NULL THEN 'removed'
            WHEN EXISTS (SELECT 1 FROM x WHERE {on_same}) THEN 'same' ELSE 'changed' END AS status
FROM sk FULL JOIN fk ON {on_sk}"""


METRICS_DAY_DIFF_SQL = _diff_sql("2024-05-15")
