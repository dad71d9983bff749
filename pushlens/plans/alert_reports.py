"""Alert-table jobs: merging restated rows, fan-out and key-collision audits, rollups and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlens.functions import category_arena, duckdb_sql as q, has_non_ascii, iso_week, letters_key, send_time_hms
from pushlens.operators.attribution import ALERT_COLUMNS
from pushlens.sources import load_tables

# The columns that identify one send of one alert; the vendor restates counters under them.
SEND_KEY = ["send_date", "send_time", "message", "alert_platform", "category", "audience", "send_week"]
LATEST_COLUMNS = ["send_date", "send_time", "send_week", "message", "alert_platform", "category", "audience",
                  "opens", "deliveries", "open_rate_pct", "versions"]


def alert_counters_latest(alerts: DataFrame) -> DataFrame:
    """One row per send with each counter's highest restated value and the number of versions.

    Versions are distinct (opens, deliveries, open_rate_pct) triples, NULL
    counting as a value; counting distinct structs keeps NULL fields.
    """
    return alerts.groupBy(*SEND_KEY).agg(
        F.max("opens").alias("opens"), F.max("deliveries").alias("deliveries"),
        F.max("open_rate_pct").alias("open_rate_pct"),
        F.count_distinct(F.struct("opens", "deliveries", "open_rate_pct")).alias("versions"),
    ).select(*LATEST_COLUMNS)


def alert_fanout_audit(alerts: DataFrame) -> DataFrame:
    """Sends stored in two or more rows, which multiply additive measures when joined to hits."""
    fanout_key = ["send_date", "send_time", "message", "alert_platform", "audience", "category", "send_week"]
    whole_rows = alerts.groupBy(*ALERT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        whole_rows.groupBy(*fanout_key)
        .agg(F.sum("_copies").alias("alert_rows"), F.count_distinct("opens").alias("opens_values"),
             F.max("opens").alias("max_opens"), F.count(F.lit(1)).alias("_distinct_rows"))
        .where(F.col("alert_rows") >= 2)
        .select(*fanout_key, "alert_rows", "opens_values", "max_opens",
                (F.col("alert_rows") - F.col("_distinct_rows")).alias("exact_repeats"))
    )


def letters_key_collisions(alerts: DataFrame) -> DataFrame:
    """Days where different messages share one letters key, so attribution cannot tell them apart."""
    per_message = (alerts.where(F.col("message").isNotNull())
                   .groupBy("send_date", "message").agg(F.count(F.lit(1)).alias("_rows"))
                   .withColumn("letters_key", letters_key("message")))
    return (
        per_message.groupBy("send_date", "letters_key")
        .agg(F.count(F.lit(1)).alias("distinct_messages"), F.min("message").alias("first_message"),
             F.max("message").alias("last_message"), F.sum("_rows").alias("alert_rows"))
        .where(F.col("distinct_messages") >= 2)
    )


def category_arena_rollup(alerts: DataFrame) -> DataFrame:
    """Weekly sends, opens and deliveries per category arena over merged sends."""
    sends = alert_counters_latest(alerts).withColumn("category_arena", category_arena("category"))
    rolled = sends.groupBy("send_week", "category_arena").agg(
        F.count(F.lit(1)).alias("sends"),
        F.coalesce(F.sum("opens"), F.lit(0)).alias("opens"),
        F.coalesce(F.sum("deliveries"), F.lit(0)).alias("deliveries"))
    rate = F.when(F.col("deliveries") != 0, 100.0 * F.col("opens") / F.col("deliveries"))
    return rolled.withColumn("open_rate_pct", rate)


def emoji_effect(alerts: DataFrame) -> DataFrame:
    """Open rates of merged sends with and without non-ASCII characters, per platform."""
    sends = alert_counters_latest(alerts).withColumns(
        {"has_emojis": has_non_ascii("message"), "platform_key": F.lower("alert_platform")})
    both = F.col("opens").isNotNull() & F.col("deliveries").isNotNull()
    out = sends.groupBy("has_emojis", "platform_key").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count("open_rate_pct").alias("rated_sends"),
        F.avg("open_rate_pct").alias("mean_open_rate_pct"),
        F.sum(F.when(both, F.col("opens"))).alias("_opens"),
        F.sum(F.when(both, F.col("deliveries"))).alias("_deliveries"))
    pooled = F.when(F.col("_deliveries") != 0, 100.0 * F.col("_opens") / F.col("_deliveries"))
    return out.select("has_emojis", "platform_key", "sends", "rated_sends", "mean_open_rate_pct",
                      pooled.alias("pooled_open_rate_pct"))


def alerts_quality_report(alerts: DataFrame) -> DataFrame:
    """Per send day: rows, exact repeats and counts of each known defect, dropping nothing."""
    whole_rows = alerts.groupBy(*ALERT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    checked = whole_rows.select(
        "send_date", "_copies",
        send_time_hms("send_time").isNull().alias("bad_send_time"),
        (category_arena("category") == "na").alias("no_arena"),
        F.col("send_week").isNull().alias("null_week"),
        F.coalesce(F.col("send_week") != iso_week("send_date"), F.lit(False)).alias("wrong_week"),
        F.coalesce(
            (F.col("deliveries") > 0)
            & (F.abs(F.col("open_rate_pct") - 100.0 * F.col("opens") / F.col("deliveries")) > 0.01),
            F.lit(False)).alias("rate_mismatch"),
    )

    def weighted(flag: str):
        return F.sum(F.when(F.col(flag), F.col("_copies")).otherwise(0)).cast("long").alias(flag)

    return checked.groupBy("send_date").agg(
        F.sum("_copies").cast("long").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("exact_repeats"),
        *[weighted(c) for c in ["bad_send_time", "no_arena", "null_week", "wrong_week", "rate_mismatch"]],
    )


def alert_counters_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (alerts,) = load_tables(spark, tables_dir, "alerts")
    return alert_counters_latest(alerts)


def alert_fanout_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (alerts,) = load_tables(spark, tables_dir, "alerts")
    return alert_fanout_audit(alerts)


def letters_key_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (alerts,) = load_tables(spark, tables_dir, "alerts")
    return letters_key_collisions(alerts)


def category_arena_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (alerts,) = load_tables(spark, tables_dir, "alerts")
    return category_arena_rollup(alerts)


def emoji_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (alerts,) = load_tables(spark, tables_dir, "alerts")
    return emoji_effect(alerts)


def alerts_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (alerts,) = load_tables(spark, tables_dir, "alerts")
    return alerts_quality_report(alerts)


# --- Reference SQL (DuckDB) --------------------------------------------------------------------

_SEND_KEY = ", ".join(SEND_KEY)
ALERT_COUNTERS_LATEST_SQL = f"""
SELECT send_date, send_time, send_week, message, alert_platform, category, audience,
       max(opens) AS opens, max(deliveries) AS deliveries, max(open_rate_pct) AS open_rate_pct,
       count(DISTINCT (opens, deliveries, open_rate_pct)) AS versions
FROM alerts GROUP BY {_SEND_KEY}"""
ALERT_FANOUT_AUDIT_SQL = """
SELECT send_date, send_time, message, alert_platform, audience, category, send_week, count(*) AS alert_rows,
       count(DISTINCT opens) AS opens_values, max(opens) AS max_opens,
       count(*) - count(DISTINCT (send_date, send_time, send_week, message, alert_platform, category, audience,
                                   opens, deliveries, open_rate_pct)) AS exact_repeats
FROM alerts GROUP BY send_date, send_time, message, alert_platform, audience, category, send_week
HAVING count(*) >= 2"""
LETTERS_KEY_COLLISIONS_SQL = f"""
SELECT send_date, {q.letters_key('message')} AS letters_key, count(DISTINCT message) AS distinct_messages,
       min(message) AS first_message, max(message) AS last_message, count(*) AS alert_rows
FROM alerts WHERE message IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT message) >= 2"""
_LATEST = f"({ALERT_COUNTERS_LATEST_SQL})"
CATEGORY_ARENA_ROLLUP_SQL = f"""
SELECT send_week, {q.category_arena('category')} AS category_arena, count(*) AS sends,
       {q.long_sum('opens')} AS opens, {q.long_sum('deliveries')} AS deliveries,
       CASE WHEN coalesce(sum(deliveries), 0) <> 0
            THEN 100.0 * CAST(coalesce(sum(opens), 0) AS DOUBLE) / CAST(sum(deliveries) AS DOUBLE) END
            AS open_rate_pct
FROM {_LATEST} GROUP BY 1, 2"""
EMOJI_EFFECT_SQL = f"""
SELECT {q.has_non_ascii('message')} AS has_emojis, lower(alert_platform) AS platform_key, count(*) AS sends,
       count(open_rate_pct) AS rated_sends, avg(open_rate_pct) AS mean_open_rate_pct,
       CASE WHEN sum(deliveries) FILTER (WHERE opens IS NOT NULL AND deliveries IS NOT NULL) <> 0 THEN
         100.0 * CAST(sum(opens) FILTER (WHERE opens IS NOT NULL AND deliveries IS NOT NULL) AS DOUBLE)
         / CAST(sum(deliveries) FILTER (WHERE opens IS NOT NULL AND deliveries IS NOT NULL) AS DOUBLE) END
         AS pooled_open_rate_pct
FROM {_LATEST} GROUP BY 1, 2"""
ALERTS_QUALITY_REPORT_SQL = f"""
SELECT send_date, count(*) AS rows,
       count(*) - count(DISTINCT (send_date, send_time, send_week, message, alert_platform, category, audience,
                                   opens, deliveries, open_rate_pct)) AS exact_repeats,
       {q.count_where(q.send_time_hms('send_time') + ' IS NULL')} AS bad_send_time,
       {q.count_where(q.category_arena('category') + " = 'na'")} AS no_arena,
       {q.count_where('send_week IS NULL')} AS null_week,
       {q.count_where("send_week IS NOT NULL AND send_week <> date_part('week', send_date)")} AS wrong_week,
       {q.count_where('deliveries > 0 AND abs(open_rate_pct - 100.0 * CAST(opens AS DOUBLE) / deliveries) > 0.01')} AS rate_mismatch
FROM alerts GROUP BY send_date"""
