"""Attribution diagnostics: coverage, orphans, double credits, key comparisons and timing.

Attribution pairs an alert row with a hit on (day, letters key, platform
key).  Most questions about it depend on a hit only through that key, so these
jobs aggregate hits per key first and join the aggregates to the alert keys;
the pairs themselves, whose number multiplies with resends, are built only
where a measure depends on both rows (the minutes between send and hit).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlens.functions import (
    VIDEO_SECONDS,
    ascii_key,
    category_arena,
    duckdb_sql as q,
    event_seconds,
    letters_key,
    platform_key,
    send_hour,
    send_time_hms,
)
from pushlens.operators.filters import DateLike, as_date, filter_date_range, push_app_hits
from pushlens.operators.joins import latest_before
from pushlens.plans.alert_reports import alert_counters_latest
from pushlens.plans.consumption import MAIN_SUITE
from pushlens.sources import load_tables

KEY = ["day", "key", "plat"]


def hit_keyed(hits: DataFrame, *cols: str) -> DataFrame:
    """Hits with their attribution key columns ``day``, ``key`` and ``plat``."""
    return hits.select(F.col("hit_date").alias("day"), letters_key("alert_text").alias("key"),
                       platform_key("app_id").alias("plat"), *cols)


def alert_keyed(alerts: DataFrame, *cols: str) -> DataFrame:
    """Alerts with their attribution key columns ``day``, ``key`` and ``plat``."""
    return alerts.select(F.col("send_date").alias("day"), letters_key("message").alias("key"),
                         F.lower("alert_platform").alias("plat"), *cols)


def alert_key_set(alerts: DataFrame) -> DataFrame:
    """Distinct non-NULL attribution keys of the alerts."""
    return alert_keyed(alerts).where(F.col("key").isNotNull() & F.col("day").isNotNull()).distinct()


def _range(hits, alerts, suite, day_from, day_to):
    return (push_app_hits(hits, suite, day_from, day_to), filter_date_range(alerts, "send_date", day_from, day_to))


def unmatched_alerts(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                     day_from: DateLike = "2024-03-15", day_to: DateLike = "2024-06-30") -> DataFrame:
    """Alerts no hit was credited to, and whether their text was seen on another platform that day."""
    h, a = _range(hits, alerts, suite, day_from, day_to)
    hit_plats = hit_keyed(h).where(F.col("key").isNotNull()).groupBy("day", "key").agg(
        F.collect_set("plat").alias("_plats"))
    lonely = alert_keyed(a, "send_date", "message", "alert_platform", "opens").join(
        hit_plats, ["day", "key"], "left")
    lonely = lonely.where(~F.coalesce(F.array_contains("_plats", F.col("plat")), F.lit(False)))
    seen_elsewhere = F.coalesce(F.exists("_plats", lambda p: p != F.col("plat")), F.lit(False))
    return lonely.groupBy("send_date", "message", "alert_platform").agg(
        F.count(F.lit(1)).alias("alert_rows"), F.max("opens").alias("max_opens"),
        F.max(seen_elsewhere).alias("seen_other_platform"))


def attribution_match_rate(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                           day_from: DateLike = "2024-03-15", day_to: DateLike = "2024-06-30") -> DataFrame:
    """Per day and platform: alert rows, rows credited with a hit, their share and the credited hits."""
    h, a = _range(hits, alerts, suite, day_from, day_to)
    keys = alert_key_set(a)
    credited_hits = hit_keyed(h, "hit_id").join(keys, KEY, "left_semi")
    hit_key_set = credited_hits.select(*KEY).distinct()
    rows = (alert_keyed(a).join(hit_key_set.withColumn("_hit", F.lit(True)), KEY, "left")
            .groupBy(F.col("day").alias("send_date"), F.col("plat").alias("platform_key"))
            .agg(F.count(F.lit(1)).alias("alert_rows"), F.count("_hit").alias("matched_rows")))
    hit_counts = credited_hits.groupBy(F.col("day").alias("send_date"), F.col("plat").alias("platform_key")).agg(
        F.count_distinct("hit_id").alias("matched_hits"))
    return rows.join(hit_counts, ["send_date", "platform_key"], "left").select(
        "send_date", "platform_key", "alert_rows", "matched_rows",
        (F.col("matched_rows") / F.col("alert_rows")).alias("match_rate"),
        F.coalesce("matched_hits", F.lit(0)).alias("matched_hits"))


def orphan_hit_texts(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                     day_from: DateLike = "2024-03-01", day_to: DateLike = "2024-07-01") -> DataFrame:
    """Alert texts of attributable hits that match no alert of that day and platform."""
    h = push_app_hits(hits, suite, day_from, day_to).where(F.col("alert_text").isNotNull())
    orphans = hit_keyed(h, "alert_text", "visit_id").join(alert_key_set(alerts), KEY, "left_anti")
    return orphans.groupBy(F.col("day").alias("hit_date"), F.col("plat").alias("platform_key"), "alert_text").agg(
        F.count(F.lit(1)).alias("hit_rows"), F.count_distinct("visit_id").alias("visits"))


def hit_text_variants(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                      day_from: DateLike = "2024-03-15", day_to: DateLike = "2024-06-30") -> DataFrame:
    """For each credited alert, the distinct texts its hits reported and how they differ from it.

    A hit has one platform, so distinct hits per (key, platform, text) add up
    across the platforms a message was sent to.
    """
    h, a = _range(hits, alerts, suite, day_from, day_to)
    texts = hit_keyed(h, "alert_text", "hit_id").groupBy(*KEY, "alert_text").agg(
        F.count_distinct("hit_id").alias("_hits"))
    sends = alert_keyed(a, "message").where(F.col("key").isNotNull()).distinct()
    pairs = texts.join(sends, KEY, "inner").groupBy(F.col("day").alias("send_date"), "message", "alert_text").agg(
        F.sum("_hits").cast("long").alias("hits"))
    return pairs.select(
        "send_date", "message", "alert_text", "hits",
        (F.col("alert_text") == F.col("message")).alias("exact_equal"),
        (ascii_key("alert_text") == ascii_key("message")).alias("ascii_equal"),
        ((F.col("alert_text") != F.col("message"))
         & (F.lower("alert_text") == F.lower("message"))).alias("case_only"))


def key_match_comparison(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                         day_from: DateLike = "2024-03-15", day_to: DateLike = "2024-06-30") -> DataFrame:
    """Per day, how many distinct (hit, message, platform) pairs each match key produces."""
    h, a = _range(hits, alerts, suite, day_from, day_to)
    hk = h.select(F.col("hit_date").alias("day"), platform_key("app_id").alias("plat"), "hit_id",
                  letters_key("alert_text").alias("lk"), ascii_key("alert_text").alias("ak"))
    messages = a.select(F.col("send_date").alias("day"), F.lower("alert_platform").alias("plat"), "message",
                        letters_key("message").alias("lk"), ascii_key("message").alias("ak")).distinct()

    def pairs(keys: list[str], name: str) -> DataFrame:
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        per_key = hk.where(present).groupBy("day", "plat", *keys).agg(F.count_distinct("hit_id").alias("_hits"))
        msgs = messages.groupBy("day", "plat", *keys).agg(F.count(F.lit(1)).alias("_msgs"))
        return per_key.join(msgs, ["day", "plat", *keys]).groupBy("day").agg(
            F.sum(F.col("_hits") * F.col("_msgs")).cast("long").alias(name))

    out = pairs(["lk"], "letters_pairs").join(pairs(["ak"], "ascii_pairs"), "day", "full")
    out = out.join(pairs(["lk", "ak"], "both_pairs"), "day", "left")
    return out.select(F.col("day").alias("send_date"),
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in ["letters_pairs", "ascii_pairs", "both_pairs"]])


def double_credited_hits(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                         day_from: DateLike = "2024-03-15", day_to: DateLike = "2024-06-30") -> DataFrame:
    """Per day, hits credited to more than one distinct send (message, time, audience, platform)."""
    h, a = _range(hits, alerts, suite, day_from, day_to)
    credits = (alert_keyed(a, "message", "send_time", "audience", "alert_platform").where(F.col("key").isNotNull())
        .groupBy(*KEY).agg(F.count_distinct(
            F.struct("message", "send_time", "audience", "alert_platform")).alias("_credits")))
    per_key = hit_keyed(h, "hit_id").groupBy(*KEY).agg(F.count_distinct("hit_id").alias("_hits"))
    return per_key.join(credits, KEY).groupBy(F.col("day").alias("hit_date")).agg(
        F.sum("_hits").cast("long").alias("credited_hits"),
        F.sum(F.when(F.col("_credits") >= 2, F.col("_hits")).otherwise(0)).cast("long").alias("multi_credited_hits"),
        F.max("_credits").alias("max_credits"))


def minutes_after_send(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                       day_from: DateLike = "2024-03-15", day_to: DateLike = "2024-06-30") -> DataFrame:
    """Credited hits by whole minutes between send and hit, per platform, clamped to [-61, 240]."""
    h, a = _range(hits, alerts, suite, day_from, day_to)
    sends = (alert_keyed(a, send_time_hms("send_time").alias("hms"))
        .where(F.col("key").isNotNull() & F.col("hms").isNotNull())
        .groupBy(*KEY, "hms").agg(F.count(F.lit(1)).alias("_rows")))
    paired = hit_keyed(h.where(F.col("hit_ts").isNotNull()), "hit_id", "visitor_id", "hit_ts").join(sends, KEY)
    sent_at = F.to_timestamp_ntz(F.concat(F.col("day").cast("string"), F.lit(" "), F.col("hms")))
    # Both times carry no zone, so the difference is exact whatever the session's time zone.
    micros = F.timestamp_diff("MICROSECOND", sent_at, paired["hit_ts"])
    delay = F.floor(micros / F.lit(60_000_000))
    bucket = F.when(delay < -60, -61).when(delay > 239, 240).otherwise(delay).cast("int")
    return paired.withColumn("bucket", bucket).groupBy(F.col("plat").alias("platform_key"), "bucket").agg(
        F.sum("_rows").cast("long").alias("pairs"), F.count_distinct("hit_id").alias("hits"),
        F.count_distinct("visitor_id").alias("visitors"))


def send_hour_profile(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                      day_from: DateLike = "2024-03-15", day_to: DateLike = "2024-06-30") -> DataFrame:
    """Opens and attributed visitors by the hour an alert was sent, per platform."""
    h, a = _range(hits, alerts, suite, day_from, day_to)
    sends = alert_keyed(alert_counters_latest(a), "opens", "deliveries",
                        send_hour(send_time_hms("send_time")).alias("send_hour"))
    totals = sends.groupBy("send_hour", F.col("plat").alias("platform_key")).agg(
        F.count(F.lit(1)).alias("sends"), F.coalesce(F.sum("opens"), F.lit(0)).alias("opens"),
        F.coalesce(F.sum("deliveries"), F.lit(0)).alias("deliveries"))
    hour_keys = sends.where(F.col("key").isNotNull()).select("send_hour", *KEY).distinct()
    visitors = hit_keyed(h, "visitor_id").where(F.col("visitor_id").isNotNull()).select(*KEY, "visitor_id").distinct()
    uniques = visitors.join(hour_keys, KEY).groupBy("send_hour", F.col("plat").alias("platform_key")).agg(
        F.count_distinct("visitor_id").alias("uniques"))
    return totals.join(uniques, [totals["send_hour"].eqNullSafe(uniques["send_hour"]),
                                 totals["platform_key"] == uniques["platform_key"]], "left").select(
        totals["send_hour"], totals["platform_key"], "sends", "opens", "deliveries",
        F.coalesce(uniques["uniques"], F.lit(0)).alias("uniques"))


def next_day_spillover(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                       day_from: DateLike = "2024-03-01", day_to: DateLike = "2024-07-01") -> DataFrame:
    """Per day, credited hits and push hits that match only an alert of the previous day."""
    key_rows = alert_keyed(filter_date_range(alerts, "send_date", as_date(day_from) - dt.timedelta(days=1), day_to))
    key_rows = key_rows.where(F.col("key").isNotNull() & F.col("day").isNotNull()).distinct()
    h = hit_keyed(push_app_hits(hits, suite, day_from, day_to), "hit_id", "visitor_id")
    same_day = key_rows.withColumn("_credited", F.lit(True))
    prev_day = key_rows.select(F.date_add("day", 1).alias("day"), "key", "plat").withColumn("_prev", F.lit(True))
    flagged = h.join(same_day, KEY, "left").join(prev_day, KEY, "left")
    # Repeated deliveries of a hit are copies, so one row per (day, hit) carries its flags; only
    # the visitor count stays distinct.
    per_hit = flagged.groupBy("day", "hit_id").agg(
        F.max(F.col("_credited").isNotNull()).alias("_credited"), F.max(F.col("_prev").isNotNull()).alias("_prev"),
        F.min("visitor_id").alias("visitor_id"))
    spill = ~F.col("_credited") & F.col("_prev")
    return per_hit.groupBy(F.col("day").alias("hit_date")).agg(
        F.count_if("_credited").alias("credited_hits"),
        F.count_if(spill).alias("spillover_hits"),
        F.count_distinct(F.when(spill, F.col("visitor_id"))).alias("spillover_visitors"))


def daily_open_funnel(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                      day_from: DateLike = "2024-03-15", day_to: DateLike = "2024-06-30") -> DataFrame:
    """Per send day and platform: merged sends, deliveries, opens, and the attributed visitors, visits and page views.

    Visitors and visits are distinct over every hit that some alert of that
    day and platform is credited with, so a hit shared by several sends
    counts once; nothing is multiplied by resends.
    """
    h, a = _range(hits, alerts, suite, day_from, day_to)
    sends = alert_keyed(alert_counters_latest(a), "opens", "deliveries")
    delivered = sends.groupBy("day", "plat").agg(
        F.count(F.lit(1)).alias("sends"), F.coalesce(F.sum("deliveries"), F.lit(0)).alias("deliveries"),
        F.coalesce(F.sum("opens"), F.lit(0)).alias("opens"))
    credited = hit_keyed(h, "visitor_id", "visit_id", "hit_type").join(alert_key_set(a), KEY, "left_semi")
    engaged = credited.groupBy("day", "plat").agg(
        F.count_distinct("visitor_id").alias("visitors"), F.count_distinct("visit_id").alias("visits"),
        F.count_if(F.coalesce(F.col("hit_type") == 0, F.lit(False))).alias("page_views"))
    out = delivered.join(engaged, ["day", "plat"], "left")
    return out.select(
        F.col("day").alias("send_date"), F.col("plat").alias("platform_key"), "sends", "deliveries", "opens",
        F.when(F.col("deliveries") != 0, 100.0 * F.col("opens") / F.col("deliveries")).alias("open_rate_pct"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["visitors", "visits", "page_views"]],
        F.when(F.col("opens") != 0, F.coalesce("visits", F.lit(0)) / F.col("opens")).alias("visits_per_open"))


def _job(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        hits, alerts = load_tables(spark, tables_dir, "hits", "alerts")
        return fn(hits, alerts)
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` over the hits and alerts of a table folder with default parameters."
    return run


unmatched_alerts_job = _job(unmatched_alerts)
attribution_match_rate_job = _job(attribution_match_rate)
orphan_hit_texts_job = _job(orphan_hit_texts)
hit_text_variants_job = _job(hit_text_variants)
key_match_comparison_job = _job(key_match_comparison)
double_credited_hits_job = _job(double_credited_hits)
minutes_after_send_job = _job(minutes_after_send)
send_hour_profile_job = _job(send_hour_profile)
next_day_spillover_job = _job(next_day_spillover)
daily_open_funnel_job = _job(daily_open_funnel)


# --- Reference SQL (DuckDB): built from the pairs, as the definitions read -------------------

def _pairs_sql(day_from: str, day_to: str) -> str:
    return f"""
h AS ({q.push_app_hits(MAIN_SUITE, day_from, day_to)}),
a AS (SELECT * FROM alerts WHERE send_date BETWEEN DATE '{day_from}' AND DATE '{day_to}'),
p AS (SELECT a.*, h.hit_id, h.visitor_id, h.hit_ts, h.alert_text, h.app_id FROM a JOIN h
      ON {q.letters_key('a.message')} = {q.letters_key('h.alert_text')} AND a.send_date = h.hit_date
     AND {q.platform_key('h.app_id')} = lower(a.alert_platform))"""


_P = _pairs_sql("2024-03-15", "2024-06-30")
UNMATCHED_ALERTS_SQL = f"""
WITH {_P},
u AS (SELECT a.* FROM a WHERE NOT EXISTS (SELECT 1 FROM h WHERE {q.letters_key('a.message')} = {q.letters_key('h.alert_text')}
        AND a.send_date = h.hit_date AND {q.platform_key('h.app_id')} = lower(a.alert_platform)))
SELECT send_date, message, alert_platform, count(*) AS alert_rows, max(opens) AS max_opens,
       bool_or(EXISTS (SELECT 1 FROM h WHERE h.hit_date = u.send_date
               AND {q.letters_key('h.alert_text')} = {q.letters_key('u.message')}
               AND {q.platform_key('h.app_id')} <> lower(u.alert_platform))) AS seen_other_platform
FROM u GROUP BY 1, 2, 3"""
ATTRIBUTION_MATCH_RATE_SQL = f"""
WITH {_P},
r AS (SELECT a.send_date, lower(a.alert_platform) AS platform_key,
        EXISTS (SELECT 1 FROM h WHERE {q.letters_key('a.message')} = {q.letters_key('h.alert_text')}
          AND a.send_date = h.hit_date AND {q.platform_key('h.app_id')} = lower(a.alert_platform)) AS m FROM a),
s AS (SELECT send_date, platform_key, count(*) AS alert_rows, count(*) FILTER (WHERE m) AS matched_rows
      FROM r GROUP BY 1, 2),
x AS (SELECT send_date, lower(alert_platform) AS platform_key, count(DISTINCT hit_id) AS matched_hits
      FROM p GROUP BY 1, 2)
SELECT s.send_date, s.platform_key, alert_rows, matched_rows, CAST(matched_rows AS DOUBLE) / alert_rows AS match_rate,
       coalesce(matched_hits, 0) AS matched_hits
FROM s LEFT JOIN x ON s.send_date = x.send_date AND s.platform_key = x.platform_key"""
ORPHAN_HIT_TEXTS_SQL = f"""
WITH h AS ({q.push_app_hits(MAIN_SUITE, '2024-03-01', '2024-07-01')} AND alert_text IS NOT NULL)
SELECT hit_date, {q.platform_key('app_id')} AS platform_key, alert_text, count(*) AS hit_rows,
       count(DISTINCT visit_id) AS visits
FROM h WHERE NOT EXISTS (SELECT 1 FROM alerts a WHERE a.send_date = h.hit_date
    AND {q.letters_key('a.message')} = {q.letters_key('h.alert_text')}
    AND lower(a.alert_platform) = {q.platform_key('h.app_id')})
GROUP BY 1, 2, 3"""
HIT_TEXT_VARIANTS_SQL = f"""
WITH {_P}
SELECT send_date, message, alert_text, count(DISTINCT hit_id) AS hits, alert_text = message AS exact_equal,
       {q.ascii_key('alert_text')} = {q.ascii_key('message')} AS ascii_equal,
       alert_text <> message AND lower(alert_text) = lower(message) AS case_only
FROM p GROUP BY 1, 2, 3"""
KEY_MATCH_COMPARISON_SQL = f"""
WITH h AS ({q.push_app_hits(MAIN_SUITE, '2024-03-15', '2024-06-30')}),
a AS (SELECT * FROM alerts WHERE send_date BETWEEN DATE '2024-03-15' AND DATE '2024-06-30'),
c AS (SELECT DISTINCT h.hit_id, a.message, lower(a.alert_platform) AS plat, a.send_date,
         {q.letters_key('h.alert_text')} = {q.letters_key('a.message')} AS l,
         {q.ascii_key('h.alert_text')} = {q.ascii_key('a.message')} AS s
      FROM h JOIN a ON h.hit_date = a.send_date AND {q.platform_key('h.app_id')} = lower(a.alert_platform)
      WHERE {q.letters_key('h.alert_text')} = {q.letters_key('a.message')}
         OR {q.ascii_key('h.alert_text')} = {q.ascii_key('a.message')})
SELECT send_date, count(*) FILTER (WHERE l) AS letters_pairs, count(*) FILTER (WHERE s) AS ascii_pairs,
       count(*) FILTER (WHERE l AND s) AS both_pairs
FROM c GROUP BY 1"""
DOUBLE_CREDITED_HITS_SQL = f"""
WITH {_P},
c AS (SELECT send_date, hit_id, count(DISTINCT (message, send_time, audience, alert_platform)) AS n FROM p GROUP BY 1, 2)
SELECT send_date AS hit_date, count(*) AS credited_hits, count(*) FILTER (WHERE n >= 2) AS multi_credited_hits,
       max(n) AS max_credits
FROM c GROUP BY 1"""
MINUTES_AFTER_SEND_SQL = f"""
WITH {_P},
d AS (SELECT lower(alert_platform) AS platform_key, hit_id, visitor_id,
        CAST(floor(date_diff('microsecond', CAST(strftime(send_date, '%Y-%m-%d') || ' ' || {q.send_time_hms('send_time')} AS TIMESTAMP),
             hit_ts) / 60000000.0) AS BIGINT) AS delay
      FROM p WHERE hit_ts IS NOT NULL AND {q.send_time_hms('send_time')} IS NOT NULL)
SELECT platform_key, CAST(CASE WHEN delay < -60 THEN -61 WHEN delay > 239 THEN 240 ELSE delay END AS INTEGER) AS bucket,
       count(*) AS pairs, count(DISTINCT hit_id) AS hits, count(DISTINCT visitor_id) AS visitors
FROM d GROUP BY 1, 2"""
SEND_HOUR_PROFILE_SQL = f"""
WITH h AS ({q.push_app_hits(MAIN_SUITE, '2024-03-15', '2024-06-30')}),
s AS (SELECT send_date, message, alert_platform, max(opens) AS opens, max(deliveries) AS deliveries,
        CAST(substr({q.send_time_hms('send_time')}, 1, 2) AS INTEGER) AS send_hour
      FROM alerts WHERE send_date BETWEEN DATE '2024-03-15' AND DATE '2024-06-30'
      GROUP BY send_date, send_time, message, alert_platform, category, audience, send_week),
t AS (SELECT send_hour, lower(alert_platform) AS platform_key, count(*) AS sends,
        {q.long_sum('opens')} AS opens, {q.long_sum('deliveries')} AS deliveries FROM s GROUP BY 1, 2),
u AS (SELECT s.send_hour, lower(s.alert_platform) AS platform_key, count(DISTINCT h.visitor_id) AS uniques
      FROM s JOIN h ON {q.letters_key('s.message')} = {q.letters_key('h.alert_text')} AND s.send_date = h.hit_date
       AND {q.platform_key('h.app_id')} = lower(s.alert_platform) GROUP BY 1, 2)
SELECT t.send_hour, t.platform_key, sends, opens, deliveries, coalesce(uniques, 0) AS uniques
FROM t LEFT JOIN u ON t.send_hour IS NOT DISTINCT FROM u.send_hour AND t.platform_key = u.platform_key"""
NEXT_DAY_SPILLOVER_SQL = f"""
WITH h AS ({q.push_app_hits(MAIN_SUITE, '2024-03-01', '2024-07-01')}),
k AS (SELECT DISTINCT send_date, {q.letters_key('message')} AS key, lower(alert_platform) AS plat FROM alerts),
f AS (SELECT h.hit_date, h.hit_id, h.visitor_id,
        EXISTS (SELECT 1 FROM k WHERE k.send_date = h.hit_date AND k.key = {q.letters_key('h.alert_text')}
                AND k.plat = {q.platform_key('h.app_id')}) AS credited,
        EXISTS (SELECT 1 FROM k WHERE k.send_date = h.hit_date - 1 AND k.key = {q.letters_key('h.alert_text')}
                AND k.plat = {q.platform_key('h.app_id')}) AS prev
      FROM h)
SELECT hit_date, count(DISTINCT hit_id) FILTER (WHERE credited) AS credited_hits,
       count(DISTINCT hit_id) FILTER (WHERE NOT credited AND prev) AS spillover_hits,
       count(DISTINCT visitor_id) FILTER (WHERE NOT credited AND prev) AS spillover_visitors
FROM f GROUP BY 1"""
DAILY_OPEN_FUNNEL_SQL = f"""
WITH h AS ({q.push_app_hits(MAIN_SUITE, '2024-03-15', '2024-06-30')}),
a AS (SELECT * FROM alerts WHERE send_date BETWEEN DATE '2024-03-15' AND DATE '2024-06-30'),
s AS (SELECT send_date, lower(alert_platform) AS platform_key, max(opens) AS opens, max(deliveries) AS deliveries
      FROM a GROUP BY send_date, send_time, message, alert_platform, category, audience, send_week),
d AS (SELECT send_date, platform_key, count(*) AS sends, {q.long_sum('deliveries')} AS deliveries,
        {q.long_sum('opens')} AS opens FROM s GROUP BY 1, 2),
c AS (SELECT h.* FROM h WHERE EXISTS (SELECT 1 FROM a WHERE a.send_date = h.hit_date
        AND {q.letters_key('a.message')} = {q.letters_key('h.alert_text')}
        AND lower(a.alert_platform) = {q.platform_key('h.app_id')})),
e AS (SELECT hit_date, {q.platform_key('app_id')} AS platform_key, count(DISTINCT visitor_id) AS visitors,
        count(DISTINCT visit_id) AS visits, {q.count_where('hit_type = 0')} AS page_views FROM c GROUP BY 1, 2)
SELECT d.send_date, d.platform_key, sends, deliveries, opens,
       CASE WHEN deliveries <> 0 THEN 100.0 * CAST(opens AS DOUBLE) / deliveries END AS open_rate_pct,
       coalesce(visitors, 0) AS visitors, coalesce(visits, 0) AS visits, coalesce(page_views, 0) AS page_views,
       CASE WHEN opens <> 0 THEN CAST(coalesce(visits, 0) AS DOUBLE) / opens END AS visits_per_open
FROM d LEFT JOIN e ON d.send_date = e.hit_date AND d.platform_key = e.platform_key"""


# --- Attribution by time window ----------------------------------------------------------------

SEND_FIELDS = ["send_date", "send_time", "message", "alert_platform", "category", "audience", "send_week"]


def opened_visits(hits: DataFrame, suite: str, day_from: DateLike, day_to: DateLike) -> DataFrame:
    """Push-tracked app visits with their opening hit (earliest known time, then hit id) and totals.

    Repeated deliveries collapse per (visit, hit) first; the opening hit is a mergeable minimum,
    so no visit is sorted in one task.  Visits without any timed hit are left out.
    """
    h = push_app_hits(hits, suite, day_from, day_to)
    per_hit = h.groupBy("visit_id", "hit_id").agg(
        F.min("visitor_id").alias("visitor_id"), F.min("hit_ts").alias("hit_ts"),
        F.min(letters_key("alert_text")).alias("key"), F.min(platform_key("app_id")).alias("plat"),
        F.max(F.col("hit_type") == 0).alias("pv"),
        F.max(event_seconds("event_list", VIDEO_SECONDS)).alias("secs"))
    opening = F.min(F.struct(F.col("hit_ts").isNull().alias("_no_ts"), "hit_ts", "hit_id", "key", "plat"))
    visits = per_hit.groupBy("visit_id").agg(
        opening.alias("_open"), F.min("visitor_id").alias("visitor_id"), F.count("hit_id").alias("hits"),
        F.count_if(F.coalesce(F.col("pv"), F.lit(False))).alias("page_views"), F.sum("secs").alias("secs"))
    return visits.select("visit_id", "visitor_id", "hits", "page_views", "secs",
                         F.col("_open.hit_ts").alias("open_ts"), F.col("_open.key").alias("key"),
                         F.col("_open.plat").alias("plat")).where(F.col("open_ts").isNotNull())


def timed_sends(alerts: DataFrame, day_from: DateLike, day_to: DateLike) -> DataFrame:
    """Merged sends of a date range with a valid send time, their attribution key and send timestamp."""
    sends = alert_keyed(alert_counters_latest(filter_date_range(alerts, "send_date", day_from, day_to)),
                        *SEND_FIELDS, "opens", send_time_hms("send_time").alias("_hms"))
    return sends.where(F.col("_hms").isNotNull() & F.col("key").isNotNull()).withColumn(
        "send_ts", F.to_timestamp_ntz(F.concat(F.col("day").cast("string"), F.lit(" "), F.col("_hms"))))


def visit_window_attribution(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                             day_from: DateLike = "2024-03-15", day_to: DateLike = "2024-06-30",
                             window_hours: int = 6) -> DataFrame:
    """Credit each push-opened visit to the latest matching send in the hours before it opened.

    A visit opens at its earliest hit with a known time (ties by hit id).  It is credited to the
    merged send with the same letters key and platform whose send time lies at most
    ``window_hours`` before the opening hit and not after it; the latest such send wins, so
    resends take the visits that follow them, visits after midnight still count and hits before
    the send do not.  Hits run to the day after ``day_to`` so late-evening sends keep their
    visits.  One row per merged send in range with its highest opens and the visits, visitors,
    hits, page views and video minutes of the visits credited to it (distinct hits; repeated
    deliveries count once).
    """
    visits = opened_visits(hits, suite, day_from, as_date(day_to) + dt.timedelta(days=1))
    sends = timed_sends(alerts, day_from, day_to)
    credited = latest_before(visits, sends, ["key", "plat"], "open_ts", "send_ts",
                             F.make_dt_interval(F.lit(0), F.lit(window_hours)), "visit_id", SEND_FIELDS,
                             ["visitor_id", "hits", "page_views", "secs"])
    per_send = credited.groupBy(*SEND_FIELDS).agg(
        F.count(F.lit(1)).alias("credited_visits"), F.count_distinct("visitor_id").alias("visitors"),
        F.sum("hits").cast("long").alias("hits"), F.sum("page_views").cast("long").alias("page_views"),
        (F.sum("secs") / 60.0).alias("video_mins"))
    all_sends = alert_counters_latest(filter_date_range(alerts, "send_date", day_from, day_to))
    on = None
    for c in SEND_FIELDS:
        term = all_sends[c].eqNullSafe(per_send[c])
        on = term if on is None else on & term
    return all_sends.join(per_send, on, "left").select(
        *[all_sends[c] for c in SEND_FIELDS], all_sends["opens"],
        *[F.coalesce(per_send[c], F.lit(0)).alias(c) for c in
          ["credited_visits", "visitors", "hits", "page_views"]],
        F.coalesce(per_send["video_mins"], F.lit(0.0)).alias("video_mins"))


visit_window_attribution_job = _job(visit_window_attribution)

# Windows, in hours, compared by the sweep.
SWEEP_WINDOWS = [1, 3, 6, 12, 24]


def visit_window_sweep(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                       day_from: DateLike = "2024-03-15", day_to: DateLike = "2024-06-30",
                       windows: list[int] = SWEEP_WINDOWS) -> DataFrame:
    """Window attribution for several window lengths side by side, per platform, against direct opens.

    The latest matching send before a visit opened is the same whatever the window, so one as-of
    join with the widest window finds it; a narrower window credits the visit only when the gap is
    shorter.  Per window and platform: credited visits, their visitors, the direct opens of the
    range's merged sends and credited visits per open.
    """
    widest = max(windows)
    visits = opened_visits(hits, suite, day_from, as_date(day_to) + dt.timedelta(days=widest // 24 + 1))
    sends = timed_sends(alerts, day_from, day_to)
    credited = latest_before(visits, sends, ["key", "plat"], "open_ts", "send_ts",
                             F.make_dt_interval(F.lit(0), F.lit(widest)), "visit_id", ["alert_platform"],
                             ["visitor_id", "open_ts"])
    gaps = credited.select(
        "visitor_id", F.lower("alert_platform").alias("platform_key"),
        F.timestamp_diff("MICROSECOND", F.col("send_ts"), F.col("open_ts")).alias("_gap"))
    per_window = gaps.withColumn("window_hours", F.explode(F.array(*[F.lit(w) for w in windows]))).where(
        F.col("_gap") < F.col("window_hours").cast("long") * F.lit(3_600_000_000)).groupBy(
        "window_hours", "platform_key").agg(F.count(F.lit(1)).alias("credited_visits"),
                                            F.count_distinct("visitor_id").alias("visitors"))
    opens = alert_keyed(alert_counters_latest(filter_date_range(alerts, "send_date", day_from, day_to)),
                        "opens").groupBy(F.col("plat").alias("platform_key")).agg(
        F.coalesce(F.sum("opens"), F.lit(0)).alias("opens"))
    grid = opens.withColumn("window_hours", F.explode(F.array(*[F.lit(w) for w in windows])))
    out = grid.join(per_window, ["window_hours", "platform_key"], "left")
    return out.select("window_hours", "platform_key",
                      F.coalesce("credited_visits", F.lit(0)).alias("credited_visits"),
                      F.coalesce("visitors", F.lit(0)).alias("visitors"), "opens",
                      F.when(F.col("opens") != 0, F.coalesce("credited_visits", F.lit(0)) / F.col("opens"))
                      .alias("visits_per_open"))


visit_window_sweep_job = _job(visit_window_sweep)

_SEND_COLS = ", ".join(SEND_FIELDS)
def _window_ctes(hits_to: str) -> str:
    """CTEs h (hits), ph (per hit), o (opening hits), v (visits), s (merged sends), k (timed sends)."""
    return f"""
WITH h AS ({q.push_app_hits(MAIN_SUITE, '2024-03-15', hits_to)}),
ph AS (SELECT visit_id, hit_id, min(visitor_id) AS visitor_id, min(hit_ts) AS hit_ts,
         min({q.letters_key('alert_text')}) AS key, min({q.platform_key('app_id')}) AS plat,
         bool_or(hit_type = 0) AS pv, max({q.event_seconds('event_list', '722')}) AS secs
       FROM h GROUP BY visit_id, hit_id),
o AS (SELECT visit_id, hit_ts AS open_ts, key, plat FROM (
        SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY hit_ts IS NULL, hit_ts, hit_id) AS r FROM ph)
      WHERE r = 1 AND hit_ts IS NOT NULL),
v AS (SELECT o.visit_id, o.open_ts, o.key, o.plat, min(ph.visitor_id) AS visitor_id, count(*) AS hits,
        count(*) FILTER (WHERE ph.pv) AS page_views, sum(ph.secs) AS secs
      FROM o JOIN ph ON o.visit_id = ph.visit_id GROUP BY o.visit_id, o.open_ts, o.key, o.plat),
s AS (SELECT {_SEND_COLS}, max(opens) AS opens FROM alerts
      WHERE send_date BETWEEN DATE '2024-03-15' AND DATE '2024-06-30' GROUP BY {_SEND_COLS}),
k AS (SELECT *, {q.letters_key('message')} AS key, lower(alert_platform) AS plat,
        CAST(strftime(send_date, '%Y-%m-%d') || ' ' || {q.send_time_hms('send_time')} AS TIMESTAMP) AS send_ts
      FROM s WHERE {q.send_time_hms('send_time')} IS NOT NULL),"""


VISIT_WINDOW_ATTRIBUTION_SQL = f"""{_window_ctes('2024-07-01')}
c AS (SELECT v.*, k.send_date AS c_date, k.send_time AS c_time, k.message AS c_message,
        k.alert_platform AS c_platform, k.category AS c_category, k.audience AS c_audience, k.send_week AS c_week,
        row_number() OVER (PARTITION BY v.visit_id ORDER BY k.send_ts DESC, k.send_date DESC NULLS LAST,
          k.send_time DESC NULLS LAST, k.message DESC NULLS LAST, k.alert_platform DESC NULLS LAST,
          k.category DESC NULLS LAST, k.audience DESC NULLS LAST, k.send_week DESC NULLS LAST) AS r
      FROM v JOIN k ON v.key = k.key AND v.plat = k.plat
       AND k.send_ts <= v.open_ts AND v.open_ts < k.send_ts + INTERVAL 6 HOUR),
p AS (SELECT c_date, c_time, c_message, c_platform, c_category, c_audience, c_week, count(*) AS credited_visits,
        count(DISTINCT visitor_id) AS visitors, CAST(sum(hits) AS BIGINT) AS hits,
        CAST(sum(page_views) AS BIGINT) AS page_views, CAST(sum(secs) AS DOUBLE) / 60 AS video_mins
      FROM c WHERE r = 1 GROUP BY ALL)
SELECT s.send_date, s.send_time, s.message, s.alert_platform, s.category, s.audience, s.send_week, s.opens,
       coalesce(credited_visits, 0) AS credited_visits, coalesce(visitors, 0) AS visitors,
       coalesce(p.hits, 0) AS hits, coalesce(p.page_views, 0) AS page_views, coalesce(video_mins, 0.0) AS video_mins
FROM s LEFT JOIN p ON s.send_date IS NOT DISTINCT FROM c_date AND s.send_time IS NOT DISTINCT FROM c_time
 AND s.message IS NOT DISTINCT FROM c_message AND s.alert_platform IS NOT DISTINCT FROM c_platform
 AND s.category IS NOT DISTINCT FROM c_category AND s.audience IS NOT DISTINCT FROM c_audience
 AND s.send_week IS NOT DISTINCT FROM c_week"""


# --- One story over its resends ----------------------------------------------------------------

def alert_send_history(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                       day_from: DateLike = "2024-03-15", day_to: DateLike = "2024-06-30") -> DataFrame:
    """Per message (exact text): its merged sends across days and platforms and who it brought in.

    Opens and deliveries add up over the message's merged sends.  Visitors and visits are distinct
    over every hit credited to any of its sends (same day, letters key and platform), so a visitor
    who opened two resends counts once.  Hits are first reduced to distinct (key, visitor, visit)
    rows, then meet the message's broadcast send keys.
    """
    h, a = _range(hits, alerts, suite, day_from, day_to)
    sends = alert_keyed(alert_counters_latest(a), "send_date", "message", "opens", "deliveries")
    totals = sends.groupBy("message").agg(
        F.count(F.lit(1)).alias("sends"), F.count_distinct("send_date").alias("send_days"),
        F.count_distinct("plat").alias("platforms"), F.min("send_date").alias("first_send_date"),
        F.max("send_date").alias("last_send_date"),
        F.coalesce(F.sum("opens"), F.lit(0)).alias("opens"),
        F.coalesce(F.sum("deliveries"), F.lit(0)).alias("deliveries"))
    message_keys = sends.where(F.col("key").isNotNull()).select("message", *KEY).distinct()
    people = hit_keyed(h, "visitor_id", "visit_id").where(F.col("key").isNotNull()).distinct()
    reached = people.join(message_keys, KEY).groupBy("message").agg(
        F.count_distinct("visitor_id").alias("visitors"), F.count_distinct("visit_id").alias("visits"))
    return totals.join(reached, totals["message"].eqNullSafe(reached["message"]), "left").select(
        totals["message"], "sends", "send_days", "platforms", "first_send_date", "last_send_date", "opens",
        "deliveries", F.coalesce("visitors", F.lit(0)).alias("visitors"),
        F.coalesce("visits", F.lit(0)).alias("visits"))


alert_send_history_job = _job(alert_send_history)

ALERT_SEND_HISTORY_SQL = f"""
WITH h AS ({q.push_app_hits(MAIN_SUITE, '2024-03-15', '2024-06-30')}),
s AS (SELECT send_date, message, lower(alert_platform) AS plat, max(opens) AS opens, max(deliveries) AS deliveries
      FROM alerts WHERE send_date BETWEEN DATE '2024-03-15' AND DATE '2024-06-30'
      GROUP BY send_date, send_time, message, alert_platform, category, audience, send_week),
t AS (SELECT message, count(*) AS sends, count(DISTINCT send_date) AS send_days, count(DISTINCT plat) AS platforms,
        min(send_date) AS first_send_date, max(send_date) AS last_send_date,
        {q.long_sum('opens')} AS opens, {q.long_sum('deliveries')} AS deliveries FROM s GROUP BY message),
r AS (SELECT s.message, count(DISTINCT h.visitor_id) AS visitors, count(DISTINCT h.visit_id) AS visits
      FROM s JOIN h ON s.send_date = h.hit_date AND {q.letters_key('s.message')} = {q.letters_key('h.alert_text')}
       AND s.plat = {q.platform_key('h.app_id')} GROUP BY s.message)
SELECT t.message, sends, send_days, platforms, first_send_date, last_send_date, opens, deliveries,
       coalesce(visitors, 0) AS visitors, coalesce(visits, 0) AS visits
FROM t LEFT JOIN r ON t.message IS NOT DISTINCT FROM r.message"""


# --- Weekly consumption per category arena -------------------------------------------------------

def arena_week_consumption(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE,
                           day_from: DateLike = "2024-03-15", day_to: DateLike = "2024-06-30") -> DataFrame:
    """Per ISO week and category arena: merged sends, opens, deliveries and the hits they were credited.

    Visitors, visits and page views are distinct over the hits credited to any send of that week
    and arena, so, unlike sums of stored daily counts, a visitor who came back on two days
    counts once.  A hit whose text matches sends of several arenas counts in each of them.
    """
    h, a = _range(hits, alerts, suite, day_from, day_to)
    sends = alert_keyed(alert_counters_latest(a), "send_week", "opens", "deliveries",
                        category_arena("category").alias("category_arena"))
    totals = sends.groupBy("send_week", "category_arena").agg(
        F.count(F.lit(1)).alias("sends"), F.coalesce(F.sum("opens"), F.lit(0)).alias("opens"),
        F.coalesce(F.sum("deliveries"), F.lit(0)).alias("deliveries"))
    groups = (sends.where(F.col("key").isNotNull())
                                .select(*KEY, "send_week", "category_arena").distinct())
    credited = hit_keyed(h, "hit_id", "visitor_id", "visit_id",
                         F.coalesce(F.col("hit_type") == 0, F.lit(False)).alias("is_page_view")).join(groups, KEY)
    reached = credited.groupBy("send_week", "category_arena").agg(
        F.count_distinct("visitor_id").alias("visitors"), F.count_distinct("visit_id").alias("visits"),
        F.count_distinct(F.when(F.col("is_page_view"), F.col("hit_id"))).alias("page_views"))
    on = totals["send_week"].eqNullSafe(reached["send_week"]) & (
        totals["category_arena"] == reached["category_arena"])
    return totals.join(reached, on, "left").select(
        totals["send_week"], totals["category_arena"], "sends", "opens", "deliveries",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["visitors", "visits", "page_views"]])


arena_week_consumption_job = _job(arena_week_consumption)

ARENA_WEEK_CONSUMPTION_SQL = f"""
WITH h AS ({q.push_app_hits(MAIN_SUITE, '2024-03-15', '2024-06-30')}),
s AS (SELECT send_date, send_week, message, lower(alert_platform) AS plat, {q.category_arena('category')} AS arena,
        max(opens) AS opens, max(deliveries) AS deliveries
      FROM alerts WHERE send_date BETWEEN DATE '2024-03-15' AND DATE '2024-06-30'
      GROUP BY send_date, send_time, message, alert_platform, category, audience, send_week),
t AS (SELECT send_week, arena, count(*) AS sends, {q.long_sum('opens')} AS opens,
        {q.long_sum('deliveries')} AS deliveries FROM s GROUP BY 1, 2),
g AS (SELECT DISTINCT send_date, {q.letters_key('message')} AS key, plat, send_week, arena FROM s),
r AS (SELECT g.send_week, g.arena, count(DISTINCT h.visitor_id) AS visitors, count(DISTINCT h.visit_id) AS visits,
        count(DISTINCT CASE WHEN h.hit_type = 0 THEN h.hit_id END) AS page_views
      FROM g JOIN h ON g.send_date = h.hit_date AND g.key = {q.letters_key('h.alert_text')}
       AND g.plat = {q.platform_key('h.app_id')} GROUP BY 1, 2)
SELECT t.send_week, t.arena AS category_arena, sends, opens, deliveries, coalesce(visitors, 0) AS visitors,
       coalesce(visits, 0) AS visits, coalesce(page_views, 0) AS page_views
FROM t LEFT JOIN r ON t.send_week IS NOT DISTINCT FROM r.send_week AND t.arena = r.arena"""
VISIT_WINDOW_SWEEP_SQL = f"""{_window_ctes('2024-07-02')}
c AS (SELECT v.visit_id, v.visitor_id, v.open_ts, k.plat, k.send_ts,
        row_number() OVER (PARTITION BY v.visit_id ORDER BY k.send_ts DESC) AS r
      FROM v JOIN k ON v.key = k.key AND v.plat = k.plat
       AND k.send_ts <= v.open_ts AND v.open_ts < k.send_ts + INTERVAL 24 HOUR),
w AS (SELECT * FROM (VALUES (1), (3), (6), (12), (24)) t(window_hours)),
p AS (SELECT w.window_hours, c.plat AS platform_key, count(*) AS credited_visits,
        count(DISTINCT c.visitor_id) AS visitors
      FROM c CROSS JOIN w WHERE c.r = 1 AND c.open_ts < c.send_ts + w.window_hours * INTERVAL 1 HOUR GROUP BY 1, 2),
o2 AS (SELECT plat AS platform_key, {q.long_sum('opens')} AS opens FROM (
         SELECT lower(alert_platform) AS plat, max(opens) AS opens FROM alerts
         WHERE send_date BETWEEN DATE '2024-03-15' AND DATE '2024-06-30'
         GROUP BY send_date, send_time, message, alert_platform, category, audience, send_week) GROUP BY 1)
SELECT CAST(w.window_hours AS INTEGER) AS window_hours, o2.platform_key,
       coalesce(credited_visits, 0) AS credited_visits, coalesce(visitors, 0) AS visitors, opens,
       CASE WHEN opens <> 0 THEN CAST(coalesce(credited_visits, 0) AS DOUBLE) / opens END AS visits_per_open
FROM o2 CROSS JOIN w LEFT JOIN p ON p.window_hours = w.window_hours AND p.platform_key = o2.platform_key"""
