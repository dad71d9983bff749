"""When alerts are sent: what a send does to traffic in its hour, and what many sends do to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushlens.functions import duckdb_sql as q, platform_key, send_time_hms
from pushlens.operators.filters import DateLike, filter_date_range, filter_suite, segment_app
from pushlens.plans.alert_reports import ALERT_COUNTERS_LATEST_SQL, alert_counters_latest
from pushlens.plans.consumption import MAIN_SUITE
from pushlens.sources import load_tables

# The same hour so many days earlier shows the usual level of traffic.
BASELINE_DAYS = [7, 14, 21, 28]


def _minute(day: str, clock: str) -> Column:
    """Minutes from 1970 to a send; send times are whole minutes."""
    return F.unix_date(day) * 1440 + F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int")


def alert_fatigue(alerts: DataFrame) -> DataFrame:
    """Open rates by the number of alerts that the platform got in the 24 hours before.

    Sends are first counted per minute, so the running count covers minutes of the calendar, not sends.
    """
    both = F.col("opens").isNotNull() & F.col("deliveries").isNotNull()
    sends = alert_counters_latest(alerts).withColumn("clock", send_time_hms("send_time")).where("clock is not null").groupBy(
        F.lower("alert_platform").alias("platform_key"), _minute("send_date", "clock").alias("minute"), "message").agg(
        *[F.coalesce(F.sum(F.when(both, F.col(c))), F.lit(0)).alias(c) for c in ("opens", "deliveries")])
    minutes = sends.groupBy("platform_key", "minute").agg(
        F.count(F.lit(1)).alias("sends"), F.sum("opens").alias("opens"), F.sum("deliveries").alias("deliveries"))
    day_before = Window.partitionBy("platform_key").orderBy("minute").rangeBetween(-1440, -1)
    earlier = minutes.withColumn("earlier_alerts", F.coalesce(F.sum("sends").over(day_before), F.lit(0)))
    totals = earlier.groupBy("platform_key", "earlier_alerts").agg(*[F.sum(c).alias(c) for c in ("sends", "opens", "deliveries")])
    return totals.withColumn("open_rate_pct", F.when(F.col("deliveries") != 0, 100 * F.col("opens") / F.col("deliveries")))


def alert_traffic_lift(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE, date_from: DateLike = "2024-03-29",
                       date_to: DateLike = "2024-06-30", minutes: int = 60) -> DataFrame:
    """App visits that start in the hour after each send, above the usual number for that hour of the week.

    Visits are counted per minute first; a send then adds up its own minutes and those of the weeks before.
    """
    # Visits are looked for over all days they may have hits on: a visit can begin the evening before.
    opening = F.min(F.struct("hit_ts", "hit_id", platform_key("app_id").alias("platform_key"),
                             F.coalesce(F.startswith("tracking_code", F.lit("push|")), F.lit(False)).alias("pushed")))
    visits = segment_app(filter_suite(hits, suite)).where("hit_ts is not null").groupBy("visit_id").agg(opening.alias("o"))
    started = F.unix_date(F.to_date("o.hit_ts")) * 1440 + F.hour("o.hit_ts") * 60 + F.minute("o.hit_ts")
    per_minute = visits.groupBy("o.platform_key", started.alias("minute")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("o.pushed").alias("pushed"))

    sends = filter_date_range(alerts, "send_date", date_from, date_to).select(
        "send_date", send_time_hms("send_time").alias("send_time_hms"), F.lower("alert_platform").alias("platform_key"), "message")
    moment = ["send_date", "send_time_hms", "platform_key"]
    moments = sends.where("send_time_hms is not null").groupBy(*moment).agg(F.count_distinct("message").alias("messages"))
    hours = moments.select(*moment, _minute("send_date", "send_time_hms").alias("_at"), F.explode(
        F.array(*map(F.lit, [0, *BASELINE_DAYS]))).alias("days_earlier"))
    first = F.col("_at") - 1440 * F.col("days_earlier")
    watched = hours.select(*moment, "days_earlier", F.explode(F.sequence(first, first + minutes - 1)).alias("minute"))
    now = F.col("days_earlier") == 0
    counts = watched.join(per_minute, ["platform_key", "minute"]).groupBy(*moment).agg(
        F.sum(F.when(now, F.col("visits"))).alias("visits_after"), F.sum(F.when(now, F.col("pushed"))).alias("push_visits_after"),
        F.sum(F.when(~now, F.col("visits"))).alias("earlier"))
    return moments.join(counts, moment, "left").select(
        *moment, "messages", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("visits_after", "push_visits_after")],
        (F.coalesce("earlier", F.lit(0)) / len(BASELINE_DAYS)).alias("baseline_visits")).withColumn(
        "lift", F.col("visits_after") - F.col("baseline_visits"))


def alert_fatigue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_fatigue(*load_tables(spark, tables_dir, "alerts"))


def alert_traffic_lift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_traffic_lift(*load_tables(spark, tables_dir, "hits", "alerts"))


# --- Reference SQL (DuckDB) ---------------------------------------------------------------------

def _timed(rows: str) -> str:
    return f"""(SELECT *, {q.send_time_hms('send_time')} AS send_time_hms, lower(alert_platform) AS platform_key,
  CAST(send_date AS TIMESTAMP) + CAST({q.send_time_hms('send_time')} AS INTERVAL) AS sent_at FROM {rows} WHERE {q.send_time_hms('send_time')} IS NOT NULL)"""


ALERT_FATIGUE_SQL = f"""
WITH s AS (SELECT platform_key, sent_at, message, coalesce(sum(opens) FILTER (WHERE deliveries IS NOT NULL), 0) AS opens,
             coalesce(sum(deliveries) FILTER (WHERE opens IS NOT NULL), 0) AS deliveries
           FROM {_timed(f'({ALERT_COUNTERS_LATEST_SQL})')} GROUP BY 1, 2, 3),
n AS (SELECT *, (SELECT count(*) FROM s b WHERE b.platform_key = s.platform_key AND b.sent_at < s.sent_at AND b.sent_at >= s.sent_at - INTERVAL 24 HOUR) AS earlier FROM s)
SELECT platform_key, earlier AS earlier_alerts, count(*) AS sends, CAST(sum(opens) AS BIGINT) AS opens,
       CAST(sum(deliveries) AS BIGINT) AS deliveries, CASE WHEN sum(deliveries) <> 0 THEN 100 * sum(opens) / sum(deliveries) END AS open_rate_pct
FROM n GROUP BY 1, 2"""
ALERT_TRAFFIC_LIFT_SQL = f"""
WITH v AS (SELECT visit_id, hit_ts, {q.platform_key('app_id')} AS platform_key, coalesce(starts_with(tracking_code, 'push|'), false) AS pushed
           FROM hits WHERE suite = '{MAIN_SUITE}' AND app_id LIKE '%app%' AND app_id NOT LIKE '%fantasy_app%' AND hit_ts IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY hit_ts, hit_id) = 1),
s AS (SELECT send_date, send_time_hms, platform_key, sent_at, count(DISTINCT message) AS messages FROM {_timed('alerts')}
      WHERE send_date BETWEEN DATE '2024-03-29' AND DATE '2024-06-30' GROUP BY 1, 2, 3, 4),
c AS (SELECT send_date, send_time_hms, s.platform_key, messages, {q.count_where('d = 0 AND visit_id IS NOT NULL')} AS visits_after,
        {q.count_where('d = 0 AND pushed')} AS push_visits_after, {q.count_where('d > 0 AND visit_id IS NOT NULL')} / 4 AS baseline_visits
      FROM s, (SELECT unnest([0, 7, 14, 21, 28]) AS d) LEFT JOIN v
        ON v.platform_key = s.platform_key AND hit_ts >= sent_at - to_days(d) AND hit_ts < sent_at - to_days(d) + INTERVAL 60 MINUTE
      GROUP BY 1, 2, 3, 4)
SELECT *, visits_after - baseline_visits AS lift FROM c"""
