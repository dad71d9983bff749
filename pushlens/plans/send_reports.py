"""Reports with one line per alert send or message: scorecard, window credits, resends, recovered hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlens.functions import (
    VIDEO_SECONDS,
    duckdb_sql as q,
    event_seconds,
    letters_key,
    platform_key,
    repaired_key,
    send_time_hms,
)
from pushlens.operators.attribution import attributable_hit_rows, hit_totals, same_key, with_alert_key
from pushlens.operators.filters import DateLike, push_app_hits
from pushlens.operators.joins import latest_before
from pushlens.plans.alert_reports import ALERT_COUNTERS_LATEST_SQL, alert_counters_latest
from pushlens.plans.consumption import MAIN_SUITE
from pushlens.sources import load_tables

FIRST_DAY, LAST_DAY = "2024-03-01", "2024-07-01"

# --- Scorecard ----------------------------------------------------------------------------------

SCORECARD_COLUMNS = ["send_date", "send_time", "message", "alert_platform", "category", "audience", "send_week",
                     "opens", "deliveries", "open_rate_pct"]
COUNTS = ["uniques", "visits", "page_views", "video_plays", "video_ad_plays"]


def alert_scorecard(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE, date_from: DateLike = FIRST_DAY,
                    date_to: DateLike = LAST_DAY) -> DataFrame:
    """Every send on one line, newest day first and most opened on top, with what its openers did.

    Hits are totalled once per attribution key, each hit once however often it was delivered, and the
    totals are joined to the merged sends, so nothing multiplies with repeated or restated alert rows.
    """
    sends = with_alert_key(alert_counters_latest(alerts))
    rows = attributable_hit_rows(push_app_hits(hits, suite, date_from, date_to), sends, "hit_id")
    totals = hit_totals(rows.dropDuplicates(["hit_id"]), [])
    return sends.join(totals, same_key(totals, sends), "left").select(
        *SCORECARD_COLUMNS, *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS],
        *[(F.coalesce(seconds, F.lit(0)) / 60.0).alias(name) for seconds, name in
          (("video_seconds", "video_time_spent_mins"), ("ad_seconds", "video_ad_time_spent_mins"))],
    ).orderBy(F.desc("send_date"), F.desc_nulls_last("opens"))


# --- Credits by time window ---------------------------------------------------------------------

SEND = ["send_date", "send_time_hms", "platform_key", "letters_key"]
VISIT_TOTALS = ["hits", "page_views", "video_seconds"]


def window_sends(alerts: DataFrame) -> DataFrame:
    """Sends told apart by time, platform and letters key, with their first message and time stamp."""
    timed = alerts.select("send_date", send_time_hms("send_time").alias("send_time_hms"),
                          F.lower("alert_platform").alias("platform_key"), letters_key("message").alias("letters_key"),
                          "message").where(F.col("send_time_hms").isNotNull())
    return timed.groupBy(*SEND).agg(F.min("message").alias("message")).withColumn(
        "send_ts", F.to_timestamp_ntz(F.concat_ws(" ", F.col("send_date").cast("string"), "send_time_hms")))


def visit_hits(hits: DataFrame) -> DataFrame:
    """What crediting a visit needs of each hit."""
    return hits.select(
        "visit_id", "hit_id", "visitor_id", "hit_ts", platform_key("app_id").alias("platform_key"),
        letters_key("alert_text").alias("letters_key"), F.col("tracking_code").startswith("push|").alias("pushed"),
        F.coalesce(F.col("hit_type") == 0, F.lit(False)).alias("is_page_view"),
        event_seconds("event_list", VIDEO_SECONDS).alias("video_seconds"))


def credited_to_sends(visits: DataFrame, sends: DataFrame, visit: str, carried: list[str], window_hours: int) -> DataFrame:
    """``visit`` and ``carried`` with the latest matching send in the hours up to ``open_ts``, both ends included."""
    inclusive = F.make_dt_interval(F.lit(0), F.lit(window_hours), F.lit(0), F.lit(0.000001))
    return latest_before(visits, sends, ["platform_key", "letters_key"], "open_ts", "send_ts", inclusive, visit,
                         ["send_date", "send_time_hms"], [*carried, "platform_key", "letters_key"])


def window_credits(hits: DataFrame, sends: DataFrame, suite: str, date_from: DateLike, date_to: DateLike,
                   window_hours: int) -> DataFrame:
    """One row per push-opened visit with a matching send: the send's key, the visit, its visitor and totals."""
    once = visit_hits(push_app_hits(hits, suite, date_from, date_to)).dropDuplicates(["hit_id"])
    timed = F.col("hit_ts").isNotNull()
    opening = F.min(F.when(timed, F.struct("hit_ts", "hit_id", "platform_key", "letters_key", "pushed")))
    visits = once.groupBy("visit_id").agg(
        opening.alias("_open"), F.max("visitor_id").alias("visitor_id"), F.count("hit_id").alias("hits"),
        F.count_if("is_page_view").alias("page_views"), F.sum("video_seconds").alias("video_seconds"))
    opened = visits.where("_open.pushed").select(
        "visit_id", "visitor_id", *VISIT_TOTALS, F.col("_open.hit_ts").alias("open_ts"), "_open.platform_key",
        "_open.letters_key")
    return credited_to_sends(opened, sends, "visit_id", ["visitor_id", *VISIT_TOTALS], window_hours)


def window_attribution(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE, date_from: DateLike = FIRST_DAY,
                       date_to: DateLike = LAST_DAY, window_hours: int = 6) -> DataFrame:
    """Each send with the visits that opened in the hours after it, until the next matching send."""
    sends = window_sends(alerts)
    totals = window_credits(hits, sends, suite, date_from, date_to, window_hours).groupBy(*SEND).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("visitors"),
        *[F.sum(c).alias(c) for c in VISIT_TOTALS])
    return with_totals(sends, totals)


def with_totals(sends: DataFrame, totals: DataFrame) -> DataFrame:
    """All sends with their totals, zeros where no visit was credited."""
    return sends.join(totals, SEND, "left").select(
        *SEND, "message", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["visits", "visitors", "hits", "page_views"]],
        (F.coalesce("video_seconds", F.lit(0)) / 60.0).alias("video_time_spent_mins"))


def resend_lift(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE, date_from: DateLike = FIRST_DAY,
                date_to: DateLike = LAST_DAY, window_hours: int = 6) -> DataFrame:
    """For each message sent again later the same day, what the resends brought beyond the first send.

    A visitor of both counts as the first send's.  The set difference is an aggregate per message and
    visitor, so no list of visitors is built.
    """
    message = ["send_date", "platform_key", "message"]
    times = alerts.select("send_date", F.lower("alert_platform").alias("platform_key"), "message",
                          send_time_hms("send_time").alias("send_time_hms")).where(F.col("send_time_hms").isNotNull()).distinct()
    resent = times.groupBy(*message).agg(F.min("send_time_hms").alias("first_send_time"),
                                         (F.count(F.lit(1)) - 1).alias("resends")).where("resends > 0")
    resent_times = times.join(resent, message).select(
        *message, "send_time_hms", letters_key("message").alias("letters_key"),
        (F.col("send_time_hms") == F.col("first_send_time")).alias("_first"))
    visits = window_credits(hits, window_sends(alerts), suite, date_from, date_to, window_hours)
    per_visitor = visits.join(resent_times, SEND).groupBy(*message, "visitor_id").agg(
        F.count_if("_first").alias("first_visits"), F.count_if(~F.col("_first")).alias("resend_visits"))
    counts = per_visitor.groupBy(*message).agg(
        F.sum("first_visits").alias("first_visits"), F.sum("resend_visits").alias("resend_visits"),
        F.count_if(F.col("first_visits") > 0).alias("first_visitors"),
        F.count_if(F.col("first_visits") == 0).alias("added_visitors"))
    return resent.join(counts, message, "left").select(
        *message, "first_send_time", "resends",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["first_visits", "resend_visits", "first_visitors", "added_visitors"]])


# --- Lost matches -------------------------------------------------------------------------------

# The app cuts alert texts at 255 UTF-8 bytes, within a character if need be.
CUT_BYTES = 252
# Keys are joined on their first letters up to this many, then compared in full.
PREFIX = 16


def lost_match_recovery(hits: DataFrame, alerts: DataFrame, suite: str = MAIN_SUITE, date_from: DateLike = FIRST_DAY,
                        date_to: DateLike = LAST_DAY) -> DataFrame:
    """Hits that attribution lost because the app changed or cut the text, given back to their messages.

    Work is done on distinct texts, not hits.  A changed text meets its message on the repaired key.  A
    cut text meets it on the key's first letters: every message is listed under each of its prefixes up
    to ``PREFIX`` letters, so a cut key finds its candidates by an equality join and is then compared in full.
    """
    place = ["send_date", "platform_key"]
    per_visit = push_app_hits(hits, suite, date_from, date_to).where(F.col("alert_text").isNotNull()).select(
        F.col("hit_date").alias("send_date"), platform_key("app_id").alias("platform_key"), "alert_text", "hit_id",
        "visitor_id", "visit_id", (F.col("hit_type") == 0).alias("_viewed")).dropDuplicates(["hit_id"]).groupBy(
        *place, "alert_text", "visitor_id", "visit_id").agg(F.count(F.lit(1)).alias("hits"), F.count_if("_viewed").alias("views"))
    messages = alerts.select("send_date", F.lower("alert_platform").alias("platform_key"), "message").distinct().withColumns(
        {"letters_key": letters_key("message"), "repaired_key": repaired_key("message")})

    keyed = per_visit.withColumn("letters_key", letters_key("alert_text"))
    known = messages.select(*place, "letters_key").distinct()
    lost = keyed.join(known, [*place, "letters_key"], "left_anti")
    texts = lost.select(*place, "alert_text", "letters_key").distinct().withColumn("repaired_key", repaired_key("alert_text"))
    changed = texts.where("repaired_key != ''").join(messages, [*place, "repaired_key"]).select(*place, "alert_text", "message")

    def kinds(*columns: str):
        return F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("key")) for c in columns]))

    both = ("letters_key", "repaired_key")
    short = texts.where(F.octet_length("alert_text") >= CUT_BYTES).select(*place, "alert_text", kinds(*both).alias("_text")).where(
        "_text.key != ''").withColumns({"kind": F.col("_text.kind"), "prefix": F.substring("_text.key", 1, PREFIX)})
    whole = messages.select(*place, "message", kinds(*both).alias("_message")).where("_message.key != ''").select(
        *place, "message", "_message", F.col("_message.kind").alias("kind"),
        F.explode(F.sequence(F.lit(1), F.least(F.length("_message.key"), F.lit(PREFIX)))).alias("_n")).withColumn(
        "prefix", F.col("_message.key").substr(F.lit(1), F.col("_n")))
    cut = short.join(whole, [*place, "kind", "prefix"]).where(
        F.startswith(F.col("_message.key"), F.col("_text.key"))).select(*place, "alert_text", "message")

    recovered = lost.join(changed.unionByName(cut).distinct(), [*place, "alert_text"]).groupBy(*place, "message").agg(
        F.sum("hits").alias("recovered_hits"), F.count_distinct("visit_id").alias("recovered_visits"),
        F.count_distinct("visitor_id").alias("recovered_visitors"), F.sum("views").alias("recovered_page_views"))
    credited = keyed.join(known, [*place, "letters_key"], "left_semi").groupBy(*place, "letters_key").agg(
        F.sum("hits").alias("credited_hits"))
    return recovered.withColumn("letters_key", letters_key("message")).join(credited, [*place, "letters_key"], "left").select(
        *place, "message", "recovered_hits", "recovered_visits", "recovered_visitors", "recovered_page_views",
        F.coalesce("credited_hits", F.lit(0)).alias("credited_hits"))


def alert_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_scorecard(*load_tables(spark, tables_dir, "hits", "alerts"))


def resend_lift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resend_lift(*load_tables(spark, tables_dir, "hits", "alerts"))


def lost_match_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lost_match_recovery(*load_tables(spark, tables_dir, "hits", "alerts"))


# --- Reference SQL (DuckDB) ---------------------------------------------------------------------

_HITS = f"""SELECT DISTINCT ON (hit_id) *, {q.letters_key('alert_text')} AS letters_key, {q.platform_key('app_id')} AS platform_key
  FROM ({q.push_app_hits(MAIN_SUITE, FIRST_DAY, LAST_DAY)})"""
_SECONDS = {code: f"CAST(coalesce(sum({q.event_seconds('event_list', code)}), 0) AS DOUBLE) / 60" for code in ("722", "725")}
ALERT_SCORECARD_SQL = f"""
WITH h AS ({_HITS}), s AS (SELECT * FROM ({ALERT_COUNTERS_LATEST_SQL}))
SELECT {', '.join('s.' + c for c in SCORECARD_COLUMNS)}, count(DISTINCT visitor_id) AS uniques, count(DISTINCT visit_id) AS visits,
       {q.count_where('hit_type = 0')} AS page_views, {q.count_where(q.has_event('event_list', '251'))} AS video_plays,
       {q.count_where(q.has_event('event_list', '723'))} AS video_ad_plays, {_SECONDS['722']} AS video_time_spent_mins,
       {_SECONDS['725']} AS video_ad_time_spent_mins
FROM s LEFT JOIN h ON send_date = hit_date AND platform_key = lower(alert_platform) AND letters_key = {q.letters_key('message')}
GROUP BY {', '.join('s.' + c for c in SCORECARD_COLUMNS)}
ORDER BY send_date DESC, opens DESC NULLS LAST"""
_CREDITS = f"""
WITH h AS ({_HITS}),
o AS (SELECT visit_id, hit_ts, platform_key, letters_key, tracking_code FROM h WHERE hit_ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY hit_ts, hit_id) = 1),
a AS (SELECT *, {q.send_time_hms('send_time')} AS send_time_hms, lower(alert_platform) AS platform_key,
        {q.letters_key('message')} AS letters_key FROM alerts),
s AS (SELECT send_date, send_time_hms, platform_key, letters_key, min(message) AS message,
        CAST(send_date AS TIMESTAMP) + CAST(send_time_hms AS INTERVAL) AS send_ts
      FROM a WHERE send_time_hms IS NOT NULL GROUP BY 1, 2, 3, 4),
c AS (SELECT visit_id, send_date, send_time_hms, platform_key, letters_key FROM o JOIN s USING (platform_key, letters_key)
      WHERE starts_with(tracking_code, 'push|') AND hit_ts BETWEEN send_ts AND send_ts + INTERVAL 6 HOUR
      QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY send_ts DESC) = 1)"""
WINDOW_ATTRIBUTION_SQL = f"""{_CREDITS}
SELECT s.send_date, s.send_time_hms, s.platform_key, s.letters_key, s.message, count(DISTINCT h.visit_id) AS visits,
       count(DISTINCT visitor_id) AS visitors, count(hit_id) AS hits, {q.count_where('hit_type = 0')} AS page_views,
       {_SECONDS['722']} AS video_time_spent_mins
FROM s LEFT JOIN c ON s.send_date = c.send_date AND s.send_time_hms = c.send_time_hms AND s.platform_key = c.platform_key
  AND s.letters_key = c.letters_key LEFT JOIN h ON c.visit_id = h.visit_id
GROUP BY 1, 2, 3, 4, 5"""
RESEND_LIFT_SQL = f"""{_CREDITS},
v AS (SELECT c.*, visitor_id FROM c JOIN (SELECT visit_id, any_value(visitor_id) AS visitor_id FROM h GROUP BY 1) USING (visit_id)),
t AS (SELECT DISTINCT send_date, platform_key, message, letters_key, send_time_hms FROM a WHERE send_time_hms IS NOT NULL),
r AS (SELECT send_date, platform_key, message, min(send_time_hms) AS first_send_time, count(*) - 1 AS resends
      FROM t GROUP BY 1, 2, 3 HAVING count(*) > 1),
m AS (SELECT r.*, visit_id, visitor_id, t.send_time_hms = first_send_time AS is_first
      FROM r JOIN t USING (send_date, platform_key, message) LEFT JOIN v USING (send_date, platform_key, letters_key, send_time_hms))
SELECT send_date, platform_key, message, first_send_time, resends, {q.count_where('is_first AND visit_id IS NOT NULL')} AS first_visits,
       {q.count_where('NOT is_first AND visit_id IS NOT NULL')} AS resend_visits,
       count(DISTINCT visitor_id) FILTER (WHERE is_first) AS first_visitors,
       count(DISTINCT visitor_id) - count(DISTINCT visitor_id) FILTER (WHERE is_first) AS added_visitors
FROM m GROUP BY 1, 2, 3, 4, 5"""


def _repaired(text: str) -> str:
    return q.letters_key(f"strip_accents(regexp_replace({text}, '\\\\[nN]', '', 'g'))")


LOST_MATCH_RECOVERY_SQL = f"""
WITH h AS (SELECT *, {_repaired('alert_text')} AS repaired_key FROM ({_HITS}) WHERE alert_text IS NOT NULL),
m AS (SELECT DISTINCT send_date, lower(alert_platform) AS platform_key, message, {q.letters_key('message')} AS letters_key,
        {_repaired('message')} AS repaired_key FROM alerts),
p AS (SELECT h.*, send_date, message FROM h JOIN m ON send_date = hit_date AND m.platform_key = h.platform_key
      WHERE (h.repaired_key <> '' AND h.repaired_key = m.repaired_key) OR (strlen(alert_text) >= {CUT_BYTES} AND (
        (h.letters_key <> '' AND starts_with(m.letters_key, h.letters_key)) OR
        (h.repaired_key <> '' AND starts_with(m.repaired_key, h.repaired_key))))),
r AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.send_date = p.hit_date AND m.platform_key = p.platform_key
                                        AND m.letters_key = p.letters_key))
SELECT send_date, platform_key, message, count(*) AS recovered_hits, count(DISTINCT visit_id) AS recovered_visits,
       count(DISTINCT visitor_id) AS recovered_visitors, {q.count_where('hit_type = 0')} AS recovered_page_views,
       (SELECT count(*) FROM h WHERE h.hit_date = r.send_date AND h.platform_key = r.platform_key
          AND h.letters_key = {q.letters_key('r.message')}) AS credited_hits
FROM r GROUP BY 1, 2, 3"""
