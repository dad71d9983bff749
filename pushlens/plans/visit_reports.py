"""What visits are worth: by channel, by test cell and by visitor, and which visitor ids to distrust."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushlens.functions import VIDEO_PLAY, VIDEO_SECONDS, duckdb_sql as q, event_seconds, has_event, tracking_arena
from pushlens.operators.filters import filter_suite
from pushlens.plans.consumption import MAIN_SUITE
from pushlens.plans.hit_reports import VISIT_FIRST_HITS_SQL, VISIT_SUMMARY_SQL, visit_first_hits, visit_summary
from pushlens.sources import load_tables


def _hits_once(hits: DataFrame, suite: str, *columns) -> DataFrame:
    """One property's hits, each once, with the given columns and what was viewed."""
    return filter_suite(hits, suite).select(
        "hit_id", "visit_id", *columns, has_event("event_list", VIDEO_PLAY).alias("is_video_play"),
        event_seconds("event_list", VIDEO_SECONDS).alias("video_seconds")).dropDuplicates(["hit_id"])


def channel_engagement(hits: DataFrame, suite: str = MAIN_SUITE) -> DataFrame:
    """Visits by the channel that opened them, week by week, with all that was viewed in them.

    The channel is the opening hit's tracking code up to its first '|', lower-cased.
    """
    once = _hits_once(hits, suite, "visitor_id", "hit_date", "hit_ts", "hit_type", "tracking_code")
    opening = F.min(F.struct(F.col("hit_ts").isNotNull(), "hit_ts", "hit_id", "hit_date", "visitor_id", "tracking_code"))
    visits = once.groupBy("visit_id").agg(
        opening.alias("opening"), F.count_if(F.col("hit_type") == 0).alias("page_views"),
        F.count_if("is_video_play").alias("video_plays"), F.sum("video_seconds").alias("video_seconds"))
    channel = F.lower(F.substring_index("opening.tracking_code", "|", 1))
    weekly = visits.groupBy(F.to_date(F.date_trunc("week", "opening.hit_date")).alias("week_start"), channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("opening.visitor_id").alias("visitors"),
        F.sum("page_views").alias("page_views"), F.sum("video_plays").alias("video_plays"),
        (F.sum("video_seconds") / 60.0).alias("video_time_spent_mins"))
    return weekly.withColumn("page_views_per_visit", F.col("page_views") / F.col("visits"))


def push_cell_test(hits: DataFrame, suite: str = MAIN_SUITE) -> DataFrame:
    """Per campaign and variant, whether test cell a or b brings more visits with a video, and how sure that is.

    ``z_score`` compares the two shares by their pooled standard error.
    """
    code = F.col("tracking_code")
    parts = F.split(code, r"\|", -1)
    tested = visit_first_hits(hits, suite).where(
        (F.size(parts) >= 5) & ~code.contains("\n") & ~code.contains("gametracker") & F.get(parts, 4).isin("a", "b")).select(
        "visit_id", F.get(parts, 2).alias("campaign"), F.get(parts, 3).alias("variant"), F.get(parts, 4).alias("cell"))
    watched = filter_suite(hits, suite).where(has_event("event_list", VIDEO_PLAY)).select("visit_id", F.lit(True).alias("watched")).distinct()

    def count(cell: str, *more):
        seen = F.col("cell") == cell
        for condition in more:
            seen = seen & condition
        return F.count_if(seen)

    cells = tested.join(watched, "visit_id", "left").groupBy("campaign", "variant").agg(
        count("a").alias("visits_a"), count("b").alias("visits_b"), count("a", F.col("watched")).alias("video_visits_a"),
        count("b", F.col("watched")).alias("video_visits_b")).where("visits_a > 0 and visits_b > 0")
    share = (F.col("video_visits_a") + F.col("video_visits_b")) / (F.col("visits_a") + F.col("visits_b"))
    error = F.sqrt(share * (1 - share) * (1 / F.col("visits_a") + 1 / F.col("visits_b")))
    difference = F.col("video_visits_a") / F.col("visits_a") - F.col("video_visits_b") / F.col("visits_b")
    return cells.withColumn("rate_difference", difference).withColumn(
        "z_score", F.when((share > 0) & (share < 1), F.col("rate_difference") / error))


def shared_visitor_ids(hits: DataFrame, suite: str = MAIN_SUITE) -> DataFrame:
    """Visitor ids with visits open at the same time, as when several devices share a fallback cookie.

    A visit overlaps others if more visits began by its end than ended before its start.  Both counts are
    running totals over the id's starts and ends in time.  The busiest id may hold a tenth of all visits,
    so totals run within days, and each day adds what earlier ones left.
    """
    visits = visit_summary(hits, suite).where(F.col("first_hit_ts").isNotNull())
    moments = visits.select("visitor_id", "visit_id", "hit_count", F.explode(F.array(
        F.struct(F.col("first_hit_ts").alias("at"), F.lit(0).alias("ended")),
        F.struct(F.col("last_hit_ts").alias("at"), F.lit(1).alias("ended")))).alias("m")).select(
        "visitor_id", "visit_id", "hit_count", "m.at", "m.ended", F.to_date("m.at").alias("day"))
    days = Window.partitionBy("visitor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy("visitor_id", "day").agg(F.count_if(F.col("ended") == 0).alias("s"), F.sum("ended").alias("e")).select(
        "visitor_id", "day", F.coalesce(F.sum("s").over(days), F.lit(0)).alias("starts_before"),
        F.coalesce(F.sum("e").over(days), F.lit(0)).alias("ends_before"))
    # A visit that starts at the instant at which another ends still meets it.
    within = Window.partitionBy("visitor_id", "day").orderBy("at", "ended").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumns({"s": F.sum(1 - F.col("ended")).over(within), "e": F.sum("ended").over(within)}).join(
        before, ["visitor_id", "day"]).select(
        "visitor_id", "visit_id", "hit_count", "ended", (F.col("starts_before") + F.col("s")).alias("starts"),
        (F.col("ends_before") + F.col("e")).alias("ends"))
    started = F.col("ended") == 0
    per_visit = counted.groupBy("visitor_id", "visit_id").agg(
        F.max("hit_count").alias("hits"), F.max(F.when(started, F.col("starts") - F.col("ends"))).alias("open"),
        (F.max(F.when(~started, F.col("starts"))) - F.max(F.when(started, F.col("ends")))).alias("met"))
    all_hits = visits.agg(F.sum("hit_count")).scalar()
    return per_visit.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("met") > 1).alias("overlapping_visits"),
        F.max("open").alias("peak_visits"), F.sum("hits").alias("hits")).where("overlapping_visits > 0").withColumn(
        "hit_share", F.col("hits") / all_hits)


def visitor_push_profile(hits: DataFrame, suite: str = MAIN_SUITE) -> DataFrame:
    """Each visitor who opened alerts: how often and how recently, their usual hour and arena, and what they viewed."""
    opened = visit_first_hits(hits, suite).select(
        "visit_id", "hit_date", F.hour("hit_ts").alias("hour"), F.nullif(F.nullif(tracking_arena("tracking_code"), F.lit("na")), F.lit("")).alias("arena"))
    viewed = _hits_once(hits, suite).join(opened.select("visit_id"), "visit_id", "left_semi").groupBy("visit_id").agg(
        F.sum("video_seconds").alias("video_seconds"))
    visits = visit_summary(hits, suite).select("visit_id", "visitor_id", "page_views").join(opened, "visit_id", "left").join(viewed, "visit_id", "left")
    pushed = F.col("hit_date").isNotNull()
    return visits.groupBy("visitor_id").agg(
        F.count_if(pushed).alias("push_visits"), F.count_if(~pushed).alias("other_visits"), F.max("hit_date").alias("last_push_date"),
        F.mode("arena", True).alias("favourite_arena"), F.mode("hour", True).alias("favourite_hour"),
        F.sum(F.when(pushed, F.col("page_views"))).alias("push_page_views"),
        (F.sum("video_seconds") / 60.0).alias("push_video_mins")).where("push_visits > 0")


def channel_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_engagement(*load_tables(spark, tables_dir, "hits"))


def push_cell_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return push_cell_test(*load_tables(spark, tables_dir, "hits"))


def shared_visitor_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_visitor_ids(*load_tables(spark, tables_dir, "hits"))


def visitor_push_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_push_profile(*load_tables(spark, tables_dir, "hits"))


# --- Reference SQL (DuckDB) ---------------------------------------------------------------------

_ONCE = f"(SELECT DISTINCT ON (hit_id) * FROM hits WHERE suite = '{MAIN_SUITE}')"
_PLAYED = q.has_event("event_list", VIDEO_PLAY)
_SECONDS = q.event_seconds("event_list", VIDEO_SECONDS)
CHANNEL_ENGAGEMENT_SQL = f"""
WITH h AS {_ONCE},
o AS (SELECT visit_id, visitor_id, CAST(date_trunc('week', hit_date) AS DATE) AS week_start,
        lower(split_part(tracking_code, '|', 1)) AS channel FROM h
      QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY hit_ts NULLS FIRST, hit_id) = 1)
SELECT week_start, channel, count(DISTINCT visit_id) AS visits, count(DISTINCT o.visitor_id) AS visitors,
       {q.count_where('hit_type = 0')} AS page_views, {q.count_where(_PLAYED)} AS video_plays,
       CAST(sum({_SECONDS}) AS DOUBLE) / 60 AS video_time_spent_mins,
       CAST({q.count_where('hit_type = 0')} AS DOUBLE) / count(DISTINCT visit_id) AS page_views_per_visit
FROM h JOIN o USING (visit_id) GROUP BY 1, 2"""
PUSH_CELL_TEST_SQL = f"""
WITH v AS (SELECT visit_id, string_split(tracking_code, '|') AS f FROM ({VISIT_FIRST_HITS_SQL})
           WHERE NOT contains(tracking_code, chr(10)) AND NOT contains(tracking_code, 'gametracker')),
w AS (SELECT f[3] AS campaign, f[4] AS variant, f[5] AS cell,
        visit_id IN (SELECT visit_id FROM hits WHERE suite = '{MAIN_SUITE}' AND {_PLAYED}) AS watched FROM v WHERE len(f) >= 5),
c AS (SELECT campaign, variant, {q.count_where("cell = 'a'")} AS na, {q.count_where("cell = 'b'")} AS nb,
        {q.count_where("cell = 'a' AND watched")} AS va, {q.count_where("cell = 'b' AND watched")} AS vb FROM w GROUP BY 1, 2),
p AS (SELECT *, (va + vb) / (na + nb) AS p, va / na - vb / nb AS d FROM c WHERE na > 0 AND nb > 0)
SELECT campaign, variant, na AS visits_a, nb AS visits_b, va AS video_visits_a, vb AS video_visits_b, d AS rate_difference,
       CASE WHEN p > 0 AND p < 1 THEN d / sqrt(p * (1 - p) * (1 / na + 1 / nb)) END AS z_score FROM p"""
SHARED_VISITOR_IDS_SQL = f"""
WITH v AS (SELECT * FROM ({VISIT_SUMMARY_SQL}) WHERE first_hit_ts IS NOT NULL),
o AS (SELECT a.visitor_id, a.visit_id, count(*) FILTER (WHERE b.visit_id <> a.visit_id) AS others,
        count(*) FILTER (WHERE b.first_hit_ts <= a.first_hit_ts) AS open
      FROM v a JOIN v b ON a.visitor_id = b.visitor_id AND b.first_hit_ts <= a.last_hit_ts AND b.last_hit_ts >= a.first_hit_ts
      GROUP BY 1, 2)
SELECT visitor_id, count(*) AS visits, {q.count_where('others > 0')} AS overlapping_visits, max(open) AS peak_visits,
       CAST(sum(hit_count) AS BIGINT) AS hits, sum(hit_count) / (SELECT sum(hit_count) FROM v) AS hit_share
FROM v JOIN o USING (visitor_id, visit_id) GROUP BY 1 HAVING count(*) FILTER (WHERE others > 0) > 0"""


def _most_frequent(value: str) -> str:
    """Per visitor, the value that most opening hits have; ties go to the smallest."""
    return (f"(SELECT visitor_id, {value} AS v FROM f WHERE {value} IS NOT NULL GROUP BY 1, 2 "
            f"QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY count(*) DESC, {value}) = 1)")


VISITOR_PUSH_PROFILE_SQL = f"""
WITH s AS ({VISIT_SUMMARY_SQL}),
f AS (SELECT o.visit_id, visitor_id, page_views, hit_date, hour(hit_ts) AS hour,
        nullif(nullif({q.tracking_arena('tracking_code')}, 'na'), '') AS arena FROM ({VISIT_FIRST_HITS_SQL}) o JOIN s USING (visit_id)),
m AS (SELECT f.visitor_id, CAST(sum({_SECONDS}) AS DOUBLE) / 60 AS mins FROM {_ONCE} h JOIN f USING (visit_id) GROUP BY 1),
p AS (SELECT visitor_id, count(*) AS n, max(hit_date) AS last_date, CAST(sum(page_views) AS BIGINT) AS views FROM f GROUP BY 1)
SELECT visitor_id, n AS push_visits, (SELECT count(*) FROM s WHERE s.visitor_id = p.visitor_id) - n AS other_visits,
       last_date AS last_push_date, a.v AS favourite_arena, CAST(t.v AS INTEGER) AS favourite_hour, views AS push_page_views, mins AS push_video_mins
FROM p JOIN m USING (visitor_id) LEFT JOIN {_most_frequent('arena')} a USING (visitor_id) LEFT JOIN {_most_frequent('hour')} t USING (visitor_id)"""
