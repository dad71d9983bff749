"""What push alerts do for the audience: reach over time, return visits and paths through the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushlens.functions import duckdb_sql as q, platform_key, tracking_arena
from pushlens.operators.filters import DateLike, as_date, push_app_hits
from pushlens.operators.windows import hour_of, successors
from pushlens.plans.consumption import MAIN_SUITE
from pushlens.plans.hit_reports import VISIT_FIRST_HITS_SQL, VISIT_SUMMARY_SQL, visit_first_hits, visit_summary
from pushlens.sources import load_tables

# The trailing windows, in days, over which reach is counted.
REACH_DAYS = [1, 7, 28]


def push_active_visitors(hits: DataFrame, suite: str = MAIN_SUITE, date_from: DateLike = "2024-03-01",
                         date_to: DateLike = "2024-07-01", windows: list[int] = REACH_DAYS) -> DataFrame:
    """Per day and platform, the distinct visitors brought by alerts in the last 1, 7 and 28 days.

    A visitor active on day ``a`` counts in a window of ``w`` days from ``a`` on, for ``w`` days or
    until their next active day takes over.  Each active day thus adds one visitor when its stretch
    begins and removes one when it ends, and the counts are running sums of those changes.  No row
    is copied into the windows that contain it, and the sums run over calendar days, not hits.
    """
    lo, hi = as_date(date_from), as_date(date_to)
    active = push_app_hits(hits, suite, lo, hi).where(F.col("tracking_code").startswith("push|")).select(
        platform_key("app_id").alias("platform_key"), "visitor_id", "hit_date").distinct()
    following = F.lead("hit_date").over(Window.partitionBy("platform_key", "visitor_id").orderBy("hit_date"))
    names = {w: f"visitors_{w}d" for w in windows}

    def change(day, by: dict):
        return F.struct(day.alias("day"), *[F.lit(by.get(w, 0)).alias(name) for w, name in names.items()])

    stretches = active.withColumn("_next", following).select("platform_key", F.explode(F.array(
        change(F.col("hit_date"), dict.fromkeys(windows, 1)),
        *[change(F.least(F.date_add("hit_date", w), "_next"), {w: -1}) for w in windows])).alias("_change"))
    changes = stretches.groupBy("platform_key", "_change.day").agg(
        *[F.sum(f"_change.{name}").alias(name) for name in names.values()])
    calendar = changes.select("platform_key").distinct().withColumn(
        "day", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    so_far = Window.partitionBy("platform_key").orderBy("day")
    counts = calendar.join(changes, ["platform_key", "day"], "left").select("day", "platform_key", *[
        F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(name) for name in names.values()])
    return counts.where(F.col(names[max(windows)]) > 0)


def push_retention(hits: DataFrame, suite: str = MAIN_SUITE) -> DataFrame:
    """Weekly cohorts by first push-opened visit, and how many return in each later week.

    Visits are first reduced to one row per visitor and week, so a visitor id shared by a tenth of
    the traffic has no more rows than there are weeks.
    """
    weeks = visit_summary(hits, suite).groupBy(
        "visitor_id", F.to_date(F.date_trunc("week", "first_date")).alias("week")).agg(F.max("from_push").alias("pushed"))
    first = F.min(F.when(F.col("pushed"), F.col("week"))).over(Window.partitionBy("visitor_id"))
    since = weeks.withColumn("cohort_week", first).where(F.col("week") >= F.col("cohort_week")).groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("returning_visitors"), F.count_if("pushed").alias("push_visitors"))
    # Everyone in a cohort visits in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("returning_visitors"))).over(Window.partitionBy("cohort_week"))
    return since.select("cohort_week", "weeks_later", size.alias("cohort_visitors"), "returning_visitors",
                        "push_visitors", (F.col("returning_visitors") / size).alias("retention"))


def push_visit_paths(hits: DataFrame, suite: str = MAIN_SUITE) -> DataFrame:
    """Moves from page to page within push-opened visits, per arena; NULL stands for entry and exit.

    Only page views with a page name are steps.  A visit of millions of hits is linked up hour by
    hour rather than sorted in one task.
    """
    opened = visit_first_hits(hits, suite).select("visit_id", tracking_arena("tracking_code").alias("tracking_arena"))
    pages = hits.where((F.col("suite") == suite) & (F.col("hit_type") == 0) & F.col("page_name").isNotNull()).select(
        "visit_id", "hit_id", "hit_ts", "page_name").distinct()
    steps = pages.join(opened.select("visit_id"), "visit_id", "left_semi")
    moves = successors(steps, "visit_id", ["hit_ts", "hit_id"], hour_of("hit_ts"), "page_name")
    per_visit = moves.groupBy("visit_id", F.col("from_value").alias("from_page"), F.col("to_value").alias("to_page")).agg(
        F.count(F.lit(1)).alias("_moves"))
    return per_visit.join(opened, "visit_id").groupBy("tracking_arena", "from_page", "to_page").agg(
        F.sum("_moves").alias("moves"), F.count(F.lit(1)).alias("visits"))


def push_active_visitors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return push_active_visitors(*load_tables(spark, tables_dir, "hits"))


def push_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return push_retention(*load_tables(spark, tables_dir, "hits"))


def push_visit_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return push_visit_paths(*load_tables(spark, tables_dir, "hits"))


# --- Reference SQL (DuckDB) --------------------------------------------------------------------

PUSH_ACTIVE_VISITORS_SQL = f"""
WITH h AS (SELECT DISTINCT hit_date, {q.platform_key('app_id')} AS platform_key, visitor_id
           FROM ({q.push_app_hits(MAIN_SUITE, '2024-03-01', '2024-07-01')}) WHERE starts_with(tracking_code, 'push|')),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, platform_key, count(DISTINCT visitor_id) FILTER (WHERE hit_date = day) AS visitors_1d,
       count(DISTINCT visitor_id) FILTER (WHERE hit_date > day - 7) AS visitors_7d,
       count(DISTINCT visitor_id) AS visitors_28d
FROM d JOIN h ON hit_date BETWEEN day - 27 AND day GROUP BY day, platform_key"""
PUSH_RETENTION_SQL = f"""
WITH v AS (SELECT visitor_id, CAST(date_trunc('week', first_date) AS DATE) AS week, from_push FROM ({VISIT_SUMMARY_SQL})),
c AS (SELECT visitor_id, min(week) AS cohort_week FROM v WHERE from_push GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_visitors FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, cohort_visitors,
       count(DISTINCT visitor_id) AS returning_visitors, count(DISTINCT visitor_id) FILTER (WHERE from_push) AS push_visitors,
       CAST(count(DISTINCT visitor_id) AS DOUBLE) / cohort_visitors AS retention
FROM v JOIN c USING (visitor_id) JOIN s USING (cohort_week) WHERE week >= cohort_week GROUP BY 1, 2, 3"""
PUSH_VISIT_PATHS_SQL = f"""
WITH o AS (SELECT visit_id, {q.tracking_arena('tracking_code')} AS tracking_arena FROM ({VISIT_FIRST_HITS_SQL})),
p AS (SELECT DISTINCT visit_id, hit_id, hit_ts, page_name FROM hits
      WHERE suite = '{MAIN_SUITE}' AND hit_type = 0 AND page_name IS NOT NULL),
n AS (SELECT *, lag(page_name) OVER w AS earlier, lead(page_name) OVER w AS later FROM p
      WINDOW w AS (PARTITION BY visit_id ORDER BY hit_ts NULLS FIRST, hit_id)),
m AS (SELECT visit_id, earlier AS from_page, page_name AS to_page FROM n
      UNION ALL SELECT visit_id, page_name, NULL FROM n WHERE later IS NULL)
SELECT tracking_arena, from_page, to_page, count(*) AS moves, count(DISTINCT visit_id) AS visits
FROM m JOIN o USING (visit_id) GROUP BY 1, 2, 3"""
