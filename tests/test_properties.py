"""Laws the jobs must keep, checked on the regular and odd tables, and typed-scan failures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from pushlens.operators.windows import number_within
from pushlens.plans.consumption import consumption_backfill
from pushlens.sources import SchemaMismatch, load_tables, scan_hits, table_path

ADDITIVE = ["page_views", "video_plays", "video_ad_plays", "video_time_spent_mins", "video_ad_time_spent_mins"]
KEYS = ["ds", "device_os", "tracking_arena", "alert_text_ascii", "has_emojis", "category", "category_arena",
        "message", "alert_platform", "send_week", "send_timestamp"]


def test_duplicating_alerts_doubles_additive_measures_only(spark, odd):
    hits, alerts = load_tables(spark, odd, "hits", "alerts")
    once = consumption_backfill(hits, alerts)
    twice = consumption_backfill(hits, alerts.unionByName(alerts))
    doubled = once.select(*KEYS, "opens", "deliveries", "open_rate_pct", "uniques", "visits",
                          *[(F.col(c) * 2).alias(c) for c in ADDITIVE])
    assert spark_rows(twice) == spark_rows(doubled)


def test_every_alert_in_range_appears_and_uniques_at_most_visits(spark, sf01):
    hits, alerts = load_tables(spark, sf01, "hits", "alerts")
    report = consumption_backfill(hits, alerts)
    in_range = alerts.where(F.col("send_date").between("2024-01-01", "2024-06-30"))
    missing = in_range.select(F.col("send_date").alias("ds"), "message", "alert_platform").join(
        report, ["ds", "message", "alert_platform"], "left_anti")
    assert missing.where(F.col("message").isNotNull()).count() == 0
    assert report.where(F.col("uniques") > F.col("visits")).count() == 0


def test_alerts_before_first_hit_day_show_no_consumption(spark, sf01):
    hits, alerts = load_tables(spark, sf01, "hits", "alerts")
    early = consumption_backfill(hits, alerts).where(F.col("ds") < "2024-03-15")
    assert early.count() > 0
    assert early.where((F.col("uniques") != 0) | (F.col("page_views") != 0)).count() == 0


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbering_splits_a_hot_key_across_tasks(spark, reuse):
    # One made-up key holds a third of the rows; ties in the order are broken by id.
    hot = spark.range(0, 3000).select(F.lit("hot").alias("k"), (F.col("id") % 97).alias("t"), "id")
    cold = spark.range(3000, 9000).select((F.col("id") % 400).cast("string").alias("k"),
                                          (F.col("id") % 13).alias("t"), "id")
    df = hot.unionByName(cold)
    order = [F.col("t").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = number_within(df, "k", order, F.floor(F.col("t") / 10), "n")
    from pyspark.sql import Window
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        assert spark_rows(got.select("k", "t", "id", "n")) == spark_rows(want.select("k", "t", "id", "n"))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_scan_rejects_missing_and_mistyped_columns(spark, sf001, tmp_path):
    hits = scan_hits(spark, table_path(sf001, "hits"))
    hits.drop("alert_text").write.parquet(str(tmp_path / "missing"))
    hits.withColumn("hit_id", F.col("hit_id").cast("string")).write.parquet(str(tmp_path / "mistyped"))
    with pytest.raises(SchemaMismatch, match="missing column alert_text"):
        scan_hits(spark, str(tmp_path / "missing"))
    with pytest.raises(SchemaMismatch, match="hit_id"):
        scan_hits(spark, str(tmp_path / "mistyped"))


def test_latest_before_matches_brute_force(spark):
    import datetime as dt
    import random

    from pushlens.operators.joins import latest_before

    # Made-up visits and sends: one hot key holds most visits, sends tie on time, windows edge-aligned.
    rng = random.Random(3)
    base = dt.datetime(2024, 5, 1)
    sends = [(k, base + dt.timedelta(minutes=rng.randint(0, 600)), f"m{i}") for i, k in
             enumerate(rng.choice(["hot", "hot", "a", "b"]) for _ in range(60))]
    sends.append(("hot", sends[0][1], "tie"))
    visits = [(f"v{i}", rng.choice(["hot"] * 6 + ["a", "b", "c"]), base + dt.timedelta(minutes=rng.randint(-60, 900)))
              for i in range(500)]
    visits.append(("edge_in", "hot", sends[0][1]))
    visits.append(("edge_out", "hot", sends[0][1] + dt.timedelta(hours=2)))
    s_df = spark.createDataFrame(sends, "k string, t timestamp_ntz, m string")
    v_df = spark.createDataFrame(visits, "id string, k string, vt timestamp_ntz")
    got = {r.id: (r.t, r.m) for r in latest_before(v_df, s_df, ["k"], "vt", "t", F.make_dt_interval(
        F.lit(0), F.lit(2)), "id", ["m"]).collect()}
    want = {}
    for vid, k, vt in visits:
        cands = [(t, m) for sk, t, m in sends if sk == k and t <= vt < t + dt.timedelta(hours=2)]
        if cands:
            want[vid] = max(cands)
    assert got == want


def test_results_do_not_depend_on_the_broadcast_limit(spark, odd):
    from pushlens.operators.attribution import attribute_hits, consumption_report
    from pushlens.operators.filters import filter_date_range, push_app_hits
    from pushlens.plans.consumption import DAILY_ALERT_KEYS

    hits, alerts = load_tables(spark, odd, "hits", "alerts")
    h = push_app_hits(hits, "scorelineglobal", "2024-05-01", "2024-05-20")
    a = filter_date_range(alerts, "send_date", "2024-05-01", "2024-05-20")
    builds = (lambda: consumption_report(a, h, DAILY_ALERT_KEYS), lambda: attribute_hits(a, h))
    usual = [spark_rows(build()) for build in builds]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert [spark_rows(build()) for build in builds] == usual
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_open_rate_model_trains_with_hundreds_of_audiences(spark, sf001):
    from pushlens.plans.models import open_rate_model

    (alerts,) = load_tables(spark, sf001, "alerts")
    # Made-up audience tags, more than the trees' default number of bins.
    many = alerts.withColumn("audience", F.concat(F.lit("tag_"), F.pmod(F.xxhash64("message"), F.lit(300))))
    assert open_rate_model(many).count() > 0
