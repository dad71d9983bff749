"""Approximate queries and the open-rate model against exact answers computed by brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pushlens.plans.alert_reports import alert_counters_latest
from pushlens.plans.approximate import approx_daily_uniques_job, top_alert_texts, visit_video_quantiles
from pushlens.plans.consumption import BACKFILL_COLUMNS, consumption_backfill
from pushlens.plans.models import alert_engagement_score, open_rate_model
from pushlens.functions import VIDEO_SECONDS, device_os, event_seconds
from pushlens.operators.filters import push_app_hits
from pushlens.sources import load_tables


def _within(est, exact, rel, small_below, small_slack):
    if exact < small_below:
        return abs(est - exact) <= small_slack
    return abs(est - exact) <= rel * exact


def test_approx_backfill_matches_exact_but_two_columns(spark, sf01):
    hits, alerts = load_tables(spark, sf01, "hits", "alerts")
    keys = BACKFILL_COLUMNS[:11]
    exact = consumption_backfill(hits, alerts).alias("e")
    approx = consumption_backfill(hits, alerts, approximate=True).alias("a")
    on = None
    for k in keys:
        c = F.col(f"e.{k}").eqNullSafe(F.col(f"a.{k}"))
        on = c if on is None else on & c
    joined = exact.join(approx, on, "full").collect()
    assert len(joined) == exact.count() == approx.count()
    half = len(BACKFILL_COLUMNS)
    for r in joined:
        e, a = dict(zip(BACKFILL_COLUMNS, r[:half])), dict(zip(BACKFILL_COLUMNS, r[half:]))
        for c in BACKFILL_COLUMNS[11:]:
            if c in ("uniques", "visits"):
                assert _within(a[c], e[c], 0.05, 40, 2), (c, a[c], e[c])
                if e[c] == 0:
                    assert a[c] == 0
            elif isinstance(e[c], float):
                assert math.isclose(a[c], e[c], rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert a[c] == e[c]


def test_approx_daily_uniques_bounds(spark, sf01):
    (hits,) = load_tables(spark, sf01, "hits")
    exact = hits.withColumn("device_os", device_os("app_id")).groupBy("hit_date", "suite", "device_os").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("visitor_id").alias("v"),
        F.count_distinct("visit_id").alias("s"))
    got = {(r.hit_date, r.suite, r.device_os): r for r in approx_daily_uniques_job(spark, sf01).collect()}
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        g = got[(r.hit_date, r.suite, r.device_os)]
        assert g.rows == r.rows
        assert _within(g.approx_visitors, r.v, 0.03, 60, 2) and _within(g.approx_visits, r.s, 0.03, 60, 2)


def test_top_alert_texts_bounds(spark, sf01):
    (hits,) = load_tables(spark, sf01, "hits")
    kept = push_app_hits(hits, "scorelineglobal", "2024-03-01", "2024-07-01").where(F.col("alert_text").isNotNull())
    n = kept.count()
    exact = {r.alert_text: r[1] for r in kept.groupBy("alert_text").count().collect()}
    got = top_alert_texts(hits).collect()
    assert len(got) <= 100 and [r.rank for r in got] == list(range(1, len(got) + 1))
    assert all(abs(r.est_rows - exact[r.alert_text]) <= n / 1000 for r in got)
    shown = {r.alert_text for r in got}
    assert all(t in shown for t, c in exact.items() if c > n / 100)


def test_visit_video_quantiles_positions(spark, sf01):
    (hits,) = load_tables(spark, sf01, "hits")
    per_hit = (push_app_hits(hits, "scorelineglobal", "2024-03-01", "2024-07-01")
               .select("hit_date", "visit_id", "hit_id", event_seconds("event_list", VIDEO_SECONDS).alias("s"))
               .dropDuplicates(["hit_id"]))
    mins = per_hit.groupBy("hit_date", "visit_id").agg((F.sum("s") / 60.0).alias("m"))
    by_day = {}
    for r in mins.collect():
        by_day.setdefault(r.hit_date, []).append(r.m)
    for r in visit_video_quantiles(hits).collect():
        values = sorted(by_day[r.hit_date])
        assert r.visits == len(values)
        for q, got in ((0.5, r.p50_video_mins), (0.9, r.p90_video_mins)):
            target = math.ceil(q * len(values))
            slack = max(1, int(0.01 * len(values)))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - target) <= slack for p in positions), (r.hit_date, q, got)


def test_open_rate_model_beats_median(spark, sf01):
    (alerts,) = load_tables(spark, sf01, "alerts")
    sends = alert_counters_latest(alerts).where(F.col("open_rate_pct").isNotNull())
    median = sends.where(F.col("send_date") < "2024-06-01").agg(F.percentile("open_rate_pct", 0.5)).first()[0]
    keys = ["send_date", "send_time", "message", "alert_platform", "category", "audience", "send_week"]
    pred = open_rate_model(alerts).alias("p")
    truth = sends.where(F.col("send_date").between("2024-06-01", "2024-06-30")).alias("t")
    on = None
    for k in keys:
        c = F.col(f"p.{k}").eqNullSafe(F.col(f"t.{k}"))
        on = c if on is None else on & c
    r = pred.join(truth, on).agg(
        F.avg(F.abs(F.col("p.predicted_open_rate_pct") - F.col("t.open_rate_pct"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("t.open_rate_pct"))).alias("base"),
        F.count(F.lit(1)).alias("n"), F.min("p.predicted_open_rate_pct").alias("low")).first()
    assert r.n == truth.count() == pred.count()
    assert r.low >= 0 and r.mae <= 0.95 * r.base


def test_engagement_score_one_row_per_send_within_bounds(spark, sf01):
    hits, alerts = load_tables(spark, sf01, "hits", "alerts")
    scored = alert_engagement_score(hits, alerts)
    sends = alert_counters_latest(alerts).where(F.col("send_date").between("2024-03-15", "2024-06-30"))
    assert scored.count() == sends.count()
    bounds = scored.agg(F.min("engagement_score"), F.max("engagement_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 100.0
