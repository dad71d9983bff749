"""Row order, limits and numbering of reports, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from made_up_tables import DAYS, made_up_alerts, made_up_hits
from pushlens.operators.windows import number_within, successors
from pushlens.plans.audits import alert_sample
from pushlens.plans.engagement import engagement_report, engagement_report_web

AFTER = DAYS[0] + dt.timedelta(days=1)


@pytest.mark.parametrize("report, ties", [
    (lambda hits: engagement_report(hits, terms=("B", "w"), run_date=AFTER), ["ds", "device_os", "tracking_code", "alert_text_ascii"]),
    (lambda hits: engagement_report_web(hits, run_date=AFTER), ["ds", "platform", "device_os", "tracking_arena"]),
])
def test_engagement_reports_come_with_most_page_views_first(spark, report, ties):
    rows = report(made_up_hits(spark)).collect()
    assert len(rows) > 3
    order = [(-r.page_views, *[(r[c] is not None, r[c]) for c in ties]) for r in rows]
    assert order == sorted(order, key=lambda row: [(x[0], x[1] or "") if isinstance(x, tuple) and not isinstance(x[1], dt.date) else x for x in row])


def test_alert_sample_takes_some_of_the_days_matching_alerts(spark):
    alerts = made_up_alerts(spark)
    matching = {tuple(r) for r in alerts.where((F.col("send_date") == DAYS[0]) & F.lower("message").contains("win")).collect()}
    assert len(matching) == 2
    found = [tuple(r) for r in alert_sample(alerts, "WIN", AFTER).collect()]
    assert set(found) == matching and len(found) == 2
    assert len(alert_sample(alerts, "win", AFTER, n=1).collect()) == 1
    assert alert_sample(alerts, "win", "2030-01-01").collect() == []


def test_numbers_go_on_across_slices_for_null_keys_too(spark):
    rows = spark.createDataFrame([(k, i) for k in ("a", None) for i in range(7)], "key string, at int")
    found = number_within(rows, "key", [F.col("at").asc()], F.floor(F.col("at") / 3)).collect()
    assert {(r.key, r.at): r.row_num for r in found} == {(k, i): i + 1 for k in ("a", None) for i in range(7)}


def test_successors_link_slices_and_mark_both_ends(spark):
    pages = [None, "home", "home", "scores", None, "news", "home"]
    rows = spark.createDataFrame([("a", i, p) for i, p in enumerate(pages)] + [("b", 3, "home")], "key string, at int, page string")
    found = successors(rows, "key", ["at"], F.floor(F.col("at") / 3), "page").collect()
    steps = list(zip([None, *pages], [*pages, None]))
    key = repr
    assert sorted(((r.from_value, r.to_value) for r in found if r.key == "a"), key=key) == sorted(steps, key=key)
    assert sorted(((r.from_value, r.to_value) for r in found if r.key == "b"), key=key) == sorted([(None, "home"), ("home", None)], key=key)
