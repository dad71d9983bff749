"""Hand-worked cases of the reports per send and of the stream that keeps them current.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from pushlens.functions import repaired_key
from pushlens.plans.send_reports import alert_scorecard, lost_match_recovery, resend_lift, window_attribution
from pushlens.sources import ALERTS_SCHEMA, HITS_SCHEMA

DAY = dt.date(2024, 5, 1)
RANGE = {"suite": "main", "date_from": "2024-05-01", "date_to": "2024-05-03"}


def _at(clock, day=DAY):
    return dt.datetime.combine(day, dt.time.fromisoformat(clock)) if clock else None


def _hit(hit_id, visit, when, visitor="v1", text="Goal!", code="push|nfl|a|b|c", kind=0):
    day = when.date() if when else DAY
    return (hit_id, day, when, visitor, visit, 1, "main", kind, "home", None, "usa", None, "news_app_ios", None, code, text,
            None, _at("06:00", DAY + dt.timedelta(days=1)))


def _alert(clock, message="Goal!", opens=5, day=DAY, audience="all"):
    return (day, clock, 18, message, "iOS", "news,nfl", audience, opens, 100, 5.0)


@pytest.fixture(scope="module")
def make(spark):
    return lambda hits, alerts: (spark.createDataFrame(hits, HITS_SCHEMA), spark.createDataFrame(alerts, ALERTS_SCHEMA))


def _visits(report):
    return {(str(r.send_date), r.send_time_hms[:5]): (r.visits, r.visitors, r.hits) for r in report.collect()}


def test_a_visit_belongs_to_the_latest_send_of_the_hours_before(make):
    hits, alerts = make(
        [_hit(1, "at the minute", _at("09:00")), _hit(2, "after the resend", _at("12:30")),
         _hit(3, "window's end", _at("18:00")), _hit(4, "too late", _at("18:00:01")), _hit(5, "too early", _at("08:59")),
         _hit(6, "next day", _at("01:00", DAY + dt.timedelta(days=1)), text="Late show"), _hit(7, "no time", None),
         _hit(8, "not pushed", _at("09:30"), code="email|nfl|a|b|c"), _hit(9, "not pushed", _at("09:40"))],
        [_alert("9:00"), _alert("12:00"), _alert("12:00"), _alert("22:30", "Late show"), _alert("n/a")])
    assert _visits(window_attribution(hits, alerts, **RANGE)) == {
        ("2024-05-01", "09:00"): (1, 1, 1), ("2024-05-01", "12:00"): (2, 1, 2), ("2024-05-01", "22:30"): (1, 1, 1)}


def test_resends_add_only_visitors_that_the_first_send_did_not_bring(make):
    hits, alerts = make(
        [_hit(1, "s1", _at("09:10"), "v1"), _hit(2, "s2", _at("12:10"), "v1"), _hit(3, "s3", _at("12:20"), "v2"),
         _hit(4, "s4", _at("15:20"), "v2")],
        [_alert("9:00"), _alert("12:00", audience="fans"), _alert("15:00"), _alert("9:00", "Once"), _alert("x", "Once"),
         _alert("9:00", "Nobody came"), _alert("10:00", "Nobody came")])
    found = {r.message: tuple(r)[3:] for r in resend_lift(hits, alerts, **RANGE).collect()}
    assert found == {"Goal!": ("09:00:00", 2, 1, 3, 1, 1), "Nobody came": ("09:00:00", 1, 0, 0, 0, 0)}


def test_scorecard_counts_each_hit_once_and_keeps_its_order(make):
    next_day = DAY + dt.timedelta(days=1)
    hits, alerts = make(
        [_hit(1, "s1", _at("09:10")), _hit(1, "s1", _at("09:10")), _hit(2, "s1", _at("09:11"), kind=10)],
        [_alert("9:00", opens=5), _alert("9:00", opens=7), _alert("10:00", "Quiet", opens=None), _alert("11:00", "Busy", opens=9),
         _alert("9:00", "Newest", opens=1, day=next_day)])
    rows = alert_scorecard(hits, alerts, **RANGE).collect()
    assert [(r.message, r.opens) for r in rows] == [("Newest", 1), ("Busy", 9), ("Goal!", 7), ("Quiet", None)]
    assert (rows[2].uniques, rows[2].visits, rows[2].page_views) == (1, 1, 1)


def test_cut_and_changed_texts_find_their_message_again(spark, make):
    long = "Señor Łukasz wins " + "again and again, as he said he would, " * 8
    cut = long.encode()[:255].decode(errors="ignore")
    hits, alerts = make(
        [_hit(1, "s1", _at("09:10"), text=cut), _hit(2, "s2", _at("09:10"), "v2", text="Beyonce\nsings"),
         _hit(3, "s3", _at("09:10"), text="Goal"), _hit(4, "s4", _at("09:10"), text="Go"), _hit(5, "s5", _at("09:10"), text=None),
         _hit(6, "s6", _at("09:10"), text="🏈" * 70)],
        [_alert("9:00", long), _alert("9:00", "Beyoncé\\nsings"), _alert("9:00"), _alert("9:00", "🏈" * 71)])
    found = {r.message: (r.recovered_hits, r.credited_hits) for r in lost_match_recovery(hits, alerts, **RANGE).collect()}
    assert found == {long: (1, 0), "Beyoncé\\nsings": (1, 0)}
    assert spark.range(1).select(repaired_key(F.lit("É\\nÅ\u212a ñ"))).first()[0] == "eakn"
