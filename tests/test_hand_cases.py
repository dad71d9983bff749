"""Hand-worked cases: expected values worked out from the job definitions, not from running anything.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pushlens.functions import (
    ascii_text,
    category_arena,
    device_os,
    event_seconds,
    platform_key,
    send_time_hms,
    tracking_arena,
    utf8_hex,
)
from pushlens.plans.consumption import consumption_backfill, consumption_daily
from pushlens.sources import ALERTS_SCHEMA, HITS_SCHEMA

D = dt.date(2024, 1, 7)
TS = dt.datetime(2024, 1, 7, 10, 0, 0)
BIG_WIN = "\U0001F3C8 Big win!"


def _hit(hit_id, visitor, visit, hit_type, events, *, day=D, app="news_app_ios", code="push|nfl|a|b|c"):
    return (hit_id, day, TS, visitor, visit, 1, "main", hit_type, None, None, "usa", None, app, "app-phone", code,
            BIG_WIN, [Row(id=i, value=v) for i, v in events] if events is not None else None, TS)


@pytest.fixture(scope="module")
def hand_case(spark):
    hits = spark.createDataFrame([
        _hit(1, "v1", "s1", 0, [("251", None), ("722", "90")]),
        _hit(2, "v1", "s1", 10, [("1251", None), ("723", None), ("725", "30")]),
        _hit(3, "v2", "s2", 0, [("722", "12.5")]),
        _hit(4, "v3", "s3", 0, [], code=None),
        _hit(5, "v4", "s4", 0, [], app="fantasy-app-ios"),
        _hit(6, "v5", "s5", 0, [], day=dt.date(2024, 1, 6)),
    ], HITS_SCHEMA)
    alerts = spark.createDataFrame([
        (D, "9:05", 1, BIG_WIN, "iOS", "news,nfl", "all", 10, 100, 10.0),
        (D, "9:05", 1, BIG_WIN, "iOS", "news,nfl", "all", 12, 200, 6.0),
        (D, "12:00", 1, "Quiet day", "ANDROID", "news", "all", 1, 50, 2.0),
        (D, "18:30", 1, "Quiet day", "ANDROID", "news", "all", 3, 50, 6.0),
    ], ALERTS_SCHEMA)
    return hits, alerts


def test_daily_job_by_hand(hand_case):
    hits, alerts = hand_case
    rows = {(r.message, r.send_time_hms): r for r in
            consumption_daily(hits, alerts, "2024-01-08", suite="main").collect()}
    assert len(rows) == 3
    big = rows[(BIG_WIN, "09:05:00")]
    assert (big.device_os, big.tracking_arena, big.category_arena) == ("iOS", "nfl", "nfl")
    assert (big.alert_text_ascii, big.has_emojis, big.send_timestamp) == ("Big win!", True, "2024-01-07 09:05:00")
    assert (big.opens, big.deliveries, big.open_rate_pct) == (12, 200, 10.0)
    assert (big.uniques, big.visits, big.page_views, big.video_plays, big.video_ad_plays) == (2, 2, 4, 4, 2)
    assert (big.video_time_spent_mins, big.video_ad_time_spent_mins) == (3.0, 1.0)
    assert big.send_weekday == "Sunday"
    for hms, counters in (("12:00:00", (1, 50, 2.0)), ("18:30:00", (3, 50, 6.0))):
        quiet = rows[("Quiet day", hms)]
        assert (quiet.device_os, quiet.tracking_arena, quiet.category_arena) == ("Other", "na", "na")
        assert (quiet.alert_text_ascii, quiet.has_emojis, quiet.send_timestamp) == (None, False, None)
        assert (quiet.opens, quiet.deliveries, quiet.open_rate_pct) == counters
        assert (quiet.uniques, quiet.visits, quiet.page_views, quiet.video_plays, quiet.video_ad_plays) == (0,) * 5
        assert (quiet.video_time_spent_mins, quiet.video_ad_time_spent_mins) == (0.0, 0.0)


def test_backfill_merges_hitless_resends(hand_case):
    hits, alerts = hand_case
    rows = {r.message: r for r in consumption_backfill(hits, alerts, suite="main", hits_from="2024-01-01",
                                                       alerts_from="2024-01-01", run_date="2024-01-08").collect()}
    assert len(rows) == 2
    assert (rows["Quiet day"].opens, rows["Quiet day"].deliveries, rows["Quiet day"].open_rate_pct) == (3, 50, 6.0)
    assert rows[BIG_WIN].page_views == 4 and rows[BIG_WIN].video_time_spent_mins == 3.0


def _values(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_tracking_arena_single_values(spark):
    got = _values(spark, tracking_arena, ["a|b|c|d|e", "a|b|c|d|e|f", "a||c|d|e", "a|b|c|d", "a|b|c|d|e\n", None])
    assert got == ["b", "b", "", "na", "na", "na"]


def test_category_arena_single_values(spark):
    assert _values(spark, category_arena, ["a,b,c", "a, b", "a,", "a", None]) == ["b,c", " b", "", "na", "na"]


def test_send_time_single_values(spark):
    got = _values(spark, send_time_hms, ["09:05", "9:5", " 09:05", "24:00", "12:60", "09:05:30", "", "n/a", None])
    assert got == ["09:05:00", "09:05:00", "09:05:00", None, None, None, None, None, None]


def test_event_seconds_single_values(spark):
    lists = [[("722", v)] for v in ["12", "-3", " 30", "1.5", "x", "", "1e2", "0x1A", "NaN", "123456789012345678901",
                                    None]] + [[("1", "5")], None, []]
    df = spark.createDataFrame([(x,) for x in lists], "e array<struct<id:string,value:string>>")
    got = [r[0] for r in df.select(event_seconds("e", "722")).collect()]
    assert got == [12, -3, 30, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]


def test_event_id_twice_fails(spark):
    df = spark.createDataFrame([([("722", "1"), ("722", "2")],)], "e array<struct<id:string,value:string>>")
    with pytest.raises(Exception, match="more than once"):
        df.select(event_seconds("e", "722")).collect()


def test_ascii_os_and_hex_single_values(spark):
    assert _values(spark, ascii_text, ["\U0001F3C8 Goal’s é ", None, "Final score\n", "\t a \x0b"]) == [
        "Goals", None, "Final score", "a"]
    assert _values(spark, device_os, ["news_app_IOS", None, "x_android"]) == ["Other", "Other", "Android"]
    assert _values(spark, platform_key, ["news_app_IOS", None]) == ["ios", "other"]
    assert _values(spark, utf8_hex, ["é\U0001F3C8"]) == ["c3a9f09f8f88"]
