"""The hit store: loads in any order and number, late rows, stopped loads and purges.

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from made_up_tables import DAYS, made_up_hits
from pushlens.session import fresh_work_dir
from pushlens.sinks import hit_store
from pushlens.sinks.partitions import empty_day


@pytest.fixture()
def store(spark):
    location = fresh_work_dir(spark, "t-store")
    table = "hit_store_test_" + location.rsplit("-", 1)[-1]
    hit_store.open_hit_store(spark, table, location)
    return table


def _files(spark, table, day):
    return set(spark.table(table).where(F.col("hit_date") == day).select("_metadata.file_path").distinct().toPandas()["file_path"])


def test_any_way_of_loading_gives_the_same_store(spark, store):
    hits = made_up_hits(spark)
    want = spark_rows(hits.distinct())
    dates = hit_store.load_dates(hits)
    assert len(dates) > 3  # some rows land days late
    hit_store.load_hits(spark, hits, store, dates[-1], dates[-1])
    for date in dates[:-1]:
        hit_store.load_hits(spark, hits, store, date, date)
    assert spark_rows(hit_store.read_hit_store(spark, store)) == want
    hit_store.load_hits(spark, hits, store, dates[0], dates[-1])  # all of it again, at once
    assert spark_rows(hit_store.read_hit_store(spark, store)) == want


def test_late_rows_join_their_day_and_leave_other_days_alone(spark, store):
    hits = made_up_hits(spark)
    first_day = F.col("hit_date") == DAYS[0]
    hit_store.catch_up(spark, hits.where(~first_day | (F.col("hit_id") > 0)), store)
    before = {day: _files(spark, store, day) for day in DAYS}
    hit_store.catch_up(spark, hits, store)  # brings hit 0 of the first day
    assert _files(spark, store, DAYS[0]) > before[DAYS[0]]
    assert all(_files(spark, store, day) == before[day] for day in DAYS[1:])


def test_a_load_that_stopped_half_way_is_finished_by_the_next(spark, store):
    hits = made_up_hits(spark)
    # What a stopped load may leave behind: some of its rows, written whole.
    hits.distinct().where("hit_id % 3 = 0").select(*hit_store.STORED).write.insertInto(store)
    hit_store.catch_up(spark, hits, store)
    assert spark_rows(hit_store.read_hit_store(spark, store)) == spark_rows(hits.distinct())


def test_a_load_shuffles_whole_rows_once(spark, store):
    hits = made_up_hits(spark).localCheckpoint()
    missing = hit_store.missing_hits(hits, hit_store.read_hit_store(spark, store), {day: 1 for day in DAYS})
    assert spark_rows(missing.select(*hits.columns)) == spark_rows(hits.distinct())
    assert missing._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def _seen_last(hits):
    """Visitors v0 to v4 are seen on the first day only."""
    early = F.col("visitor_id").isin(*[f"v{i}" for i in range(5)])
    return hits.distinct().where(~early | (F.col("hit_date") == DAYS[0]))


def test_purge_removes_inactive_visitors_from_every_file(spark, store):
    hits = _seen_last(made_up_hits(spark))
    hit_store.catch_up(spark, hits, store)
    untouched = {day: _files(spark, store, day) for day in DAYS[1:]}
    run_date = DAYS[1] + dt.timedelta(days=10)
    active = hits.where(~F.col("visitor_id").isin(*[f"v{i}" for i in range(5)]))
    for _ in range(2):  # purging again changes nothing
        hit_store.purge_inactive_visitors(spark, store, run_date, days=10)
        assert spark_rows(hit_store.read_hit_store(spark, store)) == spark_rows(active)
    assert {day: _files(spark, store, day) for day in DAYS[1:]} == untouched


def test_purge_empties_a_day_without_active_visitors(spark, store):
    hits = made_up_hits(spark).distinct().withColumn("visitor_id", F.col("hit_date").cast("string"))
    hit_store.catch_up(spark, hits, store)
    hit_store.purge_inactive_visitors(spark, store, DAYS[1] + dt.timedelta(days=90))
    assert {r[0] for r in hit_store.read_hit_store(spark, store).select("hit_date").distinct().collect()} == set(DAYS[1:])


def test_a_stopped_purge_is_finished_by_the_next_load(spark, store, monkeypatch):
    hits = _seen_last(made_up_hits(spark))
    hit_store.catch_up(spark, hits, store)
    run_date = DAYS[1] + dt.timedelta(days=10)

    def stop_after_emptying(spark, rows, table, partition, days):
        for day in days:
            empty_day(spark, table, partition, day)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(hit_store, "overwrite_days", stop_after_emptying)
        hit_store.purge_inactive_visitors(spark, store, run_date, days=10)
    hit_store.load_hits(spark, hits.limit(0), store, DAYS[0], DAYS[0])
    active = hits.where(~F.col("visitor_id").isin(*[f"v{i}" for i in range(5)]))
    assert spark_rows(hit_store.read_hit_store(spark, store)) == spark_rows(active)


def test_a_purge_shuffles_whole_hits_once_and_keeps_hits_without_a_visitor(spark):
    hits = made_up_hits(spark)
    unknown = hits.limit(1).withColumn("visitor_id", F.lit(None).cast("string"))
    visitor = hits.where("visitor_id IS NOT NULL").first()["visitor_id"]
    gone = hits.where(F.col("visitor_id") == visitor).select("hit_date", "visitor_id").distinct().localCheckpoint()
    hits = hits.union(unknown).localCheckpoint()
    left = hit_store.remaining_hits(hits, gone)
    assert left._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    want = hits.where(F.col("visitor_id").isNull() | (F.col("visitor_id") != visitor))
    assert spark_rows(left.select(*hits.columns)) == spark_rows(want)
