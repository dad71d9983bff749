"""The metrics table sink: append, delete, refresh, reruns, empty days, failures and foreign days.

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from pushlens.session import fresh_work_dir
from pushlens.sinks.metrics_table import (
    ForeignDayError,
    append_metrics,
    create_metrics_table,
    delete_day,
    read_metrics,
    refresh_day,
    stage,
    stored_days,
)
from pushlens.sources import METRICS_SCHEMA

A, B = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _row(day, message, page_views):
    return (day, "iOS", "nfl", "text", False, "news,nfl", "nfl", "all", message, "iOS", 1, None, "12:00:00",
            "Monday", 1, 10, 10.0, 1, 1, page_views, 0, 0, 0.0, 0.0)


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), METRICS_SCHEMA)


@pytest.fixture()
def table(spark):
    name = f"metrics_test_{uuid.uuid4().hex[:8]}"
    create_metrics_table(spark, name, fresh_work_dir(spark, "test-metrics"),
                         _rows(spark, _row(A, "a1", 1), _row(A, "a2", 2), _row(B, "b1", 3)))
    return name


def _content(spark, table):
    return sorted((r.send_date, r.message, r.page_views) for r in read_metrics(spark, table).collect())


def test_append_doubles_the_day(spark, table):
    append_metrics(read_metrics(spark, table).where(F.col("send_date") == B), table)
    assert _content(spark, table) == [(A, "a1", 1), (A, "a2", 2), (B, "b1", 3), (B, "b1", 3)]


def test_delete_keeps_other_days_and_is_idempotent(spark, table):
    delete_day(spark, table, B)
    delete_day(spark, table, B)
    assert _content(spark, table) == [(A, "a1", 1), (A, "a2", 2)]


def test_refresh_twice_holds_new_rows_once(spark, table):
    new = _rows(spark, _row(B, "b2", 7), _row(B, "b3", 8))
    refresh_day(spark, new, table, B)
    refresh_day(spark, new, table, B)
    assert _content(spark, table) == [(A, "a1", 1), (A, "a2", 2), (B, "b2", 7), (B, "b3", 8)]


def test_refresh_with_no_rows_empties_the_day(spark, table):
    refresh_day(spark, _rows(spark), table, B)
    assert _content(spark, table) == [(A, "a1", 1), (A, "a2", 2)]
    assert stored_days(spark, table) == {A}


def test_failed_computation_keeps_the_table(spark, table):
    before = _content(spark, table)
    failing = _rows(spark, _row(B, "b9", 9)).withColumn(
        "page_views", F.raise_error(F.lit("computation failed")).cast("long"))
    with pytest.raises(Exception, match="computation failed"):
        refresh_day(spark, failing, table, B)
    assert _content(spark, table) == before


def test_row_for_another_day_is_rejected(spark, table):
    before = _content(spark, table)
    with pytest.raises(ForeignDayError):
        refresh_day(spark, _rows(spark, _row(A, "stray", 5), _row(B, "b4", 4)), table, B)
    assert _content(spark, table) == before


def test_a_day_is_staged_as_one_file_however_many_tasks_made_it(spark):
    columns = [(F.lit(dt.date(2024, 5, 1)) if f.name == "send_date" else F.lit(None)).cast(f.dataType).alias(f.name)
               for f in METRICS_SCHEMA.fields]
    staged = stage(spark.range(0, 64, 1, 16).select(*columns), spark, "t-staged")
    assert (staged.count(), len(staged.inputFiles())) == (64, 1)
