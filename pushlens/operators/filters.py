"""Row filters on hits and alerts.

Equality and range tests on plain columns reach the Parquet scan as pushed
filters; substring tests run in the scan stage right after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushlens.functions import contains_ignore_case, contains_in_order

DateLike = str | dt.date


def as_date(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def previous_day(run_date: DateLike) -> dt.date:
    """The day a daily run reports on: the day before the run date."""
    return as_date(run_date) - dt.timedelta(days=1)


def filter_suite(hits: DataFrame, suite: str) -> DataFrame:
    """Keep one analytics property's hits; case and spaces matter."""
    return hits.where(F.col("suite") == suite)


def filter_day(df: DataFrame, col: str, day: DateLike) -> DataFrame:
    """Keep one calendar day."""
    return df.where(F.col(col) == F.lit(as_date(day)))


def filter_previous_day(df: DataFrame, col: str, run_date: DateLike) -> DataFrame:
    """Keep the day before the run date."""
    return filter_day(df, col, previous_day(run_date))


def filter_date_range(df: DataFrame, col: str, start: DateLike, end: DateLike) -> DataFrame:
    """Keep an inclusive date range."""
    return df.where(F.col(col).between(F.lit(as_date(start)), F.lit(as_date(end))))


def sports_app(app_id: str = "app_id", include: str = "%app%", exclude: str | None = "%fantasy_app%") -> Column:
    """App ids of the sports apps: LIKE ``include`` and NOT LIKE ``exclude``.

    LIKE keeps ``_`` as a one-character wildcard, so '%fantasy_app%' also drops
    'fantasy-app-android'.  A NULL app id fails the test.
    """
    cond = F.col(app_id).like(include)
    if exclude is not None:
        cond = cond & ~F.col(app_id).like(exclude)
    return cond


def segment_app(hits: DataFrame, include: str = "%app%", exclude: str | None = "%fantasy_app%") -> DataFrame:
    """Keep sports-app hits."""
    return hits.where(sports_app("app_id", include, exclude))


def exclude_tracking(hits: DataFrame, pattern: str = "%gametracker%") -> DataFrame:
    """Drop tracking codes matching ``pattern``; NOT LIKE also drops NULL codes."""
    return hits.where(~F.col("tracking_code").like(pattern))


def search_keyword(df: DataFrame, col: str, word: str) -> DataFrame:
    """Case-insensitive substring search."""
    return df.where(contains_ignore_case(col, word))


def search_ordered_terms(df: DataFrame, col: str, terms: list[str], ignore_case: bool = True) -> DataFrame:
    """Keep rows whose text holds the terms in order, each after the previous one ends."""
    return df.where(contains_in_order(col, terms, ignore_case))


def push_app_hits(hits: DataFrame, suite: str, date_from: DateLike | None, date_to: DateLike | None) -> DataFrame:
    """The hits attribution may use: one property, a date range, push-tracked sports-app traffic.

    Pass ``None`` for both dates to leave the range open.
    """
    out = filter_suite(hits, suite)
    if date_from is not None or date_to is not None:
        out = filter_date_range(out, "hit_date", date_from, date_to)
    return segment_app(exclude_tracking(out))


def segment_allowlist(
    hits: DataFrame,
    builds: list[str],
    app_ids: list[str],
    skip_pages: list[str],
) -> DataFrame:
    """Keep hits on either allow-list, minus pages containing a skipped name; a NULL page is kept."""
    allowed = F.coalesce(F.col("app_build").isin(builds), F.lit(False)) | F.coalesce(
        F.col("app_id").isin(app_ids), F.lit(False)
    )
    page_ok = F.lit(True)
    for page in skip_pages:
        page_ok = page_ok & ~F.col("raw_page_name").contains(page)
    return hits.where(allowed & (F.col("raw_page_name").isNull() | page_ok))


def filter_country(hits: DataFrame, code: str) -> DataFrame:
    """Keep hits whose lower-cased country equals ``code`` exactly."""
    return hits.where(F.lower(F.col("country")) == code)
