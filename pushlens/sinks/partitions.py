"""Replacing day partitions of Parquet tables, which know no row-level delete."""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


@contextlib.contextmanager
def _dynamic_overwrite(spark: SparkSession) -> Iterator[None]:
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextlib.contextmanager
def _view(rows: DataFrame) -> Iterator[str]:
    name = f"pushlens_rows_{uuid.uuid4().hex[:12]}"
    rows.createOrReplaceTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)


def empty_day(spark: SparkSession, table: str, partition: str, day: dt.date) -> None:
    """Remove one day's rows and keep every other day; emptying twice equals emptying once."""
    schema = spark.table(table).schema
    columns = [c for c in schema.names if c != partition]
    with _view(spark.createDataFrame([], schema).select(*columns)) as none:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition} = DATE '{day.isoformat()}') SELECT * FROM {none}")


def overwrite_days(spark: SparkSession, rows: DataFrame, table: str, partition: str, days: list[dt.date]) -> None:
    """Make ``days`` of the table hold exactly ``rows``, which are dated within them and stored elsewhere.

    A dynamic overwrite replaces the partitions that the rows belong to and no others.  It would leave
    stale rows on days without new ones, so those are emptied explicitly.
    """
    filled = {r[0] for r in rows.select(partition).distinct().collect()}
    columns = [c for c in spark.table(table).columns if c != partition]
    if filled:
        with _view(rows) as new, _dynamic_overwrite(spark):
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition}) SELECT {', '.join(columns)}, {partition} FROM {new}")
    for day in days:
        if day not in filled:
            empty_day(spark, table, partition, day)
