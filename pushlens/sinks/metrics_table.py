"""The metrics table: a Parquet table partitioned by ``send_date``, replaced a day at a time.

Plain Parquet has no row-level delete and no transactions, so every write is a
partition operation:

* append: ``INSERT INTO``, columns bound by name;
* delete a day: a static ``INSERT OVERWRITE ... PARTITION (send_date = d)`` of
  no rows, which empties exactly that partition;
* replace days: the new rows are computed and written to a staging folder
  first, checked, and only then moved in with a dynamic partition overwrite,
  which replaces the partitions the rows belong to and no others.  A
  dynamic overwrite of no rows would leave stale data, so days that end up
  empty are deleted explicitly.

A failure while computing leaves the table untouched, since nothing is
written to it before the staged rows are complete; rerunning a replacement
gives the same table.  One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlens.operators.filters import DateLike, as_date
from pushlens.session import fresh_work_dir
from pushlens.sinks.partitions import empty_day, overwrite_days
from pushlens.sources import METRICS_COLUMNS, METRICS_SCHEMA, conform

PARTITION = "send_date"
DATA_COLUMNS = [c for c in METRICS_COLUMNS if c != PARTITION]


class ForeignDayError(ValueError):
    """Rows meant for one set of days carry another date; nothing was written."""


def _ddl() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in METRICS_SCHEMA.fields)


def open_metrics_table(spark: SparkSession, table: str, location: str) -> None:
    """Register the metrics table stored under ``location`` and discover its day partitions."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl()}) USING parquet PARTITIONED BY ({PARTITION}) "
        f"LOCATION '{location}'"
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def create_metrics_table(spark: SparkSession, table: str, location: str, rows: DataFrame) -> None:
    """Create the metrics table at a new ``location`` from ``rows`` (possibly none) and register it."""
    rows.select(*METRICS_COLUMNS).write.partitionBy(PARTITION).parquet(location)
    open_metrics_table(spark, table, location)


def read_metrics(spark: SparkSession, table: str) -> DataFrame:
    """The metrics table in its declared column order."""
    return conform(spark.table(table), METRICS_SCHEMA, "metrics")


def append_metrics(df: DataFrame, table: str) -> None:
    """Append rows to the table, binding columns by name; not idempotent."""
    df.select(*DATA_COLUMNS, PARTITION).write.insertInto(table)


def delete_day(spark: SparkSession, table: str, day: DateLike) -> None:
    """Remove one day's partition and keep every other day; deleting twice equals deleting once."""
    empty_day(spark, table, PARTITION, as_date(day))


def stage(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage: the computation has finished, and survived, before
    anything downstream touches a table.  A day's rows meet in few files, so that few tasks write to its
    partition later.
    """
    path = fresh_work_dir(spark, purpose)
    df.select(*METRICS_COLUMNS).hint("rebalance", PARTITION).write.parquet(path)
    return spark.read.schema(METRICS_SCHEMA).parquet(path)


def replace_days(spark: SparkSession, df: DataFrame, table: str, days: list[DateLike]) -> None:
    """Make ``days`` of the table hold exactly the rows of ``df``; other days are untouched.

    Every row of ``df`` must be dated within ``days``; otherwise nothing is written.
    """
    wanted = sorted({as_date(d) for d in days})
    staged = stage(df, spark, "replace")
    strays = staged.where(~F.coalesce(F.col(PARTITION).isin(wanted), F.lit(False))).limit(1).count()
    if strays:
        raise ForeignDayError(f"rows dated outside {wanted[0]}..{wanted[-1]}; table left unchanged")
    overwrite_days(spark, staged, table, PARTITION, wanted)


def refresh_day(spark: SparkSession, df: DataFrame, table: str, day: DateLike) -> None:
    """Replace one day with freshly computed rows; running it twice changes nothing."""
    replace_days(spark, df, table, [day])


def stored_days(spark: SparkSession, table: str) -> set[dt.date]:
    """The days that hold at least one row.

    Read from the rows themselves rather than the catalog's partition list: an overwrite that
    empties a day can leave its partition registered.  Only the partition column is projected, so
    no data column is read.
    """
    return {r[0] for r in read_metrics(spark, table).select(PARTITION).distinct().collect()}
