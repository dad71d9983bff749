"""The hit store: the landed hit feed as a table partitioned by ``hit_date`` that holds each hit once.

Loads only ever append.  A load keeps the hits whose ids their day does not hold yet, so loading a date
again adds nothing, and a load that stopped half-way is finished by running it again.  Late rows join
their own day; other days are neither read nor written.

A purge rewrites the days that hold hits of inactive visitors.  What stays of those days is first written
in full to a folder of its own and noted in the table ``<store>_purges``, from which the next load or
purge finishes the work if this one stops.  One writer per store is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushlens.operators.filters import DateLike, as_date
from pushlens.session import fresh_work_dir
from pushlens.sinks.partitions import overwrite_days
from pushlens.sources import HITS_SCHEMA, conform, load_tables

DAY = "hit_date"
COLUMNS = [f.name for f in HITS_SCHEMA.fields]
STORED = [*(c for c in COLUMNS if c != DAY), DAY]
# One row when a purge's remaining rows are written out, and one when its days are replaced.
PURGE_COLUMNS = "kept string, days array<date>, finished boolean"
# So many nightly loads are merged in one pass when catching up on a long history.
LOADS_AT_ONCE = 31
# A day's hits of one load are written to one more file for every so many.
HITS_A_FILE = 500_000


def open_hit_store(spark: SparkSession, table: str, location: str) -> None:
    """Register the hit store kept under ``location``, new or existing."""
    # Adding no rows makes the folder if the store is new.
    spark.createDataFrame([], HITS_SCHEMA).write.mode("append").partitionBy(DAY).parquet(location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in HITS_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY ({DAY}) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table}_purges ({PURGE_COLUMNS}) USING parquet LOCATION '{location}-purges'")


def read_hit_store(spark: SparkSession, table: str) -> DataFrame:
    """The stored hits with the declared hit schema; filters on ``hit_date`` skip other days' files."""
    return conform(spark.table(table), HITS_SCHEMA, "hit store")


def load_dates(hits: DataFrame) -> list[dt.date]:
    """The dates on which rows landed: a list bounded by the calendar."""
    return sorted(r[0] for r in hits.select(F.to_date("loaded_at")).distinct().collect())


def dealt_by_day(rows: DataFrame, key: str, counts: dict[dt.date, int]) -> DataFrame:
    """The rows shuffled by day and ``_part``, which splits busy days by ``key``; ``counts`` has the rows of each day."""
    parts = F.create_map(*[F.lit(x) for day, n in counts.items() if day for x in (day, n // HITS_A_FILE + 1)])
    return rows.withColumn("_part", F.pmod(F.xxhash64(key), F.coalesce(parts[F.col(DAY)], F.lit(1)))).repartition(DAY, "_part")


def missing_hits(landed: DataFrame, stored: DataFrame, counts: dict[dt.date, int]) -> DataFrame:
    """Each landed hit that is not stored yet, once; ``counts`` has the landed rows of each day.

    Whole rows are shuffled once: where the copies of a hit meet, a day's rows also lie together for writing.
    They meet in few files, and a busy day is split over several tasks.
    """
    ids = stored.select(DAY, "hit_id", F.lit(True).alias("_stored"))
    rows = landed.select(*STORED, F.lit(False).alias("_stored")).unionByName(ids, allowMissingColumns=True)
    rows = dealt_by_day(rows, "hit_id", counts)
    copies = Window.partitionBy(DAY, "_part", "hit_id").orderBy(F.desc("_stored"))
    return rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1 AND NOT _stored").select(*STORED)


def remaining_hits(hits: DataFrame, gone: DataFrame) -> DataFrame:
    """The hits but those of the visitors that ``gone`` names for their day.

    Whole rows are shuffled once: where a visitor's hits meet their mark, a day's rows also lie together for writing.
    """
    counts = {day: n for day, n in hits.groupBy(DAY).count().collect()}
    rows = hits.select(*STORED, F.lit(False).alias("_gone")).unionByName(gone.withColumn("_gone", F.lit(True)), allowMissingColumns=True)
    visitor = Window.partitionBy(DAY, "_part", "visitor_id").orderBy(F.desc("_gone")).rowsBetween(Window.unboundedPreceding, 0)
    rows = dealt_by_day(rows, "visitor_id", counts)
    return rows.withColumn("_gone", F.first("_gone").over(visitor)).where("NOT _gone").select(*STORED)


def load_hits(spark: SparkSession, hits: DataFrame, table: str, first_load: DateLike, last_load: DateLike) -> None:
    """Add the hits that landed from ``first_load`` to ``last_load`` and are not stored yet."""
    finish_purges(spark, table)
    landed = hits.where((F.col("loaded_at") >= F.lit(as_date(first_load)))
                        & (F.col("loaded_at") < F.lit(as_date(last_load) + dt.timedelta(days=1))))
    counts = {day: n for day, n in landed.groupBy(DAY).count().collect()}
    if not counts:
        return
    stored = read_hit_store(spark, table).where(F.col(DAY).isin(list(counts)))
    missing_hits(landed, stored, counts).write.insertInto(table)


def catch_up(spark: SparkSession, hits: DataFrame, table: str, at_once: int = LOADS_AT_ONCE) -> None:
    """Load all that has landed, oldest first."""
    dates = load_dates(hits)
    for start in range(0, len(dates), at_once):
        part = dates[start : start + at_once]
        load_hits(spark, hits, table, part[0], part[-1])


def purge_inactive_visitors(spark: SparkSession, table: str, run_date: DateLike, days: int = 90) -> None:
    """Delete every stored hit of visitors not seen in the ``days`` before ``run_date``.

    Days without such visitors are left untouched; a day that held no one else ends up empty.
    """
    finish_purges(spark, table)
    oldest = as_date(run_date) - dt.timedelta(days=days)
    store = read_hit_store(spark, table)
    last_seen = store.groupBy("visitor_id").agg(F.max(DAY).alias("_last"))
    inactive = last_seen.where(F.col("_last") < F.lit(oldest)).select("visitor_id")
    # Inactive visitors have no hits from `oldest` on, so only earlier days are searched for them.
    old = store.where(F.col(DAY) < F.lit(oldest))
    gone = fresh_work_dir(spark, "purged-visitors")
    old.join(inactive, "visitor_id", "left_semi").select(DAY, "visitor_id").distinct().write.parquet(gone)
    gone = spark.read.schema(f"{DAY} date, visitor_id string").parquet(gone)
    touched = sorted(r[0] for r in gone.select(DAY).distinct().collect())
    if not touched:
        return
    kept = fresh_work_dir(spark, "purge")
    remaining_hits(old.where(F.col(DAY).isin(touched)), gone).write.parquet(kept)
    _note(spark, table, kept, touched, finished=False)
    finish_purges(spark, table)


def _note(spark: SparkSession, table: str, kept: str, touched: list[dt.date], finished: bool) -> None:
    row = spark.createDataFrame([(kept, touched, finished)], PURGE_COLUMNS)
    row.coalesce(1).write.insertInto(f"{table}_purges")


def finish_purges(spark: SparkSession, table: str) -> None:
    """Replace the days of every purge that was written out but not noted as finished.

    A run that stops while days are being replaced can leave one of them empty; its rows are then still
    in the purge's own folder, from which this puts them back.
    """
    spark.catalog.refreshTable(f"{table}_purges")
    noted = spark.table(f"{table}_purges").groupBy("kept", "days").agg(F.max("finished").alias("finished"))
    for kept, touched, _ in noted.where("not finished").collect():
        overwrite_days(spark, spark.read.schema(HITS_SCHEMA).parquet(kept), table, DAY, touched)
        _note(spark, table, kept, touched, finished=True)


def _job_store(spark: SparkSession, tables_dir: str) -> str:
    (hits,) = load_tables(spark, tables_dir, "hits")
    location = fresh_work_dir(spark, "hit-store")
    table = f"hit_store_{location.rsplit('-', 1)[-1]}"
    open_hit_store(spark, table, location)
    catch_up(spark, hits, table)
    return table


def hit_store_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's hit feed into a new store, load after load, and read it back."""
    return read_hit_store(spark, _job_store(spark, tables_dir))


def inactive_visitor_purge_job(spark: SparkSession, tables_dir: str, run_date: DateLike = "2024-07-01") -> DataFrame:
    """Load a new store, purge it and read it back."""
    table = _job_store(spark, tables_dir)
    purge_inactive_visitors(spark, table, run_date)
    return read_hit_store(spark, table)


# --- Reference SQL (DuckDB) ---------------------------------------------------------------------

HIT_STORE_LOAD_SQL = "SELECT DISTINCT ON (hit_id) * FROM hits"
INACTIVE_VISITOR_PURGE_SQL = """
SELECT DISTINCT ON (hit_id) * FROM hits
WHERE visitor_id IN (SELECT visitor_id FROM hits GROUP BY 1 HAVING max(hit_date) >= DATE '2024-04-02')"""
