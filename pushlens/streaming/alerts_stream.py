"""Streaming upsert of the vendor's alert rows into a keyed table of sends.

The vendor restates a send's counters in later rows.  Each micro-batch is
reduced to its distinct versions (send key plus counter triple), staged under
(send day, batch id), and the sends of the days it touched are rebuilt from
all staged versions: each counter is its highest value seen and ``versions``
counts the distinct triples.  A row arriving twice adds no new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pushlens.plans.alert_reports import LATEST_COLUMNS, SEND_KEY
from pushlens.sources import ALERTS_SCHEMA
from pushlens.streaming.common import (
    FOLD_AFTER_BATCHES,
    batch_days,
    fold_days,
    read_staged,
    stage_batch,
    start,
    write_partitions,
)

VERSION_COLUMNS = [*SEND_KEY, "opens", "deliveries", "open_rate_pct"]


def alert_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """New files of the alert landing folder, oldest first, with the declared alert schema."""
    return (spark.readStream.schema(ALERTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def alert_counters(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1,
                   available_now: bool = True, fold_after: int = FOLD_AFTER_BATCHES) -> StreamingQuery:
    """Merge arriving alert rows into one row per send with its highest counters."""
    partials = f"{state_dir}/versions"
    result = f"{state_dir}/sends"

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = batch.select(*VERSION_COLUMNS).distinct().persist()
        try:
            _merge(versions, batch_id)
        finally:
            versions.unpersist()

    def _merge(versions: DataFrame, batch_id: int) -> None:
        days = batch_days(versions, "send_date")
        if not days:
            return
        stage_batch(versions, partials, batch_id, "send_date")
        sends = read_staged(spark, partials, "send_date", days).distinct().groupBy(*SEND_KEY).agg(
            F.max("opens").alias("opens"), F.max("deliveries").alias("deliveries"),
            F.max("open_rate_pct").alias("open_rate_pct"), F.count(F.lit(1)).alias("versions"))
        write_partitions(sends, result, ["send_date"])
        fold_days(spark, partials, "send_date", days, batch_id, lambda df: df.distinct(), fold_after)

    return start(alert_stream(spark, landing_dir, files_per_batch), handle, f"{state_dir}/checkpoint",
                 available_now, landing_dir, ALERTS_SCHEMA)


def alert_counters_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/sends").select(*LATEST_COLUMNS)
