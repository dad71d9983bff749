"""Typed scans: one file without a column, or with another type, fails the scan of all.

The rows are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from made_up_tables import made_up_alerts, made_up_hits
from pushlens.session import fresh_work_dir
from pushlens.sources import SchemaMismatch, scan_alerts, scan_hits


@pytest.mark.parametrize("spoil, message", [
    (lambda df: df.drop("alert_text"), "missing column alert_text"),
    (lambda df: df.withColumn("hit_type", F.col("hit_type").cast("int")), "column hit_type is int, expected bigint"),
])
def test_one_bad_file_among_good_ones(spark, spoil, message):
    hits = made_up_hits(spark)
    for order in ((hits, spoil(hits)), (spoil(hits), hits)):
        path = fresh_work_dir(spark, "t-files")
        for part in order:
            part.coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch, match=message):
            scan_hits(spark, path)


def test_good_files_and_day_folders_pass(spark):
    hits, path = made_up_hits(spark), fresh_work_dir(spark, "t-days")
    hits.write.partitionBy("hit_date").parquet(path)
    assert scan_hits(spark, path).count() == hits.count()
    alerts, path = made_up_alerts(spark), fresh_work_dir(spark, "t-alerts")
    alerts.repartition(3).write.parquet(path)
    assert scan_alerts(spark, path).count() == alerts.count()
    alerts.drop("opens").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column opens"):
        scan_alerts(spark, path)
