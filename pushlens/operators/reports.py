"""Generic report steps: distinct rows, grouping, post-aggregation filters, sorting and limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from pushlens.functions import ascii_key


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of the chosen columns."""
    return df.select(*columns).distinct()


def group_metrics(df: DataFrame, keys: list[str | Column], measures: list[Column]) -> DataFrame:
    """Group by plain or computed keys (NULL keys form one group) and compute the measures."""
    return df.groupBy(*keys).agg(*measures)


def filter_report(report: DataFrame, predicate: Column) -> DataFrame:
    """A filter applied after aggregation, as SQL's HAVING."""
    return report.where(predicate)


def sort_report(report: DataFrame, order: list[Column]) -> DataFrame:
    """A total order for presentation; a range shuffle of the (small) report."""
    return report.orderBy(*order)


def limit_rows(df: DataFrame, n: int, order: list[Column] | None = None) -> DataFrame:
    """``n`` rows: any ``n`` without an order, else the first ``n`` in that order (a top-k)."""
    return (df.orderBy(*order) if order else df).limit(n)


def join_on_text(hits: DataFrame, alerts: DataFrame) -> DataFrame:
    """Many-to-many inner join of hits to alerts on the strict ASCII key of their texts alone."""
    h = hits.withColumn("_text_key", ascii_key("alert_text"))
    a = alerts.withColumn("_text_key", ascii_key("message"))
    return h.join(a, "_text_key", "inner").drop("_text_key")
