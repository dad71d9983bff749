"""Typed scans of the input tables.

A source is either a catalog table name or a Parquet path.  The schema of every
file is checked against the declared one before any row is read: a missing or
mistyped column is an error, never a silent NULL column, even if only one file
of many has it.  Only the declared columns are selected, so Catalyst prunes
everything else from the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pushlens.sources.schemas import ALERTS_SCHEMA, HITS_SCHEMA, METRICS_SCHEMA


class SchemaMismatch(ValueError):
    """The stored table does not carry a declared column with its declared type."""


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def _is_path(source: str) -> bool:
    return "/" in source or source.endswith(".parquet")


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a catalog table or a Parquet path as stored."""
    return spark.read.parquet(source) if _is_path(source) else spark.table(source)


# Footers read at the same time.
FOOTERS_AT_ONCE = 16


def problems(stored: T.StructType, declared: list[T.StructField]) -> list[str]:
    """What keeps a stored schema from holding the declared columns with their types."""
    types = {f.name: f.dataType for f in stored.fields}
    found = []
    for field in declared:
        if field.name not in types:
            found.append(f"missing column {field.name}")
        elif _strip_nullability(types[field.name]) != _strip_nullability(field.dataType):
            found.append(f"column {field.name} is {types[field.name].simpleString()}, "
                         f"expected {field.dataType.simpleString()}")
    return found


def conform(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Select the declared columns of ``df``, failing on any missing or mistyped one."""
    if found := problems(df.schema, schema.fields):
        raise SchemaMismatch(f"{name}: " + "; ".join(found))
    return df.select(*[field.name for field in schema.fields])


def check_files(spark: SparkSession, files: list[str], schema: T.StructType, name: str) -> None:
    """Fail if any of the Parquet files lacks a declared column or holds it with another type.

    A scan takes its schema from one file and fills what others lack with NULL, so each file is asked
    for its own.  Spark reads the footers, a small task each, from whatever store holds the files.
    Columns that the folder names give, as in ``hit_date=2024-05-01``, need not be in the file.
    """
    def check(file: str) -> list[str]:
        path = unquote(file)
        inside = [f for f in schema.fields if f"/{f.name}=" not in path]
        return [f"{path}: {p}" for p in problems(spark.read.parquet(path).schema, inside)]

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        found = [p for file_problems in pool.map(check, files) for p in file_problems]
    if found:
        raise SchemaMismatch(f"{name}: " + "; ".join(found[:20]))


def _scan(spark: SparkSession, source: str, schema: T.StructType, name: str) -> DataFrame:
    df = read_source(spark, source)
    rows = conform(df, schema, name)
    files = df.inputFiles()
    if len(files) > 1 or not _is_path(source):  # a single file has already given the schema
        check_files(spark, files, schema, name)
    return rows


def scan_hits(spark: SparkSession, source: str) -> DataFrame:
    """The hit log with its declared schema, nested event list included."""
    return _scan(spark, source, HITS_SCHEMA, "hits")


def scan_alerts(spark: SparkSession, source: str) -> DataFrame:
    """The alert performance table with its declared schema."""
    return _scan(spark, source, ALERTS_SCHEMA, "alerts")


def scan_metrics(spark: SparkSession, source: str) -> DataFrame:
    """The metrics table with its declared schema, in its declared column order."""
    return _scan(spark, source, METRICS_SCHEMA, "metrics")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Scan the named tables (hits, alerts, metrics) from a folder of Parquet tables."""
    readers = {
        "hits": lambda: scan_hits(spark, table_path(tables_dir, "hits")),
        "alerts": lambda: scan_alerts(spark, table_path(tables_dir, "alerts")),
        "consumption_metrics": lambda: scan_metrics(spark, table_path(tables_dir, "consumption_metrics")),
    }
    return [readers[n]() for n in names]
