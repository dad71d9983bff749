"""Typed table scans and declared schemas."""

from pushlens.sources.schemas import (
    ALERTS_SCHEMA,
    COUNTER_COLUMNS,
    HITS_SCHEMA,
    MEASURE_COLUMNS,
    METRICS_COLUMNS,
    METRICS_KEYS,
    METRICS_SCHEMA,
)
from pushlens.sources.tables import (
    SchemaMismatch,
    check_files,
    conform,
    load_tables,
    scan_alerts,
    scan_hits,
    scan_metrics,
    table_path,
)

__all__ = [
    "ALERTS_SCHEMA", "COUNTER_COLUMNS", "HITS_SCHEMA", "MEASURE_COLUMNS", "METRICS_COLUMNS",
    "METRICS_KEYS", "METRICS_SCHEMA", "SchemaMismatch", "check_files", "conform", "load_tables", "scan_alerts",
    "scan_hits", "scan_metrics", "table_path",
]
