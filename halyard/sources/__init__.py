"""Scans and sinks: explicit schemas for the study tables and the file formats
the studies read and write (Parquet, headed CSV, JSON lines)."""

from halyard.sources.tables import SCHEMAS, load_table, table_path

__all__ = [
    "SCHEMAS", "load_table", "table_path",
    
]
