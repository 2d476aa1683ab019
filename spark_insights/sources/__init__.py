"""Readers and writers: declared table schemas, CSV, line and marker files, JSON responses."""

from spark_insights.sources.tables import SCHEMAS, read_table, read_clicks, read_buys

__all__ = ["SCHEMAS", "read_table", "read_clicks", "read_buys"]
