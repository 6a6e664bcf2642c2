"""Readers: tables by path, message topics (batch and stream) and the schema registry."""

from marketlake.sources.tables import read_table, table_path, table_scan

__all__ = ["read_table", "table_path", "table_scan"]
