"""Typed readers for the raw tables and the landed fund files."""

from zaisan.sources.tables import TABLES, INPUT_TABLES, read_table, read_raw, table_path, typed

__all__ = ["TABLES", "INPUT_TABLES", "read_table", "read_raw", "table_path", "typed"]
