"""Readers. Each returns a lazy DataFrame; nothing is read until an action."""
from ferry.sources.parquet import read_table, table_path

__all__ = [
    "read_table",
    "table_path",
]
