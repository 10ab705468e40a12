"""Declared schemas, source readers and warehouse table writers."""

from .schemas import SOURCES, TABLES
from .store import append_increment, full_refresh, write_monthly
from .tables import JdbcSource, ParquetSource, incremental_extract, read_if_exists, read_table, snapshot_extract

__all__ = [
    "SOURCES", "TABLES", "JdbcSource", "ParquetSource", "append_increment", "full_refresh",
    "incremental_extract", "read_if_exists", "read_table", "snapshot_extract", "write_monthly",
]
