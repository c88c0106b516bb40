"""Parquet sources and sinks for day-partitioned tables."""

from dayroll.sources.tables import read_table, register_views, scan_day, scan_partitioned
from dayroll.sources.sinks import append_partitioned, write_day

__all__ = [
    "read_table", "register_views", "scan_day", "scan_partitioned",
    "append_partitioned", "write_day",
]
