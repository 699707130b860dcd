"""Declared schemas, table readers and snapshot writers."""

from ledgerline.sources.schemas import SCHEMAS
from ledgerline.sources.tables import read_table, read_tables, read_stream, table_path
from ledgerline.sources.snapshots import write_snapshot

__all__ = ["SCHEMAS", "read_table", "read_tables", "read_stream", "table_path",
           "write_snapshot"]
