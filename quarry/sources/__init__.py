"""Readers and writers: declared schemas, raw tables, CSV extracts, report sinks."""

from quarry.sources.tables import SCHEMAS, read_table
from quarry.sources.extracts import read_extract, union_extracts
from quarry.sources.sinks import export_reports, write_table, write_tables

__all__ = ["SCHEMAS", "read_table", "read_extract", "union_extracts",
           "export_reports", "write_table", "write_tables"]
