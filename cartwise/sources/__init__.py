"""Declared schemas, readers and writers of the input and output tables."""

from cartwise.sources.schemas import SCHEMAS, TABLE_NAMES
from cartwise.sources.tables import csv_sink, csv_source, csv_table, load_csv_tables, read_table, read_tables

__all__ = ["SCHEMAS", "TABLE_NAMES", "csv_sink", "csv_source", "csv_table", "load_csv_tables", "read_table", "read_tables"]
