"""Readers for the input tables and delimited text files, and output sinks."""

from tessera.sources.tables import SCHEMAS, read_table
from tessera.sources.text import (load_stopwords, read_csv_inferred, read_delimited,
                                  read_many, read_unquoted, sql_over_tables)
from tessera.sources.sinks import (write_delimited, write_nested, write_report,
                                   write_table)

__all__ = [
    "SCHEMAS", "read_table", "load_stopwords", "read_csv_inferred", "read_delimited",
    "read_many", "read_unquoted", "sql_over_tables", "write_delimited", "write_nested", "write_report",
    "write_table",
]
