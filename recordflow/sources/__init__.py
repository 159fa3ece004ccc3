"""Readers: tables, line files, delimited records, whole files and packed containers."""

from recordflow.sources.files import (
    read_delimited,
    read_lines,
    read_packed,
    read_small_files,
    read_whole_files,
)
from recordflow.sources.tables import distinct_records, read_table

__all__ = [
    "distinct_records",
    "read_delimited",
    "read_lines",
    "read_packed",
    "read_small_files",
    "read_table",
    "read_whole_files",
]
