"""Readers: the lines table, raw-zone files, and the measurement parser."""

from aerolake.sources.measurements import (
    is_blank,
    parse_lines,
    read_measurements,
    read_raw,
    read_text_lines,
    to_calendar_dates,
)
from aerolake.sources.tables import load_table

__all__ = [
    "is_blank",
    "load_table",
    "parse_lines",
    "read_measurements",
    "read_raw",
    "read_text_lines",
    "to_calendar_dates",
]
