"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from barbook.functions.columns import (
    bar_datetime,
    dispersion,
    folder_date,
    folder_of,
    is_calendar_date,
    null_if_nan,
    pad_time,
    to_mxn,
)

__all__ = [
    "bar_datetime",
    "dispersion",
    "folder_date",
    "folder_of",
    "is_calendar_date",
    "null_if_nan",
    "pad_time",
    "to_mxn",
]
