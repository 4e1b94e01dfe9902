"""Scalar column expressions for bars, folders and report columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def pad_time(c: str | Column) -> Column:
    """Zero-pad an ``H:mm`` bar time to ``HH:mm`` (``8:07`` becomes ``08:07``)."""
    t = _col(c)
    return F.when(F.length(t) == 4, F.concat(F.lit("0"), t)).otherwise(t)


def bar_datetime(date: str | Column, time: str | Column) -> Column:
    """Timestamp without zone from ``yyyy-MM-dd`` and ``HH:mm`` text, seconds zero.

    Text that is not a valid date and time gives NULL instead of an error.
    """
    text = F.concat(_col(date), F.lit(" "), pad_time(time), F.lit(":00"))
    return text.try_cast("timestamp_ntz")


def folder_of(key: str | Column) -> Column:
    """Text of an object key before its first ``/``; NULL when there is none."""
    k = _col(key)
    return F.when(F.instr(k, "/") > 0, F.substring_index(k, "/", 1))


def is_calendar_date(text: str | Column) -> Column:
    """True when the text is a valid ``yyyy-MM-dd`` calendar date."""
    t = _col(text)
    return F.coalesce(t.rlike(DATE_PATTERN) & t.try_cast("date").isNotNull(), F.lit(False))


def folder_date(folder: str | Column) -> Column:
    """The folder name as a date when it is a valid ``yyyy-MM-dd`` date, else NULL
    (``2022-13-01`` is NULL)."""
    f = _col(folder)
    return F.when(f.rlike(DATE_PATTERN), f.try_cast("date"))


def dispersion(a: str | Column, b: str | Column) -> Column:
    """Sample standard deviation of two numbers: ``|a - b| / sqrt(2)``.

    NULL when either is NULL. Never negative, symmetric, 0 exactly when equal.
    """
    return F.abs(_col(a) - _col(b)) / F.lit(math.sqrt(2.0))


def to_mxn(eur: str | Column, rate: float) -> Column:
    """Convert EUR to MXN at a fixed rate, unrounded."""
    return _col(eur) * F.lit(float(rate))
