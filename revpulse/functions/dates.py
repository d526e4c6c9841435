"""Month arithmetic used across the revenue and health models."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a ``date``."""
    return F.trunc(_col(c).cast("date"), "month")


def months_between_starts(later, earlier) -> Column:
    """Whole months between two month starts (``later`` minus ``earlier``), as int."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def to_date(value) -> _dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO string and return a ``date``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def resolve_as_of(as_of=None) -> _dt.date:
    """The run date: the given value, or today's date resolved once by the caller."""
    return _dt.date.today() if as_of is None else to_date(as_of)


def date_lit(value) -> Column:
    return F.lit(to_date(value))
