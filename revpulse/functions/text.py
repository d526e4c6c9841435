"""Label normalisation for reports that group free-form categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_label(c) -> Column:
    """Trim surrounding spaces and lower-case; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def is_blank(c) -> Column:
    """True for NULL or whitespace-only text."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (F.length(F.trim(col)) == 0)
