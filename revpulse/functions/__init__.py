"""Column-level helpers: exact rounding, month arithmetic and label cleanup."""

from revpulse.functions.dates import month_start, months_between_starts, resolve_as_of, to_date
from revpulse.functions.numeric import half_up_ratio, round_double_half_up
from revpulse.functions.text import is_blank, normalized_label

__all__ = [
    "half_up_ratio",
    "is_blank",
    "month_start",
    "months_between_starts",
    "normalized_label",
    "resolve_as_of",
    "round_double_half_up",
    "to_date",
]
