"""Column expressions used by the operators and passenger jobs."""

from berth.functions.expressions import (
    bin_labels,
    group_size,
    indicator,
    is_missing,
    prefix,
    rate_pct,
    recode,
    regex_token,
    strip_space,
    text_before,
)

__all__ = [
    "bin_labels",
    "group_size",
    "indicator",
    "is_missing",
    "prefix",
    "rate_pct",
    "recode",
    "regex_token",
    "strip_space",
    "text_before",
]
