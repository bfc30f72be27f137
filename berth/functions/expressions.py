"""Column expressions built only from Spark's native functions.

Everything here returns a ``Column`` and stays inside whole-stage code generation; no
Python runs per row. The functions are generic (they take column names, bounds and
labels as arguments); the passenger-specific constants live in ``berth.plans.passengers``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_missing(c: ColumnOrName, data_type: T.DataType) -> Column:
    """True when a value counts as missing: null, a NaN float, or text that reads ``NaN``.

    Text compares after stripping white space and ignoring case; the empty string is a value.
    Other types are missing only when null. Never null itself.
    """
    col = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        test = col.isNull() | F.isnan(col)
    elif isinstance(data_type, T.StringType):
        test = col.isNull() | col.rlike(r"^\s*(?i:nan)\s*$")
    else:
        test = col.isNull()
    return F.coalesce(test, F.lit(False))


def regex_token(c: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """The first match of ``pattern`` (group ``group``); ``''`` without a match, null for null."""
    return F.regexp_extract(_col(c), pattern, group)


def text_before(c: ColumnOrName, separator: str) -> Column:
    """Text from the start up to the first ``separator``, unchanged.

    ``''`` when the text has no separator or starts with it; null stays null.
    """
    col = _col(c)
    position = F.instr(col, separator)
    return F.when(position > 0, F.substring(col, F.lit(1), position - 1)).when(
        col.isNotNull(), F.lit("")
    )


def recode(c: ColumnOrName, groups: Mapping[str, Sequence[str]], default: str) -> Column:
    """Map values onto classes: ``groups`` maps each class to the exact values it takes.

    Matching is exact and case-sensitive; everything else, null included, is ``default``.
    """
    col = _col(c)
    result = None
    for label, members in groups.items():
        cond = col.isin(list(members))
        result = F.when(cond, F.lit(label)) if result is None else result.when(cond, F.lit(label))
    if result is None:
        return F.lit(default)
    return result.otherwise(F.lit(default))


def group_size(cols: Sequence[ColumnOrName], offset: int = 1) -> Column:
    """Sum of the counting columns plus ``offset``; null when any of them is null."""
    total = F.lit(offset)
    for c in cols:
        total = F.try_add(total, _col(c))
    return total


def indicator(condition: Column) -> Column:
    """1 where ``condition`` holds, else 0; a null condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def bin_labels(
    c: ColumnOrName,
    upper_bounds: Sequence[float],
    labels: Sequence[str],
    null_label: str,
) -> Column:
    """Label a number by the first band whose upper bound it does not exceed.

    ``labels`` has one more entry than ``upper_bounds``: the last band is open above.
    Bounds belong to their band. NaN compares above every number, so it falls in the
    last band; null gets ``null_label``.
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("need exactly one more label than upper bounds")
    col = _col(c)
    result = F.when(col.isNull(), F.lit(null_label))
    for bound, label in zip(upper_bounds, labels):
        result = result.when(col <= F.lit(bound), F.lit(label))
    return result.otherwise(F.lit(labels[-1]))


def prefix(c: ColumnOrName, length: int, null_label: str) -> Column:
    """The first ``length`` characters; ``null_label`` for null; ``''`` stays ``''``."""
    return F.coalesce(F.substring(_col(c), 1, length), F.lit(null_label))


def rate_pct(positives: ColumnOrName, total: ColumnOrName, digits: int = 2) -> Column:
    """``positives / total * 100`` in double precision, rounded half up; null when total is 0."""
    share = F.try_divide(_col(positives).cast("double"), _col(total).cast("double"))
    return F.round(share * F.lit(100.0), digits)
