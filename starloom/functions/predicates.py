"""Predicates and small mappings used by loads and checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import _col

# Course codes: 2-4 capital letters, a hyphen, 2-4 capital letters, 1-3 digits.
# \z anchors at the very end, so a trailing newline does not slip through.
COURSE_CODE_PATTERN = r"^[A-Z]{2,4}-[A-Z]{2,4}[0-9]{1,3}\z"

# Qualification levels, highest first; any other type ranks 99.
QUALIFICATION_LEVELS = ("Bachelor", "Diploma", "Certificate IV", "Certificate III", "Year 12")
UNKNOWN_LEVEL = 99


def any_changed(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """True when any of ``cols`` differs; NULL against a value is a change, NULL against NULL is not."""
    if not cols:
        return F.lit(False)
    diffs = [~left[c].eqNullSafe(right[c]) for c in cols]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def fails_pattern(c: Column | str, regex: str) -> Column:
    """Case-sensitive negated regex match over the whole value; NULL stays NULL."""
    return ~_col(c).rlike(regex)


def priority_of(c: Column | str, ordered: Sequence[str], default: int) -> Column:
    """1-based position of the value in ``ordered`` (exact match), else ``default``."""
    col = _col(c)
    out = None
    for i, value in enumerate(ordered, start=1):
        out = F.when(col == F.lit(value), F.lit(i)) if out is None else out.when(col == F.lit(value), F.lit(i))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
