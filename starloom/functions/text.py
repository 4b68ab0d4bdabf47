"""Text cleaning expressions used by staging.

Every function maps Column -> Column and stays a built-in Spark expression,
so cleaning runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder spellings that mean "no value" in score columns.
SCORE_PLACEHOLDERS = ("NULL", "NIL", "N/A", "")
# Placeholder spellings that mean "no value" in response and date columns.
TEXT_NULL_PLACEHOLDERS = ("NULL", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing spaces (U+0020 only; tabs stay). '' stays ''."""
    return F.btrim(_col(c), F.lit(" "))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces, then turn the empty string into NULL."""
    return F.nullif(trim_text(c), F.lit(""))


def fold_case(c: Column | str, mode: str) -> Column:
    """Lower- or upper-case with Unicode case mapping ('lower' or 'upper')."""
    if mode == "lower":
        return F.lower(_col(c))
    if mode == "upper":
        return F.upper(_col(c))
    raise ValueError(f"unknown case mode: {mode!r}")


def title_case(c: Column | str) -> Column:
    """Lower-case, then upper-case the first character of every run of letters or digits.

    'full-time' gives 'Full-Time' and 'full time' gives 'Full Time'. Spark's
    ``initcap`` only capitalises after spaces, so the text is split right after
    every character that is neither a letter nor a digit, each piece gets its
    first character upper-cased, and the pieces are joined back.
    """
    pieces = F.split(F.lower(_col(c)), r"(?<=[^\p{L}\p{Nd}])", -1)
    capped = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 2147483647)),
    )
    return F.array_join(capped, "")


def sentinel_to_null(c: Column | str, tokens: Iterable[str]) -> Column:
    """Trimmed text, or NULL when its trimmed, upper-cased form is one of ``tokens``."""
    trimmed = trim_text(c)
    return F.when(~F.upper(trimmed).isin(*tokens), trimmed)


def flag_to_bool(c: Column | str, yes: str, no: str, upper: bool = True) -> Column:
    """Map a trimmed flag to a boolean: ``yes`` true, ``no`` false, anything else NULL.

    With ``upper`` the flag is compared after upper-casing, so 'y' and ' Y ' count.
    """
    v = trim_text(c)
    if upper:
        v = F.upper(v)
    return F.when(v == F.lit(yes), F.lit(True)).when(v == F.lit(no), F.lit(False))


def concat_strict(sep: str, *cols: Column | str) -> Column:
    """Join parts with ``sep``; NULL when any part is NULL (unlike ``concat_ws``)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)
