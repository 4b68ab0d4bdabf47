"""Column expressions for cleaning, typing and comparing warehouse values."""

from starloom.functions.casts import (
    as_load_time,
    batch_time,
    to_decimal,
    to_int,
    to_iso_date,
    to_long,
    to_text,
    try_iso_date,
    try_number,
)
from starloom.functions.predicates import (
    COURSE_CODE_PATTERN,
    QUALIFICATION_LEVELS,
    UNKNOWN_LEVEL,
    any_changed,
    fails_pattern,
    priority_of,
)
from starloom.functions.text import (
    SCORE_PLACEHOLDERS,
    TEXT_NULL_PLACEHOLDERS,
    blank_to_null,
    concat_strict,
    flag_to_bool,
    fold_case,
    sentinel_to_null,
    title_case,
    trim_text,
)

__all__ = [
    "COURSE_CODE_PATTERN",
    "QUALIFICATION_LEVELS",
    "SCORE_PLACEHOLDERS",
    "TEXT_NULL_PLACEHOLDERS",
    "UNKNOWN_LEVEL",
    "any_changed",
    "as_load_time",
    "batch_time",
    "blank_to_null",
    "concat_strict",
    "fails_pattern",
    "flag_to_bool",
    "fold_case",
    "priority_of",
    "sentinel_to_null",
    "title_case",
    "to_decimal",
    "to_int",
    "to_iso_date",
    "to_long",
    "to_text",
    "trim_text",
    "try_iso_date",
    "try_number",
]
