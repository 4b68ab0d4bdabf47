"""Grouped reductions. All are hash aggregates with map-side partial aggregation,
so a hot key is combined on every task before anything is shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_per_key(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Largest non-NULL ``col`` per key; NULL when the group holds only NULLs."""
    return df.groupBy(*keys).agg(F.max(col).alias(alias or col))


def count_rows(df: DataFrame, where: Column | None = None, alias: str = "rows") -> DataFrame:
    """One-row count, optionally filtered; 0 on empty input."""
    if where is None:
        return df.agg(F.count(F.lit(1)).alias(alias))
    return df.agg(F.count_if(where).alias(alias))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Keys that occur more than once, with their row count (NULL keys form one group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
