"""Sort specifications and top-1-per-group selection.

Picking one winner per key is the warehouse's core deduplication step. It is
written as ``row_number() == 1`` over a key-partitioned window: Spark plans a
partial group limit on every map task before the shuffle, so even a key that
holds a large share of all rows sends at most one row per task across the
network, and the final pick happens after the shuffle on those survivors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SortKey:
    """One sort term: a column or expression, its direction and where NULL goes."""

    expr: Column | str
    descending: bool = False
    nulls_first: bool = False

    def column(self) -> Column:
        c = F.col(self.expr) if isinstance(self.expr, str) else self.expr
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


def asc(expr: Column | str, nulls_first: bool = False) -> SortKey:
    """Ascending, NULL last unless asked otherwise (NULL is the largest value)."""
    return SortKey(expr, False, nulls_first)


def desc(expr: Column | str, nulls_first: bool = True) -> SortKey:
    """Descending, NULL first unless asked otherwise (NULL is the largest value)."""
    return SortKey(expr, True, nulls_first)


def sort_keys(*specs: SortKey | str) -> list[Column]:
    """Turn sort specs (or bare column names, ascending NULL last) into Columns."""
    return [(s if isinstance(s, SortKey) else asc(s)).column() for s in specs]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey | str],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``keys`` value: the first in ``order``.

    NULL keys form one group. ``tie_break`` names extra columns (ascending,
    NULL last) appended to the order so that the winner never depends on
    partitioning; by default every column not already named is used.
    """
    named = set(keys) | {s.expr for s in order if isinstance(s, SortKey) and isinstance(s.expr, str)}
    named |= {s for s in order if isinstance(s, str)}
    extra = [c for c in df.columns if c not in named] if tie_break is None else list(tie_break)
    rn = "__row_in_key"
    w = Window.partitionBy(*keys).orderBy(*sort_keys(*order, *extra))
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey | str],
    where: Column | None = None,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Filter (optionally), then keep the first row per group in ``order``."""
    if where is not None:
        df = df.where(where)
    return first_per_key(df, keys, order, tie_break)


def rank_by_priority(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey | str],
    rank_col: str = "rank",
) -> DataFrame:
    """Number each group's rows 1, 2, ... in ``order`` (no frame, ties broken by order only)."""
    w = Window.partitionBy(*keys).orderBy(*sort_keys(*order))
    return df.withColumn(rank_col, F.row_number().over(w))


def dedup_latest(df: DataFrame, keys: Sequence[str], recency: Sequence[SortKey | str]) -> DataFrame:
    """Keep the most recent row per key by ``recency`` (e.g. newest date, then newest load)."""
    return first_per_key(df, keys, recency)


def dedup_business_key(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Keep the row with the smallest ``id_col`` (compared as text, by code point) per business key."""
    return first_per_key(df, keys, [asc(F.col(id_col).cast("string"))])
