"""Equality joins used to resolve keys, enrich, and find orphans.

No join here forces a broadcast. Dimension tables grow with the data, so the
strategy is left to adaptive execution, which switches a sort-merge join to a
broadcast only after measuring the built side at run time, and splits skewed
partitions when one key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _on(left: DataFrame, right: DataFrame, on: Sequence[str] | dict[str, str]) -> Column:
    pairs = on.items() if isinstance(on, dict) else [(k, k) for k in on]
    cond = None
    for lk, rk in pairs:
        term = left[lk] == right[rk]
        cond = term if cond is None else cond & term
    return cond


def lookup_keys(fact: DataFrame, dim: DataFrame, on: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Inner equi-join fetching ``cols`` of ``dim``; fact rows without a match are dropped."""
    right = dim.select(*on, *cols)
    return fact.join(right, list(on), "inner")


def enrich_left(base: DataFrame, *sides: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Chain of left joins; every base row stays. Each side is ``(df, on_columns)``."""
    out = base
    for side, on in sides:
        out = out.join(side, list(on), "left")
    return out


def find_orphans(child: DataFrame, parent: DataFrame, on: Sequence[str] | dict[str, str]) -> DataFrame:
    """Child rows with no parent; a NULL child key matches nothing, so it is an orphan.

    One anti join reads the child once. Rows with a NULL key are spread over all
    tasks by a hash of the whole row. As the spread is part of the join key, both
    sides are exchanged just before the join, so that adaptive execution can
    split a partition that one frequent key makes too large.
    """
    pairs = dict(on) if isinstance(on, dict) else {k: k for k in on}
    missing = F.lit(False)
    for lk in pairs:
        missing = missing | F.col(lk).isNull()
    spread = F.when(missing, F.xxhash64(*child.columns)).otherwise(F.lit(0).cast("long"))
    left = child.withColumn("__spread", spread)
    # Zero for every parent, in a form that the optimizer does not turn into a constant.
    zero = F.xxhash64(*pairs.values()).bitwiseAND(F.lit(0).cast("long"))
    right = parent.select(*(F.col(rk).alias(f"__parent_{k}") for k, rk in enumerate(pairs.values())), zero.alias("__zero"))
    condition = left["__spread"] == right["__zero"]
    for k, lk in enumerate(pairs):
        condition = condition & (left[lk] == right[f"__parent_{k}"])
    return left.join(right, condition, "left_anti").drop("__spread")


def not_yet_seen(new: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose key is not in ``existing``; makes appends safe to re-run."""
    return new.join(existing.select(*key), _on(new, existing.select(*key), key), "left_anti")


# Bits of the filter that ``mark_possible_matches`` broadcasts: at most 2 ** 19 words, however many keys there are.
_FILTER_BITS = 25


def mark_possible_matches(df: DataFrame, keys: DataFrame, key: str, flag: str, bits: int = _FILTER_BITS) -> DataFrame:
    """Add the boolean ``flag``: false only for rows whose ``key`` is certainly not in ``keys``.

    ``keys`` becomes a bitmap of fixed size over hashes of the key, which every task
    tests for itself, so a large table is divided without an exchange. Some rows
    without a match are flagged too: join the flagged rows for an exact answer.
    """
    slot = F.shiftrightunsigned(F.xxhash64(key), 64 - bits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    words = keys.groupBy(F.shiftright(slot, 6).alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    marked = df.join(F.broadcast(words), F.shiftright(slot, 6) == F.col("__word"), "left")
    hit = F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.withColumn(flag, hit).drop("__word", "__bits")


def keep_matched(child: DataFrame, parent: DataFrame, on: Sequence[str] | dict[str, str]) -> DataFrame:
    """Child rows that have at least one parent (semi-join, never duplicates rows)."""
    return child.join(parent, _on(child, parent, on), "left_semi")


def attach_lineage(staged: DataFrame, lineage: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Left join one lineage row per key (already reduced by the caller) onto staged rows."""
    right = lineage.select(F.col(key).alias("__lineage_key"), *cols)
    return staged.join(right, staged[key].eqNullSafe(right["__lineage_key"]) & staged[key].isNotNull(), "left").drop(
        "__lineage_key"
    )


def below_threshold(
    fact: DataFrame,
    limits: DataFrame,
    scores: DataFrame,
    limit_on: Sequence[str],
    score_on: Sequence[str],
    score: str,
    limit: str,
) -> DataFrame:
    """Fact rows whose ``score`` (from ``scores``) is below ``limit`` (from ``limits``)."""
    joined = fact.join(limits, list(limit_on), "inner").join(scores, list(score_on), "inner")
    return joined.where(F.col(score) < F.col(limit))
