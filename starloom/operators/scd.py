"""Slowly changing dimensions on immutable files.

Parquet has no UPDATE, so each operator takes the prior table state as a
DataFrame and returns the next state; the caller writes it as a new table
version. Type 2 keeps history (close the current version, open a new one);
Type 1 overwrites attributes in place and keeps surrogate keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.casts import batch_time
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.ordering import asc
from starloom.session import materialize

IS_CURRENT = "is_current"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
LOAD_TS = "load_ts"


def current_rows(dim: DataFrame) -> DataFrame:
    """Current versions only (``is_current`` true; NULL counts as not current)."""
    return dim.where(F.col(IS_CURRENT))


def scd2_changes(staged: DataFrame, dim: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Staged rows whose key has no current version, or some current version differing in ``tracked``.

    ``staged`` holds one row per key. Dimension rows with a NULL key match
    match nothing. The result has the staged columns, one row per key. Each
    side is read once: all current versions of a key equal the staged row if
    the least and the greatest of them do.
    """
    values = F.struct(F.lit(True).alias("__stored"), *tracked)
    current = current_rows(dim).where(F.col(key).isNotNull()).groupBy(key)
    joined = staged.join(current.agg(F.min(values).alias("__least"), F.max(values).alias("__greatest")), [key], "left")
    unchanged = values.eqNullSafe(F.col("__least")) & values.eqNullSafe(F.col("__greatest"))
    return joined.where(~unchanged).select(*staged.columns)


def scd2_close(dim: DataFrame, changes: DataFrame, key: str, effective: str) -> DataFrame:
    """Close current versions of changed keys: ``valid_to`` = the change's ``effective``, not current.

    Every other column, including surrogate key and load time, is untouched,
    and no row is added or removed. Rows with a NULL key match no change and
    bypass the join.
    """
    hits = changes.select(F.col(key), F.col(effective).alias("__close_at"), F.lit(True).alias("__hit"))
    keyless = dim.where(F.col(key).isNull())
    joined = dim.where(F.col(key).isNotNull()).join(hits, [key], "left")
    closing = F.coalesce(F.col("__hit"), F.lit(False)) & F.coalesce(F.col(IS_CURRENT), F.lit(False))
    out = joined.withColumns(
        {
            VALID_TO: F.when(closing, F.col("__close_at")).otherwise(F.col(VALID_TO)),
            IS_CURRENT: F.when(closing, F.lit(False)).otherwise(F.col(IS_CURRENT)),
        }
    )
    return keyless.unionByName(out.select(*dim.columns))


def scd2_versions(
    changes: DataFrame, columns: Sequence[str], effective: str, batch_ts: dt.datetime | str
) -> DataFrame:
    """New current versions of already keyed change rows: ``valid_from`` = ``effective``, open-ended."""
    attrs = [c for c in columns if c not in (VALID_FROM, VALID_TO, IS_CURRENT, LOAD_TS)]
    return changes.select(
        *attrs,
        F.col(effective).alias(VALID_FROM),
        F.lit(None).cast("date").alias(VALID_TO),
        F.lit(True).alias(IS_CURRENT),
        batch_time(batch_ts).alias(LOAD_TS),
    ).select(*columns)


def scd2_open(
    changes: DataFrame,
    columns: Sequence[str],
    effective: str,
    batch_ts: dt.datetime | str,
    sk: str,
    key: str,
    start_after: int,
) -> DataFrame:
    """New current versions: ``valid_from`` = ``effective``, open-ended, stamped ``batch_ts``.

    Surrogate keys continue above ``start_after`` in natural-key order.
    """
    keyed = assign_surrogate_keys(changes, sk, [asc(key)], start_after=start_after)
    return scd2_versions(keyed, columns, effective, batch_ts)


def scd2_merge(
    dim: DataFrame,
    changes: DataFrame,
    key: str,
    effective: str,
    batch_ts: dt.datetime | str,
    sk: str,
    start_after: int,
) -> DataFrame:
    """Close changed versions and open their new ones in one next state of the dimension."""
    closed = scd2_close(dim, changes, key, effective)
    opened = scd2_open(changes, dim.columns, effective, batch_ts, sk, key, start_after)
    return closed.unionByName(opened)


def latest_per_key(
    staged: DataFrame,
    key: str,
    recency: str,
    value_cols: Sequence[str],
    what: str,
) -> DataFrame:
    """One row per key: the values of its most recent rows (by ``recency``).

    Identical rows count once. When the most recent rows of a key disagree on
    ``value_cols`` the plan raises an error, so the load is refused rather
    than picking one arbitrarily. Ranking uses ``rank() == 1``, which Spark
    limits per task before the shuffle.
    """
    versions = staged.select(key, recency, *value_cols).dropDuplicates()
    top = versions.withColumn(
        "__r", F.rank().over(Window.partitionBy(key).orderBy(F.col(recency).desc_nulls_last()))
    ).where(F.col("__r") == 1)
    counted = top.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    message = F.concat(F.lit(f"conflicting {what} rows in one batch for key '"), F.col(key).cast("string"), F.lit("'"))
    guarded = F.when(F.col("__n") > 1, F.raise_error(message)).otherwise(F.col(key))
    return counted.select(guarded.alias(key), recency, *value_cols)


def upsert_type1(
    prior: DataFrame | None,
    incoming: DataFrame,
    key: str,
    update_cols: Sequence[str],
    keep_cols: Sequence[str],
    batch_ts: dt.datetime | str,
    sk: str,
    start_after: int,
    columns: Sequence[str],
) -> DataFrame:
    """Insert new keys and overwrite ``update_cols`` of matched keys (even with NULL).

    Matched rows keep their surrogate key and ``keep_cols`` and get a fresh
    load time even when nothing changed; stored keys absent from ``incoming``
    stay as they are. New keys get surrogate keys above ``start_after`` in
    key order.
    """
    stamp = batch_time(batch_ts)
    if prior is None:
        fresh = incoming.select(key, *keep_cols, *update_cols).withColumn(LOAD_TS, stamp)
        return assign_surrogate_keys(fresh, sk, [asc(key)], start_after=start_after).select(*columns)
    # Written once, as stored, matched and new rows are each told apart by it.
    inc = materialize(incoming.select(key, *keep_cols, *update_cols), "incoming")
    untouched = prior.join(inc.select(key), [key], "left_anti").select(*columns)
    p = prior.alias("p")
    i = inc.alias("i")
    matched = p.join(i, F.col(f"p.{key}") == F.col(f"i.{key}"), "inner").select(
        F.col(f"p.{sk}").alias(sk),
        F.col(f"p.{key}").alias(key),
        *[F.col(f"p.{c}").alias(c) for c in keep_cols],
        *[F.col(f"i.{c}").alias(c) for c in update_cols],
        stamp.alias(LOAD_TS),
    ).select(*columns)
    new_rows = inc.join(prior.select(key), [key], "left_anti").withColumn(LOAD_TS, stamp)
    inserted = assign_surrogate_keys(new_rows, sk, [asc(key)], start_after=start_after).select(*columns)
    return untouched.unionByName(matched).unionByName(inserted)
