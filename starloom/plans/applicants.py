"""The Type 2 applicant dimension.

Staging ranks all landed history and keeps one row per applicant; the merge
compares it with the current stored versions, closes those that changed and
opens new versions with surrogate keys above every stored key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import batch_time
from starloom.operators import (
    apply_keys,
    asc,
    assign_surrogate_keys,
    current_rows,
    desc,
    first_per_key,
    mark_possible_matches,
    max_key,
    number_rows,
    scd2_changes,
    scd2_close,
    scd2_open,
    scd2_versions,
)
from starloom.plans.staging import APPLICANT_TRACKED, stage_applicants
from starloom.session import RunTables, materialize
from starloom.sources.schemas import DIM_APPLICANT
from starloom.sources.store import PendingLoad

KEY = "applicant_id"
SK = "applicant_sk"
STAGED_COLUMNS = (
    "applicant_id", "first_name", "last_name", "date_of_birth", "email", "phone",
    "state", "postcode", "created_date", "updated_date", "load_ts",
)
DIM_COLUMNS = tuple(DIM_APPLICANT.fieldNames())

# Winner order among an applicant's rows: newest updated_date (NULL above every
# date), then newest load, then the smallest values, NULL last.
LATEST_ORDER = (
    desc("updated_date", nulls_first=True),
    desc("load_ts", nulls_first=True),
    asc("first_name"), asc("last_name"), asc("email"), asc("phone"),
    asc("state"), asc("postcode"), asc("date_of_birth"), asc("created_date"),
)


def latest_rows(staged: DataFrame) -> DataFrame:
    """One staged row per applicant: the newest by ``LATEST_ORDER`` (stale and repeated rows lose)."""
    return first_per_key(staged.select(*STAGED_COLUMNS), [KEY], LATEST_ORDER, tie_break=[])


def latest_applicant_rows(raw: DataFrame) -> DataFrame:
    """Newest cleaned row per applicant across all landed history."""
    return latest_rows(stage_applicants(raw))


def applicant_changes(latest: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged applicants that are new or differ from a current version in a tracked attribute."""
    return scd2_changes(latest, dim, KEY, APPLICANT_TRACKED)


def close_changed_versions(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored versions after closing current versions of changed applicants."""
    return scd2_close(dim, changes, KEY, "updated_date")


def assign_applicant_keys(changes: DataFrame, dim: DataFrame | None) -> DataFrame:
    """Surrogate keys for new versions: M + n in applicant_id order, M the largest stored key."""
    start = max_key(dim, SK)
    return assign_surrogate_keys(changes.select(KEY), SK, [asc(KEY)], start_after=start).select(KEY, SK)


def open_new_versions(changes: DataFrame, dim: DataFrame | None, load_time: dt.datetime) -> DataFrame:
    """New current versions for new and changed applicants, keyed above every stored key."""
    return scd2_open(changes, DIM_COLUMNS, "updated_date", load_time, SK, KEY, start_after=max_key(dim, SK))


def merge_applicants(
    dim: DataFrame, latest: DataFrame, load_time: dt.datetime, start_after: int | None = None
) -> DataFrame:
    """Next state of the dimension: closed changed versions plus their new versions."""
    merged, _ = merge_applicants_counted(dim, latest, load_time, start_after)
    return merged


def merge_applicants_counted(
    dim: DataFrame, latest: DataFrame, load_time: dt.datetime, start_after: int | None = None
) -> tuple[DataFrame, int]:
    """``merge_applicants`` plus the largest key afterwards.

    The change set is range-partitioned by applicant and written once with
    each row's position; closing and opening both read that copy, and the
    keys of the new versions come from the positions. ``start_after`` is the
    largest stored key when the caller already knows it.
    """
    start = max_key(dim, SK) if start_after is None else start_after
    changes = number_rows(applicant_changes(latest, dim), [asc(KEY)], "applicant-changes")
    keyed, added = apply_keys(changes, SK, start)
    closed = close_changed_versions(dim, changes)
    opened = scd2_versions(keyed, DIM_COLUMNS, "updated_date", load_time)
    return closed.unionByName(opened).select(*DIM_COLUMNS), start + added


def full_load(latest: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Dimension built into an empty table: one current version per applicant.

    A winner with a NULL ``updated_date`` would give a NULL ``valid_from``; the
    plan raises instead, refusing the load.
    """
    guarded = latest.withColumn(
        "updated_date",
        F.when(
            F.col("updated_date").isNull(),
            F.raise_error(F.concat(F.lit("valid_from may not be NULL: applicant "), F.col(KEY).cast("string"))),
        ).otherwise(F.col("updated_date")),
    )
    rows = guarded.select(
        *[c for c in STAGED_COLUMNS if c not in ("updated_date", "load_ts")],
        F.col("updated_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        batch_time(load_time).alias("load_ts"),
    )
    return assign_surrogate_keys(rows, SK, [asc(KEY)]).select(*DIM_COLUMNS)


def current_applicants(dim: DataFrame) -> DataFrame:
    """Current versions, all columns unchanged (an applicant with two current rows appears twice)."""
    return current_rows(dim)


def applicants_as_of(dim: DataFrame, date: dt.date) -> DataFrame:
    """The version of every applicant that was valid on ``date``, all columns unchanged.

    A version is valid from its first day until the day before ``valid_to``, so
    on the day of a change the new one counts. Of several valid versions the
    latest start wins, then the greatest key.
    """
    day = F.lit(date).cast("date")
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    rows = dim.where(F.col(KEY).isNotNull() & valid)
    return first_per_key(rows, [KEY], [desc("valid_from"), desc(SK)])


def stored_versions(versions: DataFrame) -> DataFrame:
    """The dimension from the rows that ``load_batch`` keeps: a version that was closed later counts as closed.

    Rows are dealt by applicant, so that joins and groups by applicant need no further exchange.
    """
    return first_per_key(versions.repartition(KEY), [KEY, SK], [asc("is_current")], tie_break=[])


def load_batch(
    versions: DataFrame | None,
    latest: DataFrame | None,
    batch_rows: DataFrame,
    load_time: dt.datetime,
    start_after: int,
    store: RunTables | PendingLoad,
) -> tuple[DataFrame, DataFrame, int]:
    """One scheduled Type 2 load from one batch of newly landed applicant rows.

    ``latest`` holds the newest staged rows of all earlier batches, and
    ``versions`` the dimension (both None before the first load). Each load only
    adds to them: the newest rows of the applicants it touched, the versions it
    opened, and once more, as closed, those it closed. So no earlier batch is
    read again and no earlier file is written again. Only applicants with rows
    in this batch can change: every other applicant's newest row already
    matches its current version, and a filter leaves nearly all of them out
    before anything is exchanged. Returns both tables and the largest key;
    ``store`` keeps them as ``dim_applicant`` and ``applicant_latest``. Read the
    dimension through ``stored_versions``.
    """
    new_rows = stage_applicants(batch_rows).select(*STAGED_COLUMNS)
    ids = new_rows.select(KEY).distinct()

    def held(stored: DataFrame) -> DataFrame:
        return mark_possible_matches(stored, ids, KEY, "held").where("held").drop("held")

    if latest is None:
        touched = latest_rows(new_rows)
    else:
        touched = latest_rows(held(latest).unionByName(new_rows)).join(ids, [KEY], "left_semi")
    latest_next, touched = store.add(touched, "applicant_latest")
    if versions is None:
        keyed, added = apply_keys(number_rows(touched, [asc(KEY)], "applicant-changes"), SK, start_after)
        changed, top = scd2_versions(keyed, DIM_COLUMNS, "updated_date", load_time), start_after + added
    else:
        # Written once, as changes are found in it and then closed.
        current = materialize(current_rows(stored_versions(held(versions))), "held-versions")
        merged, top = merge_applicants_counted(current, touched, load_time, start_after)
        changed = merged.where(~F.col("is_current") | (F.col("load_ts") == batch_time(load_time)))
    return store.add(changed, "dim_applicant")[0], latest_next, top
