"""The Type 1 qualification dimension and its quarantine of orphans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import trim_text
from starloom.operators import (
    asc,
    desc,
    first_per_key,
    keep_matched,
    latest_per_key,
    max_key,
    quarantine_orphans,
    upsert_type1,
)
from starloom.plans.staging import QUALIFICATION_VALUES
from starloom.sources.schemas import DIM_QUALIFICATION, QUALIFICATION_COLUMNS

KEY = "qualification_id"
SK = "qualification_sk"
DIM_COLUMNS = tuple(DIM_QUALIFICATION.fieldNames())
ORPHAN_REASON = "orphan_applicant_id"


def applicant_keys(staged_applicants: DataFrame) -> DataFrame:
    """Distinct known applicant ids (the parent keys of qualifications and preferences)."""
    return staged_applicants.select("applicant_id").where(F.col("applicant_id").isNotNull()).distinct()


def incoming_qualifications(kept: DataFrame) -> DataFrame:
    """One row per qualification id: applicant from its earliest kept row, values from its latest batch."""
    owner = first_per_key(kept.select(KEY, "applicant_id", "load_ts"), [KEY], [asc("load_ts"), asc("applicant_id")])
    values = latest_per_key(kept, KEY, "load_ts", QUALIFICATION_VALUES, "qualification").select(KEY, *QUALIFICATION_VALUES)
    return values.join(owner.select(KEY, "applicant_id"), [KEY], "inner")


def upsert_qualifications(
    prior: DataFrame | None, staged: DataFrame, applicants: DataFrame, load_time: dt.datetime
) -> DataFrame:
    """Next dimension from staged rows whose applicant exists; ``applicant_id`` is never overwritten."""
    kept = keep_matched(staged, applicant_keys(applicants), ["applicant_id"])
    return upsert_type1(
        prior,
        incoming_qualifications(kept),
        KEY,
        QUALIFICATION_VALUES,
        ("applicant_id",),
        load_time,
        SK,
        max_key(prior, SK),
        DIM_COLUMNS,
    )


def qualification_lineage(raw: DataFrame) -> DataFrame:
    """One landed file per trimmed qualification id: its latest load, ties to the greatest file name."""
    landed = raw.select(trim_text(KEY).alias(KEY), "load_ts", "source_file").where(F.col(KEY).isNotNull())
    return first_per_key(landed, [KEY], [desc("load_ts", nulls_first=False), desc("source_file", nulls_first=False)])


def reject_qualifications(
    staged: DataFrame,
    applicants: DataFrame,
    raw: DataFrame,
    load_time: dt.datetime,
    already_rejected: DataFrame | None = None,
) -> DataFrame:
    """Staged qualifications whose applicant does not exist, as text with reason, time and file.

    Ids already in ``already_rejected`` are skipped, so rejects are appended once.
    """
    _, rejects = quarantine_orphans(
        staged.drop("source_file"),
        applicant_keys(applicants),
        "applicant_id",
        KEY,
        QUALIFICATION_COLUMNS,
        ORPHAN_REASON,
        load_time,
        qualification_lineage(raw),
        already_rejected,
    )
    return rejects
