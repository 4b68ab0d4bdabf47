"""Staging: clean and type landed text, keeping every landed row.

Each function is one projection (plus a NULL-key filter) over a landing
table, so Spark fuses it into the scan's code-generated stage and reads only
the columns the caller finally uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    SCORE_PLACEHOLDERS,
    TEXT_NULL_PLACEHOLDERS,
    blank_to_null,
    flag_to_bool,
    fold_case,
    sentinel_to_null,
    title_case,
    to_decimal,
    to_int,
    to_iso_date,
    to_long,
    trim_text,
    try_iso_date,
    try_number,
)

# Attributes whose change opens a new applicant version.
APPLICANT_TRACKED = ("first_name", "last_name", "date_of_birth", "email", "phone", "state", "postcode")
COURSE_VALUES = (
    "course_name", "institution_code", "institution_name", "campus", "study_mode",
    "duration_years", "atar_cutoff", "csp_available", "is_active",
)
QUALIFICATION_VALUES = ("qualification_type", "institution_name", "year_completed", "gpa", "atar_score", "verified")


def stage_applicants(raw: DataFrame) -> DataFrame:
    """Cleaned, typed applicant rows; rows with a NULL id are dropped, repeats stay."""
    return raw.where(F.col("applicant_id").isNotNull()).select(
        to_long(trim_text("applicant_id")).alias("applicant_id"),
        blank_to_null("first_name").alias("first_name"),
        blank_to_null("last_name").alias("last_name"),
        to_iso_date(blank_to_null("date_of_birth")).alias("date_of_birth"),
        fold_case(blank_to_null("email"), "lower").alias("email"),
        blank_to_null("phone").alias("phone"),
        fold_case(blank_to_null("state"), "upper").alias("state"),
        blank_to_null("postcode").alias("postcode"),
        to_iso_date(blank_to_null("created_date")).alias("created_date"),
        to_iso_date(blank_to_null("updated_date")).alias("updated_date"),
        F.col("load_ts"),
        F.col("source_file"),
    )


def stage_courses(raw: DataFrame) -> DataFrame:
    """Cleaned, typed course rows; a NULL code is dropped, a blank code stays ''."""
    return raw.where(F.col("course_code").isNotNull()).select(
        trim_text("course_code").alias("course_code"),
        trim_text("course_name").alias("course_name"),
        trim_text("institution_code").alias("institution_code"),
        trim_text("institution_name").alias("institution_name"),
        trim_text("campus").alias("campus"),
        title_case(trim_text("study_mode")).alias("study_mode"),
        to_int(blank_to_null("duration_years")).alias("duration_years"),
        to_decimal(blank_to_null("atar_cutoff"), 5, 2).alias("atar_cutoff"),
        flag_to_bool("csp_available", "Y", "N").alias("csp_available"),
        flag_to_bool("active_flag", "1", "0", upper=False).alias("is_active"),
        F.col("load_ts"),
        F.col("source_file"),
    )


def stage_qualifications(raw: DataFrame) -> DataFrame:
    """Cleaned, typed qualification rows; score placeholders become NULL, flags booleans."""
    return raw.where(F.col("qualification_id").isNotNull()).select(
        trim_text("qualification_id").alias("qualification_id"),
        to_long(blank_to_null("applicant_id")).alias("applicant_id"),
        blank_to_null("qualification_type").alias("qualification_type"),
        blank_to_null("institution_name").alias("institution_name"),
        to_int(blank_to_null("year_completed")).alias("year_completed"),
        to_decimal(sentinel_to_null("gpa", SCORE_PLACEHOLDERS), 4, 2).alias("gpa"),
        to_decimal(sentinel_to_null("atar_score", SCORE_PLACEHOLDERS), 5, 2).alias("atar_score"),
        flag_to_bool("verified", "Y", "N").alias("verified"),
        F.col("load_ts"),
        F.col("source_file"),
    )


def preference_business_key() -> list[Column]:
    """Typed business key of a landed preference: applicant, trimmed course code, year."""
    return [
        to_long(trim_text("applicant_id")).alias("applicant_id"),
        trim_text("course_code").alias("course_code"),
        to_int(trim_text("application_year")).alias("application_year"),
    ]


def clean_offer_status(c: Column | str) -> Column:
    """Trimmed status; '' becomes NULL while the text 'NULL' is kept as text."""
    return blank_to_null(c)


def clean_response(c: Column | str) -> Column:
    """Trimmed response with case kept; 'NULL' in any case or '' becomes NULL."""
    return sentinel_to_null(c, TEXT_NULL_PLACEHOLDERS)


def clean_event_date(c: Column | str) -> Column:
    """yyyy-MM-dd date; 'NULL' in any case or '' becomes NULL; other text fails the job."""
    return to_iso_date(sentinel_to_null(c, TEXT_NULL_PLACEHOLDERS))


def score(c: Column) -> Column:
    return sentinel_to_null(c, SCORE_PLACEHOLDERS)


def event(c: Column) -> Column:
    return sentinel_to_null(c, TEXT_NULL_PLACEHOLDERS)


def _cast_targets():
    """Per table: the rows staging keeps and, per typed column, its cleaning and target type."""
    blank = blank_to_null
    trimmed = trim_text
    return [
        ("raw_applicants", F.col("applicant_id").isNotNull(), [
            ("applicant_id", trimmed, "bigint"),
            ("date_of_birth", blank, "date"),
            ("created_date", blank, "date"),
            ("updated_date", blank, "date"),
        ]),
        ("raw_courses", F.col("course_code").isNotNull(), [
            ("duration_years", blank, "int"),
            ("atar_cutoff", blank, "decimal(5,2)"),
        ]),
        ("raw_qualifications", F.col("qualification_id").isNotNull(), [
            ("applicant_id", blank, "bigint"),
            ("year_completed", blank, "int"),
            ("gpa", score, "decimal(4,2)"),
            ("atar_score", score, "decimal(5,2)"),
        ]),
        ("raw_preferences", F.col("preference_id").isNotNull(), [
            ("applicant_id", trimmed, "bigint"),
            ("preference_order", trimmed, "int"),
            ("application_year", trimmed, "int"),
            ("offer_date", event, "date"),
            ("response_date", event, "date"),
        ]),
    ]


def _converts(cleaned: Column, kind: str) -> Column:
    if kind == "date":
        return try_iso_date(cleaned).isNotNull()
    return try_number(cleaned, kind).isNotNull()


def validate_casts(raws: dict[str, DataFrame]) -> DataFrame:
    """Landed values that staging's strict casts would reject, with how many rows hold each.

    Each table is scanned once: every checked column is tested in one
    projection, failures are exploded into (column, value) pairs and counted
    with a partially aggregated group-by.
    """
    out = None
    for table, keep, cols in _cast_targets():
        raw = raws[table].where(keep)
        fails = F.array(
            *[
                F.when(
                    clean(F.col(c)).isNotNull() & ~_converts(clean(F.col(c)), kind),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
                )
                for c, clean, kind in cols
            ]
        )
        bad = (
            raw.select(F.explode(F.filter(fails, lambda x: x.isNotNull())).alias("f"))
            .groupBy(F.col("f.column_name").alias("column_name"), F.col("f.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "rows")
        )
        out = bad if out is None else out.unionByName(bad)
    return out
