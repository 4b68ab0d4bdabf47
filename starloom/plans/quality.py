"""Data-quality checks of the warehouse. Each returns its violating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import COURSE_CODE_PATTERN, fails_pattern
from starloom.operators import (
    ERROR,
    WARNING,
    Check,
    TableRules,
    constraint_report,
    current_rows,
    duplicate_keys,
    find_orphans,
    run_checks,
)
from starloom.plans.mart import best_atar_per_applicant


def check_one_current(dim: DataFrame) -> DataFrame:
    """Applicants (NULL ids as one group) with more than one current version."""
    return duplicate_keys(current_rows(dim), ["applicant_id"], "current_rows")


def check_closed_has_end(dim: DataFrame) -> DataFrame:
    """Closed versions without an end date."""
    return dim.where((F.col("is_current") == F.lit(False)) & F.col("valid_to").isNull()).select(
        "applicant_sk", "applicant_id", "valid_from"
    )


def check_current_is_open(dim: DataFrame) -> DataFrame:
    """Current versions that carry an end date."""
    return dim.where(F.col("is_current") & F.col("valid_to").isNotNull()).select("applicant_sk", "applicant_id", "valid_to")


def check_keys_not_null(dim: DataFrame) -> DataFrame:
    """Versions missing their natural or surrogate key."""
    return dim.where(F.col("applicant_id").isNull() | F.col("applicant_sk").isNull()).select(
        "applicant_sk", "applicant_id", "is_current"
    )


def check_versions_contiguous(dim: DataFrame) -> DataFrame:
    """Versions whose end does not meet the next version's start (gaps or overlaps).

    The window holds one applicant's versions; a load adds at most one version
    per applicant, so a window is never larger than the number of loads.
    """
    w = Window.partitionBy("applicant_id").orderBy(F.col("valid_from").asc_nulls_last(), F.col("applicant_sk").asc_nulls_last())
    with_next = dim.where(F.col("applicant_id").isNotNull()).select(
        "applicant_sk",
        "applicant_id",
        "valid_to",
        F.lead("valid_from").over(w).alias("next_valid_from"),
        F.lead(F.lit(1)).over(w).alias("__has_next"),
    )
    gap = F.col("valid_to").isNull() | ~F.col("valid_to").eqNullSafe(F.col("next_valid_from"))
    return with_next.where(F.col("__has_next").isNotNull() & gap).drop("__has_next")


def check_business_key(fact: DataFrame) -> DataFrame:
    """Business keys held by more than one fact row."""
    return duplicate_keys(fact, ["applicant_id", "course_code", "application_year"], "rows")


def check_applicant_fk(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose applicant_sk matches no version (current or closed); NULL is reported."""
    keys = dim.select(F.col("applicant_sk").alias("__sk")).where(F.col("__sk").isNotNull())
    return find_orphans(fact, keys, {"applicant_sk": "__sk"}).select("preference_id", "applicant_sk")


def check_course_fk(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Fact rows whose course_sk matches no course; NULL is reported."""
    keys = dim_course.select(F.col("course_sk").alias("__sk")).where(F.col("__sk").isNotNull())
    return find_orphans(fact, keys, {"course_sk": "__sk"}).select("preference_id", "course_sk")


def check_accepted_was_offered(fact: DataFrame) -> DataFrame:
    """Accepted preferences with a status other than 'Offered' (a NULL status passes)."""
    bad = (F.col("response") == F.lit("Accepted")) & (F.col("offer_status") != F.lit("Offered"))
    return fact.where(bad).select("preference_id", "applicant_id", "offer_status")


def check_code_format(dim_course: DataFrame) -> DataFrame:
    """Course codes that break the code format (case-sensitive, whole value)."""
    return dim_course.where(fails_pattern("course_code", COURSE_CODE_PATTERN)).select("course_code")


def check_offer_below_cutoff(fact: DataFrame, dim_course: DataFrame, dim_qualification: DataFrame) -> DataFrame:
    """Warning: offers for active courses whose cutoff is above the applicant's best ATAR."""
    offers = fact.where(F.col("offer_status") == F.lit("Offered")).select("preference_id", "applicant_id", "course_code")
    courses = dim_course.where(F.col("is_active") & F.col("atar_cutoff").isNotNull()).select("course_code", "atar_cutoff")
    best = best_atar_per_applicant(dim_qualification.where(F.col("atar_score").isNotNull())).withColumnRenamed(
        "atar_score", "best_atar"
    )
    joined = offers.join(courses, ["course_code"], "inner").join(best, ["applicant_id"], "inner")
    return joined.where(F.col("best_atar") < F.col("atar_cutoff")).select(
        "preference_id", "applicant_id", "course_code", "best_atar", "atar_cutoff"
    )


def check_mart_grain(mart: DataFrame) -> DataFrame:
    """Applicants held by more than one mart row (NULL as one group)."""
    return duplicate_keys(mart, ["applicant_id"], "rows")


def check_row_counts(mart: DataFrame, dim: DataFrame) -> DataFrame:
    """One row with both counts when the mart size differs from the number of current applicants."""
    m = mart.select(F.lit(1).alias("m"), F.lit(0).alias("c"))
    c = current_rows(dim).select(F.lit(0).alias("m"), F.lit(1).alias("c"))
    counts = m.unionByName(c).agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("mart_rows"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("current_rows"),
    )
    return counts.where(F.col("mart_rows") != F.col("current_rows"))


def check_accepted_in_mart(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Accepted preferences whose applicant has no course in the mart (counts preferences)."""
    with_course = mart.where(F.col("course_code").isNotNull()).select("applicant_id").where(F.col("applicant_id").isNotNull())
    accepted = fact.where(F.col("response") == F.lit("Accepted"))
    return accepted.join(with_course, ["applicant_id"], "left_anti").select("preference_id", "applicant_id")


CHECK_ORDER = (
    "check_one_current",
    "check_closed_has_end",
    "check_current_is_open",
    "check_keys_not_null",
    "check_business_key",
    "check_applicant_fk",
    "check_course_fk",
    "check_accepted_was_offered",
    "check_code_format",
    "check_offer_below_cutoff",
    "check_mart_grain",
    "check_row_counts",
    "check_accepted_in_mart",
)


def warehouse_checks(
    dim_applicant: DataFrame,
    fact: DataFrame,
    dim_course: DataFrame,
    dim_qualification: DataFrame,
    mart: DataFrame,
    fk_dim_applicant: DataFrame | None = None,
) -> list[Check]:
    """The thirteen checks; ``fk_dim_applicant`` is the dimension the fact's keys point into."""
    fk_dim = dim_applicant if fk_dim_applicant is None else fk_dim_applicant
    return [
        Check("check_one_current", ERROR, check_one_current(dim_applicant)),
        Check("check_closed_has_end", ERROR, check_closed_has_end(dim_applicant)),
        Check("check_current_is_open", ERROR, check_current_is_open(dim_applicant)),
        Check("check_keys_not_null", ERROR, check_keys_not_null(dim_applicant)),
        Check("check_business_key", ERROR, check_business_key(fact)),
        Check("check_applicant_fk", ERROR, check_applicant_fk(fact, fk_dim)),
        Check("check_course_fk", ERROR, check_course_fk(fact, dim_course)),
        Check("check_accepted_was_offered", ERROR, check_accepted_was_offered(fact)),
        Check("check_code_format", ERROR, check_code_format(dim_course)),
        Check("check_offer_below_cutoff", WARNING, check_offer_below_cutoff(fact, dim_course, dim_qualification)),
        Check("check_mart_grain", ERROR, check_mart_grain(mart)),
        Check("check_row_counts", ERROR, check_row_counts(mart, fk_dim)),
        Check("check_accepted_in_mart", ERROR, check_accepted_in_mart(fact, mart)),
    ]


def quality_report(checks: list[Check]) -> DataFrame:
    """``check, severity, violations, status`` for every check."""
    return run_checks(checks)


# Declared rules of the applicant dimension.
APPLICANT_RULES = TableRules(
    not_null=("applicant_sk", "applicant_id", "valid_from", "is_current"), unique=(("applicant_sk",),)
)


def applicant_constraint_report(dim: DataFrame) -> DataFrame:
    """Violations per declared rule of the applicant dimension (all five rules, 0 when none)."""
    return constraint_report(dim, APPLICANT_RULES)
