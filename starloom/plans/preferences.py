"""The preference fact: deduplicated by business key, keyed to current dimension rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import batch_time, to_int, trim_text
from starloom.operators import asc, current_rows, first_per_key
from starloom.plans.staging import clean_event_date, clean_offer_status, clean_response, preference_business_key
from starloom.sources.schemas import FACT_PREFERENCE

BUSINESS_KEY = ("applicant_id", "course_code", "application_year")
FACT_COLUMNS = tuple(FACT_PREFERENCE.fieldNames())
DEDUP_COLUMNS = (
    "preference_id", "applicant_id", "course_code", "preference_order", "application_year",
    "offer_status", "offer_date", "response", "response_date",
)
PASS_THROUGH = ("offer_status", "offer_date", "response", "response_date")


def typed_preferences(raw: DataFrame) -> DataFrame:
    """Landed preferences with an id, business key and order typed, the rest as landed."""
    return raw.where(F.col("preference_id").isNotNull()).select(
        "preference_id",
        *preference_business_key(),
        to_int(trim_text("preference_order")).alias("preference_order"),
        *PASS_THROUGH,
    )


def best_preferences(typed: DataFrame) -> DataFrame:
    """One typed preference per business key: the smallest preference id by code point."""
    return first_per_key(typed, BUSINESS_KEY, [asc("preference_id")])


def resolvable_preferences(pending: DataFrame) -> DataFrame:
    """The best of the preferences kept per load, without those that lack an applicant or a course.

    ``pending`` holds each business key at most once per load. Rows are dealt by
    applicant, so that the fact's join to the applicants needs no further exchange.
    """
    named = pending.where(F.col("applicant_id").isNotNull() & F.col("course_code").isNotNull())
    return best_preferences(named.repartition("applicant_id"))


def dedup_preferences(raw: DataFrame) -> DataFrame:
    """One landed preference per business key: the smallest preference id by code point."""
    return best_preferences(typed_preferences(raw).select(*DEDUP_COLUMNS))


def clean_fact_columns(df: DataFrame) -> DataFrame:
    """Clean status, response and dates of deduplicated preferences."""
    return df.withColumns(
        {
            "offer_status": clean_offer_status("offer_status"),
            "offer_date": clean_event_date("offer_date"),
            "response": clean_response("response"),
            "response_date": clean_event_date("response_date"),
        }
    )


def resolve_keys(prefs: DataFrame, dim_applicant: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Inner joins to the current applicant version and the course of the same code."""
    applicants = current_rows(dim_applicant).select("applicant_id", "applicant_sk").where(F.col("applicant_id").isNotNull())
    courses = dim_course.select("course_code", "course_sk").where(F.col("course_code").isNotNull())
    return prefs.join(applicants, ["applicant_id"], "inner").join(courses, ["course_code"], "inner")


def build_fact(
    dedup: DataFrame, dim_applicant: DataFrame, dim_course: DataFrame, load_time: dt.datetime
) -> DataFrame:
    """Fact rows for deduplicated preferences whose applicant and course resolve."""
    resolved = resolve_keys(clean_fact_columns(dedup), dim_applicant, dim_course)
    return resolved.withColumn("load_ts", batch_time(load_time)).select(*FACT_COLUMNS)


def fact_preference(
    raw: DataFrame, dim_applicant: DataFrame, dim_course: DataFrame, load_time: dt.datetime
) -> DataFrame:
    """Full rebuild of the preference fact from all landed preferences."""
    return build_fact(dedup_preferences(raw), dim_applicant, dim_course, load_time)


def preference_orphans(dedup: DataFrame, applicants: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Deduplicated preferences the fact leaves out, with the first reason that applies.

    Unknown applicants come before unknown courses. Each preference is flagged
    by two left joins, so the landed rows are read and deduplicated once.
    """
    cols = ["preference_id", "applicant_id", "course_code", "application_year"]
    known_app = applicants.select("applicant_id").distinct().withColumn("__applicant", F.lit(True))
    known_course = dim_course.select("course_code").distinct().withColumn("__course", F.lit(True))
    flagged = dedup.select(*cols).join(known_app, ["applicant_id"], "left").join(known_course, ["course_code"], "left")
    reason = F.when(F.col("__applicant").isNull(), "orphan_applicant_id").when(F.col("__course").isNull(), "orphan_course_code")
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*cols, "reason")
