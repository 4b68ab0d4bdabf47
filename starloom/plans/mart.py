"""The accepted-offers reporting mart: one row per current applicant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import QUALIFICATION_LEVELS, UNKNOWN_LEVEL, batch_time, concat_strict, priority_of
from starloom.operators import asc, current_rows, desc, enrich_left, first_per_key, max_per_key
from starloom.sources.schemas import ACCEPTED_OFFERS

MART_COLUMNS = tuple(ACCEPTED_OFFERS.fieldNames())


def accepted_course_per_applicant(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Each applicant's accepted course: lowest preference order (NULL last) over all years."""
    accepted = fact.where(F.col("response") == F.lit("Accepted")).select(
        "applicant_id", "course_code", "preference_order", "preference_id"
    )
    courses = dim_course.select("course_code", "course_name", "institution_name")
    joined = accepted.join(courses, ["course_code"], "inner")
    best = first_per_key(joined, ["applicant_id"], [asc("preference_order"), asc("preference_id")])
    return best.select("applicant_id", "course_code", "course_name", "institution_name")


def top_qualification_per_applicant(dim_qualification: DataFrame) -> DataFrame:
    """Each applicant's highest-level qualification; newest completion year (NULL first) breaks ties."""
    ranked = dim_qualification.select(
        "applicant_id",
        "qualification_id",
        "qualification_type",
        "year_completed",
        priority_of("qualification_type", QUALIFICATION_LEVELS, UNKNOWN_LEVEL).alias("level"),
    )
    best = first_per_key(
        ranked, ["applicant_id"], [asc("level"), desc("year_completed", nulls_first=True), asc("qualification_id")]
    )
    return best.select("applicant_id", "qualification_id", "qualification_type")


def best_atar_per_applicant(dim_qualification: DataFrame) -> DataFrame:
    """Largest non-NULL ATAR per applicant with any qualification (NULL when all are NULL)."""
    return max_per_key(dim_qualification, ["applicant_id"], "atar_score")


def accepted_offers(
    dim_applicant: DataFrame,
    fact: DataFrame,
    dim_course: DataFrame,
    dim_qualification: DataFrame,
    load_time: dt.datetime,
) -> DataFrame:
    """The mart: current applicants enriched with accepted course, top qualification and best ATAR."""
    base = current_rows(dim_applicant).select(
        "applicant_id", concat_strict(" ", "first_name", "last_name").alias("full_name"), "state"
    )
    accepted = accepted_course_per_applicant(fact, dim_course)
    top = top_qualification_per_applicant(dim_qualification).select("applicant_id", "qualification_type")
    best = best_atar_per_applicant(dim_qualification)
    enriched = enrich_left(base, (accepted, ["applicant_id"]), (top, ["applicant_id"]), (best, ["applicant_id"]))
    return enriched.withColumn("load_ts", batch_time(load_time)).select(*MART_COLUMNS)


def offers_per_course(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Demand per course and application year: preferences, offers, acceptances, acceptances without an offer.

    One course may hold a large share of all preferences; the counts are a
    hash aggregate combined on every task before the shuffle, so the hot
    course costs one partial row per task.
    """
    accepted = F.col("response") == F.lit("Accepted")
    offered = F.col("offer_status") == F.lit("Offered")
    counts = fact.groupBy("course_code", "application_year").agg(
        F.count(F.lit(1)).alias("preferences"),
        F.count_if(offered).alias("offered"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(accepted & ~F.coalesce(offered, F.lit(False))).alias("accepted_without_offer"),
    )
    names = dim_course.select("course_code", "course_name", "institution_name")
    return counts.join(names, ["course_code"], "left").select(
        "course_code",
        "course_name",
        "institution_name",
        "application_year",
        "preferences",
        "offered",
        "accepted",
        "accepted_without_offer",
    )


def course_entry_scores(fact: DataFrame, dim_course: DataFrame, dim_qualification: DataFrame) -> DataFrame:
    """Scores of applicants offered each course per year, against the published cutoff.

    The median is a score that occurs: the smallest one that at least half of
    the scored offers do not exceed. Scores have few distinct values, so a
    course with very many offers stays small in every aggregate.
    """
    best = best_atar_per_applicant(dim_qualification)
    cutoffs = dim_course.select("course_code", "atar_cutoff")
    offers = fact.where(F.col("offer_status") == "Offered").select("course_code", "application_year", "applicant_id")
    scored = offers.join(best, ["applicant_id"], "left").join(cutoffs, ["course_code"], "left")
    middle = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY atar_score)").cast("decimal(5,2)")
    return scored.groupBy("course_code", "application_year").agg(
        F.count("*").alias("offers"),
        F.count("atar_score").alias("scored"),
        F.min("atar_score").alias("lowest_score"),
        middle.alias("median_score"),
        F.max("atar_score").alias("highest_score"),
        F.max("atar_cutoff").alias("atar_cutoff"),
        F.count_if(F.col("atar_score") < F.col("atar_cutoff")).alias("below_cutoff"),
    )


def offers_by_state_at_offer(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Offers and acceptances by the applicant's state when the offer was made, and by their state now.

    ``history`` holds every version of the applicants; versions of one applicant
    do not overlap, so an offer meets at most one valid version and one current
    one. Offers that no version covers count under a NULL state.
    """
    offers = fact.where((F.col("offer_status") == "Offered") & F.col("offer_date").isNotNull())
    # An applicant has at most one version per load, so both states come from one join.
    version = F.struct("valid_from", "valid_to", "is_current", "state")
    versions = history.groupBy("applicant_id").agg(F.collect_list(version).alias("versions"))

    def valid(v: Column) -> Column:
        return (v["valid_from"] <= F.col("offer_date")) & (v["valid_to"].isNull() | (v["valid_to"] > F.col("offer_date")))

    columns = ["application_year", "response"]
    then = offers.select("applicant_id", "offer_date", *columns).join(versions, ["applicant_id"], "left").select(
        *columns, "versions", F.explode_outer(F.filter("versions", valid)).alias("then")
    )
    now = then.select(*columns, "then", F.explode_outer(F.filter("versions", lambda v: v["is_current"])).alias("now"))
    states = now.select(*columns, F.col("then.state").alias("state_at_offer"), F.col("now.state").alias("current_state"))
    return states.groupBy("application_year", "state_at_offer", "current_state").agg(
        F.count("*").alias("offers"), F.count_if(F.col("response") == "Accepted").alias("accepted")
    )
