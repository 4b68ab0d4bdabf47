"""A simulated offer round: who would get which course if entry scores alone decided."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators import asc, assign_surrogate_keys, desc, first_per_key
from starloom.session import materialize

# Stands for a missing application year, outside the range of years.
_NO_YEAR = -(2**40)
_COURSE = ["round", "course_code"]


def _last_admitted(wanted: DataFrame, block_turns: int) -> DataFrame:
    """The turn of the last applicant admitted to every course that more applicants want than it has places.

    Applicants are first counted per block of ``block_turns`` turns, so that only the
    block holding the last place is put in order, however popular a course is.
    """
    wanted = wanted.withColumn("block", F.floor(F.col("turn") / block_turns))
    counts = wanted.groupBy(*_COURSE, "places", "block").agg(F.count("*").alias("n"))
    course = Window.partitionBy(*_COURSE)
    upto = F.sum("n").over(course.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = counts.withColumns({"upto": upto, "total": F.sum("n").over(course)})
    edges = counts.where("total > places AND upto >= places AND upto - n < places")
    edges = edges.select(*_COURSE, "block", (F.col("places") - F.col("upto") + F.col("n")).alias("seats"))
    inside = wanted.join(edges, [*_COURSE, "block"]).withColumn("nth", F.row_number().over(course.orderBy("turn")))
    return inside.where("nth = seats").select(*_COURSE, F.col("turn").alias("last_turn"))


def simulate_offer_round(fact: DataFrame, best_scores: DataFrame, block_turns: int = 1 << 16) -> DataFrame:
    """The course each applicant would get per application year, if the highest score chose first.

    A course has as many places in a year as it has accepted preferences there
    (a missing year is a year of its own). Equal scores choose by applicant_id;
    applicants without a score take no part. ``best_scores`` holds one
    ``atar_score`` per applicant_id.

    All applicants choose at once: each takes the first preference still open to
    them, and every overfull course closes to all whose turn comes after its last
    place. Courses only ever close further, so this repeats until none is
    overfull and ends where choosing one by one would. Each step writes the
    preferences that remain open, fewer every time.
    """
    scored = best_scores.where("applicant_id IS NOT NULL AND atar_score IS NOT NULL").select("applicant_id", "atar_score")
    turns = assign_surrogate_keys(scored, "turn", [desc("atar_score"), asc("applicant_id")])
    columns = ("applicant_id", "application_year", "course_code", "preference_order", "preference_id", "response")
    year = F.coalesce(F.col("application_year").cast("long"), F.lit(_NO_YEAR))
    rounds = materialize(fact.select(*columns, year.alias("round")), "preferences")
    places = rounds.where(F.col("response") == "Accepted").groupBy(*_COURSE).agg(F.count("*").alias("places"))
    # Dealt by applicant, so that every task reduces its preferences to the wanted ones before they are exchanged.
    offered = rounds.drop("response").join(places, _COURSE).repartition("applicant_id")
    left = materialize(offered.join(turns, ["applicant_id"]), "open-preferences")
    while True:
        wanted = first_per_key(left, ["round", "applicant_id"], [asc("preference_order"), asc("preference_id")])
        closing = materialize(_last_admitted(wanted, block_turns), "closing-courses")
        if closing.isEmpty():
            return wanted.select("applicant_id", "application_year", "course_code", "preference_order", "atar_score")
        still = left.join(closing, _COURSE, "left").where("last_turn IS NULL OR turn <= last_turn").drop("last_turn")
        left = materialize(still, "open-preferences")
