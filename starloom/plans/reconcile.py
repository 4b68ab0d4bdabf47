"""Account for every landed row: loaded, superseded, orphaned or without a key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.preferences import BUSINESS_KEY
from starloom.plans.qualifications import applicant_keys
from starloom.plans.staging import preference_business_key, stage_applicants, stage_courses, stage_qualifications


def _outcomes(
    table: str, rows: DataFrame, has_key: Column, is_orphan: Column, key: Sequence[str], rank: Column, best: Callable
) -> DataFrame:
    """Rows per batch date and outcome; of each key the row with the ``best`` (max or min) ``rank`` is loaded.

    ``rank`` ends with ``load_ts``, so the winner's batch is known. Rows are
    counted per key and batch before any is compared, and those already
    decided share one group per batch: no key gathers its rows in one task.
    Counting sorts the rows of a task, so they are first dealt into tasks of
    about equal size, however large the landed files are.
    """
    decided = F.when(~has_key, "no_key").when(is_orphan, "orphan")
    counted = (
        rows.withColumn("decided", decided)
        .select(
            "decided",
            F.col("load_ts").cast("date").alias("batch_date"),
            *(F.when(F.col("decided").isNull(), F.col(k)).alias(k) for k in key),
            F.when(F.col("decided").isNull(), rank).alias("rank"),
            F.xxhash64(*rows.columns).alias("deal"),
        )
        .hint("rebalance", F.col("deal"))
        .groupBy("decided", "batch_date", *key)
        .agg(F.count("*").alias("n"), best("rank").alias("rank"))
    )
    winner = best("rank").over(Window.partitionBy("decided", *key))
    won = (F.col("rank") == F.col("winner")).cast("long")

    def part(outcome: Column, n: Column) -> Column:
        return F.struct(outcome.alias("outcome"), n.alias("n"))

    parts = F.when(F.col("decided").isNotNull(), F.array(part(F.col("decided"), F.col("n")))).otherwise(
        F.array(part(F.lit("loaded"), won), part(F.lit("superseded"), F.col("n") - won))
    )
    return (
        counted.withColumn("winner", winner)
        .select("batch_date", F.inline(parts))
        .groupBy(F.lit(table).alias("table_name"), "batch_date", "outcome")
        .agg(F.sum("n").alias("landed_rows"))
        .where("landed_rows > 0")
    )


def reconcile_landed_rows(raws: dict[str, DataFrame]) -> DataFrame:
    """Landed rows per table, batch date and outcome, judged over all batches as one load.

    Per table and batch the counts add up to the rows landed, so a row that
    went missing between landing and the warehouse shows. Rows that would
    refuse a load (conflicts, missing dates) are counted like any others.
    """
    applicants, courses = stage_applicants(raws["raw_applicants"]), stage_courses(raws["raw_courses"])
    known = applicant_keys(applicants).select(F.col("applicant_id").alias("known_applicant"))
    codes = courses.select(F.col("course_code").alias("known_course")).distinct()
    never, always = F.lit(False), F.lit(True)

    def without_key(table: str, column: str) -> DataFrame:
        """Rows that staging leaves out for want of a key."""
        missing = raws[table].where(F.col(column).isNull())
        return missing.groupBy(
            F.lit(table).alias("table_name"), F.col("load_ts").cast("date").alias("batch_date"), F.lit("no_key").alias("outcome")
        ).agg(F.count("*").alias("landed_rows"))

    newest = F.struct(F.col("updated_date").isNull(), F.col("updated_date"), F.col("load_ts"))
    qualifications = stage_qualifications(raws["raw_qualifications"]).join(
        known, F.col("applicant_id") == F.col("known_applicant"), "left"
    )
    keyed = raws["raw_preferences"].select("preference_id", *preference_business_key(), "load_ts")
    preferences = keyed.join(known, F.col("applicant_id") == F.col("known_applicant"), "left").join(
        codes, F.col("course_code") == F.col("known_course"), "left"
    )
    unresolved = F.col("known_applicant").isNull() | F.col("known_course").isNull()
    parts = [
        _outcomes("raw_applicants", applicants, always, never, ["applicant_id"], newest, F.max),
        without_key("raw_applicants", "applicant_id"),
        _outcomes("raw_courses", courses, always, never, ["course_code"], F.col("load_ts"), F.max),
        without_key("raw_courses", "course_code"),
        _outcomes(
            "raw_qualifications",
            qualifications,
            always,
            F.col("known_applicant").isNull(),
            ["qualification_id"],
            F.col("load_ts"),
            F.max,
        ),
        without_key("raw_qualifications", "qualification_id"),
        _outcomes(
            "raw_preferences",
            preferences,
            F.col("preference_id").isNotNull(),
            unresolved,
            BUSINESS_KEY,
            F.struct("preference_id", "load_ts"),
            F.min,
        ),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
