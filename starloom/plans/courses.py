"""The Type 1 course dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import latest_per_key, max_key, upsert_type1
from starloom.plans.staging import COURSE_VALUES, stage_courses
from starloom.sources.schemas import DIM_COURSE

KEY = "course_code"
SK = "course_sk"
DIM_COLUMNS = tuple(DIM_COURSE.fieldNames())


def incoming_courses(staged: DataFrame) -> DataFrame:
    """One row per exact course code with the values of its latest batch; conflicts refuse the load."""
    return latest_per_key(staged, KEY, "load_ts", COURSE_VALUES, "course").select(KEY, *COURSE_VALUES)


def upsert_courses(prior: DataFrame | None, staged: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Next course dimension: new codes inserted, landed codes overwritten, others kept."""
    return upsert_type1(
        prior,
        incoming_courses(staged),
        KEY,
        COURSE_VALUES,
        (),
        load_time,
        SK,
        max_key(prior, SK),
        DIM_COLUMNS,
    )


def dim_course(raw: DataFrame, load_time: dt.datetime, prior: DataFrame | None = None) -> DataFrame:
    """Course dimension from all landed course history."""
    return upsert_courses(prior, stage_courses(raw), load_time)


def raw_course_repeats(raw: DataFrame) -> DataFrame:
    """Codes landed more than once: rows, distinct batches and distinct cleaned versions."""
    staged = stage_courses(raw)
    counts = staged.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_distinct("load_ts").alias("batches")
    )
    versions = staged.select(KEY, *COURSE_VALUES).dropDuplicates().groupBy(KEY).agg(F.count(F.lit(1)).alias("versions"))
    return counts.where(F.col("landed_rows") > 1).join(versions, [KEY], "inner").select(
        KEY, "landed_rows", "batches", "versions"
    )
