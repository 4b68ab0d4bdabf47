"""The applicant dimension rebuilt from dated rows, in whatever order they landed.

Scheduled loads add versions in the order of arrival, so a row that arrives
late with an old date cannot take its place in history. Here every applicant's
states are put in the order of their own dates, and runs of equal states form
the versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import batch_time
from starloom.operators import asc, assign_surrogate_keys, first_per_key
from starloom.plans.applicants import DIM_COLUMNS, KEY, LATEST_ORDER, SK, STAGED_COLUMNS
from starloom.plans.staging import APPLICANT_TRACKED


def undated_rows(staged: DataFrame) -> DataFrame:
    """Staged applicant rows without an ``updated_date``, which have no place in a history by date."""
    return staged.where(F.col("updated_date").isNull())


def rebuild_history(staged: DataFrame, load_time: dt.datetime) -> DataFrame:
    """The Type 2 dimension from all staged applicant rows that have an ``updated_date``.

    Of an applicant's rows with one date, the one landed last counts. A version
    starts where a tracked attribute changes (NULL equals NULL) and ends where
    the next one starts; a value that changes and returns gives three versions.
    Windows hold one applicant's days, at most one row each.
    """
    dated = staged.where(F.col("updated_date").isNotNull()).select(*STAGED_COLUMNS)
    states = first_per_key(dated, [KEY, "updated_date"], LATEST_ORDER, tie_break=[])
    by_date = Window.partitionBy(KEY).orderBy("updated_date")
    tracked = F.struct(*APPLICANT_TRACKED)
    starts = states.withColumn("same", tracked.eqNullSafe(F.lag(tracked).over(by_date))).where(~F.col("same"))
    ends = F.lead("updated_date").over(by_date)
    versions = starts.withColumn("valid_to", ends).withColumnRenamed("updated_date", "valid_from")
    versions = versions.withColumn("is_current", F.col("valid_to").isNull()).withColumn("load_ts", batch_time(load_time))
    return assign_surrogate_keys(versions, SK, [asc(KEY), asc("valid_from")]).select(*DIM_COLUMNS)
