"""Reading stored tables with their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.schemas import ALL_SCHEMAS


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (columns are pruned by Spark)."""
    schema = ALL_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def batch_calendar(*raws: DataFrame) -> list[tuple[dt.date, dt.datetime]]:
    """Scheduled loads found in landing tables: ``(calendar date, T)`` earliest first.

    A batch is every row whose ``load_ts`` falls on one calendar date and T is
    its largest ``load_ts`` across the given tables. The list has one entry
    per load however large the tables grow, so it is safe to collect.
    """
    per_table = [
        raw.groupBy(F.to_date("load_ts").alias("batch_date")).agg(F.max("load_ts").alias("load_time")) for raw in raws
    ]
    both = per_table[0]
    for t in per_table[1:]:
        both = both.unionByName(t)
    rows = both.groupBy("batch_date").agg(F.max("load_time").alias("load_time")).collect()
    if any(r["batch_date"] is None for r in rows):
        raise ValueError("landed rows without a load_ts belong to no batch")
    return sorted((r["batch_date"], r["load_time"]) for r in rows)


def _day_start(date: dt.date):
    return F.lit(dt.datetime.combine(date, dt.time()).isoformat(sep=" ")).cast("timestamp_ntz")


def rows_through(raw: DataFrame, last_date: dt.date) -> DataFrame:
    """Landing rows of every batch up to and including ``last_date`` (a pushed-down range filter)."""
    return raw.where(F.col("load_ts") < _day_start(last_date + dt.timedelta(days=1)))


def rows_on(raw: DataFrame, date: dt.date) -> DataFrame:
    """Landing rows of the batch landed on ``date`` (a pushed-down range filter)."""
    return raw.where(
        (F.col("load_ts") >= _day_start(date)) & (F.col("load_ts") < _day_start(date + dt.timedelta(days=1)))
    )
