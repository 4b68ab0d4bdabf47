"""Merge applicant extracts into the Type 2 dimension as their files land.

The stream watches the applicant landing table, whose batches arrive as new
folders of files. Each micro-batch may hold one or several landed batches;
they are merged one calendar date at a time, in date order, because merging
two batches at once would lose the versions between them. The newest staged
rows of applicants are kept as a table next to the dimension and added to from
new rows only, so a merge never rereads earlier batches. Both tables are
published together per batch. The stream's own checkpoint keeps it from
reading a file twice; should a stopped micro-batch run again, merging the same
rows once more changes nothing. Files of one batch may arrive over several
micro-batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import max_key
from starloom.plans import applicants
from starloom.sources.landing import load_label
from starloom.sources.schemas import RAW_SCHEMAS
from starloom.sources.store import PendingLoad, Warehouse

LATEST_TABLE = "applicant_latest"


def merge_batch(
    wh: Warehouse,
    rows: DataFrame,
    load_time: dt.datetime,
    before_publish: Callable[[str], None] | None = None,
) -> None:
    """Merge landed applicant rows into the stored dimension; rows merged before change nothing.

    ``before_publish`` is called after each table is written, before anything is published.
    """
    load = PendingLoad(wh, before_publish)
    stored = load.prior("dim_applicant")
    applicants.load_batch(stored, load.prior(LATEST_TABLE), rows, load_time, max_key(stored, applicants.SK), load)
    load.publish(load_label(load_time), load_time)


def merge_micro_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Split a micro-batch by landing date and merge the dates in order."""
    days = (
        batch.groupBy(F.to_date("load_ts").alias("d"))
        .agg(F.max("load_ts").alias("t"))
        .orderBy("d")
        .collect()
    )
    for row in days:
        day_rows = batch.where(F.to_date("load_ts") == F.lit(row["d"]))
        merge_batch(wh, day_rows, row["t"])


def _handler(wh: Warehouse):
    def handle(batch: DataFrame, _epoch_id: int) -> None:
        batch.persist()
        try:
            merge_micro_batch(wh, batch)
        finally:
            batch.unpersist()

    return handle


def run_applicant_stream(spark: SparkSession, landing_folder: str, wh: Warehouse, checkpoint: str) -> None:
    """Process every applicant file landed so far, then stop (run on a schedule or when files arrive).

    ``landing_folder`` is the landing table's folder; each landed batch is a
    sub-folder of Parquet files.
    """
    source = spark.readStream.schema(RAW_SCHEMAS["raw_applicants"]).parquet(f"{landing_folder.rstrip('/')}/*/")
    query = (
        source.writeStream.foreachBatch(_handler(wh))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
