"""Notice changed extracts: every batch's columns against those of all earlier batches.

A batch is read once, to keep a small summary of each column: counts and
mergeable sketches of its distinct values and scores. Later batches are
compared with the merged summaries, never with the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import SCORE_PLACEHOLDERS, sentinel_to_null

SCORE_COLUMNS = ("atar_cutoff", "gpa", "atar_score")
_KEY = ("table_name", "column_name", "batch_date")


def summarize_batches(raw: DataFrame, name: str) -> DataFrame:
    """One row per column and calendar date of ``load_ts``: rows, missing values and two sketches.

    Blank values and the placeholders for a missing score count as missing.
    """
    columns = [c for c in raw.columns if c not in ("load_ts", "source_file")]
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), sentinel_to_null(c, SCORE_PLACEHOLDERS).alias("value")) for c in columns))
    rows = raw.select(F.to_date("load_ts").alias("batch_date"), F.explode(cells).alias("cell")).select("batch_date", "cell.*")
    number = F.col("column_name").isin(*SCORE_COLUMNS) & F.col("value").rlike(r"^[-+]?(\d+(\.\d*)?|\.\d+)$")
    return (
        rows.withColumn("score", F.when(number, F.col("value").try_cast("double")))
        .groupBy("batch_date", "column_name")
        .agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.count_if(F.col("value").isNull()).alias("missing_rows"),
            F.hll_sketch_agg("value", 14).alias("values"),
            F.count("score").alias("n_scores"),
            F.kll_sketch_agg_double("score").alias("scores"),
        )
        .select(F.lit(name).alias("table_name"), "*")
    )


def _median(sketch: str, n: str) -> Column:
    # An empty sketch has no quantiles.
    return F.when(F.col(n) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))


def drift_report(summaries: DataFrame) -> DataFrame:
    """Every summary beside the merged ones of all earlier batches of its column (0 and NULL for the first)."""
    earlier = Window.partitionBy("table_name", "column_name").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c).over(earlier), F.lit(0))

    merged = summaries.select(
        "*",
        total("landed_rows").alias("earlier_landed_rows"),
        total("missing_rows").alias("earlier_missing_rows"),
        total("n_scores").alias("earlier_n_scores"),
        F.hll_union_agg("values").over(earlier).alias("earlier_values"),
        F.kll_merge_agg_double("scores").over(earlier).alias("earlier_scores"),
    )
    return merged.select(
        *_KEY,
        "landed_rows",
        "missing_rows",
        F.hll_sketch_estimate("values").alias("distinct_values"),
        _median("scores", "n_scores").alias("median_value"),
        "earlier_landed_rows",
        "earlier_missing_rows",
        F.when(F.col("earlier_landed_rows") > 0, F.hll_sketch_estimate("earlier_values")).otherwise(F.lit(0)).alias("earlier_distinct_values"),
        _median("earlier_scores", "earlier_n_scores").alias("earlier_median_value"),
    )
