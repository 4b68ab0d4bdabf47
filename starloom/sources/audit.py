"""Prove that landed tables hold their extract files' rows, and exports their tables' rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.compare import same_rows
from starloom.sources.export import as_export_text, read_export

_FILE = ("source_file", "load_ts")


def audit_files(extracts: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per extract file and load time: rows in the extract, rows landed, and whether they are the same.

    Values are compared exactly, repeated rows must be there equally often, and
    their order does not matter. Files that do not match are those to land again.
    """
    columns = [c for c in extracts.columns if c not in _FILE]
    return same_rows(extracts, landed, columns, _FILE).select(
        *_FILE, F.col("left_rows").alias("extract_rows"), F.col("right_rows").alias("landed_rows"), F.col("match").alias("matches")
    )


def audit_exports(spark: SparkSession, tables: dict[str, DataFrame], paths: dict[str, str]) -> DataFrame:
    """One row per exported table: its rows, those read back from the CSV files, and whether they are the same."""
    out = spark.createDataFrame([], "table_name string, table_rows long, exported_rows long, matches boolean")
    for name, table in tables.items():
        read = read_export(spark, paths[name], table.columns)
        one = same_rows(as_export_text(table), read, table.columns)
        out = out.union(one.select(F.lit(name), "left_rows", "right_rows", "match"))
    return out
