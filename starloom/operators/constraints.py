"""Declared table constraints, checked before a table version is published.

Parquet stores no primary key or NOT NULL rule, so every rule is counted in
one aggregate pass; only the small per-rule report reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

REPORT_SCHEMA = StructType([StructField("rule", StringType(), False), StructField("violations", LongType(), False)])


@dataclass(frozen=True)
class TableRules:
    """NOT NULL columns, unique keys (each a column tuple) and foreign keys of one table."""

    not_null: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    foreign: Sequence[tuple[str, str, str]] = field(default_factory=tuple)  # (column, parent table, parent column)


class ConstraintViolation(RuntimeError):
    """Raised when a table breaks one of its declared rules."""


def constraint_report(df: DataFrame, rules: TableRules, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per rule with its violation count (0 when none).

    NOT NULL rules count NULL rows; unique rules count key values held by more
    than one row; foreign keys count non-NULL child values with no parent.
    """
    spark = df.sparkSession
    parts: list[DataFrame] = []
    if rules.not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in rules.not_null])
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(f"{c}_not_null").alias("rule"), F.col(c).cast("bigint").alias("violations"))
                        for c in rules.not_null
                    ]
                )
            ).alias("r")
        ).select("r.rule", "r.violations")
        parts.append(stacked)
    for cols in rules.unique:
        name = "_".join(cols) + "_unique"
        present = F.col(cols[0]).isNotNull()
        for c in cols[1:]:
            present = present & F.col(c).isNotNull()
        dups = df.where(present)
        dup_keys = dups.groupBy(*cols).count().where(F.col("count") > 1)
        parts.append(dup_keys.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(F.lit(name).alias("rule"), "violations"))
    for col, parent_name, parent_col in rules.foreign:
        parent = (parents or {})[parent_name].select(F.col(parent_col).alias("__pk")).where(F.col("__pk").isNotNull())
        orphans = df.where(F.col(col).isNotNull()).join(parent, F.col(col) == F.col("__pk"), "left_anti")
        parts.append(
            orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                F.lit(f"{col}_references_{parent_name}").alias("rule"), "violations"
            )
        )
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce_constraints(
    df: DataFrame, rules: TableRules, table: str, parents: dict[str, DataFrame] | None = None
) -> None:
    """Raise ``ConstraintViolation`` when any rule is broken; the report is a few rows."""
    broken = [(r["rule"], r["violations"]) for r in constraint_report(df, rules, parents).collect() if r["violations"]]
    if broken:
        detail = ", ".join(f"{rule}: {n}" for rule, n in broken)
        raise ConstraintViolation(f"{table} breaks its constraints ({detail})")


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)
