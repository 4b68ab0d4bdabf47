"""Data-quality check suites.

A check is a DataFrame of violating rows. The suite turns each into a one-row
count and unions them, so the whole report is computed by Spark and only one
small row per check reaches the driver. Error-level failures are judged only
after the full report exists, and a warning never fails the run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR = "error"
WARNING = "warning"


@dataclass(frozen=True)
class Check:
    """A named check, its severity, and the DataFrame of its violating rows."""

    name: str
    severity: str
    violations: DataFrame


class ChecksFailed(RuntimeError):
    """Raised after a report in which an error-level check has violations."""


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``check, severity, violations, status`` (pass, warn or fail)."""
    rows = []
    for c in checks:
        counted = c.violations.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        rows.append(counted.select(F.lit(c.name).alias("check"), F.lit(c.severity).alias("severity"), "violations"))
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    status = (
        F.when(F.col("violations") == 0, F.lit("pass"))
        .when(F.col("severity") == F.lit(WARNING), F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return report.withColumn("status", status)


def raise_on_failure(report: DataFrame) -> list[tuple[str, str, int, str]]:
    """Collect the (small) report, then raise when an error-level check failed.

    Returns the report rows when nothing failed, so callers can log them.
    """
    rows = [(r["check"], r["severity"], int(r["violations"]), r["status"]) for r in report.collect()]
    failed = [f"{name} ({n})" for name, sev, n, status in rows if status == "fail"]
    if failed:
        raise ChecksFailed("data-quality checks failed: " + ", ".join(failed))
    return rows
