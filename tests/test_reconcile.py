"""The account of landed rows: even tasks and known outcomes."""

from __future__ import annotations

import datetime as dt

from starloom.plans.reconcile import reconcile_landed_rows
from starloom.sources.schemas import RAW_SCHEMAS


def _landed(spark, name, rows):
    """Landed rows from dictionaries; columns left out are NULL."""
    columns = RAW_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple({"source_file": "made.csv", **r}.get(c) for c in columns) for r in rows], RAW_SCHEMAS[name])


def test_rows_are_dealt_evenly_before_they_are_sorted(spark, capsys):
    # Applicants and their choices are made up for this test.
    first, second = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    choice = {"applicant_id": "1", "course_code": "NRU-MED1", "application_year": "2025"}
    report = reconcile_landed_rows(
        {
            "raw_applicants": _landed(spark, "raw_applicants", [{"applicant_id": "1", "updated_date": "2025-01-01", "load_ts": first}]),
            "raw_courses": _landed(spark, "raw_courses", [{"course_code": "NRU-MED1", "load_ts": first}]),
            "raw_qualifications": _landed(spark, "raw_qualifications", [{"qualification_id": "Q", "applicant_id": "2", "load_ts": first}]),
            "raw_preferences": _landed(
                spark,
                "raw_preferences",
                [
                    {**choice, "preference_id": "P2", "load_ts": first},
                    {**choice, "preference_id": "P1", "load_ts": second},
                    {**choice, "preference_id": "P1", "load_ts": second},
                    {**choice, "load_ts": second},
                ],
            ),
        }
    )
    assert {(r["table_name"], r["batch_date"].month, r["outcome"], r["landed_rows"]) for r in report.collect()} == {
        ("raw_applicants", 1, "loaded", 1),
        ("raw_courses", 1, "loaded", 1),
        ("raw_qualifications", 1, "orphan", 1),
        ("raw_preferences", 1, "superseded", 1),
        ("raw_preferences", 2, "loaded", 1),
        ("raw_preferences", 2, "superseded", 1),
        ("raw_preferences", 2, "no_key", 1),
    }
    capsys.readouterr()
    report.explain()
    # One exchange into tasks of about equal size for each of the four tables.
    assert capsys.readouterr().out.split("Initial Plan")[-1].count("REBALANCE_PARTITIONS_BY_COL") == 4
