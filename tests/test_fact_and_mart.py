"""The fact, the mart and their reports over a few landed rows with known results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starloom.plans import jobs
from starloom.sources.schemas import DIM_APPLICANT, RAW_SCHEMAS

LANDED = dt.datetime(2025, 1, 10)
DATE = dt.date

# Rows made up for these tests; columns after the last value are NULL.
TABLES = {
    "raw_applicants": [
        ("1", "Ana", "Lee", "", "ANA@X.ORG", None, "vic", "3000", "2025-01-01", "2025-01-01"),
        ("2", "Bo", None, None, None, None, "QLD", None, "2025-01-01", "2025-01-01"),
        ("3", "Cy", "Old", None, None, None, "TAS", None, "2025-01-01", "2025-01-01"),
        ("3", " Cy ", "Day", None, None, None, " nsw", None, "2025-01-01", "2025-01-02"),
    ],
    "raw_courses": [
        ("NRU-MED1", "Medicine", "NRU", "Northern", "City", "full-time", "6", "90", "Y", "1"),
        ("NRU-ART2", "Arts", "NRU", "Northern", "City", "part-time", "3", "60.0", "N", "1"),
        ("QTU-LAW3", "Law", "QTU", "Queens", "City", "full-time", "4", "99", "?", "0"),
    ],
    "raw_qualifications": [
        ("Q1", "1", "Year 12", None, "2024", "NIL", "85.5", "Y"),
        ("Q2", "1", "Bachelor", None, "2020", "6.1", "n/a", "N"),
        ("Q3", "3", "Diploma", None, "", None, "70", None),
        ("Q4", "9", "Bachelor", None, "2020", None, "99", "Y"),
    ],
    "raw_preferences": [
        ("P2", "1", "NRU-MED1", "1", "2025", "Not Offered", "NULL", "null", ""),
        # The same choice again under an id that is smaller as text.
        ("P10", " 1 ", "NRU-MED1 ", "1", "2025 ", " Offered ", "2025-01-05", "Accepted", "2025-01-09"),
        ("P3", "1", "NRU-ART2", "2", "2025", "Offered", "2025-01-06", " Accepted", None),
        ("P4", "2", "NRU-ART2", "1", "2025", "NULL", "", "accepted", "null"),
        ("P5", "3", "QTU-LAW3", "1", "2024", "Offered", "2024-02-01", "Pending", ""),
        ("P8", "3", "NRU-MED1", "3", "2025", "Offered", "2025-01-07", "Declined", "2025-01-08"),
        # No such applicant, no such course, another spelling of a code, and no id.
        ("P6", "9", "NRU-ART2", "1", "2025"),
        ("P7", "3", "XXX-YYY1", "2", "2025"),
        ("P9", "2", "nru-med1", "2", "2025"),
        (None, "2", "NRU-MED1", "2", "2025"),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("landed")
    for name, rows in TABLES.items():
        width = len(RAW_SCHEMAS[name]) - 2
        full = [(*r, *[None] * (width - len(r)), LANDED, "made.csv") for r in rows]
        spark.createDataFrame(full, RAW_SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([], DIM_APPLICANT).write.parquet(f"{path}/applicant_history.parquet")
    return str(path)


def rows_of(df, *dropped):
    return sorted((tuple(r) for r in df.drop(*dropped).collect()), key=str)


def test_fact(spark, folder):
    # Keys follow the order of applicant ids and of course codes.
    assert rows_of(jobs.fact_preference(spark, folder), "load_ts") == [
        ("P10", 1, 1, "NRU-MED1", 2, 1, 2025, "Offered", DATE(2025, 1, 5), "Accepted", DATE(2025, 1, 9)),
        ("P3", 1, 1, "NRU-ART2", 1, 2, 2025, "Offered", DATE(2025, 1, 6), "Accepted", None),
        ("P4", 2, 2, "NRU-ART2", 1, 1, 2025, "NULL", None, "accepted", None),
        ("P5", 3, 3, "QTU-LAW3", 3, 1, 2024, "Offered", DATE(2024, 2, 1), "Pending", None),
        ("P8", 3, 3, "NRU-MED1", 2, 3, 2025, "Offered", DATE(2025, 1, 7), "Declined", DATE(2025, 1, 8)),
    ]


def test_mart(spark, folder):
    assert rows_of(jobs.accepted_course_per_applicant(spark, folder)) == [(1, "NRU-MED1", "Medicine", "Northern")]
    assert rows_of(jobs.accepted_offers(spark, folder), "load_ts") == [
        (1, "Ana Lee", "VIC", "NRU-MED1", "Medicine", "Northern", "Bachelor", Decimal("85.50")),
        (2, None, "QLD", None, None, None, None, None),
        (3, "Cy Day", "NSW", None, None, None, "Diploma", Decimal("70.00")),
    ]


def test_reports(spark, folder):
    assert rows_of(jobs.offers_per_course(spark, folder)) == [
        ("NRU-ART2", "Arts", "Northern", 2025, 2, 1, 1, 0),
        ("NRU-MED1", "Medicine", "Northern", 2025, 2, 2, 1, 0),
        ("QTU-LAW3", "Law", "Queens", 2024, 1, 1, 0, 0),
    ]
    low, high = Decimal("70.00"), Decimal("85.50")
    assert rows_of(jobs.course_entry_scores(spark, folder)) == [
        ("NRU-ART2", 2025, 1, 1, high, high, high, Decimal("60.00"), 0),
        ("NRU-MED1", 2025, 2, 2, low, low, high, Decimal("90.00"), 2),
        ("QTU-LAW3", 2024, 1, 1, low, low, low, Decimal("99.00"), 1),
    ]


def test_checks(spark, folder):
    below = jobs.check_offer_below_cutoff(spark, folder).select("preference_id", "best_atar", "atar_cutoff")
    assert rows_of(below) == [("P10", Decimal("85.50"), Decimal("90.00")), ("P8", Decimal("70.00"), Decimal("90.00"))]
    report = {r["check"]: (r["severity"], r["violations"], r["status"]) for r in jobs.run_quality_checks(spark, folder).collect()}
    assert report.pop("check_offer_below_cutoff") == ("warning", 2, "warn")
    assert len(report) == 12 and set(report.values()) == {("error", 0, "pass")}
