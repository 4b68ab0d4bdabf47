"""Every quality check fires on small bad rows built here, and the report judges them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starloom.operators import ChecksFailed, raise_on_failure
from starloom.plans import quality
from starloom.sources.schemas import ACCEPTED_OFFERS, DIM_APPLICANT, DIM_COURSE, DIM_QUALIFICATION, FACT_PREFERENCE

D = dt.date
T = dt.datetime(2026, 1, 1)


def applicant(sk, aid, valid_from, valid_to, current):
    return (sk, aid, "A", "B", None, None, None, "NSW", "2000", D(2024, 1, 1), valid_from, valid_to, current, T)


@pytest.fixture(scope="module")
def bad(spark):
    dim = spark.createDataFrame(
        [
            applicant(1, 10, D(2025, 1, 1), D(2025, 2, 1), False),
            applicant(2, 10, D(2025, 2, 1), None, True),  # contiguous with 1
            applicant(3, 11, D(2025, 1, 1), None, True),
            applicant(4, 11, D(2025, 1, 5), None, True),  # two current rows, gap after 3
            applicant(5, 12, D(2025, 1, 1), None, False),  # closed without end
            applicant(6, 13, D(2025, 1, 1), D(2025, 3, 1), True),  # current with an end
            applicant(7, None, D(2025, 1, 1), None, True),  # no natural key
            applicant(8, 14, D(2025, 1, 1), D(2025, 1, 1), False),  # zero-length interval is fine
            applicant(9, 14, D(2025, 1, 1), None, True),
        ],
        DIM_APPLICANT,
    )
    courses = spark.createDataFrame(
        [
            (1, "NRU-MED1", "Med", "NRU", "N", "C", "Full-Time", 5, Decimal("99.00"), True, True, T),
            (2, "nru-med2", "Bad", "NRU", "N", "C", "Full-Time", 5, Decimal("50.00"), True, True, T),
            (3, "AB-CD12\n", "Bad", "AB", "A", "C", "Full-Time", 5, None, True, False, T),
        ],
        DIM_COURSE,
    )
    quals = spark.createDataFrame(
        [
            (1, "Q1", 10, "Year 12", None, 2024, None, Decimal("80.00"), True, T),
            (2, "Q2", 10, "Diploma", None, 2025, None, None, None, T),
        ],
        DIM_QUALIFICATION,
    )
    fact = spark.createDataFrame(
        [
            ("P1", 10, 2, "NRU-MED1", 1, 1, 2025, "Offered", None, "Accepted", None, T),  # below cutoff (80 < 99)
            ("P2", 10, 2, "NRU-MED1", 1, 2, 2025, "Not Offered", None, "Accepted", None, T),  # accepted, not offered
            ("P3", 10, 99, "NRU-MED1", 7, 3, 2025, "NULL", None, "Declined", None, T),  # dangling keys, repeated key
            ("P4", 11, 3, "nru-med2", 2, 1, 2025, None, None, "Accepted", None, T),  # NULL status passes
        ],
        FACT_PREFERENCE,
    )
    mart = spark.createDataFrame(
        [
            (10, "A B", "NSW", None, None, None, "Diploma", Decimal("80.00"), T),
            (10, "A B", "NSW", None, None, None, "Diploma", Decimal("80.00"), T),
        ],
        ACCEPTED_OFFERS,
    )
    return dim, courses, quals, fact, mart


def keys(df, col):
    return sorted(r[col] for r in df.collect())


def test_dimension_checks(bad):
    dim, *_ = bad
    assert sorted((r["applicant_id"], r["current_rows"]) for r in quality.check_one_current(dim).collect()) == [(11, 2)]
    assert keys(quality.check_closed_has_end(dim), "applicant_sk") == [5]
    assert keys(quality.check_current_is_open(dim), "applicant_sk") == [6]
    assert keys(quality.check_keys_not_null(dim), "applicant_sk") == [7]
    assert keys(quality.check_versions_contiguous(dim), "applicant_sk") == [3]


def test_fact_and_mart_checks(bad):
    dim, courses, quals, fact, mart = bad
    dup = [(r["applicant_id"], r["course_code"], r["rows"]) for r in quality.check_business_key(fact).collect()]
    assert dup == [(10, "NRU-MED1", 3)]
    assert keys(quality.check_applicant_fk(fact, dim), "preference_id") == ["P3"]
    assert keys(quality.check_course_fk(fact, courses), "preference_id") == ["P3"]
    assert keys(quality.check_accepted_was_offered(fact), "preference_id") == ["P2"]
    assert keys(quality.check_code_format(courses), "course_code") == ["AB-CD12\n", "nru-med2"]
    below = quality.check_offer_below_cutoff(fact, courses, quals).collect()
    assert [(r["preference_id"], r["best_atar"], r["atar_cutoff"]) for r in below] == [
        ("P1", Decimal("80.00"), Decimal("99.00"))
    ]
    assert [(r["applicant_id"], r["rows"]) for r in quality.check_mart_grain(mart).collect()] == [(10, 2)]
    assert [tuple(r) for r in quality.check_row_counts(mart, dim).collect()] == [(2, 6)]
    assert keys(quality.check_accepted_in_mart(fact, mart), "preference_id") == ["P1", "P2", "P4"]


def test_report_statuses_and_refusal(bad):
    dim, courses, quals, fact, mart = bad
    report = quality.quality_report(quality.warehouse_checks(dim, fact, courses, quals, mart))
    rows = {r["check"]: (r["severity"], r["violations"], r["status"]) for r in report.collect()}
    assert sorted(rows) == sorted(quality.CHECK_ORDER)
    assert rows["check_offer_below_cutoff"] == ("warning", 1, "warn")
    assert rows["check_one_current"] == ("error", 1, "fail")
    with pytest.raises(ChecksFailed, match="check_one_current"):
        raise_on_failure(report)


def test_warning_alone_does_not_fail(spark, bad):
    _, courses, quals, fact, _ = bad
    from starloom.operators import ERROR, WARNING, Check

    only_warning = [
        Check("check_offer_below_cutoff", WARNING, quality.check_offer_below_cutoff(fact, courses, quals)),
        Check("empty_error", ERROR, fact.limit(0)),
    ]
    rows = raise_on_failure(quality.quality_report(only_warning))
    assert [r[3] for r in rows] == ["warn", "pass"]
