"""Scheduled loads from single batches: dimensions against the full rebuild, and publication behind checks."""

from __future__ import annotations

import datetime as dt
import threading

import pytest

from compare import as_multiset
from starloom.plans import jobs, loads
from starloom.session import scratch_path
from starloom.sources.schemas import RAW_SCHEMAS


def _bag(df, columns):
    return as_multiset(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def test_dimensions_equal_the_full_rebuild(spark, small_dir):
    both = jobs.incremental_dimension_loads(spark, small_dir).cache()
    for name, key in (("dim_course", "course_code"), ("dim_qualification", "qualification_id")):
        full = getattr(jobs, name)(spark, small_dir)
        values = [c for c in full.columns if c in both.columns]
        got = both.where(both["dimension"] == name).withColumnRenamed("natural_key", key)
        assert _bag(got, [key, *values]) == _bag(full, [key, *values])
        assert got.select("sk").where("sk is not null").distinct().count() == full.count()


def _table(spark, name, rows, load_time):
    """Landed rows from dictionaries; columns left out are NULL."""
    schema = RAW_SCHEMAS[name]
    full = [{**dict.fromkeys(schema.fieldNames()), "load_ts": load_time, "source_file": "made.csv", **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in full], schema)


TIMES = [dt.datetime(2025, month, 1) for month in range(1, 7)]


def _qualifications(spark, wh):
    rows = wh.read("dim_qualification").collect()
    return {r["qualification_id"]: (r["applicant_id"], r["qualification_type"], r["qualification_sk"]) for r in rows}


def _batch(spark, k, applicant, offer_status):
    """One applicant who accepted a course; made up for this test."""
    person = {"applicant_id": applicant, "first_name": "Ana", "last_name": "Lee", "updated_date": "2025-01-01"}
    choice = {
        "preference_id": f"P{applicant}", "applicant_id": applicant, "course_code": "NRU-MED1", "preference_order": "1",
        "application_year": "2025", "offer_status": offer_status, "response": "Accepted",
    }
    course = {"course_code": "NRU-MED1", "course_name": "Medicine", "active_flag": "1"}
    rows = {"raw_applicants": [person], "raw_courses": [course], "raw_qualifications": [], "raw_preferences": [choice]}
    return {name: _table(spark, name, r, TIMES[k]) for name, r in rows.items()}


def test_checked_loads_agree_with_the_check_log(spark, small_dir):
    log = jobs.append_check_log(spark, small_dir)
    report = jobs.checked_loads(spark, small_dir).cache()
    columns = ["batch_date", "check", "severity", "violations", "status"]
    assert _bag(report, columns) == _bag(log.join(report.select("batch_date").distinct(), "batch_date"), columns)
    assert report.where("status = 'fail' and published").count() == 0


def test_the_next_load_begins_while_the_last_one_is_checked(spark, monkeypatch):
    batches = [_batch(spark, 0, "1", "Offered"), _batch(spark, 1, "2", "Not Offered")]
    landed = {n: batches[0][n].unionByName(batches[1][n]) for n in batches[0]}
    begun, loaded, waited = threading.Event(), [], []
    upsert, checks = loads.courses.upsert_courses, loads.quality.warehouse_checks

    def upsert_courses(prior, staged, load_time):
        loaded.append(load_time)
        if len(loaded) == 2:
            begun.set()
        return upsert(prior, staged, load_time)

    def warehouse_checks(*tables):
        waited.append(begun.wait(60))
        return checks(*tables)

    monkeypatch.setattr(loads.courses, "upsert_courses", upsert_courses)
    monkeypatch.setattr(loads.quality, "warehouse_checks", warehouse_checks)
    log = loads.check_log(landed, [(t.date(), t) for t in TIMES[:2]], scratch_path(spark, "log")).collect()
    assert waited == [True, True]
    assert len(log) == 26
    failed = [(r["batch_date"], r["check"], r["violations"]) for r in log if r["status"] == "fail"]
    assert failed == [(TIMES[1].date(), "check_accepted_was_offered", 1)]
