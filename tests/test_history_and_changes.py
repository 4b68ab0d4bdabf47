"""History by date, changes between loads, batch drift, damaged lines and checksums, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter, defaultdict
from statistics import median

import pytest
from starloom.plans import jobs
from starloom.plans.applicants import LATEST_ORDER
from starloom.plans.history import rebuild_history
from starloom.plans.staging import APPLICANT_TRACKED, stage_applicants
from starloom.session import scratch_path
from starloom.sources.audit import audit_exports
from starloom.sources.export import export_tables
from starloom.sources.schemas import RAW_SCHEMAS
from starloom.sources.tables import batch_calendar, rows_through, scan_table

TIME = dt.datetime(2026, 1, 1)


def _order(row):
    """The winner among rows of one date comes first: latest landed, then least values, NULL last."""
    least = [row[k.expr] for k in LATEST_ORDER[2:]]
    return [-row["load_ts"].timestamp(), *((v is None, str(v) if v is not None else "") for v in least)]


def _plain_history(staged):
    by_applicant = defaultdict(lambda: defaultdict(list))
    for r in staged:
        if r["updated_date"] is not None:
            by_applicant[r["applicant_id"]][r["updated_date"]].append(r)
    out = set()
    for applicant, days in by_applicant.items():
        states = [(day, min(rows, key=_order)) for day, rows in sorted(days.items())]
        runs = [next(g) for _, g in itertools.groupby(states, key=lambda s: tuple(s[1][c] for c in APPLICANT_TRACKED))]
        ends = [day for day, _ in runs[1:]] + [None]
        out |= {(applicant, *(r[c] for c in APPLICANT_TRACKED), r["created_date"], day, end, end is None) for (day, r), end in zip(runs, ends, strict=True)}
    return out


def test_history_by_date_matches_a_plain_rebuild(spark, small_dir):
    got = jobs.rebuild_applicant_history(spark, small_dir)
    staged = jobs.stage_applicants(spark, small_dir).collect()
    columns = ["applicant_id", *APPLICANT_TRACKED, "created_date", "valid_from", "valid_to", "is_current"]
    rows = [tuple(r[c] for c in columns) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _plain_history(staged)
    assert got.select("applicant_sk").distinct().count() == len(rows)


def test_back_dated_rows_take_their_place_whatever_the_order_of_arrival(spark):
    states = [("2025-01-01", "VIC"), ("2025-03-01", "NSW"), ("2025-02-01", "QLD"), ("2025-04-01", "NSW"), ("2025-05-01", "VIC"), (None, "TAS")]
    names = RAW_SCHEMAS["raw_applicants"].fieldNames()

    def history(order):
        rows = [{"applicant_id": "7", "updated_date": d, "state": s, "load_ts": TIME + dt.timedelta(days=k)} for k, (d, s) in enumerate(order)]
        raw = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS["raw_applicants"])
        found = rebuild_history(stage_applicants(raw), TIME).orderBy("valid_from").collect()
        return [(r["state"], r["valid_from"].month, r["valid_to"] and r["valid_to"].month, r["is_current"]) for r in found]

    expected = [("VIC", 1, 2, False), ("QLD", 2, 3, False), ("NSW", 3, 5, False), ("VIC", 5, None, True)]
    assert history(states) == history(states[::-1]) == expected


def test_deliveries_add_up_to_the_mart(spark, small_dir):
    changes = jobs.mart_changes_per_load(spark, small_dir).orderBy("batch_date").collect()
    state = {}
    for r in changes:
        values = tuple(r)[4:]
        old = state.get(r["applicant_id"])
        assert (old is None) == (r["change"] == "inserted") and old != values
        if r["change"] == "removed":
            del state[r["applicant_id"]]
        else:
            state[r["applicant_id"]] = values
    mart = jobs.accepted_offers(spark, small_dir).drop("load_ts").collect()
    assert state == {r["applicant_id"]: tuple(r)[1:] for r in mart}


def test_drift_report_matches_plain_counts(spark, small_dir):
    report = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.batch_drift_report(spark, small_dir).collect()}
    raw = scan_table(spark, small_dir, "raw_qualifications")
    dates = [d for d, _ in batch_calendar(raw)]
    assert len([k for k in report if k[0] == "raw_qualifications"]) == 8 * len(dates)

    def plain(rows, column):
        values = [(r[column] or "").strip(" ") for r in rows]
        known = [v for v in values if v.upper() not in ("", "NULL", "NIL", "N/A")]
        scores = [float(v) for v in known] if column == "gpa" else []
        return len(rows), len(rows) - len(known), len(set(known)), median(scores) if scores else None

    for column in ("gpa", "qualification_type", "qualification_id"):
        earlier = []
        for date in dates:
            through = [r for r in rows_through(raw, date).collect()]
            batch = [r for r in through if r["load_ts"].date() == date]
            got = report["raw_qualifications", column, date]
            for found, expected in ((got[:4], plain(batch, column)), (got[4:], plain(earlier, column))):
                assert found[:2] == expected[:2] and found[2] == pytest.approx(expected[2], rel=0.1)
                assert (found[3] is None) == (expected[3] is None)
                assert found[3] is None or found[3] == pytest.approx(expected[3], abs=0.5)
            earlier = through


def test_exports_hold_their_tables(spark, small_dir):
    tables = {"dim_course": jobs.dim_course(spark, small_dir)}
    paths = export_tables(tables, scratch_path(spark, "export"))
    assert [r["matches"] for r in audit_exports(spark, tables, paths).collect()] == [True]
    fewer = {"dim_course": tables["dim_course"].limit(3)}
    assert [r["matches"] for r in audit_exports(spark, fewer, paths).collect()] == [False]
