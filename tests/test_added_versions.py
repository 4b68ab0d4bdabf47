"""Applicant loads add what their batch changes and leave every earlier file alone."""

from __future__ import annotations

import datetime as dt

from starloom.operators import mark_possible_matches
from starloom.plans.applicants import stored_versions
from starloom.plans.build import LandedData, WarehouseBuild
from starloom.plans.loads import plan_load
from starloom.plans.preferences import resolvable_preferences
from starloom.session import scratch_path
from starloom.sources.schemas import ALL_SCHEMAS, RAW_SCHEMAS
from starloom.sources.store import Warehouse
from starloom.streaming.applicants import LATEST_TABLE, merge_batch

TIMES = [dt.datetime(2025, month, 1) for month in (1, 2, 3)]


def _people(spark, states, load_time):
    """Landed applicants with a state each; made up for this test."""
    names = RAW_SCHEMAS["raw_applicants"].fieldNames()
    day = load_time.date().isoformat()
    rows = [{"applicant_id": str(k), "state": s, "updated_date": day, "load_ts": load_time} for k, s in states.items()]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS["raw_applicants"])


def _versions(wh):
    return sorted((r["applicant_id"], r["applicant_sk"], r["state"], r["is_current"]) for r in wh.read("dim_applicant").collect())


def _stored_rows(wh, name):
    """Rows in the files of every part of a table."""
    paths = [path for key, path in wh.latest()["tables"].items() if key.startswith(name)]
    return wh.spark.read.parquet(*paths).count()


def test_a_small_batch_writes_only_its_own_rows(spark):
    wh = Warehouse(spark, scratch_path(spark, "added"))
    merge_batch(wh, _people(spark, dict.fromkeys(range(500), "NSW"), TIMES[0]), TIMES[0])
    first = set(wh.latest()["tables"].values())
    merge_batch(wh, _people(spark, {7: "VIC", 8: "NSW", 900: "WA"}, TIMES[1]), TIMES[1])
    assert first <= set(wh.latest()["tables"].values())
    # Applicant 7 is closed and opened again, 900 is new, and 8 has a newer row without a change.
    assert _stored_rows(wh, "dim_applicant") == 500 + 3
    assert _stored_rows(wh, LATEST_TABLE) == 500 + 3
    expected = sorted([(k, k + 1, "NSW", k != 7) for k in range(500)] + [(7, 501, "VIC", True), (900, 502, "WA", True)])
    assert _versions(wh) == expected
    merge_batch(wh, _people(spark, {7: "VIC", 8: "NSW", 900: "WA"}, TIMES[1]), TIMES[1])
    assert _versions(wh) == expected


def test_a_dimension_stored_whole_is_added_to(spark):
    wh = Warehouse(spark, scratch_path(spark, "whole"))
    merge_batch(wh, _people(spark, {1: "NSW", 2: "NSW"}, TIMES[0]), TIMES[0])
    wh.publish({"dim_applicant": wh.read("dim_applicant")}, label="whole")
    merge_batch(wh, _people(spark, {2: "VIC"}, TIMES[1]), TIMES[1])
    assert _versions(wh) == [(1, 1, "NSW", True), (2, 2, "NSW", False), (2, 3, "VIC", True)]


def test_the_filter_keeps_every_match(spark):
    rows, keys = spark.range(5000).withColumnRenamed("id", "k"), spark.range(0, 5000, 50).withColumnRenamed("id", "k")
    for bits in (8, 25):
        marked = mark_possible_matches(rows, keys, "k", "found", bits)
        assert marked.count() == 5000
        assert marked.where("k % 50 = 0 AND NOT found").count() == 0
    assert marked.where("found").count() < 110


def test_tables_compute_the_fact_once(spark, small_dir):
    tables = WarehouseBuild.from_landed(LandedData(spark, small_dir)).tables()
    read = {path.rsplit("/", 1)[0] for path in tables["fact_preference"].inputFiles()}
    assert len(read) == 1 and read < {path.rsplit("/", 1)[0] for path in tables["accepted_offers"].inputFiles()}


def test_a_load_computes_each_dimension_once(spark, small_dir):
    raws = LandedData(spark, small_dir).raws()
    prior = {n: spark.createDataFrame([], ALL_SCHEMAS[n]) for n in ("dim_course", "dim_applicant", "dim_qualification")}
    tables = plan_load(raws, prior, TIMES[0])
    for name in prior:
        # All readers share one written copy.
        assert len({path.rsplit("/", 1)[0] for path in tables[name].inputFiles()}) == 1


def test_stored_preferences_are_exchanged_once_for_the_applicants(spark):
    pending = spark.createDataFrame([], "preference_id string, applicant_id long, course_code string, preference_order int, application_year int, offer_status string, offer_date string, response string, response_date string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        versions = stored_versions(spark.createDataFrame([], ALL_SCHEMAS["dim_applicant"]))
        joined = resolvable_preferences(pending).join(versions, ["applicant_id"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2
