"""Scheduled loads, landing, export and publication, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import as_multiset
from starloom.functions.casts import try_iso_date
from starloom.plans import jobs, loads
from starloom.plans.applicants import LATEST_ORDER, applicants_as_of
from starloom.plans.build import WarehouseBuild
from starloom.session import materialize, scratch_path
from starloom.sources.export import as_export_text, export_csv, read_export
from starloom.sources.schemas import DIM_APPLICANT
from starloom.sources.store import Warehouse
from starloom.sources.tables import batch_calendar, rows_on, rows_through, scan_table
from starloom.streaming.applicants import merge_batch

TRACKED = ["first_name", "last_name", "date_of_birth", "email", "phone", "state", "postcode"]
ATTRS = ["applicant_id", *TRACKED, "created_date"]


def _latest(staged: pd.DataFrame) -> pd.DataFrame:
    """Newest row per applicant, by the same order as the job, in plain pandas."""
    rows = staged.copy()
    keys, ascending, na = [], [], []
    for s in LATEST_ORDER:
        keys.append(s.expr)
        ascending.append(not s.descending)
        na.append("first" if s.nulls_first else "last")
    for k, a, n in reversed(list(zip(keys, ascending, na))):
        rows = rows.sort_values(k, ascending=a, na_position=n, kind="mergesort")
    return rows.groupby("applicant_id", sort=False, dropna=False).head(1)


def _same(a, b) -> bool:
    return (pd.isna(a) and pd.isna(b)) or (not pd.isna(a) and not pd.isna(b) and a == b)


def brute_force_replay(staged: pd.DataFrame, calendar) -> list[tuple]:
    """Replay loads with dictionaries: one merge per batch over all rows landed so far."""
    current: dict[int, dict] = {}
    versions: list[dict] = []
    for date, load_time in calendar:
        upto = staged[staged["load_ts"] < pd.Timestamp(date + dt.timedelta(days=1))]
        for row in _latest(upto).to_dict("records"):
            cur = current.get(row["applicant_id"])
            if cur is not None and all(_same(cur[c], row[c]) for c in TRACKED):
                continue
            if cur is not None:
                cur["valid_to"] = row["updated_date"]
                cur["is_current"] = False
            new = {c: row[c] for c in ATTRS}
            new.update(valid_from=row["updated_date"], valid_to=None, is_current=True, load_ts=load_time)
            versions.append(new)
            current[row["applicant_id"]] = new
    cols = [*ATTRS, "valid_from", "valid_to", "is_current", "load_ts"]
    return [tuple(_plain(v[c]) for c in cols) for v in versions]


def _plain(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(df, cols):
    return as_multiset(tuple(r[c] for c in cols) for r in df.collect())


def test_replay_matches_brute_force(spark, small_dir):
    out = jobs.replay_batches(spark, small_dir)
    raw = scan_table(spark, small_dir, "raw_applicants")
    staged = jobs.stage_applicants(spark, small_dir).toPandas()
    expected = brute_force_replay(staged, batch_calendar(raw))
    cols = [*ATTRS, "valid_from", "valid_to", "is_current", "load_ts"]
    assert _rows(out, cols) == as_multiset(expected)
    assert out.select("applicant_sk").distinct().count() == out.count()


def test_incremental_fact_equals_full_rebuild(spark, small_dir):
    inc = jobs.incremental_fact_load(spark, small_dir)
    full = jobs.fact_preference(spark, small_dir)
    cols = [c for c in full.columns if c not in ("applicant_sk", "course_sk", "load_ts")]
    assert _rows(inc, cols) == _rows(full, cols)
    replay = jobs.replay_batches(spark, small_dir).where("is_current")
    dangling = inc.join(replay, ["applicant_id", "applicant_sk"], "left_anti").count()
    assert dangling == 0


def test_initial_load_is_the_mart_of_batch_one(spark, small_dir):
    landed = {n: scan_table(spark, small_dir, n) for n in ("raw_applicants", "raw_courses", "raw_qualifications", "raw_preferences")}
    date, load_time = batch_calendar(*landed.values())[0]
    first = {n: rows_on(df, date) for n, df in landed.items()}
    expected = WarehouseBuild(first["raw_applicants"], first["raw_courses"], first["raw_qualifications"],
                              first["raw_preferences"], load_time).accepted_offers
    got = jobs.initial_load(spark, small_dir)
    assert _rows(got, got.columns) == _rows(expected, got.columns)


def test_update_load_gives_at_most_two_versions(spark, small_dir):
    dim = jobs.update_load(spark, small_dir)
    most = dim.groupBy("applicant_id").count().agg(F.max("count")).first()[0]
    assert most <= 2
    raw = scan_table(spark, small_dir, "raw_applicants")
    calendar = batch_calendar(raw)[:2]
    replay = loads.replay_applicant_history(raw, calendar)
    cols = [c for c in DIM_APPLICANT.fieldNames() if c != "applicant_sk"]
    assert _rows(dim, cols) == _rows(replay, cols)


def test_backfill_sizes(spark, small_dir):
    sizes = {r["table_name"]: r["row_count"] for r in jobs.backfill_warehouse(spark, small_dir).collect()}
    b = WarehouseBuild.from_landed(jobs.LandedData(spark, small_dir))
    assert sizes == {name: df.count() for name, df in b.tables().items()}


def test_check_log_has_every_check_per_batch(spark, small_dir):
    log = jobs.append_check_log(spark, small_dir)
    raws = [scan_table(spark, small_dir, n) for n in ("raw_applicants", "raw_courses", "raw_qualifications", "raw_preferences")]
    batches = len(batch_calendar(*raws))
    assert log.count() == 13 * batches
    assert log.select("batch_date", "check").distinct().count() == 13 * batches
    last = log.agg(F.max("batch_date")).first()[0]
    final = {r["check"]: r["violations"] for r in log.where(F.col("batch_date") == F.lit(last)).collect()}
    from starloom.plans import quality

    full = WarehouseBuild.from_landed(jobs.LandedData(spark, small_dir))
    assert final["check_accepted_was_offered"] == quality.check_accepted_was_offered(full.fact_preference).count()
    assert final["check_business_key"] == quality.check_business_key(full.fact_preference).count()
    assert final["check_code_format"] == quality.check_code_format(full.dim_course).count()
    assert final["check_offer_below_cutoff"] == quality.check_offer_below_cutoff(
        full.fact_preference, full.dim_course, full.dim_qualification
    ).count()


def test_replay_rejects_keep_first_reject_time(spark, small_dir):
    rejects = jobs.replay_rejects(spark, small_dir)
    single = jobs.reject_qualifications(spark, small_dir)
    assert rejects.select("qualification_id").distinct().count() >= single.select("qualification_id").distinct().count()
    assert rejects.where(F.col("reject_ts") == F.lit(dt.datetime(2026, 1, 1))).count() == 0


def test_export_round_trip(spark, small_dir):
    dim = jobs.dim_course(spark, small_dir)
    path = export_csv(dim, scratch_path(spark, "export-test"))
    back = read_export(spark, path, dim.columns)
    assert _rows(back, dim.columns) == _rows(as_export_text(dim), dim.columns)
    assert back.where(F.col("load_ts") != F.lit("2026-01-01 00:00:00")).count() == 0


def test_export_formats(spark):
    df = spark.createDataFrame(
        [(True, None, "", 'a "q", b\nc', dt.datetime(2025, 1, 2, 3, 4, 5, 120000), dt.date(2025, 1, 2))],
        "b boolean, n string, e string, t string, ts timestamp_ntz, d date",
    )
    row = as_export_text(df).first()
    assert tuple(row) == ("t", None, "", 'a "q", b\nc', "2025-01-02 03:04:05.12", "2025-01-02")
    path = export_csv(df, scratch_path(spark, "export-formats"))
    assert tuple(read_export(spark, path, df.columns).first()) == tuple(row)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_interrupted_publication_leaves_previous_version(spark):
    wh = Warehouse(spark, scratch_path(spark, "store-test"))
    one = spark.createDataFrame([(1,)], "x int")
    wh.publish({"a": one, "b": one}, label="first")
    before = wh.latest()

    def stop(name):
        if name == "a":
            raise RuntimeError("stopped")

    two = spark.createDataFrame([(2,)], "x int")
    with pytest.raises(RuntimeError):
        wh.publish({"a": two, "b": two}, label="second", before_publish=stop)
    assert wh.latest() == before
    assert [r["x"] for r in wh.read("a").collect()] == [1]
    wh.publish({"a": two, "b": two}, label="second")
    assert [r["x"] for r in wh.read("b").collect()] == [2]
    assert wh.published_labels() == {"first", "second"}


def test_rows_through_uses_pushed_down_range(spark, small_dir):
    raw = scan_table(spark, small_dir, "raw_applicants")
    plan = rows_through(raw, dt.date(2025, 1, 10))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "LessThan(load_ts" in plan


def _rejects_from_all_history(raw_q, raw_a, calendar):
    """Quarantine replay that re-stages every landed row at every load (the direct reading of the rules)."""
    from starloom.plans import qualifications, staging

    quarantine = None
    for date, load_time in calendar:
        staged_q = staging.stage_qualifications(rows_through(raw_q, date))
        staged_a = staging.stage_applicants(rows_through(raw_a, date))
        new = qualifications.reject_qualifications(staged_q, staged_a, rows_through(raw_q, date), load_time, quarantine)
        quarantine = new if quarantine is None else quarantine.unionByName(new)
        quarantine = materialize(quarantine, "test-quarantine")
    return quarantine


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_rejects_equals_all_history_replay(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    raw_q = scan_table(spark, source, "raw_qualifications")
    raw_a = scan_table(spark, source, "raw_applicants")
    calendar = batch_calendar(raw_q, raw_a)
    got = jobs.replay_rejects(spark, source)
    expected = _rejects_from_all_history(raw_q, raw_a, calendar)
    assert _rows(got, got.columns) == _rows(expected, got.columns)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merging_the_same_history_again_changes_nothing(spark, data_root, folder):
    from starloom.plans import applicants

    source = f"{data_root}/{folder}"
    history = scan_table(spark, source, "applicant_history")
    latest = applicants.latest_applicant_rows(scan_table(spark, source, "raw_applicants"))
    once = materialize(applicants.merge_applicants(history, latest, dt.datetime(2026, 1, 1)), "merge-once")
    twice = applicants.merge_applicants(once, latest, dt.datetime(2026, 2, 1))
    assert _rows(twice, twice.columns) == _rows(once, once.columns)
    current = once.where("is_current AND applicant_id IS NOT NULL").groupBy("applicant_id").count()
    changed = applicants.applicant_changes(latest, history).select("applicant_id")
    assert current.join(changed, "applicant_id").where("count > 1").count() == 0


def test_batch_split_over_two_merges_loses_nothing(spark, small_dir):
    raw = scan_table(spark, small_dir, "raw_applicants").where("load_ts < '2025-01-11'")
    halves = [raw.where(F.pmod(F.xxhash64("applicant_id"), F.lit(2)) == k) for k in (0, 1)]
    wh = Warehouse(spark, scratch_path(spark, "split-batch"))
    for rows in (halves[0], halves[1], halves[0]):
        merge_batch(wh, rows, dt.datetime(2025, 1, 10, 2))
    expected = raw.where("applicant_id IS NOT NULL").select(F.trim("applicant_id").cast("long")).distinct().count()
    assert wh.read("dim_applicant").count() == expected


def test_unfinished_manifest_blocks_no_later_load(spark):
    wh = Warehouse(spark, scratch_path(spark, "half-manifest"))
    wh.publish({"a": spark.createDataFrame([(1,)], "x int")})
    spark.createDataFrame([], "x int").write.json(f"{wh.root}/_manifests/0000000001")
    wh.publish({"a": spark.createDataFrame([(2,)], "x int")})
    assert [r["x"] for r in wh.read("a").collect()] == [2]


def test_exported_times_do_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:30:00.12' AS t, TIMESTAMP_NTZ '2025-03-09 02:30:00' AS u")
        assert tuple(as_export_text(df).first()) == ("2025-03-09 02:30:00.12", "2025-03-09 02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_date_followed_by_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2025-03-05\n",), ("2025-03-05",)], "d string")
    assert [r[0] for r in df.select(try_iso_date("d")).collect()] == [None, dt.date(2025, 3, 5)]


def test_version_valid_on_a_day(spark):
    day = dt.date
    rows = [
        (1, 7, day(2024, 1, 1), day(2025, 1, 1)),  # ends on the day, so the next version counts
        (2, 7, day(2025, 1, 1), None),
        (3, 8, day(2025, 1, 1), day(2025, 1, 1)),  # valid on no day
        (4, 9, day(2025, 1, 2), None),  # starts later
        (5, 5, day(2024, 5, 1), None),
        (6, 5, day(2024, 5, 1), None),
        (7, None, day(2024, 5, 1), None),
    ]
    dim = spark.createDataFrame(rows, "applicant_sk long, applicant_id long, valid_from date, valid_to date")
    assert sorted(r["applicant_sk"] for r in applicants_as_of(dim, day(2025, 1, 1)).collect()) == [2, 6]


def test_offers_count_under_the_state_of_their_day(spark, small_dir):
    fact = jobs.fact_preference(spark, small_dir).where("offer_status = 'Offered' AND offer_date IS NOT NULL").toPandas()
    history = jobs.replay_batches(spark, small_dir).toPandas()
    versions = {k: rows.to_dict("records") for k, rows in history.groupby("applicant_id")}
    expected = {}
    for offer in fact.to_dict("records"):
        own = versions[offer["applicant_id"]]
        then = [v["state"] for v in own if v["valid_from"] <= offer["offer_date"] and not (v["valid_to"] and v["valid_to"] <= offer["offer_date"])]
        key = (offer["application_year"], then[0] if then else None, next(v["state"] for v in own if v["is_current"]))
        offers, accepted = expected.get(key, (0, 0))
        expected[key] = (offers + 1, accepted + (offer["response"] == "Accepted"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.offers_by_state_at_offer(spark, small_dir).collect()} == expected
