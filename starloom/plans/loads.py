"""Scheduled loads into a versioned warehouse.

A load lands one batch of extracts, rebuilds every table against the stored
state, checks the declared constraints of what it wrote and publishes all
tables together (see ``starloom.sources.store``). A load is labelled with its
load time; running a published load again does nothing, so a restarted
schedule never applies one twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import as_load_time
from starloom.operators import TableRules, not_yet_seen, run_checks
from starloom.plans import applicants, courses, mart, preferences, qualifications, quality, staging
from starloom.session import RunTables, materialize
from starloom.sources.landing import append_raw, load_label
from starloom.sources.schemas import DIM_APPLICANT, RAW_SCHEMAS
from starloom.sources.store import Warehouse
from starloom.sources.tables import rows_on, rows_through

WAREHOUSE_TABLES = (
    "dim_course",
    "dim_applicant",
    "reject_qualifications",
    "dim_qualification",
    "fact_preference",
    "accepted_offers",
)

# Declared rules checked before a load publishes its tables.
TABLE_RULES = {
    "dim_applicant": TableRules(
        not_null=("applicant_sk", "applicant_id", "valid_from", "is_current"), unique=(("applicant_sk",),)
    ),
    "dim_course": TableRules(not_null=("course_sk", "course_code"), unique=(("course_sk",), ("course_code",))),
    "dim_qualification": TableRules(
        not_null=("qualification_sk", "qualification_id", "applicant_id"),
        unique=(("qualification_sk",), ("qualification_id",)),
    ),
    "fact_preference": TableRules(
        not_null=("preference_id", "applicant_id", "applicant_sk", "course_code", "course_sk"),
        foreign=(("applicant_sk", "dim_applicant", "applicant_sk"), ("course_sk", "dim_course", "course_sk")),
    ),
    "reject_qualifications": TableRules(not_null=("reject_reason",)),
}


# -- landing --------------------------------------------------------------------------


def land_batch(wh: Warehouse, name: str, rows: DataFrame, load_time: dt.datetime) -> None:
    """Append one load's rows to a landing table; landing the same load again replaces them."""
    append_raw(rows.select(*RAW_SCHEMAS[name].fieldNames()), f"{wh.root}/landing", name, load_time)


def read_landing(wh: Warehouse, name: str) -> DataFrame:
    """Every landed batch of a landing table (append-only history)."""
    return wh.spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{wh.root}/landing/{name}/*/")


# -- one load of the whole warehouse ---------------------------------------------------------


def plan_load(
    raws: dict[str, DataFrame], prior: dict[str, DataFrame | None], load_time: dt.datetime
) -> dict[str, DataFrame]:
    """Next version of every warehouse table from all landed history and the stored state."""
    staged_a = staging.stage_applicants(raws["raw_applicants"])
    staged_q = staging.stage_qualifications(raws["raw_qualifications"])
    latest = applicants.latest_rows(staged_a)
    prior_dim = prior.get("dim_applicant")

    # Each dimension is written once: the fact, the mart and the published table all read it.
    def build_courses():
        staged = staging.stage_courses(raws["raw_courses"])
        return materialize(courses.upsert_courses(prior.get("dim_course"), staged, load_time), "course-dim")

    def build_applicants():
        if prior_dim is None:
            return applicants.full_load(latest, load_time)
        return materialize(applicants.merge_applicants(prior_dim, latest, load_time), "applicant-dim")

    def build_qualifications():
        dim = qualifications.upsert_qualifications(prior.get("dim_qualification"), staged_q, staged_a, load_time)
        return materialize(dim, "qualification-dim")

    # The three dimensions are independent; their key assignments run side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        running = [pool.submit(f) for f in (build_courses, build_applicants, build_qualifications)]
        dim_course, dim_applicant, dim_q = (r.result() for r in running)
    prior_rejects = prior.get("reject_qualifications")
    new_rejects = qualifications.reject_qualifications(staged_q, staged_a, raws["raw_qualifications"], load_time, prior_rejects)
    rejects = new_rejects if prior_rejects is None else prior_rejects.unionByName(new_rejects)
    # Written once: the mart and the published table both read the finished fact.
    fact = materialize(preferences.fact_preference(raws["raw_preferences"], dim_applicant, dim_course, load_time), "fact")
    offers = mart.accepted_offers(dim_applicant, fact, dim_course, dim_q, load_time)
    return {
        "dim_course": dim_course,
        "dim_applicant": dim_applicant,
        "reject_qualifications": rejects,
        "dim_qualification": dim_q,
        "fact_preference": fact,
        "accepted_offers": offers,
    }


def _prior(wh: Warehouse) -> dict[str, DataFrame | None]:
    return wh.read_all()


def run_load(
    wh: Warehouse,
    batch: dict[str, DataFrame],
    load_time: dt.datetime | str,
    before_publish: Callable[[str], None] | None = None,
) -> bool:
    """Land ``batch`` (landing table name to its rows) and publish the next warehouse version.

    Returns False, doing nothing, when the load of this time was already
    published. Several loads on one day are separate loads.
    """
    load_time = as_load_time(load_time)
    label = load_label(load_time)
    if label in wh.published_labels():
        return False
    for name, rows in batch.items():
        land_batch(wh, name, rows, load_time)
    raws = {name: read_landing(wh, name) for name in RAW_SCHEMAS}
    tables = plan_load(raws, _prior(wh), load_time)
    wh.publish(tables, label=label, load_time=load_time, rules=TABLE_RULES, before_publish=before_publish)
    return True


def declare_tables(wh: Warehouse) -> None:
    """Publish empty versions of warehouse tables that do not exist yet (a no-op otherwise)."""
    wh.declare(list(WAREHOUSE_TABLES))


def load_schedule(
    wh: Warehouse,
    landed: dict[str, DataFrame],
    calendar: list[tuple[dt.date, dt.datetime]],
    after_load: Callable[[dt.date, dict[str, DataFrame]], None] | None = None,
) -> None:
    """Run one load per ``(batch date, T)`` in order, landing each table's rows of that date."""
    declare_tables(wh)
    for date, load_time in calendar:
        batch = {name: rows_on(df, date) for name, df in landed.items()}
        run_load(wh, batch, load_time)
        if after_load is not None:
            after_load(date, _prior(wh))


# -- applicant history loaded batch by batch -------------------------------------------------


def replay_applicant_history(raw_applicants: DataFrame, calendar: list[tuple[dt.date, dt.datetime]]) -> DataFrame:
    """The applicant dimension after one load per batch, in batch order.

    Each load reads only its batch's rows (see ``applicants.load_batch``) and
    writes its state out, so neither what a load exchanges nor the plan grows
    with the number of loads.
    """
    versions = latest = None
    top = 0
    store = RunTables(raw_applicants.sparkSession)
    for date, load_time in calendar:
        versions, latest, top = applicants.load_batch(
            versions, latest, rows_on(raw_applicants, date), load_time, top, store
        )
    if versions is None:
        return raw_applicants.sparkSession.createDataFrame([], DIM_APPLICANT)
    return applicants.stored_versions(versions)


# -- quarantine accumulated over loads ------------------------------------------------------


def replay_rejects(
    raw_qualifications: DataFrame, raw_applicants: DataFrame, calendar: list[tuple[dt.date, dt.datetime]]
) -> DataFrame:
    """The quarantine after one load per batch: each load appends orphans not yet quarantined.

    Only the batch's own qualification rows can add rejects: an earlier row
    either was quarantined (its id is now skipped) or had a known applicant,
    and known applicants never disappear. So each load reads its batch, the
    known applicant ids (kept as state and grown by each batch) and the
    quarantine so far; the newest landed file of a new orphan id is in the
    batch itself.
    """
    quarantine: DataFrame | None = None
    known: DataFrame | None = None
    for date, load_time in calendar:
        batch_q = rows_on(raw_qualifications, date)
        new_ids = qualifications.applicant_keys(staging.stage_applicants(rows_on(raw_applicants, date)))
        known = materialize(new_ids if known is None else known.unionByName(new_ids).distinct(), "known-applicants")
        new = qualifications.reject_qualifications(
            staging.stage_qualifications(batch_q), known, batch_q, load_time, quarantine
        )
        quarantine = new if quarantine is None else quarantine.unionByName(new)
        quarantine = materialize(quarantine, "quarantine")
    return quarantine


# -- the fact maintained from new rows only ---------------------------------------------------


def incremental_fact(
    raw_preferences: DataFrame,
    raw_applicants: DataFrame,
    raw_courses: DataFrame,
    calendar: list[tuple[dt.date, dt.datetime]],
) -> DataFrame:
    """The fact after one load per batch, each reading only its batch of preferences.

    The stored state is the best preference of every business key and batch
    (resolved or still waiting for their applicant or course). Each load adds
    its own and leaves earlier files alone; of several rows of one key, the one
    with the smallest preference id counts wherever the state is read. Keys are
    resolved against the dimensions after the same load, so rows waiting for
    an applicant or course appear once it arrives.
    """
    store = RunTables(raw_applicants.sparkSession)
    dim_course: DataFrame | None = None
    versions = latest = None
    top = 0
    fact: DataFrame | None = None
    for date, load_time in calendar:
        batch_prefs = preferences.typed_preferences(rows_on(raw_preferences, date)).select(*preferences.DEDUP_COLUMNS)
        pending, _ = store.add(preferences.best_preferences(batch_prefs), "pending_preferences")
        versions, latest, top = applicants.load_batch(
            versions, latest, rows_on(raw_applicants, date), load_time, top, store
        )
        staged_courses = staging.stage_courses(rows_on(raw_courses, date))
        dim_course = materialize(courses.upsert_courses(dim_course, staged_courses, load_time), "course-dim")
        dim = applicants.stored_versions(versions)
        fact = preferences.build_fact(preferences.resolvable_preferences(pending), dim, dim_course, load_time)
    return fact


# -- check log ---------------------------------------------------------------------------------


def check_log(
    landed: dict[str, DataFrame], calendar: list[tuple[dt.date, dt.datetime]], log_root: str
) -> DataFrame:
    """Append the thirteen-check report after every load to a log; return the whole log.

    The warehouse after load k holds the applicant and course dimensions
    loaded batch by batch, the qualification dimension built from batches
    1..k (a qualification takes its applicant from its earliest row whose
    applicant is known by then),
    the deduplicated preferences kept as state and grown by each batch, and
    the fact and mart rebuilt from them; stored surrogate keys never change. The log is appended
    even when checks fail, and earlier entries are never rewritten. Tables are
    written once and never changed, so the next load begins while the last one
    is checked; reports are appended one at a time, in the order of the loads.
    """
    spark = landed["raw_applicants"].sparkSession
    versions = latest = None
    top = 0
    dim_course: DataFrame | None = None
    store = RunTables(spark)

    def load_applicants(date: dt.date, load_time: dt.datetime) -> tuple[DataFrame, DataFrame, int, DataFrame]:
        loaded = applicants.load_batch(versions, latest, rows_on(landed["raw_applicants"], date), load_time, top, store)
        return *loaded, materialize(applicants.stored_versions(loaded[0]), "applicant-dim")

    def load_courses(date: dt.date, load_time: dt.datetime) -> DataFrame:
        staged = staging.stage_courses(rows_on(landed["raw_courses"], date))
        return materialize(courses.upsert_courses(dim_course, staged, load_time), "course-dim")

    def build_qualifications(date: dt.date, load_time: dt.datetime) -> DataFrame:
        staged_a = staging.stage_applicants(rows_through(landed["raw_applicants"], date))
        staged_q = staging.stage_qualifications(rows_through(landed["raw_qualifications"], date))
        return materialize(qualifications.upsert_qualifications(None, staged_q, staged_a, load_time), "qual-dim")

    def load_preferences(date: dt.date) -> DataFrame:
        typed = preferences.typed_preferences(rows_on(landed["raw_preferences"], date)).select(*preferences.DEDUP_COLUMNS)
        return store.add(preferences.best_preferences(typed), "pending_preferences")[0]

    def append_report(date: dt.date, *tables: DataFrame) -> None:
        report = run_checks(quality.warehouse_checks(*tables))
        entry = report.select(F.lit(date).alias("batch_date"), "check", "severity", "violations", "status")
        entry.coalesce(1).write.mode("append").parquet(log_root)

    with ThreadPoolExecutor(max_workers=4) as pool, ThreadPoolExecutor(max_workers=1) as log:
        appended: Future | None = None
        for date, load_time in calendar:
            qual_dim = pool.submit(build_qualifications, date, load_time)
            loading = pool.submit(load_applicants, date, load_time)
            pending = pool.submit(load_preferences, date)
            dim_course = pool.submit(load_courses, date, load_time).result()
            versions, latest, top, dim = loading.result()
            # The fact needs no qualifications, so it does not wait for them.
            best = preferences.resolvable_preferences(pending.result())
            fact = materialize(preferences.build_fact(best, dim, dim_course, load_time), "fact")
            dim_q = qual_dim.result()
            offers = materialize(mart.accepted_offers(dim, fact, dim_course, dim_q, load_time), "mart")
            if appended is not None:
                appended.result()
            appended = log.submit(append_report, date, dim, fact, dim_course, dim_q, offers)
        if appended is not None:
            appended.result()
    return spark.read.parquet(log_root)


def table_sizes(wh: Warehouse) -> DataFrame:
    """Row count of every published table, one row per table."""
    m = wh.latest()
    parts = [
        wh.read_path(name, path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in m["tables"].items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def skip_known(new: DataFrame, existing: DataFrame | None, key: list[str]) -> DataFrame:
    """Rows of ``new`` whose key is not stored yet (append-once semantics)."""
    return new if existing is None else not_yet_seen(new, existing, key)


def export_all(wh: Warehouse, out_root: str) -> dict[str, str]:
    """Export the published warehouse tables, one folder of CSV files with header per table."""
    from starloom.sources.export import export_tables

    m = wh.latest()
    tables = {name: wh.read_path(name, m["tables"][name]) for name in WAREHOUSE_TABLES if name in m["tables"]}
    return export_tables(tables, out_root)
