"""Jobs over a folder of landed tables, each returning one DataFrame.

Every job takes a Spark session and the folder holding the landing tables
(``raw_applicants``, ``raw_courses``, ``raw_qualifications``,
``raw_preferences``) and the stored ``applicant_history``, each as
``<name>.parquet``. Jobs that build warehouse tables stamp them with
``load_time`` (by default a fixed time, so reruns agree).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import as_load_time
from starloom.operators import current_rows
from starloom.plans import applicants, courses, drift, forecast, history, loads, offer_round, quality, scheduled, staging
from starloom.plans import mart as mart_plans
from starloom.plans.build import DEFAULT_LOAD_TIME, LandedData, WarehouseBuild
from starloom.plans.reconcile import reconcile_landed_rows as count_outcomes
from starloom.session import materialize, scratch_path
from starloom.sources.export import export_tables, read_export
from starloom.sources.schemas import DIM_COURSE
from starloom.sources.store import Warehouse
from starloom.sources.tables import batch_calendar, rows_on


def _build(spark: SparkSession, source_dir: str, load_time: dt.datetime | str) -> WarehouseBuild:
    return WarehouseBuild.from_landed(LandedData(spark, source_dir), load_time)


def _full_build(spark: SparkSession, source_dir: str, load_time: dt.datetime | str) -> WarehouseBuild:
    return _build(spark, source_dir, load_time).prepare()


def _fact_build(spark: SparkSession, source_dir: str) -> WarehouseBuild:
    """A build whose applicant and course dimensions are made side by side (all the fact needs)."""
    return _build(spark, source_dir, DEFAULT_LOAD_TIME).prepare(("dim_course", "dim_applicant"))


# -- applicants -------------------------------------------------------------------


def stage_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed applicant row with a non-NULL id, cleaned and typed."""
    return staging.stage_applicants(LandedData(spark, source_dir).raw_applicants)


def latest_applicant_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest cleaned row per applicant across all landed history."""
    return applicants.latest_applicant_rows(LandedData(spark, source_dir).raw_applicants)


def dim_applicant_full_load(spark: SparkSession, source_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The Type 2 applicant dimension built from all history into an empty table."""
    return _build(spark, source_dir, load_time).dim_applicant


def applicant_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged applicants that are new or changed against the stored dimension's current rows."""
    landed = LandedData(spark, source_dir)
    return applicants.applicant_changes(applicants.latest_applicant_rows(landed.raw_applicants), landed.applicant_history)


def close_changed_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored applicant versions after closing the current versions of changed applicants."""
    landed = LandedData(spark, source_dir)
    changes = applicants.applicant_changes(applicants.latest_applicant_rows(landed.raw_applicants), landed.applicant_history)
    return applicants.close_changed_versions(landed.applicant_history, changes)


def assign_applicant_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys for new applicant versions, above every stored key, in id order."""
    landed = LandedData(spark, source_dir)
    changes = applicants.applicant_changes(applicants.latest_applicant_rows(landed.raw_applicants), landed.applicant_history)
    return applicants.assign_applicant_keys(changes, landed.applicant_history)


def open_new_versions(spark: SparkSession, source_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """New current versions for new and changed applicants."""
    landed = LandedData(spark, source_dir)
    changes = applicants.applicant_changes(applicants.latest_applicant_rows(landed.raw_applicants), landed.applicant_history)
    return applicants.open_new_versions(changes, landed.applicant_history, load_time)


def dim_applicant_merge(spark: SparkSession, source_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The stored dimension merged with all landed history: closed and new versions together."""
    landed = LandedData(spark, source_dir)
    latest = applicants.latest_applicant_rows(landed.raw_applicants)
    return applicants.merge_applicants(landed.applicant_history, latest, load_time)


def applicant_as_of(spark: SparkSession, source_dir: str, date: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Each applicant as known on ``date``: a point-in-time lookup over the stored versions."""
    return applicants.applicants_as_of(LandedData(spark, source_dir).applicant_history, date)


def current_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current versions of the stored applicant dimension."""
    return current_rows(LandedData(spark, source_dir).applicant_history)


# -- dimension checks on the stored applicant history -----------------------------------


def check_one_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applicants with more than one current stored version."""
    return quality.check_one_current(LandedData(spark, source_dir).applicant_history)


def check_closed_has_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed stored versions without an end date."""
    return quality.check_closed_has_end(LandedData(spark, source_dir).applicant_history)


def check_current_is_open(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stored versions with an end date."""
    return quality.check_current_is_open(LandedData(spark, source_dir).applicant_history)


def check_keys_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored versions missing their natural or surrogate key."""
    return quality.check_keys_not_null(LandedData(spark, source_dir).applicant_history)


def check_versions_contiguous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored versions whose end does not meet the next version's start."""
    return quality.check_versions_contiguous(LandedData(spark, source_dir).applicant_history)


def constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per declared rule of the stored applicant dimension."""
    return quality.applicant_constraint_report(LandedData(spark, source_dir).applicant_history)


# -- courses and qualifications -----------------------------------------------------------


def stage_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed course row with a non-NULL code, cleaned and typed."""
    return staging.stage_courses(LandedData(spark, source_dir).raw_courses)


def dim_course(spark: SparkSession, source_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The Type 1 course dimension from all landed course history."""
    return _build(spark, source_dir, load_time).dim_course


def raw_course_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course codes landed more than once."""
    return courses.raw_course_repeats(LandedData(spark, source_dir).raw_courses)


def stage_qualifications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed qualification row with an id, cleaned and typed."""
    return staging.stage_qualifications(LandedData(spark, source_dir).raw_qualifications)


def dim_qualification(spark: SparkSession, source_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The Type 1 qualification dimension of qualifications whose applicant exists."""
    return _build(spark, source_dir, load_time).dim_qualification


def reject_qualifications(spark: SparkSession, source_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Qualifications quarantined because their applicant does not exist."""
    return _build(spark, source_dir, load_time).reject_qualifications


def validate_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed values that staging's strict casts cannot convert."""
    return staging.validate_casts(LandedData(spark, source_dir).raws())


def reconcile_landed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows per table, batch and outcome: loaded, superseded, orphan or no_key."""
    return count_outcomes(LandedData(spark, source_dir).raws())


# -- preferences and the mart --------------------------------------------------------------


def dedup_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """One landed preference per applicant, course and year."""
    return _build(spark, source_dir, DEFAULT_LOAD_TIME).dedup_preferences


def fact_preference(spark: SparkSession, source_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The preference fact rebuilt in full."""
    return _full_build(spark, source_dir, load_time).fact_preference


def preference_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated preferences the fact drops, with the reason."""
    return _build(spark, source_dir, DEFAULT_LOAD_TIME).preference_orphans


def accepted_course_per_applicant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each applicant's accepted course."""
    b = _fact_build(spark, source_dir)
    return mart_plans.accepted_course_per_applicant(b.fact_preference, b.dim_course)


def top_qualification_per_applicant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each applicant's highest-level qualification."""
    return mart_plans.top_qualification_per_applicant(_build(spark, source_dir, DEFAULT_LOAD_TIME).dim_qualification)


def best_atar_per_applicant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each applicant's best ATAR."""
    return mart_plans.best_atar_per_applicant(_build(spark, source_dir, DEFAULT_LOAD_TIME).dim_qualification)


def accepted_offers(spark: SparkSession, source_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The accepted-offers mart."""
    return _full_build(spark, source_dir, load_time).accepted_offers


# -- checks on the built fact and mart ----------------------------------------------------------


def check_business_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys repeated in the built fact."""
    return quality.check_business_key(_fact_build(spark, source_dir).fact_preference)


def check_applicant_fk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose applicant key matches no version."""
    b = _fact_build(spark, source_dir)
    return quality.check_applicant_fk(b.fact_preference, b.dim_applicant)


def check_course_fk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose course key matches no course."""
    b = _fact_build(spark, source_dir)
    return quality.check_course_fk(b.fact_preference, b.dim_course)


def check_accepted_was_offered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted preferences that were not offered."""
    return quality.check_accepted_was_offered(_fact_build(spark, source_dir).fact_preference)


def check_code_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course codes breaking the code format."""
    return quality.check_code_format(_build(spark, source_dir, DEFAULT_LOAD_TIME).dim_course)


def check_offer_below_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warning: offers below the course cutoff."""
    b = _full_build(spark, source_dir, DEFAULT_LOAD_TIME)
    return quality.check_offer_below_cutoff(b.fact_preference, b.dim_course, b.dim_qualification)


def check_mart_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applicants repeated in the mart."""
    return quality.check_mart_grain(_full_build(spark, source_dir, DEFAULT_LOAD_TIME).accepted_offers)


def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart size against the number of current applicants."""
    b = _full_build(spark, source_dir, DEFAULT_LOAD_TIME)
    return quality.check_row_counts(b.accepted_offers, b.dim_applicant)


def check_accepted_in_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted preferences whose applicant has no course in the mart."""
    b = _full_build(spark, source_dir, DEFAULT_LOAD_TIME)
    return quality.check_accepted_in_mart(b.fact_preference, b.accepted_offers)


def run_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The thirteen-check report: dimension checks on the stored history, the rest on a fresh build.

    The report itself never raises; pass it to ``raise_on_failure`` to stop a
    job on any error-level failure once the whole report is computed.
    """
    landed = LandedData(spark, source_dir)
    b = WarehouseBuild.from_landed(landed).prepare()
    fact = materialize(b.fact_preference, "checked-fact")
    offers = materialize(
        mart_plans.accepted_offers(b.dim_applicant, fact, b.dim_course, b.dim_qualification, b.load_time), "checked-mart"
    )
    checks = quality.warehouse_checks(
        landed.applicant_history, fact, b.dim_course, b.dim_qualification, offers, fk_dim_applicant=b.dim_applicant
    )
    return quality.quality_report(checks)


# -- scheduled loads ----------------------------------------------------------------------------


def _calendar(*raws: DataFrame):
    return batch_calendar(*raws)


def _warehouse(spark: SparkSession, purpose: str):
    return Warehouse(spark, scratch_path(spark, purpose))


def initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First scheduled load into an empty warehouse; returns the published mart.

    Batch 1 is every landed row of the earliest calendar date; T is its
    largest load time.
    """
    landed = LandedData(spark, source_dir).raws()
    date, load_time = _calendar(*landed.values())[0]
    wh = _warehouse(spark, "initial-load")
    loads.declare_tables(wh)
    loads.run_load(wh, {n: rows_on(df, date) for n, df in landed.items()}, load_time)
    return wh.read("accepted_offers")


def update_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first two scheduled loads; returns the published applicant dimension after load 2."""
    landed = LandedData(spark, source_dir).raws()
    calendar = _calendar(landed["raw_applicants"])[:2]
    wh = _warehouse(spark, "update-load")
    loads.load_schedule(wh, landed, calendar)
    return wh.read("dim_applicant")


def replay_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applicant history rebuilt by loading every landed batch in turn."""
    raw = LandedData(spark, source_dir).raw_applicants
    return loads.replay_applicant_history(raw, _calendar(raw))


def replay_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The qualification quarantine accumulated over every landed batch in turn."""
    landed = LandedData(spark, source_dir)
    calendar = _calendar(landed.raw_qualifications, landed.raw_applicants)
    return loads.replay_rejects(landed.raw_qualifications, landed.raw_applicants, calendar)


def backfill_warehouse(spark: SparkSession, source_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """All six tables rebuilt from all landed history as one load, published together; their sizes."""
    landed = LandedData(spark, source_dir).raws()
    wh = _warehouse(spark, "backfill")
    tables = loads.plan_load(landed, {}, as_load_time(load_time))
    wh.publish(tables, label="backfill", load_time=as_load_time(load_time), rules=loads.TABLE_RULES)
    return loads.table_sizes(wh)


def incremental_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The preference fact maintained batch by batch from newly landed rows only."""
    landed = LandedData(spark, source_dir)
    calendar = _calendar(landed.raw_preferences, landed.raw_applicants, landed.raw_courses)
    return loads.incremental_fact(landed.raw_preferences, landed.raw_applicants, landed.raw_courses, calendar)


def append_check_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The check log after every scheduled load: one row per batch and check."""
    landed = LandedData(spark, source_dir).raws()
    calendar = _calendar(*landed.values())
    return loads.check_log(landed, calendar, scratch_path(spark, "check-log"))


def incremental_dimension_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both Type 1 dimensions maintained batch by batch from newly landed rows only, one row per key of either."""
    landed = LandedData(spark, source_dir).raws()
    raws = {name: landed[name] for name in ("raw_courses", "raw_qualifications", "raw_applicants")}
    wh = _warehouse(spark, "dimension-loads")
    for date, load_time in _calendar(*raws.values()):
        scheduled.run_dimension_load(wh, {name: rows_on(df, date) for name, df in raws.items()}, load_time)

    def keyed(name: str, key: str, sk: str) -> DataFrame:
        dim = wh.read(name).drop("load_ts").withColumnsRenamed({key: "natural_key", sk: "sk"})
        return dim.withColumn("dimension", F.lit(name))

    both = keyed("dim_course", "course_code", "course_sk").unionByName(
        keyed("dim_qualification", "qualification_id", "qualification_sk"), allowMissingColumns=True
    )
    return both.select(
        "dimension", "natural_key", "sk", *staging.COURSE_VALUES, "applicant_id",
        *(c for c in staging.QUALIFICATION_VALUES if c not in staging.COURSE_VALUES),
    )


def checked_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scheduled load in turn, each published only if its checks pass; the reports up to the first that fails."""
    landed = LandedData(spark, source_dir).raws()
    return scheduled.run_checked_loads(_warehouse(spark, "checked-loads"), landed, _calendar(*landed.values()))


def rebuild_applicant_history(spark: SparkSession, source_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Applicant history by the rows' own dates; rows without a date are published beside it as ``undated_applicants``."""
    staged = staging.stage_applicants(LandedData(spark, source_dir).raw_applicants)
    wh = _warehouse(spark, "rebuilt-history")
    tables = {"dim_applicant": history.rebuild_history(staged, as_load_time(load_time)), "undated_applicants": history.undated_rows(staged)}
    wh.publish(tables, label="rebuild", load_time=as_load_time(load_time), rules={"dim_applicant": loads.TABLE_RULES["dim_applicant"]})
    return wh.read("dim_applicant")


def mart_changes_per_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart rows that every scheduled load inserted, changed or removed, as delivered load by load."""
    landed = LandedData(spark, source_dir).raws()
    return scheduled.deliver_mart_changes(_warehouse(spark, "mart-changes"), landed, _calendar(*landed.values()))


def batch_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values, distinct values and median scores of every landed batch against all earlier ones."""
    summaries = None
    for name, raw in LandedData(spark, source_dir).raws().items():
        one = drift.summarize_batches(raw, name)
        summaries = one if summaries is None else summaries.unionByName(one)
    return drift.drift_report(materialize(summaries, "batch-summaries"))


def export_warehouse_csv(spark: SparkSession, source_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Export the six tables as CSV folders; return the course export read back as text."""
    build = _full_build(spark, source_dir, load_time)
    paths = export_tables(build.tables(), scratch_path(spark, "export"))
    return read_export(spark, paths["dim_course"], DIM_COURSE.fieldNames())


def offers_per_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preferences, offers and acceptances per course and application year."""
    b = _fact_build(spark, source_dir)
    return mart_plans.offers_per_course(b.fact_preference, b.dim_course)


def course_entry_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest, median and highest entry score of offers per course and year, against the cutoff."""
    b = _full_build(spark, source_dir, DEFAULT_LOAD_TIME)
    return mart_plans.course_entry_scores(b.fact_preference, b.dim_course, b.dim_qualification)


def offers_by_state_at_offer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offers by the applicant's state on the offer date and by their current state."""
    fact = _fact_build(spark, source_dir).fact_preference
    return mart_plans.offers_by_state_at_offer(fact, replay_batches(spark, source_dir))


def simulate_offer_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """The course each applicant would get per year if entry scores alone decided."""
    b = _full_build(spark, source_dir, DEFAULT_LOAD_TIME)
    return offer_round.simulate_offer_round(b.fact_preference, mart_plans.best_atar_per_applicant(b.dim_qualification))


def forecast_acceptances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answered and open offers with the probability that they are accepted."""
    return forecast.forecast_acceptances(_fact_build(spark, source_dir).fact_preference)
