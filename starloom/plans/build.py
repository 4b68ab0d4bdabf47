"""One load of the whole warehouse from landed history, built lazily.

Each table is planned once and reused by everything that reads it, so a job
asking for the mart and the checks plans the dimensions only once. Surrogate
key assignment writes its rows out once, which also cuts the lineage the
later tables inherit.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starloom.functions import as_load_time
from starloom.plans import applicants, courses, mart, preferences, qualifications, staging
from starloom.session import materialize
from starloom.sources.tables import scan_table

# Load time used when a job is given none, so that repeated runs agree.
DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)


class LandedData:
    """The landing tables and stored applicant history of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.source_dir, name)

    @property
    def raw_applicants(self) -> DataFrame:
        return self.table("raw_applicants")

    @property
    def raw_courses(self) -> DataFrame:
        return self.table("raw_courses")

    @property
    def raw_qualifications(self) -> DataFrame:
        return self.table("raw_qualifications")

    @property
    def raw_preferences(self) -> DataFrame:
        return self.table("raw_preferences")

    @property
    def applicant_history(self) -> DataFrame:
        return self.table("applicant_history")

    def raws(self) -> dict[str, DataFrame]:
        return {
            "raw_applicants": self.raw_applicants,
            "raw_courses": self.raw_courses,
            "raw_qualifications": self.raw_qualifications,
            "raw_preferences": self.raw_preferences,
        }


class WarehouseBuild:
    """Every warehouse table built from the given landing rows as one load at ``load_time``."""

    def __init__(
        self,
        raw_applicants: DataFrame,
        raw_courses: DataFrame,
        raw_qualifications: DataFrame,
        raw_preferences: DataFrame,
        load_time: dt.datetime | str = DEFAULT_LOAD_TIME,
    ):
        self.raw_applicants = raw_applicants
        self.raw_courses = raw_courses
        self.raw_qualifications = raw_qualifications
        self.raw_preferences = raw_preferences
        self.load_time = as_load_time(load_time)

    @classmethod
    def from_landed(cls, landed: LandedData, load_time: dt.datetime | str = DEFAULT_LOAD_TIME) -> WarehouseBuild:
        return cls(landed.raw_applicants, landed.raw_courses, landed.raw_qualifications, landed.raw_preferences, load_time)

    @cached_property
    def staged_applicants(self) -> DataFrame:
        return staging.stage_applicants(self.raw_applicants)

    @cached_property
    def staged_qualifications(self) -> DataFrame:
        return staging.stage_qualifications(self.raw_qualifications)

    @cached_property
    def latest_applicants(self) -> DataFrame:
        return applicants.latest_rows(self.staged_applicants)

    @cached_property
    def dim_applicant(self) -> DataFrame:
        return applicants.full_load(self.latest_applicants, self.load_time)

    @cached_property
    def dim_course(self) -> DataFrame:
        return courses.dim_course(self.raw_courses, self.load_time)

    @cached_property
    def dim_qualification(self) -> DataFrame:
        return qualifications.upsert_qualifications(
            None, self.staged_qualifications, self.staged_applicants, self.load_time
        )

    @cached_property
    def reject_qualifications(self) -> DataFrame:
        return qualifications.reject_qualifications(
            self.staged_qualifications, self.staged_applicants, self.raw_qualifications, self.load_time
        )

    @cached_property
    def dedup_preferences(self) -> DataFrame:
        return preferences.dedup_preferences(self.raw_preferences)

    @cached_property
    def fact_preference(self) -> DataFrame:
        return preferences.build_fact(self.dedup_preferences, self.dim_applicant, self.dim_course, self.load_time)

    @cached_property
    def preference_orphans(self) -> DataFrame:
        return preferences.preference_orphans(self.dedup_preferences, self.staged_applicants, self.dim_course)

    @cached_property
    def accepted_offers(self) -> DataFrame:
        return mart.accepted_offers(
            self.dim_applicant, self.fact_preference, self.dim_course, self.dim_qualification, self.load_time
        )

    def prepare(self, names: tuple[str, ...] = ("dim_course", "dim_applicant", "dim_qualification")) -> WarehouseBuild:
        """Build independent tables at once from separate threads.

        Each dimension's surrogate keys need a few small Spark jobs; running
        the dimensions side by side lets their jobs share the cluster instead
        of waiting for each other.
        """
        shared = (self.staged_applicants, self.staged_qualifications)  # planned once, before the threads
        del shared
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            list(pool.map(lambda name: getattr(self, name), names))
        return self

    def tables(self) -> dict[str, DataFrame]:
        """The six published tables, in load order.

        The fact is written out first, as the mart reads it too.
        """
        self.fact_preference = materialize(self.fact_preference, "fact")
        return {
            "dim_course": self.dim_course,
            "dim_applicant": self.dim_applicant,
            "reject_qualifications": self.reject_qualifications,
            "dim_qualification": self.dim_qualification,
            "fact_preference": self.fact_preference,
            "accepted_offers": self.accepted_offers,
        }
