"""Versioned warehouse tables with all-or-nothing publication.

Every load writes each of its tables to a fresh folder, checks them, and only
then appends a manifest that names the folders of the new table versions.
Readers always follow the newest manifest, so until a load has written and
checked all of its tables they keep seeing the previous versions, and a load
that stops midway leaves nothing visible behind. Manifests are small Spark
writes, so the layout works on any file system Spark can write to.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType, TimestampNTZType

from starloom.operators.constraints import TableRules, enforce_constraints
from starloom.operators.ordering import asc, desc, first_per_key
from starloom.sources.schemas import ALL_SCHEMAS

MANIFEST_SCHEMA = StructType(
    [
        StructField("load_seq", LongType(), False),
        StructField("label", StringType(), True),
        StructField("load_time", TimestampNTZType(), True),
        StructField("tables", MapType(StringType(), StringType()), False),
    ]
)


# The column and folder name that number the parts of a table stored in parts.
PART = "part"

# The column name that numbers the revisions of a table stored in revisions.
REVISION = "revision"

# Tables to whose parts a changed row is added again: the row's key, and the column whose smallest value counts.
REVISED = {"dim_applicant": ("applicant_sk", "is_current")}

# Keys of the tables that loads may store in revisions, and the order in which the first row of each key counts: the
# newest, in the fact among those of the smallest preference id.
_NEWEST = desc("load_ts", nulls_first=False)
REVISION_KEYS = {
    "fact_preference": (("applicant_id", "course_code", "application_year"), (asc("preference_id"), _NEWEST)),
    "accepted_offers": (("applicant_id",), (_NEWEST,)),
}


def table_of(key: str) -> str:
    """The table that a manifest's key belongs to: the key itself, or what stands before its part or revision."""
    return key.partition("/")[0]


def newest_revision(name: str, rows: DataFrame) -> DataFrame:
    """The rows that count among all revisions of table ``name``."""
    keys, order = REVISION_KEYS[name]
    return first_per_key(rows, keys, order, tie_break=[])


class Warehouse:
    """A folder of versioned tables and the manifests that publish them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading -----------------------------------------------------------------
    def manifests(self) -> DataFrame:
        """All published manifests (one small row per load)."""
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/_manifests/*/")
        except Exception as exc:  # no manifest folder yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], MANIFEST_SCHEMA)
            raise

    def latest(self) -> dict | None:
        """The newest manifest as a dict, or None before the first publication."""
        row = self.manifests().orderBy(F.col("load_seq").desc()).limit(1).collect()
        return row[0].asDict(recursive=True) if row else None

    def published_labels(self) -> set[str]:
        return {r["label"] for r in self.manifests().select("label").collect() if r["label"] is not None}

    def read(self, name: str) -> DataFrame | None:
        """The published version of table ``name``, or None when it was never published."""
        return self.read_all([name]).get(name)

    def read_all(self, names: Collection[str] | None = None) -> dict[str, DataFrame]:
        """The published tables by name, or those of them among ``names``, all from one manifest."""
        m = self.latest()
        paths: dict[str, list[str]] = {}
        for key, path in (m["tables"] if m else {}).items():
            paths.setdefault(table_of(key), []).append(path)
        tables = {name: self.read_path(name, *found) for name, found in paths.items() if names is None or name in names}
        for name, (key, order) in REVISED.items():
            if name in tables and name not in m["tables"]:
                tables[name] = first_per_key(tables[name], [key], [asc(order)], tie_break=[])
        for name in {table_of(key) for key in (m["tables"] if m else {}) if f"/{REVISION}=" in key} & tables.keys():
            tables[name] = newest_revision(name, tables[name])
        return tables

    def read_parts(self, name: str, numbers: Collection[int] | None = None) -> DataFrame | None:
        """The published parts of a table written by ``publish_parts``, or only those with these numbers; None if there are none."""
        m = self.latest()
        tables = m["tables"] if m else {}
        if numbers is None:
            paths = [path for key, path in tables.items() if key.startswith(f"{name}/{PART}=")]
        else:
            paths = [tables[key] for key in (f"{name}/{PART}={n}" for n in numbers) if key in tables]
        return self.read_path(name, *paths) if paths else None

    def in_revisions(self, name: str) -> bool:
        """Whether table ``name`` is stored in revisions."""
        m = self.latest()
        return any(key.startswith(f"{name}/{REVISION}=") for key in (m["tables"] if m else {}))

    def read_path(self, name: str, *paths: str) -> DataFrame:
        schema = ALL_SCHEMAS.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    # -- writing -----------------------------------------------------------------
    def write_version(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new, unpublished version folder and return its path."""
        path = f"{self.root}/tables/{name}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def declare(self, names: list[str]) -> None:
        """Publish empty versions of tables that do not exist yet; a no-op for existing ones."""
        m = self.latest()
        existing = {table_of(key) for key in m["tables"]} if m else set()
        missing = [n for n in names if n not in existing]
        if not missing:
            return
        paths = {n: self.write_version(n, self.spark.createDataFrame([], ALL_SCHEMAS[n])) for n in missing}
        self._publish(paths, label=None, load_time=None, base=m)

    def publish(
        self,
        tables: dict[str, DataFrame],
        label: str | None = None,
        load_time: dt.datetime | None = None,
        rules: dict[str, TableRules] | None = None,
        before_publish: Callable[[str], None] | None = None,
    ) -> dict[str, str]:
        """Write every table, check its rules on the written data, then publish all together.

        ``before_publish`` is called with each table name after that table is
        written (used to observe or interrupt a load midway). Any failure
        before the manifest is written leaves the previous versions published.
        """
        base = self.latest()
        paths: dict[str, str] = {}
        for name, df in tables.items():
            paths[name] = self.write_version(name, df)
            if rules and name in rules:
                written = self.read_path(name, paths[name])
                parents = {p: self.read_path(p, paths[p]) if p in paths else self.read(p) for _, p, _ in rules[name].foreign}
                enforce_constraints(written, rules[name], name, parents)
            if before_publish is not None:
                before_publish(name)
        self._publish(paths, label, load_time, base)
        return paths

    def publish_parts(self, name: str, df: DataFrame, numbers: Collection[int], label: str, load_time: dt.datetime) -> None:
        """Replace the parts ``numbers`` of table ``name`` by the rows of ``df``, whose column ``part`` tells where each belongs.

        All other parts keep their files, so the work follows from the parts that
        change. The new parts become visible together, like whole tables do.
        """
        path = f"{self.root}/tables/{name}/v-{uuid.uuid4().hex}"
        df.repartition(len(numbers) or 1, PART).write.mode("errorifexists").partitionBy(PART).parquet(path)
        self._publish({f"{name}/{PART}={n}": f"{path}/{PART}={n}" for n in numbers}, label, load_time, self.latest())

    def _publish(self, paths: dict[str, str], label: str | None, load_time: dt.datetime | None, base: dict | None) -> None:
        seq = (base["load_seq"] + 1) if base else 0
        tables = dict(base["tables"]) if base else {}
        for key in paths:
            # A table is stored whole, in parts or in revisions.
            for k in [k for k in tables if table_of(k) == table_of(key) and k.partition("=")[0] != key.partition("=")[0]]:
                tables.pop(k)
        tables.update(paths)
        row = [(seq, label, load_time, tables)]
        manifest = self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1)
        # A stopped attempt leaves a folder without rows, which no reader sees and no later attempt meets.
        manifest.write.mode("errorifexists").json(f"{self.root}/_manifests/{seq:010d}-{uuid.uuid4().hex}")


class PendingLoad:
    """The tables of one load: each is written once, and none is visible before ``publish``.

    Later steps and checks read the written tables, so what is checked is what
    gets published. A load that is given up leaves the published tables as they are.
    """

    def __init__(self, wh: Warehouse, after_write: Callable[[str], None] | None = None):
        """``after_write`` is called with each table name after that table is written."""
        self.wh = wh
        self.after_write = after_write
        self.base = wh.latest()
        self.paths: dict[str, str] = {}

    def prior(self, name: str) -> DataFrame | None:
        """The rows stored for table ``name`` before this load, or None; a revised row is among them more than once."""
        tables = self.base["tables"] if self.base else {}
        paths = [path for key, path in tables.items() if table_of(key) == name]
        return self.wh.read_path(name, *paths) if paths else None

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write the load's version of table ``name`` and return it as written."""
        self.paths[name] = self.wh.write_version(name, df)
        if self.after_write is not None:
            self.after_write(name)
        return self.wh.spark.read.schema(df.schema).parquet(self.paths[name])

    def written(self, name: str) -> DataFrame:
        """Table ``name`` as this load wrote it."""
        return self.wh.read_path(name, self.paths[name])

    def revise(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df``, the changed and new rows of table ``name``, as its next revision; earlier files stay. Returns the new rows."""
        return self.add(df, name, REVISION)[1]

    def add(self, df: DataFrame, name: str, numbered: str = PART) -> tuple[DataFrame, DataFrame]:
        """Write ``df`` as a further part of table ``name``, whose earlier files stay; returns the whole table and the new rows."""
        before, seq = self.prior(name), self.base["load_seq"] if self.base else -1
        tables = self.base["tables"] if self.base else {}
        # Stored in another way so far: from now on these files come first.
        others = [key for key in tables if table_of(key) == name and not key.startswith(f"{name}/{numbered}=")]
        for k, key in enumerate(others):
            self.paths[f"{name}/{numbered}={seq}-{k}"] = tables[key]
        new = self.write(df, f"{name}/{numbered}={seq + 1}")
        return new if before is None else before.unionByName(new), new

    def publish(self, label: str, load_time: dt.datetime) -> None:
        """Make all written tables visible together."""
        self.wh._publish(self.paths, label, load_time, self.base)


def replace_table(wh: Warehouse, name: str, df: DataFrame, rules: TableRules | None = None) -> str:
    """Full refresh of one table: write a new version, check it, then publish it alone."""
    paths = wh.publish({name: df}, label=None, rules={name: rules} if rules else None)
    return paths[name]
