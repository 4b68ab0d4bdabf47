"""Spark session settings and the shared work folder.

Loads cut their lineage by checkpointing into the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster; the
library reads it from the session and only falls back to a private temporary
folder when Spark runs in local mode with no folder configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a warehouse load relies on: adaptive execution re-plans joins from
# measured sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "starloom", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage before running loads")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/starloom-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts the lineage (later plans start from the files, and a lost
    executor recomputes nothing before them) and, unlike an eager RDD
    checkpoint, evaluates the plan only once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class RunTables:
    """Tables that the loads of one run keep under the checkpoint root."""

    def __init__(self, spark: SparkSession):
        self.root = scratch_path(spark, "run")
        self.paths: dict[str, list[str]] = {}

    def add(self, df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Add rows to table ``name``, whose earlier files stay; returns the whole table and the new rows as written."""
        paths = self.paths.setdefault(name, [])
        paths.append(f"{self.root}/{name}-{len(paths)}")
        df.write.parquet(paths[-1])
        reader = df.sparkSession.read.schema(df.schema)
        return reader.parquet(*paths), reader.parquet(paths[-1])
