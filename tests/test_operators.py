"""Generic operators on small rows built here: ordering, keys, SCD, upserts, quarantine, constraints."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators import (
    ConstraintViolation,
    TableRules,
    asc,
    assign_surrogate_keys,
    constraint_report,
    desc,
    enforce_constraints,
    find_orphans,
    first_per_key,
    latest_per_key,
    quarantine_orphans,
    scd2_changes,
    scd2_close,
    upsert_type1,
)

D = dt.date
T = dt.datetime(2026, 1, 1)


def test_first_per_key_null_ranks_as_largest(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, D(2025, 1, 1), "b"), (2, D(2025, 1, 1), "c"), (2, D(2025, 2, 1), "d"), (None, None, "e")],
        "k int, d date, v string",
    )
    newest = {r["k"]: r["v"] for r in first_per_key(df, ["k"], [desc("d", nulls_first=True)]).collect()}
    assert newest == {1: "a", 2: "d", None: "e"}
    oldest = {r["k"]: r["v"] for r in first_per_key(df, ["k"], [asc("d")]).collect()}
    assert oldest == {1: "b", 2: "c", None: "e"}


def test_first_per_key_breaks_ties_on_remaining_columns(spark):
    df = spark.createDataFrame([(1, 5, "z"), (1, 5, "a"), (1, 5, None)], "k int, o int, v string")
    for parts in (1, 3):
        assert first_per_key(df.repartition(parts), ["k"], [asc("o")]).first()["v"] == "a"


def test_text_order_is_by_code_point(spark):
    df = spark.createDataFrame([(1, "P9"), (1, "P10"), (1, "p1")], "k int, id string")
    assert first_per_key(df, ["k"], [asc("id")]).first()["id"] == "P10"


def test_surrogate_keys_are_gap_free_in_order_whatever_the_partitioning(spark):
    ids = list(range(1000, 0, -7))
    for parts in (1, 5, 13):
        df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(parts)
        got = {r["id"]: r["sk"] for r in assign_surrogate_keys(df, "sk", [asc("id")], start_after=40).collect()}
        assert got == {i: 41 + n for n, i in enumerate(sorted(ids))}


def test_surrogate_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "id bigint")
    assert assign_surrogate_keys(df, "sk", [asc("id")]).count() == 0


def test_scd2_changes_and_close(spark):
    dim = spark.createDataFrame(
        [
            (1, 10, "a", None, True),
            (2, 20, "b", None, True),
            (3, 30, "c", None, True),
            (4, 30, "c", None, True),
            (5, None, "x", None, True),
            (6, 10, "old", D(2025, 1, 1), False),
        ],
        "sk bigint, id bigint, name string, valid_to date, is_current boolean",
    )
    staged = spark.createDataFrame(
        [(10, "a", D(2025, 3, 1)), (20, None, D(2025, 3, 2)), (30, "d", D(2025, 3, 3)), (40, "e", D(2025, 3, 4))],
        "id bigint, name string, updated date",
    )
    changes = scd2_changes(staged, dim, "id", ["name"])
    assert sorted(r["id"] for r in changes.collect()) == [20, 30, 40]
    closed = {r["sk"]: (r["valid_to"], r["is_current"]) for r in scd2_close(dim, changes, "id", "updated").collect()}
    assert closed == {
        1: (None, True),
        2: (D(2025, 3, 2), False),
        3: (D(2025, 3, 3), False),
        4: (D(2025, 3, 3), False),
        5: (None, True),
        6: (D(2025, 1, 1), False),
    }


def test_latest_per_key_refuses_conflicts_but_not_repeats(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    ok = spark.createDataFrame([("A", t1, "x"), ("A", t2, None), ("A", t2, None)], "k string, ts timestamp_ntz, v string")
    assert [tuple(r) for r in latest_per_key(ok, "k", "ts", ["v"], "test").collect()] == [("A", t2, None)]
    bad = spark.createDataFrame([("A", t2, "x"), ("A", t2, "y")], "k string, ts timestamp_ntz, v string")
    with pytest.raises(Exception, match="conflicting test rows"):
        latest_per_key(bad, "k", "ts", ["v"], "test").collect()


def test_upsert_type1_overwrites_with_null_and_keeps_keys(spark):
    cols = ["sk", "code", "owner", "v", "load_ts"]
    prior = spark.createDataFrame(
        [(1, "A", 7, "a", dt.datetime(2025, 1, 1)), (2, "B", 8, "b", dt.datetime(2025, 1, 1))],
        "sk bigint, code string, owner bigint, v string, load_ts timestamp_ntz",
    )
    incoming = spark.createDataFrame([("A", 99, None), ("C", 9, "c")], "code string, owner bigint, v string")
    out = upsert_type1(prior, incoming, "code", ["v"], ["owner"], T, "sk", 2, cols)
    got = {r["code"]: (r["sk"], r["owner"], r["v"], r["load_ts"]) for r in out.collect()}
    assert got == {
        "A": (1, 7, None, T),
        "B": (2, 8, "b", dt.datetime(2025, 1, 1)),
        "C": (3, 9, "c", T),
    }


def test_quarantine_splits_rows_and_skips_known_ids(spark):
    staged = spark.createDataFrame(
        [("Q1", 1, 1.5), ("Q2", 2, None), ("Q3", None, 2.0), ("Q2", 2, None), ("Q4", 3, 1.0)],
        "id string, parent bigint, score double",
    )
    parent = spark.createDataFrame([(1,), (3,)], "parent bigint")
    lineage = spark.createDataFrame([("Q2", "f2.csv"), ("Q3", "f3.csv")], "id string, source_file string")
    known = spark.createDataFrame([("Q3",)], "id string")
    valid, rejects = quarantine_orphans(staged, parent, "parent", "id", ["id", "parent", "score"], "orphan", T, lineage, known)
    assert sorted(r["id"] for r in valid.collect()) == ["Q1", "Q4"]
    got = sorted(tuple(r) for r in rejects.collect())
    assert got == [("Q2", "2", None, "orphan", T, "f2.csv")] * 2


def test_constraints(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "c")], "sk bigint, v string")
    rules = TableRules(not_null=("sk", "v"), unique=(("sk",),))
    report = {r["rule"]: r["violations"] for r in constraint_report(df, rules).collect()}
    assert report == {"sk_not_null": 1, "v_not_null": 1, "sk_unique": 1}
    with pytest.raises(ConstraintViolation):
        enforce_constraints(df, rules, "t")
    enforce_constraints(df.where(F.col("sk").isNull()).limit(0), rules, "t")


def test_business_key_dedup_compares_ids_as_text(spark):
    from starloom.operators import dedup_business_key

    df = spark.createDataFrame([("1", "P9"), ("1", "P10"), ("", "P2")], "k string, id string")
    assert {r["k"]: r["id"] for r in dedup_business_key(df, ["k"], "id").collect()} == {"1": "P10", "": "P2"}


def test_orphans_without_a_key_spread_over_the_tasks(spark):
    child = spark.range(20_000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN id % 50 END AS parent")
    parent = spark.range(0, 50, 4).selectExpr("id AS key")
    held = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        orphans = find_orphans(child, parent.distinct(), {"parent": "key"})
        sizes = [r["count"] for r in orphans.where("parent IS NULL").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 10_000 and max(sizes) < 4_000
    expected = sorted(i for i in range(20_000) if i % 2 or (i % 50) % 4)
    assert sorted(r["id"] for r in orphans.collect()) == expected


def test_scd2_changes_reads_each_side_once(spark, tmp_path):
    spark.sql("SELECT 1L AS id, 'a' AS name, true AS is_current").write.parquet(f"{tmp_path}/dim")
    spark.sql("SELECT 1L AS id, 'b' AS name").write.parquet(f"{tmp_path}/staged")
    changes = scd2_changes(spark.read.parquet(f"{tmp_path}/staged"), spark.read.parquet(f"{tmp_path}/dim"), "id", ["name"])
    assert changes._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
    assert [tuple(r) for r in changes.collect()] == [(1, "b")]
