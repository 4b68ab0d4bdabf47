"""Near-duplicate groups against all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.components import connected_components, with_smallest
from starloom.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    linked_fingerprints,
    near_duplicate_groups,
    simhash,
)
from starloom.session import materialize


def groups(nodes, edges):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        parent[top(a)] = top(b)
    out = {}
    for n in parent:
        out.setdefault(top(n), set()).add(n)
    return out.values()


def all_pairs(prints):
    values = np.array(prints, dtype=np.int64)
    return [(prints[i], prints[j]) for i in range(len(prints)) for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3)]


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_drops_any_few_positions(radius):
    masks = covering_masks(list(range(12)), radius)
    for dropped in itertools.combinations(range(12), radius):
        assert any(not any(mask >> p & 1 for p in dropped) for mask in masks)


def test_groups_match_all_pairs(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = [(r["doc_id"], np.uint64(simhash(r["text"])).view(np.int64).item()) for r in docs.collect()]
    expected, survivors = set(), []
    for group in groups({f for _, f in rows}, all_pairs(sorted({f for _, f in rows}))):
        members = [i for i, f in rows if f in group]
        survivors.append(min((m for m in members if m is not None), default=None))
        expected |= {(i, survivors[-1]) for i in members}
    assert {(r["doc_id"], r["component_id"]) for r in near_duplicate_groups(docs).collect()} == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.select("doc_id").collect()) == Counter(survivors)


def test_different_texts_without_or_with_equal_ids_all_stay(spark):
    texts = ["the river rose over the old bridge", "a recipe for bread with rye and honey", "seven ships left the harbour"]
    df = spark.createDataFrame([(i, t) for i in (None, 1) for t in texts[: 3 if i is None else 2]], "doc_id long, text string")
    assert sorted(r["text"] for r in drop_near_duplicates(df).collect()) == sorted(texts)
    repeated = df.where("doc_id = 1")
    assert drop_near_duplicates(repeated).count() == 2


def test_crowded_buckets_lose_no_link(spark):
    rnd = random.Random(2)
    prints = [rnd.getrandbits(63)]
    for _ in range(600):
        prints.append(rnd.choice(prints) ^ (1 << rnd.randrange(63)))
    prints = sorted({*prints, *(rnd.getrandbits(63) for _ in range(100))})
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = [tuple(r) for r in linked_fingerprints(df, 3, bucket_rows=50).collect()]
    assert sorted(map(sorted, groups(prints, found))) == sorted(map(sorted, groups(prints, all_pairs(prints))))


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long")
    assert {(r["node"], r["component"]) for r in connected_components(chain).collect()} == {(i, 0) for i in range(61)}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, FINGERPRINT string")
    assert drop_near_duplicates(none).count() == 0


def test_links_of_a_hub_stay_spread(spark):
    hub = spark.range(1, 20_001).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    others = spark.range(30_000, 40_000).select(F.col("id").alias("a"), (F.col("id") + 20_000).alias("b"))
    links = materialize(hub.unionByName(others).repartition(8), "hub-links")
    tied = with_smallest(links)
    assert tied.where("a = 0").agg(F.count("*"), F.max("least")).first() == (20_000, 1)
    assert tied.where("a > 0").agg(F.count("*"), F.count_if(F.col("b") == F.col("least"))).first() == (10_000, 10_000)
    shares = tied.where("a = 0").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in shares) <= 10_000
    groups = connected_components(links).groupBy("component").count()
    assert groups.where("component = 0").first()["count"] == 20_001 and groups.count() == 10_001
