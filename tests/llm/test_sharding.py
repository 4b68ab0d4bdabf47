"""Shards hold every row once, in equal numbers and in random order."""

from __future__ import annotations

from collections import Counter

from starloom.llm.sharding import write_shards
from starloom.session import scratch_path


def test_shards_hold_every_row_once(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.unionByName(docs.limit(40)).withColumn("SHARD", docs["n_chars"])
    out = write_shards(docs, scratch_path(spark, "shards"), shards=8, bucket_bytes=300_000)
    assert out.columns == [*docs.columns, "shard_", "slot"]
    rows = out.collect()
    assert Counter(tuple(r)[:-2] for r in rows) == Counter(map(tuple, docs.collect()))
    sizes = Counter(r["shard_"] for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r["shard_"], r["slot"]) for r in rows) == [(s, k) for s in range(8) for k in range(sizes[s])]


def test_order_follows_from_the_seed_alone(spark):
    df = spark.range(4000).selectExpr("id AS doc_id", "repeat('word ', cast(id % 7 as int)) AS text")

    def order(rows, seed):
        out = write_shards(rows, scratch_path(spark, "shards"), shards=3, seed=seed, bucket_bytes=60_000)
        return [r["doc_id"] for r in out.orderBy("shard", "slot").collect()]

    first = order(df, 1)
    assert first == order(df.repartition(7), 1) != order(df, 2)
    # In a random order, a row is as likely before as after its successor.
    rises = sum(a < b for a, b in zip(first, first[1:], strict=False))
    assert 1850 < rises < 2150
    shard_of = {x: k * 3 // 4000 for k, x in enumerate(first)}
    assert all(400 < sum(shard_of[x] == s for x in range(2000)) < 900 for s in range(3))


def test_few_rows_and_none(spark):
    few = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    out = write_shards(few, scratch_path(spark, "shards"))
    assert sorted(Counter((r["shard"], r["slot"]) for r in out.collect()).values()) == [1, 1, 1]
    assert write_shards(few.limit(0), scratch_path(spark, "shards")).count() == 0
