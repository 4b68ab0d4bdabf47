"""Shuffle a corpus that no machine can hold, and write it in shards of equal row counts.

Rows are scattered by a seeded hash into buckets small enough for memory, and
each bucket is shuffled by Fisher and Yates' method and written. One bucket
after the other gives every row a place in the shuffled corpus; shards are equal
stretches of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.columns import free_name


def write_shards(
    df: DataFrame,
    folder: str,
    shards: int = 8,
    id_column: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    bucket_bytes: int = 32_000_000,
) -> DataFrame:
    """Write the rows of ``df`` in random order to ``shards`` shards under ``folder``, and read them back.

    The result has the columns of ``df``, ``shard`` (from 0) and ``slot``, the row's
    place in its shard (from 0 without gaps); names already taken get a ``_`` at
    the end. Shards differ by one row at most. ``seed`` fixes the order, whatever the
    partitioning of ``df``; rows with equal ids and texts share a bucket.
    NULL ids and texts are rows like any other; an empty table gives no rows.
    ``bucket_bytes`` of text are shuffled in memory at a time.
    """
    spark = df.sparkSession
    shard, slot, hashed, bucket = (free_name(df, n) for n in ("shard", "slot", "hash", "bucket"))
    bytes_ = F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)) + 64
    rows = df.withColumn(hashed, F.xxhash64(F.lit(seed), F.col(f"`{id_column}`"), F.col(f"`{text}`")))
    n_buckets = (rows.agg(F.sum(bytes_)).first()[0] or 0) // bucket_bytes + 1
    rows = rows.withColumn(bucket, F.pmod(hashed, F.lit(n_buckets)))
    # One row count per bucket gives each bucket its first place.
    sizes = np.zeros(n_buckets, np.int64)
    for r in rows.groupBy(F.col(bucket).alias("b")).agg(F.count(F.lit(1)).alias("n")).toLocalIterator():
        sizes[r["b"]] = r["n"]
    ends = np.cumsum(sizes)
    total = int(ends[-1])
    firsts = spark.sparkContext.broadcast(ends - sizes)
    limits = np.array([total * k // shards for k in range(1, shards)], np.int64)
    names = df.columns

    def shuffled(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).combine_chunks()
        number = key[0].as_py()
        # Rows arrive in any order. Sorted first, they are shuffled alike if the task has to run again.
        order = np.argsort(table.column(len(names)).to_numpy(), kind="stable")
        np.random.default_rng([seed, number]).shuffle(order)
        places = firsts.value[number] + np.arange(len(order))
        shard_of = np.searchsorted(limits, places, side="right")
        slots = places - np.concatenate([[0], limits])[shard_of]
        # A slice at a time keeps the copies small.
        for at in range(0, len(order), 1024):
            part = table.select(range(len(names))).take(pa.array(order[at : at + 1024])).combine_chunks()
            columns = [c.chunk(0) for c in part.columns]
            placed = [pa.array(shard_of[at : at + 1024].astype(np.int32)), pa.array(slots[at : at + 1024])]
            yield pa.RecordBatch.from_arrays([*columns, *placed], [*names, shard, slot])

    schema = df.select("*", F.lit(0).alias(shard), F.lit(0).cast("long").alias(slot)).schema
    placed = rows.select(*(f"`{c}`" for c in names), hashed, bucket).groupBy(bucket).applyInArrow(shuffled, schema)
    placed.sortWithinPartitions(shard, slot).write.partitionBy(shard).parquet(folder)
    return spark.read.schema(schema).parquet(folder).select(*(f"`{c}`" for c in names), shard, slot)
