"""Near-duplicate detection by SimHash fingerprints and covering hash tables.

Two texts are linked when their 64-bit fingerprints differ in few bits. Tables
are keyed by the fingerprint under structured masks, chosen so that every pair
within the radius agrees under at least one mask: no linked pair is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.columns import free_name
from starloom.llm.components import connected_components
from starloom.session import materialize

BITS = 64
# Buckets with more fingerprints than this are split under further masks.
BUCKET_ROWS = 4096
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included.

    A to Z count as lower case and words are separated by ASCII white space.
    Each shingle's XXH64 (seed 42) votes on every bit; a bit is set if over half
    vote for it. A text shorter than a shingle is one shingle; one without words
    has fingerprint zero.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[k:] for k in range(words)), strict=False))
    count = max(1, len(tokens) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.dtype("<u8"), count)
    votes = np.concatenate(
        [np.bincount(column, minlength=256) @ _BYTE_BITS for column in hashes.view(np.uint8).reshape(-1, 8).T]
    )
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text)


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over bit ``positions`` such that any ``radius`` of them are all dropped by some mask.

    Each position gets a non-zero vector of radius + 1 bits. A mask keeps the
    positions whose vectors have odd overlap with its own vector. Any ``radius``
    vectors leave a direction orthogonal to all of them, and its mask drops them.
    """
    size = 2 ** (radius + 1)
    vectors = {p: 1 + k % (size - 1) for k, p in enumerate(positions)}
    return [sum(1 << p for p in positions if (vectors[p] & v).bit_count() % 2) for v in range(1, size)]


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask


def _bucket_links(members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Tie each fingerprint of a bucket to the first one of its linked group."""
    left, ends, heads = members, [], []
    while len(left):
        head, left, waiting = left[0], left[1:], [left[0]]
        while waiting and len(left):
            near = np.bitwise_count(left ^ waiting.pop()) <= radius
            if near.any():
                ends.append(left[near])
                heads.append(np.full(near.sum(), head))
                waiting.extend(left[near])
                left = left[~near]
    none = np.empty(0, members.dtype)
    return np.concatenate([none, *ends]), np.concatenate([none, *heads])


def linked_fingerprints(prints: DataFrame, radius: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits of each other.

    Buckets of up to ``bucket_rows`` values are compared inside one task. The
    members of larger ones agree on the kept bits, so the dropped bits are
    covered by masks again and keys grow until buckets fit; with few bits left a
    bucket cannot hold more distinct values than the limit, so this ends.
    """
    spark = prints.sparkSession
    children = covering_masks(list(range(BITS)), radius)
    keyed = prints.select("fingerprint", F.explode(F.array(*(F.lit(_signed(m)) for m in children))).alias("mask"))

    def links(batches):
        for batch in batches:
            pairs = [_bucket_links(np.sort(x).view(np.uint64), radius) for x in batch["members"]]
            yield pd.DataFrame(
                {name: np.concatenate([p[k] for p in pairs]).view(np.int64) for k, name in enumerate(("a", "b"))}
            )

    found = []
    while True:
        keyed = keyed.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = materialize(keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
        fitting = keyed.join(sizes.where(F.col("n") <= bucket_rows), ["mask", "key"])
        buckets = fitting.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("members"))
        found.append(materialize(buckets.select("members").mapInPandas(links, "a long, b long").distinct(), "links"))
        crowded = sizes.where(F.col("n") > bucket_rows)
        masks = [r["mask"] % 2**BITS for r in crowded.select("mask").distinct().collect()]
        if not masks:
            break
        finer = [
            (_signed(mask), _signed(mask | more))
            for mask in masks
            for more in covering_masks([p for p in range(BITS) if not mask >> p & 1], radius)
        ]
        steps = F.broadcast(spark.createDataFrame(finer, "mask long, finer long"))
        keyed = keyed.join(crowded, ["mask", "key"]).join(steps, "mask").select("fingerprint", F.col("finer").alias("mask"))
        keyed = materialize(keyed.distinct(), "crowded")
    edges = found[0]
    for more in found[1:]:
        edges = edges.unionByName(more)
    return edges


def _groups(rows: DataFrame, radius: int) -> DataFrame:
    """Add component (its smallest fingerprint) and component_id to written rows of id and fingerprint."""
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")
    linked = connected_components(linked_fingerprints(prints, radius)).withColumnRenamed("node", "fingerprint")
    joined = linked.join(prints, "fingerprint")
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    # Written first, so that Spark can split the members of a very large component.
    named = linked.join(materialize(smallest, "component-ids"), "component").select("fingerprint", "component", "component_id")
    ids = prints.join(named, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("component", "fingerprint").alias("component"),
        F.when(F.col("component").isNotNull(), F.col("component_id")).otherwise(F.col("first")).alias("component_id"),
    )
    return rows.join(materialize(ids, "components"), "fingerprint")


def near_duplicate_groups(
    df: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3
) -> DataFrame:
    """One row per row of ``df``: the id, ``fingerprint`` (signed) and ``component_id``.

    Rows are in one component if a chain of fingerprints, each within
    ``radius`` bits of the next, joins them; its id is the smallest one in it
    (NULL if no member has an id). NULL and empty texts share fingerprint zero
    and link like any other. Copies meet once, as one fingerprint.
    """
    rows = df.select(F.col(f"`{id_column}`").alias("id"), fingerprint(F.col(f"`{text}`"), words).alias("fingerprint"))
    groups = _groups(materialize(rows, "fingerprints"), radius)
    return groups.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    df: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row of every near-duplicate group of ``df``: that with the smallest id (NULLs last).

    Rows that tie on the id are told apart by their text. The columns of ``df``
    are returned unchanged. Each task keeps only its best row per fingerprint
    before rows are exchanged, so a group of copies of any size stays small.
    """
    name, rank = free_name(df, "fingerprint"), free_name(df, "rank")
    marked = materialize(df.withColumn(name, fingerprint(F.col(f"`{text}`"), words)), "fingerprints")
    # Ids may be missing or repeated, so groups are told apart by fingerprints.
    rows = marked.select(F.col(f"`{id_column}`").alias("id"), F.col(name).alias("fingerprint"))
    first = _groups(rows, radius).groupBy("component").agg(
        F.min_by("fingerprint", F.struct(F.col("id").isNull(), "id", "fingerprint")).alias(name)
    )
    best = Window.partitionBy(name).orderBy(F.col(f"`{id_column}`").asc_nulls_last(), F.col(f"`{text}`"))
    kept = marked.withColumn(rank, F.row_number().over(best))
    return kept.where(F.col(rank) == 1).join(first.select(name), name, "left_semi").select(*(f"`{c}`" for c in df.columns))
