"""Rank documents for text queries by the terms they share.

Documents are reduced to their occurrences of query terms. For a query, bitmap
operations give every document of a block a mask of the terms it holds, and
documents with equal masks form a group. No document of a group can score more
than the group's terms allow, so groups are evaluated from the highest limit
down, until the k best documents found beat every group that is left.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

# ASCII capitals become small letters; other ASCII characters than letters and digits separate terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Documents that share one set of bitmaps.
_BLOCK = 4096


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(_TERM_BYTES).split()


def _binary(df: DataFrame, column: str):
    return F.coalesce(F.col(f"`{column}`"), F.lit("")).cast("binary")


def _term_counts(docs: DataFrame, id_column: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: id, number of terms, and its query terms (as numbers) with their occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), _binary(docs, text).alias("text"))

    def lists(flat: list[int], ends: list[int]) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch["text"]:
                found = terms_of(text.as_py())
                own = Counter(filter(None, map(number.get, found)))
                sizes.append(len(found))
                terms.extend(own)
                counts.extend(own.values())
                ends.append(len(terms))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), lists(terms, ends), lists(counts, ends)], ["id", "n", "terms", "counts"]
            )

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(counted, f"id {kind}, n long, terms array<int>, counts array<int>")


class _Postings:
    """The occurrences of query terms in a block of documents, by term, with what each adds to a score."""

    def __init__(self, block: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> None:
        lengths = block["n"].to_numpy()
        ends = block["terms"].offsets.to_numpy()
        terms, tf = block["terms"].flatten().to_numpy(), block["counts"].flatten().to_numpy().astype(np.int64)
        docs = np.repeat(np.arange(len(lengths)), np.diff(ends))
        relative = 50 + 50 * lengths * n_docs // max(1, n_terms)
        parts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * relative[docs]))
        order = np.argsort(terms, kind="stable")
        self.size, self.docs, self.parts = len(lengths), docs[order], parts[order]
        self.ends = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, terms, parts)

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores for a query: all of the block's ``k`` best with ``least`` or more, and perhaps others."""
        terms = terms[self.most[terms] > 0]
        spans = [slice(self.ends[t], self.ends[t + 1]) for t in terms]
        masks = np.zeros((-(-len(terms) // 64), self.size), np.uint64)
        for bit, span in enumerate(spans):
            masks[bit // 64, self.docs[span]] |= np.uint64(1 << bit % 64)
        group, firsts = np.zeros(self.size, np.int64), np.zeros(1, np.int64)
        for column in masks:
            values, own = np.unique(column, return_inverse=True)
            _, firsts, group = np.unique(group * len(values) + own, return_index=True, return_inverse=True)
        limits = np.zeros(len(firsts), np.int64)
        for bit, t in enumerate(terms):
            limits += (masks[bit // 64, firsts] >> np.uint64(bit % 64) & np.uint64(1)).astype(np.int64) * self.most[t]
        # Groups in descending order of their limits, and how many documents the first ones hold together.
        order = np.argsort(-limits)
        held = np.cumsum(np.bincount(group, minlength=len(limits))[order])
        limits, place = limits[order], np.empty_like(order)
        place[order] = np.arange(len(order))
        place = place[group]
        docs, parts = (np.concatenate([x[s] for s in spans] or [x[:0]]) for x in (self.docs, self.parts))
        at, chosen, scores = 0, np.empty(0, np.int64), np.empty(0, np.int64)
        while at < len(limits) and limits[at] >= max(least, 1):
            end = max(at + 1, np.searchsorted(held, 2 * (held[at - 1] if at else 0) + k, side="right"))
            new = (place >= at) & (place < end)
            total = np.zeros(self.size, np.int64)
            inside = new[docs]
            np.add.at(total, docs[inside], parts[inside])
            chosen, scores = np.concatenate([chosen, np.flatnonzero(new)]), np.concatenate([scores, total[new]])
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
            at = end
        good = scores >= max(least, 1)
        return chosen[good], scores[good]


def _ranked_block(index: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best documents of every task for every query: query (number), id, score."""
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = shared.value
        best: dict[int, pa.Table] = {}
        least = [0] * len(wanted)
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                block = batch.slice(start, _BLOCK)
                postings = _Postings(block, weight, n_docs, n_terms)
                for number, terms in enumerate(wanted):
                    docs, scores = postings.best(terms, k, least[number])
                    if not len(docs):
                        continue
                    found = pa.table({"id": block["id"].take(pa.array(docs)), "score": scores})
                    found = pa.concat_tables([best[number], found]) if number in best else found
                    order = pc.sort_indices(found, [("score", "descending"), ("id", "ascending")])[:k]
                    best[number] = found.take(order)
                    if len(order) == k:
                        least[number] = best[number]["score"][-1].as_py()
        for number, found in best.items():
            found = found.combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), number, np.int32)), found["id"], found["score"]], ["query", "id", "score"]
            )

    kind = dict(index.dtypes)["id"]
    return index.mapInArrow(searched, f"query int, id {kind}, score long")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    k: int = 50,
    items_at_once: int = 4096,
) -> DataFrame:
    """The ``k`` best documents for every row of ``items``: item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII;
    A to Z count as small. A term found in few documents weighs more; repeats in one
    document count less and less, and long documents count less (as in BM25, in
    whole numbers). Documents that share no weighty term with an item are not
    listed. Equal scores go by id, NULL last. NULL texts have no terms; repeated
    rows on either side rank on their own. Items are read in blocks of about
    ``items_at_once``, each compared with all documents.
    """
    spark = docs.sparkSession
    listed = items.select(F.col(f"`{item_id}`").alias("id"), _binary(items, item_text).alias("text"))
    blocks = -(-listed.count() // items_at_once) or 1
    key, ranked = F.pmod(F.xxhash64("id", "text"), F.lit(blocks)), []
    for block in range(blocks):
        rows = [(r["id"], {*terms_of(bytes(r["text"]))}) for r in listed.where(key == block).toLocalIterator()]
        # Numbers start at 1, as 0 stands for other terms.
        vocabulary = {t: n for n, t in enumerate(sorted(set().union(*(ts for _, ts in rows))), 1)}
        index = materialize(_term_counts(docs, id_column, text, vocabulary), "term-counts")
        n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary) + 1, np.int64)
        for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
        queries = [np.array(sorted(map(vocabulary.get, ts)), np.int64) for _, ts in rows]
        found = _ranked_block(index, queries, weights, n_docs, n_terms, k)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
        names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(rows)], f"query int, item {dict(listed.dtypes)['id']}")
        best = found.withColumn("rank", place).where(F.col("rank") <= k).join(names, "query")
        ranked.append(best.select(F.col("item").alias(item_id), "rank", F.col("id").alias(id_column), "score"))
    out = ranked[0]
    for more in ranked[1:]:
        out = out.unionByName(more)
    return out
