"""Ranked documents against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

from starloom.llm.ranked import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    found = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in found:
            m = 50 + 50 * c.total() * n_docs // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) & c.keys()
            )
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_ranking_matches_brute_force(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").limit(25)
    # An item of more than 64 terms, one of terms that all documents miss, and one without terms.
    long = " ".join(r["text"] or "" for r in docs.limit(2).collect())[:3000]
    items = items.unionByName(spark.createDataFrame([(9001, long), (9002, "zzqx zzqy"), (9003, None), (9001, long)], items.schema))
    for extra, at_once in ((0, 4096), (3, 7)):
        some = docs.union(docs.limit(200)) if extra else docs
        expected = brute_force([tuple(r) for r in some.collect()], [tuple(r) for r in items.collect()], 20)
        found = rank_documents(some.repartition(3), items, k=20, items_at_once=at_once)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == expected


def test_no_documents_or_no_items(spark):
    none = spark.createDataFrame([], "doc_id long, text string, ID long")
    one = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert rank_documents(none, one).count() == 0
    assert rank_documents(one.withColumnRenamed("item_id", "doc_id"), one.limit(0)).count() == 0
