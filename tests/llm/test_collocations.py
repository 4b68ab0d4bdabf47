"""Phrase counts and scores against plain counting."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from starloom.llm.collocations import Summary, _counted_keys, collocations, phrase_counts


def plain_counts(rows):
    counts = Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und", ()] += len(words)
            counts.update((lang or "und", tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(counts, least, top):
    frequent = {k: a for k, a in counts.items() if k[1] and a >= least}
    held = defaultdict(int)
    for (lang, words), a in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                held[lang, words[i : i + n]] = max(held[lang, words[i : i + n]], a)
    found = defaultdict(list)
    for (lang, words), a in frequent.items():
        if len(words) < 2 or 100 * held[lang, words] >= 80 * a:
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return [
        (lang, rank, phrase.decode(), -a, left, right, counts[lang, ()], -score)
        for lang, xs in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(xs)[:top], 1)
    ]


def test_collocations_match_plain_counting(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text", "lang").collect()]
    # Made-up texts: odd white space, marks side by side, capital letters beyond ASCII, the same text often.
    rows += [("Été  rouge,ÉTÉ\trouge;;b\x0ba \x1c b c.", None), (None, "fr"), ("", "fr"), ("New York is new", "xx")] * 31
    df = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    counts = plain_counts(rows)
    for bits in (27, 16):
        found = phrase_counts(df, partitions=3, bits=bits)
        got = {(r["lang"], tuple(r["phrase"].split(" ")) if r["n_words"] else ()): r["count"] for r in found.collect()}
        assert got == {k: a for k, a in counts.items() if a >= 30 or not k[1]}
    assert sorted(map(tuple, collocations(found, top=50).collect())) == sorted(plain_collocations(counts, 30, 50))


def test_summaries_lose_no_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.minimum(rng.zipf(1.3, 400_000), 100_000).astype(np.uint32)
    summary = Summary(len(keys) // 30 + 1)
    for part in np.split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
    true = Counter(keys.tolist())
    assert summary.lowered > 0
    assert {k for k, a in true.items() if a >= 30} <= set(summary.possible(30).tolist())


def test_no_texts(spark):
    none = spark.createDataFrame([], "text string, lang string, LANG_ string")
    assert collocations(phrase_counts(none)).count() == 0


def test_counting_keys_needs_little_memory_beside_them():
    parts = [np.arange(500_000, dtype=np.uint64)[::-1] % np.uint64(1000) for _ in range(4)]
    tracemalloc.start()
    try:
        keys, counts = _counted_keys(parts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert keys.tolist() == list(range(1000)) and counts.tolist() == [2000] * 1000
    # The keys themselves take 16 MB.
    assert peak < 24e6
    assert [len(x) for x in _counted_keys([np.empty(0, np.uint64)])] == [0, 0]


def test_counted_slices_are_not_stored(spark, monkeypatch):
    stored = []
    monkeypatch.setattr("starloom.llm.collocations.materialize", lambda df, purpose: stored.append(purpose) or df)
    df = spark.createDataFrame([("a b c", "xx")] * 40, "text string, lang string")
    assert phrase_counts(df, partitions=2).where("n_words = 3").first()["count"] == 40
    assert not stored
