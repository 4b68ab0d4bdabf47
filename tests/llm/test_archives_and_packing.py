"""WARC round trips, packed sequences and piece lattices."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.packing import balanced_windows, pack_documents, packed_windows
from starloom.llm.pieces import PieceModel, decode_pieces, encode_pieces
from starloom.llm.warc import archive_files, read_archives, write_archives

WORDS = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
PIECES = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
# Invented pages: copies, missing and empty payloads, and a payload that holds the gzip signature.
PAGES = [(1, "http://a/ü", "<p>x"), (2, None, "<p>x"), (3, "http://a", None), (4, "http://a", ""), (5, "u", "\x1f\x8b\x08" * 900)]


def test_pages_come_back_from_any_split(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archives(pages, f"file://{tmp_path}")
    for split in (64, 1 << 20):
        rows = read_archives(archive_files(spark, f"file://{tmp_path}"), split).collect()
        assert len(rows) == len(PAGES)
        for row in rows:
            payload = (PAGES[int(row["record_id"]) - 1][2] or "").encode()
            first = {"2": "1", "4": "3"}.get(row["record_id"])
            assert (row["record_type"], row["refers_to"]) == ("revisit" if first else "response", first)
            assert row["payload_bytes"] == len(payload)
            assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert row["payload"] == (None if first else payload)


def test_a_common_page_is_written_by_many_tasks(spark, tmp_path):
    html = F.when(F.col("id") % 2 == 0, "<p>Not found").otherwise(F.concat(F.lit("<p>Page "), "id"))
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("http://a").alias("url"), html.alias("html"))
    # Without these settings, so small a table would be joined and written in one task.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        files = write_archives(pages, f"file://{tmp_path}").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    revisits = []
    for file in files:
        records = read_archives(spark.createDataFrame([file])).where("record_type = 'revisit'")
        revisits.append(records.where("refers_to = '0'").count())
    assert sum(revisits) == 199 and max(revisits) < 100


def test_every_page_is_listed_once(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet")
    listed = queries.archived_pages(spark, odd_dir)
    assert collections.Counter(r[0] for r in listed.select("page_id").collect()) == collections.Counter(
        r[0] for r in pages.select("page_id").collect()
    )


def test_windows_are_nearly_equal_and_never_too_full():
    sizes = [(k * 37) % 100 + 1 for k in range(200)]
    totals = [sum(sizes[i] for i in w) for w in balanced_windows(sizes, 10)]
    assert sum(totals) == sum(sizes) and max(totals) - min(totals) <= 2
    assert sorted(i for w in packed_windows([60, 60, 60], 100) for i in w) == [0, 1, 2]
    assert len(packed_windows([60, 60, 60], 100)) == 3


def test_pieces_cover_every_document_exactly(spark):
    texts = [None, "", "it's THE'RE, ﬁ é́ <|endoftext|> 12ab", "a\x1cb", "Wörter, words; mots " * 900, "same", "same"]
    df = spark.createDataFrame(list(enumerate(texts)), "Id long, text string")
    rows = pack_documents(df, WORDS, id_column="Id").collect()
    tokenizer = Tokenizer.from_file(WORDS)
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r["Id"] == k), key=lambda r: r["start"])
        assert [i for p in pieces for i in p["ids"]] == ids
        for p in pieces:
            part = np.array(ids[p["start"] : p["start"] + p["length"]], "<u4").tobytes()
            assert (p["ids_crc32"], p["doc_tokens"]) == (zlib.crc32(part), len(ids))
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        ends = [0, *(o + n for o, n in sorted(placed))]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 2048


def test_little_padding(spark, data_root):
    filled = queries.packed_documents(spark, f"{data_root}/sf0.01").groupBy("sequence_id").agg(F.sum("length").alias("n"))
    tokens, sequences = filled.agg(F.sum("n"), F.count("*")).first()
    assert tokens > 0.98 * 2048 * sequences


@pytest.fixture(scope="module")
def model():
    with open(PIECES, "rb") as file:
        return PieceModel(file.read())


def every_segmentation(model, text, free, at=0):
    """All (cost, ids) from ``at`` on; ``free`` holds the places of the encoding's own pieces."""
    if at == len(text):
        return [(0, ())]
    steps = [(end, *model.pieces[text[at:end]]) for end in range(at + 1, len(text) + 1) if text[at:end] in model.pieces]
    steps = [(end, (i,), cost) for end, i, cost in steps]
    if text[at] not in model.pieces:
        spelt = text[at].encode()
        steps.append((at + 1, tuple(model.bytes[b] for b in spelt), 20_000 * len(spelt)))
    return [
        ((0 if (at, end) in free else cost) + rest, ids + more)
        for end, ids, cost in steps
        for rest, more in every_segmentation(model, text, free, end)
    ]


@pytest.mark.parametrize("text", ["hello a", "the cat é☃", " a  b c", "zqxj", "☃☃", "aaaaaaaa", ""])
def test_best_segmentations_match_a_full_search(model, text):
    own, plain = model.model.encode(text), model.model.normalize(text)
    ends = np.cumsum([0, *model.widths[own]]).tolist()
    assert ends[-1] == len(plain)
    expected = sorted(cost for cost, _ in every_segmentation(model, plain, set(zip(ends, ends[1:], strict=False))))[:5]
    (found,) = model.segmentations([text], 5)
    assert [cost for cost, _ in found] == expected
    assert found[0][1].tolist() == own
    assert len({tuple(ids) for _, ids in found}) == len(found)
    assert {model.decode(ids) for _, ids in found} == {text}


def test_very_long_words_and_texts_are_encoded_whole(model):
    texts = ["a" * 30_000, "Ab1-" * 10_000, "words and more " * 20_000]
    for text, found in zip(texts, model.segmentations(texts, 3), strict=True):
        assert found[0][1].tolist() == model.model.encode(text)
        assert len(found) == 3 and {model.decode(ids) for _, ids in found} == {text}


def test_the_best_pieces_are_the_tokenizers_own(spark, model, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text")
    rows = encode_pieces(docs, PIECES, n=2).collect()
    assert rows and all(r["segmentations"][0]["ids"] == model.model.encode(r["text"]) for r in rows if r["text"] is not None)


def test_missing_and_repeated_texts_and_empty_tables(spark):
    df = spark.createDataFrame([(None, 1), ("", 2), ("same", 3), ("same", 4)], "text string, segmentations long")
    rows = [r["pieces"] for r in encode_pieces(df, PIECES, into="pieces").collect()]
    assert rows[0] is None and [list(s["ids"]) for s in rows[1]] == [[]] and rows[2] == rows[3]
    assert encode_pieces(df.limit(0), PIECES).count() == 0


def test_texts_decode_back(spark, odd_dir):
    docs = encode_pieces(spark.read.parquet(f"{odd_dir}/documents.parquet"), PIECES, n=2)
    back = decode_pieces(docs.withColumn("ids", F.get("segmentations", F.lit(0))["ids"]), PIECES, into="back")
    assert back.where(~F.col("back").eqNullSafe(F.col("text"))).count() == 0
