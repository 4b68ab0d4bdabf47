"""The corpus operators applied to whole tables: one function of (session, folder) per result.

The folder holds ``documents``, ``labels``, ``pages``, ``embeddings`` and
``benchmark`` as Parquet. Each function adapts an operator's output to a compact digest.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.collocations import collocations, phrase_counts
from starloom.llm.html_text import extract_text
from starloom.llm.language import identify_language, learn_languages
from starloom.llm.packing import pack_documents
from starloom.llm.pieces import decode_pieces, encode_pieces
from starloom.llm.quality_model import learn_quality, quality_score
from starloom.llm.quality_rules import judge_quality
from starloom.llm.ranked import rank_documents
from starloom.llm.secrets import PATTERNS, find_secrets
from starloom.llm.sharding import write_shards
from starloom.llm.simhash import near_duplicate_groups
from starloom.llm.topk import nearest_by_product
from starloom.llm.warc import read_archives, write_archives
from starloom.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(id_column: str, folds: int) -> Column:
    """A row's fold for held-out tests, from a checksum of its id."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds


def secrets_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per known format and all spans as ``kind:start:end``.

    Positions count code points and ends are exclusive. ``base_sha256`` digests
    the spans of the known formats alone.
    """
    found = find_secrets(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"].isin(*(p.kind for p in PATTERNS)))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(p.kind) for p in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash (hexadecimal) and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document.

    ``base_failed`` marks texts of under 50 words or with over half of them in
    repeated three-word windows; ``kept`` needs every rule to hold.
    """
    judged = judge_quality(_table(spark, folder, "documents")).select("doc_id", "quality.measures.*", "quality.kept", "quality.failed")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base.alias("base_failed"),
        (~base & F.col("kept")).alias("kept"),
        "failed",
    )


def document_quality(spark: SparkSession, folder: str, folds: int = 5, least_score: float = 0.3) -> DataFrame:
    """Learned quality of every document; fold 0 of ``folds`` is held out of training."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = learn_quality(documents, labels.where(_fold("doc_id", folds) != 0))
    scored = documents.select(
        "doc_id", (_fold("doc_id", folds) == 0).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))


def document_languages(spark: SparkSession, folder: str, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Predicted language of every document; fold ``held_out`` of ``folds`` takes no part in training."""
    documents = _table(spark, folder, "documents")
    fold = _fold("doc_id", folds)
    named = identify_language(documents, learn_languages(documents.where(fold != held_out)))
    return named.select("doc_id", (fold == held_out).alias("held_out"), "language.lang_pred", "language.score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder, read them back, and list the records."""
    pages = _table(spark, folder, "pages")
    records = read_archives(write_archives(pages, scratch_path(spark, "warc")), with_payload=False)
    key = pages.schema["page_id"].dataType

    def page(name: str) -> Column:
        return F.when(F.col(name) != "", F.col(name)).cast(key)

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the environment variable TOKENIZER_DIR.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return pack_documents(_table(spark, folder, "documents"), path, with_ids=False)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` best inner products for each row whose id is divisible by ``every``, over components in 1/``scale`` steps."""
    rows = _table(spark, folder, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    whole = rows.where(finite).select("vec_id", steps.alias("vector"))
    return nearest_by_product(whole, F.col("vec_id") % every == 0, k=k)


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, n: int = 3) -> DataFrame:
    """The ``n`` best segmentations of every document: scores, piece counts and digests, and whether the best decodes back.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model`` and defaults to the environment variable TOKENIZER_DIR.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    encoded = encode_pieces(_table(spark, folder, "documents"), path, n=n)
    decoded = decode_pieces(encoded.withColumn("ids", F.get("segmentations", F.lit(0))["ids"]), path, into="decoded")
    digests = F.transform(
        "segmentations",
        lambda s: F.struct(s["score"].alias("score"), F.size(s["ids"]).alias("n_pieces"), F.xxhash64(s["ids"]).alias("ids_hash")),
    )
    return decoded.select(
        "doc_id", F.size("ids").alias("n_pieces"), digests.alias("segmentations"), F.col("decoded").eqNullSafe(F.col("text")).alias("exact")
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best collocations of every language, among phrases of 2 to 4 words found 30 times or more."""
    return collocations(phrase_counts(_table(spark, folder, "documents")))


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight randomly ordered shards of equal row counts, as written and read back."""
    rows = _table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return write_shards(rows, scratch_path(spark, "shards")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by shared terms."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
