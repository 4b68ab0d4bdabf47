"""Turn a table of raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and
returns a DataFrame; all but the last keep the columns of ``documents``
(doc_id, text, lang, source, n_chars). ``run`` applies them to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.columns import free_name
from starloom.llm.language import UNKNOWN, identify_language, learn_languages
from starloom.llm.packing import pack_documents
from starloom.llm.quality_rules import judge_quality
from starloom.llm.secrets import find_secrets, redacted
from starloom.llm.simhash import drop_near_duplicates
from starloom.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in none of the languages that ``lang`` names; missing ``lang`` values are filled with the prediction."""
    name = free_name(docs, "language")
    named = identify_language(docs, learn_languages(docs), into=name, only_learned=True)
    known = named.where(F.col(f"{name}.lang_pred") != UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", f"{name}.lang_pred")).select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that break a quality rule."""
    name = free_name(docs, "quality")
    return judge_quality(docs, into=name).where(F.col(f"{name}.kept")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs, words=3, radius=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in texts by a mark; ``n_chars`` follows the new text."""
    name = free_name(docs, "secrets")
    found = find_secrets(docs, into=name)
    clean = found.withColumn("text", F.when(F.size(name) > 0, redacted(F.col("text"), F.col(name))).otherwise(F.col("text")))
    length = F.when(F.size(name) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences; the tokenizer lies in the folder TOKENIZER_DIR names."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents`` in ``folder``, writing each result before the next stage reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace("_", "-"))
    return docs
