"""Held-out accuracy of the language and quality models, and their odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import queries
from starloom.llm.language import fit_language_model, identify_language, ngram_slots
from starloom.llm.quality_model import fit_quality_model, quality_score


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_language_of_held_out_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    tested = queries.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    right, low, high = tested.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and 0 <= low <= high <= 1


def test_texts_in_unlearned_languages_are_dropped_and_clean_ones_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null")
    # Invented lines in languages and scripts that the documents do not have.
    foreign = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności", "Все люди рождаются свободными и равными"]
    made = spark.createDataFrame([(-1 - k, t, None, "made", len(t)) for k, t in enumerate(foreign)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(made), folder)
    assert kept.where("doc_id < 0").count() == 0
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").join(docs, "doc_id")
    assert good.join(kept, "doc_id", "left_anti").count() == 0


def test_quality_of_held_out_texts(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    tested = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    right, kept = tested.select(
        F.avg((F.col("quality") == F.col("predicted")).cast("int")), F.avg(F.when(F.col("quality") == 1, F.col("predicted")))
    ).first()
    assert right > 0.9 and kept > 0.98


def test_texts_without_letters_have_no_language(spark):
    examples = [("en", ngram_slots("the house by the river")), ("fr", ngram_slots("la maison au bord de la rivière"))]
    texts = spark.createDataFrame([("½ ² ① _ 7",), ("½ the house",), ("7" * 100_000 + " maison",)], "text string")
    named = identify_language(texts, fit_language_model(examples)).select("language.lang_pred").collect()
    assert [r[0] for r in named] == ["und", "en", "fr"]


def test_models_without_examples_and_texts_without_letters(spark):
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("word",)], "text string")
    named = identify_language(odd, fit_language_model([])).select("language.*").distinct().collect()
    assert [tuple(r) for r in named] == [("und", 0.0)]
    assert {r[0] for r in odd.select(quality_score(F.col("text"), fit_quality_model([]))).collect()} == {0.5}
