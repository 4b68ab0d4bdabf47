"""A learned text-quality score: logistic regression on hashed word n-grams.

Weights are trained by follow-the-regularised-leader updates, which keep most
of them at exactly zero, and a text's score is one sparse dot product.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.sampling import labelled_features

SLOTS = 1 << 18
_UPPER, _LOWER, _DIGIT = re.compile(r"[A-ZÀ-ÖØ-Þ]+"), re.compile(r"[^\W\d_A-Z]+"), re.compile(r"\d+")
_SAME = zlib.crc32(b"same word again")


def word_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots and counts of the hashed word n-grams of ``text``.

    Single words and pairs are hashed twice: as written in lower case, and by
    shape (runs of capitals, small letters and digits shortened to one sign,
    repeats of the previous word marked), so that unseen words still tell
    something.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.int32)
    shapes = _DIGIT.sub("0", _LOWER.sub("a", _UPPER.sub("A", text))).split()
    known: dict[str, int] = {}
    shape = np.array([known.get(s) or known.setdefault(s, zlib.crc32(s.encode())) for s in shapes], dtype=np.uint64)
    plain = np.array([zlib.crc32(w.encode()) for w in words], dtype=np.uint64)
    if len(shape) == len(plain):
        shape[1:][plain[1:] == plain[:-1]] = _SAME
    grams = [plain, shape + np.uint64(1 << 33)]
    for k, single in enumerate((plain, shape)):
        grams.append(single[:-1] * np.uint64(31) + single[1:] * np.uint64(1_000_003) + np.uint64((k + 2) << 34))
    mixed = np.concatenate(grams) * np.uint64(0x9E3779B97F4A7C15)
    slots, counts = np.unique((mixed >> np.uint64(40)) % np.uint64(SLOTS), return_counts=True)
    return slots.astype(np.int32), counts.astype(np.int32)


def _values(counts: np.ndarray) -> np.ndarray:
    """Damped counts of one text, scaled to length one."""
    damped = np.log1p(counts)
    return damped / max(np.sqrt(damped @ damped), 1e-9)


@dataclass(frozen=True)
class QualityModel:
    """Weights by slot, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, slots: np.ndarray, counts: np.ndarray) -> float:
        margin = self.bias + (self.weights[slots] @ _values(counts) if len(slots) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_quality_model(
    examples: list[tuple[int, np.ndarray, np.ndarray]],
    least_updates: int = 16_000,
    rate: float = 0.5,
    l1: float = 1e-3,
    l2: float = 1e-2,
) -> QualityModel:
    """Train on (label, slots, counts) examples with per-slot FTRL-proximal updates.

    For each slot z sums adjusted gradients and n squared ones; the weight is
    the minimiser of the regularised sum, zero while |z| is at most ``l1``.
    The bias is an ordinary slot that every text has and that is not regularised.
    Passes over the examples are repeated until ``least_updates`` were made.
    """
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    order = np.random.default_rng(7)

    def weights(at) -> np.ndarray:
        bias = np.asarray(at) == SLOTS
        shrunk = np.where(bias, z[at], np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0))
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + np.where(bias, 0, l2))

    for _ in range(math.ceil(least_updates / len(examples)) if examples else 0):
        for k in order.permutation(len(examples)):
            label, slots, counts = examples[k]
            at, x = np.append(slots, SLOTS), np.append(_values(counts), 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / rate * w
            n[at] += gradient**2
    final = weights(np.arange(SLOTS + 1))
    return QualityModel(final[:-1].astype(np.float32), float(final[-1]))


def learn_quality(
    df: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    rows_per_label: int = 3000,
) -> QualityModel:
    """Fit a model on up to ``rows_per_label`` texts of each label (0 or 1) in ``labels``.

    Labels are matched by id. The sample holds the labels in other shares than
    the corpus, so the bias is moved back to the shares found in ``labels``.
    """
    key = f"`{id_column}`"
    marks = labels.select(F.col(key).alias("id"), F.col(f"`{label}`").cast("int").alias("label"))
    texts = df.select(F.col(key).alias("id"), F.col(f"`{text}`").alias("text"))
    examples = labelled_features(texts, marks, rows_per_label, word_ngrams)
    model = fit_quality_model(examples)
    good, total = marks.dropna().agg(F.sum("label"), F.count("*")).first()
    sampled = sum(x for x, _, _ in examples)
    if not examples or not 0 < sampled < len(examples) or not 0 < good < total:
        return model
    shift = np.log(good / (total - good)) - np.log(sampled / (len(examples) - sampled))
    return QualityModel(model.weights, model.bias + float(shift))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good; NULL and empty texts get the score of no words."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(*word_ngrams(t or "")) for t in texts], dtype="float64")

    return scored(text)
