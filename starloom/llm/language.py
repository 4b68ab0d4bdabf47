"""Language identification with string kernels.

Two texts are as similar as their sets of character n-grams overlap, summed
over n-gram lengths (a blended-spectrum presence kernel). A few labelled texts
serve as landmarks: the Nystroem method maps every text to its similarities
with them, and one ridge regression per language separates it from the rest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.sampling import labelled_features

LENGTHS = (1, 2, 3)
SLOTS = 1 << 16
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngram_slots(text: str) -> np.ndarray:
    """Sorted slots of the distinct character n-grams of ``text``; each length has its own range of slots.

    Case is ignored, and everything between two runs of letters counts as one space.
    """
    letters = _NOT_LETTERS.sub(" ", f" {text} ".lower())
    codes = np.frombuffer(letters.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    present = []
    for k, n in enumerate(LENGTHS):
        if len(codes) < n:
            continue
        hashed = np.zeros(len(codes) - n + 1, dtype=np.uint64)
        for at in range(n):
            hashed = (hashed + codes[at : len(codes) - n + 1 + at]) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(29)
        seen = np.zeros(SLOTS, dtype=bool)
        seen[(hashed >> np.uint64(17)) % np.uint64(SLOTS)] = True
        present.append(np.flatnonzero(seen) + k * SLOTS)
    return np.concatenate(present).astype(np.int32)


@dataclass(frozen=True)
class Landmarks:
    """Presence of n-grams in the landmark texts (slots by landmarks, 0 or 1), and set sizes per n-gram length."""

    present: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Landmarks, and ridge weights from similarities to languages (the last row is the bias).

    ``usual`` marks the slots of the longest n-grams usual in some language, and
    ``least_usual`` is the share of them that texts in these languages have at least.
    """

    landmarks: Landmarks
    weights: np.ndarray
    languages: tuple[str, ...]
    usual: np.ndarray
    least_usual: float


def _by_length(slots: np.ndarray) -> list[np.ndarray]:
    return np.split(slots, np.searchsorted(slots, SLOTS * np.arange(1, len(LENGTHS))))


def make_landmarks(texts: list[np.ndarray]) -> Landmarks:
    """Landmarks from the n-gram slots of some texts."""
    present = np.zeros((len(LENGTHS) * SLOTS, len(texts)), dtype=np.uint8)
    for column, slots in enumerate(texts):
        present[slots, column] = 1
    return Landmarks(present, np.array([[max(1, len(p)) for p in _by_length(s)] for s in texts]).reshape(-1, len(LENGTHS)).T)


def similarities(texts: list[np.ndarray], landmarks: Landmarks, rows: int = 4096) -> np.ndarray:
    """Kernel values of every text with every landmark: a sparse 0/1 matrix times the landmark matrix.

    Per n-gram length the overlap is divided by the geometric mean of the two
    set sizes, and lengths are averaged. ``rows`` landmark rows are summed at a time.
    """
    out = np.zeros((len(texts), landmarks.present.shape[1]))
    for row, slots in enumerate(texts):
        for part, sizes in zip(_by_length(slots), landmarks.sizes, strict=True):
            shared = sum(landmarks.present[part[at : at + rows]].sum(axis=0, dtype=np.int32) for at in range(0, len(part), rows))
            out[row] += shared / np.sqrt(max(1, len(part)) * sizes)
    return out / len(LENGTHS)


def _longest(slots: np.ndarray) -> np.ndarray:
    return _by_length(slots)[-1] - (len(LENGTHS) - 1) * SLOTS


def usual_ngrams(by_language: dict[str, list[np.ndarray]]) -> tuple[np.ndarray, float]:
    """The longest n-grams in a fiftieth of some language's texts, and the least share of them in a text.

    Languages count together, as a text may mix them. Every fourth text is held
    out to set the least share: four fifths of what all but a hundredth of a
    language's texts reach. It is 0 if there are too few texts to hold one out.
    """
    usual = np.zeros(SLOTS, dtype=bool)
    for texts in by_language.values():
        learned, counts = [s for k, s in enumerate(texts) if k % 4 != 3], np.zeros(SLOTS, dtype=np.int64)
        for slots in learned:
            counts[_longest(slots)] += 1
        usual |= counts >= max(1, len(learned) / 50)
    shares = [[usual[_longest(s)].mean() for s in texts[3::4] if len(_longest(s))] for texts in by_language.values()]
    return usual, 0.8 * min((float(np.quantile(s, 0.01)) for s in shares if s), default=0.0)


def is_usual(slots: np.ndarray, usual: np.ndarray, least: float) -> bool:
    """Whether a text has enough usual n-grams; a short text may fall short by three standard deviations."""
    longest = _longest(slots)
    return not len(longest) or usual[longest].mean() >= least - 3 * np.sqrt(least * (1 - least) / len(longest))


def fit_language_model(
    examples: list[tuple[str, np.ndarray]], landmarks_per_language: int = 16, ridge: float = 1e-2
) -> LanguageModel:
    """Fit landmarks and one-versus-rest kernel ridge weights on (language, slots) examples."""
    languages = tuple(sorted({language for language, _ in examples}))
    if not languages:
        return LanguageModel(make_landmarks([]), np.zeros((1, 0)), (), np.zeros(SLOTS, dtype=bool), 0.0)
    by_language = {language: [s for x, s in examples if x == language] for language in languages}
    # Long texts first: they hold the most n-grams of their language.
    chosen = [s for xs in by_language.values() for s in sorted(xs, key=len, reverse=True)[:landmarks_per_language]]
    landmarks = make_landmarks(chosen)
    values, vectors = np.linalg.eigh(similarities(chosen, landmarks))
    usable = values > 1e-6 * values.max()
    project = vectors[:, usable] / np.sqrt(values[usable])
    mapped = similarities([s for _, s in examples], landmarks) @ project
    mapped = np.hstack([mapped, np.ones((len(mapped), 1))])
    targets = np.array([[1.0 if x == language else -1.0 for language in languages] for x, _ in examples])
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(mapped) * 1e-2 * np.eye(mapped.shape[1]), mapped.T @ targets)
    weights = np.vstack([project @ solved[:-1], solved[-1:]])
    return LanguageModel(landmarks, weights, languages, *usual_ngrams(by_language))


def learn_languages(
    df: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang", rows_per_language: int = 400
) -> LanguageModel:
    """Fit a model on up to ``rows_per_language`` labelled texts of every language in ``df``."""
    key = F.col(f"`{id_column}`").alias("id")
    texts = df.select(key, F.col(f"`{text}`").alias("text"))
    labels = df.select(key, F.col(f"`{language}`").alias("label"))

    def features(value: str) -> tuple[np.ndarray, np.ndarray]:
        return ngram_slots(value), np.empty(0, np.int32)

    return fit_language_model([(x, s) for x, s, _ in labelled_features(texts, labels, rows_per_language, features)])


def language_of(text: Column, model: LanguageModel, batch: int = 256, only_learned: bool = False) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a text column.

    The language is ``und`` with score 0 where the text is NULL or has no letter
    (and everywhere if the model saw no language). Ties go to the language that
    sorts first. The score compares the learned languages with each other, so a text
    in none of them has one too; with ``only_learned`` such texts are ``und``, known
    by how few of their n-grams are usual in any learned language.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    def predicted(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        known = np.flatnonzero([bool(m.languages) and t is not None and any(map(str.isalpha, t)) for t in texts])
        for at in range(0, len(known), batch):
            rows = known[at : at + batch]
            slots = [ngram_slots(texts.iloc[r]) for r in rows]
            values = similarities(slots, m.landmarks) @ m.weights[:-1] + m.weights[-1]
            best = values.argmax(axis=1)
            names[rows] = np.array(m.languages, dtype=object)[best]
            scores[rows] = np.clip((values[np.arange(len(rows)), best] + 1) / 2, 0, 1)
            if only_learned:
                foreign = [not is_usual(s, m.usual, m.least_usual) for s in slots]
                names[rows[foreign]], scores[rows[foreign]] = UNKNOWN, 0
        return pd.DataFrame({"lang_pred": names, "score": scores})

    # Spark copies a deterministic function into every place that uses its result, and would run it for each.
    return F.pandas_udf(predicted, "lang_pred string, score double").asNondeterministic()(text)


def identify_language(
    df: DataFrame, model: LanguageModel, text: str = "text", into: str = "language", only_learned: bool = False
) -> DataFrame:
    """Add the struct ``into`` with the predicted language of ``text`` and its score; equal texts get equal results."""
    return df.withColumn(into, language_of(F.col(f"`{text}`"), model, only_learned=only_learned))
