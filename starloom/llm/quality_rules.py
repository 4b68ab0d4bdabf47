"""Rule-based text quality: a table of thresholds compiled into one projection.

Every measure is built from Spark expressions, so a scan, the measures and the
verdict run in one stage without a shuffle, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.columns import let, words

# Frequent function words of English, German, French and Spanish, as they stand inside sentences.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "dans", "de", "des", "du", "est", "et", "la", "le", "les", "pour", "que", "qui", "un", "une",
    "con", "del", "el", "en", "las", "los", "no", "por", "se", "y",
)

# A whole word without any letter.
_NO_LETTER_WORD = "(?<![^\\t-\\r ])[^\\p{L}\\t-\\r ]++(?![^\\t-\\r ])"


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``measure`` lies between ``least`` and ``most``, both included."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


# Per text: words, mean word length, symbols per word, and shares of words or lines.
RULES = (
    Rule("n_words", least=50),
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.02),
    Rule("letter_word_ratio", least=0.7),
    Rule("repeat_word_ratio", most=0.5),
    Rule("dup_line_ratio", most=0.5),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
)


def _repeat_words(ws: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash; sorting hashes with their positions
    puts equal windows side by side.
    """

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda a, x: a + x,
        )

    def repeated(windows: Column) -> Column:
        def hash_at(k: Column) -> Column:
            return F.get(windows, k)["h"]

        same = F.filter(windows, lambda w, k: (w["h"] == hash_at(k + 1)) | ((k > 0) & (w["h"] == hash_at(k - 1))))
        return let(F.sort_array(F.transform(same, lambda w: w["p"])), covered)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(ws) - 3),
        lambda p: F.struct(F.xxhash64(ws[p], ws[p + 1], ws[p + 2]).alias("h"), p.alias("p")),
    )
    return F.when(F.size(ws) >= 4, let(F.sort_array(windows), repeated)).otherwise(F.lit(0).cast("long"))


def text_measures(text: Column) -> Column:
    """A struct of counts and ratios of one text; NULL counts as empty, and ratios of nothing are 0."""
    text = F.coalesce(text, F.lit(""))

    def long(c: Column) -> Column:
        return c.cast("long")

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    def counts(ws: Column, lines: Column) -> Column:
        return F.struct(
            long(F.size(ws)).alias("n_words"),
            long(F.length(F.array_join(ws, ""))).alias("word_chars"),
            long(F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).alias("n_symbols"),
            long(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            _repeat_words(ws).alias("n_repeat_words"),
            long(F.size(lines)).alias("n_lines"),
            long(F.size(F.filter(ws, lambda w: w.isin(*STOP_WORDS)))).alias("n_stop_words"),
            long(F.size(ws) - F.regexp_count(text, F.lit(_NO_LETTER_WORD))).alias("n_letter_words"),
            long(F.size(F.filter(lines, lambda x: x.rlike("^[\\t-\\r ]*[-*•‣·]")))).alias("n_bullet_lines"),
            long(F.size(F.filter(lines, lambda x: x.rlike("(\\.\\.\\.|…)[\\t-\\r ]*$")))).alias("n_ellipsis_lines"),
        )

    def ratios(c: Column) -> Column:
        kept = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(
            *(c[name].alias(name) for name in kept),
            ratio(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
            ratio(c["n_symbols"], c["n_words"]).alias("symbol_ratio"),
            ratio(c["n_stop_words"], c["n_words"]).alias("stop_word_ratio"),
            ratio(c["n_letter_words"], c["n_words"]).alias("letter_word_ratio"),
            ratio(c["n_repeat_words"], c["n_words"]).alias("repeat_word_ratio"),
            ratio(c["n_dup_lines"], c["n_lines"]).alias("dup_line_ratio"),
            ratio(c["n_bullet_lines"], c["n_lines"]).alias("bullet_line_ratio"),
            ratio(c["n_ellipsis_lines"], c["n_lines"]).alias("ellipsis_line_ratio"),
        )

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\t-\\r ]"))
    return let(let(words(text), lambda ws: let(lines, lambda ls: counts(ws, ls))), ratios)


def failed_rules(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the measures that lie outside their limits, in the table's order."""
    return F.array_compact(
        F.array(*(F.when(~measures[r.measure].between(r.least, r.most), F.lit(r.measure)) for r in rules))
    )


def judge_quality(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, into: str = "quality") -> DataFrame:
    """Add the struct ``into``: every measure of ``text``, ``failed`` (rule names) and ``kept``.

    NULL and empty texts have no words; with the standard rules they fail.
    Rows are judged alone, so repeated rows get equal verdicts.
    """
    judged = let(
        text_measures(F.col(f"`{text}`")),
        lambda m: F.struct(m.alias("measures"), failed_rules(m, rules).alias("failed")),
    )
    return df.withColumn(into, judged).withColumn(into, F.col(into).withField("kept", F.size(F.col(into)["failed"]) == 0))
