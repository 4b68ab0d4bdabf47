"""Find and redact credentials in text with Spark expressions only.

Two detectors add spans. Known formats (assignments, access keys, long hex
strings) are matched by pattern. Unknown formats are found by randomness: a
window slides over each long candidate string, the counts of its characters
are updated by one arrival and one departure per step, and the candidate is
reported when some window's Shannon entropy reaches its class's limit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.columns import let, running_totals


@dataclass(frozen=True)
class SecretPattern:
    """Matches of ``pattern`` count if its group ``group`` has ``least_chars`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least_chars: int = 1


@dataclass(frozen=True)
class EntropyClass:
    """Candidates matched by ``pattern`` count if a window of ``window`` characters has ``least_bits`` of entropy."""

    pattern: str
    alphabet: str
    least_bits: float
    window: int = 20


PATTERNS = (
    SecretPattern(
        "assign",
        "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_chars=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", least_chars=20),
    # A run is matched whole, so asking for 24 in the pattern drops the same runs as measuring them.
    SecretPattern("hex", "[0-9a-f]{24,}", least_chars=24),
)

# Digits and upper- and lower-case letters must mix, which ordinary words do not.
ENTROPY_CLASSES = (
    EntropyClass("(?<![0-9A-F])(?=[A-F]*[0-9])(?=[0-9]*[A-F])[0-9A-F]{24,}", "0123456789ABCDEF", 2.9),
    EntropyClass(
        "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[^A-Z\\s]*[A-Z])(?=[^a-z\\s]*[a-z])[A-Za-z0-9+/_-]{20,}",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
        3.7,
    ),
    # One case with digits, beyond hexadecimal. A digit before a letter tells them from words with a number behind.
    EntropyClass(
        "(?<![A-Za-z0-9])(?=[0-9a-f]*[g-z])(?=[a-z0-9]*[0-9][a-z])[a-z0-9]{20,}(?![A-Za-z0-9])",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        3.5,
    ),
    # Base32 seeds have 16 characters or more.
    EntropyClass(
        "(?<![A-Za-z0-9])(?=[0-9A-F]*[G-Z])(?=[A-Z0-9]*[0-9][A-Z])[A-Z0-9]{16,}(?![A-Za-z0-9])",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        3.3,
        window=16,
    ),
)

# A word or CamelCase name with numbers at its ends only; random strings mix cases and digits throughout.
# The repeated group is possessive, which Java matches in a loop instead of a call per repeat.
_WORD = "^[0-9]{0,8}(?:[A-Z]?[a-z]+|[A-Z]+)?(?:[A-Z][a-z]{2,})*+[0-9]{0,8}$"

# Random-looking strings that are public by nature: UUIDs, integrity digests and sample keys.
ALLOWED = (
    "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "^sha(1|256|384|512)-",
    "(?i)example|abcdefgh|01234567",
)


def _spans(text: Column, pattern: str, kind: str, keep, seed: Column | None = None) -> Column:
    """Spans of the matches of ``pattern`` that pass ``keep(match text, k)``; positions count code points.

    The pieces between matches come from splitting at the same pattern, so the
    running total of piece and match lengths gives each match's place.
    """
    matches, pieces = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def placed(ms: Column, before: Column) -> Column:
        lengths = F.transform(ms, lambda m, k: (F.length(before[k]) + F.length(m)).cast("long"))
        return let(
            running_totals(lengths),
            lambda totals: F.filter(
                F.transform(
                    ms,
                    lambda m, k: F.when(
                        keep(m, k),
                        F.struct(
                            (totals[k] + F.length(before[k])).alias("start"),
                            (totals[k] + F.length(before[k]) + F.length(m)).alias("end"),
                            F.lit(kind).alias("kind"),
                        ),
                    ),
                ),
                lambda s: s.isNotNull(),
            ),
        )

    found = let(matches, lambda ms: let(pieces, lambda before: placed(ms, before)))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>"))


def _pattern_spans(text: Column, p: SecretPattern) -> Column:
    if not p.group:
        return _spans(text, p.pattern, p.kind, lambda m, k: F.length(m) >= p.least_chars)
    return _spans(
        text, p.pattern, p.kind, lambda m, k: F.length(F.regexp_extract(m, p.pattern, p.group)) >= p.least_chars
    )


def peak_entropy(string: Column, alphabet: str, window: int) -> Column:
    """Largest Shannon entropy, in bits per character, over windows of ``window`` characters of ``string``.

    With n the count of a character in a window of w, the entropy is
    log2(w) - sum(n * log2(n)) / w; a step changes two terms of the sum.
    Strings shorter than the window have entropy 0.
    """
    weigh = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)))
    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least")
    )

    def change(state: Column, at: Column, by: int) -> Column:
        count = state["counts"][at]
        return F.struct(
            F.transform(state["counts"], lambda n, k: F.when(k == at, n + by).otherwise(n)).alias("counts"),
            (state["sum"] + weigh[count + by] - weigh[count]).alias("sum"),
            state["least"].alias("least"),
        )

    def step(state: Column, k: Column, places: Column) -> Column:
        arrived = let(state, lambda s: change(s, places[k], 1))
        settled = F.when(k >= window, let(arrived, lambda s: change(s, places[k - window], -1))).otherwise(arrived)
        return let(
            settled,
            lambda s: F.struct(
                s["counts"].alias("counts"),
                s["sum"].alias("sum"),
                F.when(k >= window - 1, F.least(s["least"], s["sum"])).otherwise(s["least"]).alias("least"),
            ),
        )

    def scan(places: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.size(places) - 1), start, lambda s, k: step(s, k, places))["least"]

    places = F.transform(F.split(string, ""), lambda ch: F.position(ch, F.lit(alphabet)))
    return F.when(F.length(string) >= window, math.log2(window) - let(places, scan) / window).otherwise(F.lit(0.0))


def _is_path(string: Column) -> Column:
    """Whether ``string`` has three slashes or more and only words between its separators."""
    parts = F.split(string, "[-_+/]", -1)
    return (F.length(string) - F.length(F.replace(string, F.lit("/"), F.lit(""))) >= 3) & F.forall(parts, lambda p: p.rlike(_WORD))


def _entropy_spans(text: Column, c: EntropyClass, allowed: tuple[str, ...]) -> Column:
    def random(m: Column, k: Column) -> Column:
        known = _is_path(m)
        for pattern in allowed:
            known = known | m.rlike(pattern)
        return ~known & (peak_entropy(m, c.alphabet, c.window) >= c.least_bits)

    return _spans(text, c.pattern, "entropy", random)


def secret_spans(
    text: Column,
    patterns: tuple[SecretPattern, ...] = PATTERNS,
    classes: tuple[EntropyClass, ...] = ENTROPY_CLASSES,
    allowed: tuple[str, ...] = ALLOWED,
) -> Column:
    """All spans of secrets in ``text``: an array of (start, end, kind) by start, then kind as listed.

    Matches of known patterns always count; the allow list and paths only silence
    the entropy detector, whose finds are dropped where a known pattern overlaps or
    a longer find holds them.
    NULL and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    order = {p.kind: k for k, p in enumerate(patterns)} | {"entropy": len(patterns)}
    rank = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    known = F.concat(*(_pattern_spans(text, p) for p in patterns))
    random = F.concat(*(_entropy_spans(text, c, allowed) for c in classes))

    def held(r: Column, s: Column) -> Column:
        return (s["start"] <= r["start"]) & (r["end"] <= s["end"]) & (r["end"] - r["start"] < s["end"] - s["start"])

    def merged(ks: Column, rs: Column) -> Column:
        apart = F.filter(
            rs,
            lambda r: ~F.exists(ks, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])) & ~F.exists(rs, lambda s: held(r, s)),
        )
        keyed = F.transform(F.concat(ks, apart), lambda s: F.struct(s["start"], rank[s["kind"]], s["end"], s["kind"]))
        return F.transform(
            F.sort_array(keyed),
            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
        )

    return let(known, lambda ks: let(random, lambda rs: merged(ks, rs)))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, overlapping ones as one, replaced by ``mark``."""

    def rebuilt(ss: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

        def gap(a: Column, s: Column) -> Column:
            return F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int"))

        def rest(a: Column) -> Column:
            return F.substring(text, (a["at"] + 1).cast("int"), F.length(text))

        done = F.aggregate(
            ss,
            start,
            lambda a, s: F.struct(
                F.greatest(a["at"], s["end"]).alias("at"),
                F.when((s["start"] >= a["at"]) & ((s["start"] > a["at"]) | (a["at"] == 0)), F.array_append(a["parts"], gap(a, s)))
                .otherwise(a["parts"])
                .alias("parts"),
            ),
        )
        return let(done, lambda a: F.array_join(F.array_append(a["parts"], rest(a)), mark))

    return F.when(F.size(spans) > 0, let(spans, rebuilt)).otherwise(text)


def find_secrets(df: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the column ``into`` with the secret spans of ``text``; equal texts get equal spans."""
    return df.withColumn(into, secret_spans(F.col(f"`{text}`")))
