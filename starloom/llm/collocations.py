"""Mine phrases whose words keep company more often than their parts do.

Counting every phrase of a corpus exactly needs memory for all the rare ones.
Instead, a first pass keeps a Misra-Gries summary per hash partition: when it
holds more counters than its capacity, all counters are lowered by the same
amount and those at zero go. Summaries merge, and with a capacity above the
partition's occurrences divided by the least count no frequent phrase is ever
lost. A second pass counts what survived exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

LONGEST = 4
UNKNOWN = "und"
FILTER_BITS = 27
# Texts are counted in slices of about this many bytes before anything is exchanged.
_SLICE_BYTES = 3_000_000
# No UTF-8 text has this byte, so it can stand between pieces.
_BREAK = b"\xff"
# Marks that end a piece become line ends, and a tab becomes a space.
_MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Slice:
    """The words of some texts as numbers, and the phrases that start at each place."""

    def __init__(self, rows: list[tuple[str, bytes]]) -> None:
        self.words_per_language: dict[str, int] = {}
        tokens, hashes, ids, languages, size = [], [], [], [], 0
        for language, texts in groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
            joined = b"\n".join(t for _, t in texts).lower().translate(_MARKS)
            found = pa.array([_BREAK, *joined.replace(b"\n", b" \xff ").split(), _BREAK], pa.binary()).dictionary_encode()
            seed = xxhash.xxh32_intdigest(language)
            hashes.append(np.array([xxhash.xxh64_intdigest(w, seed) for w in found.dictionary.to_pylist()], dtype=np.uint64))
            own = found.indices.to_numpy()
            # The break comes first in every dictionary; all of them count as word 0.
            ids.append(np.where(own == 0, 0, own + size))
            tokens.append(found.dictionary)
            self.words_per_language[language] = int((own != 0).sum())
            languages.append((size, language))
            size += len(found.dictionary)
        self.tokens = pa.concat_arrays(tokens)
        self.hashes, self.ids, self.size = np.concatenate(hashes), np.concatenate(ids).astype(np.int64), size
        self.starts, self.languages = np.array([s for s, _ in languages]), [x for _, x in languages]

    def longer(self, places: np.ndarray, keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases of ``n`` words from those of n - 1: which of them go on, their places and their keys."""
        following = self.ids[places + n - 1]
        goes_on = np.flatnonzero(following)
        keys = (keys[goes_on] * _MIX) ^ (keys[goes_on] >> np.uint64(31))
        return goes_on, places[goes_on], (keys + self.hashes[following[goes_on]]) * _MIX

    def single(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and keys of all words."""
        places = np.flatnonzero(self.ids)
        return places, self.hashes[self.ids[places]]


def _slices(batches: Iterator[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES) -> Iterator[list[tuple[str, bytes]]]:
    """Rows of (language, text) that are counted together."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            text = row[1].as_py()
            rows.append((row[0], text))
            size += len(text) + 64
            if size >= slice_bytes:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def _partition_keys(keys: np.ndarray, partitions: int) -> np.ndarray:
    """The hash partition of every key in the upper half, its own 32 bits in the lower one."""
    return (keys >> np.uint64(32)) % np.uint64(partitions) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def _filter_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys * _MIX >> np.uint64(64 - bits)).astype(np.int64)


def _counted_keys(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ``found`` in order, and how often each occurs; empties ``found``.

    The keys of a slice are its largest array, so they are sorted in place.
    """
    keys = np.concatenate(found)
    found.clear()
    keys.sort()
    firsts = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    return keys[firsts], np.diff(firsts, append=len(keys))


class Summary:
    """A Misra-Gries summary of counted keys.

    ``lowered`` is what all counters lost together. It stays below the mass
    divided by the capacity, and a key's true count is at most its counter plus ``lowered``.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.lowered = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Take in another summary's counters; they are merged when as many wait as there is room for."""
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting >= max(self.capacity, 1 << 16):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.n_waiting = [], 0
        if not len(keys):
            return
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, counts = keys[firsts], np.add.reduceat(counts, firsts)
        if len(keys) > self.capacity:
            excess = np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1]
            keys, counts = keys[counts > excess], counts[counts > excess] - excess
            self.lowered += int(excess)
        self.keys, self.counts = keys, counts

    def possible(self, least: int) -> np.ndarray:
        """Keys whose true count may be ``least`` or more."""
        self.merge()
        return self.keys[self.counts + self.lowered >= least]


def _packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers by bytes of equal weight, which compresses well when most are small."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _surviving_phrases(texts: DataFrame, least: int, partitions: int, bits: int) -> np.ndarray:
    """First pass: a filter of 2 ** ``bits`` bits that every phrase found ``least`` times passes."""

    columns = {"part": pa.int32(), "steps": pa.binary(), "counts": pa.binary()}

    def all_keys(rows: list[tuple[str, bytes]]) -> Iterator[np.ndarray]:
        part = Slice(rows)
        places, keys = part.single()
        yield _partition_keys(keys, partitions)
        for n in range(2, LONGEST + 1):
            _, places, keys = part.longer(places, keys, n)
            yield _partition_keys(keys, partitions)

    def masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(partitions, np.int64)
        for keys in chain.from_iterable(map(all_keys, _slices(batches))):
            mass += np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=partitions)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(partitions, dtype=np.int32)), pa.array(mass)], ["part", "mass"])
        pa.default_memory_pool().release_unused()

    # A function of its own per slice lets go of one slice before the next is read.
    def slice_counts(rows: list[tuple[str, bytes]]) -> pa.RecordBatch:
        keys, counts = _counted_keys(list(all_keys(rows)))
        ends = np.searchsorted(keys, np.arange(partitions + 1, dtype=np.uint64) << np.uint64(32))
        low, parts = keys.astype(np.uint32), []
        for number, (at, end) in enumerate(pairwise(ends)):
            if end > at:
                steps = np.diff(low[at:end], prepend=np.uint32(0))
                parts.append((number, _packed(steps), _packed(counts[at:end])))
        return pa.RecordBatch.from_pylist([dict(zip(columns, r, strict=True)) for r in parts], pa.schema(columns))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(slice_counts, _slices(batches))
        # Python processes live on between tasks; they hand back what Arrow keeps for reuse.
        pa.default_memory_pool().release_unused()

    # One number per hash partition. Texts are read once more for it, as their counted keys take more room than they do.
    sizes = texts.mapInArrow(masses, "part int, mass long").groupBy("part").agg(F.sum("mass").alias("mass"))
    capacities = {r["part"]: r["mass"] // least + 1 for r in sizes.collect()}
    slices = texts.mapInArrow(counted, "part int, steps binary, counts binary")

    def summarised(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = key[0].as_py()
        summary = Summary(capacities[number])
        for batch in batches:
            for steps, counts in zip(batch["steps"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                summary.add(np.cumsum(_unpacked(steps), dtype=np.uint32), _unpacked(counts).astype(np.int64))
        kept = summary.possible(least).astype(np.uint64) | np.uint64(number << 32)
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(_filter_slots(kept, bits)))], ["slot"])

    # Spark numbers the bits of a bitmap from 1.
    slots = slices.groupBy("part").applyInArrow(summarised, "slot long").select(F.col("slot") + 1)
    slots = slots.toDF("slot")
    # At most 2 ** bits bits reach the driver, in blocks of 4 KB, however large the corpus is.
    blocks = slots.groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    passes = np.zeros(max(2**bits // 8, 4096), np.uint8)
    for row in blocks.toLocalIterator():
        at = (row["block"] - 1) * 4096
        passes[at : at + 4096] |= np.frombuffer(row["bits"], np.uint8)
    return passes


def phrase_counts(
    df: DataFrame, text: str = "text", language: str = "lang", least: int = 30, partitions: int | None = None, bits: int = FILTER_BITS
) -> DataFrame:
    """Exact counts of all phrases of 1 to 4 words found ``least`` times or more: lang, phrase, n_words, count.

    A row with an empty phrase and ``n_words`` 0 holds the language's number of
    words. NULL texts are empty, and a NULL language counts as ``und``. Repeated
    rows count each time. ``partitions`` is the number of summaries, by default
    the session's number of shuffle partitions; each needs 12 bytes for every
    ``least`` phrases it covers. ``bits`` sets the size of the filter between the
    passes, which every task holds; a full one lets rare phrases through to the
    exact count, which costs time but changes nothing.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = df.select(
        F.coalesce(F.col(f"`{language}`").cast("string"), F.lit(UNKNOWN)).alias("lang"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"),
    )
    passes = spark.sparkContext.broadcast(_surviving_phrases(texts, least, partitions, bits))
    names = ["lang", "phrase", "n_words", "count"]

    def known(keys: np.ndarray) -> np.ndarray:
        slots = _filter_slots(_partition_keys(keys, partitions), bits)
        return np.flatnonzero(passes.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1)

    def slice_phrases(rows: list[tuple[str, bytes]]) -> Iterator[pa.RecordBatch]:
        part = Slice(rows)
        totals = part.words_per_language
        none = [pa.array([b""] * len(totals), pa.binary()), pa.array([0] * len(totals), pa.int32())]
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), *none, pa.array(totals.values(), pa.int64())], names)
        places, keys = part.single()
        codes = part.ids[places]
        for n in range(1, LONGEST + 1):
            if n > 1:
                goes_on, places, keys = part.longer(places, keys, n)
                codes = codes[goes_on] * part.size + part.ids[places + n - 1]
            # A frequent phrase starts with a frequent one, so the others need not be followed.
            kept = known(keys)
            places, keys, codes = places[kept], keys[kept], codes[kept]
            _, firsts, codes, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
            firsts = places[firsts]
            words = [part.tokens.take(pa.array(part.ids[firsts + k])) for k in range(n)]
            phrases = pc.binary_join_element_wise(*words, b" ") if n > 1 else words[0]
            languages = np.searchsorted(part.starts, part.ids[firsts], side="right") - 1
            languages = pa.array(part.languages, pa.string()).take(pa.array(languages))
            yield pa.RecordBatch.from_arrays([languages, phrases, pa.array(np.full(len(counts), n, np.int32)), pa.array(counts)], names)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from chain.from_iterable(map(slice_phrases, _slices(batches)))
        pa.default_memory_pool().release_unused()

    found = texts.mapInArrow(counted, "lang string, phrase binary, n_words int, count long")
    exact = found.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "n_words").agg(F.sum("count").alias("count"))
    return exact.where((F.col("count") >= least) | (F.col("n_words") == 0))


def _between(words: Column, first: Column, n: Column) -> Column:
    return F.array_join(F.slice(words, first, n), " ")


def collocations(counts: DataFrame, top: int = 2000, scale: int = 2_000_000, held_percent: int = 80) -> DataFrame:
    """The ``top`` best phrases of 2 words or more per language, from the result of ``phrase_counts``.

    A phrase found ``a`` times is cut after its first k words into parts found
    ``l`` and ``r`` times; its score is ``scale * a / (l + r)``, rounded down, for
    the cut where that is least (ties: the smallest k). Phrases that lie inside
    a longer frequent one at least ``held_percent`` % as often found are left
    out. Equal scores are ordered by count, then by phrase. Columns: lang, rank, phrase, a, l, r, n, score.
    """
    counts = materialize(counts, "phrase-counts")
    frequent = counts.where("n_words > 0")
    words, size = F.split("phrase", " "), F.col("n_words")
    phrases = frequent.where("n_words > 1").withColumnRenamed("count", "a")
    k = F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", _between(words, F.lit(1), k).alias("left"), _between(words, k + 1, size - k).alias("right")
    )
    lefts = frequent.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    rights = frequent.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    # Decimals, as the product may pass 64 bits.
    score = F.call_function("div", F.col("a").cast("decimal(20,0)") * scale, F.col("l").cast("decimal(20,0)") + F.col("r"))
    scored = (
        cuts.join(lefts, ["lang", "left"])
        .join(rights, ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: _between(words, at, n)),
        )
    )
    holders = frequent.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), "count")
    holders = holders.groupBy("lang", "phrase").agg(F.max("count").alias("held"))
    held = F.coalesce(F.col("held"), F.lit(0)).cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * held_percent
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.join(holders, ["lang", "phrase"], "left").where(~held).withColumn("rank", F.row_number().over(best))
    totals = counts.where("n_words = 0").select("lang", F.col("count").alias("n"))
    return (
        ranked.where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
