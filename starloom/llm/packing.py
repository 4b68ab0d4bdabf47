"""Pack tokenised documents into training sequences of one fixed length.

Documents are tokenised and packed in the task that reads them, a bounded
group of windows at a time, so the corpus is never shuffled.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

_LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# White space to str.split() that the tokenizer's \s does not match.
_ODD_SPACE = re.compile("[\x1c-\x1f]")


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that never joins characters across white space.

    Ids of each distinct word are computed once and kept as bytes (little-endian,
    four per id), so a text costs one lookup per word.
    """

    def __init__(self, definition: str, words: int = 400_000) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.limit = words
        self.known: dict[str, bytes] = {}
        self.plain = self._letters_stand_alone()

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a run of letters, straight from the merge table."""
        symbols = "".join(map(_BYTE_SYMBOLS.__getitem__, word.lower().encode()))
        return np.array([t.id for t in self.tokenizer.model.tokenize(symbols)], dtype="<u4").tobytes()

    def _letters_stand_alone(self) -> bool:
        """Whether this tokenizer treats runs of letters as the shortcut does; probed, not assumed."""
        probes = ("The", "ÉTÉ", "straße", "token", "Donaudampfschiff")
        return all(self._encode(w + ",") == self._letters(w) + self._encode(",") for w in probes)

    def _word(self, word: str) -> bytes:
        parts = _LETTERS.fullmatch(word) if self.plain else None
        if not parts:
            return self._encode(word)
        stem, marks = parts.groups()
        known = self.known.get(stem) or self._letters(stem)
        self.known[stem] = known
        if marks:
            self.known[marks] = self.known.get(marks) or self._encode(marks)
            known += self.known[marks]
        return known

    def ids(self, text: str) -> bytes:
        """The ids of ``text``, as bytes."""
        if _ODD_SPACE.search(text):
            return self._encode(text)
        words = text.split()
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > self.limit:
                self.known.clear()
            for k, ids in enumerate(found):
                if ids is None:
                    word = words[k]
                    found[k] = self.known[word] = self.known.get(word) or self._word(word)
        return b"".join(found)


def _byte_symbols() -> list[str]:
    """The printable stand-in of every byte in byte-level vocabularies: itself if visible, else the next from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


_BYTE_SYMBOLS = _byte_symbols()


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def balanced_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Divide item indices among ``windows`` windows with nearly equal total sizes.

    Karmarkar-Karp differencing: every item starts as a partial partition; the
    two with the largest differences are merged again and again, the fullest
    window of one with the emptiest of the other, which cancels the differences.
    """
    if not sizes:
        return [[] for _ in range(windows)]
    heap: list[tuple[int, int, np.ndarray, list]] = []
    for k, size in enumerate(sizes):
        sums = np.zeros(windows, dtype=np.int64)
        sums[-1] = size
        heap.append((-size, k, sums, [None] * (windows - 1) + [k]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, k, sums, held = heapq.heappop(heap)
        _, _, others, joined = heapq.heappop(heap)
        sums = sums + others[::-1]
        held = [b if a is None else a if b is None else (a, b) for a, b in zip(held, reversed(joined), strict=True)]
        order = np.argsort(sums, kind="stable")
        sums = sums[order] - sums[order[0]]
        heapq.heappush(heap, (-int(sums[-1]), k, sums, [held[i] for i in order]))
    out = []
    for tree in heap[0][3]:
        items, waiting = [], [tree]
        while waiting:
            node = waiting.pop()
            if isinstance(node, tuple):
                waiting.extend(node)
            elif node is not None:
                items.append(node)
        out.append(sorted(items))
    return out


def packed_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows of at most ``capacity``: their number starts at the least possible and rises until all fit.

    No size may exceed ``capacity``.
    """
    count = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = balanced_windows(sizes, count)
        if max(sum(sizes[i] for i in w) for w in windows) <= capacity:
            return [w for w in windows if w]
        count += 1


# Lengths of the small pieces that let windows come out nearly equal.
_FINE = (64, 32, 16, 8)


def cut_finely(lengths: list[int], capacity: int) -> list[tuple[int, int, int]]:
    """Cut the last few hundredths of the tokens in ``lengths`` into small pieces: (index, start, length) tuples."""
    windows = -(-sum(lengths) // capacity)
    whole, sizes, out = sum(lengths) - windows * sum(_FINE), cycle(_FINE), []
    for k, length in enumerate(lengths):
        start = 0
        while start < length:
            size = min(length - start, whole if whole > 0 else next(sizes))
            out.append((k, start, size))
            start, whole = start + size, whole - size
    return out


def pack_documents(
    df: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    windows: int = 64,
    slack: int = 8,
    with_ids: bool = True,
) -> DataFrame:
    """Cut every document into pieces and place each in a sequence of at most ``capacity`` tokens.

    One row per piece: the document's id, ``start`` (its tokens before the
    piece), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    with ``with_ids`` the ``ids`` themselves. Each document ends with
    ``end_id``; NULL and empty texts are that id alone. Documents longer than a
    sequence fill whole ones. What is left is balanced over groups of
    ``windows`` sequences, ``slack`` tokens short of full on average; to make
    that possible a few documents of each group are cut into small pieces.
    Sequence ids are unique; their order has no meaning.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    target = windows * (capacity - slack)
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids

    def row(key, start: int, ids: bytes, count: int, sequence: int, offset: int) -> tuple:
        return (key, start, len(ids) // 4, zlib.crc32(ids), count, sequence, offset) + (np.frombuffer(ids, "<i4"),) * with_ids

    def placed(chunks: list[tuple], first: int) -> list[tuple]:
        pieces = cut_finely([len(c[2]) // 4 for c in chunks], capacity)
        rows = []
        for sequence, window in enumerate(packed_windows([p[2] for p in pieces], capacity), first):
            offset = 0
            for k, at, length in (pieces[i] for i in window):
                key, start, ids, count = chunks[k]
                rows.append(row(key, start + at, ids[4 * at : 4 * (at + length)], count, sequence, offset))
                offset += length
        return rows

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _tokenizer(definition.value)
        chunks, held, number, rows = [], 0, TaskContext.get().partitionId() << 32, []
        for batch in batches:
            for key, value in zip(batch["id"], batch["text"], strict=True):
                ids = tokens.ids(value or "") + end
                count = len(ids) // 4
                start = count // capacity * capacity
                for at in range(0, start, capacity):
                    rows.append(row(key, at, ids[4 * at : 4 * (at + capacity)], count, number, 0))
                    number += 1
                while start < count:
                    size = min(count - start, target - held)
                    chunks.append((key, start, ids[4 * start : 4 * (start + size)], count))
                    start, held = start + size, held + size
                    if held == target:
                        rows += placed(chunks, number)
                        number, chunks, held = rows[-1][5] + 1, [], 0
                if len(rows) > 4 * windows:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        rows += placed(chunks, number) if chunks else []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    kind = df.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    packed = df.select(df[id_column].alias("id"), df[text].alias("text")).mapInPandas(pack, schema + ", ids array<int>" * with_ids)
    return packed.withColumnRenamed("id", id_column)
