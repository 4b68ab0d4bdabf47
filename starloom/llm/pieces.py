"""SentencePiece encoding with the N best segmentations, and decoding.

A text's pieces form a lattice. The tokenizer's own encoding is its cheapest
path: its pieces are free, and any other piece costs more the rarer it is.
Viterbi costs of every prefix are computed forwards; a search then runs
backwards from the end and uses them as its estimate of the way still to go.
The estimate is exact, so segmentations come out best first.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = "▁"
# No piece has text before a space mark, so a long text can be cut in front of a word.
_WORD_START = re.compile(f"(?<=[^{_SPACE}]){_SPACE}")
_BYTE_COST = 20_000
# Changes are first looked for among pieces up to this cost.
_COMMON = 5_000
_FAR = 1 << 60
# Stands between texts that are searched together; it is no character, so no piece holds it.
_BREAK = 0x110000
_CODE_BITS = 21


class _Trie:
    """All beginnings of ``pieces`` (piece -> cost) as sorted steps (state, character) -> state, to search many places at once.

    With ``spelling``, characters that are no piece can be spelt in bytes.
    """

    def __init__(self, pieces: dict[str, int], spelling: bool) -> None:
        states, steps = {"": 0}, {}
        for piece in pieces:
            for k in range(1, len(piece) + 1):
                if piece[:k] not in states:
                    states[piece[:k]] = len(states)
                    steps[states[piece[: k - 1]] << _CODE_BITS | ord(piece[k - 1])] = states[piece[:k]]
        self.spelling = spelling
        self.steps = np.array([*sorted(steps), _FAR])
        self.targets = np.array([steps[s] for s in self.steps[:-1].tolist()] + [0])
        self.costs = np.full(len(states), -1)
        self.costs[[states[piece] for piece in pieces]] = list(pieces.values())
        self.extended = np.zeros(len(states), bool)
        self.extended[self.steps[:-1] >> _CODE_BITS] = True

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and cost of every piece anywhere in ``codes``, found for all starts at once."""
        at, state, k = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
        alone = np.ones(len(codes), bool)
        starts, ends, costs = [], [], []
        while len(at):
            wanted = state << _CODE_BITS | codes[at + k]
            place = np.searchsorted(self.steps, wanted)
            found = self.steps[place] == wanted
            at, state, k = at[found], self.targets[place[found]], k + 1
            cost = self.costs[state]
            whole = cost >= 0
            starts.append(at[whole])
            ends.append(at[whole] + k)
            costs.append(cost[whole])
            if k == 1:
                alone[at[whole]] = False
            more = self.extended[state] & (at + k < len(codes))
            at, state = at[more], state[more]
        spelt = np.flatnonzero(alone & self.spelling)
        width = 1 + (codes[spelt] > 0x7F) + (codes[spelt] > 0x7FF) + (codes[spelt] > 0xFFFF)
        return np.concatenate([*starts, spelt]), np.concatenate([*ends, spelt + 1]), np.concatenate([*costs, _BYTE_COST * width])


class PieceModel:
    """The lattice of pieces of a serialized SentencePiece model.

    Costs are whole numbers, so equal segmentations tie exactly. Models of merged
    pairs store only an order: by Zipf's law a piece's chance falls with its rank,
    so its cost is 1000 times the logarithm of the rank. Unigram models give
    logarithms themselves. A character outside the vocabulary is spelt in bytes.
    """

    def __init__(self, serialized: bytes) -> None:
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        size = model.get_piece_size()
        ordinary = [i for i in range(size) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        scores = np.array([model.get_score(i) for i in ordinary])
        costs = np.log(2 - scores) if (scores == np.floor(scores)).all() else scores.max(initial=0) - scores
        self.pieces = {
            model.id_to_piece(i): (i, int(cost)) for i, cost in zip(ordinary, np.ceil(1000 * costs) + 1, strict=True)
        }
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model cannot spell unknown characters in bytes")
        self.longest = max(map(len, self.pieces), default=1)
        spelled = {i: b for b, i in self.bytes.items()}
        plain = {i: piece.replace(_SPACE, " ").encode() for piece, (i, _) in self.pieces.items()}
        self.surface = [plain.get(i, bytes([spelled[i]]) if i in spelled else b"") for i in range(size)]
        # Characters that each id covers; the later bytes of a character cover none.
        self.widths = np.ones(size, np.int64)
        for piece, (i, _) in self.pieces.items():
            self.widths[i] = len(piece)
        self.widths[[i for b, i in self.bytes.items() if 0x80 <= b < 0xC0]] = 0
        costs = {piece: cost for piece, (_, cost) in self.pieces.items()}
        self.common = _Trie({piece: cost for piece, cost in costs.items() if cost <= _COMMON}, spelling=False)
        self.every = _Trie(costs, spelling=True)
        self.changes = lru_cache(maxsize=20_000)(self._changes)

    def first_changes(self, codes: np.ndarray, own: np.ndarray, trie: _Trie) -> tuple[np.ndarray, np.ndarray]:
        """Cut ``codes`` wherever no piece crosses; returns the cuts and each stretch's cheapest change.

        ``own`` marks the places between the pieces of the tokenizer's encoding.
        All prefixes that end there are free, so only the others need costs.
        Stretches do not depend on each other and are advanced side by side.
        """
        size = len(codes)
        start, end, cost = trie.edges(codes)
        crossing = np.cumsum(np.bincount(start + 1, minlength=size + 1) - np.bincount(end, minlength=size + 1))
        cuts = np.flatnonzero((crossing == 0) & own)
        passed = np.cumsum(own)
        other = ~(own[start] & own[end] & (passed[end] - passed[start] == 1))
        start, end, cost = start[other], end[other], cost[other]
        prefix = np.where(own, 0, _FAR)
        inner = np.flatnonzero(~own[end])
        depth = end[inner] - cuts[np.searchsorted(cuts, end[inner]) - 1]
        inner = inner[np.argsort(depth, kind="stable")]
        a, b, c = start[inner], end[inner], cost[inner]
        bounds = np.cumsum(np.bincount(depth)).tolist()
        for low, high in zip(bounds, bounds[1:], strict=False):
            if low < high:
                np.minimum.at(prefix, b[low:high], prefix[a[low:high]] + c[low:high])
        rejoin = own[end]
        change = np.full(size + 1, _FAR)
        np.minimum.at(change, end[rejoin], prefix[start[rejoin]] + cost[rejoin])
        return cuts, np.minimum.reduceat(change[1:], cuts[:-1])

    def _changes(self, part: str, own: tuple[int, ...], n: int) -> list[tuple[int, tuple[int, ...]]]:
        """The ``n`` cheapest (cost, ids) of a stretch; ``own`` are the ids of its free path."""
        nodes = np.cumsum([0, *self.widths[list(own)]]).tolist()
        free = set(zip(nodes, nodes[1:], strict=False))
        edges: list[list] = [[] for _ in range(len(part) + 1)]
        prefix = [0]
        for end in range(1, len(part) + 1):
            for start in range(max(0, end - self.longest), end):
                if found := self.pieces.get(part[start:end]):
                    edges[end].append((start, 0 if (start, end) in free else found[1], (found[0],)))
            if part[end - 1] not in self.pieces:
                letters = part[end - 1].encode()
                ids = tuple(self.bytes[b] for b in letters)
                edges[end].append((end - 1, 0 if (end - 1, end) in free else _BYTE_COST * len(letters), ids))
            prefix.append(min(prefix[start] + cost for start, cost, _ in edges[end]))
        # Among equal costs the path that has come furthest goes on, so ties are not all followed at once.
        found, waiting, order = [], [(0, len(part), 0, 0, None)], 0
        while waiting and len(found) < n:
            _, at, _, suffix, path = heapq.heappop(waiting)
            if at == 0:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((suffix, tuple(ids)))
                continue
            for start, cost, ids in edges[at]:
                order += 1
                heapq.heappush(waiting, (suffix + cost + prefix[start], start, order, suffix + cost, (ids, path)))
        return found

    def segmentations(self, texts: list[str], n: int) -> list[list[tuple[int, np.ndarray]]]:
        """For each text its ``n`` cheapest segmentations (cost, ids); the first is the tokenizer's own encoding, at no cost.

        Stretches are independent, so a change of one costs the same wherever it
        is combined. Among the n best, only the n - 1 stretches with the cheapest
        first change can differ from the encoding; only these are searched.
        A change with a rare piece costs at least as much as that piece, so if the
        common pieces alone give n segmentations that cost less, no other can be better.
        """
        encoded = [np.array(self.model.encode(t), np.int32) for t in texts]
        plain = [self.model.normalize(t) for t in texts]
        places = [np.concatenate([[0], np.cumsum(self.widths[ids])]) for ids in encoded]
        found: dict[int, list] = {}
        for trie, most in ((self.common, _COMMON), (self.every, _FAR)):
            left = [k for k in range(len(texts)) if k not in found]
            for k, near in zip(left, self._cheapest([(plain[k], places[k]) for k in left], trie, n - 1), strict=True):
                best = self._combined(plain[k], encoded[k], places[k], near, n)
                if most == _FAR or len(best) == n and best[-1][0] <= most:
                    found[k] = best
        return [found[k] for k in range(len(texts))]

    def _cheapest(self, texts: list[tuple[str, np.ndarray]], trie: _Trie, most: int, block: int = 1 << 16) -> list[list]:
        """For each text its ``most`` stretches with the cheapest changes: (cost, start, end).

        Texts come with the places between their pieces, and are searched in blocks of about ``block`` characters.
        """
        cheapest: list[list] = [[] for _ in texts]
        spans, waiting = [], 0
        for k, (text, _) in enumerate(texts):
            at = 0
            while at < len(text):
                word = _WORD_START.search(text, at + block)
                end = word.start() if word else len(text)
                spans.append((k, at, end))
                at, waiting = end, waiting + end - at
                if waiting >= block:
                    self._collect(spans, texts, trie, cheapest, most)
                    spans, waiting = [], 0
        if spans:
            self._collect(spans, texts, trie, cheapest, most)
        return cheapest

    def _collect(self, spans: list, texts: list, trie: _Trie, cheapest: list[list], most: int) -> None:
        """Add the stretches of ``spans`` with the cheapest changes to each text's ``cheapest``: (cost, start, end)."""
        codes, own, firsts = [], [], []
        at = 0
        for k, start, end in spans:
            marks = np.zeros(end - start + 1, bool)
            text, places = texts[k]
            low, high = np.searchsorted(places, (start, end + 1))
            marks[places[low:high] - start] = True
            codes += [np.frombuffer(text[start:end].encode("utf-32-le"), "<u4").astype(np.int64), [_BREAK]]
            own.append(marks)
            firsts.append(at)
            at += end - start + 1
        cuts, costs = self.first_changes(np.concatenate(codes), np.concatenate([*own, [True]]), trie)
        bounds = np.searchsorted(cuts, [*firsts, at]).tolist()
        for (k, start, _), first, low, high in zip(spans, firsts, bounds, bounds[1:], strict=False):
            shift = start - first
            new = [
                (int(costs[i]), int(cuts[i]) + shift, int(cuts[i + 1]) + shift)
                for i in low + np.argsort(costs[low:high], kind="stable")[:most]
                if costs[i] < _FAR
            ]
            cheapest[k] = heapq.nsmallest(most, cheapest[k] + new)

    def _combined(self, text: str, ids: np.ndarray, place: np.ndarray, found: list, n: int) -> list[tuple[int, np.ndarray]]:
        """The ``n`` cheapest ways to change ``ids`` within the stretches ``found``, each applied to a whole copy."""
        best: list[tuple[int, dict]] = [(0, {})]
        for _, start, end in found:
            low, high = (np.searchsorted(place, (start, end), "right") - 1).tolist()
            search = self.changes if end - start <= 100 else self._changes
            options = search(text[start:end], tuple(ids[low:high].tolist()), n)
            combined = [
                (total + cost, {**changes, (low, high): form} if cost else changes)
                for total, changes in best
                for cost, form in options
            ]
            best = heapq.nsmallest(n, combined, key=lambda x: x[0])
        out = []
        for cost, changes in best:
            parts, at = [], 0
            for (low, high), form in sorted(changes.items()):
                parts += [ids[at:low], np.array(form, np.int32)]
                at = high
            out.append((cost, np.concatenate([*parts, ids[at:]])))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: pieces and spelt bytes joined, without the space that encoding puts in front."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def _model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def _broadcast_model(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *parts])))


def _slices(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """Every batch in slices of ``rows``: results are several times as large as texts, so they leave in small batches."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def encode_pieces(df: DataFrame, model_path: str, text: str = "text", into: str = "segmentations", n: int = 3) -> DataFrame:
    """Add the ``n`` best segmentations of ``text``, best first: an array of (score, ids).

    The first is the tokenizer's own encoding, with score zero. The others have
    negative scores: the further their pieces are from it and the rarer, the
    lower. There are fewer where no more exist. An empty text has one, without
    ids; NULL gives NULL. Equal scores keep a fixed order, so equal texts have
    equal results.
    """
    serialized = _broadcast_model(df, model_path)

    @F.arrow_udf("array<struct<score:double,ids:array<int>>>")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(serialized.value)
        for batch in _slices(texts):
            missing = batch.is_null()
            found = model.segmentations(batch.drop_null().to_pylist(), n)
            flat = [s for f in found for s in f]
            scores = pa.array([-cost / 1000 for cost, _ in flat], pa.float64())
            pairs = pa.StructArray.from_arrays([scores, _lists([ids for _, ids in flat])], ["score", "ids"])
            sizes = np.zeros(len(batch) + 1, np.int32)
            sizes[1:][~missing.to_numpy(zero_copy_only=False)] = [len(f) for f in found]
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pairs, mask=missing)

    return df.withColumn(into, encoded(F.col(f"`{text}`")))


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the text that the ids in column ``ids`` stand for; NULL gives NULL."""
    serialized = _broadcast_model(df, model_path)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(serialized.value)
        for batch in _slices(batches):
            yield pa.array([None if not x.is_valid else model.decode(x.values.to_numpy()) for x in batch], pa.string())

    return df.withColumn(into, decoded(F.col(ids)))
