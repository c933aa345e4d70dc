"""SentencePiece encoding with the N best segmentations, and decoding.

Pieces join at spaces only from the right, so a text falls into words (spaces
and what follows them) with a piece lattice each, and equal words are solved
once. In a lattice a forward Viterbi pass gives every position the best score
of the text before it. Searching from the end backwards, that score is exactly
what is still to come, so A-star search meets segmentations in order.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolag.llm.common import id_and_text, slices

BEST = 4
_WORDS_KEPT = 600_000
_WAYS_KEPT = 100_000
_EDIT = pa.struct([("at", pa.int32()), ("removed", pa.int32()), ("ids", pa.list_(pa.int32()))])
_OTHER = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))]))
_SCHEMA = (
    "doc_id long, n_pieces int, score double, ids array<int>, "
    "others array<struct<score: double, edits: array<struct<at: int, removed: int, ids: array<int>>>>>, exact boolean"
)


class PieceModel:
    """The vocabulary of a SentencePiece model file.

    A BPE model stores each piece's merge rank; by Zipf's law its log
    probability is taken as -ln(rank + 1) up to a constant for every piece. A
    character without a piece is spelled in byte pieces at the lowest rank."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        whole = math.log(math.log(size) + 0.5772)
        self.scores = np.full(size, -math.log(size + 1) - whole)
        self.ids: dict[str, int] = {}
        self.bytes = [b""] * size
        self.byte_id = [0] * 256
        for i in range(size):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.byte_id[value], self.bytes[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i)):
                piece = model.id_to_piece(i).replace("▁", " ")
                self.ids[piece], self.bytes[i] = i, piece.encode()
                self.scores[i] = -math.log(1 - model.get_score(i)) - whole
        self.longest = max(map(len, self.ids))
        self.pieces = {p: (np.uint32(i).tobytes(), float(self.scores[i])) for p, i in self.ids.items()}
        self.known: dict[str, tuple[bytes, float]] = {}
        self.ways: dict[tuple[str, int], list[tuple[float, tuple[int, ...]]]] = {}
        # The same table for whole arrays: sorted hashes of all beginnings of pieces,
        # with the id of those that are pieces themselves (else -1) and its score.
        starts: dict[int, set[str]] = {}
        for name in self.ids:
            for size in range(1, len(name) + 1):
                starts.setdefault(size, set()).add(name[:size])
        names = [n for some in starts.values() for n in some]
        keys = []
        for some in starts.values():
            hashes = np.uint64(0)
            for codes in _codes(list(some)).T:
                hashes = _hash(hashes, codes)
            keys.append(hashes)
        keys, ids = np.concatenate(keys), np.array([self.ids.get(n, -1) for n in names])
        order = np.argsort(keys)
        self.keys, self.key_ids = np.append(keys[order], np.uint64(2**64 - 1)), np.append(ids[order], -1)
        self.key_scores = self.scores[self.key_ids]
        self.key_from = np.searchsorted(self.keys, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))

    def _spell(self, character: str) -> tuple[bytes, float]:
        """A character in byte pieces."""
        ids = np.array([self.byte_id[b] for b in character.encode()], "<u4")
        return ids.tobytes(), float(self.scores[ids].sum())

    def _stops(self, word: str, end: int) -> list[tuple[int, tuple[int, ...], float]]:
        """The pieces that stop at an end position: start, ids, score."""
        here = []
        for start in range(max(0, end - self.longest), end):
            i = self.ids.get(word[start:end])
            if i is not None:
                here.append((start, (i,), float(self.scores[i])))
        if word[end - 1] not in self.ids:
            spelled = tuple(self.byte_id[b] for b in word[end - 1].encode())
            here.append((end - 1, spelled, float(sum(self.scores[i] for i in spelled))))
        return here

    def _edges(self, word: str) -> list[list[tuple[int, tuple[int, ...], float]]]:
        """The piece lattice of a word, by end position."""
        return [[], *[self._stops(word, end) for end in range(1, len(word) + 1)]]

    def segmentations(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, best first, as (score, ids).

        Costs are whole numbers, so equal sums are equal, and of equal paths the
        one nearest the start goes on: runs of one character, which have very
        many equal segmentations, end as fast as any word. No position is left
        more than ``n`` times, as the n best use no more ways on from it."""
        size = len(word)
        forward = [0] * (size + 1)
        for end in range(1, size + 1):
            forward[end] = min([forward[start] + _cost(score) for start, _, score in self._stops(word, end)])
        trail: list[tuple[int, tuple[int, ...]]] = [(-1, ())]
        queue, visits, found = [(forward[size], size, 0, 0)], [0] * (size + 1), []
        while queue and len(found) < n:
            _, end, step, behind = heapq.heappop(queue)
            if visits[end] == n:
                continue
            visits[end] += 1
            if end == 0:
                ids: list[int] = []
                while step:
                    step, piece = trail[step]
                    ids += piece
                found.append((float(self.scores[ids].sum()), tuple(ids)))
                continue
            for start, piece, score in self._stops(word, end):
                if visits[start] < n:
                    trail.append((step, piece))
                    cost = behind + _cost(score)
                    heapq.heappush(queue, (forward[start] + cost, start, len(trail) - 1, cost))
        return found

    def _solve(self, word: str) -> tuple[bytes, float]:
        """The best ids of a word, and how far its second best falls behind:
        one forward pass that keeps the two best scores of every position."""
        get, longest, lowest = self.pieces.get, self.longest, -math.inf
        size = len(word)
        first, second, back = [0.0] * (size + 1), [lowest] * (size + 1), [(0, ())] * (size + 1)
        for end in range(1, size + 1):
            top = low = lowest
            for start in range(end - longest if end > longest else 0, end):
                piece = get(word[start:end])
                if piece is not None:
                    total = first[start] + piece[1]
                    if total > top:
                        other = second[start] + piece[1]
                        low = top if top > other else other
                        top, last = total, (start, piece[0])
                    elif total > low:
                        low = total
            if word[end - 1] not in self.pieces:
                spelled = self._spell(word[end - 1])
                total, other = first[end - 1] + spelled[1], second[end - 1] + spelled[1]
                if total > top:
                    low, top, last = max(top, other), total, (end - 1, spelled[0])
                elif total > low:
                    low = total
            first[end], second[end], back[end] = top, low, last
        path, end = [], size
        while end:
            end, ids = back[end]
            path.append(ids)
        return b"".join(reversed(path)), first[size] - second[size]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where hashes stand in ``keys``, and whether they do."""
        at = self.key_from[hashes >> np.uint64(46)]
        low = np.flatnonzero(self.keys[at] < hashes)
        while len(low):
            at[low] += 1
            low = low[self.keys[at[low]] < hashes[low]]
        return at, self.keys[at] == hashes

    def _lattices(self, codes: np.ndarray, sizes: np.ndarray) -> tuple[list[tuple], list[bytes]]:
        """The pieces in many words, whose characters are the columns of
        ``codes``. For each length of piece: the words, scores and ids of its
        pieces by start, and where each start begins. Ids beyond the vocabulary
        stand for characters in byte pieces, which follow."""
        width, count = codes.shape
        codes, found = codes.ravel(), []
        at = np.flatnonzero(np.arange(width)[:, None] < sizes)
        hashes = _hash(np.uint64(0), codes[at])
        key, held = self._find(hashes)
        ids, scores = np.where(held, self.key_ids[key], -1), self.key_scores[key]
        missing = np.flatnonzero(ids < 0)
        characters, which = np.unique(codes[at[missing]], return_inverse=True)
        spelled = [self._spell(chr(c)) for c in characters.tolist()]
        ids[missing], scores[missing] = len(self.scores) + which, np.array([s[1] for s in spelled])[which]
        hits = at, scores, ids
        while True:
            found.append((hits[0] % count, *hits[1:], np.searchsorted(hits[0], np.arange(width + 1) * count)))
            # Only beginnings of pieces can go on to longer ones.
            going = np.flatnonzero(held & (at + len(found) * count < len(codes)))
            if not len(going):
                return found, [s[0] for s in spelled]
            at = at[going]
            hashes = _hash(hashes[going], codes[at + len(found) * count])
            key, held = self._find(hashes)
            whole = np.flatnonzero(held & (self.key_ids[key] >= 0))
            hits = at[whole], self.key_scores[key[whole]], self.key_ids[key[whole]]

    def _solve_short(self, words: list[str]) -> list[tuple[bytes, float]]:
        """What ``_solve`` gives, for many words of about one length at once."""
        sizes = np.array([len(w) for w in words])
        width, count = int(sizes.max()), len(words)
        lattices, spelled = self._lattices(np.ascontiguousarray(_codes([w.ljust(width) for w in words]).T), sizes)
        first, second = np.full((width + 1, count), -np.inf), np.full((width + 1, count), -np.inf)
        back, chosen = np.zeros((width + 1, count), np.int64), np.zeros((width + 1, count), "<u4")
        first[0] = 0.0
        for end in range(1, width + 1):
            top, low = first[end], second[end]
            for length in range(min(end, len(lattices)), 0, -1):
                start, (rows, scores, ids, begins) = end - length, lattices[length - 1]
                here = slice(begins[start], begins[start + 1])
                rows = rows[here]
                if len(rows):
                    total, other = first[start][rows] + scores[here], second[start][rows] + scores[here]
                    best = top[rows]
                    better = total > best
                    low[rows] = np.where(better, np.maximum(best, other), np.maximum(low[rows], total))
                    top[rows] = np.maximum(best, total)
                    won = rows[better]
                    back[end][won], chosen[end][won] = start, ids[here][better]
        path, here, filled, rows = np.zeros((count, width), "<u4"), sizes.copy(), np.full(count, width), np.arange(count)
        while len(rows):
            filled[rows] -= 1
            path[rows, filled[rows]] = chosen[here[rows], rows]
            here[rows] = back[here[rows], rows]
            rows = rows[here[rows] > 0]
        data, columns = path.tobytes(), np.arange(count)
        gaps = (first[sizes, columns] - np.maximum(second[sizes, columns], -1e300)).tolist()
        solved = [data[a:b] for a, b in zip((4 * (columns * width + filled)).tolist(), (4 * width * (columns + 1)).tolist(), strict=True)]
        known = len(self.scores)
        for row in np.flatnonzero((path >= known).any(1)).tolist():
            solved[row] = b"".join([spelled[i - known] if i >= known else np.uint32(i).tobytes() for i in path[row, filled[row] :].tolist()])
        return list(zip(solved, gaps, strict=True))

    def learn(self, words: set[str]) -> None:
        """Solve words that are not known yet; short ones of like length together."""
        if len(self.known) + len(words) > _WORDS_KEPT:
            self.known.clear()
        alike: dict[int, list[str]] = {}
        for word in words.difference(self.known):
            alike.setdefault(len(word) // 4, []).append(word)
        for size, some in alike.items():
            for at in range(0, len(some), 20_000):
                part = [" " + w for w in some[at : at + 20_000]]
                solved = self._solve_short(part) if size < 8 else map(self._solve, part)
                self.known.update(zip(some[at : at + 20_000], solved, strict=True))

    def _next_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n - 1`` segmentations of a known word after its best, and how far
        they fall behind it. They are kept, as texts share their closest words."""
        found = self.ways.get((word, n))
        if found is None:
            best = tuple(np.frombuffer(self.known[word][0], "<u4").tolist())
            top = float(self.scores[list(best)].sum())
            found = [(max(0.0, top - s), i) for s, i in self.segmentations(" " + word, n) if i != best][: n - 1]
            if len(self.ways) >= _WAYS_KEPT:
                self.ways.clear()
            self.ways[word, n] = found
        return found

    def encode(self, text: str, n: int) -> tuple[np.ndarray, float, list[dict]]:
        """The best ids of a text, their score, and the next ``n - 1``
        segmentations as edits of the best: ids removed and put in at places."""
        if not text:
            return np.zeros(0, np.int32), 0.0, []
        words = _split(text)
        try:
            held = list(map(self.known.__getitem__, words))
        except KeyError:
            self.learn(set(words))
            held = list(map(self.known.__getitem__, words))
        ids = np.frombuffer(b"".join([h[0] for h in held]), "<u4").astype(np.int32)
        score = float(self.scores[ids].sum())
        # The n best of all use none but the n - 1 words with the least to lose.
        near = heapq.nsmallest(n - 1, range(len(held)), key=[h[1] for h in held].__getitem__)
        ends = None
        ranked: list[tuple[float, tuple]] = [(0.0, ())]
        for k in sorted(near):
            if ends is None:
                ends = np.cumsum([len(h[0]) // 4 for h in held])
            size = len(held[k][0]) // 4
            at = int(ends[k]) - size
            turns = [(0.0, ())] + [(lost, ({"at": at, "removed": size, "ids": list(i)},)) for lost, i in self._next_best(words[k], n)]
            ranked = heapq.nsmallest(n, [(a + b, x + y) for a, x in ranked for b, y in turns], key=lambda r: r[0])
        return ids, score, [{"score": score - lost, "edits": list(edits)} for lost, edits in ranked[1:]]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; the space put before the first word is dropped."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _cost(score: float) -> int:
    """A log probability as a whole number of tiny units."""
    return round(-score * (1 << 40))


def _split(text: str) -> list[str]:
    """The words of a text, each without the one space put before it; further
    spaces before a word stay with it."""
    words = text.split(" ")
    if "" not in words:
        return words
    joined, spaces = [], 0
    for word in words[:-1]:
        if word:
            joined.append(" " * spaces + word)
            spaces = 0
        else:
            spaces += 1
    joined.append(" " * spaces + words[-1])
    return joined


def _hash(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of stretches of text, each with one more character."""
    hashes = (hashes ^ codes) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def _codes(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(np.uint64)


@lru_cache(maxsize=1)
def _model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def encode_documents(docs: DataFrame, model_file: str, n: int = BEST) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_pieces``, ``score`` and
    ``ids`` of the best segmentation, ``others`` (the next ``n - 1`` as edits of
    it; fewer if there are no more) and ``exact``, whether decoding the ids
    gives the text back.

    Null and empty texts have no pieces. The model writes a space as U+2581, so
    a text that holds that character is decoded with a space there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file)
        for batch in slices(batches, 2 << 20):
            texts = [t.replace("▁", " ") for t in batch.column("text").to_pylist()]
            model.learn(set().union(*map(_split, texts)))
            found = [model.encode(t, n) for t in texts]
            exact = [model.decode(f[0]) == t for f, t in zip(found, batch.column("text").to_pylist(), strict=True)]
            counts = np.array([len(f[0]) for f in found], np.int32)
            ids = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), np.concatenate([f[0] for f in found]))
            columns = [batch.column("doc_id"), pa.array(counts), pa.array([f[1] for f in found]), ids, pa.array([f[2] for f in found], _OTHER), pa.array(exact)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_pieces", "score", "ids", "others", "exact"])

    return id_and_text(docs).mapInArrow(run, _SCHEMA)
