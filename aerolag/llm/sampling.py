"""Document fingerprints by consistent weighted sampling.

The terms of a document are its word shingles, weighted by how often they
occur. Each of a fingerprint's slots samples one (term, level) pair such that
two documents agree in a slot with the probability of their generalised
Jaccard similarity: the sum of smaller weights over the sum of larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.common import id_and_text, slices

WORDS = 5
SLOTS = 128

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 2 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles, text after text, and the number of each
    text. Words are split at ASCII white space; a text of fewer words is one
    shingle, an empty one has none."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    # A word's hash: eight bytes at a time, from its start.
    padded = data.tobytes() + bytes(8)
    packed = np.ndarray(len(data), "<u8", padded, 0, (1,))
    length = ends - starts
    word = _mix(length.astype(np.uint64) + _BASE)
    left, at = np.arange(len(starts)), 0
    while len(left):
        rest = length[left] - at
        piece = packed[starts[left] + at]
        short = rest < 8
        piece = np.where(short, piece & ((np.uint64(1) << (np.uint64(8) * np.minimum(rest, 7).astype(np.uint64))) - np.uint64(1)), piece)
        word[left] = _mix(word[left] ^ piece)
        left, at = left[rest > 8], at + 8
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(starts, bounds)  # the first word of each text
    count = np.diff(first)
    shingles = np.where(count >= words, count - words + 1, (count > 0).astype(count.dtype))
    owner = np.repeat(np.arange(len(texts)), shingles)
    begin = np.arange(len(owner)) - (np.cumsum(shingles) - shingles)[owner] + first[owner]
    held = np.minimum(count, words)[owner]
    out = np.zeros(len(owner), np.uint64)
    for k in range(words):
        more = _mix(out ^ word[np.minimum(begin + k, len(word) - 1)] * _BASE)
        out = np.where(k < held, more, out)
    return out, shingles


def _slot_keys(slots: int) -> np.ndarray:
    return _mix(np.arange(1, 4 * slots + 1, dtype=np.uint64) * _BASE).reshape(4, slots)


def _unit(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def signatures(texts: list[bytes], words: int = WORDS, slots: int = SLOTS) -> np.ndarray:
    """The fingerprint of each text, a row of 16-bit numbers; texts without
    terms have zeros.

    For a term of weight w, a slot draws r and c from Gamma(2, 1) and b
    uniformly, takes the level t = floor(ln w / r + b) and the score
    a = c exp(-r (t + 1 - b)); the smallest score wins. At weight 1 the level
    is 0 and the score is exponential with mean 1, so it is drawn first and as
    a hash whose order is the score's order. r, c and b are drawn to fit it,
    and only for repeated terms, which alone can reach another level. A score
    stands for its term and level."""
    hashes, counts = shingle_hashes(texts, words)
    out = np.zeros((len(texts), slots), np.uint16)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    owner = np.repeat(np.arange(len(texts)), counts)
    order = np.argsort(_mix(owner.astype(np.uint64) + _BASE) ^ hashes, kind="stable")
    h, o = hashes[order], owner[order]
    new = np.concatenate([[True], (h[1:] != h[:-1]) | (o[1:] != o[:-1])])
    at = np.flatnonzero(new)
    weight = np.diff(np.append(at, len(h)))
    keep = np.argsort(o[at], kind="stable")
    terms, owner, weight = h[at][keep], o[at][keep], weight[keep]
    starts = np.searchsorted(owner, full)
    often = np.flatnonzero(weight > 1)
    log_weight = np.log(weight[often])
    keys = _slot_keys(slots)
    for k in range(slots):
        score = (terms ^ keys[0, k]) * (keys[1, k] | np.uint64(1))
        if len(often):
            own = score[often]
            a = -np.log1p(-_unit(own))
            c = a - np.log(_unit(_mix(own ^ keys[2, k])))
            s = np.log(c / a)
            r = s - np.log(_unit(_mix(own ^ keys[3, k])))
            level = np.floor(log_weight / r + 1 - s / r)
            raised = np.minimum(-np.expm1(-a * np.exp(-r * level)) * 2.0**64, 2.0**64 - 2048).astype(np.uint64)
            score[often] = np.where(level > 0, raised, own)
        out[full, k] = (_mix(np.minimum.reduceat(score, starts)) >> np.uint64(48)).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of slots in which two fingerprints agree."""
    return (a == b).mean(axis=-1)


def _hex(signature: np.ndarray) -> str:
    return signature.astype(">u2").tobytes().hex()


def fingerprint_documents(docs: DataFrame, words: int = WORDS, slots: int = SLOTS) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row, the fingerprint in hexadecimal
    digits, four for each slot. Equal texts have equal fingerprints; null and
    empty texts have zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE):
            found = signatures([t.as_buffer().to_pybytes() for t in batch.column("text")], words, slots)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([_hex(f) for f in found])], ["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, fingerprint string")


_EDITS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by range, each range followed by the document after it."""
    held: dict | None = None  # the last row, whose next one has not come yet
    for batch in slices(batches, _SLICE):
        rows = ([held] if held else []) + batch.to_pylist()
        pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if a["range"] == b["range"] and not a["borrowed"]]
        held = rows[-1]
        if not pairs:
            continue
        edited = [a["text"][: len(a["text"]) - len(a["text"]) // 3] + b["text"][: len(a["text"]) // 3] for a, b in pairs]
        edited = [e.encode() for e in edited]
        found = signatures([r["text"].encode() for r in rows] + edited)
        place = {id(r): i for i, r in enumerate(rows)}
        own, after = found[[place[id(a)] for a, _ in pairs]], found[[place[id(b)] for _, b in pairs]]
        changed = found[len(rows) :]
        columns = [
            pa.array([a["doc_id"] for a, _ in pairs], pa.int64()),
            pa.array([len(a["text"]) for a, _ in pairs], pa.int64()),
            pa.array([hashlib.sha256(e).hexdigest() for e in edited]),
            pa.array([_hex(f) for f in own]),
            pa.array([_hex(f) for f in changed]),
            pa.array(likeness(own, changed)),
            pa.array(likeness(own, after)),
        ]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _EDITS.split(", ")])


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints follow edits: each document's fingerprint beside that
    of the same text with its last third replaced by the beginning of the next
    document, in descending ``doc_id`` order (the first follows the last).

    ``near_edited`` and ``near_next`` are the likeness to the edited text and
    to the next document. Null texts count as empty, null ids as the smallest;
    rows of equal ids follow each other by text. The table is cut into ranges
    of ids and each range also gets the document that follows it, so texts move
    once and no task sees the whole order."""
    spark = docs.sparkSession
    lowest = F.lit(-(1 << 63)).cast("long")
    texts = id_and_text(docs).withColumn("place", F.coalesce("doc_id", lowest))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(texts.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts)))
    number = F.lit(0)
    if cuts:
        bounds = F.array(*[F.lit(int(c)).cast("long") for c in cuts])
        number = F.size(F.filter(bounds, lambda c: c < F.col("place")))
    ranged = texts.withColumn("range", number)
    firsts = sorted(tuple(r) for r in ranged.groupBy("range").agg(F.max("place")).collect())  # a row for each range
    if not firsts:
        return spark.createDataFrame([], _EDITS)
    # Descending order enters range i - 1 after range i, and the highest after the lowest.
    heads = [(firsts[i - 1][1], firsts[i][0]) for i in range(len(firsts))]
    borrowed = texts.join(F.broadcast(spark.createDataFrame(heads, "place long, range int")), "place")
    both = ranged.withColumn("borrowed", F.lit(False)).unionByName(borrowed.withColumn("borrowed", F.lit(True)))
    return (
        both.repartitionById(len(cuts) + 1, "range")
        .sortWithinPartitions("range", "borrowed", F.desc("place"), "text")
        .select("doc_id", "text", "range", "borrowed")
        .mapInArrow(_edits, _EDITS)
    )
