"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.common import id_and_text, slices
from aerolag.llm.links import connected_components

_SEED = 42


def fingerprint(text: bytes, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included: a bit is
    1 if it is set in over half of the shingles' XXH64 values. Words are split
    at ASCII white space; a text of fewer words is one shingle, one of none has
    fingerprint 0."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]).tolist()
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a : b - 1], _SEED) for a, b in zip(starts, ends[words - 1 :] or ends[-1:], strict=False)])
    total = np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for at in range(0, len(rows), 1 << 16):
        total += np.unpackbits(rows[at : at + (1 << 16)], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, bits)`` for every document; bits is the fingerprint as a
    signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(t.as_buffer().to_pybytes(), words) for t in batch.column("text")]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], ["doc_id", "bits"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, bits long")


def _tables(distance: int) -> tuple[int, int]:
    """Segments of a fingerprint, and the radius within one of them that any
    two fingerprints at this distance keep in at least one segment."""
    segments = 2 if distance <= 3 else 4
    return segments, distance // segments


def near_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs ``(src, dst)`` of different ``bits`` in ``prints`` (distinct
    values) that differ in at most ``distance`` bits.

    Each fingerprint is stored once for each of its segments. Each also looks
    up every value in a small Hamming ball around its own segments: two
    fingerprints that near must agree up to the ball's radius in one segment.
    What the tables return is verified on the whole fingerprint."""
    segments, radius = _tables(distance)
    width = 64 // segments
    mask = (1 << width) - 1
    flips = [0]
    for _ in range(radius):
        flips = sorted({f ^ (1 << b) for f in flips for b in range(width)} | set(flips))
    cut = [F.shiftrightunsigned("bits", width * s).bitwiseAND(F.lit(mask)) for s in range(segments)]
    table = prints.select("bits", F.posexplode(F.array(*cut)).alias("segment", "value"))
    probes = table.select(
        F.col("bits").alias("src"), "segment", F.explode(F.transform(F.array(*[F.lit(f) for f in flips]), lambda f: F.col("value").bitwiseXOR(f))).alias("value")
    )
    return (
        probes.join(table.withColumnRenamed("bits", "dst"), ["segment", "value"])
        .filter(F.col("src") < F.col("dst"))
        .filter(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance)
        .select("src", "dst")
    )


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """One row for each document: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable over links between
    fingerprints that differ in at most ``distance`` bits.

    Documents of equal fingerprints are one vertex, so a large group of copies
    adds one link search, not one for each pair. A null text counts as empty;
    empty texts share fingerprint 0 and link like any other. Rows with a null
    id keep their fingerprint and take part in links, but never name a group
    unless nothing else can."""
    marks = fingerprints(docs, words).checkpoint()
    prints = marks.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_fingerprints(prints.select("bits"), distance))
    named = prints.join(groups.withColumnRenamed("id", "bits"), "bits", "left").withColumn("component", F.coalesce("component_id", "bits"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.select("bits", "component").join(lowest, "component").select("bits", "component_id")
    return marks.join(labels, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
