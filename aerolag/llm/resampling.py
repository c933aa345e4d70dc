"""Documents drawn so that they resemble a target text: importance resampling
over hashed word runs, with an exact distributed cut-off."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.common import id_and_text, slices, utf8_bytes
from aerolag.operators.totals import running_totals
from aerolag.session import run_dir

BUCKETS = 10_000
#: Consecutive words that make a feature, at most.
RUN = 3

#: Words longer than this are hashed one by one.
_LONG = 32
_LAST = (1 << 63) - 1

Key = tuple[int, int, int]


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Which bytes belong to words (ASCII letters and digits, and all of
    non-ASCII characters); each byte with A-Z in lower case; the CRC-32 of each
    byte value; and, for each k, the change of a CRC by 2**k zero bytes, as a
    table for each of its four bytes."""
    byte = np.arange(256)
    is_word = (byte >= 128) | ((byte >= 48) & (byte <= 57)) | ((byte | 32) >= 97) & ((byte | 32) <= 122)
    lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint8)
    crc = byte.astype(np.uint32)
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ np.where(crc & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    each = np.stack([byte << (8 * k) for k in range(4)]).astype(np.uint32)
    zeros = [crc[each & 255] ^ (each >> np.uint32(8))]
    for _ in range(31):
        zeros.append(_change(zeros[-1], zeros[-1]))
    return is_word, lower, crc, zeros


def _change(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


def _append(crc: np.ndarray, other: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of texts joined: of those with ``crc`` and, after them, those
    with ``other`` of ``length`` bytes."""
    zeros = _tables()[3]
    for k in range(int(length.max(initial=0)).bit_length()):
        crc = np.where((length >> k) & 1, _change(zeros[k], crc), crc)
    return crc ^ other


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``RUN`` consecutive words, the text it
    is in, and the number of words of each text. ``data`` has the UTF-8 bytes
    of all texts, ``offsets`` where each begins and the last ends."""
    is_word, lower, table, _ = _tables()
    inside = is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, length = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    length -= start
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    count = np.bincount(owner, minlength=len(offsets) - 1)

    by_length = np.argsort(-length, kind="stable")
    first, size = start[by_length], length[by_length]
    state = np.full(len(start), 0xFFFFFFFF, np.uint32)
    for k in range(min(_LONG, int(size[0]) if len(size) else 0)):
        n = int(np.searchsorted(-size, -k, "left"))  # words of more than k bytes
        state[:n] = table[(state[:n] ^ lower[data[first[:n] + k]]) & 255] ^ (state[:n] >> np.uint32(8))
    state ^= np.uint32(0xFFFFFFFF)
    for i in range(int(np.searchsorted(-size, -_LONG, "left"))):
        state[i] = zlib.crc32(lower[data[first[i] : first[i] + size[i]]].tobytes())
    word = np.empty_like(state)
    word[by_length] = state

    run, runs, owners = word, [word], [owner]
    space, one = np.uint32(zlib.crc32(b" ")), np.ones(1, np.int64)
    for k in range(1, RUN):
        run = _append(_append(run[:-1], space, one), word[k:], length[k:])
        same = owner[k:] == owner[:-k]
        runs.append(run[same])
        owners.append(owner[k:][same])
    return (np.concatenate(runs) % np.uint32(BUCKETS)).astype(np.int64), np.concatenate(owners), count


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of all texts fall into each bucket. Every task counts
    its own texts; the driver gets one sum for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            total += np.bincount(word_runs(*utf8_bytes(batch.column("text")))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in id_and_text(texts).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the
    target and in the corpus, rounded down."""
    n, m = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * n / ((s + 1.0) * m))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def score(docs: DataFrame, gains: np.ndarray, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_features``, ``n_words``, ``weight`` (the sum of the
    gains of all word runs) and ``score`` for every document: the weight plus
    Gumbel noise that the seed and the id decide, so the highest scores are a
    sample without replacement in proportion to exp(weight / 1000)."""

    def noise(doc_id: int | None) -> int:
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bucket, owner, words = word_runs(*utf8_bytes(batch.column("text")))
            weight = np.bincount(owner, gains[bucket], len(words)).astype(np.int64)  # whole numbers, exact in doubles
            luck = np.array([noise(i) for i in batch.column("doc_id").to_pylist()], np.int64)
            columns = [np.bincount(owner, minlength=len(words)), words, weight, weight + luck]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_features", "n_words", "weight", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_features long, n_words long, weight long, score long")


def _weighted_median(medians: list[tuple[Key, int]]) -> Key:
    """The smallest of the keys with at least half of the weight up to it."""
    half, seen = sum(n for _, n in medians) / 2, 0
    for key, n in sorted(medians):
        seen += n
        if seen >= half:
            return key
    raise ValueError("no keys")


def nth_key(keys: DataFrame, n: int) -> Key:
    """The n-th smallest (from 1) of the keys in ``keys(a, b, c)``, three long
    columns that differ in every row.

    In each round every task splits its remaining keys at a pivot and returns
    the size and the median of both sides. The next pivot is the median of
    those medians, weighted by the sizes: about a quarter of the remaining keys
    or more lies on either side of it, and one side goes. The bounds reach the
    file scan, and the driver gets one row from each task."""
    low, high, pivot = (-_LAST - 1,) * 3, (_LAST,) * 3, None
    while True:

        def split(batches: Iterator[pa.RecordBatch], low: Key = low, high: Key = high, pivot: Key | None = pivot) -> Iterator[pa.RecordBatch]:
            held = [np.stack([c.to_numpy() for c in b.columns]) for b in batches if b.num_rows]
            if not held:
                return
            a, b, c = np.concatenate(held, axis=1)

            def above(key: Key) -> np.ndarray:
                return (a > key[0]) | ((a == key[0]) & ((b > key[1]) | ((b == key[1]) & (c > key[2]))))

            remain = above(low) & ~above(high)
            sides = [remain & ~above(pivot), remain & above(pivot)] if pivot else [remain & False, remain]
            row = []
            for side in sides:
                own = np.stack([a[side], b[side], c[side]])
                own = own[:, np.lexsort(own[::-1])]
                row += [own.shape[1], own[:, (own.shape[1] - 1) // 2].tolist() if own.size else None]
            kinds = [pa.int64(), pa.list_(pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds, strict=True)], ["n", "median", "n_above", "median_above"])

        near = keys.filter(F.col("a").between(low[0], high[0])).select("a", "b", "c")
        found = near.mapInArrow(split, "n long, median array<long>, n_above long, median_above array<long>").collect()
        below = sum(r.n for r in found)  # the pivot is one of them
        if pivot and n == below:
            return pivot
        if n < below:
            high = pivot
            side = [(tuple(r.median), r.n) for r in found if r.n]
        else:
            low, n = pivot or low, n - below
            side = [(tuple(r.median_above), r.n_above) for r in found if r.n_above]
        pivot = _weighted_median(side)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``, its place in a sample that resembles the texts of
    ``target``, or null if it is not drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred (rounded down) with the highest scores are drawn; the smaller id
    wins a tie, and a null id loses it. Null and empty texts have no words and
    weigh 0. Repeated rows are scored alike and may each be drawn. An empty
    target leaves every bucket with its smoothed share. Columns other than
    ``doc_id`` and ``text`` are not read."""
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target.select(F.lit(0).alias("doc_id"), "text")))
    table = f"{run_dir(spark, 'resampling')}/scores"
    # The row number, stored with the scores, tells equal rows apart.
    score(docs, gains, seed).withColumn("row", F.monotonically_increasing_id()).sortWithinPartitions(F.desc("score")).write.parquet(table)
    scored = spark.read.parquet(table).select("*", (-F.col("score")).alias("a"), F.coalesce("doc_id", F.lit(_LAST)).alias("b"), F.col("row").alias("c"))
    able = scored.filter(F.col("n_words") >= min_words)
    n = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not n:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    key, last = F.struct("a", "b", "c"), F.struct(*[F.lit(v).cast("long").alias(k) for k, v in zip("abc", nth_key(able, n), strict=True)])
    drawn = (F.col("n_words") >= min_words) & (key <= last)
    ranked = running_totals(scored.filter(drawn), [], [F.col(k) for k in "abc"], {"rank": F.lit(1)})
    return ranked.select(*columns, "rank").union(scored.filter(~drawn).select(*columns, F.lit(None).cast("long")))
