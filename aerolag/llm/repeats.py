"""Repeated passages removed across a corpus, by longest previous factors.

A byte goes if it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same one. Sorting
suffixes settles that: the longest match of a suffix with earlier text is one
with the nearest suffix before or after it, in sorted order, that starts
earlier. A suffix array of the whole corpus fits no machine, so suffixes are
dealt to tasks by a key that all equal strings share:

* Every window of ``length`` bytes is represented by the smallest hash of its
  ``GRAM``-byte strings. Consecutive windows with the same one form a phrase,
  about one for every 35 bytes, and equal windows have equal keys.
* A key that occurs once in the corpus has no repeats. If all phrases of a key
  are equal, those of every document but the first are copies. Only phrases
  that share a key and differ, at the edges of repeats, need their text sorted.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.common import id_and_text, slices, utf8_bytes
from aerolag.llm.sampling import _mix

LENGTH = 100
GRAM = 32
#: Phrases of one key that are sorted together; a key with more is dealt to
#: several tasks by the hash of each window.
KEY_ROWS = 20_000

_SLICE = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Phrases:
    """The phrases of some texts that lie end to end in ``data``: the text each
    belongs to, its first window, how many windows it has, and its key."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int = LENGTH, gram: int = GRAM):
        self.data, self.length, size = data, length, len(data)
        self.owner = self.first = self.count = np.zeros(0, np.int64)
        self.key = np.zeros(0, np.uint64)
        self.cyclic = np.zeros(0, bool)
        if size < length:
            return
        words = np.ndarray((size,), "<u8", data.tobytes() + bytes(8), 0, (1,))
        mixed = (words ^ (words >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        grams = size - gram + 1
        low = mixed[:grams].copy()
        for at in range(8, gram, 8):
            low = (low ^ (low >> np.uint64(32))) * _BASE + mixed[at : at + grams]
        gram_hash = low = _mix(low)
        held, width = 1, length - gram + 1  # the smallest of each window's grams
        while held < width:
            step = min(held, width - held)
            low = np.minimum(low[:-step], low[step:])
            held += step
        inside = np.zeros(size + 1, np.int32)
        long = np.diff(bounds) >= length
        np.add.at(inside, bounds[:-1][long], 1)
        np.add.at(inside, bounds[1:][long] - length + 1, -1)
        inside = np.cumsum(inside)[: len(low)] > 0
        change = np.concatenate([[True], low[1:] != low[:-1], [True]])
        change[bounds[:-1][long]] = True
        outside = np.concatenate([[True], ~inside, [True]])
        self.first = np.flatnonzero(inside & (change[:-1] | outside[:-2]))
        last = np.flatnonzero(inside & (change[1:] | outside[2:]))
        self.count, self.key = last - self.first + 1, low[self.first]
        self.owner = np.searchsorted(bounds, self.first, "right") - 1
        # If a window's smallest gram is its first and the next window still has
        # one as small, the gram comes again: the phrase may repeat in itself.
        again = np.zeros(len(low) + 1, np.int64)
        np.cumsum((gram_hash[: len(low)] == low) & ~change[1:] & ~outside[2:], out=again[1:])
        self.cyclic = again[last + 1] > again[self.first]
        # Prefix sums of a polynomial hash give that of any stretch of text.
        power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, _BASE)]))
        self.total = np.concatenate([[np.uint64(0)], np.cumsum(mixed * power, dtype=np.uint64)])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the text in ``data[start:end]``, each of 8 bytes or more."""
        shift = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(self.data), _INVERSE)]))
        return _mix((self.total[end - 7] - self.total[start]) * shift[start] + (end - start).astype(np.uint64))

    def contents(self) -> np.ndarray:
        """The hash of each whole phrase."""
        if not len(self.first):
            return self.key
        return self.hashes(self.first, self.first + self.count + self.length - 1)


def _later_copies(*columns: np.ndarray) -> np.ndarray:
    """Which rows have an equal one before them."""
    order = np.lexsort(columns[::-1])
    same = np.ones(len(order) - 1 if len(order) else 0, bool)
    for column in columns:
        same &= column[order][1:] == column[order][:-1]
    out = np.zeros(len(order), bool)
    out[order[1:][same]] = True
    return out


def has_previous_factor(
    data: np.ndarray, suffixes: np.ndarray, ids: np.ndarray, rows: np.ndarray, starts: np.ndarray, length: int = LENGTH
) -> np.ndarray:
    """Which suffixes have a previous factor of ``length`` bytes.

    ``suffixes`` are offsets into ``data``; their places in the corpus are the
    document's id, the row and the start there. They are sorted by their text,
    eight bytes at a time and to the depth that matters; those that agree so far
    stay in order of place. One of them has a previous factor if the first has a
    smaller id, or the first of its own row a smaller start: rows that repeat an
    id are no copies of each other."""
    out = np.zeros(len(suffixes), bool)
    if len(suffixes) < 2:
        return out
    words = np.ndarray((len(data),), ">u8", data.tobytes() + bytes(8), 0, (1,))
    left = np.lexsort((starts, rows, ids))
    group = np.zeros(len(left), np.int64)
    for depth in [*range(0, length - 8, 8), length - 8]:
        word = words[suffixes[left] + depth].astype(np.uint64)
        order = np.lexsort((word, group))
        left, group, word = left[order], group[order], word[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (word[1:] != word[:-1])])
        alone = new & np.append(new[1:], True)
        group = np.cumsum(new)[~alone]
        left = left[~alone]
        if not len(left):
            return out
    new = np.concatenate([[True], group[1:] != group[:-1]])
    other = new | np.concatenate([[True], (ids[left][1:] != ids[left][:-1]) | (rows[left][1:] != rows[left][:-1])])
    first, own = (left[np.flatnonzero(x)[np.cumsum(x) - 1]] for x in (new, other))
    out[left] = (ids[left] > ids[first]) | (starts[left] > starts[own])
    return out


def _row_marks(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A checksum of each text, which tells rows of one id apart."""
    return np.array([zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)], np.int64)


def _runs(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions and lengths of the runs of true flags; a run also ends
    before a position in ``breaks``."""
    cut = np.zeros(len(flags) + 1, bool)
    cut[breaks] = True
    before = np.concatenate([[False], flags[:-1]])
    after = np.append(flags[1:], False)
    first = np.flatnonzero(flags & (~before | cut[:-1]))
    last = np.flatnonzero(flags & (~after | cut[1:]))
    return first, last - first + 1


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of every run, run after run."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


def _binary(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data[_spread(start, size)].tobytes())])


_PHRASES = "key long, content long, doc_id long"
_EDGES = "route long, doc_id long, row long, start long, windows long, text binary"
_WINDOWS = "doc_id long, row long, start long, windows long"
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _batch(schema: str, *columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different phrases of each document."""
    for batch in slices(batches, _SLICE):
        found = Phrases(*utf8_bytes(batch.column("text")))
        content = found.contents()
        new = ~_later_copies(found.owner, found.key, content)
        ids = batch.column("doc_id").to_numpy()[found.owner[new]]
        yield _batch(_PHRASES, found.key[new].view(np.int64), content[new].view(np.int64), ids)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is known of each document: windows that are copies (without text),
    and those to compare with other documents, dealt by route."""
    for batch in slices(batches, _SLICE):
        data, bounds = utf8_bytes(batch.column("text"))
        found = Phrases(data, bounds)
        ids = batch.column("doc_id").to_numpy()
        if not len(found.first):
            continue
        marks = _row_marks(data, bounds)
        # Keys that other documents share: 0 for copies, else how many routes.
        keys = batch.column("keys")
        owner = np.repeat(np.arange(len(keys)), keys.value_lengths().fill_null(0).to_numpy())
        mark = lambda text, key: _mix(text.astype(np.uint64) + _BASE) ^ key
        shared = mark(owner, keys.flatten().to_numpy().view(np.uint64))
        order = np.argsort(shared)
        shared, routes = np.append(shared[order], np.uint64(0)), np.append(batch.column("routes").flatten().to_numpy()[order], -1)
        own = mark(found.owner, found.key)
        at = np.searchsorted(shared[:-1], own)
        routes = np.where(shared[at] == own, routes[at], -1)
        copy = np.zeros(len(data), bool)
        known = (routes == 0) | _later_copies(found.owner, found.key, found.contents())
        copy[_spread(found.first[known], found.count[known])] = True
        open_ = ~known & ((routes > 0) | found.cyclic)
        windows = _spread(found.first[open_], found.count[open_])
        phrase = np.repeat(np.flatnonzero(open_), found.count[open_])
        owner = found.owner[phrase]
        earlier = has_previous_factor(data, windows, ids[owner], owner, windows)
        copy[windows[earlier]] = True
        windows, phrase = windows[~earlier], phrase[~earlier]
        start, count = _runs(copy, bounds[:-1])
        text = np.searchsorted(bounds, start, "right") - 1
        yield _batch(_EDGES, _mix(start.astype(np.uint64)).view(np.int64), ids[text], marks[text], start - bounds[text], count, pa.nulls(len(start), pa.binary()))
        asked = routes[phrase] > 0
        windows, phrase = windows[asked], phrase[asked]
        if len(windows):
            many = routes[phrase].astype(np.uint64)
            turn = np.where(many > 1, found.hashes(windows, windows + LENGTH) % np.maximum(many, np.uint64(1)), np.uint64(0))
            route = _mix(found.key[phrase] + turn)
            new = np.concatenate([[True], (np.diff(windows) != 1) | (route[1:] != route[:-1]) | (phrase[1:] != phrase[:-1])])
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(windows)))
            start, text = windows[first], found.owner[phrase[first]]
            yield _batch(_EDGES, route[first].view(np.int64), ids[text], marks[text], start - bounds[text], count, _binary(data, start, count + LENGTH - 1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that are copies, from rows that come route by route."""
    held: list[pa.RecordBatch] = []
    size = 0

    def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
        known = table.filter(table["text"].is_null())
        yield from known.select(["doc_id", "row", "start", "windows"]).to_batches()
        table = table.filter(table["text"].is_valid()).combine_chunks()
        if not table.num_rows:
            return
        ids, marks, start, count = (table[c].to_numpy() for c in ("doc_id", "row", "start", "windows"))
        data, at = utf8_bytes(pa.concat_arrays(table["text"].chunks))
        row = np.repeat(np.arange(len(ids)), count)
        inside = _spread(np.zeros(len(ids), np.int64), count)
        copy = has_previous_factor(data, at[row] + inside, ids[row], marks[row], start[row] + inside)
        first, found = _runs(copy, np.cumsum(count)[:-1])
        yield _batch(_WINDOWS, ids[row[first]], marks[row[first]], start[row[first]] + inside[first], found)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size < 2 * _SLICE:
            continue
        # All rows but those of the last route, which may go on.
        table = pa.Table.from_batches(held)
        route = table["route"].to_numpy()
        cut = int(np.searchsorted(route, route[-1]))
        yield from settle(table.slice(0, cut))
        rest = table.slice(cut).combine_chunks()
        held, size = rest.to_batches(), rest.nbytes
    if held:
        yield from settle(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, _SLICE):
        data, bounds = utf8_bytes(batch.column("text"))
        spans = batch.column("copies")
        owner = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
        flat = spans.flatten()
        own = flat.field("row").to_numpy() == _row_marks(data, bounds)[owner]
        start = flat.field("start").to_numpy()[own] + bounds[owner[own]]
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + flat.field("windows").to_numpy()[own] + LENGTH - 1, -1)
        gone = np.cumsum(edge)[:-1] > 0
        first, _ = _runs(gone, bounds[:-1])
        n_spans = np.bincount(np.searchsorted(bounds, first, "right") - 1, minlength=len(spans))[: len(spans)]
        rows = [(data[a:b], gone[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        removed = np.array([int(g.sum()) for _, g in rows], np.int64)
        kept = [hashlib.sha256(d[~g].tobytes()).hexdigest() for d, g in rows]
        yield _batch(_RESULT, batch.column("doc_id"), np.diff(bounds), removed, n_spans.astype(np.int64), pa.array(kept, pa.string()))


def repeated_windows(texts: DataFrame, key_rows: int = KEY_ROWS) -> DataFrame:
    """``(doc_id, copies)``: for each document with repeats, the runs of windows
    that start earlier too, as (row, start, windows). ``texts`` has ids and texts,
    without nulls."""
    phrases = texts.mapInArrow(_phrases, _PHRASES)
    keys = phrases.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), F.min("doc_id").alias("first")
    )
    routes = F.when(F.col("low") == F.col("high"), 0).otherwise(1 + F.floor(F.col("n") / key_rows)).cast("long")
    keys = keys.filter("n > 1").select("key", "first", routes.alias("routes"))
    shared = phrases.select("key", "doc_id").join(keys, "key").filter("routes > 0 or doc_id > first")
    known = shared.groupBy("doc_id").agg(F.collect_list("key").alias("keys"), F.collect_list("routes").alias("routes"))
    edges = texts.join(known.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "keys", "routes").mapInArrow(_edges, _EDGES)
    copies = edges.repartition("route").sortWithinPartitions("route").mapInArrow(_compare, _WINDOWS)
    return copies.groupBy("doc_id").agg(F.collect_list(F.struct("row", "start", "windows")).alias("copies"))


def remove_repeats(docs: DataFrame, key_rows: int = KEY_ROWS) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` of what is left.

    Null texts count as empty. Rows with a null id have no place in the order:
    they keep everything and make nothing else a repeat. Rows that repeat an id
    are compared with smaller ids and each with itself. The texts are
    shuffled once, by id, and every step reads that shuffle."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = id_and_text(docs)
    placed = texts.filter("doc_id IS NOT NULL").repartition(parts, "doc_id")
    found = placed.join(repeated_windows(placed, key_rows).hint("shuffle_hash"), "doc_id", "left")
    rest = texts.filter("doc_id IS NULL").withColumn("copies", F.lit(None).cast("array<struct<row: long, start: long, windows: long>>"))
    cut = lambda rows: rows.select("doc_id", "text", "copies").mapInArrow(_cut, _RESULT)
    return cut(found).union(cut(rest))
