"""The prefix trie of conversations: which first turns they share.

Every conversation has a row for each number of first turns; a node of the trie is
what has equal first turns, known by two 64-bit hashes of them. The conversation
with the smallest id that passes a node owns it. So a conversation owns the lower
end of its own path, every node has one owner, and what lies below a node is what
its conversations own from there on: sums over subtrees are running totals along
the conversations, then one aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.operators.totals import running_totals
from aerolag.session import work_root

_KEY = ["depth", "a", "b"]


def number_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, depth, role, text)``: the turns of each conversation,
    numbered from 1 in order of ``turn`` (null first; repeated numbers by role
    and text), and a row of depth 0 for the conversation itself.

    A null role or text becomes empty. Rows without a ``conv_id`` belong to no
    conversation and are left out. Other columns are not read."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    turns = turns.filter("conv_id IS NOT NULL")
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    numbered = running_totals(turns, ["conv_id"], order, {"depth": F.lit(1)}).select("conv_id", "depth", "role", "text")
    tops = turns.select("conv_id").distinct()
    return numbered.union(tops.select("conv_id", F.lit(0).cast("long"), F.lit(""), F.lit("")))


def paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, a, b, turn_a, turn_b, chars)`` for each numbered turn.

    ``a`` and ``b`` identify the roles and texts of all turns up to it, ``turn_a``
    and ``turn_b`` its own; ``chars`` is the length of its text. The hashes of
    single turns include their depth and are combined by exclusive or, so a long
    conversation is hashed in parts."""
    top = F.col("depth") == 0
    hashed = turns.select(
        "conv_id",
        "depth",
        F.when(top, F.lit(0)).otherwise(F.xxhash64("depth", "role", "text")).alias("turn_a"),
        F.when(top, F.lit(0)).otherwise(F.xxhash64("text", "role", "depth")).alias("turn_b"),
        F.length("text").cast("long").alias("chars"),
    )
    return running_totals(hashed, ["conv_id"], [F.col("depth")], {}, {"a": F.col("turn_a"), "b": F.col("turn_b")})


def _hash_ids(ended: DataFrame) -> DataFrame:
    """``depth``, ``a``, ``b`` and the SHA-256 of the ascending, comma-joined
    ids for each group of equal conversations in ``ended``.

    Ids are first joined into pieces, wherever they lie after a sort by ranges;
    then each group's pieces pass through one hash, as a stream. So no task
    holds a group, and the one that hashes a large group reads few rows."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: dict[tuple, list[int]] = {}
            for *key, conv_id in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                pieces.setdefault(tuple(key), []).append(conv_id)
            rows = [dict(zip(_KEY, key, strict=True)) | {"first": ids[0], "ids": ",".join(map(str, ids))} for key, ids in pieces.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([*[(k, pa.int64()) for k in (*_KEY, "first")], ("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, state, done = None, hashlib.sha256(), []
        for batch in batches:
            for *key, _, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if key == held:
                    state.update(b",")
                else:
                    done += [(*held, state.hexdigest())] if held else []
                    held, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield table(done)
            done = []
        yield table([(*held, state.hexdigest())] if held else [])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())], [*_KEY, "ends_sha256"])

    ordered = ended.select(*_KEY, "conv_id").repartitionByRange(*_KEY, "conv_id").sortWithinPartitions(*_KEY, "conv_id")
    pieces = ordered.mapInArrow(join, "depth long, a long, b long, first long, ids string")
    return pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "first").mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns in numbered turns (see
    :func:`number_turns`), from the empty one at depth 0 on.

    ``conv_id`` is the smallest conversation that starts with it and
    ``parent_conv_id`` that of the sequence without its last turn; ``n_convs``
    counts the conversations, ``n_children`` the sequences with one more turn,
    ``n_leaves`` those below it (or itself) that nothing continues.
    ``saved_tokens`` are the characters of text that need no second encoding if
    shared turns are encoded once, at and below the node. ``ends_sha256`` is the
    hash of the ascending, comma-joined ids of the conversations that end there.

    A table without conversations has no nodes."""
    work_root(turns.sparkSession)
    every = paths(turns).checkpoint()
    nodes = every.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.max(c).alias(c) for c in ("turn_a", "turn_b", "chars")]
    )
    # Without its last turn, a node's sequence is that of its parent.
    above = [F.col("depth") - 1, F.col("a").bitwiseXOR(F.col("turn_a")), F.col("b").bitwiseXOR(F.col("turn_b"))]
    nodes = nodes.select("*", *[c.alias(f"above_{k}") for c, k in zip(above, _KEY, strict=True)]).drop("turn_a", "turn_b")
    children = nodes.groupBy(*[F.col(f"above_{k}").alias(k) for k in _KEY]).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, _KEY, "left").fillna(0, ["n_children"]).checkpoint()

    owned = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    steps = every.select("conv_id", *_KEY).join(owned, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"])
    below = running_totals(steps, ["conv_id"], [F.col("depth").desc()], {"saved_tokens": F.col("saved"), "n_leaves": F.col("leaf")})
    sums = below.groupBy(*_KEY).agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))

    ends = every.groupBy("conv_id").agg(F.max(F.struct(*_KEY)).alias("end")).select("end.*", "conv_id")
    parents = nodes.select(*[F.col(k).alias(f"above_{k}") for k in _KEY], F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(sums, _KEY).join(_hash_ids(ends), _KEY, "left").join(parents, [f"above_{k}" for k in _KEY], "left")
    ends_sha256 = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends_sha256)
