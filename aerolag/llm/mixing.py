"""Sampling documents so that sources, languages and topics meet target shares
of all tokens (iterative proportional fitting)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.llm.quality import Texts, _groups
from aerolag.session import run_dir, work_root

TOPICS = 8
#: A target share is the natural share to this power, made to sum to 1: below
#: 1, large categories give way to small ones.
TEMPERS = {"source": 0.7, "lang": 0.8, "topic": 0.9}
#: Tokens of the sample, as a share of all tokens.
BUDGET = 0.7

_BINS = 2048
#: A stored word count: the word's cell and its damped count.
_ENTRY = np.dtype([("cell", "<u2"), ("value", "<f2")])
#: Parts of documents are added up in whole numbers of this fraction.
_WHOLE = float(1 << 30)


def _bags(texts: Texts) -> np.ndarray:
    """The hashed word counts of each text, damped and of length 1."""
    owner = np.repeat(np.arange(len(texts.count)), texts.count)
    cell = owner * _BINS + (texts.words % np.uint64(_BINS)).astype(np.int64)
    bags = np.log1p(np.bincount(cell, minlength=len(texts.count) * _BINS).reshape(-1, _BINS).astype(np.float32))
    return bags


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _entries(bags: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Stored bags in small groups: the text, cell and value of each entry."""
    for start in range(0, len(bags), 1000):
        held = bags.slice(start, 1000).to_pylist()
        entries = np.frombuffer(b"".join(held), _ENTRY)
        owner = np.repeat(np.arange(len(held)), [len(h) // _ENTRY.itemsize for h in held])
        yield owner, entries["cell"].astype(np.int64), entries["value"].astype(float)


def _totals(bags: DataFrame, size: int, count: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``count`` over all stored bags, which it gets in groups. It
    returns ``size`` whole numbers, so their sum is the same in any order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for group in _entries(batch.column(0)):
                total += count(*group)
        at = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "total"])

    found = np.zeros(size, np.int64)
    for at, total in bags.mapInArrow(run, "at long, total long").groupBy("at").agg(F.sum("total")).collect():
        found[at] = total
    return found


def _store_bags(docs: DataFrame, path: str) -> DataFrame:
    """The word counts of every document that has words, as a table at ``path``."""

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _groups(batch.column("text").to_pylist()):
                held = _bags(Texts(group))
                owner, cell = held.nonzero()
                entries = np.empty(len(cell), _ENTRY)
                entries["cell"], entries["value"] = cell, held[owner, cell]
                ends = np.cumsum(np.bincount(owner, minlength=len(held)))
                parts = [entries[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["bag"])

    docs.select("text").mapInArrow(bags, "bag binary").write.parquet(path)
    return docs.sparkSession.read.schema("bag binary").parquet(path)


def find_topics(docs: DataFrame, topics: int = TOPICS, turns: int = 15) -> np.ndarray:
    """Topic centres over hashed words, by spherical k-means on all documents;
    the last row weighs the words by how few documents have them.

    The centres start as different documents, drawn by a hash. In every turn
    the tasks add up their own documents, and only the sums for each topic and
    word leave them."""
    bags = _store_bags(docs, f"{run_dir(docs.sparkSession, 'topics')}/bags")
    draw = F.xxhash64("bag", F.lit("topics"))
    first = [r.draw for r in bags.groupBy(F.pmod(draw, F.lit(topics))).agg(F.min(draw).alias("draw")).collect()]
    if not first:
        return np.zeros((topics + 1, _BINS), np.float32)
    having = _totals(bags, _BINS, lambda owner, cell, value: np.bincount(cell, minlength=_BINS))
    rare = np.log((1 + bags.count()) / (1 + having))
    centres = np.zeros((topics, _BINS))
    starts = sorted(r.bag for r in bags.filter(draw.isin(first)).groupBy(draw).agg(F.first("bag").alias("bag")).collect())
    for k in range(topics):
        entries = np.frombuffer(starts[k % len(starts)], _ENTRY)
        centres[k, entries["cell"]] = entries["value"] * rare[entries["cell"]]
    centres = _unit(centres)

    def members(centres: np.ndarray) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
        def count(owner: np.ndarray, cell: np.ndarray, value: np.ndarray) -> np.ndarray:
            value *= rare[cell]
            near = np.stack([np.bincount(owner, value * centre[cell]) for centre in centres]).argmax(0)
            value /= np.maximum(np.sqrt(np.bincount(owner, value * value)), 1e-12)[owner]
            return np.bincount(near[owner] * _BINS + cell, np.rint(value * _WHOLE), topics * _BINS).astype(np.int64)

        return count

    before = None
    for _ in range(turns):
        sums = _totals(bags, topics * _BINS, members(centres)).reshape(topics, _BINS)
        if before is not None and np.array_equal(sums, before):
            break  # no document has changed its topic
        before = sums
        centres = np.where(sums.any(1, keepdims=True), _unit(sums / _WHOLE), centres)
    return np.vstack([centres, rare]).astype(np.float32)


def topic_and_words(text: Column, centres: np.ndarray) -> Column:
    """The nearest topic of a text and its number of words; a text without
    words has topic -1."""

    @F.pandas_udf("topic int, tokens long")
    def assign(texts: pd.Series) -> pd.DataFrame:
        found = []
        for group in _groups(texts):
            held = Texts(group)
            near = ((_bags(held) * centres[-1]) @ centres[:-1].T).argmax(1)
            found.append(pd.DataFrame({"topic": np.where(held.count > 0, near, -1).astype(np.int32), "tokens": held.count}))
        return pd.concat(found) if found else pd.DataFrame({"topic": np.zeros(0, np.int32), "tokens": np.zeros(0, np.int64)})

    return assign(text)


def fill(free: np.ndarray, room: np.ndarray, owner: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The factor of each owner that makes the sum of its ``free`` values, each
    held to its ``room``, its ``target``; or fills all rooms, if they are too few."""
    count, factor, full = len(target), np.zeros(len(target)), np.zeros(len(free), bool)
    while True:
        left = target - np.bincount(owner, np.where(full, room, 0.0), count)
        part = np.bincount(owner, np.where(full, 0.0, free), count)
        factor = np.where(part > 0, np.maximum(factor, left / np.where(part > 0, part, 1.0)), factor)
        more = ~full & (free * factor[owner] >= room)
        if not more.any():
            return factor
        full |= more


def pair_targets(tokens: np.ndarray, lang_temper: float, topic_temper: float, budget: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Target shares of languages (rows) and topics (columns) from their tokens.

    Topics are tempered within their language, since many belong to one
    language alone: so the targets of both can be met together. If the sample
    is to have ``budget`` of all tokens, no target is above what there is; the
    others share the rest."""
    room = tokens / tokens.sum() / budget if budget else np.full(tokens.shape, np.inf)
    langs = tokens.sum(1) ** lang_temper
    one = np.zeros(len(langs), int)
    langs = np.minimum(langs * fill(langs, room.sum(1), one, np.ones(1)), room.sum(1))
    within = np.where(tokens > 0, tokens, 0.0) ** topic_temper * (tokens > 0)
    rows = np.repeat(np.arange(len(langs)), tokens.shape[1])
    within = np.minimum(within * fill(within.ravel(), np.where(tokens > 0, room, np.inf).ravel(), rows, langs)[:, None], room)
    return langs, within.sum(0)


def fit_pairs(
    weights: np.ndarray, langs: np.ndarray, topics: np.ndarray, rounds: int = 200, held: np.ndarray | float = 0.0, room: np.ndarray | float = np.inf
) -> np.ndarray:
    """The factor of each language and topic pair that scales ``weights`` to
    both targets, by alternate scaling of rows and columns. The part ``held``
    of a weight cannot grow, and no weight grows beyond ``room``."""
    factor = np.ones_like(weights, dtype=float)
    for _ in range(rounds):
        for axis, target in ((0, topics), (1, langs)):
            grown = np.where(factor > 1, held + (weights - held) * factor, weights * factor)
            now = np.minimum(grown, room).sum(axis)
            able = np.where(grown < room, np.where(factor > 1, grown - held, (weights - held) * factor), 0.0).sum(axis)
            more = 1 + (target - now) / np.maximum(able, 1e-300)
            step = np.where(target > now, np.where(able > 0, more, 1.0), target / np.maximum(now, 1e-300))
            factor = np.clip(factor * np.expand_dims(np.clip(step, 0.1, 10.0), axis), 1e-6, 1e6)
    return np.where(weights > 0, factor, 0.0)


def rake(
    cells: DataFrame, tempers: dict[str, float], tolerance: float = 1e-3, rounds: int = 30, budget: float = 0.0
) -> tuple[DataFrame, dict[tuple[str, int], float]]:
    """Scale the tokens of ``cells(source, lang, topic, tokens)`` to the targets
    of all three dimensions.

    Returns a factor for each source, as a table, and for each language and
    topic, as a dictionary; their product is a cell's weight for each token.
    If the sample is to have ``budget`` of all tokens, a cell's weight ends
    where it is kept whole, and the other cells are scaled to what remains.
    There may be any number of sources: every round scales them where they lie
    and returns only the sums over them, one for each language and topic."""
    pairs = sorted((r.lang, r.topic, r.tokens) for r in cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).collect())
    langs, topics = sorted({p[0] for p in pairs}), sorted({p[1] for p in pairs})
    place = {(p[0], p[1]): (langs.index(p[0]), topics.index(p[1])) for p in pairs}
    tokens = np.zeros((len(langs), len(topics)))
    for lang, topic, n in pairs:
        tokens[place[lang, topic]] = n
    lang_targets, topic_targets = pair_targets(tokens, tempers["lang"], tempers["topic"], budget)
    most = 1 / (budget * tokens.sum()) if budget else np.inf  # the weight of a token that is kept for sure
    number = F.create_map(*[F.lit(x) for (lang, topic), (i, j) in place.items() for x in (f"{lang}\t{topic}", i * len(topics) + j)])
    rows = cells.withColumn("pair", number[F.concat("lang", F.lit("\t"), F.col("topic").cast("string"))])
    rows = rows.groupBy("source").agg(
        F.collect_list("pair").alias("pairs"), F.collect_list(F.col("tokens").cast("double")).alias("held"),
        F.sum("tokens").alias("tokens"), F.pow(F.sum("tokens"), F.lit(tempers["source"])).alias("wish"),
    )
    rows = rows.checkpoint()
    whole = rows.agg(F.sum("wish")).first()[0]
    # Sources with too few tokens give all; the others share the rest.
    scale, room = 1 / whole, F.col("tokens") * F.lit(float(most))
    while budget:
        full = F.col("wish") * F.lit(scale) >= room
        given, free = rows.agg(F.sum(F.when(full, room).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("wish")))).first()
        wider = (1 - given) / free if free else scale
        if wider <= scale * (1 + 1e-9):
            break
        scale = wider
    rows = rows.withColumn("target", F.least(F.col("wish") * F.lit(scale), room))

    def scaled(factor: np.ndarray):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch):
                    continue
                owner = np.repeat(np.arange(len(batch)), batch.pairs.map(len))
                pair, held = np.concatenate(batch.pairs.to_numpy()), np.concatenate(batch.held.to_numpy())
                free, room = held * factor.ravel()[pair], held * most
                found = fill(free, room, owner, batch.target.to_numpy())
                value = free * found[owner]
                kept, full = np.minimum(value, room), value >= room
                ends = np.cumsum(batch.pairs.map(len).to_numpy())[:-1]
                yield pd.DataFrame({
                    "source": batch.source, "source_factor": found, "pairs": batch.pairs,
                    "kept": np.split(kept, ends), "stuck": np.split(np.where(full, kept, 0.0), ends),
                })

        schema = "source string, source_factor double, pairs array<int>, kept array<double>, stuck array<double>"
        return rows.select("source", "pairs", "held", "target").mapInPandas(run, schema)

    factor = np.ones_like(tokens)
    for turn in range(rounds):
        sources = scaled(factor)
        now, stuck = np.zeros(tokens.size), np.zeros(tokens.size)
        each = sources.select(F.explode(F.arrays_zip("pairs", "kept", "stuck")).alias("h")).groupBy("h.pairs")
        for pair, value, fixed in each.agg(F.sum("h.kept"), F.sum("h.stuck")).collect():
            now[pair], stuck[pair] = value, fixed
        now, stuck = now.reshape(tokens.shape), np.minimum(stuck, now).reshape(tokens.shape)
        off = max(np.abs(now.sum(1) - lang_targets).max(), np.abs(now.sum(0) - topic_targets).max())
        if off <= tolerance or turn == rounds - 1:
            break
        room_left = tokens * most if budget else np.inf
        factor = np.clip(fit_pairs(now, lang_targets, topic_targets, held=stuck, room=room_left) * factor, 1e-30, 1e30)
    return sources.select("source", "source_factor"), {key: float(factor[at]) for key, at in place.items()}


def mix(docs: DataFrame, tempers: dict[str, float] | None = None, budget: float = BUDGET) -> DataFrame:
    """The documents with ``topic``, ``tokens``, ``probability`` and ``kept``.

    Every document of a cell (source, language, topic) is kept with the same
    probability, in proportion to the cell's raked weight for each token. The
    sample has ``budget`` of all tokens in expectation: cells too small for their
    part are kept whole, and the others share the rest. No document is repeated;
    ``shortfalls`` tells what small categories lack. The draw hashes
    the id, so it is the same in every run and for repeated rows. Null sources
    and languages are categories of their own; texts without words count no
    tokens and are not kept. Columns of the added names are replaced."""
    work_root(docs.sparkSession)
    added = ["topic", "tokens", "probability", "kept"]
    whole, found = F.struct("*").alias("row"), topic_and_words(F.col("text"), find_topics(docs)).alias("found")
    source, lang = (F.coalesce(c, F.lit("")).alias(c) for c in ("source", "lang"))
    marked = docs.select(whole, "doc_id", source, lang, found).select("row", "doc_id", "source", "lang", "found.topic", "found.tokens")
    cells = marked.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")).filter("tokens > 0").checkpoint()
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    if cells.isEmpty():
        return marked.select(*own, "topic", "tokens", F.lit(0.0).alias("probability"), F.lit(False).alias("kept"))
    sources, factors = rake(cells, tempers or TEMPERS, budget=budget)
    # Stored as a table, so that Spark knows its size and sends it to the
    # documents if it is small, instead of shuffling them.
    place = f"{run_dir(docs.sparkSession, 'mixture')}/sources"
    sources.write.parquet(place)
    sources = docs.sparkSession.read.schema("source string, source_factor double").parquet(place)
    table = F.create_map(*[F.lit(x) for (a, b), value in factors.items() for x in (f"{a}\t{b}", value)])
    gain = F.col("source_factor") * table[F.concat("lang", F.lit("\t"), F.col("topic").cast("string"))]
    wanted = budget * cells.agg(F.sum("tokens")).first()[0]
    odds = F.coalesce(F.least(gain * F.lit(float(wanted)), F.lit(1.0)), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) / float(1 << 53)
    joined = marked.join(sources, "source", "left").withColumn("probability", odds).withColumn("kept", draw < F.col("probability"))
    return joined.select(*own, *added)


def shortfalls(mixed: DataFrame, tempers: dict[str, float] | None = None) -> DataFrame:
    """What the categories of a mixture lack: ``(dimension, category, target,
    share, missing)``, where ``share`` is the expected share of the sample's
    tokens and ``missing`` how far it is below the target share."""
    tempers = tempers or TEMPERS
    cells = mixed.filter("tokens > 0").groupBy(F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"), "topic")
    cells = cells.agg(F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("probability")).alias("kept")).checkpoint()
    table = cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens"), F.sum("kept").alias("kept")).toPandas()
    if table.empty:
        return mixed.sparkSession.createDataFrame([], "dimension string, category string, target double, share double, missing double")
    tokens = table.pivot(index="lang", columns="topic", values="tokens").fillna(0.0)
    whole, rows = float(table.kept.sum()), []
    for name, names, targets in zip(("lang", "topic"), tokens.axes, pair_targets(tokens.to_numpy(float), tempers["lang"], tempers["topic"]), strict=True):
        kept = table.groupby(name).kept.sum() / whole
        rows += [(name, str(c), float(t), float(kept[c])) for c, t in zip(names, targets, strict=True)]
    few = mixed.sparkSession.createDataFrame(rows, "dimension string, category string, target double, share double")
    sources = cells.groupBy("source").agg(F.pow(F.sum("tokens"), F.lit(tempers["source"])).alias("wish"), (F.sum("kept") / F.lit(whole)).alias("share"))
    total = sources.agg(F.sum("wish")).first()[0]
    sources = sources.select(F.lit("source").alias("dimension"), F.col("source").alias("category"), (F.col("wish") / F.lit(total)).alias("target"), "share")
    return sources.union(few).withColumn("missing", F.greatest(F.col("target") - F.col("share"), F.lit(0.0)))
