"""Near-duplicate embeddings by search in a flat, robustly pruned graph.

Vectors of a label are split over overlapping clusters. Each cluster builds a
graph in which every vector points to neighbours in different directions; lists
of a vector from all its clusters are united. A search starts in the nearest
cluster: it walks from the medoid to the query and then widens over everything
within range. Where that belongs to other clusters, the search goes on in them,
round by round, until it meets no new cluster. Some vectors of each label are also
compared with all others; if searches miss too many links, they start more widely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.links import connected_components
from aerolag.session import work_root

THRESHOLD = 0.93
#: Vectors that a cluster is meant to hold, clusters that each vector enters,
#: and vectors of each label at most that the centres are fitted on.
CLUSTER, OVERLAP, FIT_ROWS = 1000, 3, 5000
#: Candidates and edges of a vector; how much nearer a kept neighbour must be
#: for a candidate to be left out.
CANDIDATES, DEGREE, ALPHA = 48, 24, 1.2
#: Searches look this much below the threshold; the audited recall, and the
#: vectors of each label that are compared with all others for it.
SLACK, RECALL, AUDITED = 0.06, 0.99, 100
#: Searches of a cluster that one task runs.
SEARCHES = 8000


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means."""
    rng = np.random.default_rng(0)
    centres = vectors[rng.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(8):
        near = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def prune_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """The neighbours of each vector: of its nearest and some random ones, from
    near to far, those to which no kept neighbour is closer by ``ALPHA``."""
    size, rng, out = len(vectors), np.random.default_rng(0), []
    near = min(CANDIDATES, size - 1)
    for at in range(0, size, 512):
        own = vectors[at : at + 512]
        likeness = own @ vectors.T
        likeness[np.arange(len(own)), np.arange(at, at + len(own))] = -2
        picked = np.argpartition(-likeness, near - 1, axis=1)[:, :near] if near else np.zeros((len(own), 0), np.int64)
        picked = np.concatenate([picked, rng.integers(0, size, (len(own), 16))], axis=1)
        far = 1 - np.take_along_axis(likeness, picked, 1)
        order = np.argsort(far, axis=1, kind="stable")
        picked, far = np.take_along_axis(picked, order, 1), np.take_along_axis(far, order, 1)
        held = vectors[picked]
        between = 1 - held @ held.transpose(0, 2, 1)
        alive, kept = far < 2.5, np.zeros(picked.shape, bool)
        for k in range(picked.shape[1]):
            kept[:, k] = alive[:, k] & (kept.sum(1) < DEGREE)
            alive &= ~(kept[:, k, None] & (ALPHA * between[:, k] <= far))
        out += [np.unique(p[m]) for p, m in zip(picked, kept, strict=True)]
    # An edge serves both ways, else a search could pass some vectors by.
    ends = np.repeat(np.arange(size), [len(p) for p in out]), np.concatenate(out)
    both = np.unique(np.concatenate([ends[0] * size + ends[1], ends[1] * size + ends[0]]))
    return np.split(both % size, np.searchsorted(both // size, np.arange(1, size)))


def range_search(
    vectors: np.ndarray, starts: np.ndarray, targets: np.ndarray, queries: np.ndarray, radius: float, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the searches for some vectors (``queries``) meet: the query's
    place, the index of the vector met, and their likeness.

    The edges of vector i are ``targets[starts[i] : starts[i + 1]]``. A search
    starts at the medoid. Each step follows the edges of all new vectors within
    ``radius`` and, while it comes nearer, of the ``width`` best. Its cost
    follows the edges met, not the number of vectors."""
    size, count = len(vectors), len(queries)
    medoid = int((vectors @ vectors.mean(0)).argmax())
    owner, node = np.arange(count), np.full(count, medoid)
    best = queries @ vectors[medoid]
    met = [(owner, node, best.copy())]
    seen, turn = np.zeros(count * size, bool), np.empty(count * size, np.int32)
    seen[owner * size + node] = True
    step = 0
    while len(owner):
        degree = starts[node + 1] - starts[node]
        edge = np.arange(degree.sum()) + np.repeat(starts[node] - np.cumsum(degree) + degree, degree)
        pair = np.repeat(owner * size, degree) + targets[edge]
        pair = pair[~seen[pair]]
        seen[pair] = True
        turn[pair] = np.arange(len(pair))  # of equal pairs one stays
        pair = pair[turn[pair] == np.arange(len(pair))]
        owner, node = np.divmod(pair, size)
        score = np.einsum("ij,ij->i", queries[owner], vectors[node])
        met.append((owner, node, score))
        order = np.lexsort((-score, owner))
        owner, node, score = owner[order], node[order], score[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        top = np.full(count, -2.0, np.float32)
        top[owner[rank == 0]] = score[rank == 0]
        walking = (top > best) | (step < width // 2)
        best, step = np.maximum(best, top), step + 1
        going = (score > radius) | (walking[owner] & (rank < width))
        owner, node = owner[going], node[going]
    return tuple(np.concatenate(x) for x in zip(*met, strict=True))


def search_cluster(
    ids: np.ndarray, home: np.ndarray, vectors: np.ndarray, lists: list[np.ndarray], asked: np.ndarray, queries: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of an ``asked`` id and one of this cluster whose vectors have a
    cosine of ``threshold`` or more, as far as the search finds them; and pairs
    of an asked id and a cluster that is ``home`` to a vector within range.
    Every twentieth query is also compared with all; if the search misses too
    many of these links, it widens."""
    order = np.argsort(ids)
    ids, home, exact, sought = ids[order], home[order], _unit(vectors[order]), _unit(queries)
    light, light_sought = exact.astype(np.float32), sought.astype(np.float32)
    # Of the united lists, the neighbours that this cluster holds.
    owner, listed = np.repeat(np.arange(len(ids)), [len(lists[i]) for i in order]), np.concatenate([lists[i] for i in order])
    place = np.minimum(np.searchsorted(ids, listed), len(ids) - 1)
    held = ids[place] == listed
    starts, targets = np.searchsorted(owner[held], np.arange(len(ids) + 1)), place[held]
    block = max(1, min(512, (16 << 20) // len(ids)))

    def links(some: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b, score = range_search(light, starts, targets, light_sought[some], threshold - SLACK, width)
        a, within = some[a], score > threshold - SLACK
        ahead = np.unique(np.stack([a[within], home[b[within]]]), axis=1)
        near = score > threshold - 1e-3
        a, b = a[near], b[near]
        sure = (asked[a] != ids[b]) & (np.einsum("ij,ij->i", sought[a], exact[b]) >= threshold)
        return a[sure], b[sure], ahead

    width, every = 4, np.arange(len(asked))
    audit = [every[::20][at : at + block] for at in range(0, len(every[::20]), block)]
    true = sum(int(((sought[some] @ exact.T >= threshold) & (asked[some, None] != ids)).sum()) for some in audit)
    while width < len(ids) and sum(len(links(some, width)[0]) for some in audit) < RECALL * true:
        width *= 2
    found = [links(every[at : at + block], width) for at in range(0, len(every), block)]
    src, dst = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    ahead = np.concatenate([f[2] for f in found], axis=1)
    return asked[src], ids[dst], asked[ahead[0]], ahead[1]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(src, dst)`` in both directions for linked vectors of the table
    ``(vec_id, space, embedding)``, where only vectors of one space are
    compared and none is stored twice.

    Centres are fitted on a bounded sample of each space, but every vector is
    indexed. A space of fewer than ``CLUSTER`` vectors is one cluster and is not
    sampled, so any number of small spaces never leaves the executors. A cluster
    is indexed in one task; its size follows ``CLUSTER`` unless very many
    different vectors lie in one narrow direction, or a space has more than
    ``FIT_ROWS * CLUSTER`` of them. Its searches are dealt to as many tasks as
    they need."""
    spark = vectors.sparkSession
    sizes = {r.space: r.n for r in vectors.groupBy("space").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= CLUSTER).collect()}
    large = vectors.join(F.broadcast(spark.createDataFrame([(s,) for s in sizes], "space string")), "space", "left_semi")
    draw = F.row_number().over(Window.partitionBy("space").orderBy(F.xxhash64("vec_id")))
    sample = large.withColumn("draw", draw).filter(F.col("draw") <= FIT_ROWS).select("space", "vec_id", "embedding", "draw").toPandas()
    centres = {s: fit_centres(_unit(_matrix(g.embedding)), 1 + sizes[s] // CLUSTER) for s, g in sample.groupby("space")}
    audited = {s: (g.vec_id.to_numpy(), _unit(_matrix(g.embedding))) for s, g in sample[sample.draw <= AUDITED].groupby("space")}

    def assign(count: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                small = ~batch.space.isin(centres)
                yield batch[small].assign(cluster=0, home=0)
                for space, rows in batch[~small].groupby("space"):
                    near = np.argsort(-(_unit(_matrix(rows.embedding)) @ centres[space].T), axis=1)[:, :count]
                    for k in range(near.shape[1]):
                        yield rows.assign(cluster=near[:, k], home=near[:, 0])

        return run

    schema = "vec_id long, space string, embedding array<float>, cluster int, home int"
    vectors = vectors.select("vec_id", "space", "embedding")
    clusters = vectors.mapInPandas(assign(OVERLAP), schema).checkpoint()

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows.vec_id.to_numpy()
        lists = prune_graph(_unit(_matrix(rows.embedding)).astype(np.float32)) if len(ids) > 1 else [np.zeros(0, np.int64)]
        return pd.DataFrame({"vec_id": ids, "near": [ids[p] for p in lists]})

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"src": [], "dst": [], "ahead": []})
        lists = [np.unique(np.asarray(x, np.int64)) for x in rows.near]
        held = rows.vec_id.to_numpy(), rows.home.to_numpy(), _matrix(rows.embedding), lists
        src, dst, seeker, ahead = search_cluster(*held, asked.vec_id.to_numpy(), _matrix(asked.embedding), threshold)
        links = pd.DataFrame({"src": src, "dst": dst, "ahead": np.full(len(src), -1)})
        return pd.concat([links, pd.DataFrame({"src": seeker, "dst": np.full(len(seeker), -1), "ahead": ahead})])

    def count_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, rows in batch.groupby("space"):
                ids, some = audited[space]
                near = (some @ _unit(_matrix(rows.embedding)).T >= threshold) & (ids[:, None] != rows.vec_id.to_numpy())
                yield pd.DataFrame({"space": [space], "n": [int(near.sum())]})

    lists = clusters.groupBy("space", "cluster").applyInPandas(build, "vec_id long, near array<long>")
    united = lists.groupBy("vec_id").agg(F.flatten(F.collect_list("near")).alias("near"))
    index = clusters.join(united, "vec_id").checkpoint()
    true = {r.space: r.n for r in large.select(vectors.columns).mapInPandas(count_all, "space string, n long").groupBy("space").agg(F.sum("n").alias("n")).collect()}
    tested = spark.createDataFrame([(int(i), s) for s, (ids, _) in audited.items() for i in ids], "src long, space string")

    asked = clusters.filter("cluster = home").select("vec_id", "space", "embedding", "cluster")
    done, links, starts = asked.select("vec_id", "cluster"), None, 1
    while True:
        while not asked.isEmpty():
            tasks = asked.groupBy("space", "cluster").agg((1 + F.floor(F.count(F.lit(1)) / SEARCHES)).cast("int").alias("tasks"))
            dealt = asked.join(tasks, ["space", "cluster"]).withColumn("task", F.pmod(F.xxhash64("vec_id"), "tasks").cast("int"))
            copies = index.join(tasks, ["space", "cluster"]).withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
            dealt, copies = dealt.toDF(*dealt.columns), copies.toDF(*copies.columns)
            by = "space", "cluster", "task"
            found = dealt.groupBy(*by).cogroup(copies.groupBy(*by)).applyInPandas(search, "src long, dst long, ahead int").checkpoint()
            new = found.filter("ahead < 0").select("src", "dst")
            links = new if links is None else links.union(new)
            ahead = found.filter("ahead >= 0").select(F.col("src").alias("vec_id"), F.col("ahead").alias("cluster")).distinct()
            ahead = ahead.join(done, ["vec_id", "cluster"], "left_anti")
            asked = ahead.join(vectors, "vec_id").select("vec_id", "space", "embedding", "cluster").checkpoint()
            done = done.union(asked.select("vec_id", "cluster"))
        if links is None:
            return vectors.select(F.col("vec_id").alias("src"), F.col("vec_id").alias("dst"))
        both = links.union(links.select("dst", "src")).distinct().checkpoint()
        met = {r.space: r["count"] for r in both.join(F.broadcast(tested), "src").groupBy("space").count().collect()}
        missed = [s for s, n in true.items() if met.get(s, 0) < RECALL * n and starts < len(centres[s])]
        if not missed:
            return both
        starts *= 4
        wider = vectors.filter(F.col("space").isin(missed)).mapInPandas(assign(starts), schema).drop("home")
        asked = wider.join(done, ["vec_id", "cluster"], "left_anti").select("vec_id", "space", "embedding", "cluster").checkpoint()
        done = done.union(asked.select("vec_id", "cluster"))


def near_duplicates(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each vector: ``vec_id``, ``n_links`` (others linked with it),
    ``component_id`` (the smallest id reachable by links) and ``kept``.

    Only vectors of equal labels are compared. A null label, a vector that is
    null or zero, and one with null or non-finite components link with nothing,
    as do vectors of different lengths. Rows that repeat an id with another label
    or vector are compared, counted and grouped apart. Equal vectors are indexed once, so a
    group of copies costs one search; their links are counted from its size."""
    work_root(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)
    good = rows.filter(usable & F.col("vec_id").isNotNull()).withColumn("space", F.concat_ws(":", F.col("label").cast("string"), F.size("embedding")))
    # Links are between numbered vectors, not ids: an id may stand for several.
    single = good.groupBy("space", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    single = single.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    links = near_vectors(single.select(F.col("node").alias("vec_id"), "space", "embedding"), threshold)
    near = links.join(single.select(F.col("node").alias("dst"), "copies"), "dst").groupBy(F.col("src").alias("node")).agg(F.sum("copies").alias("near"))
    groups = connected_components(links).toDF("node", "component").checkpoint()
    lowest = groups.join(single.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("component_id"))
    known = single.join(near, "node", "left").join(groups.join(lowest, "component"), "node", "left")
    known = known.select("space", "embedding", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    linked = good.join(known, ["space", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~usable | F.col("vec_id").isNull()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
