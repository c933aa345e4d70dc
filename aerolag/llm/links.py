"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.session import work_root

_EDGES = "src long, dst long"


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of links by as few links with the same components:
    one from every vertex to the smallest it reaches in the batch."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(v: int) -> int:
            top = v
            while parent.setdefault(top, top) != top:
                top = parent[top]
            while parent[v] != top:
                parent[v], v = top, parent[v]
            return top

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        pairs = [(v, root(v)) for v in list(parent)]
        pairs = [p for p in pairs if p[0] != p[1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], ["src", "dst"]
        )


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every vertex in ``links(src, dst)``, where
    component_id is the smallest id reachable.

    Batches of links are first thinned to forests where they lie. Alternating
    star steps then hang every vertex below the smallest neighbour it knows
    until no link changes; each step is a partially aggregated minimum and a
    join that adaptive execution can split, so a vertex with very many links
    does not gather in one task. Each step's table goes to the checkpoint
    folder, so a lost executor costs no earlier steps."""
    work_root(links.sparkSession)
    edges = (
        links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .filter("src <> dst")
        .mapInArrow(_forest, _EDGES)
        .distinct()
        .checkpoint()
    )
    while True:
        # Large star: all larger neighbours of u move to u's smallest neighbour.
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy("src").agg(F.min("dst").alias("low"))
        large = both.join(low, "src").filter("dst > src").select(F.col("dst").alias("src"), F.least("low", "src").alias("dst"))
        # Small star: u and its smaller neighbours move to the smallest of them.
        large = large.distinct()
        low = large.groupBy("src").agg(F.min("dst").alias("low"))
        joined = large.join(low, "src")
        small = joined.select(F.explode(F.array(F.struct(F.col("src").alias("src"), F.col("low").alias("dst")), F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")))).alias("e")).select("e.*")
        edges = small.filter("src <> dst").distinct().checkpoint()
        twice = edges.groupBy("src").count().filter("count > 1")
        below = edges.join(edges.select(F.col("src").alias("dst")), "dst", "left_semi")
        if twice.isEmpty() and below.isEmpty():  # one star for each component
            break
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("component_id")).union(
        edges.select("dst", "dst").distinct()
    )
