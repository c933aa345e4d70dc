"""Documents dealt to shards by a weighted hash tree of regions, racks and
shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows numbered by one task when slots are given out.
_ROWS_A_TASK = 100_000


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; a shard has a number and no children. The
    weight of an inner node is the sum of its children's weights."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def build_tree(shards: int, base: int = 24, racks: int = 3, per_rack: int = 4) -> Node:
    """The tree for a number of equal shards.

    The first ``base`` shards fill regions of ``racks`` x ``per_rack``. Every
    later shard opens a region of its own: a subtree that was there before
    keeps its weight, so growth moves documents into the new shard only."""
    regions: dict[int, dict[int, list[Node]]] = {}
    for n in range(min(shards, base)):
        region, rack = n // (racks * per_rack), n // per_rack % racks
        regions.setdefault(region, {}).setdefault(rack, []).append(Node(f"shard-{n}", shard=n))
    top = [Node(f"region-{r}", tuple(Node(f"rack-{r}-{k}", tuple(s)) for k, s in held.items())) for r, held in regions.items()]
    for n in range(base, shards):
        top.append(Node(f"region-of-{n}", (Node(f"rack-of-{n}", (Node(f"shard-{n}", shard=n),)),)))
    return Node("all", tuple(top))


def _draw(key: Column, node: Node) -> Column:
    """An exponential waiting time with the node's weight as its rate; of
    several nodes, each comes first with probability in proportion to weight,
    whatever other nodes there are."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(unit) / node.weight


def descend(key: Column, node: Node) -> Column:
    """The shard below ``node`` for a key: at each level the child with the
    first draw is entered. A child whose weight grows can only gain keys, and
    draws outside changed subtrees stay as they are."""
    if node.shard is not None:
        return F.lit(node.shard)
    children = [c for c in node.children if c.weight > 0]
    if len(children) == 1:
        return descend(key, children[0])
    first = F.array_min(F.array(*[F.struct(_draw(key, c).alias("wait"), F.lit(i).alias("child")) for i, c in enumerate(children)]))["child"]
    return F.element_at(F.array(*[descend(key, c) for c in children]), first + 1)


def assign_shards(docs: DataFrame, tree: Node, grown: Node | None = None) -> DataFrame:
    """One row for each document: ``doc_id``, ``size`` (UTF-8 bytes plus 8, the
    space of its text and offset), ``text_crc32``, ``shard``, ``slot`` (its
    place in the shard, from 0 without gaps) and, given a ``grown`` tree,
    ``grown_shard``.

    The id alone decides the shard, so equal texts under different ids may part
    and repeated rows stay together. A null id is a key like any other; a null
    text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        descend(key, tree).alias("shard"),
        (descend(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    return number_slots(placed, docs.count())


def number_slots(placed: DataFrame, rows: int) -> DataFrame:
    """Add ``slot``: the rows of each shard numbered from 0 without gaps.

    A shard is numbered in parts, as many as its rows need: each part's rows
    are counted, the counts before it are its start, and it numbers its own
    rows. No task holds a whole shard."""
    from pyspark.sql import Window

    parts = 1 + rows // _ROWS_A_TASK
    dealt = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(parts)))
    counts = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        dealt.withColumn("own", F.row_number().over(own) - 1)
        .join(starts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("own")).alias("slot"), "grown_shard")
    )
