"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.session import work_root


def running_totals(
    rows: DataFrame, keys: list[str], order: list[Column], sums: dict[str, Column], xors: dict[str, Column] | None = None
) -> DataFrame:
    """``rows`` with a running total for each entry of ``sums`` (and a running
    bitwise exclusive or for each of ``xors``), within ``keys`` in the given
    ``order``, the row itself included.

    The rows are dealt to partitions by ranges of (keys, order), so a key with
    very many rows spreads over many of them. Each partition totals its own
    rows; what a key has in earlier partitions is added. Rows that are equal in
    keys and order stay together: aggregate them first, or add a column that
    tells them apart. Null keys form a group of their own. The columns
    ``_part`` and ``_before_...`` are used on the way."""
    work_root(rows.sparkSession)
    placed = rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    steps = [(name, value, F.sum, lambda a, b: a + b) for name, value in sums.items()]
    steps += [(name, value, F.bit_xor, lambda a, b: a.bitwiseXOR(b)) for name, value in (xors or {}).items()]
    totals = placed.groupBy(*keys, "_part").agg(*[total(value).alias(f"_before_{name}") for name, value, total, _ in steps])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only a key that goes on from the partition before has earlier rows, so
    # this table has fewer rows than there are partitions.
    before = (
        totals.withColumn("_parts", F.count(F.lit(1)).over(earlier))
        .select(*keys, "_part", "_parts", *[total(f"_before_{name}").over(earlier).alias(f"_before_{name}") for name, _, total, _ in steps])
        .filter("_parts > 0")
        .drop("_parts")
    )
    own = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = placed.select("*", *[total(value).over(own).alias(name) for name, value, total, _ in steps])
    same = inside["_part"] == before["_part"]
    for key in keys:
        same &= inside[key].eqNullSafe(before[key])
    both = inside.join(F.broadcast(before), same, "left")
    return both.select(
        *[inside[c] for c in rows.columns],
        *[add(inside[name], F.coalesce(before[f"_before_{name}"], F.lit(0))).alias(name) for name, _, _, add in steps],
    )
