"""Exact distribution comparisons on tables too large for one task: order
statistics and the distance between two samples, both from counts per value and
their running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.operators.totals import running_totals


def quantiles(values: DataFrame, probabilities: tuple[float, ...]) -> DataFrame:
    """``(name, q)``: for each name in ``values(name, value)`` the quantiles of
    its non-null values, interpolated linearly between the order statistics
    around position (count - 1) * p.

    Equal values are counted first; the running total of the counts then tells
    which value stands at which position, so no task gathers a column."""
    counts = values.filter("value IS NOT NULL").groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = running_totals(counts, ["name"], [F.col("value")], {"upto": F.col("n")})
    totals = placed.groupBy("name").agg(F.max("upto").alias("total"))
    picks, ranked = [], placed.join(totals, "name")
    for i, p in enumerate(probabilities):
        position = (F.col("total") - 1) * F.lit(p)
        for side, at in (("low", F.floor(position)), ("high", F.ceil(position))):
            here = (F.col("upto") > at) & (F.col("upto") - F.col("n") <= at)
            picks.append(F.max(F.when(here, F.col("value"))).alias(f"{side}_{i}"))
    found = ranked.groupBy("name", "total").agg(*picks)
    q = []
    for i, p in enumerate(probabilities):
        part = (F.col("total") - 1) * F.lit(p) - F.floor((F.col("total") - 1) * F.lit(p))
        q.append(F.col(f"low_{i}") + (F.col(f"high_{i}") - F.col(f"low_{i}")) * part)
    return found.select("name", F.array(*q).alias("q"))


def drift(base: DataFrame, groups: DataFrame) -> DataFrame:
    """How far each group's values have moved from the base, per field.

    ``base`` has ``(field, number, text)``, ``groups`` also ``group``; a field's
    values stand in one of the two value columns. One row for each group and
    field of ``groups``: the non-null values on both sides, ``drift`` and
    ``unseen``. For numbers, drift is the largest difference between the two
    cumulative shares, over all numbers; for texts, half the sum of the
    differences between the shares of each text. It is null if a side has no
    values. ``unseen`` counts the group's texts that the base lacks (null for
    numbers).

    Values are counted before anything else, so frequent ones cost nothing. The
    base's shares are needed at the groups' values only: between two of them the
    group's cumulative share stands still, so the difference is largest at one
    of the ends."""
    value, present = ["field", "number", "text"], F.coalesce(F.col("number").isNotNull() | F.col("text").isNotNull(), F.lit(False))
    base_counts = base.filter(present).groupBy(*value).agg(F.count(F.lit(1)).alias("base_n"))
    own_counts = groups.groupBy("group", *value).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # One table of all values, with the base's count of each (0 if it has none).
    every = base_counts.union(own_counts.filter(present).select(*value, F.lit(0).cast("long")).distinct()).groupBy(*value).agg(F.sum("base_n").alias("base_n"))
    order = [F.col("number"), F.col("text")]
    base_upto = running_totals(every, ["field"], order, {"base_upto": F.col("base_n")}).checkpoint()
    base_totals = base_upto.groupBy("field").agg(F.max("base_upto").alias("history_values"))
    own_upto = running_totals(own_counts.filter(present), ["group", "field"], order, {"upto": F.col("n")}).checkpoint()
    own_totals = own_counts.groupBy("group", "field").agg(F.sum(F.when(present, F.col("n")).otherwise(0)).alias("request_values"))
    same = (own_upto["field"] == base_upto["field"]) & own_upto["number"].eqNullSafe(base_upto["number"]) & own_upto["text"].eqNullSafe(base_upto["text"])
    both = own_upto.join(base_upto, same).select("group", own_upto["field"], own_upto["number"], "n", "upto", "base_n", "base_upto")
    shares = both.join(own_totals, ["group", "field"]).join(base_totals.filter("history_values > 0"), "field")
    own, known = F.col("request_values"), F.col("history_values")
    at = F.abs(F.col("upto") / own - F.col("base_upto") / known)
    before = F.abs((F.col("upto") - F.col("n")) / own - (F.col("base_upto") - F.col("base_n")) / known)
    in_text = F.abs(F.col("n") / own - F.col("base_n") / known) - F.col("base_n") / known
    distance = shares.groupBy("group", "field").agg(
        F.when(F.count("number") > 0, F.max(F.greatest(at, before))).otherwise(F.least(F.greatest((F.sum(in_text) + 1) / 2, F.lit(0.0)), F.lit(1.0))).alias("drift")
    )
    unseen = both.groupBy("group", "field").agg(F.when(F.count("number") == 0, F.sum(F.when(F.col("base_n") == 0, F.col("n")).otherwise(0))).alias("unseen"))
    result = own_totals.join(base_totals, "field", "left").join(distance, ["group", "field"], "left").join(unseen, ["group", "field"], "left")
    return result.select("group", "field", F.coalesce("history_values", F.lit(0)).alias("history_values"), "request_values", "drift", "unseen")
