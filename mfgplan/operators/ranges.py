"""Filling ordered demand from ordered supply, per key, without pairing every demand with every supply.

Lay each key's demand quantities end to end in demand order, and its supply quantities end to end in
supply order. Demand row *d* then occupies ``[d_lo, d_hi)`` and supply item *s* occupies
``[s_lo, s_hi)`` on the same axis, and filling demand in order from supply in order gives *d* exactly
``min(d_hi, s_hi) - max(d_lo, s_lo)`` from *s* where that is positive.

Every overlapping pair starts at either a demand start or a supply start, and each start lies in
exactly one range of the other list. Merging all starts of a key in axis order and counting, at each
start, how many starts of the other list came before it, names that one range by its rank. So the
pairs are found from one more running count, giving at most (demands + supplies) pairs per key, and
are resolved by joins on (key, rank), which are unique and so never skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mfgplan.operators.scan import null_safe_join, running_sums


def cumulative_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[Column], quantity: str,
                      prefix: str) -> DataFrame:
    """Adds ``{prefix}_lo``, ``{prefix}_hi`` (the row's range on the axis) and ``{prefix}_rank`` (1-based)."""
    scanned = running_sums(df, keys, order, {f"{prefix}_hi": F.col(quantity), f"{prefix}_rank": F.lit(1)})
    return scanned.withColumn(f"{prefix}_lo", (F.col(f"{prefix}_hi") - F.col(quantity)).cast(
        scanned.schema[f"{prefix}_hi"].dataType))


def overlapping_ranks(demand: DataFrame, supply: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(key, d_rank, s_rank) of every demand and supply pair whose ranges may overlap.

    ``demand`` needs d_lo and d_rank, ``supply`` s_lo and s_rank. At equal positions supply starts
    sort first, so a demand start counts the supply starting at the same point.
    """
    starts = (demand.select(*keys, F.col("d_lo").alias("pos"), F.lit(1).alias("kind"),
                            F.col("d_rank").alias("rank"))
              .unionByName(supply.select(*keys, F.col("s_lo").alias("pos"), F.lit(0).alias("kind"),
                                         F.col("s_rank").alias("rank"))))
    counted = running_sums(starts, keys, [F.col("pos").asc(), F.col("kind").asc(), F.col("rank").asc()], {
        "supply_seen": F.when(F.col("kind") == 0, F.lit(1)).otherwise(F.lit(0)),
        "demand_seen": F.when(F.col("kind") == 1, F.lit(1)).otherwise(F.lit(0)),
    })
    from_demand = counted.filter((F.col("kind") == 1) & (F.col("supply_seen") > 0)).select(
        *keys, F.col("rank").alias("d_rank"), F.col("supply_seen").alias("s_rank"))
    from_supply = counted.filter((F.col("kind") == 0) & (F.col("demand_seen") > 0)).select(
        *keys, F.col("demand_seen").alias("d_rank"), F.col("rank").alias("s_rank"))
    return from_demand.unionByName(from_supply).distinct()


def fill_ranges(d: DataFrame, s: DataFrame, keys: Sequence[str], alloc: str = "AllocQty") -> DataFrame:
    """Allocations between demand ranges ``d`` and supply ranges ``s`` (from :func:`cumulative_ranges`
    with prefixes "d" and "s"): every demand and supply column and ``alloc`` > 0."""
    pairs = overlapping_ranks(d, s, keys)
    joined = null_safe_join(null_safe_join(pairs, d, [*keys, "d_rank"]), s, [*keys, "s_rank"])
    amount = F.least("d_hi", "s_hi") - F.greatest("d_lo", "s_lo")
    return joined.withColumn(alloc, amount).filter(F.col(alloc) > 0)


def fill_in_order(demand: DataFrame, supply: DataFrame, keys: Sequence[str], demand_order: Sequence[Column],
                  supply_order: Sequence[Column], demand_qty: str, supply_qty: str,
                  alloc: str = "AllocQty") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Allocates supply to demand in order, per key.

    Returns (allocations, demand ranges, supply ranges). Allocations hold every demand column, every
    supply column not in ``keys`` and ``alloc`` > 0. Quantities must be positive and non-null.
    """
    d = cumulative_ranges(demand, keys, demand_order, demand_qty, "d")
    s = cumulative_ranges(supply, keys, supply_order, supply_qty, "s")
    return fill_ranges(d, s, keys, alloc), d, s
