"""Running totals that stay parallel when one key holds a large share of the rows.

A plain ``sum(...).over(Window.partitionBy(key).orderBy(...))`` sends every row of a key to one task,
so a component that appears on a third of all material lines would be scanned by a single core. The
scan here splits the work:

1. Range-partition the rows on (key, order) and checkpoint them with their slice (partition) id. The range partitioner samples the data and cuts even a
   single hot key into many contiguous slices, each in its own task.
2. Within each slice, a window computes the running total of the slice only.
3. A small table holds one total per (slice, key); a window over it gives each slice the sum of the
   slices before it for the same key. It has at most (slices + keys) rows.
4. The per-row slice total plus the carried offset is the running total over the whole key.

The result equals the plain window exactly (decimal sums are exact), whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mfgplan.session import checkpoint_dir

_SLICE = "__scan_slice"

# Parts that the rows of one key are dealt over in a join with a small table, at least.
SPREAD = 16


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def spread_join(large: DataFrame, small: DataFrame, keys: Sequence[str], spread: Sequence[str],
                how: str = "left") -> DataFrame:
    """Joins ``large`` to the row or rows that ``small`` has per key (null keys match each other).

    The rows of one key are dealt over parts by a hash of the ``spread`` columns, and ``small`` is repeated for each
    part, so a key with a large share of the rows does not fill one task. There are ``SPREAD`` parts, or a quarter of
    the session's shuffle partitions if that is more.
    """
    parts = max(SPREAD, _partitions(large, None) // 4)
    dealt = large.withColumn("__part", F.pmod(F.xxhash64(*spread), F.lit(parts)).cast("int"))
    repeated = small.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return null_safe_join(dealt, repeated, [*keys, "__part"], how).drop("__part")


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: dict[str, Column],
                 partitions: int | None = None) -> DataFrame:
    """Adds, for each ``name: expr`` in ``values``, the inclusive running sum of ``expr`` per ``keys`` in
    ``order``. ``order`` must be a total order within a key for the sums to be deterministic.
    """
    n = _partitions(df, partitions)
    tmp = {name: f"__scan_v{i}" for i, name in enumerate(values)}
    staged = df.select("*", *[expr.alias(tmp[name]) for name, expr in values.items()])
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    # The slice id must be identical in both branches below. Range bounds come from sampling, which
    # can differ between two evaluations of a shuffled input, so the sliced rows are checkpointed
    # once to the shared checkpoint folder; this also cuts the lineage for executor loss.
    checkpoint_dir(df.sparkSession)
    sliced = (staged.repartitionByRange(n, *key_order, *order)
              .withColumn(_SLICE, F.spark_partition_id())
              .checkpoint(eager=True))

    within = Window.partitionBy(_SLICE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    local = sliced.select("*", *[F.sum(t).over(within).alias(f"{t}_in") for t in tmp.values()])

    totals = sliced.groupBy(_SLICE, *keys).agg(*[F.sum(t).alias(f"{t}_tot") for t in tmp.values()])
    before = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(_SLICE, *keys, *[F.sum(f"{t}_tot").over(before).alias(f"{t}_carry")
                                           for t in tmp.values()])

    joined = null_safe_join(local, carry, [_SLICE, *keys], "left")
    out = joined.select(
        *df.columns,
        *[(F.coalesce(F.col(f"{t}_carry"), F.lit(0)) + F.coalesce(F.col(f"{t}_in"), F.lit(0)))
          .cast(_result_type(df, values[name]))
          .alias(name) for name, t in tmp.items()],
    )
    return out


def _result_type(df: DataFrame, expr: Column) -> str:
    """Type of ``sum(expr)``, so the scanned total has the type a window sum would have."""
    return df.select(F.sum(expr).alias("s")).schema["s"].dataType.simpleString()


def trailing_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, rows: int,
                  sum_name: str, count_name: str, partitions: int | None = None) -> DataFrame:
    """Sum of ``value`` over the current row and the ``rows - 1`` rows before it per key, with the
    number of rows in that frame.

    Computed as the difference of two running totals, joined on (key, row number): that join has a
    unique key per row, so no key concentrates in one task.
    """
    scanned = running_sums(df, keys, order, {"__tr_sum": value, "__tr_idx": F.lit(1)}, partitions)
    earlier = scanned.select(*keys, (F.col("__tr_idx") + F.lit(rows)).alias("__tr_idx"),
                             F.col("__tr_sum").alias("__tr_prev"))
    joined = null_safe_join(scanned, earlier, [*keys, "__tr_idx"], "left")
    return joined.select(
        *df.columns,
        (F.col("__tr_sum") - F.coalesce(F.col("__tr_prev"), F.lit(0))).alias(sum_name),
        F.least(F.col("__tr_idx"), F.lit(rows)).alias(count_name),
    )
