"""Small DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mfgplan.session import checkpoint_dir

# Up to this many rows (of ids, hashes or short strings) a side is broadcast; larger sides are shuffled.
BROADCAST_ROWS = 200_000
SALTS = 32


def unused_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not have, in any letter case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def materialise(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(left: DataFrame, right: DataFrame, key: str, how: str, spread: Sequence[str]) -> DataFrame:
    """Joins on ``key`` (nulls match each other) with a ``right`` side that is usually small.

    ``right`` must be materialised. It is counted, and broadcast only up to ``BROADCAST_ROWS`` rows.
    Beyond that both sides are shuffled, with the left rows of one key spread over ``SALTS`` parts by a
    hash of the ``spread`` columns and the right rows repeated for each part, so no key fills one task.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    right_key = unused_name(left, f"{key}_right")
    right = right.withColumnRenamed(key, right_key)
    same: Column = left[key].eqNullSafe(right[right_key])
    if right.count() <= BROADCAST_ROWS:
        joined = left.join(F.broadcast(right), same, how)
        return joined.drop(right_key)
    salt, right_salt = unused_name(left, "salt"), unused_name(left, "salt_right")
    salted = left.withColumn(salt, F.pmod(F.xxhash64(*spread), F.lit(SALTS)).cast("int"))
    repeated = right.withColumn(right_salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    on = salted[key].eqNullSafe(repeated[right_key]) & (salted[salt] == repeated[right_salt])
    return salted.join(repeated, on, how).drop(salt, right_salt, right_key)
