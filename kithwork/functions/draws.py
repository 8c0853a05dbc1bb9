"""Deterministic pseudorandom numbers that depend on the row, not on the task that computes it."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_integer(
    row_id: Column, stream: str, seed: int, low: int, high: int
) -> Column:
    """Return a uniformly distributed integer in ``[low, high]``. Different streams are independent.

    Unlike ``rand(seed)``, the value is stable across repartitioning and task retries.
    """
    row_hash = F.xxhash64(F.lit(f"{seed}:{stream}"), row_id)
    return F.pmod(row_hash, F.lit(high - low + 1)) + low
