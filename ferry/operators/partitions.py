"""Partition control before a write."""

from __future__ import annotations

from pyspark.sql import DataFrame


def repartition_evenly(df: DataFrame, num_partitions: int) -> DataFrame:
    """The same rows in exactly ``num_partitions`` partitions of near-equal size,
    by a round-robin shuffle."""
    n = int(num_partitions)
    if n < 1:
        raise ValueError("num_partitions must be positive")
    return df.repartition(n)


def coalesce_to(df: DataFrame, num_partitions: int) -> DataFrame:
    """Merge partitions down to ``num_partitions`` without a shuffle. With that many
    or fewer already, the count is left as it is; it is never raised. The count
    is not inspected, since that would run upstream shuffles."""
    n = int(num_partitions)
    if n < 1:
        raise ValueError("num_partitions must be positive")
    return df.coalesce(n)
