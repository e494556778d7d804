"""Top-k rows per group, safe against hot groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: str,
    score: str,
    k: int,
    tie_breaker: str,
    salt_buckets: int = 32,
    rank_col: str = "rank",
) -> DataFrame:
    """Per ``group``, the ``k`` rows with the greatest ``score`` (ties: smaller
    ``tie_breaker`` first), numbered 1..k in ``rank_col``.

    Rows are first ranked within (group, hash(tie_breaker) mod salt_buckets), so
    a group with very many rows is spread over many tasks; only the k best of each
    slice go on to the final ranking, which is exact because the overall top k is
    contained in the union of every slice's top k.
    """
    order = [F.col(score).desc_nulls_last(), F.col(tie_breaker).asc_nulls_last()]
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(tie_breaker)), F.lit(salt_buckets)))
    first = Window.partitionBy(group, "__salt").orderBy(*order)
    candidates = salted.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= k).drop("__r", "__salt")
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
