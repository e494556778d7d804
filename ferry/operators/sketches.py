"""Approximate aggregates that stay cheap on very large, skewed tables.

Every sketch here merges partial states, so a hot key is summarised on each map
task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, rsd: float = 0.01) -> DataFrame:
    """Per group: ``n_rows`` (exact) and ``approx_distinct`` (HyperLogLog++ with the
    given relative standard deviation) of the non-NULL values of ``col``.
    Repeated rows never change the estimate."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(col, rsd=rsd).alias("approx_distinct"),
    )


def approx_quantiles_by(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: ``n_values`` (exact count of non-NULL values) and one column per
    probability with a value whose rank is within ``n / accuracy`` of the exact
    rank (Greenwald-Khanna summaries, merged across tasks). Groups without
    values are left out."""
    q = F.percentile_approx(col, list(probs), accuracy)
    agg = (
        df.where(F.col(col).isNotNull())
        .groupBy(*keys)
        .agg(F.count(col).alias("n_values"), q.alias("__q"))
    )
    return agg.select(*keys, "n_values", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


#: Values a heavy-hitter sketch follows at a time. Its estimates are off by less than
#: four rows in as many, here 0.02 % of all rows.
ITEMS_TRACKED = 20_000


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values of ``col`` that occur in at least ``min_share`` of all rows, with
    estimated counts (``est``).

    One pass with Spark's frequent-items sketch, merged across tasks. Rows with NULL
    count as rows but are never reported. Values a little below ``min_share`` may
    appear too, by no more than the sketch's error.
    """
    slack = 4 / ITEMS_TRACKED
    most = int(1 / (min_share - 2 * slack)) + 1  # no more values can have that share
    found = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{col}`, {most + 1}, {ITEMS_TRACKED})").alias("top"),
    ).select("n", F.explode("top").alias("item"))
    return found.where((F.col("item.count") >= (min_share - slack) * F.col("n")) & F.col("item.item").isNotNull()).select(
        F.col("item.item").alias(col), F.col("item.count").cast("long").alias("est")
    )
