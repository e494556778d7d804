"""Duplicate removal and version selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.operators.columns import _q


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each whole row; NULLs compare equal, as do NaNs. Spark adds a
    map-side partial aggregate, so repeats collapse before the shuffle."""
    return df.distinct()


def dedup_by_key(df: DataFrame, drop_dup_cols: Sequence[str] | None) -> DataFrame:
    """One arbitrary row per key (NULL is a key value). With no key columns this
    is :func:`distinct_rows` -- never ``dropDuplicates([])``, which keeps one row."""
    keys = list(drop_dup_cols or [])
    if not keys:
        return distinct_rows(df)
    return df.dropDuplicates(keys)


def _pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    # row_number() = 1 lets Spark insert a partial group limit before the shuffle,
    # so each map task forwards at most one row per key.
    w = Window.partitionBy(*[F.col(_q(k)) for k in keys]).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order_col: str, *tie_breakers: str) -> DataFrame:
    """Per key, the row with the greatest ``order_col`` (ties broken by the greatest
    tie-breaker columns). Rows keep their columns and values unchanged."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [F.col(_q(order_col)).desc_nulls_last()] + [F.col(_q(t)).desc_nulls_last() for t in tie_breakers]
    return _pick_one(df, keys, order)


def first_per_key(df: DataFrame, keys: Sequence[str] | str, order_col: str, *tie_breakers: str) -> DataFrame:
    """Per key, the row with the smallest ``order_col`` (then smallest tie-breakers)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [F.col(_q(order_col)).asc_nulls_last()] + [F.col(_q(t)).asc_nulls_last() for t in tie_breakers]
    return _pick_one(df, keys, order)
