"""Point-in-time joins against versioned (validity-interval) tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    ts: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    columns: Sequence[str] = (),
) -> DataFrame:
    """Every event with ``columns`` of the version of its key in force at ``ts``:
    the one with ``valid_from <= ts < valid_to`` (``valid_to`` NULL meaning still
    current). Events before a key's first version, or of unknown keys, get NULLs.

    The join is an equi-join on ``key`` with the interval as a join condition,
    so Spark partitions both sides by key (or broadcasts a small version table)
    and each event meets only its own key's few versions; intervals of a key do
    not overlap, so no event is repeated.
    """
    v = versions.select(
        F.col(key).alias("__key"),
        F.col(valid_from).alias("__from"),
        F.col(valid_to).alias("__to"),
        *[F.col(c) for c in columns],
    )
    cond = (
        (events[key] == v["__key"])
        & (v["__from"] <= events[ts])
        & (v["__to"].isNull() | (events[ts] < v["__to"]))
    )
    return events.join(v, cond, "left").drop("__key", "__to").withColumnRenamed("__from", valid_from)
