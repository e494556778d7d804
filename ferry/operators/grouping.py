"""Grouped aggregates written as Spark SQL aggregate text.

Both run as partial aggregate -> shuffle -> final aggregate, so a hot key is
pre-combined on every map task before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators.columns import _q


def group_aggregate(
    df: DataFrame,
    group_cols: Sequence[str] | None,
    expression: str | None = None,
    alias: str = "value",
) -> DataFrame:
    """One row per group: the keys plus one aggregate expression.

    A predicate such as ``avg(salary) > 50000`` yields a boolean per group and
    removes nothing. No keys gives one global row; no expression gives the
    distinct keys.
    """
    keys = [F.col(_q(k)) for k in (group_cols or [])]
    if expression is None:
        if not keys:
            raise ValueError("a grouping needs keys or an expression")
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(F.expr(expression).alias(alias))


def group_having(df: DataFrame, group_cols: Sequence[str] | None, having_condition: str) -> DataFrame:
    """The grouping keys of the groups whose aggregate predicate is true (HAVING).

    False or unknown drops the group. A bare ``count`` in the condition means the
    group's row count unless the input has a column of that name. The predicate
    is resolved by Catalyst as a filter over the aggregate, so its aggregate
    functions join the same partial/final aggregation.
    """
    keys = [F.col(_q(k)) for k in (group_cols or [])]
    has_count = "count" in [c.lower() for c in df.columns]
    hidden = "__ferry_rows" if has_count else "count"
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(hidden))
        .where(F.expr(having_condition))
        .select(*[F.col(_q(k)) for k in (group_cols or [])])
    )
