"""Row filters. Predicates stay Catalyst Columns so they reach the scan."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators.columns import _q


def drop_rows_with_nulls(df: DataFrame, not_null: Iterable[str] | None) -> DataFrame:
    """Keep rows where every listed column is non-NULL. NaN is a value and is
    kept (unlike ``na.drop``). An empty or missing list keeps every row."""
    cols = list(not_null or [])
    if not cols:
        return df
    return df.where(reduce(operator.and_, [F.col(_q(c)).isNotNull() for c in cols]))


def filter_equals(
    df: DataFrame,
    filter_conditions: Mapping[str, object] | Sequence[tuple[str, object]],
    logical_operator: str = "AND",
) -> DataFrame:
    """Keep rows where column = literal, for one or more conditions combined with
    AND or OR (case-insensitive).

    Comparisons are exact; NULL on either side is unknown, so a NULL literal
    matches nothing and a NULL in one column fails only its own condition.
    Conditions may be a mapping or a list of pairs, so a column can repeat.
    """
    pairs = list(filter_conditions.items()) if isinstance(filter_conditions, Mapping) else list(filter_conditions)
    if not pairs:
        raise ValueError("at least one condition is required")
    op = str(logical_operator).strip().upper()
    if op not in ("AND", "OR"):
        raise ValueError(f"logical_operator must be AND or OR, not {logical_operator!r}")
    combine = operator.and_ if op == "AND" else operator.or_
    preds = [F.col(_q(c)) == F.lit(v) for c, v in pairs]
    return df.where(reduce(combine, preds))
