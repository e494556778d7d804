"""Whole-table steps. Every step takes a DataFrame (or a list of them) and returns
a lazy DataFrame, so steps chain with ``df.transform``."""

from ferry.operators.columns import (
    add_typed_null_columns,
    copy_column,
    drop_columns,
    fill_missing,
    null_columns,
    rename_columns,
    set_constants,
)
from ferry.operators.dedup import dedup_by_key, distinct_rows, first_per_key, latest_per_key
from ferry.operators.filters import drop_rows_with_nulls, filter_equals
from ferry.operators.grouping import group_aggregate, group_having
from ferry.operators.partitions import coalesce_to, repartition_evenly

__all__ = [
    "add_typed_null_columns",
    "coalesce_to",
    "copy_column",
    "dedup_by_key",
    "distinct_rows",
    "drop_columns",
    "drop_rows_with_nulls",
    "fill_missing",
    "filter_equals",
    "first_per_key",
    "group_aggregate",
    "group_having",
    "latest_per_key",
    "null_columns",
    "rename_columns",
    "repartition_evenly",
    "set_constants",
]
