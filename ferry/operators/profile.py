"""Column completeness profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators.columns import _q


def _column_profile(df: DataFrame, field: T.StructField) -> DataFrame:
    """The profile of one column, from its distinct values and how often each occurs."""
    value, n = F.col("value"), F.col("n")
    nan = F.isnan(value) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else F.lit(False)
    blank = F.trim(value) == "" if isinstance(field.dataType, T.StringType) else F.lit(False)

    def rows(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0).cast("bigint"))

    values = df.select(F.col(_q(field.name)).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return values.agg(
        rows(F.lit(True)).alias("n_rows"),
        rows(value.isNull()).alias("n_null"),
        rows(nan).alias("n_nan"),
        rows(blank).alias("n_blank"),
        F.count(value).alias("n_distinct"),
    ).select(F.lit(field.name).alias("column_name"), "*")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``n_rows``, ``n_null``, ``n_nan`` (floating columns),
    ``n_blank`` (strings empty after trimming) and ``n_distinct`` (exact, non-NULL).

    Each column is read and grouped by itself, so a task holds the distinct values of
    one column at a time and never those of the whole table.
    """
    profiles = reduce(DataFrame.unionByName, [_column_profile(df, field) for field in df.schema.fields])
    return profiles.select(F.lit(table_name).alias("table_name"), "*").select(
        "table_name", "column_name", "n_rows", "n_null", "n_nan", "n_blank", "n_distinct"
    )
