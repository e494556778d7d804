"""Checking source tables against the keys of a target database before a load."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.sources.parquet import read_table

PRIMARY_KEYS = {
    "departments": ("department_id",),
    "employees": ("employee_id", "updated_at"),
    "employee_changes": ("change_id",),
    "payments": ("payment_id",),
}
#: (table, column, table referred to, column referred to).
FOREIGN_KEYS = (
    ("employees", "department_id", "departments", "department_id"),
    ("employee_changes", "department_id", "departments", "department_id"),
    ("payments", "department_id", "departments", "department_id"),
    ("departments", "parent_id", "departments", "department_id"),
    ("employee_changes", "employee_id", "employees", "employee_id"),
    ("payments", "employee_id", "employees", "employee_id"),
    ("employees", "manager_id", "employees", "employee_id"),
)


def repeated_keys(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """(n_rows, n_refused) of a primary key: every row beyond the first of a value."""
    found = table.groupBy(*key).count()
    total = F.coalesce(F.sum("count"), F.lit(0))
    return found.agg(total.alias("n_rows"), (total - F.count(F.lit(1))).alias("n_refused"))


def missing_references(table: DataFrame, column: str, referred: DataFrame, referred_column: str) -> DataFrame:
    """(n_rows, n_refused) of a foreign key: rows whose value is not NULL and does not
    occur in the column referred to. Values are counted before the join, so a
    frequent one is looked up once."""
    known = referred.select(F.col(referred_column).alias("known")).distinct()
    found = table.groupBy(F.col(column).alias("value")).count().join(known, F.col("value") == F.col("known"), "left")
    refused = F.when(F.col("value").isNotNull() & F.col("known").isNull(), F.col("count"))
    return found.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(refused), F.lit(0)).alias("n_refused")
    )


def target_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """For each primary and foreign key of the target, the rows it would refuse."""
    tables = {name: read_table(spark, folder, name) for name in PRIMARY_KEYS}

    def line(counts: DataFrame, table: str, kind: str, column: str) -> DataFrame:
        return counts.select(
            F.lit(table).alias("table_name"), F.lit(kind).alias("key_type"), F.lit(column).alias("column_name"), "*"
        )

    lines = [line(repeated_keys(tables[t], key), t, "primary", ",".join(key)) for t, key in PRIMARY_KEYS.items()]
    lines += [
        line(missing_references(tables[t], column, tables[other], key), t, "foreign", column)
        for t, column, other, key in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, lines)


TARGET_KEY_CHECK_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, 'primary' AS key_type, '{','.join(key)}' AS column_name, count(*) AS n_rows, "
        f"count(*) - count(DISTINCT ({', '.join(key)})) AS n_refused FROM {t}"
        for t, key in PRIMARY_KEYS.items()
    ]
    + [
        f"SELECT '{t}', 'foreign', '{column}', count(*), count(*) FILTER (WHERE {column} IS NOT NULL "
        f"AND {column} NOT IN (SELECT {key} FROM {other} WHERE {key} IS NOT NULL)) FROM {t}"
        for t, column, other, key in FOREIGN_KEYS
    ]
)
