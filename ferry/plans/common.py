"""Source tables and the version rules shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ferry.operators.dedup import latest_per_key
from ferry.sources.parquet import read_table

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("department_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("paid_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("reference", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

EMPLOYEES_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("department_id", T.IntegerType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("hired_on", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("description", T.StringType()),
    ]
)

DEPARTMENTS_SCHEMA = T.StructType(
    [
        T.StructField("department_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("parent_id", T.IntegerType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("description", T.StringType()),
    ]
)

PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]
EMPLOYEE_COLUMNS = [f.name for f in EMPLOYEES_SCHEMA.fields]


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payments")


def employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employees")


def departments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "departments")


def employee_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employee_changes")


def expense_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "expense_lines")


def current_payments(df: DataFrame) -> DataFrame:
    """One row per payment_id: the one loaded last, so a correction replaces the
    original and re-sent copies collapse (rows sharing payment_id and loaded_at
    are copies)."""
    return latest_per_key(df, "payment_id", "loaded_at")


def current_employees(df: DataFrame) -> DataFrame:
    """One row per employee_id: its version with the greatest updated_at."""
    return latest_per_key(df, "employee_id", "updated_at")


#: SQL for the two version rules above, as common table expressions.
CURRENT_PAYMENTS_CTE = (
    "current_payments AS (SELECT * FROM payments "
    "QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1)"
)
CURRENT_EMPLOYEES_CTE = (
    "current_employees AS (SELECT * FROM employees "
    "QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) = 1)"
)
