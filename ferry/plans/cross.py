"""Jobs that combine payments, employees and departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.columns import drop_columns
from ferry.operators.filters import filter_equals
from ferry.operators.joins import join_all, union_all
from ferry.operators.profile import null_profile
from ferry.plans.common import (
    CURRENT_EMPLOYEES_CTE,
    CURRENT_PAYMENTS_CTE,
    EMPLOYEE_COLUMNS,
    PAYMENT_COLUMNS,
    current_employees,
    current_payments,
    departments,
    employees,
    payments,
)


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct payment rows naming an employee or a department that the source
    tables do not define, with which reference is missing. NULL ids are not
    orphans. The known-id lists are joined by key; adaptive execution broadcasts
    them when small and splits the hot payee's partition otherwise."""
    pay = payments(spark, folder).select("payment_id", "loaded_at", "employee_id", "department_id").distinct()
    known_emp = employees(spark, folder).select(F.col("employee_id").alias("__e")).distinct()
    known_dep = departments(spark, folder).select(F.col("department_id").alias("__d")).distinct()
    flagged = (
        pay.join(known_emp, pay["employee_id"] == known_emp["__e"], "left")
        .join(known_dep, pay["department_id"] == known_dep["__d"], "left")
        .select(
            "payment_id",
            "loaded_at",
            "employee_id",
            "department_id",
            (F.col("employee_id").isNotNull() & F.col("__e").isNull()).alias("missing_employee"),
            (F.col("department_id").isNotNull() & F.col("__d").isNull()).alias("missing_department"),
        )
    )
    return flagged.where(F.col("missing_employee") | F.col("missing_department"))


ORPHAN_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, loaded_at, employee_id, department_id FROM payments),
f AS (SELECT p.*,
             p.employee_id IS NOT NULL AND p.employee_id NOT IN (SELECT employee_id FROM employees) AS missing_employee,
             p.department_id IS NOT NULL AND p.department_id NOT IN (SELECT department_id FROM departments) AS missing_department
      FROM p)
SELECT * FROM f WHERE missing_employee OR missing_department
"""


def payment_department_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Every current payment with the department it was charged to, the payee's
    current department and whether the two differ (NULL when either is unknown)."""
    pay = current_payments(payments(spark, folder)).select(
        "payment_id", "employee_id", F.col("department_id").alias("charged_department_id")
    )
    home = current_employees(employees(spark, folder)).select(
        "employee_id", F.col("department_id").alias("home_department_id")
    )
    joined = pay.join(home, "employee_id", "left")
    return joined.select(
        "payment_id",
        "employee_id",
        "charged_department_id",
        "home_department_id",
        (F.col("charged_department_id") != F.col("home_department_id")).alias("mismatch"),
    )


PAYMENT_DEPARTMENT_MISMATCH_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_EMPLOYEES_CTE}
SELECT p.payment_id, p.employee_id, p.department_id AS charged_department_id,
       e.department_id AS home_department_id, p.department_id <> e.department_id AS mismatch
FROM current_payments p LEFT JOIN current_employees e ON p.employee_id = e.employee_id
"""


def cleaning_chain(df: DataFrame) -> DataFrame:
    """The cleaning chain run on each source before the join: department 12 only,
    without department_id and description."""
    return drop_columns(filter_equals(df, {"department_id": 12}), ["department_id", "description"])


def clean_then_join(spark: SparkSession, folder: str) -> DataFrame:
    """Clean payments and employees with one chain, then left-join payments to
    employees by employee_id (all versions of a payee match)."""
    tables = [cleaning_chain(payments(spark, folder)), cleaning_chain(employees(spark, folder))]
    return join_all(tables, "employee_id", "left")


CLEAN_THEN_JOIN_SQL = """
WITH p AS (SELECT * EXCLUDE (department_id, description) FROM payments WHERE department_id = 12),
e AS (SELECT * EXCLUDE (department_id, description) FROM employees WHERE department_id = 12)
SELECT employee_id, p.payment_id, p.amount, p.currency, p.kind, p.paid_at, p.loaded_at, p.batch_id,
       p.reference, e.first_name, e.last_name, e.email, e.manager_id, e.salary, e.hired_on,
       e.status, e.updated_at
FROM p LEFT JOIN e USING (employee_id)
"""


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of every column of payments and employees."""
    return union_all(
        [null_profile(payments(spark, folder), "payments"), null_profile(employees(spark, folder), "employees")]
    )


def _profile_sql(table: str, columns: dict[str, str]) -> str:
    parts = []
    for name, kind in columns.items():
        nan = f"count(*) FILTER (WHERE isnan({name}))" if kind == "double" else "0"
        blank = f"count(*) FILTER (WHERE trim({name}) = '')" if kind == "string" else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS n_null, {nan} AS n_nan, {blank} AS n_blank, "
            f"count(DISTINCT {name}) AS n_distinct FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


_PAYMENT_KINDS = dict(
    zip(
        PAYMENT_COLUMNS,
        ["bigint", "bigint", "int", "double", "string", "string", "ts", "ts", "bigint", "string", "string"],
    )
)
_EMPLOYEE_KINDS = dict(
    zip(
        EMPLOYEE_COLUMNS,
        ["bigint", "string", "string", "string", "int", "bigint", "double", "date", "string", "ts", "string"],
    )
)

COLUMN_NULL_PROFILE_SQL = _profile_sql("payments", _PAYMENT_KINDS) + "\nUNION ALL\n" + _profile_sql(
    "employees", _EMPLOYEE_KINDS
)
