"""Cleaning, version and organisation jobs over the employees table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.text import label_lower
from ferry.operators import columns as col_ops
from ferry.operators import filters as row_ops
from ferry.operators.grouping import group_aggregate, group_having
from ferry.operators.hierarchy import walk_to_root
from ferry.plans.common import CURRENT_EMPLOYEES_CTE, EMPLOYEE_COLUMNS, current_employees, departments, employees

# --- column and row cleaning --------------------------------------------------


def drop_employee_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Employees without personal and free-text columns (absent names ignored)."""
    return col_ops.drop_columns(employees(spark, folder), ["email", "description", "phone"])


DROP_EMPLOYEE_COLUMNS_SQL = """
SELECT employee_id, first_name, last_name, department_id, manager_id, salary, hired_on,
       status, updated_at FROM employees
"""

#: Defaults for missing employee values.
EMPLOYEE_DEFAULTS = {
    "salary": 0.0,
    "status": "unknown",
    "department_id": -1,
    "hired_on": dt.date(1900, 1, 1),
}


def fill_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with missing salary (NULL or NaN), status, department and hire
    date replaced by defaults."""
    return col_ops.fill_missing(employees(spark, folder), EMPLOYEE_DEFAULTS)


FILL_MISSING_VALUES_SQL = """
SELECT employee_id, first_name, last_name, email, coalesce(department_id, -1) AS department_id,
       manager_id, CASE WHEN salary IS NULL OR isnan(salary) THEN 0.0 ELSE salary END AS salary,
       coalesce(hired_on, DATE '1900-01-01') AS hired_on, coalesce(status, 'unknown') AS status,
       updated_at, description
FROM employees
"""


def drop_rows_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Employee rows that have salary, department_id and email (NaN counts)."""
    return row_ops.drop_rows_with_nulls(employees(spark, folder), ["salary", "department_id", "email"])


DROP_ROWS_WITH_NULLS_SQL = """
SELECT * FROM employees WHERE salary IS NOT NULL AND department_id IS NOT NULL AND email IS NOT NULL
"""


def null_out_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with email, salary and hired_on blanked to NULL in place."""
    return col_ops.null_columns(employees(spark, folder), ["email", "salary", "hired_on"])


NULL_OUT_COLUMNS_SQL = """
SELECT employee_id, first_name, last_name, CAST(NULL AS VARCHAR) AS email, department_id,
       manager_id, CAST(NULL AS DOUBLE) AS salary, CAST(NULL AS DATE) AS hired_on, status,
       updated_at, description
FROM employees
"""

# --- grouped flags --------------------------------------------------------------


def department_salary_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per department (NULL its own group): whether the average salary over all
    employee rows exceeds 50000."""
    return group_aggregate(employees(spark, folder), ["department_id"], "avg(salary) > 50000", "flag")


DEPARTMENT_SALARY_FLAG_SQL = """
SELECT department_id, avg(salary) > 50000 AS flag FROM employees GROUP BY department_id
"""


def department_having_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Departments whose employee rows average above 50000 and number over ten."""
    return group_having(employees(spark, folder), ["department_id"], "avg(salary) > 50000 AND count > 10")


DEPARTMENT_HAVING_FILTER_SQL = """
SELECT department_id FROM employees GROUP BY department_id
HAVING avg(salary) > 50000 AND count(*) > 10
"""

# --- versions -------------------------------------------------------------------


def latest_employee_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's latest version, all columns verbatim."""
    return current_employees(employees(spark, folder))


LATEST_EMPLOYEE_SNAPSHOT_SQL = f"WITH {CURRENT_EMPLOYEES_CTE} SELECT * FROM current_employees"


def employee_history(emps: DataFrame) -> DataFrame:
    """Versioned history: one row per (employee_id, updated_at) with its validity
    interval [valid_from, valid_to) and whether it is the current version."""
    versions = emps.select("employee_id", "updated_at", "department_id", "salary", "status").dropDuplicates(
        ["employee_id", "updated_at"]
    )
    nxt = F.lead("updated_at").over(Window.partitionBy("employee_id").orderBy("updated_at"))
    return versions.select(
        "employee_id",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        "department_id",
        "salary",
        "status",
    ).select(
        "employee_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "department_id",
        "salary",
        "status",
    )


def employee_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Write the versioned employee history table and return it read back."""
    from ferry.plans.loads import write_and_read_back

    return write_and_read_back(spark, employee_history(employees(spark, folder)), "employee_history")


EMPLOYEE_HISTORY_SCD2_SQL = """
WITH v AS (SELECT DISTINCT ON (employee_id, updated_at) employee_id, updated_at, department_id,
                  salary, status FROM employees)
SELECT employee_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY employee_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY employee_id ORDER BY updated_at) IS NULL AS is_current,
       department_id, salary, status
FROM v
"""


def employees_in_multiple_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose versions name more than one department, with the
    department of their latest version."""
    return (
        employees(spark, folder)
        .groupBy("employee_id")
        .agg(
            F.count_distinct("department_id").alias("n_departments"),
            F.max_by("department_id", "updated_at").alias("last_department_id"),
        )
        .where(F.col("n_departments") > 1)
    )


EMPLOYEES_IN_MULTIPLE_DEPARTMENTS_SQL = f"""
WITH {CURRENT_EMPLOYEES_CTE},
n AS (SELECT employee_id, count(DISTINCT department_id) AS n_departments FROM employees
      GROUP BY employee_id HAVING count(DISTINCT department_id) > 1)
SELECT n.employee_id, n.n_departments, c.department_id AS last_department_id
FROM n JOIN current_employees c USING (employee_id)
"""


def shared_email_report(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised email addresses held by two or more current employees."""
    email = label_lower("email")
    cur = current_employees(employees(spark, folder)).select("employee_id", email.alias("email"))
    return (
        cur.where(F.col("email").isNotNull() & (F.col("email") != ""))
        .groupBy("email")
        .agg(
            F.count_distinct("employee_id").alias("n_employees"),
            F.sort_array(F.collect_set("employee_id")).alias("employee_ids"),
        )
        .where(F.col("n_employees") >= 2)
    )


SHARED_EMAIL_REPORT_SQL = f"""
WITH {CURRENT_EMPLOYEES_CTE},
e AS (SELECT employee_id, lower(trim(email)) AS email FROM current_employees)
SELECT email, count(DISTINCT employee_id) AS n_employees,
       list(DISTINCT employee_id ORDER BY employee_id) AS employee_ids
FROM e WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING count(DISTINCT employee_id) >= 2
"""

# --- management chains ------------------------------------------------------------


def _chains(spark: SparkSession, folder: str, for_reports: bool) -> tuple[DataFrame, DataFrame]:
    """Current employees, and their management chains. For counting reports, chains
    list all managers and end below a cycle instead of being left out."""
    cur = current_employees(employees(spark, folder)).select("employee_id", "manager_id")
    walked = walk_to_root(
        cur,
        "employee_id",
        "manager_id",
        self_parent_is_root=True,
        with_chain=for_reports,
        stop_at_cycles=for_reports,
    )
    return cur, walked


def management_chain(spark: SparkSession, folder: str) -> DataFrame:
    """For each current employee: the top of their management chain and the
    number of levels up to it. A manager that is missing, the employee itself or
    not a current employee ends the chain; a chain that loops gives NULLs."""
    cur, walked = _chains(spark, folder, for_reports=False)
    return cur.join(walked.withColumnRenamed("node", "employee_id"), "employee_id").select(
        "employee_id",
        "manager_id",
        F.col("root").alias("top_manager_id"),
        F.col("depth").cast("int").alias("levels"),
    )


#: Chains by recursion, stopping a walk the moment it revisits an employee.
_CHAIN_SQL = f"""
WITH RECURSIVE {CURRENT_EMPLOYEES_CTE},
eff AS (SELECT c.employee_id, c.manager_id,
               CASE WHEN m.employee_id IS NOT NULL AND c.manager_id <> c.employee_id
                    THEN c.manager_id END AS parent
        FROM current_employees c LEFT JOIN current_employees m ON c.manager_id = m.employee_id),
walk(employee_id, cur, levels, seen, looped) AS (
    SELECT employee_id, employee_id, 0, [employee_id], false FROM eff
    UNION ALL
    SELECT w.employee_id, e.parent, w.levels + 1, list_append(w.seen, e.parent),
           list_contains(w.seen, e.parent)
    FROM walk w JOIN eff e ON e.employee_id = w.cur
    WHERE e.parent IS NOT NULL AND NOT w.looped),
ends AS (SELECT employee_id, bool_or(looped) AS looped, arg_max(cur, levels) AS top,
                max(levels) AS levels, arg_max(seen, levels) AS seen
         FROM walk GROUP BY employee_id)
"""

MANAGEMENT_CHAIN_SQL = (
    _CHAIN_SQL
    + """
SELECT e.employee_id, e.manager_id,
       CASE WHEN NOT n.looped THEN n.top END AS top_manager_id,
       CAST(CASE WHEN NOT n.looped THEN n.levels END AS INTEGER) AS levels
FROM eff e JOIN ends n USING (employee_id)
"""
)


def reporting_span(spark: SparkSession, folder: str) -> DataFrame:
    """For each manager in the current organisation: direct reports and all
    reports below them. Employees on a loop are counted nowhere.

    Each employee's chain (itself up to its top manager) is exploded into
    (employee, manager above) pairs -- as many rows as the organisation has
    levels per employee -- and counted per manager with a map-side
    pre-aggregation, so the top of a large organisation is not one hot task.
    """
    _, walked = _chains(spark, folder, for_reports=True)
    ok = walked.where(F.col("root").isNotNull())
    above = ok.select(F.explode(F.slice("chain", 2, 1 << 30)).alias("manager"))
    direct = ok.where(F.size("chain") >= 2).select(F.element_at("chain", 2).alias("manager"))
    total = above.groupBy("manager").agg(F.count(F.lit(1)).alias("total_reports"))
    directs = direct.groupBy("manager").agg(F.count(F.lit(1)).alias("direct_reports"))
    return directs.join(total, "manager").select(
        F.col("manager").alias("employee_id"), "direct_reports", "total_reports"
    )


REPORTING_SPAN_SQL = (
    _CHAIN_SQL
    + """,
loops AS (SELECT employee_id FROM walk WHERE levels > 0 AND cur = employee_id),
pairs AS (SELECT employee_id, cur AS manager, levels FROM walk
          WHERE levels > 0 AND employee_id NOT IN (FROM loops) AND cur NOT IN (FROM loops)),
direct AS (SELECT manager, count(*) AS direct_reports FROM pairs WHERE levels = 1 GROUP BY 1)
SELECT d.manager AS employee_id, d.direct_reports, t.total_reports
FROM direct d JOIN (SELECT manager, count(*) AS total_reports FROM pairs GROUP BY 1) t USING (manager)
"""
)

# --- department views of current employees ----------------------------------------


def department_payroll_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per department (all of them): active headcount and the total and average
    salary of its active employees, from each employee's latest version."""
    cur = current_employees(employees(spark, folder))
    active = cur.where(label_lower("status") == "active")
    agg = active.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").alias("total_salary"),
        F.count("salary").alias("__n_salary"),
    )
    deps = departments(spark, folder).select("department_id", "name")
    return deps.join(agg, "department_id", "left").select(
        "department_id",
        "name",
        F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"),
        "total_salary",
        F.when(F.col("__n_salary") > 0, F.col("total_salary") / F.col("__n_salary")).alias("avg_salary"),
    )


DEPARTMENT_PAYROLL_SUMMARY_SQL = f"""
WITH {CURRENT_EMPLOYEES_CTE},
a AS (SELECT department_id, count(*) AS headcount, sum(salary) AS total_salary,
             count(salary) AS n_salary
      FROM current_employees WHERE lower(trim(status)) = 'active' GROUP BY department_id)
SELECT d.department_id, d.name, coalesce(a.headcount, 0) AS headcount, a.total_salary,
       CASE WHEN a.n_salary > 0 THEN a.total_salary / a.n_salary END AS avg_salary
FROM departments d LEFT JOIN a USING (department_id)
"""


def current_roster(emps: DataFrame, deps: DataFrame) -> DataFrame:
    """Each employee's latest version with a tidy full name, the department name
    and a normalised status."""
    cur = current_employees(emps)
    names = deps.select("department_id", F.trim("name").alias("department_name"))
    return cur.join(names, "department_id", "left").select(
        "employee_id",
        F.concat(F.trim("first_name"), F.lit(" "), F.trim("last_name")).alias("full_name"),
        "department_id",
        "department_name",
        label_lower("status").alias("status"),
    )


def department_current_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the roster table with the current roster; return it read back."""
    from ferry.plans.loads import write_and_read_back

    roster = current_roster(employees(spark, folder), departments(spark, folder))
    return write_and_read_back(spark, roster, "roster")


DEPARTMENT_CURRENT_ROSTER_SQL = f"""
WITH {CURRENT_EMPLOYEES_CTE}
SELECT c.employee_id, trim(c.first_name) || ' ' || trim(c.last_name) AS full_name,
       c.department_id, trim(d.name) AS department_name, lower(trim(c.status)) AS status
FROM current_employees c LEFT JOIN departments d USING (department_id)
"""

# --- aligning to a target schema ----------------------------------------------------


#: The employee target table's schema.
EMPLOYEE_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("given_name", T.StringType()),
        T.StructField("family_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("department_id", T.IntegerType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("hired_on", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("phone", T.StringType()),
        T.StructField("is_contractor", T.BooleanType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("bonus_pct", T.DecimalType(10, 0)),
        T.StructField("leave_date", T.DateType()),
        T.StructField("synced_at", T.TimestampType()),
        T.StructField("source_system", T.StringType()),
    ]
)


def align_to_target(emps: DataFrame) -> DataFrame:
    """Employees reshaped step by step to the target table: renamed names, no
    description or manager, empty target-only columns, a source stamp, and only
    rows that have the required department and salary (NaN counts)."""
    return (
        emps.transform(col_ops.rename_columns, {"first_name": "given_name", "last_name": "family_name"})
        .transform(col_ops.drop_columns, ["description", "manager_id"])
        .transform(
            col_ops.add_typed_null_columns,
            {
                "phone": "string",
                "is_contractor": "bool",
                "grade": "int",
                "bonus_pct": "numeric",
                "leave_date": "date",
                "synced_at": "timestamp",
            },
        )
        .transform(col_ops.set_constants, {"source_system": "hr"})
        .transform(row_ops.drop_rows_with_nulls, ["department_id", "salary"])
    )


def align_employees_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Align employees to the target schema, check it, write the target table and
    return it read back."""
    from ferry.plans.loads import write_and_read_back
    from ferry.sinks.tables import check_schema

    aligned = check_schema(align_to_target(employees(spark, folder)), EMPLOYEE_TARGET_SCHEMA)
    return write_and_read_back(spark, aligned, "employees_target")


ALIGN_EMPLOYEES_TO_TARGET_SQL = """
SELECT employee_id, first_name AS given_name, last_name AS family_name, email, department_id, salary,
       hired_on, status, updated_at, CAST(NULL AS VARCHAR) AS phone, CAST(NULL AS BOOLEAN) AS is_contractor,
       CAST(NULL AS INTEGER) AS grade, CAST(NULL AS DECIMAL(10,0)) AS bonus_pct, CAST(NULL AS DATE) AS leave_date,
       CAST(NULL AS TIMESTAMPTZ) AS synced_at, 'hr' AS source_system
FROM employees WHERE department_id IS NOT NULL AND salary IS NOT NULL
"""


# --- point-in-time views ------------------------------------------------------------


def payment_salary_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each current salary payment with the payee's salary and department from
    the employee version in force when it was paid (NULL before the payee's
    first version or for unknown payees)."""
    from ferry.operators.temporal import as_of_join
    from ferry.plans.common import current_payments, payments

    pays = current_payments(payments(spark, folder)).where(F.col("kind") == "salary").select(
        "payment_id", "employee_id", "paid_at", "amount"
    )
    history = employee_history(employees(spark, folder))
    joined = as_of_join(pays, history, "employee_id", "paid_at", columns=["salary", "department_id"])
    return joined.select(
        "payment_id",
        "employee_id",
        "paid_at",
        "amount",
        F.col("valid_from").alias("version_from"),
        F.col("salary").alias("salary_then"),
        F.col("department_id").alias("department_then"),
    )


PAYMENT_SALARY_AS_OF_SQL = """
WITH p AS (SELECT * FROM payments
           QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1),
v AS (SELECT DISTINCT ON (employee_id, updated_at) employee_id, updated_at, department_id, salary FROM employees),
h AS (SELECT employee_id, updated_at AS valid_from,
             lead(updated_at) OVER (PARTITION BY employee_id ORDER BY updated_at) AS valid_to,
             department_id, salary FROM v)
SELECT p.payment_id, p.employee_id, p.paid_at, p.amount, h.valid_from AS version_from,
       h.salary AS salary_then, h.department_id AS department_then
FROM p LEFT JOIN h ON p.employee_id = h.employee_id AND h.valid_from <= p.paid_at
                  AND (h.valid_to IS NULL OR p.paid_at < h.valid_to)
WHERE p.kind = 'salary'
"""

# --- state at two points in time -------------------------------------------------


def state_diff(emps: DataFrame, old: dt.datetime, new: dt.datetime) -> DataFrame:
    """Who was added to the employee table between two times, and which columns
    changed for the others.

    The state at a time is each employee's version with the greatest updated_at
    before it. Two NULLs are equal, as are two NaNs. Both states come from one
    aggregation of the versions.
    """
    values = [c for c in emps.columns if c not in ("employee_id", "updated_at")]

    def state(time: dt.datetime) -> Column:
        version = F.struct("updated_at", *values)
        return F.max(F.when(F.col("updated_at") < F.lit(time).cast("timestamp_ntz"), version))

    states = emps.groupBy("employee_id").agg(state(old).alias("old"), state(new).alias("new"))
    differing = F.filter(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]),
        lambda name: name.isNotNull(),
    )
    added = F.col("old").isNull()
    return (
        states.where("new is not null")
        .select(
            "employee_id",
            F.when(added, "added").otherwise("changed").alias("change"),
            F.when(~added, differing).alias("changed_columns"),
        )
        .where(F.col("changed_columns").isNull() | (F.size("changed_columns") > 0))
    )


def employee_state_diff(
    spark: SparkSession,
    folder: str,
    old: dt.datetime = dt.datetime(2024, 7, 1),
    new: dt.datetime = dt.datetime(2025, 1, 1),
) -> DataFrame:
    """The employee table of 1 July 2024 against that of 1 January 2025."""
    return state_diff(employees(spark, folder), old, new)


_STATE_VALUES = [c for c in EMPLOYEE_COLUMNS if c not in ("employee_id", "updated_at")]

EMPLOYEE_STATE_DIFF_SQL = f"""
WITH o AS (SELECT * FROM employees WHERE updated_at < TIMESTAMP '2024-07-01'
           QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) = 1),
n AS (SELECT * FROM employees WHERE updated_at < TIMESTAMP '2025-01-01'
      QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) = 1),
d AS (SELECT n.employee_id, o.employee_id IS NULL AS added,
             list_filter([{", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _STATE_VALUES)}],
                         lambda c: c IS NOT NULL) AS cols
      FROM n LEFT JOIN o USING (employee_id))
SELECT employee_id, CASE WHEN added THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN NOT added THEN cols END AS changed_columns
FROM d WHERE added OR len(cols) > 0
"""
