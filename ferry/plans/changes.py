"""Jobs over the employee change feed: audit, ordering checks and the merge of
changes into the current employee table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators.dedup import latest_per_key
from ferry.operators.ordered import max_before
from ferry.plans.common import CURRENT_EMPLOYEES_CTE, current_employees, employee_changes, employees

#: Columns of the current employee table kept by the change merge.
STATE_COLUMNS = ["employee_id", "salary", "department_id", "status", "email", "last_change_id"]

STATE_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("department_id", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("last_change_id", T.LongType()),
    ]
)


def unique_changes(changes: DataFrame) -> DataFrame:
    """The change feed with changes delivered twice kept once (rows sharing a
    change_id are copies)."""
    return changes.dropDuplicates(["change_id"])


def change_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per employee: inserts, updates, deletes and other changes, the first and
    last change_id and the operation of the last change."""
    ch = unique_changes(employee_changes(spark, folder).select("change_id", "employee_id", "op"))
    op = F.upper(F.col("op"))
    return ch.groupBy("employee_id").agg(
        F.count(F.when(op == "I", 1)).alias("n_inserts"),
        F.count(F.when(op == "U", 1)).alias("n_updates"),
        F.count(F.when(op == "D", 1)).alias("n_deletes"),
        F.count(F.when(~op.isin("I", "U", "D"), 1)).alias("n_other"),
        F.min("change_id").alias("first_change_id"),
        F.max("change_id").alias("last_change_id"),
        F.upper(F.max_by("op", "change_id")).alias("last_op"),
    )


CHANGE_FEED_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT change_id, employee_id, op FROM employee_changes)
SELECT employee_id,
       count(*) FILTER (WHERE upper(op) = 'I') AS n_inserts,
       count(*) FILTER (WHERE upper(op) = 'U') AS n_updates,
       count(*) FILTER (WHERE upper(op) = 'D') AS n_deletes,
       count(*) FILTER (WHERE upper(op) NOT IN ('I', 'U', 'D')) AS n_other,
       min(change_id) AS first_change_id, max(change_id) AS last_change_id,
       upper(arg_max(op, change_id)) AS last_op
FROM c GROUP BY employee_id
"""


def out_of_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes whose source timestamp is earlier than that of an earlier-committed
    change of the same employee, with the greatest such earlier timestamp.
    Each employee's changes are split into change_id ranges, so an employee with
    very many changes still spreads over many tasks."""
    ch = unique_changes(employee_changes(spark, folder).select("change_id", "employee_id", "changed_at"))
    prior = max_before(
        ch, "employee_id", "change_id", "changed_at", F.floor(F.col("change_id") / 4096), out="max_prior_changed_at"
    )
    return prior.where(F.col("max_prior_changed_at") > F.col("changed_at")).select(
        "change_id", "employee_id", "changed_at", "max_prior_changed_at"
    )


OUT_OF_ORDER_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT change_id, employee_id, changed_at FROM employee_changes),
m AS (SELECT *, max(changed_at) OVER (PARTITION BY employee_id ORDER BY change_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
      FROM c)
SELECT change_id, employee_id, changed_at, p AS max_prior_changed_at FROM m WHERE p > changed_at
"""


def snapshot_state(emps: DataFrame) -> DataFrame:
    """The start of the change merge: each employee's latest version, with no
    change applied yet."""
    return current_employees(emps).select(
        "employee_id", "salary", "department_id", "status", "email", F.lit(None).cast("bigint").alias("last_change_id")
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Each employee's last insert, update or delete, change_id deciding; operations
    compare case-insensitively and others are ignored."""
    return latest_per_key(unique_changes(changes.where(F.upper("op").isin("I", "U", "D"))), "employee_id", "change_id")


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes in ascending change_id to a current-employee table.

    Operations compare case-insensitively: I and U write the after-image
    (inserting the employee when absent) and D deletes; other operations are
    ignored, as is a change_id delivered twice. Only an employee's last change
    decides its final row, so the merge is one aggregation of the changes and
    one full outer join with the state, whatever the number of changes.
    """
    last = last_changes(changes).select(
        "employee_id",
        F.upper("op").alias("__op"),
        F.col("change_id").alias("__cid"),
        F.col("salary").alias("__salary"),
        F.col("department_id").alias("__department_id"),
        F.col("status").alias("__status"),
        F.col("email").alias("__email"),
    )
    joined = state.join(last, "employee_id", "full_outer")
    changed = F.col("__op").isNotNull()
    return joined.where(F.coalesce(F.col("__op"), F.lit("")) != "D").select(
        "employee_id",
        F.when(changed, F.col("__salary")).otherwise(F.col("salary")).alias("salary"),
        F.when(changed, F.col("__department_id")).otherwise(F.col("department_id")).alias("department_id"),
        F.when(changed, F.col("__status")).otherwise(F.col("status")).alias("status"),
        F.when(changed, F.col("__email")).otherwise(F.col("email")).alias("email"),
        F.when(changed, F.col("__cid")).otherwise(F.col("last_change_id")).alias("last_change_id"),
    )


def upsert_employees_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the latest employee snapshot, write the current
    employee table and return it read back."""
    from ferry.plans.loads import write_and_read_back

    state = apply_changes(snapshot_state(employees(spark, folder)), employee_changes(spark, folder))
    return write_and_read_back(spark, state, "employees_current")


UPSERT_EMPLOYEES_FROM_CHANGES_SQL = f"""
WITH {CURRENT_EMPLOYEES_CTE},
c AS (SELECT DISTINCT ON (change_id) * FROM employee_changes WHERE upper(op) IN ('I', 'U', 'D')),
last AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1),
j AS (SELECT coalesce(s.employee_id, l.employee_id) AS employee_id, s.salary, s.department_id,
             s.status, s.email, l.op, l.change_id, l.salary AS c_salary,
             l.department_id AS c_department_id, l.status AS c_status, l.email AS c_email
      FROM current_employees s FULL OUTER JOIN last l ON s.employee_id = l.employee_id)
SELECT employee_id,
       CASE WHEN op IS NULL THEN salary ELSE c_salary END AS salary,
       CASE WHEN op IS NULL THEN department_id ELSE c_department_id END AS department_id,
       CASE WHEN op IS NULL THEN status ELSE c_status END AS status,
       CASE WHEN op IS NULL THEN email ELSE c_email END AS email,
       CASE WHEN op IS NULL THEN NULL ELSE change_id END AS last_change_id
FROM j WHERE op IS NULL OR upper(op) <> 'D'
"""
