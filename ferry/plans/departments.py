"""Jobs over the department tree and its joins with payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.text import exact_sum
from ferry.operators.columns import add_typed_null_columns as add_typed_nulls
from ferry.operators.hierarchy import walk_to_root
from ferry.operators.joins import join_all
from ferry.plans.common import CURRENT_PAYMENTS_CTE, current_payments, departments, payments

#: Target columns added to departments, name -> target type name, in order.
WIDER_TARGET_COLUMNS = {
    "s": "string",
    "b": "bool",
    "i": "int",
    "n": "numeric",
    "x": "double",
    "d": "date",
    "t": "timestamp",
    "a": "array",
}


def add_typed_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Departments widened with empty columns of the target database's types."""
    return add_typed_nulls(departments(spark, folder), WIDER_TARGET_COLUMNS)


ADD_TYPED_NULL_COLUMNS_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS s, CAST(NULL AS BOOLEAN) AS b, CAST(NULL AS INTEGER) AS i,
       CAST(NULL AS DECIMAL(10,0)) AS n, CAST(NULL AS DOUBLE) AS x, CAST(NULL AS DATE) AS d,
       CAST(NULL AS TIMESTAMPTZ) AS t, CAST(NULL AS VARCHAR[]) AS a
FROM departments
"""


def _walk(deps: DataFrame, stop_at_cycles: bool = False) -> DataFrame:
    return walk_to_root(
        deps.select("department_id", "parent_id"), "department_id", "parent_id", stop_at_cycles=stop_at_cycles
    )


def department_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: its root, depth and the '/'-joined ids from the root down.
    A parent that is NULL or undefined makes a root; a loop gives NULLs."""
    walked = _walk(departments(spark, folder))
    return walked.select(
        F.col("node").alias("department_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
        F.array_join(F.reverse(F.col("chain").cast("array<string>")), "/").alias("path"),
    )


#: Department walks by recursion, stopping the moment a walk revisits a node.
_DEPT_WALK_SQL = """
WITH RECURSIVE eff AS (
    SELECT d.department_id, CASE WHEN p.department_id IS NOT NULL THEN d.parent_id END AS parent
    FROM departments d LEFT JOIN departments p ON d.parent_id = p.department_id),
walk(department_id, cur, depth, seen, looped) AS (
    SELECT department_id, department_id, 0, [department_id], false FROM eff
    UNION ALL
    SELECT w.department_id, e.parent, w.depth + 1, list_append(w.seen, e.parent),
           list_contains(w.seen, e.parent)
    FROM walk w JOIN eff e ON e.department_id = w.cur
    WHERE e.parent IS NOT NULL AND NOT w.looped),
ends AS (SELECT department_id, bool_or(looped) AS looped, arg_max(cur, depth) AS root,
                max(depth) AS depth, arg_max(seen, depth) AS seen
         FROM walk GROUP BY department_id)
"""

DEPARTMENT_PATHS_SQL = (
    _DEPT_WALK_SQL
    + """
SELECT department_id, CASE WHEN NOT looped THEN root END AS root_id,
       CAST(CASE WHEN NOT looped THEN depth END AS INTEGER) AS depth,
       CASE WHEN NOT looped THEN array_to_string(list_reverse(seen), '/') END AS path
FROM ends
"""
)


def department_subtree_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: the amount of current payments charged to it, the amount
    of its whole subtree and its number of descendants.

    Each department's chain (itself up to its root) is exploded into
    (department, ancestor-or-self) pairs and the own amounts are summed per
    ancestor; departments on a loop get NULL subtree values, those below it do not.
    """
    deps = departments(spark, folder)
    own = (
        current_payments(payments(spark, folder))
        .where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(exact_sum("amount").alias("own"))
    )
    walked = _walk(deps, stop_at_cycles=True)
    with_own = deps.select("department_id").join(own, "department_id", "left").select(
        "department_id", F.coalesce("own", F.lit(0.0)).alias("own_amount")
    )
    pairs = (
        walked.where(F.col("root").isNotNull())
        .select(F.col("node").alias("department_id"), F.explode("chain").alias("ancestor"))
        .join(with_own, "department_id")
    )
    rolled = pairs.groupBy("ancestor").agg(
        exact_sum("own_amount").alias("subtree_amount"),
        (F.count(F.lit(1)) - 1).alias("n_descendants"),
    )
    return with_own.join(rolled, with_own["department_id"] == rolled["ancestor"], "left").select(
        "department_id", "own_amount", "subtree_amount", F.col("n_descendants").cast("bigint")
    )


DEPARTMENT_SUBTREE_TOTALS_SQL = (
    _DEPT_WALK_SQL.replace("WITH RECURSIVE eff AS", f"WITH RECURSIVE {CURRENT_PAYMENTS_CTE}, eff AS")
    + """,
own AS (SELECT d.department_id, coalesce(CAST(sum(CAST(p.amount AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS own_amount
        FROM departments d LEFT JOIN current_payments p USING (department_id)
        GROUP BY d.department_id),
loops AS (SELECT department_id FROM walk WHERE depth > 0 AND cur = department_id),
pairs AS (SELECT department_id, cur AS ancestor FROM walk
          WHERE department_id NOT IN (FROM loops) AND cur NOT IN (FROM loops)),
rolled AS (SELECT p.ancestor, CAST(sum(CAST(o.own_amount AS DECIMAL(18,2))) AS DOUBLE) AS subtree_amount,
                  count(*) - 1 AS n_descendants
           FROM pairs p JOIN own o USING (department_id) GROUP BY p.ancestor)
SELECT o.department_id, o.own_amount, r.subtree_amount, r.n_descendants
FROM own o LEFT JOIN rolled r ON o.department_id = r.ancestor
"""
)

# --- joins with payments ---------------------------------------------------------


def _join_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        payments(spark, folder).select("payment_id", "department_id", "amount"),
        departments(spark, folder).select("department_id", "name", "parent_id"),
    ]


def inner_join_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments paired with their department; NULL and undefined ids drop out."""
    return join_all(_join_inputs(spark, folder), "department_id", "inner")


INNER_JOIN_DEPARTMENTS_SQL = """
SELECT department_id, p.payment_id, p.amount, d.name, d.parent_id
FROM payments p JOIN departments d USING (department_id)
"""


def left_join_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment with its department's name and parent, NULL when unknown."""
    return join_all(_join_inputs(spark, folder), "department_id", "left")


LEFT_JOIN_DEPARTMENTS_SQL = """
SELECT p.department_id, p.payment_id, p.amount, d.name, d.parent_id
FROM payments p LEFT JOIN departments d USING (department_id)
"""


def join_then_summarise(spark: SparkSession, folder: str) -> DataFrame:
    """Join payments with departments, keep euro rows, then count and total per
    department. Catalyst pushes the currency filter below the join into the scan."""
    joined = join_all([payments(spark, folder), departments(spark, folder).drop("description")], "department_id")
    return (
        joined.where(F.col("currency") == "EUR")
        .groupBy("department_id", "name")
        .agg(F.count(F.lit(1)).alias("n_payments"), exact_sum("amount").alias("total_amount"))
    )


JOIN_THEN_SUMMARISE_SQL = """
SELECT department_id, d.name, count(*) AS n_payments,
       CAST(sum(CAST(p.amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM payments p JOIN departments d USING (department_id)
WHERE p.currency = 'EUR' GROUP BY department_id, d.name
"""
