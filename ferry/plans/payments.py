"""Reshaping, filtering and reporting jobs over the payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.text import beyond_cents, cents, code_upper, exact_sum, month_start
from ferry.operators.columns import copy_column, rename_columns, set_constants
from ferry.operators.dedup import dedup_by_key, distinct_rows
from ferry.operators.filters import filter_equals
from ferry.operators.ordered import previous_in_order, running_total
from ferry.operators.partitions import coalesce_to, repartition_evenly
from ferry.operators.sampling import stratified_sample
from ferry.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters
from ferry.operators.topk import top_k_per_group
from ferry.plans.common import CURRENT_PAYMENTS_CTE, PAYMENT_COLUMNS, current_payments, payments

# --- column edits -----------------------------------------------------------

#: Target-schema renames, applied in this order (description -> note -> memo).
PAYMENT_RENAMES = {
    "payment_id": "id",
    "description": "note",
    "note": "memo",
    "reference": "invoice_ref",
    "missing_col": "other",
}


def rename_payment_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with columns renamed for the target schema, in place."""
    return rename_columns(payments(spark, folder), PAYMENT_RENAMES)


RENAME_PAYMENT_COLUMNS_SQL = """
SELECT payment_id AS id, employee_id, department_id, amount, currency, kind, paid_at,
       loaded_at, batch_id, reference AS invoice_ref, description AS memo
FROM payments
"""


def set_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with currency forced to 'EUR' and a new load_tag 'etl' column."""
    return set_constants(payments(spark, folder), {"currency": "EUR", "load_tag": "etl"})


SET_CONSTANT_COLUMNS_SQL = """
SELECT payment_id, employee_id, department_id, amount, 'EUR' AS currency, kind, paid_at,
       loaded_at, batch_id, reference, description, 'etl' AS load_tag
FROM payments
"""


def copy_amount_column(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with gross_amount appended as a copy of amount."""
    return copy_column(payments(spark, folder), "amount", "gross_amount")


COPY_AMOUNT_COLUMN_SQL = "SELECT *, amount AS gross_amount FROM payments"

# --- filters ----------------------------------------------------------------


def filter_equal_kind(spark: SparkSession, folder: str, kind: str = "refund") -> DataFrame:
    """Payments whose kind equals ``kind`` exactly."""
    return filter_equals(payments(spark, folder), {"kind": kind})


FILTER_EQUAL_KIND_SQL = "SELECT * FROM payments WHERE kind = 'refund'"


def filter_all_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """USD bonuses charged to department 20."""
    conds = [("kind", "bonus"), ("currency", "USD"), ("department_id", 20)]
    return filter_equals(payments(spark, folder), conds, "AND")


FILTER_ALL_CONDITIONS_SQL = (
    "SELECT * FROM payments WHERE kind = 'bonus' AND currency = 'USD' AND department_id = 20"
)


def filter_any_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Advances, and anything charged to department 7."""
    return filter_equals(payments(spark, folder), [("kind", "advance"), ("department_id", 7)], "or")


FILTER_ANY_CONDITION_SQL = "SELECT * FROM payments WHERE kind = 'advance' OR department_id = 7"

# --- duplicates and partitions ------------------------------------------------


def distinct_payment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct payments row; corrections differ and stay."""
    return distinct_rows(payments(spark, folder))


DISTINCT_PAYMENT_ROWS_SQL = "SELECT DISTINCT * FROM payments"


def dedup_payments_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """One arbitrary input row per payment_id."""
    return dedup_by_key(payments(spark, folder), ["payment_id"])


def repartition_payments(spark: SparkSession, folder: str, n: int = 64) -> DataFrame:
    """Payments spread evenly over ``n`` partitions for a parallel write."""
    return repartition_evenly(payments(spark, folder), n)


REPARTITION_PAYMENTS_SQL = "SELECT * FROM payments"


def coalesce_payments(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Payments merged into at most ``n`` partitions without a shuffle."""
    return coalesce_to(payments(spark, folder), n)


COALESCE_PAYMENTS_SQL = "SELECT * FROM payments"

# --- approximate and sampled views -------------------------------------------


def approx_distinct_payees(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: exact row count and an estimate of distinct payees (1% RSD)."""
    return approx_distinct_by(payments(spark, folder), ["department_id"], "employee_id", rsd=0.01).withColumnRenamed(
        "approx_distinct", "approx_payees"
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: approximate median, p90 and p99 of current payment amounts."""
    q = approx_quantiles_by(
        current_payments(payments(spark, folder)),
        ["department_id"],
        "amount",
        [0.5, 0.9, 0.99],
        ["p50", "p90", "p99"],
    )
    return q.withColumnRenamed("n_values", "n_amounts")


def approx_heavy_payees(spark: SparkSession, folder: str, min_share: float = 0.005) -> DataFrame:
    """Payees holding at least ``min_share`` of all current payments, with
    estimated payment counts."""
    hh = heavy_hitters(current_payments(payments(spark, folder)), "employee_id", min_share)
    return hh.withColumnRenamed("est", "est_payments")


def stratified_payment_sample(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 20240101
) -> DataFrame:
    """A repeatable Bernoulli sample of ``fraction`` of the rows of every department."""
    return stratified_sample(payments(spark, folder), "department_id", fraction, seed)


# --- reports over current payments -------------------------------------------


def monthly_department_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per department, month of payment and normalised currency: payments, total
    amount and refunds."""
    cur = current_payments(payments(spark, folder))
    return (
        cur.select(
            "department_id",
            month_start("paid_at").alias("month"),
            code_upper("currency").alias("currency"),
            "amount",
            "kind",
        )
        .groupBy("department_id", "month", "currency")
        .agg(
            F.count(F.lit(1)).alias("n_payments"),
            exact_sum("amount").alias("total_amount"),
            F.count(F.when(F.col("kind") == "refund", 1)).alias("n_refunds"),
        )
    )


MONTHLY_DEPARTMENT_SPEND_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}
SELECT department_id, CAST(date_trunc('month', paid_at) AS DATE) AS month,
       upper(trim(currency)) AS currency, count(*) AS n_payments,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       count(*) FILTER (WHERE kind = 'refund') AS n_refunds
FROM current_payments
GROUP BY 1, 2, 3
"""


def currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised currency code: current payments and their total amount."""
    cur = current_payments(payments(spark, folder))
    return (
        cur.select(code_upper("currency").alias("currency"), "amount")
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("n_payments"), exact_sum("amount").alias("total_amount"))
    )


CURRENCY_TOTALS_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}
SELECT upper(trim(currency)) AS currency, count(*) AS n_payments,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM current_payments GROUP BY 1
"""

#: Payment kinds that get a column of their own in the pivot, in column order.
PAYMENT_KINDS = ["salary", "expense", "bonus", "refund", "advance"]


def employee_payment_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per payee: total amount for each payment kind in its own column, and the
    number of payments. A single aggregation with one conditional sum per kind,
    pre-aggregated per task, so the hot clearing account is cheap."""
    cur = current_payments(payments(spark, folder)).where(F.col("employee_id").isNotNull())
    sums = [exact_sum(F.when(F.col("kind") == k, F.col("amount"))).alias(f"{k}_total") for k in PAYMENT_KINDS]
    return cur.groupBy("employee_id").agg(*sums, F.count(F.lit(1)).alias("n_payments"))


EMPLOYEE_PAYMENT_PIVOT_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}
SELECT employee_id,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE kind = 'salary') AS DOUBLE) AS salary_total,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE kind = 'expense') AS DOUBLE) AS expense_total,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE kind = 'bonus') AS DOUBLE) AS bonus_total,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE kind = 'refund') AS DOUBLE) AS refund_total,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE kind = 'advance') AS DOUBLE) AS advance_total,
       count(*) AS n_payments
FROM current_payments WHERE employee_id IS NOT NULL GROUP BY employee_id
"""


def running_balance_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Every current payment with the payee's cumulative amount so far, in
    (paid_at, payment_id) order. Each payee's rows are split by day, so a payee
    with a large share of all payments still spreads over many tasks."""
    cur = current_payments(payments(spark, folder)).where(F.col("employee_id").isNotNull())
    amount = F.struct(cents("amount").alias("cents"), beyond_cents("amount").alias("beyond"))
    cur = cur.select("payment_id", "employee_id", "paid_at", "amount", amount.alias("__parts")).select(
        "*", "__parts.*"
    )
    total = running_total(
        cur, "employee_id", ["paid_at", "payment_id"], ["cents", "beyond"], F.to_date("paid_at"), ["__c", "__b"]
    )
    return total.select(
        "payment_id", "employee_id", "paid_at", "amount", (F.col("__c") / 100.0 + F.col("__b")).alias("running_total")
    )


RUNNING_BALANCE_PER_EMPLOYEE_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}
SELECT payment_id, employee_id, paid_at, amount,
       CAST(sum(coalesce(CAST(amount AS DECIMAL(18,2)), 0)) OVER (
           PARTITION BY employee_id ORDER BY paid_at, payment_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM current_payments WHERE employee_id IS NOT NULL
"""

_DAY_MICROS = 86_400_000_000


def salary_payment_gaps(spark: SparkSession, folder: str, min_gap_days: int = 45) -> DataFrame:
    """Consecutive salary payments of one payee more than ``min_gap_days`` apart."""
    cur = current_payments(payments(spark, folder)).where(
        (F.col("kind") == "salary") & F.col("employee_id").isNotNull()
    )
    prev = previous_in_order(
        cur.select("employee_id", "paid_at", "payment_id"),
        "employee_id",
        "paid_at",
        F.trunc(F.to_date("paid_at"), "month"),
        tie_breakers=["payment_id"],
        out="gap_start",
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("paid_at"))
    return prev.where(micros > F.lit(min_gap_days * _DAY_MICROS)).select(
        "employee_id",
        "gap_start",
        F.col("paid_at").alias("gap_end"),
        F.floor(micros / F.lit(_DAY_MICROS)).cast("bigint").alias("gap_days"),
    )


SALARY_PAYMENT_GAPS_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE},
s AS (SELECT employee_id, paid_at,
             lag(paid_at) OVER (PARTITION BY employee_id ORDER BY paid_at, payment_id) AS gap_start
      FROM current_payments WHERE kind = 'salary' AND employee_id IS NOT NULL)
SELECT employee_id, gap_start, paid_at AS gap_end,
       CAST(floor((epoch_us(paid_at) - epoch_us(gap_start)) / 86400000000.0) AS BIGINT) AS gap_days
FROM s WHERE epoch_us(paid_at) - epoch_us(gap_start) > 45 * CAST(86400000000 AS BIGINT)
"""


def top_payees_per_department(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per department, the ``k`` payees with the greatest total amount charged to
    it (ties: smaller employee_id first)."""
    cur = current_payments(payments(spark, folder)).where(
        F.col("department_id").isNotNull() & F.col("employee_id").isNotNull()
    )
    totals = (
        cur.groupBy("department_id", "employee_id")
        .agg(exact_sum("amount").alias("total_amount"))
        .where(F.col("total_amount").isNotNull())
    )
    top = top_k_per_group(totals, "department_id", "total_amount", k, "employee_id")
    return top.select("department_id", F.col("rank").cast("int").alias("rank"), "employee_id", "total_amount")


TOP_PAYEES_PER_DEPARTMENT_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE},
t AS (SELECT department_id, employee_id,
             CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount FROM current_payments
      WHERE department_id IS NOT NULL AND employee_id IS NOT NULL GROUP BY 1, 2
      HAVING sum(amount) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY department_id
                                   ORDER BY total_amount DESC, employee_id) AS rank FROM t)
SELECT department_id, CAST(rank AS INTEGER) AS rank, employee_id, total_amount FROM r WHERE rank <= 5
"""

# --- reports over every loaded row --------------------------------------------


def duplicate_payment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payment ids loaded more than once: rows, distinct whole rows, distinct
    amounts and the first and last load time.

    One shuffle by payment_id serves both steps: counting the copies of each
    distinct row, and summing up the rows of each id.
    """
    rows = payments(spark, folder).repartition("payment_id").groupBy(*PAYMENT_COLUMNS)
    return (
        rows.agg(F.count(F.lit(1)).alias("__copies")).groupBy("payment_id")
        .agg(
            F.sum("__copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.size(F.collect_set("amount")).cast("bigint").alias("n_amounts"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("n_rows") >= 2)
    )


DUPLICATE_PAYMENT_REPORT_SQL = """
WITH r AS (SELECT payment_id, employee_id, department_id, amount, currency, kind, paid_at,
                  loaded_at, batch_id, reference, description, count(*) AS c
           FROM payments GROUP BY ALL)
SELECT payment_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions,
       count(DISTINCT amount) AS n_amounts, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM r GROUP BY payment_id HAVING sum(c) >= 2
"""

_LATE_MICROS = 2 * _DAY_MICROS


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per load batch: rows, rows loaded more than two days after payment, and the
    longest delay in whole seconds."""
    delay = F.timestamp_diff("MICROSECOND", F.col("paid_at"), F.col("loaded_at"))
    return (
        payments(spark, folder)
        .select("batch_id", delay.alias("delay"))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("delay") > _LATE_MICROS, 1)).alias("n_late"),
            F.floor(F.max("delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT batch_id, epoch_us(loaded_at) - epoch_us(paid_at) AS delay FROM payments)
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (WHERE delay > 172800000000) AS n_late,
       CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY batch_id
"""


def control_totals(df: DataFrame) -> DataFrame:
    """Per load batch: rows, distinct payment ids, amount total and paid_at range.

    The amount total is summed exactly as whole cents and returned as a double,
    so any correct copy of the table gives the identical value whatever order
    its rows are read in.
    """
    return df.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("payment_id").alias("n_payment_ids"),
        exact_sum("amount").alias("sum_amount"),
        F.min("paid_at").alias("min_paid_at"),
        F.max("paid_at").alias("max_paid_at"),
    )


def batch_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Control totals per load batch of the payments table."""
    return control_totals(payments(spark, folder))


def reconcile_batches(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per load batch on either side: rows, distinct ids and amount total of the
    source and of the target, and whether all three agree (a batch missing on
    one side does not)."""
    src = control_totals(source).select(
        "batch_id",
        F.col("n_rows").alias("source_rows"),
        F.col("n_payment_ids").alias("source_ids"),
        F.col("sum_amount").alias("source_amount"),
    )
    tgt = control_totals(target).select(
        "batch_id",
        F.col("n_rows").alias("target_rows"),
        F.col("n_payment_ids").alias("target_ids"),
        F.col("sum_amount").alias("target_amount"),
    )
    both = src.join(tgt, "batch_id", "full_outer")
    same = (
        F.col("source_rows").eqNullSafe(F.col("target_rows"))
        & F.col("source_ids").eqNullSafe(F.col("target_ids"))
        & F.col("source_amount").eqNullSafe(F.col("target_amount"))
        & F.col("source_rows").isNotNull()
        & F.col("target_rows").isNotNull()
    )
    return both.select(
        "batch_id", "source_rows", "target_rows", "source_ids", "target_ids", "source_amount", "target_amount",
        same.alias("matches"),
    )


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load payments into a target batch by batch, then reconcile the target with
    the source per batch."""
    from ferry.plans.common import PAYMENTS_SCHEMA
    from ferry.plans.loads import incremental_load, read_incremental
    from ferry.session import new_run_folder

    src = payments(spark, folder)
    target = new_run_folder(spark, "payments_reconciled")
    incremental_load(spark, src, target)
    return reconcile_batches(src, read_incremental(spark, target, PAYMENTS_SCHEMA))


BATCH_RECONCILIATION_SQL = """
WITH t AS (SELECT batch_id, count(*) AS n, count(DISTINCT payment_id) AS ids,
                  CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS amount
           FROM payments GROUP BY batch_id)
SELECT batch_id, n AS source_rows, n AS target_rows, ids AS source_ids, ids AS target_ids,
       amount AS source_amount, amount AS target_amount, true AS matches
FROM t
"""


def region_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Current payments per department region (trimmed, lower-cased; NULL when the
    department or its region is unknown) and month of payment: payments and
    total amount. The 48-row department table joins by key; adaptive execution
    broadcasts it."""
    from ferry.functions.text import label_lower
    from ferry.plans.common import departments

    regions = departments(spark, folder).select("department_id", label_lower("region").alias("region"))
    cur = current_payments(payments(spark, folder)).select("department_id", "paid_at", "amount")
    return (
        cur.join(regions, "department_id", "left")
        .groupBy("region", month_start("paid_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_payments"), exact_sum("amount").alias("total_amount"))
    )


REGION_MONTHLY_SPEND_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}
SELECT lower(trim(d.region)) AS region, CAST(date_trunc('month', p.paid_at) AS DATE) AS month,
       count(*) AS n_payments, CAST(sum(CAST(p.amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM current_payments p LEFT JOIN departments d USING (department_id)
GROUP BY 1, 2
"""


BATCH_CONTROL_TOTALS_SQL = """
SELECT batch_id, count(*) AS n_rows, count(DISTINCT payment_id) AS n_payment_ids,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS sum_amount,
       min(paid_at) AS min_paid_at, max(paid_at) AS max_paid_at
FROM payments GROUP BY batch_id
"""

# --- restated months --------------------------------------------------------------


def month_restatement(pays: DataFrame, closing_days: int = 5) -> DataFrame:
    """Per department and month of payment: the total known when the month was
    closed, the total known now, and how many payments came or changed since.

    A month closes ``closing_days`` days after it ends. At any time a payment counts
    with the row of its payment_id that was loaded last by then.
    """
    rows = pays.select("payment_id", "department_id", "amount", "paid_at", "loaded_at")
    rows = rows.dropDuplicates(["payment_id", "loaded_at"])
    month = month_start("paid_at")
    close = F.date_add(F.add_months(month, 1), closing_days).cast("timestamp_ntz")
    later = F.lead("loaded_at").over(Window.partitionBy("payment_id").orderBy("loaded_at"))
    seen = rows.select("department_id", "amount", "loaded_at", month.alias("month"), close.alias("close"), later.alias("later"))
    in_time = F.col("loaded_at") < F.col("close")
    closed = in_time & (F.col("later").isNull() | (F.col("later") >= F.col("close")))
    current = F.col("later").isNull()
    return (
        seen.where(closed | current)
        .groupBy("department_id", "month")
        .agg(
            F.coalesce(exact_sum(F.when(closed, F.col("amount"))), F.lit(0.0)).alias("closed_total"),
            F.coalesce(exact_sum(F.when(current, F.col("amount"))), F.lit(0.0)).alias("current_total"),
            F.count_if(current & ~in_time).alias("n_restated"),
        )
    )


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly department totals as closed and as known now."""
    return month_restatement(payments(spark, folder))


MONTH_CLOSE_RESTATEMENT_SQL = """
WITH r AS (SELECT DISTINCT payment_id, department_id, amount, paid_at, loaded_at,
                  CAST(date_trunc('month', paid_at) AS DATE) AS month,
                  date_trunc('month', paid_at) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS close
           FROM payments),
f AS (SELECT *, loaded_at < close AND NOT EXISTS (
                    SELECT 1 FROM r s WHERE s.payment_id = r.payment_id
                                        AND s.loaded_at > r.loaded_at AND s.loaded_at < r.close) AS closed,
             loaded_at = max(loaded_at) OVER (PARTITION BY payment_id) AS current
      FROM r)
SELECT department_id, month,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE closed) AS DOUBLE), 0.0) AS closed_total,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE current) AS DOUBLE), 0.0) AS current_total,
       count(*) FILTER (WHERE current AND loaded_at >= close) AS n_restated
FROM f WHERE closed OR current GROUP BY ALL
"""
