"""Settling expense claims with the payments made for them, oldest first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.text import code_upper
from ferry.operators.ordered import max_before, running_total
from ferry.plans.common import CURRENT_PAYMENTS_CTE, current_payments, payments
from ferry.plans.expenses import EXPENSE_DEDUP_BY_ID_SQL, expense_dedup_by_id

#: Cents of one stretch of an employee's money; each stretch is worked on by itself.
STRETCH = 10_000_000
#: Cents beyond any sum.
ENDLESS = 1 << 62


def _laid_out(items: DataFrame, order: list[str], day: Column) -> DataFrame:
    """``start`` and ``end`` in cents: each item's place when an employee's items lie end
    to end, the oldest first."""
    summed = running_total(items, "employee_id", order, "cents", day, "end")
    return summed.withColumn("start", F.col("end") - F.col("cents"))


def settle(claims: DataFrame, paid: DataFrame) -> DataFrame:
    """(employee_id, expense_id, payment_id, amount) of every claim and payment that meet,
    and of what stays open of a claim or unused of a payment, with the other id NULL.

    ``claims`` has employee_id, expense_id, spent_on and cents, ``paid`` has employee_id,
    payment_id, paid_at and cents, all above 0. Claims and payments are laid out along two
    lines of money, and each line goes on after its last item with a rest without an id.
    What overlaps is settled: each item meets the last one of the other line that starts
    before it, so nobody's items are ever compared in pairs.
    """
    lines = [
        _laid_out(claims, ["spent_on", "expense_id"], F.col("spent_on")).select(
            "employee_id", "start", "end", F.lit(0).alias("side"), F.col("expense_id").alias("id")),
        _laid_out(paid, ["paid_at", "payment_id"], F.to_date("paid_at")).select(
            "employee_id", "start", "end", F.lit(1).alias("side"), F.col("payment_id").alias("id")),
    ]
    # Items without a place, for want of a payee or a date, meet nothing.
    items = lines[0].unionByName(lines[1]).where("start IS NOT NULL")
    totals = items.groupBy("employee_id").agg(*(
        F.coalesce(F.max(F.when(F.col("side") == side, F.col("end"))), F.lit(0)).alias(f"total_{side}") for side in (0, 1)))
    rests = totals.select("employee_id", F.posexplode(F.array("total_0", "total_1")).alias("side", "start")).select(
        "employee_id", "start", F.lit(ENDLESS).alias("end"), "side", F.lit(None).cast("long").alias("id"))

    # Dealt out before the items are copied into columns of their own: those need not be sent.
    stretch = F.floor(F.col("start") / STRETCH)
    items = items.unionByName(rests).withColumn("stretch", stretch).repartition("employee_id", "stretch")
    item = F.struct("start", "end", "id")
    items = items.withColumns({
        "place": 2 * F.col("start") + F.col("side"),
        "claim": F.when(F.col("side") == 0, item), "payment": F.when(F.col("side") == 1, item)})
    items = max_before(items, "employee_id", "place", ["claim", "payment"], F.col("stretch"), ["last_claim", "last_payment"])
    other = F.when(F.col("side") == 1, F.col("last_claim")).otherwise(F.col("last_payment"))
    met = items.withColumn("other", other).where("other.end > start")
    met_until = F.least("end", "other.end")  # endless where two rests meet

    def of_side(side: int) -> Column:
        return F.when(F.col("side") == side, F.col("id")).otherwise(F.col("other.id"))

    return met.where(met_until < ENDLESS).select(
        "employee_id", of_side(0).alias("expense_id"), of_side(1).alias("payment_id"),
        ((met_until - F.col("start")).cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias("amount"))


def expense_claim_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Euro claims from the expense files settled with euro expense payments."""
    cents = (F.expr("try_cast(amount AS DECIMAL(18,2))") * 100).cast("long")
    claims = expense_dedup_by_id(spark, folder).where("currency = 'EUR'")
    paid = current_payments(payments(spark, folder)).where(
        (F.col("kind") == "expense") & (code_upper("currency") == "EUR") & F.col("employee_id").isNotNull())
    return settle(*(items.withColumn("cents", cents).where("cents > 0") for items in (claims, paid)))


EXPENSE_CLAIM_SETTLEMENT_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, claims AS ({EXPENSE_DEDUP_BY_ID_SQL}),
c AS (SELECT employee_id, expense_id, e - amount AS s, e FROM (
        SELECT *, sum(amount) OVER (PARTITION BY employee_id ORDER BY spent_on, expense_id) AS e
        FROM claims WHERE currency = 'EUR' AND amount > 0)),
p AS (SELECT employee_id, payment_id, e - a AS s, e FROM (
        SELECT *, sum(a) OVER (PARTITION BY employee_id ORDER BY paid_at, payment_id) AS e
        FROM (SELECT *, TRY_CAST(amount AS DECIMAL(18,2)) AS a FROM current_payments
              WHERE kind = 'expense' AND upper(trim(currency)) = 'EUR' AND employee_id IS NOT NULL AND NOT isnan(amount))
        WHERE a > 0)),
found AS (
  SELECT employee_id, expense_id, payment_id, least(c.e, p.e) - greatest(c.s, p.s) AS amount FROM c JOIN p USING (employee_id)
  UNION ALL
  SELECT employee_id, expense_id, NULL, c.e - greatest(c.s, coalesce(t, 0))
  FROM c LEFT JOIN (SELECT employee_id, max(e) AS t FROM p GROUP BY 1) USING (employee_id)
  UNION ALL
  SELECT employee_id, NULL, payment_id, p.e - greatest(p.s, coalesce(t, 0))
  FROM p LEFT JOIN (SELECT employee_id, max(e) AS t FROM c GROUP BY 1) USING (employee_id))
SELECT employee_id, expense_id, payment_id, CAST(amount AS DECIMAL(18,2)) AS amount FROM found WHERE amount > 0
"""
