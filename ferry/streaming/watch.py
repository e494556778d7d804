"""Payments watched as they arrive: those made soon after the payee's record changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How long after a change a payment is worth a look.
DAYS_AFTER_CHANGE = 7
#: How far rows of either stream may lag behind the newest ones. Later rows are left out.
LATEST_ARRIVAL = "90 days"


def payments_after_changes(
    payments: DataFrame, changes: DataFrame, days: int = DAYS_AFTER_CHANGE, latest: str = LATEST_ARRIVAL, spread: int = 8
) -> DataFrame:
    """Join the stream of payments with the stream of changes to employees: every pair in
    which the payee's record changed at most ``days`` days before the payment.

    Either row may arrive first. Both streams have watermarks, so that Spark forgets rows
    that nothing can join any more. An account that receives a large share of all payments
    is spread over ``spread`` tasks, each of which gets all changes, the smaller stream.
    Times are compared in the session's time zone, which should be UTC.
    """
    paid = payments.select(
        "payment_id", "loaded_at", "employee_id", "amount", F.col("paid_at").cast("timestamp").alias("paid_at"),
        F.pmod(F.xxhash64("payment_id"), F.lit(spread)).cast("int").alias("part"),
    ).withWatermark("paid_at", latest)
    changed = changes.select(
        F.col("employee_id").alias("changed_id"), "change_id", "op", F.col("changed_at").cast("timestamp").alias("changed_at"),
    ).withWatermark("changed_at", latest).select("*", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("changed_part"))
    near = (F.col("changed_at") <= F.col("paid_at")) & (F.col("changed_at") > F.col("paid_at") - F.expr(f"INTERVAL {int(days)} DAYS"))
    same = (F.col("employee_id") == F.col("changed_id")) & (F.col("part") == F.col("changed_part"))
    return paid.join(changed, same & near).select(
        "payment_id", "loaded_at", "employee_id", "amount", F.col("paid_at").cast("timestamp_ntz").alias("paid_at"),
        "change_id", "op", F.col("changed_at").cast("timestamp_ntz").alias("changed_at"))


def last_change_before(pairs: DataFrame) -> DataFrame:
    """For each version of a payment the pair with the last change, rows delivered again
    left out."""
    others = [c for c in pairs.columns if c not in ("payment_id", "loaded_at")]
    last = F.max_by(F.struct(*others), F.struct("changed_at", "change_id")).alias("last")
    return pairs.groupBy("payment_id", "loaded_at").agg(last).select("payment_id", "loaded_at", "last.*")
