"""How many different people were paid lately, from small daily summaries.

A summary of a department's day holds its number of rows and a sketch of its payees.
Sketches unite like the sets they stand for, so any span of days can be answered without
reading the payments again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.plans.common import payments
from ferry.session import new_run_folder
from ferry.sinks.tables import write_table

#: Sketches keep two to this power of payees: exact up to there, then off by 0.8 % as a rule.
SKETCH_BITS = 14
SPAN_DAYS = 28
#: Days after which a payment that arrives is late for its summary.
LATE_AFTER = 1

_SUMMARY = T.StructType([
    T.StructField("department_id", T.IntegerType()), T.StructField("day", T.DateType()),
    T.StructField("n_rows", T.LongType()), T.StructField("payees", T.BinaryType()),
])


def add_summaries(rows: DataFrame, path: str, load: int) -> None:
    """Add payments to the stored summaries of their days, late ones included.

    Each load writes its part of the summaries to a folder of its own, so loading it again
    replaces that part and counts nothing twice.
    """
    daily = rows.groupBy("department_id", F.to_date("paid_at").alias("day")).agg(
        F.count("*").alias("n_rows"), F.theta_sketch_agg("employee_id", SKETCH_BITS).alias("payees"))
    write_table(daily, f"{path}/load={load}", "overwrite")


def distinct_payees(spark: SparkSession, path: str, span: int = SPAN_DAYS) -> DataFrame:
    """(department_id, day, n_rows, approx_payees) over the ``span`` days that end with each
    day, from the stored summaries alone; for all days up to the last one that has any."""
    daily = (
        spark.read.schema(_SUMMARY).parquet(path).groupBy("department_id", "day")
        .agg(F.sum("n_rows").alias("n_rows"), F.theta_union_agg("payees", SKETCH_BITS).alias("payees"))
    )
    last = daily.agg(F.max("day")).first()[0]
    ends = F.sequence("day", F.least(F.date_add("day", span - 1), F.lit(last)))
    return (
        daily.select("department_id", "n_rows", "payees", F.explode(ends).alias("day"))
        .groupBy("department_id", "day")
        .agg(F.sum("n_rows").alias("n_rows"), F.theta_sketch_estimate(F.theta_union_agg("payees", SKETCH_BITS)).alias("approx_payees"))
    )


def rolling_distinct_payees(spark: SparkSession, folder: str) -> DataFrame:
    """People paid by each department in the last 28 days, for every day. Summaries are
    stored from the payments that arrived in time; the late ones are added afterwards."""
    rows, path = payments(spark, folder), new_run_folder(spark, "daily_payees")
    late = F.coalesce(F.date_diff("loaded_at", "paid_at") > LATE_AFTER, F.lit(False))
    add_summaries(rows.where(~late), path, 0)
    add_summaries(rows.where(late), path, 1)
    return distinct_payees(spark, path)


ROLLING_DISTINCT_PAYEES_SQL = f"""
WITH rows AS (SELECT department_id, CAST(paid_at AS DATE) AS paid, employee_id FROM payments),
days AS (SELECT CAST(unnest(generate_series(min(paid), max(paid), INTERVAL 1 DAY)) AS DATE) AS day FROM rows)
SELECT department_id, day, count(*) AS n_rows, count(DISTINCT employee_id) AS approx_payees
FROM days JOIN rows ON paid > day - {SPAN_DAYS} AND paid <= day GROUP BY ALL
"""
