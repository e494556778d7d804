"""Warehouse tables laid out for their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.plans.common import payments
from ferry.session import new_run_folder
from ferry.sinks.clustered import ROWS_PER_FILE, file_ranges, write_clustered

#: What reports on payments filter by.
PAYMENT_FILTERS = ["employee_id", "department_id", "paid_at"]


def clustered_payment_layout(spark: SparkSession, folder: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write payments so that reports on a payee, a department or a period skip most
    files; return what each file covers."""
    target = new_run_folder(spark, "payments_clustered")
    write_clustered(payments(spark, folder), target, PAYMENT_FILTERS, rows_per_file=rows_per_file)
    return file_ranges(spark.read.parquet(target), PAYMENT_FILTERS)
