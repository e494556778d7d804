"""Payments in a star schema: a fact table that refers to dimensions by lasting keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators.ordered import number_in_order
from ferry.plans.common import current_employees, departments, employees, payments
from ferry.plans.loads import merge_batches, merge_commits, read_merged
from ferry.session import new_run_folder, path_exists
from ferry.sinks.tables import write_table

FACTS = T.StructType([
    T.StructField("payment_id", T.LongType()), T.StructField("employee_key", T.LongType()),
    T.StructField("department_key", T.LongType()), T.StructField("employee_known", T.BooleanType()),
    T.StructField("department_known", T.BooleanType()), T.StructField("paid_at", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
])
_MERGED = T.StructType([
    *FACTS.fields, T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())])


@dataclass(frozen=True)
class StarSchema:
    """Tables below one folder: facts, and for each dimension its keys and its rows.

    Ids get keys in the order in which batches bring them, then by size, and keep them for
    ever. Keys are written in numbered runs, like the versions of the facts, and count only
    once the facts of their run are recorded: a run that stopped is simply done again.
    """

    path: str

    def keys(self, spark: SparkSession, name: str, before: int) -> DataFrame:
        """(id, key) of a dimension as known before a run."""
        schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("key", T.LongType())])
        folders = [f"{self.path}/{name}_keys/run={run}" for run in range(before)]
        found = [folder for folder in folders if path_exists(spark, folder)]
        return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)

    def _extend(self, arrived: DataFrame, name: str, run: int) -> None:
        """Give keys to the ids that no earlier run held."""
        known = self.keys(arrived.sparkSession, name, run)
        first = arrived.select(F.col(f"{name}_id").cast("long").alias("id"), "batch_id").where("id IS NOT NULL")
        fresh = first.groupBy("id").agg(F.min("batch_id").alias("batch_id")).join(known, "id", "left_anti")
        top = known.agg(F.coalesce(F.max("key"), F.lit(0))).first()[0]
        numbered = number_in_order(fresh, ["batch_id", "id"], "key")
        write_table(numbered.select("id", (F.col("key") + top).alias("key")), f"{self.path}/{name}_keys/run={run}", "overwrite")

    def load(self, rows: DataFrame, sources: dict[str, DataFrame], max_batches: int | None = None) -> int:
        """Load the next payment batches; returns how many. ``sources`` has the tables that
        describe the ids of each dimension, named by it."""
        spark, facts = rows.sparkSession, f"{self.path}/facts"
        version, done = merge_commits(spark, facts).agg(F.max("version"), F.max("batch_id")).first()
        pending = rows if done is None else rows.where(F.col("batch_id") > done)
        batches = pending.select("batch_id").distinct().orderBy("batch_id")
        upto = (batches if max_batches is None else batches.limit(max_batches)).agg(F.max("batch_id")).first()[0]
        if upto is None:
            return 0
        run, arrived = 0 if version is None else version + 1, pending.where(F.col("batch_id") <= upto)
        keyed = arrived
        for name, source in sources.items():
            self._extend(arrived, name, run)
            known = source.select(F.col(f"{name}_id").cast("long").alias("known")).distinct()
            keys = self.keys(spark, name, run + 1).join(known, F.col("id") == F.col("known"), "left").select(
                F.col("id").alias(f"{name}_id"), F.col("key").alias(f"{name}_key"), F.col("known").isNotNull().alias(f"{name}_known"))
            keyed = keyed.join(keys, f"{name}_id", "left").na.fill({f"{name}_key": 0, f"{name}_known": False})
        return merge_batches(spark, keyed.select(*_MERGED.fieldNames()), facts)

    def write_dimension(self, name: str, source: DataFrame) -> str:
        """Write one row for each key, with the columns of ``source`` (one row for each id):
        all NULL for ids that it lacks and for key 0, which stands for no id. Returns the path."""
        spark = source.sparkSession
        version = merge_commits(spark, f"{self.path}/facts").agg(F.max("version")).first()[0]
        keys = self.keys(spark, name, 0 if version is None else version + 1)
        keys = keys.unionByName(spark.createDataFrame([(None, 0)], keys.schema)).toDF("source_id", f"{name}_key")
        path = new_run_folder(spark, f"{name}_dimension")
        write_table(keys.join(source, keys["source_id"] == source[f"{name}_id"], "left"), path)
        return path

    def facts(self, spark: SparkSession) -> DataFrame:
        return read_merged(spark, f"{self.path}/facts", _MERGED).select(*FACTS.fieldNames())


def star_schema_load(spark: SparkSession, folder: str, batches_per_run: int = 512) -> DataFrame:
    """Load all payments in runs of ``batches_per_run``, write both dimensions, return the
    fact table."""
    star, rows = StarSchema(new_run_folder(spark, "star")), payments(spark, folder)
    sources = {"employee": current_employees(employees(spark, folder)), "department": departments(spark, folder)}
    while star.load(rows, sources, batches_per_run):
        pass
    for name, source in sources.items():
        star.write_dimension(name, source)
    return star.facts(spark)


_KEYS_SQL = """{name}_keys AS (SELECT {name}_id, row_number() OVER (ORDER BY min(batch_id), {name}_id) AS {name}_key,
  {name}_id IN (SELECT {name}_id FROM {name}s) AS {name}_known FROM payments WHERE {name}_id IS NOT NULL GROUP BY {name}_id)"""
STAR_SCHEMA_LOAD_SQL = f"""
WITH {", ".join(_KEYS_SQL.format(name=name) for name in ("employee", "department"))}
SELECT payment_id, coalesce(employee_key, 0) AS employee_key, coalesce(department_key, 0) AS department_key,
       coalesce(employee_known, false) AS employee_known, coalesce(department_known, false) AS department_known, paid_at, amount
FROM payments LEFT JOIN employee_keys USING (employee_id) LEFT JOIN department_keys USING (department_id)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
"""
