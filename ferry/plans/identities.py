"""People recorded under several employee ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.components import component_roots
from ferry.plans.common import employee_changes, employees


def identity_clusters(records: DataFrame) -> DataFrame:
    """(employee_id, person_id, n_ids) of every id in (employee_id, email) records.

    Ids that ever shared an address, directly or through other ids, are one person, named
    by the smallest of them. Case and blanks around an address do not matter. An address
    that very many ids share adds one link for each id, not one for each pair.
    """
    address = F.lower(F.trim("email"))
    held = records.select("employee_id", F.when(address != "", address).alias("email")).distinct()
    named = held.where("email IS NOT NULL AND employee_id IS NOT NULL")
    least = named.groupBy("email").agg(F.min("employee_id").alias("b"))
    roots = component_roots(named.join(least, "email").select(F.col("employee_id").alias("a"), "b"))
    ids = held.select("employee_id").distinct()
    people = ids.join(roots.toDF("employee_id", "root"), "employee_id", "left").select(
        "employee_id", F.coalesce("root", "employee_id").alias("person_id"))
    sizes = people.groupBy(F.col("person_id").alias("person")).agg(F.count("*").alias("n_ids"))
    return people.join(sizes, F.col("person_id").eqNullSafe(F.col("person"))).drop("person")


def person_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """People behind all ids of the employee snapshots and the change feed."""
    tables = [table(spark, folder).select("employee_id", "email") for table in (employees, employee_changes)]
    return identity_clusters(tables[0].unionByName(tables[1]))


PERSON_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE held AS (
  SELECT DISTINCT employee_id, nullif(lower(trim(email)), '') AS email
  FROM (SELECT employee_id, email FROM employees UNION ALL SELECT employee_id, email FROM employee_changes)),
links AS (SELECT DISTINCT a.employee_id AS a, b.employee_id AS b FROM held a JOIN held b USING (email)),
reached AS (SELECT DISTINCT employee_id AS a, employee_id AS b FROM held
            UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
people AS (SELECT a AS employee_id, min(b) AS person_id FROM reached GROUP BY a)
SELECT employee_id, person_id, count(*) OVER (PARTITION BY person_id) AS n_ids FROM people
"""
