"""ferry: batch and streaming ETL on Spark DataFrames.

Tables move from sources (Parquet folders, CSV folders, JDBC databases) through
composable DataFrame -> DataFrame steps into sinks. Spark plans and runs all of
the work; the package only declares it.

Subpackages
-----------
sources    readers for Parquet tables, CSV folders and JDBC relations
sinks      writers for tables, CSV folders and JDBC tables
functions  column expressions shared by the steps (normalisation, types, CSV fields)
operators  whole-table steps: column edits, filters, dedup, grouping, joins,
           partitioning, tree walks, sketches, ordered running values
plans      the jobs built from those steps over the HR and payroll tables
streaming  Structured Streaming versions of the ingest and merge jobs
"""

__version__ = "0.1.0"
