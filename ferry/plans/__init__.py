"""Jobs over the HR and payroll source tables.

Every job function takes ``(spark, folder)``: ``folder`` holds one Parquet table
per source table (``payments.parquet``, ``employees.parquet``, ...). Jobs that
load a target write it below the session's shared folder and return the target
read back. Modules with a ``*_SQL`` constant state the same result in plain SQL
over those tables; the tests compare the two.
"""
