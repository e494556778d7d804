"""Loading jobs: copies, masked copies, incremental and merged loads, fan-out and
fan-in, partitioned and CSV exports, routing to quarantine, JDBC transfers.

Targets are Parquet table folders (or JDBC tables where named so). Every job
returns its target read back, which is what a reader of the target would see.
"""

from __future__ import annotations

import logging
import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.pseudonyms import pseudonym
from ferry.operators.columns import null_columns
from ferry.operators.dedup import latest_per_key
from ferry.operators.filters import filter_equals
from ferry.operators.joins import union_all
from ferry.plans.common import (
    DEPARTMENTS_SCHEMA,
    EMPLOYEES_SCHEMA,
    PAYMENTS_SCHEMA,
    employees,
    payments,
)
from ferry.session import new_run_folder, path_exists
from ferry.sinks.csv import write_csv
from ferry.sinks.guards import refuse_same_location, refuse_same_table
from ferry.sinks.jdbc import write_jdbc
from ferry.sinks.tables import fan_out, write_table
from ferry.sources.csv import read_csv_exact
from ferry.sources.jdbc import read_jdbc_mapped, read_jdbc_query, read_jdbc_table
from ferry.sources.parquet import table_path


logger = logging.getLogger(__name__)


def write_and_read_back(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Overwrite a fresh table folder named for ``label`` with ``df`` and return the
    table read back."""
    path = new_run_folder(spark, label)
    write_table(df, path, "overwrite")
    return spark.read.parquet(path)


# --- copies ----------------------------------------------------------------------


def copy_table(spark: SparkSession, source_path: str, target_path: str, schema: T.StructType | None = None) -> DataFrame:
    """Copy a table folder unchanged into a target folder, replacing its contents;
    return the target read back. A target that is the source is refused before
    anything is read or written."""
    refuse_same_location(source_path, target_path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    write_table(reader.parquet(source_path), target_path, "overwrite")
    return spark.read.parquet(target_path)


def masked_copy(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    mask: Sequence[str],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Copy a table with the ``mask`` columns blanked to NULL (type and position
    kept), replacing the target; return the target read back."""
    refuse_same_location(source_path, target_path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    write_table(null_columns(reader.parquet(source_path), mask), target_path, "overwrite")
    return spark.read.parquet(target_path)


def copy_payments_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """The payments table copied unchanged into a warehouse table."""
    target = new_run_folder(spark, "payments_copy")
    return copy_table(spark, table_path(folder, "payments"), target, PAYMENTS_SCHEMA)


def masked_employee_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Employees copied into a warehouse table with description blanked."""
    target = new_run_folder(spark, "employees_masked")
    return masked_copy(spark, table_path(folder, "employees"), target, ["description"], EMPLOYEES_SCHEMA)


COPY_PAYMENTS_TO_TARGET_SQL = "SELECT * FROM payments"

MASKED_EMPLOYEE_COPY_SQL = """
SELECT employee_id, first_name, last_name, email, department_id, manager_id, salary, hired_on,
       status, updated_at, CAST(NULL AS VARCHAR) AS description
FROM employees
"""

#: Columns with personal text in the tables that hold people.
PERSONAL_TEXT = ("first_name", "last_name", "email", "description")


def pseudonymised_copies(
    spark: SparkSession, folder: str, target_path: str, key: bytes
) -> tuple[DataFrame, DataFrame]:
    """Copy payments and employees for a test system: ids of people become pseudonyms
    that are the same in both copies, and personal text is blanked.

    The copies go to ``<target>/payments`` and ``<target>/employees`` and are returned
    as read back.
    """
    pays = null_columns(payments(spark, folder), ["description"])
    pays = pays.withColumn("employee_id", pseudonym("employee_id", key)).withColumnRenamed("employee_id", "payee")
    staff = null_columns(employees(spark, folder), PERSONAL_TEXT)
    staff = staff.withColumns({c: pseudonym(c, key) for c in ("employee_id", "manager_id")})
    copies = []
    for name, copy in (("payments", pays), ("employees", staff)):
        write_table(copy, f"{target_path}/{name}", "overwrite")
        copies.append(spark.read.schema(copy.schema).parquet(f"{target_path}/{name}"))
    return copies[0], copies[1]


def pseudonymised_copy(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """The payments copy for a test system; without a ``key``, a new one is drawn and
    thrown away, so nobody can undo the pseudonyms."""
    target = new_run_folder(spark, "pseudonymised")
    return pseudonymised_copies(spark, folder, target, key or secrets.token_bytes(32))[0]


# --- job sequences ------------------------------------------------------------------


@dataclass
class Job:
    """One configured job: a name, a callable returning its target read back,
    and the callable's own keyword arguments."""

    name: str
    run: Callable[..., DataFrame]
    params: dict = field(default_factory=dict)


JOB_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def run_jobs(spark: SparkSession, jobs: Sequence[Job]) -> DataFrame:
    """Run jobs one at a time in list order and report each started job.

    A failing job stops the run: later jobs do not start and earlier writes stay.
    rows_written is the row count of the job's target read back.
    """
    report = []
    for seq, job in enumerate(jobs, start=1):
        try:
            written = job.run(spark, **job.params).count()
        except Exception as error:
            # The type only: messages can hold connection strings.
            logger.error("job %s failed with %s", job.name, type(error).__name__)
            report.append((seq, job.name, "failed", None))
            break
        report.append((seq, job.name, "succeeded", written))
    return spark.createDataFrame(report, JOB_REPORT_SCHEMA)


def run_job_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """The plain payments copy, then the masked employees copy."""
    jobs = [
        Job("copy_payments_to_target", copy_payments_to_target, {"folder": folder}),
        Job("masked_employee_copy", masked_employee_copy, {"folder": folder}),
    ]
    return run_jobs(spark, jobs)


RUN_JOB_SEQUENCE_SQL = """
SELECT 1 AS seq, 'copy_payments_to_target' AS job_name, 'succeeded' AS status,
       (SELECT count(*) FROM payments) AS rows_written
UNION ALL
SELECT 2, 'masked_employee_copy', 'succeeded', (SELECT count(*) FROM employees)
"""

# --- incremental loads by batch ------------------------------------------------------


_RUN_SCHEMA = T.StructType([T.StructField("start_batch", T.LongType()), T.StructField("batch_id", T.LongType())])


def committed_batches(spark: SparkSession, target_path: str) -> DataFrame:
    """(start_batch, batch_id) of every committed batch: the run that loaded it, named
    by its first batch, and the batch."""
    commits = f"{target_path}/_commits"
    if not path_exists(spark, commits):
        return spark.createDataFrame([], _RUN_SCHEMA)
    return spark.read.schema(_RUN_SCHEMA).parquet(commits)


def incremental_run_path(target_path: str, start_batch: int) -> str:
    """The folder holding the rows of the run that starts at ``start_batch``."""
    return f"{target_path}/data/from={int(start_batch)}"


def incremental_load(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    batch_col: str = "batch_id",
    max_batches: int | None = None,
) -> int:
    """Append the batches above the target's highest committed batch, in order;
    return how many batches this run committed.

    A run is the unit of restart. It writes its batches to one folder named by its
    first batch, in overwrite mode, and then records each of them in one file of
    ``<target>/_commits``. The first pending batch follows from the committed
    record alone, so a run that stopped before recording left a folder of the
    same name, which the next run replaces: a batch is never doubled. Readers see
    only recorded runs (:func:`read_incremental`).
    """
    done = committed_batches(spark, target_path).agg(F.max("batch_id")).first()[0]
    pending = source if done is None else source.where(F.col(batch_col) > F.lit(done))
    ids = pending.select(batch_col).distinct()
    if max_batches is not None:
        chosen = [r[0] for r in ids.orderBy(batch_col).limit(int(max_batches)).collect()]
        if not chosen:
            return 0
        start, upto, n = min(chosen), max(chosen), len(chosen)
    else:
        start, upto, n = ids.select(F.min(batch_col), F.max(batch_col), F.count(F.lit(1))).first()
        if upto is None:
            return 0
    rows = pending.where(F.col(batch_col) <= F.lit(upto))
    write_table(rows, incremental_run_path(target_path, start), "overwrite")
    loaded = ids.where(F.col(batch_col) <= F.lit(upto))
    record = loaded.select(F.lit(int(start)).alias("start_batch"), F.col(batch_col).cast("long").alias("batch_id"))
    write_table(record.coalesce(1), f"{target_path}/_commits", "append")
    return n


def read_incremental(
    spark: SparkSession, target_path: str, schema: T.StructType, batch_col: str = "batch_id"
) -> DataFrame:
    """The rows of the recorded runs of an incremental target, columns in
    ``schema`` order."""
    if not path_exists(spark, f"{target_path}/data"):
        return spark.createDataFrame([], schema)
    with_run = T.StructType([*schema.fields, T.StructField("from", T.LongType())])
    runs = committed_batches(spark, target_path).select(F.col("start_batch").alias("from")).distinct()
    rows = spark.read.schema(with_run).parquet(f"{target_path}/data")
    return rows.join(runs, "from", "left_semi").select(*schema.fieldNames())


def incremental_batch_load(spark: SparkSession, folder: str, batches_per_run: int = 512) -> DataFrame:
    """Load payments batch by batch in runs of ``batches_per_run`` until nothing
    is left, then once more with nothing to do; return the target."""
    target = new_run_folder(spark, "payments_incremental")
    src = payments(spark, folder)
    while incremental_load(spark, src, target, max_batches=batches_per_run):
        pass
    return read_incremental(spark, target, PAYMENTS_SCHEMA)


INCREMENTAL_BATCH_LOAD_SQL = "SELECT * FROM payments"

# --- merges keyed by payment_id ------------------------------------------------------


_MERGE_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("version", "batch_id", "id_range")]
)

#: Keys of one range of a merged target; a run rewrites only the ranges it touches.
KEYS_PER_RANGE = 1 << 20


def merge_commits(spark: SparkSession, target_path: str) -> DataFrame:
    """(version, batch_id, id_range): for each run the ranges that it rewrote and the
    last batch merged by then."""
    path = f"{target_path}/_versions"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _MERGE_SCHEMA)
    return spark.read.schema(_MERGE_SCHEMA).parquet(path)


#: How Spark names the folder of rows without a key.
_NO_KEY = "__HIVE_DEFAULT_PARTITION__"


def merged_folders(spark: SparkSession, target_path: str, ranges: DataFrame | None = None) -> list[str]:
    """The folder of each key range in its latest committed version, of all ranges or of
    those in column ``id_range`` of ``ranges``. There is one for every ``keys_per_range``
    keys, so the list is short."""
    latest = merge_commits(spark, target_path).groupBy("id_range").agg(F.max("version").alias("version"))
    if ranges is not None:
        wanted = ranges.select(F.col("id_range").alias("wanted")).distinct()
        latest = latest.join(wanted, latest["id_range"].eqNullSafe(wanted["wanted"]), "left_semi")
    return [
        f"{target_path}/data/version={version}/id_range={_NO_KEY if id_range is None else id_range}"
        for id_range, version in latest.collect()
    ]


def read_merged(
    spark: SparkSession, target_path: str, schema: T.StructType, ranges: DataFrame | None = None
) -> DataFrame:
    """The rows of a merged target, or those of some of its key ranges. No other files
    are read, and no superseded version."""
    folders = merged_folders(spark, target_path, ranges)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def merge_batches(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    key: str = "payment_id",
    order_col: str = "loaded_at",
    batch_col: str = "batch_id",
    max_batches: int | None = None,
    replay_from: int | None = None,
    keys_per_range: int = KEYS_PER_RANGE,
) -> int:
    """Upsert the batches after the last merged one into a keyed target.

    Per key the row with the greatest ``order_col`` wins, whether it is already in
    the target or arrives now, which is the result of applying the batches one by
    one in order; because that rule is idempotent, applying a batch again
    (``replay_from``) changes nothing. The target is laid out by ranges of the key.
    Each run reads only the ranges that its rows fall into, writes them as a new version
    and then records them in ``<target>/_versions``; an interrupted run leaves the
    previous versions current. Superseded versions stay until the table's owner removes
    them.
    Returns the number of batches merged.
    """
    version, done = merge_commits(spark, target_path).agg(F.max("version"), F.max("batch_id")).first()
    start = done if replay_from is None else replay_from - 1
    pending = source if start is None else source.where(F.col(batch_col) > F.lit(start))
    ids = pending.select(batch_col).distinct()
    if max_batches is not None:
        chosen = [r[0] for r in ids.orderBy(batch_col).limit(int(max_batches)).collect()]
        if not chosen:
            return 0
        upto, n = max(chosen), len(chosen)
    else:
        upto, n = ids.select(F.max(batch_col), F.count(F.lit(1))).first()
        if upto is None:
            return 0
    id_range = F.floor(F.col(key) / keys_per_range).alias("id_range")
    incoming = pending.where(F.col(batch_col) <= F.lit(upto)).select("*", id_range)
    touched = incoming.select("id_range").distinct()
    held = read_merged(spark, target_path, source.schema, touched).select("*", id_range)
    merged = latest_per_key(held.unionByName(incoming), key, order_col)
    new_version = 0 if version is None else version + 1
    write_table(merged, f"{target_path}/data/version={new_version}", "overwrite", partition_by=["id_range"])
    last = upto if done is None else max(int(done), int(upto))
    record = touched.select(F.lit(new_version).alias("version"), F.lit(last).alias("batch_id"), "id_range")
    write_table(record.select(*[F.col(c).cast("long") for c in record.columns]).coalesce(1), f"{target_path}/_versions", "append")
    return n


def merge_payment_batches(spark: SparkSession, folder: str, batches_per_run: int = 512) -> DataFrame:
    """Merge payments into a target keyed by payment_id, batches in ascending
    order in runs of ``batches_per_run``; return the final target."""
    target = new_run_folder(spark, "payments_merged")
    src = payments(spark, folder)
    while merge_batches(spark, src, target, max_batches=batches_per_run):
        pass
    return read_merged(spark, target, PAYMENTS_SCHEMA)


MERGE_PAYMENT_BATCHES_SQL = """
SELECT * FROM payments
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
"""

# --- fan-out, fan-in and routing ----------------------------------------------------------


def fan_out_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Refund payments computed once and written to a CSV folder and a table;
    both sinks read back, tagged with ``sink``."""
    refunds = filter_equals(payments(spark, folder), {"kind": "refund"})
    csv_path = new_run_folder(spark, "refunds_csv")
    table = new_run_folder(spark, "refunds_table")
    fan_out(
        refunds,
        [
            lambda df: write_csv(df, csv_path, "overwrite"),
            lambda df: write_table(df, table, "overwrite"),
        ],
    )
    back_csv = read_csv_exact(spark, csv_path, PAYMENTS_SCHEMA).withColumn("sink", F.lit("csv"))
    back_table = spark.read.parquet(table).withColumn("sink", F.lit("table"))
    return union_all([back_csv, back_table])


FAN_OUT_REFUNDS_SQL = """
SELECT *, 'csv' AS sink FROM payments WHERE kind = 'refund'
UNION ALL
SELECT *, 'table' AS sink FROM payments WHERE kind = 'refund'
"""


def append_all(spark: SparkSession, extracts: Sequence[DataFrame], target_path: str, schema: T.StructType) -> DataFrame:
    """Append each extract, in order, to a target that starts empty; return the
    target read back (a bag union: rows in two extracts appear twice)."""
    write_table(spark.createDataFrame([], schema), target_path, "overwrite")
    for extract in extracts:
        write_table(extract.select(*schema.fieldNames()), target_path, "append")
    return spark.read.schema(schema).parquet(target_path)


def fan_in_append(spark: SparkSession, folder: str) -> DataFrame:
    """Bonus payments, then department 7's payments, appended to one table."""
    src = payments(spark, folder)
    extracts = [filter_equals(src, {"kind": "bonus"}), filter_equals(src, {"department_id": 7})]
    return append_all(spark, extracts, new_run_folder(spark, "fan_in"), PAYMENTS_SCHEMA)


FAN_IN_APPEND_SQL = """
SELECT * FROM payments WHERE kind = 'bonus'
UNION ALL
SELECT * FROM payments WHERE department_id = 7
"""

#: Columns that the target requires to be non-NULL.
REQUIRED_PAYMENT_COLUMNS = ["employee_id", "department_id", "amount"]


def route_not_null(
    spark: SparkSession,
    df: DataFrame,
    required: Sequence[str],
    path: str,
) -> tuple[DataFrame, DataFrame]:
    """Send rows missing any ``required`` value to a quarantine table and the rest
    to the target table, in one pass.

    The tables are the folders ``destination=target`` and ``destination=quarantine``
    of ``<path>/tables``. Returns both read back with their ``destination``, and the
    row count of each, which is also written to ``<path>/row_counts``."""
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    routed = df.withColumn("destination", F.when(missing, "quarantine").otherwise("target"))
    routed.write.mode("overwrite").partitionBy("destination").parquet(f"{path}/tables")
    back = spark.read.schema(routed.schema).parquet(f"{path}/tables")
    write_table(back.groupBy("destination").agg(F.count(F.lit(1)).alias("n_rows")), f"{path}/row_counts", "overwrite")
    return back, spark.read.parquet(f"{path}/row_counts")


def validate_payments_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Payments routed to the target or to quarantine by the target's NOT NULL
    columns, both tables read back."""
    out, _ = route_not_null(
        spark,
        payments(spark, folder),
        REQUIRED_PAYMENT_COLUMNS,
        new_run_folder(spark, "payments_routed"),
    )
    return out


VALIDATE_PAYMENTS_NOT_NULL_SQL = """
SELECT *, CASE WHEN employee_id IS NULL OR department_id IS NULL OR amount IS NULL
               THEN 'quarantine' ELSE 'target' END AS destination
FROM payments
"""

# --- exports -----------------------------------------------------------------------


def partitioned_export(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "overwrite") -> None:
    """Write a table folder laid out by partition values (NULL gets its own
    folder), so readers that filter on them list only matching folders."""
    write_table(df, path, mode, partition_by=list(partition_cols))


def partitioned_folder_export(spark: SparkSession, folder: str) -> DataFrame:
    """Payments written by paid month (YYYY-MM) and department; the folder read
    back with the partition columns restored."""
    out = payments(spark, folder).withColumn("paid_month", F.date_format("paid_at", "yyyy-MM"))
    path = new_run_folder(spark, "payments_by_month")
    partitioned_export(out, path, ["paid_month", "department_id"])
    schema = T.StructType(PAYMENTS_SCHEMA.fields + [T.StructField("paid_month", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


PARTITIONED_FOLDER_EXPORT_SQL = "SELECT *, strftime(paid_at, '%Y-%m') AS paid_month FROM payments"


def export_csv(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType, mode: str = "error") -> DataFrame:
    """Write ``df`` as a CSV folder with a header in the exact dialect, honouring
    ``mode``, and return the folder read back with ``schema``."""
    write_csv(df, path, mode)
    return read_csv_exact(spark, path, schema)


def payments_csv_export(spark: SparkSession, folder: str, mode: str = "error") -> DataFrame:
    """Payments exported to a fresh CSV folder and read back."""
    return export_csv(spark, payments(spark, folder), new_run_folder(spark, "payments_csv"), PAYMENTS_SCHEMA, mode)


PAYMENTS_CSV_EXPORT_SQL = "SELECT * FROM payments"

# --- JDBC transfers ----------------------------------------------------------------


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order with its types (databases may widen or
    narrow types on the way in)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


#: Source -> target column names for the department scan.
DEPARTMENT_COLUMN_MAP = {"department_id": "id", "name": "department_name"}


def mapped_department_scan(spark: SparkSession, url: str, table_name: str, **options: object) -> DataFrame:
    """Departments read from a database table with department_id -> id and
    name -> department_name renamed in place, other columns kept."""
    mapped = read_jdbc_mapped(spark, url, table_name, DEPARTMENT_COLUMN_MAP, **options)
    names = [DEPARTMENT_COLUMN_MAP.get(f.name, f.name) for f in DEPARTMENTS_SCHEMA.fields]
    return mapped.select(
        *[F.col(n).cast(f.dataType).alias(n) for n, f in zip(names, DEPARTMENTS_SCHEMA.fields)]
    )


MAPPED_DEPARTMENT_SCAN_SQL = """
SELECT department_id AS id, name AS department_name, parent_id, cost_center, region,
       created_at, description
FROM departments
"""


def source_query_counts(spark: SparkSession, url: str, sql_query: str, **options: object) -> DataFrame:
    """Payment row counts per payee computed by the source database: ``sql_query``
    is sent unchanged and must return (employee_id, n)."""
    counts = read_jdbc_query(spark, url, sql_query, **options)
    return counts.select(F.col("employee_id").cast("bigint"), F.col("n").cast("bigint"))


SOURCE_QUERY_EXTRACT_SQL = "SELECT employee_id, count(*) AS n FROM payments GROUP BY employee_id"


def partitioned_extract(
    spark: SparkSession,
    url: str,
    table_name: str,
    target_path: str,
    lower: int,
    upper: int,
    slices: int,
    **options: object,
) -> DataFrame:
    """Read (payment_id, amount) from a database table in ``slices`` parallel range
    reads of payment_id, load them into a target table and return it read back.
    The bounds only split the range: rows outside them are read too."""
    src = read_jdbc_table(
        spark,
        url,
        table_name,
        partitionColumn="payment_id",
        lowerBound=lower,
        upperBound=upper,
        numPartitions=slices,
        **options,
    )
    write_table(_conform(src, PAYMENTS_SCHEMA).select("payment_id", "amount"), target_path, "overwrite")
    return spark.read.parquet(target_path)


PARTITIONED_PAYMENT_EXTRACT_SQL = "SELECT payment_id, amount FROM payments"


def copy_database_table(
    spark: SparkSession,
    source: tuple[str, str],
    target_url: str,
    plain: str,
    masked: str,
    mask: Sequence[str] = ("description",),
    options: Mapping[str, object] | None = None,
    **ranges: object,
) -> DataFrame:
    """Copy a database table into two tables of a target database, replacing them: one
    unchanged, one with the ``mask`` columns blanked.

    ``source`` is (url, table name). It is read once, in parallel ranges given by
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``, which
    filter nothing. ``options`` go to every connection. A target that is the source is
    refused before anything is read. Returns both targets read back, named in ``target``.
    """
    for table_name in (plain, masked):
        refuse_same_table(*source, target_url, table_name)
    options = {"preferTimestampNTZ": "true", **(options or {})}
    rows = read_jdbc_table(spark, *source, **options, **ranges)
    fan_out(
        rows,
        [
            lambda df: write_jdbc(df, target_url, plain, "overwrite", **options),
            lambda df: write_jdbc(null_columns(df, mask), target_url, masked, "overwrite", **options),
        ],
    )
    back = [
        read_jdbc_table(spark, target_url, name, **options).select(F.lit(label).alias("target"), "*")
        for label, name in (("plain", plain), ("masked", masked))
    ]
    return union_all([_conform(df, T.StructType([df.schema["target"], *rows.schema.fields])) for df in back])


DATABASE_COPY_SQL = """
SELECT 'plain' AS target, * FROM payments
UNION ALL
SELECT 'masked', * REPLACE (CAST(NULL AS VARCHAR) AS description) FROM payments
"""


def import_csv_to_jdbc(
    spark: SparkSession, csv_path: str, schema: T.StructType, url: str, table_name: str, **options: object
) -> DataFrame:
    """Load a CSV export (exact dialect) into a database table with a declared
    schema, replacing the table; return the table read back in that schema."""
    rows = read_csv_exact(spark, csv_path, schema)
    write_jdbc(rows, url, table_name, "overwrite", **options)
    return _conform(read_jdbc_table(spark, url, table_name, preferTimestampNTZ="true", **options), schema)


DEPARTMENTS_CSV_IMPORT_SQL = "SELECT * FROM departments"

