"""Copies of tables that are brought up to date by comparing checksums, for sources that
neither tell what changed nor mark deleted rows."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.columns import _q
from ferry.plans.common import PAYMENT_COLUMNS, payments
from ferry.plans.loads import KEYS_PER_RANGE
from ferry.session import new_run_folder, path_exists
from ferry.sinks.tables import write_table

_SUMS = ("n_rows", "high", "low")


@dataclass(frozen=True)
class CheckedCopy:
    """A copy of a table, filed by ranges of a whole-number key, with a checksum of each.

    A refresh reads the source once to add up its checksums, and not the copy. It then
    copies only the ranges that differ, whether rows were added, changed, repeated or
    deleted. These are written as a new version and recorded last, so an interrupted
    refresh leaves the earlier state. Superseded versions stay until the copy's owner
    removes them.
    """

    path: str
    key: str
    keys_per_range: int = KEYS_PER_RANGE

    def _range(self) -> Column:
        return F.floor(F.col(_q(self.key)) / self.keys_per_range).cast("long")

    def _sums(self, rows: DataFrame) -> DataFrame:
        """Number of rows and sum of their hashes for each range; the two halves of the
        hashes are added up apart, so that no sum overflows."""
        hashed = rows.select(self._range().alias("id_range"), F.xxhash64(*[F.col(_q(c)) for c in sorted(rows.columns)]).alias("h"))
        return hashed.groupBy("id_range").agg(
            F.count("*").alias("n_rows"), F.sum(F.shiftright("h", 32)).alias("high"),
            F.sum(F.col("h").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))

    def ranges(self, spark: SparkSession) -> DataFrame:
        """(id_range, version, folder, n_rows, high, low) of each range as it is now; one without
        rows was deleted."""
        if not path_exists(spark, f"{self.path}/ranges"):
            return spark.createDataFrame([], "id_range long, version long, folder string, n_rows long, high long, low long")
        newest = F.max_by(F.struct("version", "folder", *_SUMS), "version").alias("newest")
        return spark.read.parquet(f"{self.path}/ranges").groupBy("id_range").agg(newest).select("id_range", "newest.*")

    def refresh(self, source: DataFrame) -> int:
        """Make the copy equal to ``source``; return how many ranges differed."""
        spark = source.sparkSession
        held, now = self.ranges(spark).alias("held"), self._sums(source).alias("now")
        both = held.join(now, F.col("held.id_range").eqNullSafe(F.col("now.id_range")), "full_outer")
        differs = F.lit(False)
        for name in _SUMS:
            differs = differs | (F.coalesce(f"held.{name}", F.lit(0)) != F.coalesce(f"now.{name}", F.lit(0)))
        changed = both.where(differs).select(F.coalesce("held.id_range", "now.id_range").alias("differs"))
        version = (self.ranges(spark).agg(F.max("version")).first()[0] or 0) + 1
        # A folder of its own: a refresh that stopped may have left files of this version.
        folder = f"version={version}-{uuid4().hex[:12]}"
        write_table(changed, f"{self.path}/differing/{folder}")
        differing = spark.read.parquet(f"{self.path}/differing/{folder}")
        n = differing.count()
        if n:
            data = f"{self.path}/data/{folder}"
            rows = source.select("*", self._range().alias("id_range"))
            rows = rows.join(differing, rows["id_range"].eqNullSafe(differing["differs"]), "left_semi")
            write_table(rows, data, partition_by=["id_range"])
            # The source may have moved on since its checksums were added up.
            written = self._sums(spark.read.schema(source.schema).parquet(data).select(*[_q(c) for c in source.columns]))
            record = differing.join(written, F.col("differs").eqNullSafe(F.col("id_range")), "left").select(
                F.col("differs").alias("id_range"), F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"),
                *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in _SUMS])
            write_table(record.coalesce(1), f"{self.path}/ranges", "append")
        return n

    def rows(self, spark: SparkSession, schema) -> DataFrame:
        """The copy's rows, with the ``version`` that brought them."""
        current = self.ranges(spark).where("n_rows > 0").select("folder", "id_range").collect()
        if not current:
            return spark.createDataFrame([], schema).withColumn("version", F.lit(0).cast("long"))
        folders = [
            f"{self.path}/data/{r.folder}/id_range={'__HIVE_DEFAULT_PARTITION__' if r.id_range is None else r.id_range}"
            for r in current
        ]
        version = F.regexp_extract(F.col("_metadata.file_path"), r"/version=(\d+)-\w+/id_range=[^/]*/[^/]*$", 1).cast("long")
        return spark.read.schema(schema).parquet(*folders).withColumn("version", version)


#: Until when the copy that is brought up to date was loaded.
COPIED_UNTIL = dt.datetime(2025, 10, 1)


def stale_copy_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a copy of payments, last loaded at the end of September, up to date; return its
    rows and whether the refresh had to copy their range again."""
    source = payments(spark, folder).select(*PAYMENT_COLUMNS)
    copy = CheckedCopy(new_run_folder(spark, "payments_copy"), "payment_id")
    copy.refresh(source.where(F.col("loaded_at") < F.lit(COPIED_UNTIL).cast("timestamp_ntz")))
    before = copy.ranges(spark).agg(F.max("version")).first()[0] or 0
    copy.refresh(source)
    return copy.rows(spark, source.schema).select(*PAYMENT_COLUMNS, (F.col("version") > before).alias("refreshed"))


STALE_COPY_REFRESH_SQL = f"""
SELECT *, max(loaded_at) OVER (PARTITION BY payment_id // {KEYS_PER_RANGE}) >= TIMESTAMP '{COPIED_UNTIL}' AS refreshed
FROM payments
"""
