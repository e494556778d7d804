"""The employee change feed as a stream, merged into the current employee table
micro-batch by micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.plans.changes import STATE_SCHEMA, apply_changes, last_changes
from ferry.streaming.epochs import commit_epoch, last_commit, write_epoch

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("base_epoch", T.LongType()), T.StructField("last_change_id", T.LongType())]
)
_START = -1


class ChangeMerge:
    """Merge micro-batches of changes into the current employee table.

    A micro-batch only writes its own changes: each employee's last one, of those with
    a change_id above all earlier ones, so a change delivered again is applied once.
    The table is the last full version with these deltas applied, which every
    ``compact_every`` micro-batches is written as the next full version. Replaying a
    micro-batch after a restart rewrites the same delta.
    """

    def __init__(self, root: str, compact_every: int = 16):
        self.root, self.compact_every = root, compact_every

    def start(self, initial: DataFrame) -> None:
        """Write the starting table (version -1) unless a run already did."""
        spark = initial.sparkSession
        epoch, _ = last_commit(spark, self.root, _START + 1, _COMMIT_SCHEMA)
        if epoch is None:
            write_epoch(initial.select(*STATE_SCHEMA.fieldNames()), self.root, "state", _START)
            commit_epoch(spark, self.root, _START, {"base_epoch": _START, "last_change_id": None}, _COMMIT_SCHEMA)

    def __call__(self, micro: DataFrame, epoch_id: int) -> None:
        spark = micro.sparkSession
        _, last = last_commit(spark, self.root, epoch_id, _COMMIT_SCHEMA)
        base, applied = last["base_epoch"], last["last_change_id"]
        fresh = micro if applied is None else micro.where(F.col("change_id") > applied)
        write_epoch(last_changes(fresh), self.root, "changes", epoch_id)
        top = fresh.agg(F.max("change_id")).first()[0]
        if epoch_id - base >= self.compact_every:
            write_epoch(self._table(spark, base, epoch_id), self.root, "state", epoch_id)
            base = epoch_id
        done = {"base_epoch": base, "last_change_id": applied if top is None else top}
        commit_epoch(spark, self.root, epoch_id, done, _COMMIT_SCHEMA)

    def _table(self, spark: SparkSession, base: int, upto: int) -> DataFrame:
        """The full version ``base`` with the changes of later micro-batches applied."""
        state = spark.read.schema(STATE_SCHEMA).parquet(f"{self.root}/state/epoch={base}")
        if upto == base:
            return state
        changes = spark.read.parquet(f"{self.root}/changes")
        return apply_changes(state, changes.where((F.col("epoch") > base) & (F.col("epoch") <= upto)))

    def current(self, spark: SparkSession) -> DataFrame:
        epoch, last = last_commit(spark, self.root, 1 << 62, _COMMIT_SCHEMA)
        return self._table(spark, last["base_epoch"], epoch)


def change_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int = 16) -> DataFrame:
    """A stream of change-feed Parquet files arriving in ``landing`` in commit order."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def merge_change_stream(stream: DataFrame, initial: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Merge the whole change stream into ``initial`` and return the final table."""
    job = ChangeMerge(root)
    job.start(initial)
    q = stream.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return job.current(stream.sparkSession)
