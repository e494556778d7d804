"""Payment streams: exactly-once ingest, first-arrival dedup and daily totals
per department under a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators.dedup import first_per_key
from ferry.streaming.epochs import (
    commit_epoch,
    last_commit,
    read_epochs,
    read_history,
    write_epoch,
    write_history,
)


def payment_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int = 64) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing`` (oldest first), at
    most ``files_per_trigger`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def ingest(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append every arriving row to a Parquet table exactly once and stop when no
    input is left. The file sink records each committed micro-batch in the
    target's own log and the source offsets in ``checkpoint``, so a restart
    resumes after the last committed micro-batch and a replayed one is not
    written twice. Readers of ``target`` see only committed files."""
    q = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


class FirstArrivalDedup:
    """Pass on each key's first arrival, micro-batch by micro-batch.

    Within a micro-batch the row with the smallest ``order_col`` per key is the
    candidate; candidates whose key was seen in an earlier micro-batch are dropped
    by an anti-join with the seen-key table. Each micro-batch writes its passed
    rows and its newly seen keys to folders of its own and reads only those of
    earlier ones, so a replay after a restart rewrites exactly the same output and
    never lets a key through twice. Seen keys are filed by ranges of
    ``keys_per_range`` whole numbers, and a micro-batch reads only the ranges that
    it brings keys of, not the whole history. Their folders are merged now and then, so
    that a long stream leaves few of them.
    """

    def __init__(
        self, root: str, key: str = "payment_id", order_col: str = "loaded_at", keys_per_range: int = 1 << 20
    ):
        self.root, self.key, self.order_col, self.keys_per_range = root, key, order_col, keys_per_range

    def __call__(self, micro: DataFrame, epoch_id: int) -> None:
        spark = micro.sparkSession
        first = first_per_key(micro, self.key, self.order_col)
        id_range = F.floor(F.col(self.key) / self.keys_per_range).cast("long").alias("id_range")
        keys = T.StructType([micro.schema[self.key], T.StructField("id_range", T.LongType())])
        if epoch_id:
            ranges = [row.id_range for row in micro.select(id_range).distinct().collect()]
            seen = read_history(spark, self.root, "seen", epoch_id, keys).where(F.col("id_range").isin(ranges))
            first = first.join(seen.select(self.key), self.key, "left_anti")
        write_epoch(first, self.root, "passed", epoch_id)
        passed = spark.read.schema(micro.schema).parquet(f"{self.root}/passed/epoch={epoch_id}")
        write_history(passed.select(self.key, id_range), self.root, "seen", epoch_id, ["id_range"])

    def passed(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return read_epochs(spark, self.root, "passed", schema)


def dedup_stream(stream: DataFrame, root: str, checkpoint: str, key: str = "payment_id",
                 order_col: str = "loaded_at") -> DataFrame:
    """Run :class:`FirstArrivalDedup` over the whole stream; return the passed rows."""
    job = FirstArrivalDedup(root, key, order_col)
    q = stream.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return job.passed(stream.sparkSession, stream.schema)


DAILY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("department_id", T.IntegerType()),
        T.StructField("day", T.DateType()),
        T.StructField("n_payments", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)
LATE_ROWS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("n_late", T.LongType())])
_COMMIT_SCHEMA = T.StructType([T.StructField("max_event_time", T.TimestampNTZType())])


class DailyDepartmentTotals:
    """Daily totals per department by event time (paid_at) with a watermark.

    The watermark for load batch b is the greatest event time of the batches
    before b minus ``delay``; a row is late, and dropped, when its day ends at or
    before it. A micro-batch may hold several load batches: their watermarks are
    derived inside it from the per-batch maxima, so the result does not depend on
    how batches are grouped. Open windows are kept as state between micro-batches;
    a window is emitted once the watermark passes its end, and :meth:`finish`
    emits the rest when the stream is over. Late rows are counted per batch in
    the ``late_rows`` side table.
    """

    def __init__(self, root: str, delay: str = "3 days", ts: str = "paid_at", key: str = "department_id",
                 batch: str = "batch_id", value: str = "amount"):
        self.root, self.delay, self.ts, self.key, self.batch, self.value = root, delay, ts, key, batch, value

    def __call__(self, micro: DataFrame, epoch_id: int) -> None:
        spark = micro.sparkSession
        prev_epoch, prev = last_commit(spark, self.root, epoch_id, _COMMIT_SCHEMA)
        prev_max = prev["max_event_time"] if prev is not None else None
        delay = F.expr(f"INTERVAL {self.delay}")
        # Read once: the watermarks must be known before the first row can be counted.
        needed = micro.select(self.batch, self.key, self.ts, self.value).persist()
        per_batch = needed.groupBy(self.batch).agg(F.max(self.ts).alias("__bmax"))
        # One row per load batch in this micro-batch: a small, bounded table.
        before = Window.orderBy(self.batch).rowsBetween(Window.unboundedPreceding, -1)
        prior = F.max("__bmax").over(before)
        if prev_max is not None:
            prior = F.greatest(prior, F.lit(prev_max))
        marks = per_batch.select(self.batch, (prior - delay).alias("__wm"), "__bmax")
        rows = needed.join(F.broadcast(marks.select(self.batch, "__wm")), self.batch)
        day = F.to_date(self.ts)
        day_end = F.to_timestamp_ntz(F.date_add(day, 1).cast("string"))
        late = F.coalesce(day_end <= F.col("__wm"), F.lit(False))
        tagged = rows.withColumn("__late", late).withColumn("__day", day)
        try:
            write_epoch(
                tagged.where("__late").groupBy(self.batch).agg(F.count(F.lit(1)).alias("n_late")),
                self.root, "late_rows", epoch_id,
            )
            partial = tagged.where(~F.col("__late")).groupBy(self.key, F.col("__day").alias("day")).agg(
                F.count(F.lit(1)).alias("n_payments"), F.sum(self.value).alias("total_amount")
            )
            if prev_epoch is not None:
                partial = partial.unionByName(self._open(spark, prev_epoch))
            merged = partial.groupBy(self.key, "day").agg(
                F.sum("n_payments").alias("n_payments"), F.sum("total_amount").alias("total_amount")
            )
            new_max = marks.agg(F.max("__bmax")).first()[0]
            if prev_max is not None and (new_max is None or prev_max > new_max):
                new_max = prev_max
            final_mark = F.lit(new_max) - delay
            closes = F.to_timestamp_ntz(F.date_add("day", 1).cast("string")) <= final_mark
            merged = merged.withColumn("__final", closes).persist()
            write_epoch(merged.where("__final").drop("__final"), self.root, "emitted", epoch_id)
            write_epoch(merged.where(~F.col("__final")).drop("__final"), self.root, "open", epoch_id)
            merged.unpersist()
        finally:
            needed.unpersist()
        commit_epoch(spark, self.root, epoch_id, {"max_event_time": new_max}, _COMMIT_SCHEMA)

    def _open(self, spark: SparkSession, epoch: int) -> DataFrame:
        return spark.read.schema(DAILY_TOTALS_SCHEMA).parquet(f"{self.root}/open/epoch={epoch}")

    def finish(self, spark: SparkSession) -> None:
        """Emit every window still open when the stream has ended."""
        epoch, _ = last_commit(spark, self.root, 1 << 62, _COMMIT_SCHEMA)
        if epoch is not None:
            self._open(spark, epoch).write.mode("overwrite").parquet(f"{self.root}/emitted/epoch=final")

    def result(self, spark: SparkSession) -> DataFrame:
        return read_epochs(spark, self.root, "emitted", DAILY_TOTALS_SCHEMA)

    def late_rows(self, spark: SparkSession) -> DataFrame:
        return read_epochs(spark, self.root, "late_rows", LATE_ROWS_SCHEMA)


def daily_department_totals(stream: DataFrame, root: str, checkpoint: str, delay: str = "3 days") -> DataFrame:
    """Run the daily totals over the whole stream and return every emitted window."""
    job = DailyDepartmentTotals(root, delay)
    q = stream.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    spark = stream.sparkSession
    job.finish(spark)
    return job.result(spark)

