"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters all documents by a seeded hash into buckets that fit into
a task's memory; the second shuffles each bucket (Fisher-Yates) and writes it. The
buckets one after another are a random order of the corpus, which is cut into
shards whose row counts differ by one at most.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ferry.llm.texts import documents_table, stored
from ferry.session import new_run_folder

SHARDS = 16
SEED = 7_001
#: Bytes of text that a bucket holds on average.
BUCKET_BYTES = 16 << 20
#: Columns that the shards add; input columns of these names are replaced.
ADDED = ("shard", "slot")


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus one; 1 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffled(documents: DataFrame, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(document, position): each row as a struct and its place, gapless from 0, in
    a seeded random order that depends on ids and texts, not on how they are stored.
    """
    total = documents.agg(F.sum(text_bytes())).first()[0] or 0
    buckets = max(1, ceil(total / bucket_bytes))
    scattered = documents.select(
        F.struct(*documents.columns).alias("document"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("key")
    ).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(
        scattered.groupBy("bucket").count()
        .select("bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")),
        "buckets",
    )

    def shuffle(rows: pa.Table) -> pa.Table:
        bucket, first = rows["bucket"][0].as_py(), rows["first"][0].as_py()
        # Rows arrive in any order: sort them first, so that a rerun shuffles alike.
        order = rows["key"].to_numpy().argsort(kind="stable")
        order = np.random.default_rng([seed, bucket]).permutation(order)
        position = pa.array(np.arange(first, first + len(order)))
        return pa.table({"document": rows["document"].take(order), "position": position})

    schema = StructType([scattered.schema["document"], StructField("position", LongType())])
    return scattered.join(firsts, "bucket").groupBy("bucket").applyInArrow(shuffle, schema)


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Write shuffled shards below ``path`` and return them as a table.

    Each ``shard=N`` folder holds Parquet files whose rows are in the order of
    ``slot``, gapless from 0 in every shard. Rows with null ids or texts and
    repeated rows are rows like any other; no rows make no files.
    """
    documents = documents.drop(*ADDED)
    rows = max(1, documents.count())
    placed = shuffled(documents, seed).withColumn(
        # Shard n begins at position n * rows / shards, rounded down.
        "shard", F.expr(f"int((position * {shards} + {shards - 1}) div {rows})")
    ).withColumn("slot", F.expr(f"position - shard * {rows}L div {shards}"))
    ready = placed.select("document.*", "shard", "slot").sortWithinPartitions("shard", "slot")
    ready.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(ready.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as shuffled shards and list what they hold.

    The law of these shards is ``rows``: their row counts differ by one at most.
    Since a new shard moves rows of all others, ``grown_shard`` is null.
    """
    shards = write_shards(documents_table(spark, folder), new_run_folder(spark, "shards"))
    return shards.select(
        "doc_id", text_bytes().alias("size"),
        F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
