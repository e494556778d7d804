"""What filters of documents do to each other, for every order in which they may run.

Every document gets a mask of the filters that it fails. The masks are counted for each
part of the table, and a decision diagram over the counts tells for all orders of the
filters what each step removes, and what it would have removed alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ferry.llm.diagrams import all_orders
from ferry.llm.texts import documents_table, per_text, word_pieces

#: The filters, in the order of their bits: too few words, too many repeated words, too
#: many capitals, symbols of code, and a text that a document of smaller id has too.
FILTERS = "ABCDE"
COPY = 1 << 4
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = b"#$%&*|"

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATIONS = bytes(range(0x80, 0xC0))

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long,"
    " unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_filters(raw: bytes) -> int:
    """Mask of the filters that a text fails by itself."""
    count, distinct = 0, set()
    for words in word_pieces(raw):
        count += len(words)
        distinct.update(words)
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    characters = len(raw.translate(None, _CONTINUATIONS))
    failed = (
        count < MIN_WORDS,
        100 * len(distinct) < MIN_DISTINCT_PERCENT * count,
        100 * capitals > MAX_CAPITAL_PERCENT * characters,
        len(raw) != len(raw.translate(None, SYMBOLS)),
    )
    return sum(bit << number for number, bit in enumerate(failed))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents of each part that fail just these filters,
    and how many of them are labelled good and toxic.

    Copies of a text are counted together before any shuffle by text, so a text that very
    many documents share costs no more than others.
    """

    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, part, raw in rows:
            yield doc_id, part or "", failed_filters(raw or b""), sha256(raw or b"").digest()

    judged = per_text(
        documents.select("doc_id", "lang", "text"), "doc_id long, part string, mask int, digest binary", judge,
        ("doc_id", "lang"))
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    marked = judged.join(known, "doc_id", "left").na.fill(False, ["good", "toxic"])

    # A row without doc_id comes after all others and is no smaller than itself.
    alike = ["digest", "mask", "part", "good", "toxic"]
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    copies = marked.groupBy(*alike, "doc_id").agg(F.count("*").alias("n"))
    groups = copies.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("least"))
    first = F.min("least.place").over(Window.partitionBy("digest"))
    split = groups.withColumn("firsts", F.when(F.col("least.place") == first, F.col("least.n")).otherwise(0))
    rows = split.select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct("mask", F.col("firsts").alias("n")),
            F.struct((F.col("mask") + COPY).alias("mask"), (F.col("n") - F.col("firsts")).alias("n")))))

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    return rows.where("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), total(F.col("good")).alias("good"), total(F.col("toxic")).alias("toxic"))


def order_steps(masks: dict[int, tuple[int, int, int]]) -> Iterator[tuple]:
    """Rows of ``STEPS``, without the part, from (all, good, toxic) counts of each mask."""
    orders = list(all_orders(len(FILTERS), masks, 3))
    fails = [sum(counts[0] for mask, counts in masks.items() if mask >> n & 1) for n in range(len(FILTERS))]
    alone = [masks.get(1 << n, (0,))[0] for n in range(len(FILTERS))]
    shapley = [0] * len(FILTERS)
    for _, steps in orders:
        for number, _, removed in steps:
            shapley[number] += removed[0]
    for order, steps in orders:
        name = "".join(FILTERS[number] for number in order)
        for step, (number, kept, (removed, good, toxic)) in enumerate(steps, 1):
            yield name, step, kept[0], removed, fails[number] - removed, alone[number], good, toxic, shapley[number]


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of each order of the filters keeps and removes, for every language.

    ``removed`` documents fail the step's filter and none before it, ``redundant`` ones
    fail it but were removed earlier, and ``unique_fails`` fail no other. ``good_lost`` and
    ``toxic_lost`` are the removed ones labelled so. ``shapley`` is what the filter removes
    in all orders together: over their number, its fair share of all removals.

    A null text is an empty one and a null language an empty name. Each repeated row
    counts; rows equal in doc_id and text are no copies of each other. A document with
    several labels has each of them. An empty table has no parts and no rows.
    """
    parts = failure_counts(documents, labels).groupBy("part").agg(
        F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    schema = StructType.fromDDL(STEPS)
    arrow = to_arrow_schema(schema)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, masks in zip(*(column.to_pylist() for column in batch.columns)):
                counts = {row["mask"]: (row["n"], row["good"], row["toxic"]) for row in masks}
                rows = [(part, *row) for row in order_steps(counts)]
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), arrow)], schema=arrow)

    return parts.mapInArrow(walk, schema)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters over the whole ``documents`` table with its ``labels``."""
    return audit_filters(documents_table(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
