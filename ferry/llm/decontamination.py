"""Documents that contain benchmark items, even with their parts reordered.

Runs of five words that a document shares with any benchmark item are the seeds.
A bitmap of fixed size finds them while the texts are read, so that only the
matching passages leave a task; they are joined with the items that own the seeds
and measured by greedy string tiling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ferry.llm.texts import documents_table, per_text, stored
from ferry.llm.tiling import covered_tokens

#: Words in a seed, which is also the shortest tile.
SEED_WORDS = 5
#: Share of an item's words that must occur in a document.
COVERAGE = 0.8
#: The bitmap has two to this power of bits (8 MB) whatever the number of items.
BITMAP_BITS = 26
_BITMAP_ROW = 1 << 15  # bits in one row of Spark's bitmap_construct_agg

#: ASCII letters in lower case; everything in ASCII but letters and digits is blank.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def checksum(raw: bytes) -> int:
    """The same number as Spark's xxhash64 of the text."""
    return int(np.uint64(xxh64_intdigest(raw, 42)).astype(np.int64))


def word_hashes(raw: bytes | None) -> np.ndarray:
    """A 64-bit hash of every word, without case and ASCII punctuation."""
    words = (raw or b"").translate(_PLAIN).split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of every run of ``SEED_WORDS`` words."""
    count = max(0, len(words) - SEED_WORDS + 1)
    seeds = np.zeros(count, np.uint64)
    for n in range(SEED_WORDS):
        seeds = (seeds ^ words[n : n + count]) * np.uint64(0x9E3779B97F4A7C15)
        seeds ^= seeds >> np.uint64(29)
    return seeds


def _slots(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, item, words, seeds) of the items that have a seed at all; ``item``
    is a checksum of the text."""

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, raw in rows:
            words = word_hashes(raw)
            if len(words) >= SEED_WORDS:
                yield item_id, checksum(raw), words.view(np.int64), seed_hashes(words).view(np.int64)

    return per_text(
        benchmark, "item_id long, item long, words array<long>, seeds array<long>", read, ("item_id",)
    ).distinct()


def seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit for the leading bits of every seed, as bytes; built by Spark."""
    slot = F.shiftrightunsigned("seed", 64 - BITMAP_BITS) + 1  # bitmap functions count from 1
    rows = seeds.groupBy(F.bitmap_bucket_number(slot).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bitmap = np.zeros((max(1, (1 << BITMAP_BITS) // _BITMAP_ROW), _BITMAP_ROW // 8), np.uint8)
    for row in rows:
        bitmap[row.row - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def shared_passages(documents: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """(doc_id, checksum, words, seeds) of documents with seeds in the bitmap.

    ``words`` holds the hashed words inside seeds, with a zero between passages.
    """

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, raw in rows:
            words = word_hashes(raw)
            seeds = seed_hashes(words)
            slots = _slots(seeds)
            hits = np.nonzero(bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1)[0]
            if len(hits):
                inside = np.zeros(len(words) + 1, bool)
                for n in range(SEED_WORDS):
                    inside[hits + n] = True
                keep = inside | np.concatenate([[False], inside[:-1]])
                passages = np.where(inside, np.append(words, np.uint64(0)), np.uint64(0))[keep]
                yield doc_id, checksum(raw), passages.view(np.int64), np.unique(seeds[hits]).view(np.int64)

    return per_text(documents, "doc_id long, checksum long, words array<long>, seeds array<long>", read)


def _left_out(words: str) -> Column:
    """How many seeds of an item are not looked for: under half of those that it needs.

    Each shared seed covers five words at most, so too few of them cannot suffice.
    """
    return F.floor((F.ceil(F.size(words) * COVERAGE / SEED_WORDS) - 1) / 2)


def rare_seeds(items: DataFrame, passages: DataFrame) -> DataFrame:
    """(item, seed) without the seeds of each item that most documents have.

    Common phrases would pair every document that has them with every item. A document
    that holds an item shares more seeds with it than are left out, so none is lost.
    """
    common = passages.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(F.count("*").alias("documents"))
    seeds = items.dropDuplicates(["item"]).select("item", _left_out("words").alias("left_out"), F.explode("seeds").alias("seed"))
    order = Window.partitionBy("item").orderBy(F.desc("documents"), "seed")
    ranked = seeds.join(common, "seed").withColumn("place", F.row_number().over(order))
    return ranked.where("place > left_out").select("item", "seed")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, texts = batch.column("item_words").to_pylist(), batch.column("words").to_pylist()
        coverage = [covered_tokens(item, text, SEED_WORDS) / len(item) for item, text in zip(items, texts)]
        names = ["doc_id", "checksum", "item_id"]
        made = pa.RecordBatch.from_arrays(
            [*map(batch.column, names), pa.array(coverage, pa.float64())], [*names, "coverage"])
        yield made.filter(pa.array([share >= COVERAGE for share in coverage], pa.bool_()))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, checksum, item_id, coverage) of documents that contain an item.

    A document contains an item if non-overlapping runs of at least five words that
    both share cover 80 % of the item's words, in any order. Items under five words
    have no seed and are never found; null and empty texts contain nothing. Repeated
    rows return once; ``checksum`` is xxhash64 of the text and tells apart documents
    that share an id. Only ids and texts are read.
    """
    items = stored(benchmark_items(benchmark), "items")
    seeds = items.select("item", F.explode("seeds").alias("seed"))
    passages = stored(shared_passages(documents, seed_bitmap(seeds)).distinct(), "passages")
    rare = rare_seeds(items, passages)
    pairs = (
        passages.select("doc_id", "checksum", F.explode("seeds").alias("seed")).join(rare, "seed")
        .groupBy("doc_id", "checksum", "item").count()
    )
    found = (
        pairs.join(items.select("item_id", "item", F.col("words").alias("item_words")), "item")
        .where((F.col("count") + _left_out("item_words")) * SEED_WORDS >= F.size("item_words") * COVERAGE)
        .join(
            passages.select(F.col("doc_id").alias("of"), F.col("checksum").alias("text"), "words"),
            F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("checksum") == F.col("text")))
    )
    return found.select("doc_id", "checksum", "item_id", "item_words", "words").mapInArrow(
        _measure, "doc_id long, checksum long, item_id long, coverage double")


def keep_clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = stored(contaminated_documents(documents, benchmark), "contaminated").select(
        F.col("doc_id").alias("leaked_id"), F.col("checksum").alias("leaked_text")).distinct()
    same = documents["doc_id"].eqNullSafe(F.col("leaked_id")) & (F.xxhash64(documents["text"]) == F.col("leaked_text"))
    return documents.join(found, same, "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` that contains an item of ``benchmark``."""
    return contaminated_documents(
        documents_table(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
