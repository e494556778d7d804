"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Fingerprints of 64 bits are compared in three segments. When two of them differ
in at most two bits, at least one segment is equal, and the next segment differs
in at most two bits, so it shares a nearby Golay codeword. Each fingerprint is
therefore filed under (equal segment, codeword of the next segment), some sixteen
keys of 33 bits, and only fingerprints that meet under a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ferry.llm.golay import shared_keys
from ferry.llm.texts import documents_table, per_text, stored
from ferry.operators.components import component_roots

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

#: (lowest bit, width) of the segments that a fingerprint is cut into.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Keys with more fingerprints than this are linked through midpoints, not pairs.
CROWDED = 32

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_BYTE_ROWS = np.arange(8) * 256


def fingerprint(raw: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash (signed) of the word shingles of a UTF-8 text.

    Letters A-Z are lower-cased and words are separated by ASCII blanks. Repeated
    shingles count each time; a bit is set if more than half of the shingle hashes
    have it. A text without words has fingerprint 0.
    """
    words = (raw or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    hashes = np.array(
        [xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[width - 1 :])]
        or [xxh64_intdigest(joined, SEED)],
        np.uint64,
    )
    cells = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_ROWS
    counts = np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(
    documents: DataFrame, width: int = SHINGLE_WORDS, columns: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """(columns..., bits) of every document; the columns hold long integers."""

    def compute(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *values, raw in rows:
            yield *values, fingerprint(raw, width)

    return per_text(documents, ", ".join(f"{name} long" for name in (*columns, "bits")), compute, columns)


def _file_under_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column("bits").to_numpy()
        for which, (low, width) in enumerate(SEGMENTS):
            equal = bits >> low & (1 << width) - 1
            low, width = SEGMENTS[(which + 1) % len(SEGMENTS)]
            row, codeword = shared_keys(bits >> low & (1 << width) - 1)
            key = (which << 34) + (equal[row] << 12) + codeword
            yield pa.RecordBatch.from_pydict({"key": key, "bits": bits[row]})


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints at most two bits apart.

    ``distinct`` holds each fingerprint once in column ``bits``. Under a key with
    few fingerprints every pair is compared. Those under crowded keys instead meet
    at each fingerprint one bit away from them: whatever shares such a midpoint is
    two bits apart at most, and a midpoint has no more than 65 neighbours, so the
    links stay in proportion to the fingerprints however many copies there are.
    """
    filed = stored(distinct.mapInArrow(_file_under_keys, "key long, bits long"), "keys")
    sizes = filed.groupBy("key").count().where("count > 1")
    met = filed.join(sizes, "key")

    few = met.where(F.col("count") <= CROWDED).groupBy("key").agg(F.collect_list("bits").alias("all"))
    pairs = few.select("all", F.explode("all").alias("a")).select(
        "a",
        F.explode(F.filter(
            "all", lambda b: (b < F.col("a")) & (F.bit_count(F.col("a").bitwiseXOR(b)) <= MAX_BITS)
        )).alias("b"),
    )

    flips = F.array(F.lit(0), *(F.lit(1 << n if n < 63 else -(1 << 63)) for n in range(64)))
    crowded = met.where(F.col("count") > CROWDED).select("bits").distinct()
    around = crowded.select("bits", F.explode(flips).alias("flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("middle"))
    stars = (
        around.groupBy("middle").agg(F.collect_list("bits").alias("all")).where(F.size("all") > 1)
        .select(F.explode("all").alias("a"), F.array_min("all").alias("b"))
    )
    return pairs.unionByName(stars.where("a <> b")).distinct()


def _grouped(documents: DataFrame, width: int, columns: tuple[str, ...]) -> DataFrame:
    """(columns..., bits, root, component_id) of every document; each group has its own
    root, while groups may share a component_id where doc_ids repeat."""
    marked = stored(fingerprints(documents, width, columns), "fingerprints")
    firsts = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    roots = component_roots(near_fingerprints(firsts.select("bits")))
    rooted = firsts.join(roots.select(F.col("a").alias("bits"), F.col("b").alias("root")), "bits", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("bits", "root", "component_id")
    return marked.join(groups, "bits").select(*columns, "bits", "root", "component_id")


def near_duplicate_groups(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most two bits are linked, and
    ``component_id`` is the smallest doc_id that a document reaches over links.
    Equal fingerprints are handled once, so exact copies never multiply. Null,
    empty and blank texts share fingerprint zero and are one group. Repeated rows
    each return; a group without any doc_id has a null component_id. Only
    ``doc_id`` and ``text`` are read.
    """
    return _grouped(documents, width, ("doc_id",)).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without those that have a near duplicate of smaller doc_id.

    Different texts may share a doc_id: a row is known by its doc_id and a checksum of
    its text, and of equal doc_ids in a group the smallest checksum stays. Rows that
    repeat both are reduced to one. Rows without a doc_id cannot be told apart and all
    stay.
    """
    summed = documents.select("doc_id", "text", F.xxhash64("text").alias("checksum"))
    named = stored(_grouped(summed, width, ("doc_id", "checksum")), "groups").where("doc_id is not null")
    later = named.where("doc_id > component_id").select("doc_id", "checksum")
    if not named.groupBy("doc_id").count().where("count > 1").isEmpty():
        once = documents.where("doc_id is not null").dropDuplicates(["doc_id", "text"])
        documents = once.unionByName(documents.where("doc_id is null"))
        smallest = named.where("doc_id = component_id")
        first = smallest.groupBy("root").agg(F.min("checksum").alias("first"))
        later = later.unionByName(
            smallest.join(first, "root").where("checksum > first").select("doc_id", "checksum"))
    later = later.toDF("later_id", "later_checksum")
    same = (documents["doc_id"] == later["later_id"]) & (F.xxhash64(documents["text"]) == later["later_checksum"])
    return documents.join(later, same, "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(documents_table(spark, folder))
