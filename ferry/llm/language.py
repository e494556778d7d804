"""Language of texts by their nearest centroid among character n-gram vectors.

A text becomes a normalised TF-IDF vector of its hashed byte trigrams. Each
language is described by a few clustered centroids, so that different kinds of
text in one language need not share a single average; a text gets the language of
the centroid with the largest cosine, and counts as rejected when it is farther
from it than nearly all examples of that language are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.texts import documents_table, per_text, stored

#: Hashed trigrams fall into two to this power of dimensions.
DIMENSION_BITS = 12
#: Labelled texts of each language that the centroids are fitted on, at most.
EXAMPLES = 300
CENTROIDS = 4
CLUSTER_ROUNDS = 10
#: Share of a language's own examples that lie beyond its distance limit.
REJECTED_EXAMPLES = 0.005

UNKNOWN = "und"
_PIECE = 1 << 20


def trigram_counts(raw: bytes) -> np.ndarray:
    """How often each hashed byte trigram occurs in a whole text, A-Z lower-cased."""
    padded = b" " + raw.lower() + b" "
    counts = np.zeros(1 << DIMENSION_BITS, np.int64)
    for at in range(0, len(padded) - 2, _PIECE):
        data = np.frombuffer(padded[at : at + _PIECE + 2], np.uint8).astype(np.uint32)
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        hashed = trigrams * np.uint32(2654435761) >> np.uint32(32 - DIMENSION_BITS)
        counts += np.bincount(hashed, minlength=len(counts))
    return counts


@dataclass
class Centroids:
    """A fitted classifier: centroid vectors with their language and least cosine."""

    languages: list[str]
    vectors: np.ndarray
    least: np.ndarray
    rarity: np.ndarray

    def classify(self, counts: np.ndarray) -> list[tuple[str, float, bool]]:
        """(language, cosine, rejected) for each row of trigram counts."""
        cosines = weighted(counts, self.rarity) @ self.vectors.T
        best = cosines.argmax(axis=1)
        score = cosines[np.arange(len(best)), best]
        return [
            (self.languages[i], min(1.0, max(0.0, float(s))), bool(s < self.least[i]))
            for i, s in zip(best, score)
        ]


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors of rows of trigram counts."""
    vectors = np.log1p(counts).astype(np.float32) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit centroids of up to ``count`` clusters by cosine, without random choices."""
    centroids = vectors[:1]
    while len(centroids) < min(count, len(vectors)):
        farthest = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(CLUSTER_ROUNDS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.vstack([vectors[nearest == i].sum(axis=0) for i in range(len(centroids))])
        sums = sums[np.abs(sums).sum(axis=1) > 0]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def fit_centroids(labelled: DataFrame) -> Centroids | None:
    """Centroids of every language in (doc_id, text, lang) rows; None without any.

    Fits on at most ``EXAMPLES`` texts of a language, chosen by hashed doc_id. Each
    language is clustered in a task of its own; only its centroids reach the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where("lang is not null and doc_id is not null and text is not null")
        .select("doc_id", "lang").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= EXAMPLES).select("doc_id", "lang").distinct()
    )
    # Stored, so that its small size is known and the texts need not be shuffled.
    texts = labelled.select("doc_id", "text", "lang").join(stored(chosen, "examples"), ["doc_id", "lang"], "left_semi")

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, lang, raw in rows:
            counts = trigram_counts(raw)
            used = counts.nonzero()[0]
            yield doc_id, lang, used.tolist(), counts[used].tolist()

    sample = stored(
        per_text(texts, "doc_id long, lang string, at array<int>, n array<long>", count, ("doc_id", "lang")), "counts")
    examples = sample.count()
    if not examples:
        return None
    found_in = np.zeros(1 << DIMENSION_BITS, np.int64)
    for at, times in sample.select(F.explode("at").alias("at")).groupBy("at").count().collect():
        found_in[at] = times
    rarity = np.log((1 + examples) / (1 + found_in)).astype(np.float32) + 1

    def fit(own: pa.Table) -> pa.Table:
        counts = np.zeros((len(own), len(rarity)), np.float32)
        for row, example in zip(counts, own.sort_by("doc_id").to_pylist()):
            row[example["at"]] = example["n"]
        vectors = weighted(counts, rarity)
        centroids = cluster(vectors, CENTROIDS)
        limit = float(np.quantile((vectors @ centroids.T).max(axis=1), REJECTED_EXAMPLES))
        return pa.table({
            "lang": [own["lang"][0].as_py()], "least": [limit],
            "centroids": pa.array([centroids.astype(np.float32).tobytes()], pa.binary())})

    fitted = sorted(sample.groupBy("lang").applyInArrow(fit, "lang string, least double, centroids binary").collect())
    vectors = [np.frombuffer(row.centroids, np.float32).reshape(-1, len(rarity)) for row in fitted]
    sizes = [len(centroids) for centroids in vectors]
    return Centroids(
        [row.lang for row, size in zip(fitted, sizes) for _ in range(size)], np.vstack(vectors),
        np.repeat([row.least for row in fitted], sizes), rarity)


def identify_languages(documents: DataFrame, centroids: Centroids | None) -> DataFrame:
    """(doc_id, lang, score, rejected) of every document, from its whole text alone.

    ``lang`` is the nearest centroid's language and ``score`` its cosine. Texts that
    are null or hold no letter get ``und``, score 0 and count as rejected, as does
    everything if nothing was fitted. Only ``doc_id`` and ``text`` are read.
    """

    def classify(rows: Iterator[tuple]) -> Iterator[tuple]:
        for some in batched(rows, 256):
            lettered = [raw for _, has_letter, raw in some if has_letter and centroids]
            found = iter(centroids.classify(np.stack([*map(trigram_counts, lettered)])) if lettered else ())
            for doc_id, has_letter, _ in some:
                yield doc_id, *(next(found) if has_letter and centroids else (UNKNOWN, 0.0, True))

    letters = documents.select("doc_id", "text", F.col("text").rlike(r"\p{L}").alias("has_letter"))
    return per_text(
        letters, "doc_id long, lang string, score double, rejected boolean", classify,
        ("doc_id", "has_letter"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of the ``documents`` table.

    A quarter of the documents, chosen by a checksum of doc_id, is held out: their
    ``lang`` is never learned from, so it can measure the predictions.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = documents_table(spark, folder)
    found = identify_languages(documents, fit_centroids(documents.where(~held_out)))
    return found.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("lang").alias("lang_pred"), "score", "rejected")
