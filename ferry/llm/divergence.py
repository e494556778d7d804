"""How far the sources of a language differ in the words they use.

Texts are factored into chunks, the stretches between blanks. Each document's chunks are
counted where it is read; then every chunk is taken apart into terms only once for the
whole corpus, however often it occurs, and its terms inherit its documents and
occurrences. Terms are runs of letters A-Z, in lower case, and of all characters beyond
ASCII. A source's share of each term, in billionths and smoothed, is then compared with
that of every other source of the language and with the language's own share.

All arithmetic is on whole numbers, so results do not depend on how the work is divided.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.texts import documents_table, stored

#: Terms listed for each source, those that set it apart most.
LISTED_TERMS = 200
#: Shares are whole numbers of this part.
UNIT = 1_000_000_000

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of text whose chunks are counted together.
SLICE_BYTES = 32 << 20
#: More tasks than any stage has; keeps the numbers of their documents apart.
MOST_TASKS = 1 << 22


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in stretches of about ``SLICE_BYTES`` of text; a longer text is one."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def _count_chunks(batch: pa.RecordBatch, numbers: np.ndarray) -> pa.RecordBatch:
    """Rows (chunk, part, n, docs, first, last): how often a chunk occurs in the batch's
    documents of a part, in how many, and the least and greatest number of these.

    Documents get their ``numbers``, which ascend, in order of part, so that one sort brings
    together the chunks, their parts and their documents.
    """
    order = pc.sort_indices(batch.column("part"))
    part = batch.column("part").take(order).to_numpy()
    split = pc.ascii_split_whitespace(batch.column("text").take(order))
    chunks, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.not_equal(chunks, "")
    chunks, owner = chunks.filter(filled).dictionary_encode(), owner[filled.to_numpy(zero_copy_only=False)]
    rows = max(1, len(part))
    keys = chunks.indices.to_numpy().astype(np.int64) * rows + owner
    keys.sort()
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(starts, append=len(keys))
    chunk, owner = np.divmod(keys[starts], rows)
    fresh = (np.diff(chunk, prepend=-1) != 0) | (np.diff(part[owner], prepend=-1) != 0)
    groups = np.flatnonzero(fresh)
    ends = np.append(groups[1:], len(chunk)) - 1
    return pa.RecordBatch.from_pydict({
        "chunk": chunks.dictionary.take(pa.array(chunk[groups])),
        "part": part[owner[groups]],
        "n": np.add.reduceat(times, groups) if len(groups) else times,
        "docs": ends - groups + 1,
        "first": numbers[owner[groups]],
        "last": numbers[owner[ends]],
    })


def chunk_counts(documents: DataFrame) -> DataFrame:
    """(chunk, part, n, docs, first, last) of (text, part) rows; each row is a document.

    ``docs`` documents of a part hold the chunk ``n`` times; ``first`` and ``last`` are the
    least and greatest of their numbers, which are unique to each row of the input. The
    result is divided by chunk. Even the most common one has only a row for each part and
    slice of the corpus, as all others were added up where they were read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for some in _slices(batch):
                yield _count_chunks(some, np.arange(done, done + len(some)) * MOST_TASKS + task)
                done += len(some)
        pa.default_memory_pool().release_unused()

    counted = documents.select("text", "part").mapInArrow(
        count, "chunk string, part int, n long, docs long, first long, last long")
    return counted.repartition("chunk").groupBy("chunk", "part").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min("first").alias("first"), F.max("last").alias("last"))


def chunk_terms(chunk: str) -> Column:
    """The terms of a chunk, repeats included."""
    return F.regexp_extract_all(F.translate(chunk, ascii_uppercase, ascii_lowercase), F.lit(f"({TERM})"), F.lit(1))


def source_parts(documents: DataFrame) -> list[tuple[int, int, str, str]]:
    """(part, language, lang, source) of all that occur, both numbered; one small row each."""
    found = sorted(documents.select("lang", "source").distinct().collect())
    languages = {lang: number for number, lang in enumerate(sorted({lang for lang, _ in found}))}
    return [(part, languages[lang], lang, source) for part, (lang, source) in enumerate(found)]


def kept_terms(documents: DataFrame, languages: DataFrame) -> DataFrame:
    """(language, term, total, parts) of the terms that at least three documents of a
    language hold, from (text, part) rows and the (part, language) of all parts.
    ``parts`` has (part, n) of each source with the term.

    Among documents known by number, there are three if one lies between the least and
    the greatest; that also holds for a term that several chunks of one document share.
    """
    entry = F.struct("part", "n", "docs", "first", "last")
    # One row for each chunk, whose list is no longer than that of the parts.
    chunks = chunk_counts(documents).groupBy("chunk").agg(F.collect_list(entry).alias("entries"))
    rows = (
        chunks.select("entries", F.explode(chunk_terms("chunk")).alias("term"))
        .select("term", F.inline("entries")).join(F.broadcast(languages), "part")
    )
    same = Window.partitionBy("language", "term")
    low, high = F.min("first").over(same), F.max("last").over(same)
    third = (F.col("docs") > 2) | (F.col("first") > low) & (F.col("first") < high)
    rows = rows.withColumn("kept", third | (F.col("last") > low) & (F.col("last") < high))
    by_part = rows.groupBy("language", "term", "part").agg(F.sum("n").alias("n"), F.bool_or("kept").alias("kept"))
    return (
        by_part.groupBy("language", "term")
        .agg(F.sum("n").alias("total"), F.collect_list(F.struct("part", "n")).alias("parts"), F.bool_or("kept").alias("kept"))
        .where("kept").drop("kept")
    )


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (counts + 1) / totals), three digits at a time so that nothing
    overflows below 9 * 10^15."""
    rest, found = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        quotient, rest = np.divmod(rest * 1000, totals)
        found = found * 1000 + quotient
    return found + 1


def _pair_sums(kept: DataFrame, totals: dict[int, dict[int, int]]) -> DataFrame:
    """(part, other, value) summed over the terms of each task. ``totals`` has, for each
    language, the parts with what their counts are divided by."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {language: np.zeros((len(parts), len(parts)), np.int64) for language, parts in totals.items()}
        for batch in batches:
            languages = batch.column("language").to_numpy()
            for language in np.unique(languages):
                parts = np.array(sorted(totals[language]))
                divisors = np.array([totals[language][part] for part in parts])
                lists = batch.filter(pa.array(languages == language)).column("parts")
                entries, term = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
                place = np.searchsorted(parts, entries.field("part").to_numpy())
                counts = np.zeros((len(lists), len(parts)), np.int64)
                counts[term, place] = entries.field("n").to_numpy()
                share = shares(counts, divisors)
                for other in range(len(parts)):
                    q = share[:, other, None]
                    sums[language][:, other] += ((share - q) ** 2 // q).sum(axis=0)
        for language, found in sums.items():
            parts = np.array(sorted(totals[language]), np.int32)
            yield pa.RecordBatch.from_pydict({
                "part": np.repeat(parts, len(parts)), "other": np.tile(parts, len(parts)), "value": found.ravel()})

    summed = kept.select("language", "parts").mapInArrow(add, "part int, other int, value long")
    return summed.groupBy("part", "other").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, listed: int = LISTED_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Rows with part ``pair`` compare a source with each other one (``item``) over all kept
    terms; those with part ``term`` list up to ``listed`` terms that it uses more than its
    language does. ``value`` is (p - q)^2 / q, rounded down for each term, of its share p
    and the other's share q. Ranks start at the greatest value; equal ones go by item.

    Null texts, languages and sources count as empty, and each row is a document, also a
    repeated one. A language without kept terms has pairs of value 0 and no terms. Only
    ``text``, ``lang`` and ``source`` are read. Languages and sources are few enough to
    list on the driver, like the pairs of them that are returned.
    """
    spark = documents.sparkSession
    texts = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    parts = source_parts(texts)
    numbered = F.broadcast(spark.createDataFrame(parts, "part int, language int, lang string, source string"))
    kept = stored(kept_terms(texts.join(numbered, ["lang", "source"]), numbered.select("part", "language")), "terms")

    whole = {row[0]: row[1:] for row in kept.groupBy("language").agg(F.sum("total"), F.count("*")).collect()}
    own = dict(kept.select(F.explode("parts").alias("p")).groupBy("p.part").agg(F.sum("p.n")).collect())
    totals: dict[int, dict[int, int]] = defaultdict(dict)
    sizes = []
    for part, language, lang, source in parts:
        total, terms = whole.get(language, (0, 0))
        totals[language][part] = own.get(part, 0) + terms
        sizes.append((part, lang, source, own.get(part, 0) + terms, total + terms))
    named = F.broadcast(
        spark.createDataFrame(sizes, "part int, lang string, source string, own_size long, lang_size long"))

    def share(count: str, size: str) -> Column:
        return F.expr(f"1 + CAST({count} + 1 AS DECIMAL(20, 0)) * {UNIT} div {size}")

    terms = (
        kept.select("term", "total", F.inline("parts")).join(named, "part")
        .select("lang", "source", F.col("term").alias("item"), share("n", "own_size").alias("p"), share("total", "lang_size").alias("q"))
        .where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    others = named.select(F.col("part").alias("other"), "lang", F.col("source").alias("item"))
    pairs = (
        named.join(others, "lang").where("part <> other")
        .join(_pair_sums(kept, dict(totals)), ["part", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
    return ranked.unionByName(pairs.withColumn("rank", F.row_number().over(order)))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of all sources of the ``documents`` table."""
    return source_divergence(documents_table(spark, folder))
