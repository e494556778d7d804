"""Score texts with a backoff language model counted on the corpus itself.

Texts are read once into chunks of some million tokens, stored as word numbers. A
chunk sends each different word, and later each different word pair, once to the
partition of the count table that owns its hash; the partition adds up all chunks
and answers with the totals. Chunks are bucketed by their number, so only these
short messages are shuffled, never the texts. Histories that are too frequent for
one partition are spread by the following word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ferry.llm.arrays import packed, unpacked
from ferry.llm.katz import LARGEST, Words, backoff, discounted, discounts
from ferry.llm.texts import batch_rows, documents_table, stored
from ferry.session import new_run_folder


@dataclass(frozen=True)
class Sizes:
    """What fits into the memory of one task."""

    #: Tokens of one chunk, and tokens of the corpus for each partition of the counts.
    chunk: int = 2_000_000
    partition: int = 2_000_000
    #: Histories seen more often are spread over several partitions.
    frequent: int = 1_000_000


#: Bytes of a pair's or history's hash that are sent; the partition adds to them.
KEY_BYTES = 5
_KEY = np.uint64((1 << 8 * KEY_BYTES) - 1)
#: Stands for the end of a text and, as a history, for the beginning of the next.
END = np.zeros(1, np.uint64)

_KINDS = {
    "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
}
_CHUNKS = (
    "chunk long, doc_ids binary, no_id binary, held binary, lengths binary,"
    " words binary, counts binary, tokens binary"
)
_WORDS = "part long, chunk long, keys binary, counts binary"
_PAIRS = f"{_WORDS}, histories binary, runs binary, frequent binary, follower_counts binary"
_ANSWERS = "chunk long, part long, totals binary, histories binary, followers binary, mass binary, times array<long>"
_SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((_mix(hashes) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _slices(sorted_parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each partition with its stretch of an array sorted by partition."""
    edges = [0, *(np.flatnonzero(np.diff(sorted_parts)) + 1), len(sorted_parts)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield int(sorted_parts[a]), slice(a, b)


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, _KINDS[kind]) for name, kind in map(str.split, schema.split(", "))])


def _table(rows: list[tuple], schema: str) -> pa.Table:
    arrow = _arrow(schema)
    columns = zip(*rows) if rows else [()] * len(arrow)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)


def _cut_into_chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Texts as word numbers, some ``most`` in each row; an end after each text."""
    number = TaskContext.get().partitionId() << 32
    doc_ids, held, texts, size = [], [], [], 0

    def chunk() -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        lengths = np.array([len(text) for text in texts])
        learned = np.repeat(~np.array(held), lengths)
        no_id = np.array([doc_id is None for doc_id in doc_ids])
        counts = np.bincount(tokens, learned, len(words)).astype(np.int64)
        row = (
            number, packed(np.array([doc_id or 0 for doc_id in doc_ids], np.int64)), packed(no_id),
            packed(np.array(held)), packed(lengths), packed(words), packed(counts), packed(tokens))
        return _table([row], _CHUNKS).to_batches()[0]

    for batch in batches:
        for doc_id, out, raw in batch_rows(batch):
            words = (raw or b"").lower().split()
            texts.append(np.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), END))
            doc_ids.append(doc_id)
            held.append(out)
            size += len(words) + 1
            if size >= most:
                yield chunk()
                number, doc_ids, held, texts, size = number + 1, [], [], [], 0
    if texts:
        yield chunk()


class Chunk:
    """A stored chunk, and how its words and word pairs are dealt to partitions."""

    def __init__(self, row: dict, parts: int, frequent: int) -> None:
        self.number, self.parts, self.most = row["chunk"], parts, frequent
        self.words, self.counts = unpacked(row["words"], np.uint64), unpacked(row["counts"], np.int64)
        self.word_order = _part(self.words, parts).argsort(kind="stable")

    def word_messages(self) -> list[tuple]:
        words, counts = self.words[self.word_order], self.counts[self.word_order]
        return [
            (part, self.number, packed(words[at]), packed(counts[at]))
            for part, at in _slices(_part(words, self.parts))
        ]

    def open(self, row: dict, answers: list[dict]) -> None:
        """Read the tokens, take in the word totals and list the different pairs."""
        self.tokens, self.lengths = unpacked(row["tokens"], np.int64), unpacked(row["lengths"], np.int64)
        self.held = unpacked(row["held"], np.bool_)
        self.totals = np.empty(len(self.words), np.int64)
        self.totals[self.word_order] = np.concatenate([unpacked(a["totals"], np.int64) for a in answers])
        # The first word follows an end, which is word 0 as its hash is the smallest.
        history = np.append(0, self.tokens[:-1])
        pairs, self.pair_of = np.unique(history * len(self.words) + self.tokens, return_inverse=True)
        self.history, self.follower = np.divmod(pairs, len(self.words))
        first = self.words[self.history]
        self.pair_keys = _mix(_mix(first) + self.words[self.follower])
        self.frequent = self.totals > self.most
        self.pair_part = _part(np.where(self.frequent[self.history], self.pair_keys, first), self.parts)
        self.pair_order = self.pair_part.argsort(kind="stable")

    def histories(self) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """(partition, its stretch of pairs, its histories, their numbers of pairs)."""
        history = self.history[self.pair_order]
        for part, at in _slices(self.pair_part[self.pair_order]):
            starts = np.flatnonzero(np.diff(history[at], prepend=-1))
            yield part, at, history[at][starts], np.diff(starts, append=at.stop - at.start)

    def pair_messages(self) -> list[tuple]:
        learned = np.repeat(~self.held, self.lengths)
        counts = np.bincount(self.pair_of, learned, len(self.history)).astype(np.int64)[self.pair_order]
        keys, followers = self.pair_keys[self.pair_order], self.totals[self.follower[self.pair_order]]
        return [
            (
                part, self.number, packed(keys[at], KEY_BYTES), packed(counts[at]),
                packed(self.words[histories], KEY_BYTES), packed(runs),
                packed(self.frequent[histories]), packed(followers[at]))
            for part, at, histories, runs in self.histories()
        ]


def _times(totals: np.ndarray) -> np.ndarray:
    """How many totals are 0, 1, 2... up to one beyond the discounted ones."""
    return np.bincount(np.minimum(totals, LARGEST + 2), minlength=LARGEST + 3)[: LARGEST + 2]


def _add_words(messages: pa.Table) -> pa.Table:
    """Total the counts of one partition's words and answer every chunk."""
    rows = messages.to_pylist()
    keys = [unpacked(row["keys"], np.uint64) for row in rows]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpacked(row["counts"], np.int64) for row in rows])
    totals = np.bincount(place, counts, len(distinct)).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    answers = [
        (row["chunk"], row["part"], packed(totals[place[end - len(k) : end]]), None, None, None, None)
        for row, k, end in zip(rows, keys, ends)
    ]
    times = [int(totals.sum()), int((totals > 0).sum()), *_times(totals).tolist()]
    return _table([*answers, (None, rows[0]["part"], None, None, None, None, times)], _ANSWERS)


def _add_pairs(words: Words) -> Callable[[pa.Table], pa.Table]:
    """Total the counts of one partition's pairs, sum up what follows each history,
    and answer every chunk."""

    def add(messages: pa.Table) -> pa.Table:
        rows = messages.to_pylist()

        def column(name: str, dtype: type = np.int64, width: int | None = None) -> list[np.ndarray]:
            return [unpacked(row[name], dtype, width) for row in rows]

        keys, histories = column("keys", np.uint64, KEY_BYTES), column("histories", np.uint64, KEY_BYTES)
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.bincount(place, np.concatenate(column("counts")), len(first)).astype(np.int64)

        known, history = np.unique(np.concatenate(histories), return_inverse=True)
        frequent = np.zeros(len(known), bool)
        frequent[history] = np.concatenate(column("frequent", np.bool_))
        history_of_pair = np.repeat(history, np.concatenate(column("runs")))[first]
        chance = words.probability(np.concatenate(column("follower_counts"))[first])
        seen = totals > 0
        mass = np.bincount(history_of_pair[seen], chance[seen], len(known))
        low = seen & (totals <= LARGEST)
        followers = np.bincount(
            history_of_pair[low] * LARGEST + totals[low] - 1, minlength=len(known) * LARGEST
        ).reshape(-1, LARGEST)

        answers, pair_end, history_end = [], 0, 0
        for row, k, h in zip(rows, keys, histories):
            pair_end, history_end = pair_end + len(k), history_end + len(h)
            own = history[history_end - len(h) : history_end]
            answers.append((
                row["chunk"], row["part"], packed(totals[place[pair_end - len(k) : pair_end]]), None,
                packed(followers[own].T.ravel()), packed(mass[own]), None))
        spread = (
            None, rows[0]["part"], None, packed(known[frequent]), packed(followers[frequent].T.ravel()),
            packed(mass[frequent]), _times(totals).tolist())
        return _table([*answers, spread], _ANSWERS)

    return add


def _sums(answers: DataFrame, size: int) -> np.ndarray:
    """Element-wise sums of the partitions' ``times``."""
    row = answers.where("chunk is null").agg(
        *(F.coalesce(F.sum(F.get("times", F.lit(n))), F.lit(0)).alias(f"n{n}") for n in range(size))).first()
    return np.array(row)


def _frequent_histories(answers: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, followers, mass) of the histories spread over several partitions.

    Each has more tokens than half a partition, so there are few of them.
    """
    rows = answers.where("chunk is null").select("histories", "followers", "mass").collect()
    if not rows:
        return np.zeros(0, np.uint64), np.zeros((0, LARGEST), np.int64), np.zeros(0)
    keys, place = np.unique(
        np.concatenate([unpacked(row.histories, np.uint64) for row in rows]), return_inverse=True)
    followers, mass = np.zeros((len(keys), LARGEST), np.int64), np.zeros(len(keys))
    np.add.at(followers, place, np.concatenate(
        [unpacked(row.followers, np.int64).reshape(LARGEST, -1).T for row in rows]))
    np.add.at(mass, place, np.concatenate([unpacked(row.mass, np.float64) for row in rows]))
    return keys, followers, mass


def _evaluate(
    chunk: Chunk, row: dict, answers: list[dict], words: Words, factors: np.ndarray,
    frequent: tuple[np.ndarray, np.ndarray, np.ndarray],
) -> pa.Table:
    """Scores of a chunk's texts from the totals of its words and pairs."""
    totals = np.empty(len(chunk.history), np.int64)
    followers, mass = np.zeros((len(chunk.words), LARGEST), np.int64), np.zeros(len(chunk.words))
    for answer, (_, at, histories, _) in zip(answers, chunk.histories()):
        totals[chunk.pair_order[at]] = unpacked(answer["totals"], np.int64)
        followers[histories] = unpacked(answer["followers"], np.int64).reshape(LARGEST, -1).T
        mass[histories] = unpacked(answer["mass"], np.float64)
    spread = np.flatnonzero(chunk.frequent)
    place = np.searchsorted(frequent[0], chunk.words[spread] & _KEY)
    followers[spread], mass[spread] = frequent[1][place], frequent[2][place]

    total, weight = backoff(chunk.totals, followers, mass, factors, words.unseen)
    single = words.probability(chunk.totals)
    chance = np.where(
        totals > 0, discounted(totals, factors) / total[chunk.history],
        weight[chunk.history] * single[chunk.follower])
    starts = np.cumsum(chunk.lengths) - chunk.lengths
    plain, known = words.plain(chunk.totals), (chunk.totals > 0).astype(np.int64)
    made = [
        pa.array(unpacked(row["doc_ids"], np.int64), mask=unpacked(row["no_id"], np.bool_)),
        pa.array(chunk.held), pa.array(chunk.lengths),
        pa.array(np.add.reduceat(known[chunk.tokens], starts)),
        pa.array(np.full(len(starts), words.tokens)),
        pa.array(np.add.reduceat(plain[chunk.tokens], starts)),
        pa.array(np.add.reduceat(np.log10(chance)[chunk.pair_of], starts)),
    ]
    return pa.Table.from_arrays(made, schema=_arrow(_SCORES))


def score_texts(documents: DataFrame, held_out: Column, sizes: Sizes = Sizes()) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of all
    documents, by a model learned from those that are not held out.

    Tokens are the words, with A-Z in lower case, and one end of text. ``score`` is
    the log10 probability of the text under the backoff model, ``base_score`` that of
    its tokens alone with half a count added. Null and empty texts are a single end;
    repeated rows count and return each. Only ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    rows = documents.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary"))
    name, buckets = f"chunks_{uuid4().hex}", min(100_000, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cut = rows.mapInArrow(lambda batches: _cut_into_chunks(batches, sizes.chunk), _CHUNKS)
    (
        cut.write.option("compression", "uncompressed").option("path", new_run_folder(spark, "chunks"))
        .bucketBy(buckets, "chunk").saveAsTable(name)
    )
    chunks = spark.table(name)
    parts = max(1, ceil(chunks.count() * sizes.chunk / sizes.partition))

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _table(Chunk(row, parts, sizes.frequent).word_messages(), _WORDS).to_batches()

    asked = chunks.select("chunk", "words", "counts").mapInArrow(ask_words, _WORDS)
    word_answers = stored(asked.groupBy("part").applyInArrow(_add_words, _ANSWERS), "words")
    seen = _sums(word_answers, LARGEST + 4)
    words = Words.of(int(seen[0]), int(seen[1]), seen[2:])

    def with_pairs(row: pa.Table, answers: pa.Table) -> tuple[Chunk, dict, list[dict]]:
        row, answers = row.to_pylist()[0], answers.sort_by("part").to_pylist()
        chunk = Chunk(row, parts, sizes.frequent)
        chunk.open(row, [answer for answer in answers if answer["mass"] is None])
        return chunk, row, [answer for answer in answers if answer["mass"] is not None]

    def ask_pairs(row: pa.Table, answers: pa.Table) -> pa.Table:
        return _table(with_pairs(row, answers)[0].pair_messages(), _PAIRS)

    def by_chunk(answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        answers = answers.where("chunk is not null")
        return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(work, schema)

    asked = by_chunk(word_answers, ask_pairs, _PAIRS)
    pair_answers = stored(asked.groupBy("part").applyInArrow(_add_pairs(words), _ANSWERS), "pairs")
    factors, frequent = discounts(_sums(pair_answers, LARGEST + 2)), _frequent_histories(pair_answers)

    def score(row: pa.Table, answers: pa.Table) -> pa.Table:
        return _evaluate(*with_pairs(row, answers), words, factors, frequent)

    scores = stored(by_chunk(word_answers.unionByName(pair_answers), score, _SCORES), "scores")
    spark.sql(f"DROP TABLE {name}")  # the name only: its files have a path of their own
    return scores


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the ``documents`` table.

    A fifth of the documents, chosen by a checksum of doc_id, is held out.
    """
    return score_texts(documents_table(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
