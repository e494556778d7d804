"""Quality rules by compression: how far a text shrinks tells junk from prose.

Repeated text shrinks to almost nothing and random text hardly at all. Each document is
compressed as a whole and in equal chunks; both ratios (bytes before over bytes after)
must stay inside limits that depend on the length, because short texts never shrink as
far as long ones. The limits come from the corpus itself: most of its texts of a length
shrink about equally far, and those far outside are rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.texts import documents_table, per_text, word_pieces

#: Widest limits of any corpus, for texts under so many bytes: (bytes, lowest, highest).
LIMITS = ((1_024, 1.1, 3.0), (4_096, 1.3, 3.5), (16_384, 1.4, 4.2), (float("inf"), 1.4, 5.0))
#: Least length of a chunk. Noise in shorter ones would pass, as the limits are wider there.
CHUNK_BYTES = 1_024
#: Largest share of chunks that may lie outside their limits.
BAD_CHUNKS = 0.3
#: How far a ratio may lie outside the middle half of its length, in widths of that half.
FENCE = 2
#: Least width of that half, as a share of the ratio.
LEAST_WIDTH = 0.03
MIN_WORDS = 50
#: Largest share, in percent, of words inside repeated three-word windows.
MAX_REPEAT_PERCENT = 50

#: With more different words, three numbers no longer fit into 64 bits.
_MOST_NUMBERS = 2_000_000
SYMBOLS = b"#*$%&|<>"
_NOT_CHARACTERS = bytes([*range(9, 14), 32, *range(0x80, 0xC0)])  # blanks, UTF-8 continuations


def repeated_words(raw: bytes) -> tuple[int, int]:
    """(words, words in three-word windows that occur twice or more) of a text."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    pieces = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in word_pieces(raw)]
    words = np.concatenate(pieces) if pieces else np.zeros(0, np.int64)
    if len(words) < 3:
        return len(words), 0
    windows = words[:-2] * len(numbers) + words[1:-1]
    if len(numbers) > _MOST_NUMBERS:
        windows = np.unique(windows, return_inverse=True)[1]
    windows = windows * len(numbers) + words[2:]
    order = np.argsort(windows, kind="stable")
    equal = np.diff(windows[order]) == 0
    if not equal.any():
        return len(words), 0
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[order[1:][equal] + shift] = covered[order[:-1][equal] + shift] = True
    return len(words), int(covered.sum())


def word_statistics(raw: bytes) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated
    three-word windows) of a UTF-8 text; words are separated by ASCII blanks."""
    words, repeated = repeated_words(raw)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (
        words,
        len(raw.translate(None, _NOT_CHARACTERS)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


@dataclass(frozen=True)
class Bands:
    """Lowest and highest ratio for each band of lengths; a band ends where the number of
    bytes has one more binary digit. Bands that no text fell into have the widest limits."""

    learned: dict[int, tuple[float, float]]

    def hold(self, size: int, packed: int) -> bool:
        """Whether a text of ``size`` bytes may shrink to ``packed`` bytes."""
        lowest, highest = next((low, high) for under, low, high in LIMITS if size < under)
        low, high = self.learned.get(size.bit_length(), (lowest, highest))
        return max(lowest, low) * packed <= size <= min(highest, high) * packed


def learn_bands(documents: DataFrame) -> Bands:
    """Limits from how far all texts of the corpus shrink.

    Equal texts count once, so copies do not move the limits. A band's width is that of
    the middle half of its ratios, or the usual one of all bands if that is more: many
    near copies of one text then leave room for the others. Only a histogram reaches the
    driver, one row for each band and hundredth.
    """

    def measure(rows: Iterator[tuple]) -> Iterator[tuple]:
        packer = zstandard.ZstdCompressor(level=3)
        for (raw,) in rows:
            if raw:
                yield len(raw), len(packer.compress(raw))

    sizes = per_text(documents, "size long, packed long", measure, ()).distinct()
    band, ratio = F.length(F.bin("size")), F.round(F.col("size") / F.col("packed"), 2)
    histogram = defaultdict(list)
    for row in sizes.groupBy(band.alias("band"), ratio.alias("ratio")).count().orderBy("band", "ratio").collect():
        histogram[row["band"]].append((row["ratio"], row["count"]))
    quarters = {}
    for band, found in histogram.items():
        ratios, counts = map(np.array, zip(*found))
        reached = counts.cumsum() / counts.sum()
        quarters[band] = [float(ratios[np.searchsorted(reached, part)]) for part in (0.25, 0.75)]
    widths = {band: (high - low) / low for band, (low, high) in quarters.items()}
    learned = {}
    for band, (low, high) in quarters.items():
        beside = min(widths.get(band - 1, 0), widths.get(band + 1, 0))
        room = FENCE * low * max(widths[band], beside, LEAST_WIDTH)
        learned[band] = (low - room, high + room)
    return Bands(learned)


def compression_verdict(raw: bytes, packer: zstandard.ZstdCompressor, bands: Bands) -> tuple[float, float, bool]:
    """(whole ratio, share of chunks outside their limits, verdict) of a text.

    The chunks cover the whole text and are equally long, to a byte: as many as have
    ``CHUNK_BYTES`` each, or one for a shorter text. An empty text has ratio 0 and fails.
    """
    if not raw:
        return 0.0, 0.0, False
    packed = len(packer.compress(raw))
    good, chunks = bands.hold(len(raw), packed), len(raw) // CHUNK_BYTES
    if chunks < 2:
        return len(raw) / packed, float(not good), good
    cuts = [len(raw) * number // chunks for number in range(chunks + 1)]
    bad = sum(not bands.hold(b - a, len(packer.compress(raw[a:b]))) for a, b in zip(cuts, cuts[1:]))
    return len(raw) / packed, bad / chunks, good and bad <= BAD_CHUNKS * chunks


def _judge(raw: bytes | None, packer: zstandard.ZstdCompressor, bands: Bands) -> tuple:
    raw = raw or b""
    words, chars, symbols, lines, repeated = word_statistics(raw)
    failed = words < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * words
    ratio, share, good = compression_verdict(raw, packer, bands)
    return words, chars, symbols, lines, repeated, failed, not failed and good, ratio, share


def quality_report(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every document, from whole texts read twice: for the
    limits, and to judge.

    A null or empty text has no words and fails. Repeated rows are each judged.
    Only ``doc_id`` and ``text`` are read, so other columns may have any name.
    """
    bands = learn_bands(documents)

    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        packer = zstandard.ZstdCompressor(level=3)
        for doc_id, raw in rows:
            yield doc_id, *_judge(raw, packer, bands)

    return per_text(
        documents,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean, kept boolean, ratio double, bad_chunks double",
        judge,
    )


def keep_good_texts(documents: DataFrame) -> DataFrame:
    """The rows whose text passes every rule, with all their columns unchanged."""
    place, bands = documents.columns.index("text"), learn_bands(documents)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = batch.column(place).cast(pa.binary())
            yield batch.filter(pa.array([_judge(raw.as_py(), packer, bands)[6] for raw in texts], pa.bool_()))
        pa.default_memory_pool().release_unused()

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    return quality_report(documents_table(spark, folder))
