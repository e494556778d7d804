"""Shared ways to run per-document work over a table of texts.

Texts travel to Python as UTF-8 bytes in Arrow batches: ``bytes.split`` and
``bytes.lower`` treat exactly the ASCII blanks and letters that the jobs define,
and no string objects have to be decoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ferry.session import new_run_folder

_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_PIECE = 1 << 20
_CONTINUATIONS = bytes(range(0x80, 0xC0))


def documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def batch_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch, one at a time: its texts are never all copied at once."""
    return zip(*((value.as_py() for value in column) for column in batch.columns))


def per_text(
    documents: DataFrame,
    schema: str,
    compute: Callable[[Iterator[tuple]], Iterator[tuple]],
    columns: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Run ``compute`` over (columns..., text bytes) tuples, one task per partition.

    ``compute`` takes an iterator over the rows of one Arrow batch and yields
    output tuples of ``schema``. Only the named columns and ``text`` are read.
    """
    fields = StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = list(zip(*compute(batch_rows(batch))))
            if made:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, f.type) for v, f in zip(made, arrow)], schema=arrow
                )
        # The worker lives on for other tasks; what it no longer needs goes back.
        pa.default_memory_pool().release_unused()

    picked = documents.select(*columns, F.col("text").cast("binary").alias("text"))
    return picked.mapInArrow(run, fields)


def word_pieces(raw: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a million bytes at a time, so that a long one needs little memory."""
    start = 0
    while start < len(raw):
        blank = _BLANK.search(raw, start + _PIECE)
        end = blank.start() if blank else len(raw)
        yield raw[start:end].split()
        start = end


def code_points(raw: bytes, places: Iterable[int]) -> dict[int, int]:
    """Code points of a UTF-8 text before each byte position."""
    if raw.isascii():
        return {place: place for place in places}
    found, before, count = {}, 0, 0
    for place in sorted(set(places)):
        count += len(raw[before:place].translate(None, _CONTINUATIONS))
        found[place], before = count, place
    return found


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Later stages then start from files that every executor can reach, so losing
    an executor never recomputes what came before.
    """
    path = new_run_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
