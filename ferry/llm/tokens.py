"""Tokenize a corpus into binary token files and read them back.

Documents are put in order of doc_id, encoded, and written as packed blocks through
Spark's own committer, so the files are complete on any file system that Spark
writes to, and a lost executor only repeats its own file.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferry.llm.packing import NO_ID, TokenFile, write_blocks
from ferry.llm.texts import documents_table, stored
from ferry.session import new_run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: Bytes of text for each file, which a task reads back whole, and tokens after which a
#: block ends.
FILE_BYTES = 16 << 20
BLOCK_TOKENS = 1 << 16
#: Pieces whose ids an encoder remembers, twice, and the longest of them.
REMEMBERED = 200_000
REMEMBERED_LENGTH = 20

_LATIN = r"A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\u024F"
#: Texts of Latin letters and printable ASCII, and the pieces into which the tokenizer
#: splits them before merging: the pattern published with this vocabulary.
_PLAIN = re.compile(rf"[\t-\r -~{_LATIN}]*")
_PIECE = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[0-9]+| ?[!-/:-@\[-`{{-~]+|\s+(?!\S)|\s+")
#: A piece always begins at a space with a visible character behind it.
_WORD_START = re.compile(r"(?= \S)")


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level BPE writes each byte: printable Latin-1
    characters are themselves, the others count up from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + n) for n, byte in enumerate(others)}


class _Pieces(dict):
    """Ids (unsigned 32-bit integers) of pieces, merged by the tokenizer when they
    are new; pieces not met for long are forgotten."""

    letters = _byte_letters()
    space = letters[0x20]

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.merge, self.older = tokenizer.model.tokenize, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            if piece.isascii() and piece.isprintable():
                written = piece.replace(" ", self.space)
            else:
                written = piece.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.merge(written)]).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes whole texts with byte-level BPE, merging each frequent piece once."""

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        #: Tokens that the tokenizer takes out of a text before it splits the rest.
        self.added = re.compile("|".join(added) or r"(?!)")
        self.pieces = _Pieces(self.tokenizer)

    def _bytes(self, text: str) -> bytes:
        if _PLAIN.fullmatch(text):
            return b"".join(map(self.pieces.__getitem__, _PIECE.findall(text)))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; one with other characters is encoded word by word, and one
        with added tokens by the tokenizer alone."""
        if self.added.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        parts = [text] if _PLAIN.fullmatch(text) else _WORD_START.split(text)
        return np.frombuffer(b"".join(map(self._bytes, parts)), "<u4")


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode all texts and write them below ``path`` in ascending order of doc_id.

    Each document's ids end with ``END_ID``. Null and empty texts consist of that
    id alone, null ids come first, and repeated rows are written each. The tokenizer
    file is read once, here, and sent along with the work.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    bits = max(1, (tokenizer.get_vocab_size() - 1).bit_length())
    model = tokenizer.to_str()
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ("doc_id", "checksum")
    ordered = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("checksum"))
        .repartitionByRange(max(1, ceil(size / FILE_BYTES)), *order).sortWithinPartitions(*order)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(model), np.array([END_ID], "<u4")

        def encoded() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    yield doc_id.as_py(), np.concatenate([encoder.encode(text.as_py()), end])

        for block in write_blocks(encoded(), bits, BLOCK_TOKENS, TaskContext.get().partitionId()):
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.binary())})
        pa.default_memory_pool().release_unused()

    blocks = ordered.mapInArrow(encode, "block binary")
    # Spark's text writer writes the bytes of a string unchanged, then the separator.
    blocks.select(F.col("block").cast("string")).write.option("lineSep", "\n").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files.

    ``start`` counts the ids of all documents before it in the whole corpus, and
    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(np.frombuffer(content.as_buffer(), np.uint8))
                for number in range(len(file.offsets)):
                    doc_ids, lengths, ids = file.block(number)
                    ends = np.cumsum(lengths)
                    sums = [crc32(ids[b - n : b].astype("<u4").tobytes()) for b, n in zip(ends, lengths)]
                    yield pa.RecordBatch.from_pydict({
                        "file": pa.array([file.number] * len(sums), pa.int64()),
                        "doc_id": pa.array(doc_ids, mask=doc_ids == NO_ID),
                        "ahead": file.firsts[number] + ends - lengths,
                        "n_tokens": lengths,
                        "ids_crc32": pa.array(sums, pa.int64()),
                    })

    files = spark.read.format("binaryFile").load(path).select("content")
    found = stored(
        files.mapInArrow(read, "file long, doc_id long, ahead long, n_tokens long, ids_crc32 long"), "tokens")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.groupBy("file").agg(F.max(F.col("ahead") + F.col("n_tokens")).alias("size"))
    firsts = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    return found.join(firsts, "file").select(
        "doc_id", (F.col("first") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write documents as token files in the shared folder and list what they hold.

    Without a file, the tokenizer is the one in the folder TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = new_run_folder(spark, "token-files")
    write_token_files(documents, tokenizer_file, path)
    return read_token_files(spark, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of the whole ``documents`` table."""
    return encode_documents(documents_table(spark, folder))
