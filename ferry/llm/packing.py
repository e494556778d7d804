"""Token ids in fixed-width bits, in binary files that numpy can address directly.

A file is a run of blocks and a footer, all little-endian. A block holds whole
documents: a header (documents, tokens, bits per id), the doc_ids, the number of
ids of each document, and all ids packed in as many bits as the vocabulary needs.
The footer lists the byte offset and the first token of every block, then the
number of blocks, the file's number in the corpus and its tokens. Blocks and footer
each end in a line feed, which belongs to the format.
"""

from __future__ import annotations

from collections.abc import Iterator
from struct import Struct

import numpy as np

HEADER = Struct("<QQI")
TAIL = Struct("<QQQ")
END = b"\n"
#: Stands for a null doc_id.
NO_ID = -(1 << 63)


def _lanes(bits: int) -> list[tuple[int, int, int]]:
    """Eight ids fill ``bits`` bytes; for each, its first byte, shift and bytes touched."""
    return [(n * bits // 8, n * bits % 8, (n * bits % 8 + bits + 7) // 8) for n in range(8)]


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits (at most 32 bits), one after another without gaps."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.ravel()[: len(ids)] = ids
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane, (first, shift, touched) in enumerate(_lanes(bits)):
        moved = groups[:, lane] << np.uint64(shift)
        for n in range(touched):
            packed[:, first + n] |= (moved >> np.uint64(8 * n)).astype(np.uint8)
    return packed.tobytes()


def unpack(packed: bytes | np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed groups."""
    data = np.frombuffer(packed, np.uint8).reshape(-1, bits)
    groups = np.empty((len(data), 8), np.uint32)
    for lane, (first, shift, touched) in enumerate(_lanes(bits)):
        value = np.zeros(len(data), np.uint64)
        for n in range(touched):
            value |= data[:, first + n].astype(np.uint64) << np.uint64(8 * n)
        groups[:, lane] = value >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return groups.ravel()[:count]


def write_blocks(
    documents: Iterator[tuple[int | None, np.ndarray]], bits: int, block_tokens: int, number: int
) -> Iterator[bytes]:
    """The blocks and the footer of a file, without their line feeds.

    A block ends with the document that brings it to ``block_tokens`` ids.
    """
    offsets, firsts, at, tokens = [], [], 0, 0
    doc_ids: list[int] = []
    waiting: list[np.ndarray] = []
    held = 0

    def block() -> bytes:
        lengths = np.array([len(ids) for ids in waiting], "<i8")
        return b"".join((
            HEADER.pack(len(waiting), held, bits), np.array(doc_ids, "<i8").tobytes(),
            lengths.tobytes(), pack(np.concatenate(waiting), bits)))

    for doc_id, ids in documents:
        doc_ids.append(NO_ID if doc_id is None else doc_id)
        waiting.append(ids)
        held += len(ids)
        if held >= block_tokens:
            yield (made := block())
            offsets.append(at)
            firsts.append(tokens)
            at, tokens, held = at + len(made) + len(END), tokens + held, 0
            doc_ids, waiting = [], []
    if waiting:
        yield (made := block())
        offsets.append(at)
        firsts.append(tokens)
        tokens += held
    yield np.array([offsets, firsts], "<i8").tobytes() + TAIL.pack(len(offsets), number, tokens)


class TokenFile:
    """Random access to a token file held as bytes, or as ``numpy.memmap`` of uint8."""

    def __init__(self, data: bytes | np.ndarray) -> None:
        self.data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        tail = len(self.data) - TAIL.size - len(END)
        blocks, self.number, self.tokens = TAIL.unpack(self.data[tail : tail + TAIL.size].tobytes())
        index = self.data[tail - 16 * blocks : tail].view("<i8") if blocks else np.zeros(0, np.int64)
        self.offsets, self.firsts = index.reshape(2, -1)

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(doc_ids, ids of each document, all ids) of one block."""
        at = int(self.offsets[number])
        documents, tokens, bits = HEADER.unpack(self.data[at : at + HEADER.size].tobytes())
        at += HEADER.size
        doc_ids, lengths = np.frombuffer(
            self.data[at : at + 16 * documents].tobytes(), "<i8").reshape(2, -1)
        at += 16 * documents
        packed = self.data[at : at + -(-tokens // 8) * bits]
        return doc_ids, lengths, unpack(packed, bits, tokens)

    def __getitem__(self, tokens: slice) -> np.ndarray:
        """The ids from token ``start`` to ``stop`` of the file."""
        start, stop, _ = tokens.indices(self.tokens)
        if start >= stop:
            return np.zeros(0, np.uint32)
        first = int(np.searchsorted(self.firsts, start, "right")) - 1
        last = int(np.searchsorted(self.firsts, stop, "left"))
        ids = np.concatenate([self.block(n)[2] for n in range(first, last)])
        begin = start - int(self.firsts[first])
        return ids[begin : begin + stop - start]
