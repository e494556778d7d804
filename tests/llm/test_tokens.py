"""Packed token files: exact round trips and the tokenizer's own ids."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from ferry.llm import tokens
from ferry.llm.packing import TokenFile, pack, unpack, write_blocks

SCHEMA = "doc_id long, text string, block string, content string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 31, 32])
def test_packing_round_trip(bits):
    made = np.random.default_rng(bits)
    for count in (0, 1, 7, 8, 9, 1_000):
        ids = made.integers(0, 1 << bits, count)
        packed = pack(ids, bits)
        assert len(packed) == -(-count // 8) * bits
        assert (unpack(packed, bits, count) == ids).all()


def test_random_access(tmp_path):
    made = np.random.default_rng(1)
    documents = [(i or None, made.integers(0, 5_000, made.integers(1, 90))) for i in range(300)]
    path = tmp_path / "tokens"
    path.write_bytes(b"".join(block + b"\n" for block in write_blocks(iter(documents), 13, 200, 4)))
    file, everything = TokenFile(np.memmap(path, np.uint8)), np.concatenate([ids for _, ids in documents])
    assert (file.number, file.tokens) == (4, len(everything))
    assert len(file.offsets) > 20
    for start in range(0, len(everything), 97):
        for length in (0, 1, 150, 1_000, 10**6):
            assert (file[start : start + length] == everything[start : start + length]).all()


def odd_texts():
    made = random.Random(3)
    parts = ["word", "été", "Straße,", "o'clock", "ends.\nNext", "x***", "a\n\nb", "'s", "²", "it's", "don't", " ", " ", " ", "  ", "\n", "\t", " ", " ", "\x1c", "123", "?!", "日本", "<|endoftext|>", "\r\n", "🙂"]
    return ["".join(made.choices(parts, k=made.randint(0, 40))) for _ in range(600)] + ["x" * 5_000, " ", ""]


def test_ids_are_those_of_the_tokenizer(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = tokens.TextEncoder(tokenizer.to_str())
    assert encoder.encode("<|endoftext|>").tolist() == [tokenizer.token_to_id("<|endoftext|>")]
    for text in odd_texts() * 2:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_every_document_in_order(spark, monkeypatch, tokenizer_file):
    monkeypatch.setattr(tokens, "FILE_BYTES", 4_000)
    monkeypatch.setattr(tokens, "BLOCK_TOKENS", 300)
    rows = [(i * 7 % 601, text, "x", None) for i, text in enumerate(odd_texts()[:601])]
    rows += [(None, "no id", None, None), (700, None, None, None), (701, "twice", None, None), (701, "twice", None, None)]
    found = tokens.encode_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer_file).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda row: -1 if row[0] is None else row[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda row: row[1]) == expected


def test_no_rows(spark, tokenizer_file):
    assert tokens.encode_documents(spark.createDataFrame([], SCHEMA), tokenizer_file).count() == 0
