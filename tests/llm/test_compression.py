"""Compression bands and word statistics against brute force on small texts."""

import random
import string

import zstandard
from pyspark.sql import functions as F

from ferry.llm import compression
from ferry.llm.compression import (
    Bands, compression_verdict, document_quality, keep_good_texts, learn_bands, quality_report, word_statistics,
)

WIDEST = Bands({})

SCHEMA = "doc_id long, text string, kept string"


def prose(seed, words=400):
    """Made-up words of varied letters, which compress like prose."""
    made = random.Random(seed)
    vocabulary = ["".join(made.choices("etaoinshrdlucm", k=made.randint(2, 9))) for _ in range(300)]
    return " ".join(made.choices(vocabulary, k=words))


def brute_repeats(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = set()
    for i, window in enumerate(windows):
        if windows.count(window) > 1:
            inside |= {i, i + 1, i + 2}
    return len(inside)


def test_statistics_match_brute_force():
    made = random.Random(1)
    for _ in range(200):
        text = "".join(made.choices(["a", "b", "é", "|", " ", "\n", "\t", " "], k=40))
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        lines = [x for x in text.split("\n") if x.strip(" \t")]
        got = word_statistics(text.encode())
        assert got == (
            len(words), sum(map(len, words)), text.count("|"),
            len(lines) - len(set(lines)), brute_repeats(words),
        )


def test_repeats_among_very_many_words(monkeypatch):
    made = random.Random(8)
    words = [str(made.randrange(30)) for _ in range(3_000)]
    plain = word_statistics(" ".join(words).encode())
    monkeypatch.setattr(compression, "_MOST_NUMBERS", 5)
    assert word_statistics(" ".join(words).encode()) == plain and plain[4] == brute_repeats(words) > 0
    long = " ".join(f"w{n} \x0b\n" for n in range(600_000)) + " w1 w2 w3"
    assert word_statistics(long.encode())[::4] == (600_003, 6)


def test_repetition_and_noise_are_outside_the_bands():
    packer = zstandard.ZstdCompressor(level=3)
    noise = random.Random(2).randbytes(6_000)
    half = prose(3, 2_000) + " again" * 3_000
    assert compression_verdict(prose(1).encode(), packer, WIDEST)[2]
    assert not compression_verdict(b"buy now " * 500, packer, WIDEST)[2]
    assert not compression_verdict(noise, packer, WIDEST)[2]
    assert not compression_verdict(half.encode(), packer, WIDEST)[2]
    assert not compression_verdict(b"", packer, WIDEST)[2]


def test_noise_is_found_wherever_it_stands():
    """The noise is made up for the test."""
    packer, made = zstandard.ZstdCompressor(level=3), random.Random(4)
    for size in (1_500, 3_000, 4_096, 9_000):
        good = prose(6, size)[:size]
        noise = "".join(made.choices(string.ascii_letters + string.digits + "+/", k=size))
        assert compression_verdict(good.encode(), packer, WIDEST)[1:] == (0, True)
        for text in (good + noise, noise + good):
            ratio, share, kept = compression_verdict(text.encode(), packer, WIDEST)
            assert ratio > 1.4 and 0.3 < share < 0.7 and not kept, size


def test_odd_rows_are_judged_and_kept_rows_stay_whole(spark):
    good = prose(5)
    rows = [(1, good, "x"), (1, good, "x"), (2, None, None), (3, "", ""), (None, good, None), (4, "hm " * 900, "y")]
    documents = spark.createDataFrame(rows, SCHEMA)
    report = quality_report(documents).collect()
    assert len(report) == 6
    assert {(r.doc_id, r.kept) for r in report} == {
        (1, True), (2, False), (3, False), (None, True), (4, False)}
    kept = keep_good_texts(documents)
    assert kept.schema == documents.schema
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[4]], key=str)


def test_empty_table(spark):
    assert quality_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_limits_come_from_the_corpus(spark):
    # made-up texts: most shrink alike, many are near copies of one, few repeat themselves
    texts = [prose(n) for n in range(120)] + [prose(7) + str(n) for n in range(60)]
    odd = [prose(n, 200) + " " + " ".join([prose(n, 40)] * 5) for n in range(300, 306)]
    rows = [(n, text, None) for n, text in enumerate(texts + odd)]
    report = {row.doc_id: row.kept for row in quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [n for n, kept in report.items() if not kept] == list(range(180, 186))
    once = learn_bands(spark.createDataFrame(rows, SCHEMA))
    assert once == learn_bands(spark.createDataFrame(rows + rows[:1] * 500, SCHEMA).repartition(3))


def test_bands_tell_bad_texts_from_good_ones(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_quality(spark, folder).where("not base_failed").join(labels, "doc_id").where("toxic = 0")
    kept = {row.quality: row.kept / row.n for row in found.groupBy("quality").agg(
        F.count_if("kept").alias("kept"), F.count("*").alias("n")).collect()}
    assert kept[1] >= 0.99 and kept[0] <= 0.7
