"""Shards hold every row once, in even numbers and in a repeatable random order."""

from collections import Counter
from zlib import crc32

import pytest

from ferry.llm.sharding import document_shards, shuffled, write_shards

SCHEMA = "doc_id long, text string, slot string, bucket string"


def corpus(rows):
    many = [(i, f"text é {i % 50}", "old", None) for i in range(rows)]
    return many + [(None, None, None, "x"), (None, None, None, "x"), (3, "", None, None)]


@pytest.mark.parametrize("rows", [2, 500])
def test_shards_are_even_gapless_and_complete(spark, tmp_path, rows):
    documents = spark.createDataFrame(corpus(rows), SCHEMA)
    found = write_shards(documents, f"{tmp_path}/shards").collect()
    key = str
    assert sorted(((r.doc_id, r.text, r.bucket) for r in found), key=key) == sorted(
        ((i, text, bucket) for i, text, _, bucket in corpus(rows)), key=key)
    counts = Counter(r.shard for r in found)
    sizes = [counts.get(s, 0) for s in range(16)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == rows + 3
    for shard, size in counts.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))


def test_order_is_repeatable_and_random(spark):
    documents = spark.createDataFrame(corpus(500)[:500], SCHEMA)
    order = {r.document.doc_id: r.position for r in shuffled(documents, bucket_bytes=700).collect()}
    again = shuffled(documents.repartition(5), bucket_bytes=700).collect()
    assert {r.document.doc_id: r.position for r in again} == order
    other = {r.document.doc_id: r.position for r in shuffled(documents, seed=8, bucket_bytes=700).collect()}
    assert sorted(order.values()) == sorted(other.values()) == list(range(500))
    assert sum(order[i] == other[i] for i in order) < 20
    assert sum(order[i] < order[i + 1] for i in range(499)) in range(200, 300)


def test_listed_digests(spark, tmp_path):
    spark.createDataFrame(corpus(20), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_shards(spark, str(tmp_path)).collect()
    texts = {i: text for i, text, *_ in corpus(20)[:20] if i != 3}
    for row in found:
        if row.doc_id in texts:
            raw = texts[row.doc_id].encode()
            assert (row["size"], row.text_crc32, row.law) == (len(raw) + 1, crc32(raw), "rows")
    assert [(r["size"], r.text_crc32) for r in found if r.doc_id is None] == [(1, 0), (1, 0)]


def test_no_rows(spark, tmp_path):
    assert write_shards(spark.createDataFrame([], SCHEMA), f"{tmp_path}/shards").count() == 0
