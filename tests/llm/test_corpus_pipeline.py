"""The whole pipeline over a small corpus with one case for each stage."""

import random
from collections import Counter

import corpus_pipeline
from ferry.llm.simhash import fingerprint

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120):
    """Made-up words that are different for every seed."""
    made = random.Random(seed)
    return " ".join("".join(made.choices("etaoinshrdlucm", k=made.randint(2, 9))) for _ in range(words))


def test_every_stage_takes_effect(spark, tmp_path):
    item = prose(900, 30)
    texts = {i: prose(i) for i in range(40)} | {4: prose(4, 3_000)}
    near = next(
        copy for copy in (f"{texts[4]} {word}" for word in prose(5).split())
        if 0 < (fingerprint(copy.encode()) ^ fingerprint(texts[4].encode())).bit_count() <= 2)
    texts |= {
        50: texts[3], 51: near, 52: "spam and eggs " * 200, 53: None, 54: "",
        55: f"{prose(901)} {item} {prose(902)}",
    }
    rows = [(i, text, "aa", f"s{i % 3}", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        kept[name] = Counter(r.doc_id for r in docs.collect())
    clean = set(range(40))
    assert set(kept["quality rules"]) == clean | {50, 51, 55}
    assert set(kept["near duplicates"]) == clean | {55}
    assert set(kept["benchmark leaks"]) == clean
    assert set(kept["source mix"]) <= clean and max(kept["source mix"].values()) == 2

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in found) == kept["source mix"]
