"""Language identification measured on held-out texts of made-up languages."""

import random
from collections import Counter
from math import log, sqrt

from ferry.llm.language import DIMENSION_BITS, document_languages, fit_centroids, identify_languages

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {
    "aa": ["the", "ing", "and", "er", "ou", "th"], "bb": ["sch", "ung", "ein", "ü", "keit", "en"],
    "cc": ["ción", "ado", "la", "ñ", "es", "que"],
}


def sentences(seed, lang, words):
    made = random.Random(seed)
    return " ".join("".join(made.choices(SYLLABLES[lang], k=made.randint(1, 3))) for _ in range(words))


def corpus():
    rows = [(i, sentences(i, lang, 5 + i % 60), lang, "x") for i in range(360) for lang in [("aa", "bb", "cc")[i % 3]]]
    return rows + [
        (1_000, None, "aa", None), (1_001, "", None, None), (1_002, "12 34 !", "bb", None),
        (1_003, sentences(7, "bb", 3_000), None, None), (1_003, sentences(7, "bb", 3_000), None, None),
        (None, sentences(8, "cc", 30), "cc", None)]


def test_held_out_texts_get_their_language(spark, tmp_path):
    rows = corpus()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_languages(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    truth = {r[0]: r[2] for r in rows[:360]}
    held = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(held) > 50
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > 0.98 * len(held)
    assert {r.lang_pred for r in found if r.doc_id in (1_000, 1_001, 1_002)} == {"und"}
    assert [r.lang_pred for r in found if r.doc_id == 1_003] == ["bb", "bb"]
    assert [r.lang_pred for r in found if r.doc_id is None] == ["cc"]
    assert all(0 <= r.score <= 1 for r in found)


def test_matches_a_plain_nearest_centroid(spark):
    model = fit_centroids(spark.createDataFrame(corpus()[:360], SCHEMA))
    long = sentences(5, "cc", 250_000)
    assert len(long) > 1 << 20
    texts = [sentences(n, lang, 1 + n % 9) for n in range(40) for lang in SYLLABLES] + [long, "Q", "ü" * 9]
    found = {r.doc_id: r for r in identify_languages(
        spark.createDataFrame([(n, text, None, None) for n, text in enumerate(texts)], SCHEMA), model).collect()}
    for n, text in enumerate(texts):
        raw = b" " + "".join(c.lower() if c.isascii() else c for c in text).encode() + b" "
        counts = Counter(
            int.from_bytes(raw[i : i + 3]) * 2654435761 % 2**32 >> 32 - DIMENSION_BITS for i in range(len(raw) - 2))
        weights = {at: log(1 + times) * model.rarity[at] for at, times in counts.items()}
        length = sqrt(sum(weight**2 for weight in weights.values()))
        cosines = [sum(weight * vector[at] for at, weight in weights.items()) / length for vector in model.vectors]
        assert abs(found[n].score - max(cosines)) < 1e-4
        assert max(c for c, lang in zip(cosines, model.languages) if lang == found[n].lang) > max(cosines) - 1e-4


def test_foreign_text_is_rejected(spark):
    model = fit_centroids(spark.createDataFrame(corpus()[:360], SCHEMA))
    other = spark.createDataFrame(
        [(1, "zyx wvk qjz xkw " * 20, None, None), (2, sentences(9, "aa", 50), None, None)], SCHEMA)
    assert {r.doc_id: r.rejected for r in identify_languages(other, model).collect()} == {1: True, 2: False}


def test_nothing_to_learn_from_and_no_rows(spark):
    unlabelled = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    assert fit_centroids(unlabelled) is None
    assert [tuple(r) for r in identify_languages(unlabelled, None).collect()] == [(1, "und", 0.0, True)]
    assert identify_languages(spark.createDataFrame([], SCHEMA), None).count() == 0
