"""Copies refreshed by checksums: additions, changes, repeats and deletions."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ferry.plans.copies import CheckedCopy

SCHEMA = "`the id` long, v string, w double"


def _bag(df):
    return Counter(tuple(r) for r in df.drop("version").collect())


def test_refresh_copies_only_what_differs(spark, scratch):
    copy = CheckedCopy(scratch + "/copy", "the id", keys_per_range=10)
    rows = [(n, f"v{n}", n / 2) for n in range(-15, 100)] + [(None, "no key", None), (5, None, None)]
    frame = lambda some: spark.createDataFrame(some, SCHEMA)
    assert copy.refresh(frame(rows)) == 13 and copy.refresh(frame(rows[::-1])) == 0
    steps = [
        (rows + [(200, "new", 1.0)], 1),
        (rows + [(200, "new", 1.0), (200, "new", 1.0)], 1),  # the same row again
        ([r if r[0] != 42 else (42, "changed", 21.0) for r in rows], 2),  # and 200 deleted
        ([r for r in rows if r[0] is not None and r[0] >= 20], 6),  # five ranges deleted, and 42 as it was
        (rows, 5),
        ([], 13),
        (rows[:1], 1),
    ]
    for state, differing in steps:
        before = copy.ranges(spark).agg(F.max("version")).first()[0]
        assert copy.refresh(frame(state)) == differing
        found = copy.rows(spark, frame(state).schema)
        assert _bag(found) == Counter(state)
        assert {r[0] for r in found.where(F.col("version") > before).select(F.floor(F.col("`the id`") / 10)).distinct().collect()} <= {
            None, *range(-2, 21)}


def test_refresh_after_one_that_stopped(spark, scratch):
    copy = CheckedCopy(scratch + "/copy", "the id", keys_per_range=10)
    first, second = (spark.createDataFrame([(n, v, 0.0) for n in range(30)], SCHEMA) for v in "ab")
    copy.refresh(first)
    second.withColumn("id_range", F.lit(7)).write.partitionBy("id_range").parquet(scratch + "/copy/data/version=2-abc")  # never recorded
    assert _bag(copy.rows(spark, first.schema)) == _bag(first)
    assert copy.refresh(second) == 3 and _bag(copy.rows(spark, first.schema)) == _bag(second)
