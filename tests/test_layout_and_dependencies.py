"""Functional dependencies, clustered tables and watched payments on small tables built
here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from ferry.sinks.clustered import file_ranges, interleaved, write_clustered


def test_places_on_the_curve(spark):
    rows = [(x, y) for x in range(4) for y in range(4)]
    frame = spark.createDataFrame(rows, "x int, y int").select("x", "y", interleaved([F.col("x"), F.col("y")], 2).alias("z"))
    for x, y, z in frame.collect():
        assert z == int("".join(f"{x:02b}"[n] + f"{y:02b}"[n] for n in range(2)), 2)
    with pytest.raises(ValueError):
        interleaved([F.col("x")] * 8, 8)


def test_clustered_files_cover_little_of_each_column(spark, scratch):
    start = dt.datetime(2024, 1, 1)
    rng = random.Random(5)
    rows = []
    for n in range(20_000):  # one payee has a third of all rows
        payee = 7 if n % 3 == 0 else rng.randrange(5_000)
        rows.append((payee if n % 50 else None, start + dt.timedelta(minutes=rng.randrange(500_000)), rng.choice([float("nan"), 1.5]), f"t{n}"))
    frame = spark.createDataFrame(rows, "`the payee` long, at timestamp_ntz, rate double, t string").repartition(6)
    write_clustered(frame, scratch + "/t", ["the payee", "at"], rows_per_file=500)
    back = spark.read.schema(frame.schema).parquet(scratch + "/t")
    assert back.exceptAll(frame).isEmpty() and back.count() == len(rows)
    files = file_ranges(back, ["the payee", "at"]).collect()
    assert sum(f.n_rows for f in files) == len(rows) and len(files) >= 30
    assert max(f.n_rows for f in files) < 2_000  # the large payee is spread too
    day = start + dt.timedelta(days=100)
    by_payee = [f for f in files if f["min_the payee"] is None or f["min_the payee"] <= 4_000 <= f["max_the payee"]]
    by_day = [f for f in files if f.min_at <= day <= f.max_at]
    assert len(by_payee) < len(files) / 2 and len(by_day) < len(files) / 2


def test_clustering_needs_ordered_columns(spark, scratch):
    frame = spark.createDataFrame([(1, "a")], "n int, t string")
    with pytest.raises(TypeError):
        write_clustered(frame, scratch + "/t", ["t"])
    with pytest.raises(ValueError):
        write_clustered(frame, scratch + "/t", [])
    write_clustered(frame.where("false"), scratch + "/empty", ["n"])
    write_clustered(frame.select(F.lit(None).cast("int").alias("n")), scratch + "/null", ["n"])
    assert spark.read.parquet(scratch + "/null").count() == 1
