"""Job shapes on small tables built here."""

from __future__ import annotations

import os
from functools import partial

import pytest

from ferry import operators as ops
from ferry.plans.shapes import run_job
from ferry.sinks import write_table


@pytest.fixture(scope="module")
def tables(spark):
    left = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", None)], "k int, name string, note string")
    right = spark.createDataFrame([(1, 10.0, "p"), (1, 11.0, "q"), (3, None, "r")], "k int, v double, note string")
    return left, right


def test_copy_and_chain(spark, tables, scratch):
    left, _ = tables
    out = os.path.join(scratch, "copy")
    run_job([left], sinks=[partial(write_table, path=out, mode="overwrite")])
    assert sorted(spark.read.parquet(out).collect()) == sorted(left.collect())
    chained = run_job([left], steps=[partial(ops.null_columns, column_names=["note"]), partial(ops.drop_columns, drop_cols=["name"])])
    assert chained.columns == ["k", "note"] and chained.where("note IS NOT NULL").count() == 0


def test_join_before_and_after_steps(tables):
    left, right = tables
    drop_note = partial(ops.drop_columns, drop_cols=["note"])
    keep_k1 = partial(ops.filter_equals, filter_conditions={"k": 1})
    before = run_job([left.drop("note"), right.drop("note")], steps=[keep_k1], combine="join_before_transform", on="k")
    assert before.columns == ["k", "name", "v"] and before.count() == 2
    after = run_job([left, right], steps=[drop_note, keep_k1], combine="join_before_load", on="k", how="left")
    assert sorted(tuple(r) for r in after.collect()) == [(1, "a", 10.0), (1, "a", 11.0)]


def test_several_tables_need_a_combination(tables):
    left, right = tables
    with pytest.raises(ValueError):
        run_job([left, right])
    with pytest.raises(ValueError):
        run_job([left, right], combine="join_before_load")
    with pytest.raises(ValueError):
        run_job([])
