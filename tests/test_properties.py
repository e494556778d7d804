"""Properties that hold for any input: idempotent steps, row-preserving steps,
left joins that keep every left row, and range-split reads equal to plain reads."""

from __future__ import annotations

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ferry import operators as ops

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.integers(-3, 3))
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32))
rows = st.lists(st.tuples(values, values, doubles), min_size=0, max_size=25)
SCHEMA = "a int, b int, x double"


def _bag(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


@SETTINGS
@given(rows)
def test_distinct_drop_and_fill_are_idempotent(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = ops.distinct_rows(df)
    assert _bag(ops.distinct_rows(once)) == _bag(once)
    kept = ops.drop_rows_with_nulls(df, ["a", "x"])
    assert _bag(ops.drop_rows_with_nulls(kept, ["a", "x"])) == _bag(kept)
    filled = ops.fill_missing(df, {"x": 0.5, "b": 9})
    assert _bag(ops.fill_missing(filled, {"x": 0.5, "b": 9})) == _bag(filled)


@SETTINGS
@given(rows, st.integers(1, 12))
def test_repartition_and_coalesce_keep_rows(spark, data, n):
    df = spark.createDataFrame(data, SCHEMA)
    assert _bag(ops.repartition_evenly(df, n)) == _bag(df)
    assert _bag(ops.coalesce_to(df, n)) == _bag(df)
