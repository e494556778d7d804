"""Whole-table steps on small tables built here, with NULLs, NaN, repeats and
repeated keys."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ferry import operators as ops
from ferry.functions.text import exact_sum
from ferry.operators.hierarchy import walk_to_root
from ferry.operators.ordered import max_before, previous_in_order, running_total
from ferry.operators.profile import null_profile
from ferry.operators.topk import top_k_per_group

NAN = float("nan")


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        (1, "a", "first", 1.5, dt.date(2024, 1, 1)),
        (1, "a", "first", 1.5, dt.date(2024, 1, 1)),
        (1, "b", "other", 2.0, dt.date(2024, 1, 2)),
        (2, "", None, NAN, None),
        (3, None, "it's", None, dt.date(2024, 1, 3)),
        (None, "c", "x", 0.0, None),
        (None, "d", "y", -1.0, None),
    ]
    return spark.createDataFrame(rows, "id int, name string, description string, score double, created date")


@pytest.fixture(scope="module")
def staff(spark):
    rows = [
        ("a", 1, 60000.0, 600.0),
        ("a", 2, 70000.0, 500.0),
        ("b", 1, 40000.0, 2000.0),
        ("b", 1, None, 10.0),
        ("c", 3, None, None),
        (None, 4, 90000.0, 5.0),
    ]
    return spark.createDataFrame(rows, "team string, department_id int, salary double, amount double")


def test_distinct_and_dedup(items):
    assert ops.distinct_rows(items).count() == 6
    assert ops.dedup_by_key(items, []).count() == 6
    assert ops.dedup_by_key(items, None).count() == 6
    assert ops.dedup_by_key(items, ["id"]).count() == 4


def test_drop_rows_with_nulls_keeps_nan(items):
    assert ops.drop_rows_with_nulls(items, ["score"]).count() == 6
    assert ops.drop_rows_with_nulls(items, ["id", "name"]).count() == 4
    assert ops.drop_rows_with_nulls(items, []).count() == 7


def test_fill_missing(items):
    filled = ops.fill_missing(items, {"score": 9.9, "name": "?", "created": dt.date(1900, 1, 1)}).collect()
    assert sum(r.score == 9.9 for r in filled) == 2
    assert sum(r.name == "?" for r in filled) == 1
    assert sum(r.created == dt.date(1900, 1, 1) for r in filled) == 3
    assert sum(r.name == "" for r in filled) == 1
    cast = ops.fill_missing(items, {"id": 2.9}).collect()
    assert sum(r.id == 2 for r in cast) == 3
    with pytest.raises(ValueError):
        ops.fill_missing(items, {"nope": 1})
    with pytest.raises(ValueError):
        ops.fill_missing(items, {"id": None})


def test_filter_equals(items):
    assert ops.filter_equals(items, {"id": 1}).count() == 3
    assert ops.filter_equals(items, {"description": "it's"}).count() == 1
    assert ops.filter_equals(items, {"id": 1, "name": "a"}, "AND").count() == 2
    assert ops.filter_equals(items, {"id": 3, "name": "c"}, "or").count() == 2
    assert ops.filter_equals(items, [("id", 1), ("name", "b"), ("score", 2.0)], "and").count() == 1
    assert ops.filter_equals(items, {"name": None}).count() == 0
    with pytest.raises(ValueError):
        ops.filter_equals(items, {"id": 1}, "XOR")
    with pytest.raises(ValueError):
        ops.filter_equals(items, {}, "AND")


def test_null_columns(items):
    out = ops.null_columns(items, ["name", "created"])
    assert out.columns == items.columns
    assert dict(out.dtypes) == dict(items.dtypes)
    assert out.where(F.col("name").isNotNull() | F.col("created").isNotNull()).count() == 0
    with pytest.raises(ValueError):
        ops.null_columns(items, ["Name"])


def test_rename_columns_sequential(items):
    out = ops.rename_columns(items, {"description": "note", "note": "memo", "missing": "x"})
    assert out.columns == ["id", "name", "memo", "score", "created"]
    with pytest.raises(ValueError):
        ops.rename_columns(items, {"id": "name"})
    with pytest.raises(ValueError):
        ops.rename_columns(items, {"id": "NAME"})
    assert ops.rename_columns(items, {"id": "ID"}).columns[0] == "ID"


def test_drop_columns(items):
    assert ops.drop_columns(items, ["name", "nope"]).columns == ["id", "description", "score", "created"]
    assert ops.drop_columns(items, None).columns == items.columns


def test_set_constants(items):
    out = ops.set_constants(items, {"name": 7, "tag": "etl"})
    assert out.columns == items.columns + ["tag"]
    assert dict(out.dtypes)["name"] == "int"
    kept = ops.set_constants(items, {"score": None})
    assert dict(kept.dtypes)["score"] == "double"
    with pytest.raises(ValueError):
        ops.set_constants(items, {"new": None})


def test_copy_and_typed_columns(items):
    assert ops.copy_column(items, "score", "s2").select("s2").dtypes == [("s2", "double")]
    out = ops.add_typed_null_columns(
        items, {"b": "bool", "n": "numeric", "a": "array", "t": "timestamp", "m": "map<string,int>", "name": "int"}
    )
    types = dict(out.dtypes)
    assert types["b"] == "boolean" and types["n"] == "decimal(10,0)" and types["a"] == "array<string>"
    assert types["t"] == "timestamp" and types["m"] == "map<string,int>" and types["name"] == "int"
    assert out.columns[:5] == items.columns


@pytest.mark.parametrize(
    "expr,expected",
    [
        ("avg(salary) > 50000", {"a": True, "b": False, "c": None, None: True}),
        ("count(DISTINCT department_id) > 1", {"a": True, "b": False, "c": False, None: False}),
        ("avg(salary) > 50000 AND sum(amount) > 1000", {"a": True, "b": False, "c": None, None: False}),
        ("count(*) > 1", {"a": True, "b": True, "c": False, None: False}),
    ],
)
def test_group_aggregate_and_having(staff, expr, expected):
    got = {r.team: r.flag for r in ops.group_aggregate(staff, ["team"], expr, "flag").collect()}
    assert got == expected
    kept = {r.team for r in ops.group_having(staff, ["team"], expr).collect()}
    assert kept == {k for k, v in expected.items() if v}


def test_group_having_bare_count_and_global(staff):
    assert {r.team for r in ops.group_having(staff, ["team"], "avg(salary) > 50000 AND count > 1").collect()} == {"a"}
    assert ops.group_aggregate(staff, [], "sum(amount)", "s").first().s == 3115.0
    assert ops.group_aggregate(staff, ["team"]).count() == 4


def test_partitions(spark):
    df = spark.range(1000).repartition(10)
    assert ops.repartition_evenly(df, 7).rdd.getNumPartitions() == 7
    assert ops.coalesce_to(df, 4).rdd.getNumPartitions() == 4
    assert ops.coalesce_to(df, 64).rdd.getNumPartitions() == 10
    assert ops.repartition_evenly(df, 7).count() == 1000
    with pytest.raises(ValueError):
        ops.repartition_evenly(df, 0)


def _walk_brute(parents: dict, self_root: bool):
    out = {}
    for node in parents:
        seen, cur, chain = {node}, node, [node]
        while True:
            p = parents.get(cur)
            if p is None or p not in parents or (self_root and p == cur):
                out[node] = (cur, len(chain) - 1, chain)
                break
            if p in seen:
                out[node] = (None, None, None)
                break
            seen.add(p)
            chain.append(p)
            cur = p
    return out


@pytest.mark.parametrize("self_root", [True, False])
def test_walk_to_root_matches_brute_force(spark, self_root):
    rnd = random.Random(5)
    parents = {}
    for i in range(1, 300):
        r = rnd.random()
        parents[i] = None if r < 0.05 else (rnd.randint(1, 400) if r < 0.97 else i)
    # a long chain and a cycle, made up for the test
    for i in range(1000, 1040):
        parents[i] = i + 1
    parents[1040] = None
    parents.update({2000: 2001, 2001: 2002, 2002: 2000, 2003: 2001})
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    got = {r.node: (r.root, r.depth, r.chain) for r in walk_to_root(df, "id", "parent", self_root).collect()}
    assert got == _walk_brute(parents, self_root)


def test_walk_ends_above_nodes_that_hang_below_a_cycle(spark):
    # made-up tree: 1 and 2 manage each other, 3 is below them, 4 and 5 below 3; 7 is its own parent
    parents = [(1, 2), (2, 1), (3, 2), (4, 3), (5, 4), (6, None), (7, 7), (8, 7)]
    parents += [(i, i - 1 if i > 100 else 5) for i in range(100, 400)]
    df = spark.createDataFrame(parents, "id long, parent long")
    got = {r.node: (r.root, r.chain) for r in walk_to_root(df, "id", "parent", stop_at_cycles=True).collect()}
    assert len(got) == len(parents)
    assert [got[i] for i in (1, 2, 7)] == [(None, None)] * 3
    assert got[5] == (3, [5, 4, 3]) and got[6] == (6, [6]) and got[8] == (8, [8])
    assert got[399][0] == 3 and len(got[399][1]) == 303
    assert {r.node: r.root for r in walk_to_root(df, "id", "parent").collect()}[5] is None


def test_exact_sum_keeps_what_is_no_whole_cent(spark):
    rows = [("a", 0.004)] * 3 + [("b", 0.1)] * 10 + [("c", 1.0), ("c", float("nan")), ("d", None), ("e", 3e15), ("e", 0.25)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert math.isclose(got["a"], 0.012) and got["b"] == 1.0 and math.isnan(got["c"])
    assert got["d"] is None and got["e"] == 3e15 + 0.25


def _ordered_frame(spark, n=600):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 9)  # key 1 is hot
        ts = base + dt.timedelta(hours=rnd.randint(0, 24 * 60))
        val = None if rnd.random() < 0.1 else round(rnd.uniform(-50, 100), 2)
        rows.append((i, key, ts, val))
    return rows, spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz, v double")


def test_running_total_matches_brute_force(spark):
    rows, df = _ordered_frame(spark)
    got = {r.id: r.running_total for r in running_total(df, "k", ["ts", "id"], "v", F.to_date("ts")).collect()}
    acc = {}
    for i, k, ts, v in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        acc[k] = acc.get(k, 0.0) + (v or 0.0)
        assert math.isclose(got[i], acc[k], abs_tol=1e-6)


def test_previous_and_max_before_match_brute_force(spark):
    rows, df = _ordered_frame(spark)
    prev = {r.id: r.prev for r in previous_in_order(df, "k", "ts", F.to_date("ts"), ["id"], out="prev").collect()}
    before = {r.id: r.mb for r in max_before(df, "k", "id", "ts", F.floor(F.col("id") / 50), out="mb").collect()}
    by_key = {}
    for i, k, ts, v in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        assert prev[i] == (by_key[k][-1] if k in by_key else None)
        by_key.setdefault(k, []).append(ts)
    seen = {}
    for i, k, ts, v in sorted(rows, key=lambda r: r[0]):
        assert before[i] == (max(seen[k]) if k in seen else None)
        seen.setdefault(k, []).append(ts)


def test_max_before_of_several_values_matches_one_by_one(spark):
    _, df = _ordered_frame(spark)
    bucket = F.floor(F.col("id") / 50)
    both = max_before(df, "k", "id", ["ts", "v"], bucket, ["t", "m"])
    alone = max_before(max_before(df, "k", "id", "ts", bucket, "t"), "k", "id", "v", bucket, "m")
    assert both.columns == alone.columns and sorted(both.collect()) == sorted(alone.collect())


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(9)
    rows = [(g, e, float(rnd.randint(0, 30))) for g in range(4) for e in range(200 if g == 0 else 7)]
    df = spark.createDataFrame(rows, "g int, e long, s double")
    got = sorted((r.g, r.rank, r.e) for r in top_k_per_group(df, "g", "s", 5, "e", salt_buckets=8).collect())
    want = []
    for g in range(4):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_null_profile(spark, items):
    prof = {r.column_name: r for r in null_profile(items, "items").collect()}
    assert prof["score"].n_null == 1 and prof["score"].n_nan == 1 and prof["score"].n_distinct == 5
    assert prof["name"].n_blank == 1 and prof["name"].n_null == 1 and prof["name"].n_distinct == 5
    assert prof["id"].n_rows == 7 and prof["id"].n_nan == 0 and prof["id"].n_distinct == 3


def test_profile_holds_one_column_at_a_time(items):
    plan = null_profile(items, "items")._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan  # copies of whole rows, one for each column


def test_profile_of_an_empty_table(spark):
    (row,) = null_profile(spark.createDataFrame([], "a double"), "t").collect()
    assert tuple(row) == ("t", "a", 0, 0, 0, 0, 0)


def test_schema_types_of_profile(items):
    types = dict(null_profile(items, "items").dtypes)
    assert types["n_rows"] == "bigint" and types["n_distinct"] == "bigint"


def test_as_of_join_matches_brute_force(spark):
    from ferry.operators.temporal import as_of_join

    rnd = random.Random(4)
    base = dt.datetime(2024, 1, 1)
    versions, events = [], []
    for k in range(1, 6):
        starts = sorted({base + dt.timedelta(days=rnd.randint(0, 60)) for _ in range(3)})
        for i, s in enumerate(starts):
            versions.append((k, s, starts[i + 1] if i + 1 < len(starts) else None, float(k * 100 + i)))
    for j in range(300):
        k = 1 if j % 3 == 0 else rnd.randint(1, 7)  # key 1 is hot, 6 and 7 have no versions
        events.append((j, k, base + dt.timedelta(days=rnd.randint(-5, 70), hours=rnd.randint(0, 23))))
    ev = spark.createDataFrame(events, "id long, k long, ts timestamp_ntz")
    vs = spark.createDataFrame(versions, "k long, valid_from timestamp_ntz, valid_to timestamp_ntz, v double")
    got = {r.id: r.v for r in as_of_join(ev, vs, "k", "ts", columns=["v"]).collect()}
    assert len(got) == len(events)
    for i, k, ts in events:
        want = [v for kk, f, t, v in versions if kk == k and f <= ts and (t is None or ts < t)]
        assert got[i] == (want[0] if want else None)


def test_column_names_resolve_as_in_spark(spark):
    df = spark.createDataFrame([(1, None, "x")], "ID int, `Pay.Rate` double, name string")
    assert ops.rename_columns(df, {"id": "key", "NAME": "name", "absent": "y"}).columns == ["key", "Pay.Rate", "name"]
    with pytest.raises(ValueError):
        ops.rename_columns(df, {"id": "NAME"})
    filled = ops.fill_missing(df, {"pay.rate": 2.5})
    assert filled.columns == df.columns and filled.first()[1] == 2.5
    assert ops.set_constants(df, {"id": None}).first()[0] is None
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        assert ops.rename_columns(df, {"id": "key", "ID": "Name"}).columns == ["Name", "Pay.Rate", "name"]
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
