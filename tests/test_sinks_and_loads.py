"""Writes and read-backs: exact CSV round trips, write modes, JDBC, fan-out,
and loads that must survive a stop part-way."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ferry.plans import loads
from ferry.plans.common import PAYMENTS_SCHEMA, employees, payments
from ferry.plans.shapes import run_job
from ferry.sinks import  TableSink, fan_out, refuse_same_location, write_table
from ferry.sinks.guards import same_table, tables_in

AWKWARD = [(1, ""), (2, None), (3, " p "), (4, "a\nb"), (5, 'q"r,s'), (6, "b\\c"), (7, "\\N-like \t tab é")]


def test_refuse_same_location():
    with pytest.raises(ValueError):
        refuse_same_location("/data/t/", "file:/data/t")
    for source, target in (("/data/t", "/data"), ("/data", "/data/t/u"), ("file:///data/./t", "/data//t")):
        with pytest.raises(ValueError):
            refuse_same_location(source, target)
    refuse_same_location("/data/t", "/data/u")
    refuse_same_location("/data/t", "/data/t2")


def test_same_database_table():
    url = "jdbc:postgresql://db:5432/hr"
    assert same_table(url, "payments", f"{url}?user=x", "public.Payments")
    assert same_table(url, '"public"."payments"', f"{url}/", "public.payments")
    assert not same_table(url, "archive.payments", url, "public.payments")
    assert not same_table(url, "payments", "jdbc:postgresql://db:5432/test", "payments")


def test_run_job_refuses_to_overwrite_its_source(spark, scratch):
    source = os.path.join(scratch, "in", "t")
    write_table(spark.range(5), source)
    for target in (source, os.path.join(scratch, "in")):
        with pytest.raises(ValueError):
            run_job([spark.read.parquet(source)], sinks=[TableSink(target, "overwrite")])
    run_job([spark.read.parquet(source)], sinks=[TableSink(os.path.join(scratch, "out"), "overwrite")])
    assert spark.read.parquet(source).count() == spark.read.parquet(os.path.join(scratch, "out")).count() == 5


def test_overwriting_one_folder_of_a_source(spark, scratch):
    parts = os.path.join(scratch, "parts")
    write_table(spark.range(6).withColumn("part", F.col("id") % 2), parts, partition_by=["part"])
    with pytest.raises(ValueError, match="own source"):
        write_table(spark.read.parquet(parts), f"{parts}/part=1", "overwrite")
    with pytest.raises(ValueError, match="own source"):
        write_table(spark.range(3).where(F.col("id").isin(1)).join(spark.read.parquet(parts), "id"), parts, "overwrite")
    write_table(spark.read.parquet(parts).select("id"), f"{parts}/part=7", "overwrite")
    assert spark.read.parquet(parts).count() == 12


def test_tables_in_a_query():
    assert tables_in('"hr"."staff"') == ['"hr"."staff"']
    query = "(SELECT a.x FROM hr.staff a JOIN pay ON a.x = pay.x WHERE y IN (select y from old)) q"
    assert tables_in(query) == ["hr.staff", "pay", "old"]


def test_routing_reports_row_counts(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, 5), (None, 6), (2, 5)], "a int, b int")
    routed, counts = loads.route_not_null(spark, df, ["a", "b"], scratch + "/r")
    assert {r.destination: r.n_rows for r in counts.collect()} == {"target": 2, "quarantine": 2}
    assert sorted(map(str, routed.where("destination = 'target'").drop("destination").collect())) == ["Row(a=2, b=5)"] * 2


def test_copy_refuses_own_source(spark, scratch):
    src = os.path.join(scratch, "src")
    write_table(spark.range(5), src, "overwrite")
    with pytest.raises(ValueError):
        loads.copy_table(spark, src, src + "/")
    assert spark.read.parquet(src).count() == 5


def test_fan_out_releases_cache(spark, scratch):
    df = spark.range(100).withColumn("sq", F.col("id") * F.col("id"))
    seen = []
    fan_out(df, [lambda d: seen.append(d.is_cached), lambda d: write_table(d, os.path.join(scratch, "a"), "overwrite")])
    assert seen == [True]
    assert not df.is_cached
    assert spark.read.parquet(os.path.join(scratch, "a")).count() == 100


def _payment_rows(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for b in range(1, 11):
        for j in range(5):
            pid = b * 100 + j
            rows.append((pid, 7, 1, float(j), "EUR", "salary", base, base + dt.timedelta(days=b), b, None, None))
    rows.append(rows[3])  # an exact re-send
    corr = list(rows[7])
    corr[3], corr[7], corr[8] = 99.0, base + dt.timedelta(days=5, hours=3), 5  # a later correction
    rows.append(tuple(corr))
    return spark.createDataFrame(rows, PAYMENTS_SCHEMA)


def test_incremental_load_redo_after_stop(spark, scratch):
    src = _payment_rows(spark)
    target = os.path.join(scratch, "inc")
    assert loads.incremental_load(spark, src, target, max_batches=3) == 3
    # A run that wrote batches 4-5 and stopped before recording them.
    write_table(src.where("batch_id in (4, 5)"), loads.incremental_run_path(target, 4), "overwrite")
    assert loads.read_incremental(spark, target, PAYMENTS_SCHEMA).count() == src.where("batch_id <= 3").count()
    while loads.incremental_load(spark, src, target, max_batches=4):
        pass
    assert loads.incremental_load(spark, src, target) == 0
    back = loads.read_incremental(spark, target, PAYMENTS_SCHEMA)
    assert sorted(r.batch_id for r in loads.committed_batches(spark, target).collect()) == list(range(1, 11))
    assert back.columns == src.columns
    assert sorted(back.collect()) == sorted(src.collect())


def test_merge_batches_replay_is_noop(spark, scratch):
    src = _payment_rows(spark)
    target = os.path.join(scratch, "merge")
    while loads.merge_batches(spark, src, target, max_batches=4):
        pass
    first = sorted(loads.read_merged(spark, target, PAYMENTS_SCHEMA).collect())
    assert len(first) == 50
    assert loads.merge_batches(spark, src, target, replay_from=2, max_batches=6) == 6
    assert sorted(loads.read_merged(spark, target, PAYMENTS_SCHEMA).collect()) == first
    by_id = {r.payment_id: r for r in first}
    assert by_id[src.collect()[7].payment_id].amount == 99.0


def test_merge_rewrites_only_touched_ranges(spark, scratch):
    src = _payment_rows(spark)  # ids 100 to 1004, ten for each batch
    target = os.path.join(scratch, "ranges")
    while loads.merge_batches(spark, src, target, max_batches=2, keys_per_range=200):
        pass
    ranges = {}
    for r in loads.merge_commits(spark, target).collect():
        ranges.setdefault(r.version, set()).add(r.id_range)
    assert ranges[0] == {0, 1} and ranges[4] == {4, 5}
    # One file for each range of one version, however many versions there are.
    touched = spark.createDataFrame([(4,), (5,), (77,)], "id_range long")
    held = loads.read_merged(spark, target, PAYMENTS_SCHEMA, touched)
    places = {tuple(f.split("/")[-3:-1]) for f in held.inputFiles()}
    assert places == {("version=4", "id_range=4"), ("version=4", "id_range=5")}
    assert loads.read_merged(spark, target, PAYMENTS_SCHEMA).count() == 50


def test_run_jobs_stops_at_first_failure(spark):
    def ok(spark):
        return spark.range(3)

    def broken(spark):
        raise RuntimeError("made-up failure for the test")

    report = loads.run_jobs(spark, [loads.Job("a", ok), loads.Job("b", broken), loads.Job("c", ok)]).collect()
    assert [(r.seq, r.job_name, r.status, r.rows_written) for r in report] == [(1, "a", "succeeded", 3), (2, "b", "failed", None)]


def test_reconcile_batches_flags_differences(spark):
    from ferry.plans.payments import reconcile_batches

    src = _payment_rows(spark)
    target = src.where("NOT (batch_id = 2 AND payment_id = 201)").where("batch_id <> 9")
    got = {r.batch_id: r for r in reconcile_batches(src, target).collect()}
    assert set(got) == set(range(1, 11))
    assert [b for b, r in got.items() if not r.matches] == [2, 9]
    assert got[9].target_rows is None and got[2].target_rows == got[2].source_rows - 1


def test_partitioned_export_prunes_to_one_pair(spark, scratch):
    src = _payment_rows(spark).withColumn("paid_month", F.date_format("paid_at", "yyyy-MM"))
    src = src.union(src.limit(2).withColumn("department_id", F.lit(None).cast("int")))
    path = os.path.join(scratch, "by_month")
    loads.partitioned_export(src, path, ["paid_month", "department_id"])
    back = spark.read.parquet(path)
    assert back.count() == src.count()
    one = back.where((F.col("paid_month") == "2024-01") & (F.col("department_id") == 1))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(department_id" in plan
    want = src.where((F.col("paid_month") == "2024-01") & (F.col("department_id") == 1))
    assert one.count() == want.count()
    assert back.where(F.col("department_id").isNull()).count() == 2


def test_pseudonyms_are_consistent_and_need_the_key(spark, odd, scratch):
    pays, staff = loads.pseudonymised_copies(spark, odd, f"{scratch}/a", b"made-up key")
    source_pays, source_staff = payments(spark, odd), employees(spark, odd)
    assert pays.columns == [c.replace("employee_id", "payee") for c in source_pays.columns]
    joined = pays.join(staff, pays["payee"] == staff["employee_id"]).count()
    assert joined == source_pays.join(source_staff, "employee_id").count() > 0
    counts = pays.agg(F.count_distinct("payee"), F.count("payee"), F.count("description")).first()
    assert counts[:2] == source_pays.agg(F.count_distinct("employee_id"), F.count("employee_id")).first()[:] and counts[2] == 0
    first = lambda key, name: sorted(
        str(r.payee) for r in loads.pseudonymised_copies(spark, odd, f"{scratch}/{name}", key)[0].collect())
    assert first(b"made-up key", "b") == sorted(str(r.payee) for r in pays.collect()) != first(b"another", "c")
