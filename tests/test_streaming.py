"""Streaming jobs on small landing folders built here: restarts, replays, late
rows and micro-batch grouping."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from ferry.plans.changes import STATE_SCHEMA, apply_changes
from ferry.plans.common import PAYMENTS_SCHEMA
from ferry.streaming import changes as change_streams
from ferry.streaming import payments as pay_streams
from ferry.streaming import watch

BASE = dt.datetime(2024, 3, 1)
_MTIME = [1_600_000_000]


def _deliver(spark, landing, rows, schema, name):
    """Write one Parquet file into the landing folder, arriving after earlier ones."""
    staging = os.path.join(os.path.dirname(landing), "staging-" + name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    os.makedirs(landing, exist_ok=True)
    (part,) = glob.glob(os.path.join(staging, "*.parquet"))
    dest = os.path.join(landing, name + ".parquet")
    os.rename(part, dest)
    _MTIME[0] += 10
    os.utime(dest, (_MTIME[0], _MTIME[0]))


def _pay(pid, batch, paid_days, amount=1.0, dept=1, load_hours=0):
    paid = BASE + dt.timedelta(days=paid_days)
    loaded = BASE + dt.timedelta(days=batch, hours=load_hours)
    return (pid, 9, dept, amount, "EUR", "salary", paid, loaded, batch, None, None)


def test_ingest_resumes_exactly_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    first = [_pay(i, 1, 0) for i in range(5)] + [_pay(0, 1, 0)]
    _deliver(spark, landing, first, PAYMENTS_SCHEMA, "b1")
    stream = lambda: pay_streams.payment_stream(spark, landing, PAYMENTS_SCHEMA, files_per_trigger=1)
    target, cp = os.path.join(scratch, "t"), os.path.join(scratch, "cp")
    pay_streams.ingest(stream(), target, cp)
    _deliver(spark, landing, [_pay(10 + i, 2, 1) for i in range(3)], PAYMENTS_SCHEMA, "b2")
    pay_streams.ingest(stream(), target, cp)
    pay_streams.ingest(stream(), target, cp)
    assert spark.read.parquet(target).count() == 9


def test_daily_totals_survive_restart_and_replay(spark, scratch):
    rows = [_pay(b * 10 + j, b, b - 1 + j * 0.3, amount=float(j), dept=j % 2) for b in range(1, 9) for j in range(4)]
    landing, root, cp = (os.path.join(scratch, n) for n in ("landing", "state", "cp"))
    stream = lambda: pay_streams.payment_stream(spark, landing, PAYMENTS_SCHEMA, files_per_trigger=2)
    job = pay_streams.DailyDepartmentTotals(root)

    def run():
        query = stream().writeStream.foreachBatch(job).option("checkpointLocation", cp)
        query.trigger(availableNow=True).start().awaitTermination()

    for delivery in (range(1, 5), range(5, 9)):  # the stream stops in between
        for b in delivery:
            _deliver(spark, landing, [r for r in rows if r[8] == b], PAYMENTS_SCHEMA, f"b{b}")
        run()
    job(spark.createDataFrame([r for r in rows if r[8] in (7, 8)], PAYMENTS_SCHEMA), 3)  # the last one again
    job.finish(spark)
    got = {(r.department_id, r.day): (r.n_payments, r.total_amount) for r in job.result(spark).collect()}
    assert got == _daily_brute(rows)


def _daily_brute(rows, delay_days=3):
    batches = sorted({r[8] for r in rows})
    seen_max, out = None, {}
    for b in batches:
        wm = None if seen_max is None else seen_max - dt.timedelta(days=delay_days)
        mine = [r for r in rows if r[8] == b]
        for r in mine:
            day = r[6].date()
            end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
            if wm is not None and end <= wm:
                continue
            n, s = out.get((r[2], day), (0, None))
            out[(r[2], day)] = (n + 1, r[3] if s is None else (s if r[3] is None else s + r[3]))
        top = max(r[6] for r in mine)
        seen_max = top if seen_max is None else max(seen_max, top)
    return out


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_daily_totals_watermark_any_grouping(spark, scratch, per_trigger):
    rows = []
    for b in range(1, 9):
        rows += [_pay(b * 10 + j, b, b - 1 + j * 0.3, amount=float(j), dept=j % 2) for j in range(4)]
    rows += [_pay(900, 6, 0.5, amount=100.0), _pay(901, 7, 3.2, amount=None), _pay(902, 8, 4.9, dept=None)]
    landing = os.path.join(scratch, "landing")
    for b in range(1, 9):
        _deliver(spark, landing, [r for r in rows if r[8] == b], PAYMENTS_SCHEMA, f"b{b}")
    stream = pay_streams.payment_stream(spark, landing, PAYMENTS_SCHEMA, files_per_trigger=per_trigger)
    out = pay_streams.daily_department_totals(stream, os.path.join(scratch, "state"), os.path.join(scratch, "cp"))
    got = {(r.department_id, r.day): (r.n_payments, r.total_amount) for r in out.collect()}
    assert got == _daily_brute(rows)
    late = pay_streams.DailyDepartmentTotals(os.path.join(scratch, "state")).late_rows(spark)
    assert late.agg(F.sum("n_late")).first()[0] == len(rows) - sum(n for n, _ in got.values())


def _counted(spark, rows):
    """Payments, and an accumulator of how many of them were read so far."""
    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3).map(count), PAYMENTS_SCHEMA), read


def test_daily_totals_read_a_micro_batch_once(spark, scratch):
    job = pay_streams.DailyDepartmentTotals(scratch)
    rows = [_pay(n, n // 10 + 1, n / 10, amount=0.5, dept=n % 3) for n in range(60)]
    # Made-up gaps: no batch, no payment time, no department, no amount, and a late row.
    rows += [_pay(70, 1, 0)[:8] + (None, None, None), _pay(71, 2, 0)[:6] + (None,) + _pay(71, 2, 0)[7:]]
    rows += [_pay(72, 2, 1, dept=None), _pay(73, 6, 5.5, amount=None, dept=8), _pay(74, 6, 0, dept=9)]
    for epoch, part in enumerate((rows[:30], rows[30:])):
        micro, read = _counted(spark, part)
        job(micro, epoch)
        assert read.value == len(part)
    job.finish(spark)
    got = {(r.department_id, r.day): (r.n_payments, r.total_amount) for r in job.result(spark).collect()}
    assert got == _daily_brute([r for r in rows if r[6] and r[8]])
    assert [tuple(r) for r in job.late_rows(spark).collect()] == [(6, 1)]


def test_change_merge_replay_is_idempotent(spark, scratch):
    initial = spark.createDataFrame([(1, 10.0, 1, "active", "a@x", None), (2, 20.0, 1, "active", "b@x", None)], STATE_SCHEMA)
    schema = "change_id long, employee_id long, op string, changed_at timestamp_ntz, salary double, department_id int, status string, email string"
    batch1 = [(5, 1, "u", BASE, 11.0, 2, "Active", "A@X"), (6, 3, "I", BASE, 30.0, 1, "active", None), (6, 3, "I", BASE, 30.0, 1, "active", None)]
    batch2 = [(7, 2, "D", BASE, None, None, None, None), (8, 3, "X", BASE, 1.0, 1, "z", None), (5, 1, "D", BASE, None, None, None, None)]
    landing = os.path.join(scratch, "landing")
    _deliver(spark, landing, batch1, schema, "c1")
    _deliver(spark, landing, batch2, schema, "c2")
    root, cp = os.path.join(scratch, "state"), os.path.join(scratch, "cp")
    stream = change_streams.change_stream(spark, landing, spark.createDataFrame([], schema).schema, files_per_trigger=1)
    final = change_streams.merge_change_stream(stream, initial, root, cp)
    got = sorted(tuple(r) for r in final.collect())
    assert got == [(1, 11.0, 2, "Active", "A@X", 5), (3, 30.0, 1, "active", None, 6)]
    # Replaying the second micro-batch rebuilds the same version.
    job = change_streams.ChangeMerge(root)
    job(spark.createDataFrame(batch2, schema), 1)
    assert sorted(tuple(r) for r in job.current(spark).collect()) == got
    # A full version in between leaves the result as it is.
    compacting = change_streams.ChangeMerge(root + "_full", compact_every=1)
    compacting.start(initial)
    for epoch, batch in enumerate((batch1, batch2, batch2)):
        compacting(spark.createDataFrame(batch, schema), epoch)
    assert sorted(tuple(r) for r in compacting.current(spark).collect()) == got
    whole = apply_changes(initial, spark.createDataFrame(batch1 + batch2, schema))
    assert sorted(tuple(r) for r in whole.collect()) == got


def test_seen_table_dedup_keeps_first_arrival_and_replays(spark, scratch):
    landing = os.path.join(scratch, "landing")
    b1 = [_pay(1, 1, 0, amount=5.0, load_hours=1), _pay(1, 1, 0, amount=6.0, load_hours=5), _pay(2, 1, 0, amount=7.0)]
    b2 = [_pay(2, 2, 0, amount=8.0), _pay(3, 2, 1, amount=9.0), _pay(3, 2, 1, amount=9.0)]
    _deliver(spark, landing, b1, PAYMENTS_SCHEMA, "b1")
    root, cp = os.path.join(scratch, "state"), os.path.join(scratch, "cp")
    stream = lambda: pay_streams.payment_stream(spark, landing, PAYMENTS_SCHEMA, files_per_trigger=1)
    pay_streams.dedup_stream(stream(), root, cp)
    _deliver(spark, landing, b2, PAYMENTS_SCHEMA, "b2")
    out = pay_streams.dedup_stream(stream(), root, cp)
    want = {1: 5.0, 2: 7.0, 3: 9.0}
    assert sorted((r.payment_id, r.amount) for r in out.collect()) == sorted(want.items())
    # Replaying micro-batch 1 after a restart changes nothing.
    job = pay_streams.FirstArrivalDedup(root)
    job(spark.createDataFrame(b2, PAYMENTS_SCHEMA), 1)
    assert sorted((r.payment_id, r.amount) for r in job.passed(spark, PAYMENTS_SCHEMA).collect()) == sorted(want.items())


def test_long_dedup_stream_merges_its_history(spark, scratch):
    job = pay_streams.FirstArrivalDedup(f"{scratch}/state", keys_per_range=10)
    batches = [[_pay(n, 1, 0, amount=float(n)), _pay(n // 2, 1, 0, amount=-1.0)] for n in range(18)]
    for epoch, rows in enumerate(batches):
        job(spark.createDataFrame(rows, PAYMENTS_SCHEMA), epoch)
    job(spark.createDataFrame(batches[15], PAYMENTS_SCHEMA), 15)  # a replay that merges again
    got = sorted((r.payment_id, r.amount) for r in job.passed(spark, PAYMENTS_SCHEMA).collect())
    assert [pid for pid, _ in got] == list(range(18)) and {amount for _, amount in got[1:]} == {float(n) for n in range(1, 18)}
    assert os.path.isdir(f"{scratch}/state/seen/size=16/first=0")


def test_payments_after_changes_in_any_order(spark, scratch):
    schema = "change_id long, employee_id long, op string, changed_at timestamp_ntz"
    change = lambda n, days, who=9: (n, who, "U", BASE + dt.timedelta(days=days))
    pays = [_pay(n, n, n * 1.5) for n in range(12)] + [_pay(3, 3, 4.5)]
    changes = [change(1, -1), change(2, 3), change(2, 3), change(3, 4.5), change(4, 4.5), change(5, 12, who=8), change(6, 9.5)]
    landing, target, cp = scratch + "/in", scratch + "/t", scratch + "/cp"

    def run():
        pairs = watch.payments_after_changes(
            pay_streams.payment_stream(spark, landing + "/p", PAYMENTS_SCHEMA, files_per_trigger=1),
            spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing + "/c"), days=3, spread=2)
        pay_streams.ingest(pairs, target, cp)

    os.makedirs(landing)
    for n, (some_pays, some_changes) in enumerate([(pays[6:], changes[:3]), (pays[:6], changes[3:])]):  # the stream stops in between
        _deliver(spark, landing + "/p", some_pays, PAYMENTS_SCHEMA, f"p{n}")
        _deliver(spark, landing + "/c", some_changes, schema, f"c{n}")
        run()
    expected = {}
    for pay in pays:
        near = [(at, n) for n, who, _, at in changes if who == pay[1] and pay[6] - dt.timedelta(days=3) < at <= pay[6]]
        if near:
            expected[pay[0]] = max(near)[1]
    found = watch.last_change_before(spark.read.parquet(target)).collect()
    assert {r.payment_id: r.change_id for r in found} == expected and len(found) == len(expected)
