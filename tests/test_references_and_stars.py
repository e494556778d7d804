"""Settlements, identities, references, payee summaries and star schemas on small tables
built here."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from ferry.operators.components import component_roots
from ferry.operators.ordered import number_in_order
from ferry.plans import payees, settlements
from ferry.plans.common import  PAYMENTS_SCHEMA
from ferry.plans.star import StarSchema

DAY = dt.datetime(2025, 12, 1)


def _pay(pid, batch, employee=1, department=1, days=0.0, late=0, amount=1.0):
    paid = DAY + dt.timedelta(days=days)
    return (pid, employee, department, amount, "EUR", "expense", paid, paid + dt.timedelta(days=late), batch, None, None)


def test_settlement_of_one_large_account(spark):
    rng = random.Random(1)
    claims = [(rng.choice([1, 1, 1, 2]), n, (DAY + dt.timedelta(days=rng.randrange(30))).date(), rng.choice([1, 50, 10**9])) for n in range(300)]
    paid = [(rng.choice([1, 1, 3]), n, DAY + dt.timedelta(hours=rng.randrange(500)), rng.choice([1, 49, 10**9])) for n in range(200)]
    found = settlements.settle(
        spark.createDataFrame(claims, "employee_id long, expense_id long, spent_on date, cents long"),
        spark.createDataFrame(paid, "employee_id long, payment_id long, paid_at timestamp_ntz, cents long"))
    expected = []
    for who in (1, 2, 3):
        lines = [sorted((when, n, cents) for e, n, when, cents in items if e == who) for items in (claims, paid)]
        open_items = [[[n, cents] for _, n, cents in line] for line in lines]
        while open_items[0] and open_items[1]:
            (claim, payment), cents = (open_items[0][0], open_items[1][0]), min(open_items[0][0][1], open_items[1][0][1])
            expected.append((who, claim[0], payment[0], cents))
            for line in open_items:
                line[0][1] -= cents
                if not line[0][1]:
                    line.pop(0)
        expected += [(who, n, None, cents) for n, cents in open_items[0]] + [(who, None, n, cents) for n, cents in open_items[1]]
    got = [(r.employee_id, r.expense_id, r.payment_id, int(r.amount * 100)) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_settlement_with_gaps_in_the_data(spark):
    day = DAY.date()
    claims = [(1, 1, day, 70), (2, 2, day, 50), (3, 3, day, 40), (None, 4, day, 10)]
    paid = [(1, 1, DAY, 30), (1, 2, None, 20), (2, 3, None, 50), (3, 4, DAY, 40), (4, 5, DAY, 60)]
    claims = spark.createDataFrame(claims, "employee_id long, expense_id long, spent_on date, cents long")
    paid = spark.createDataFrame(paid, "employee_id long, payment_id long, paid_at timestamp_ntz, cents long")
    found = [(r.employee_id, r.expense_id, r.payment_id, int(r.amount * 100)) for r in settlements.settle(claims, paid).collect()]
    # A payment without a date settles nothing; it only holds its place before the dated ones.
    assert sorted(found, key=str) == [(1, 1, 1, 30), (1, 1, None, 20), (2, 2, None, 50), (3, 3, 4, 40), (4, None, 5, 60)]


def test_settlement_deals_out_its_items_once(spark):
    claims = spark.createDataFrame([(n % 3, n, DAY.date(), 5 + n) for n in range(30)], "employee_id long, expense_id long, spent_on date, cents long")
    paid = spark.createDataFrame([(n % 3, n, DAY, 7) for n in range(30)], "employee_id long, payment_id long, paid_at timestamp_ntz, cents long")
    found = settlements.settle(claims, paid)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0].splitlines()
    assert sum("- Exchange hashpartitioning" in line and "stretch" in line for line in plan) == 1


def test_long_chains_are_one_component(spark):
    links = [(n, n + 1) for n in range(0, 300)] + [(900, 901), (901, 902), (902, 900), (5, 5), (700, 700)]
    random.Random(2).shuffle(links)
    roots = dict(component_roots(spark.createDataFrame(links, "a long, b long")).collect())
    assert roots == {n: 0 for n in range(1, 301)} | {901: 900, 902: 900}
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_numbers_have_no_gaps(spark):
    rows = [(n % 7, n) for n in range(500)]
    found = number_in_order(spark.createDataFrame(rows, "a int, b int").repartition(9), ["a", "b"]).collect()
    assert [(r.a, r.b) for r in sorted(found, key=lambda r: r.number)] == sorted(rows)
    assert sorted(r.number for r in found) == list(range(1, 501))


def test_summaries_take_late_rows_and_replays(spark, scratch):
    rng = random.Random(3)
    rows = [_pay(n, 1, employee=rng.choice([None, *range(9)]), department=rng.choice([1, None]), days=rng.randrange(40)) for n in range(90)]
    frame = lambda some: spark.createDataFrame(some, PAYMENTS_SCHEMA)
    payees.add_summaries(frame(rows[:60]), scratch + "/s", 0)
    for _ in range(2):
        payees.add_summaries(frame(rows[60:]), scratch + "/s", 1)
    exact = defaultdict(list)
    last = max(r[6] for r in rows)
    for row in rows:
        for ahead in range(5):
            if row[6] + dt.timedelta(days=ahead) <= last:
                exact[row[2], (row[6] + dt.timedelta(days=ahead)).date()].append(row[1])
    found = {(r.department_id, r.day): (r.n_rows, r.approx_payees) for r in payees.distinct_payees(spark, scratch + "/s", 5).collect()}
    assert found == {key: (len(who), len(set(who) - {None})) for key, who in exact.items()}


def test_estimates_of_many_payees_do_not_depend_on_order(spark, scratch):
    rows = spark.range(300_000).select(
        F.lit(1).alias("department_id"), F.lit(DAY).cast("timestamp_ntz").alias("paid_at"), F.col("id").alias("employee_id"))
    payees.add_summaries(rows, scratch + "/a", 0)
    payees.add_summaries(rows.orderBy(F.hash("employee_id")).union(rows.limit(1_000)), scratch + "/b", 0)
    first, second = (payees.distinct_payees(spark, scratch + name, 1).first().approx_payees for name in ("/a", "/b"))
    assert first == second and abs(first - 300_000) < 0.05 * 300_000


def test_star_keys_last_and_replays_change_nothing(spark, scratch):
    rows = [_pay(b * 10 + n, b, employee=(b * 7 + n * 3) % 11 or None, department=n % 3, late=b) for b in range(1, 7) for n in range(4)]
    rows.append(_pay(11, 6, employee=500, department=1, late=9, amount=7.0))  # a correction
    source = spark.createDataFrame(rows, PAYMENTS_SCHEMA)
    staff = spark.createDataFrame([(n, f"name {n}") for n in range(1, 8)], "employee_id long, name string")
    units = spark.createDataFrame([(1, "one")], "department_id int, name string")
    star, sources = StarSchema(scratch + "/star"), {"employee": staff, "department": units}
    assert star.load(source, sources, 2) == 2
    early = dict(star.keys(spark, "employee", 1).collect())
    star._extend(source.where("batch_id = 3"), "employee", 1)  # a run that stopped before its facts
    while star.load(source, sources, 3):
        pass
    keys = dict(star.keys(spark, "employee", 9).collect())
    first = {}
    for row in rows:
        if row[1] is not None:
            first[row[1]] = min(row[8], first.get(row[1], 99))
    assert keys == {who: n for n, who in enumerate(sorted(first, key=lambda who: (first[who], who)), 1)}
    assert early.items() <= keys.items() and star.load(source, sources) == 0
    facts = {r.payment_id: r for r in star.facts(spark).collect()}
    assert len(facts) == 24 and facts[11].amount == 7.0 and facts[11].employee_key == keys[500] and not facts[11].employee_known
    people = spark.read.parquet(star.write_dimension("employee", staff)).collect()
    assert {(r.employee_key, r.name) for r in people} == {(0, None)} | {(key, f"name {who}" if who < 8 else None) for who, key in keys.items()}
