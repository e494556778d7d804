"""Jobs whose answers are approximate, sampled or arbitrary, checked against
exact brute-force answers within their stated bounds."""

from __future__ import annotations

import csv
import math

import pytest
from pyspark.sql import functions as F
from ferry.plans import models, payments
from ferry.plans.common import CURRENT_PAYMENTS_CTE
from ferry.sources.parquet import read_table
from tests.support import duck

FOLDERS = ["sf001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_payees_within_five_percent(spark, folder):
    rows = duck(folder).execute(
        "SELECT department_id, count(DISTINCT employee_id) AS d, count(*) AS n FROM payments GROUP BY 1"
    ).fetchall()
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = {r.department_id: (r.approx_payees, r.n_rows) for r in payments.approx_distinct_payees(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (d, n) in exact.items():
        assert got[k][1] == n
        assert abs(got[k][0] - d) <= 0.05 * d


def test_approx_quantiles_rank_error(spark, folder):
    sql = f"WITH {CURRENT_PAYMENTS_CTE} SELECT department_id, list(amount ORDER BY amount) FROM current_payments WHERE amount IS NOT NULL GROUP BY 1"
    exact = {r[0]: r[1] for r in duck(folder).execute(sql).fetchall()}
    got = {r.department_id: r for r in payments.approx_amount_quantiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, values in exact.items():
        n = len(values)
        assert got[k].n_amounts == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = getattr(got[k], col)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (k, col)


def test_heavy_payees_bounds(spark, folder):
    sql = f"""WITH {CURRENT_PAYMENTS_CTE}
    SELECT employee_id, count(*) AS c, (SELECT count(*) FROM current_payments) AS n
    FROM current_payments WHERE employee_id IS NOT NULL GROUP BY 1"""
    rows = duck(folder).execute(sql).fetchall()
    n = rows[0][2]
    exact = {r[0]: r[1] for r in rows}
    got = {r.employee_id: r.est_payments for r in payments.approx_heavy_payees(spark, folder).collect()}
    for e, c in exact.items():
        if c >= 0.005 * n:
            assert e in got
        if c < 0.004 * n:
            assert e not in got
    for e, est in got.items():
        assert abs(est - exact[e]) <= 0.001 * n


def test_sample_does_not_depend_on_file_splits(spark, folder):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for size in ("64m", "256k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            samples.append(sorted(map(str, payments.stratified_payment_sample(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1] and samples[0]


def test_stratified_sample_bounds_and_repeatable(spark, folder):
    a = payments.stratified_payment_sample(spark, folder)
    b = payments.stratified_payment_sample(spark, folder)
    rows_a = sorted(a.collect(), key=str)
    assert rows_a == sorted(b.collect(), key=str)
    sizes = {r[0]: r[1] for r in duck(folder).execute("SELECT department_id, count(*) FROM payments GROUP BY 1").fetchall()}
    counts = {r.department_id: r.k for r in a.groupBy("department_id").agg(F.count(F.lit(1)).alias("k")).collect()}
    for dept, n in sizes.items():
        k = counts.get(dept, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    whole = payments.payments(spark, folder)
    assert a.exceptAll(whole).count() == 0


def test_dedup_by_id_keeps_one_input_row_per_id(spark, folder):
    from collections import Counter

    out = payments.dedup_payments_by_id(spark, folder).collect()
    whole = payments.payments(spark, folder).collect()
    assert len(out) == len({r.payment_id for r in whole}) == len({r.payment_id for r in out})
    available = Counter(repr(tuple(r)) for r in whole)
    assert all(available[repr(tuple(r))] > 0 for r in out)


def test_anomaly_flags_follow_their_rules(spark, sf0001):
    scored = models.payment_anomaly_flags(spark, sf0001)
    rows = scored.collect()
    assert len(rows) == duck(sf0001).execute("SELECT count(DISTINCT payment_id) FROM payments").fetchone()[0]
    w = models.ANOMALY_WEIGHTS
    for r in rows:
        expect = r.amount_score * w["amount"] + sum(
            w[k] for k in w if k != "amount" and getattr(r, k)
        )
        assert math.isclose(r.score, expect, abs_tol=1e-9)
        assert r.weekend == (r.paid_at.isoweekday() >= 6)
        assert r.night == (r.paid_at.hour < 6 or r.paid_at.hour >= 22)
    flagged = [r.score for r in rows if r.flagged]
    others = [r.score for r in rows if not r.flagged and r.score > 0]
    assert flagged and (not others or min(flagged) >= max(others))
    assert len(flagged) <= 0.05 * len(rows)


def test_salary_model_beats_mean_on_learnable_rows(spark):
    # made-up employees whose salary follows department, status and tenure
    import datetime as dt
    import random

    rnd = random.Random(1)
    rows = []
    for i in range(1500):
        dept = rnd.randint(1, 6)
        status = rnd.choice(["active", "ACTIVE ", "on_leave"])
        years = rnd.uniform(0, 20)
        hired = dt.date(2005, 1, 1) + dt.timedelta(days=int((20 - years) * 365))
        salary = 30000 + 8000 * dept + 1500 * years - (5000 if "leave" in status else 0) + rnd.gauss(0, 2000)
        if i % 50 == 0:
            salary = None
        rows.append((i, "f", "l", None, dept, None, salary, hired, status, dt.datetime(2025, 1, 1), None))
    emps = spark.createDataFrame(
        rows,
        "employee_id long, first_name string, last_name string, email string, department_id int, manager_id long,"
        " salary double, hired_on date, status string, updated_at timestamp_ntz, description string",
    )
    model_rmse, mean_rmse = models.holdout_rmse(models.salary_features(emps))
    assert model_rmse < 0.3 * mean_rmse
    filled = models.impute_salaries(models.salary_features(emps), models.fit_salary_model(models.salary_features(emps)))
    assert filled.where("is_imputed").count() == 30
    assert filled.where("salary_filled IS NULL").count() == 0


def test_staff_salaries_are_predicted_well(spark, sf001):
    staff = read_table(spark, sf001, "subsidiary_staff")
    features = models.staff_features(staff, models.STAFF_EXTRACTED_ON)
    model_rmse, mean_rmse = models.holdout_rmse(features)
    assert model_rmse < 0.5 * mean_rmse
    assert features.count() == staff.select("staff_id").distinct().count()


def test_salary_model_not_worse_than_mean_on_tables(spark, sf001):
    from ferry.plans.common import employees

    model_rmse, mean_rmse = models.holdout_rmse(models.salary_features(employees(spark, sf001)))
    assert model_rmse <= 1.01 * mean_rmse
