"""Learned and scored views: salary imputation and payment anomaly flags.

Both run as distributed Spark jobs: the regression is fitted by MLlib over the
partitioned rows, and anomaly statistics are merged partial aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.text import code_upper, label_lower
from ferry.plans.common import current_employees, current_payments, employees, payments
from ferry.plans.loads import write_and_read_back
from ferry.sources.parquet import read_table

_DAY_MICROS = 86_400_000_000


def salary_features(emps: DataFrame) -> DataFrame:
    """Model inputs per current employee, with the tenure at the version's update."""
    return _features(current_employees(emps), "employee_id", F.to_date("updated_at"))


def staff_features(staff: DataFrame, extracted_on: dt.date) -> DataFrame:
    """Model inputs per person of a staff register, with the tenure on the day of the
    extract. Repeated rows count once."""
    return _features(staff.distinct(), "staff_id", F.lit(extracted_on))


def _features(people: DataFrame, id_col: str, on: Column) -> DataFrame:
    """Department and normalised status as categories (missing ones as their own
    category), tenure in years, and ``label`` -- the salary when it is a number."""
    tenure = F.months_between(on, F.col("hired_on")) / F.lit(12.0)
    usable = F.col("salary").isNotNull() & ~F.isnan("salary")
    return people.select(
        id_col,
        "department_id",
        "status",
        F.coalesce(F.col("department_id").cast("string"), F.lit("none")).alias("dept_cat"),
        F.coalesce(label_lower("status"), F.lit("unknown")).alias("status_cat"),
        tenure.cast("double").alias("tenure_years"),
        "salary",
        F.when(usable, F.col("salary")).alias("label"),
    )


#: Ridge penalties tried when fitting the salary model, in units of the label's
#: standard deviation (MLlib divides the penalty by it internally).
REG_PARAMS = [0.01, 0.1, 1.0, 10.0]


def salary_pipeline() -> tuple[Pipeline, LinearRegression]:
    """Category indexing and one-hot encoding, tenure imputation (median) and a
    ridge-regularised linear regression on salary."""
    reg = LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction", elasticNetParam=0.0)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["dept_cat", "status_cat"], outputCols=["dept_idx", "status_idx"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["dept_idx", "status_idx"], outputCols=["dept_vec", "status_vec"], handleInvalid="keep"),
            Imputer(inputCols=["tenure_years"], outputCols=["tenure_filled"], strategy="median"),
            VectorAssembler(inputCols=["dept_vec", "status_vec", "tenure_filled"], outputCol="features"),
            reg,
        ]
    )
    return pipeline, reg


def fit_salary_model(features: DataFrame, seed: int = 11) -> PipelineModel:
    """Fit the pipeline on the rows that have a usable salary, choosing the ridge
    penalty by 3-fold cross-validation, so a weak signal shrinks towards the
    mean instead of fitting noise. The feature stages are fitted once and their
    vectors cached (memory, spilling to disk); only the regression is refitted
    per fold and penalty."""
    usable = features.where(F.col("label").isNotNull())
    pipeline, reg = salary_pipeline()
    prep = Pipeline(stages=pipeline.getStages()[:-1]).fit(usable)
    vectors = prep.transform(usable).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spread = vectors.agg(F.stddev("label")).first()[0] or 1.0
        grid = ParamGridBuilder().addGrid(reg.regParam, [r * spread for r in REG_PARAMS]).build()
        search = CrossValidator(
            estimator=reg,
            estimatorParamMaps=grid,
            evaluator=RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse"),
            numFolds=3,
            parallelism=4,
            seed=seed,
        )
        best = search.fit(vectors).bestModel
    finally:
        vectors.unpersist()
    return PipelineModel(stages=list(prep.stages) + [best])


def impute_salaries(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Every person with the model's prediction and the salary to load: the
    known salary where usable, else the prediction."""
    scored = model.transform(features)
    return scored.select(
        features.columns[0],
        "department_id",
        "status",
        "tenure_years",
        "salary",
        F.col("prediction").alias("predicted_salary"),
        F.coalesce(F.col("label"), F.col("prediction")).alias("salary_filled"),
        F.col("label").isNull().alias("is_imputed"),
    )


def salary_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Current employees with missing or NaN salaries filled by a model learned
    from department, tenure and status."""
    features = salary_features(employees(spark, folder))
    return impute_salaries(features, fit_salary_model(features))


#: The day on which the subsidiary's staff register was extracted.
STAFF_EXTRACTED_ON = dt.date(2025, 12, 31)


def staff_salary_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """The subsidiary's staff with missing or NaN salaries filled by a model of its own
    pay scales, ready to be merged into one payroll."""
    features = staff_features(read_table(spark, folder, "subsidiary_staff"), STAFF_EXTRACTED_ON)
    return impute_salaries(features, fit_salary_model(features))


def holdout_rmse(features: DataFrame, fraction: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """(model RMSE, RMSE of the training mean) on a held-out share of the rows
    with a usable salary."""
    usable = features.where(F.col("label").isNotNull())
    train, test = usable.randomSplit([1 - fraction, fraction], seed)
    model = fit_salary_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test)
    row = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("mean"),
    ).first()
    return float(row["model"]), float(row["mean"])


# --- payment anomaly flags -------------------------------------------------------------

#: Weights of the anomaly signals in the score.
ANOMALY_WEIGHTS = {
    "amount": 0.5,
    "weekend": 1.0,
    "night": 0.5,
    "late_load": 1.0,
    "unknown_payee": 2.0,
    "inactive_payee": 1.5,
    "department_mismatch": 0.5,
    "repeated_amount": 1.5,
}


def score_payments(pays: DataFrame, emps: DataFrame, review_share: float = 0.01) -> DataFrame:
    """Score current payments for unusual amount, timing and payee patterns.

    amount_score is a robust z-score: the distance from the median amount of the
    payment's kind and currency in units of 1.4826 x the median absolute
    deviation (approximate quantiles, merged across tasks), on a logarithmic scale
    so that it keeps rising without drowning the other signals. Flags:
    paid on a weekend, paid between 22:00 and 06:00, loaded more than two days
    after payment, payee unknown, payee's current status terminated, charged to a
    department other than the payee's, and the same payee paid the same amount
    more than once on one day. ``score`` weighs them by ``ANOMALY_WEIGHTS``;
    ``flagged`` marks payments with a positive score at or above the approximate
    ``1 - review_share`` quantile of all scores.
    """
    cur = current_payments(pays).withColumn("__cur", code_upper("currency"))
    med = cur.groupBy("kind", "__cur").agg(F.percentile_approx("amount", 0.5, 10000).alias("__med"))
    med = med.select(F.struct("kind", "__cur").alias("__of"), "__med")
    cur = cur.withColumn("__of", F.struct("kind", "__cur"))
    with_med = cur.join(med, "__of", "left")
    mad = (
        with_med.select("__of", F.abs(F.col("amount") - F.col("__med")).alias("__dev"))
        .groupBy("__of")
        .agg(F.percentile_approx("__dev", 0.5, 10000).alias("__mad"))
    )
    spread = F.greatest(F.lit(1.4826) * F.col("__mad"), F.lit(0.01))
    distance = F.abs(F.col("amount") - F.col("__med")) / spread
    # Small enough, once its size is known, to be sent to every task.
    typical = write_and_read_back(pays.sparkSession, med.join(mad, "__of"), "typical_amounts")
    amount_score = F.log1p(distance)
    home = current_employees(emps).select(
        F.col("employee_id").alias("__emp"),
        F.col("department_id").alias("__home_dept"),
        (label_lower("status") == "terminated").alias("__terminated"),
    )
    day = F.to_date("paid_at")
    repeats = (
        cur.where(F.col("employee_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("employee_id", "amount", day.alias("__day"))
        .agg(F.count(F.lit(1)).alias("__same"))
        .where(F.col("__same") > 1)
    )
    hour = F.hour("paid_at")
    delay = F.timestamp_diff("MICROSECOND", F.col("paid_at"), F.col("loaded_at"))
    scored = (
        cur.join(typical, "__of", "left")
        .join(home, F.col("employee_id") == F.col("__emp"), "left")
        .withColumn("__day", day)
        .join(repeats, ["employee_id", "amount", "__day"], "left")
        .select(
            "payment_id",
            "employee_id",
            "department_id",
            "amount",
            "kind",
            "paid_at",
            F.coalesce(amount_score, F.lit(0.0)).alias("amount_score"),
            F.dayofweek("paid_at").isin(1, 7).alias("weekend"),
            ((hour < 6) | (hour >= 22)).alias("night"),
            (delay > 2 * _DAY_MICROS).alias("late_load"),
            (F.col("employee_id").isNotNull() & F.col("__emp").isNull()).alias("unknown_payee"),
            F.coalesce(F.col("__terminated"), F.lit(False)).alias("inactive_payee"),
            F.coalesce(F.col("department_id") != F.col("__home_dept"), F.lit(False)).alias("department_mismatch"),
            F.col("__same").isNotNull().alias("repeated_amount"),
        )
    )
    w = ANOMALY_WEIGHTS
    score = F.col("amount_score") * w["amount"]
    for flag in [k for k in w if k != "amount"]:
        score = score + F.col(flag).cast("double") * w[flag]
    scored = scored.withColumn("score", score)
    scored = write_and_read_back(pays.sparkSession, scored, "payment_scores")
    cut = scored.select(F.percentile_approx("score", 1 - review_share, 10000)).scalar()
    return scored.withColumn("flagged", (F.col("score") > 0) & (F.col("score") >= cut))


def payment_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Current payments scored for anomalies, the top share flagged for review."""
    return score_payments(payments(spark, folder), employees(spark, folder))
