"""Learned probability of leaving, as a counterpart to the rule-based risk score.

Label: the employee has a termination date.  Each employee is seen as of one day:
leavers the day they left, all others a day drawn evenly from their time in the
company.  Only data dated before that day count.  Dates and numbers of records are no
features, and missing values become the mean, so that the length of a history does not
tell who has left.  A logistic regression in a Spark ML pipeline is fitted on a seeded split of employees;
the held-out ROC area is reported and the fitted pipeline stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from staffscope.functions import dates
from staffscope.functions.numeric import nan_to_null
from staffscope.plans.loads import facts_from_inbox

NUMERIC_FEATURES = ["avg_rating", "last_rating", "last_salary", "agreeableness", "neuroticism", "psycap"]


def employee_features(staff_master, review_extract, inbox, pay_history, job_catalog,
                      as_of: dt.date = dates.DEFAULT_AS_OF) -> DataFrame:
    """One row per employee with the label and what was known the day before ``seen_on``."""
    share = F.pmod(F.xxhash64("employee_id"), F.lit(10_000)) / 10_000
    drawn = F.date_add("hire_date", F.floor(share * F.greatest(F.datediff(F.lit(as_of), "hire_date"), F.lit(0))).cast("int"))
    staff = staff_master.select("employee_id", "department_id", "job_id", "termination_date", "hire_date",
                                F.coalesce("termination_date", drawn).alias("seen_on"))
    seen = staff.select("employee_id", "seen_on")

    def known(rows: DataFrame, date_col: str) -> DataFrame:
        return rows.join(seen, "employee_id").where(F.col(date_col) < F.col("seen_on")).groupBy("employee_id")

    reviews = review_extract.select("employee_id", "review_date", nan_to_null(F.col("overall_rating")).alias("rating")) \
        .where(F.col("rating").between(1.0, 5.0))
    reviews = known(reviews, "review_date").agg(
        F.avg("rating").alias("avg_rating"), F.max(F.struct("review_date", "rating"))["rating"].alias("last_rating"))
    pay = pay_history.where("base_salary is not null").select("employee_id", "effective_date", F.col("base_salary").cast("double").alias("salary"))
    pay = known(pay, "effective_date").agg(F.max(F.struct("effective_date", "salary"))["salary"].alias("last_salary"))

    def scores(kind: str, columns: dict[str, str]) -> DataFrame:
        facts = facts_from_inbox(inbox, staff_master, kind).withColumn("day", F.to_date(F.col("assessment_date_id").cast("string"), "yyyyMMdd"))
        return known(facts, "day").agg(*[F.avg(F.col(c).cast("double")).alias(name) for name, c in columns.items()])

    big_five = scores("BigFive", {"agreeableness": "agreeableness_t_score", "neuroticism": "neuroticism_t_score"})
    rows = staff.join(job_catalog.select("job_id", "job_level"), "job_id", "left")
    for known_rows in (reviews, pay, big_five, scores("PsyCap", {"psycap": "psycap_composite"})):
        rows = rows.join(known_rows, "employee_id", "left")
    return rows.select(
        "employee_id", F.col("termination_date").isNotNull().cast("double").alias("label"),
        *NUMERIC_FEATURES,
        F.coalesce(F.col("department_id").cast("string"), F.lit("none")).alias("department"),
        F.coalesce("job_level", F.lit("none")).alias("level"))


def attrition_pipeline(seed: int = 42) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["department", "level"], outputCols=["department_ix", "level_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["department_ix", "level_ix"], outputCols=["department_vec", "level_vec"],
                      handleInvalid="keep"),
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=NUMERIC_FEATURES),
        VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["numeric_scaled", "department_vec", "level_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           elasticNetParam=0.0),
    ])


def fit_attrition(features: DataFrame, model_path: str | None = None, seed: int = 42,
                  holdout: float = 0.25) -> tuple[PipelineModel, float]:
    """Fit on a seeded split of employees; returns the model and the held-out ROC area."""
    train, test = features.randomSplit([1.0 - holdout, holdout], seed=seed)
    model = attrition_pipeline(seed).fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    auc = evaluator.evaluate(model.transform(test))
    if model_path:
        model.write().overwrite().save(model_path)
    return model, auc


def attrition_propensity(features: DataFrame, model: PipelineModel) -> DataFrame:
    scored = model.transform(features)
    return scored.select("employee_id", F.get(vector_to_array(F.col("probability")), 1).alias("p_leave"))
