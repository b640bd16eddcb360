"""A model of who leaves, learned from the current employees.

Numbers are cut into quantile buckets and every bucket, category and missing
value gets a weight of its own in a logistic regression, so that outliers,
NULLs and curved effects need no special care.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, QuantileDiscretizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, reliable_checkpoint
from .warehouse import FACT_EXTRA, FACT_MEASURES

NUMBERS = ["age", "education", "monthly_rate", *FACT_EXTRA, *FACT_MEASURES]
CATEGORIES = ["overtime", "business_travel", "gender", "marital_status", "department_id", "job_role_id",
              "education_field_id"]


def model_inputs(employees: DataFrame) -> DataFrame:
    """``employee_number``, ``attrition`` and the attributes as the model takes them."""
    return employees.select(
        "employee_number", "attrition", *[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in NUMBERS],
        *[F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c) for c in CATEGORIES])


def fit(inputs: DataFrame, buckets: int = 8) -> PipelineModel:
    """Fit on rows whose attrition is 'Yes' or 'No'.

    One neutral row of each outcome is added, so that a table that is empty or
    knows one outcome only still gives a model."""
    neutral = inputs.sparkSession.range(0, 2, 1, 1).select(
        F.lit(None).cast("long").alias("employee_number"), F.when(F.col("id") == 0, "No").otherwise("Yes").alias("attrition"), *[F.lit(0.0).alias(c) for c in NUMBERS],
        *[F.lit("missing").alias(c) for c in CATEGORIES])
    rows = inputs.unionByName(neutral).withColumn("label", (F.col("attrition") == "Yes").cast("double"))
    places = [f"{c}_place" for c in NUMBERS]
    inputs_to_features = Pipeline(stages=[
        QuantileDiscretizer(inputCols=NUMBERS, outputCols=places, numBuckets=buckets, handleInvalid="keep"),
        FeatureHasher(inputCols=places + CATEGORIES, categoricalCols=places, outputCol="features", numFeatures=1 << 12),
    ]).fit(rows)
    # The regression reads its rows twice, and hashing them takes longer than learning from them.
    features = inputs_to_features.transform(rows).select("label", "features").persist()
    try:
        regression = LogisticRegression(regParam=0.005, maxIter=20, standardization=False).fit(features)
    finally:
        features.unpersist()
    return PipelineModel([*inputs_to_features.stages, regression])


def score(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """``employee_number``, ``attrition`` and the ``probability`` of leaving."""
    return model.transform(inputs).select("employee_number", "attrition",
                                          vector_to_array("probability")[1].alias("probability"))


def reloaded(model: PipelineModel) -> PipelineModel:
    """The model saved and loaded again. A fresh one keeps a summary of its training that
    holds the session, which can't be sent to tasks once a write was observed in it."""
    path = f"{checkpoint_dir(SparkSession.active())}/model-{uuid.uuid4().hex}"
    model.save(path)
    return PipelineModel.load(path)


def cross_scored(employees: DataFrame, folds: int = 3) -> tuple[DataFrame, PipelineModel]:
    """(probability of every employee from a model that never saw them, model of all employees)."""
    inputs = reliable_checkpoint(model_inputs(employees.where(F.col("attrition").isin("Yes", "No"))))
    fold = F.pmod(F.xxhash64("employee_number"), F.lit(folds))
    parts = [score(reloaded(fit(inputs.where(fold != k))), inputs.where(fold == k)) for k in range(folds)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out, fit(inputs)
