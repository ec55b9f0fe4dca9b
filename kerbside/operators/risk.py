"""Late-payment risk of unpaid fines, learned from past payment outcomes.

A fine whose deadline has passed by the reporting instant has an outcome:
late when it is still unpaid or was paid after its deadline. A logistic
regression (Spark ML, trained with distributed tree aggregation) learns the
chance of a late payment from the fine's zone, amount, time of issue, the
plate's registration and its number of earlier fines; unpaid fines still within
their deadline are scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.plates import plate_format_ok
from kerbside.operators.lookups import with_zone
from kerbside.sources.register import Register

NUMERIC = ["amount", "amount_missing", "hour", "weekday", "registered", "plate_fines", "standard_plate"]


def fine_features(register: Register) -> DataFrame:
    """One row per dated fine with its model inputs and its payment outcome columns."""
    fines = register.issued_fines.where(F.col("fine_date").isNotNull() & F.col("payment_deadline").isNotNull())
    # Only what was known when a fine was issued: the plate's fines before it.
    earlier = F.rank().over(Window.partitionBy("plate_number").orderBy("fine_date")) - 1
    cars = register.car_data.select("plate_number").distinct().withColumn("registered", F.lit(1.0))
    f = with_zone(fines.withColumn("plate_fines", earlier), register, "street_name").join(cars, "plate_number", "left")
    return f.select(
        "id", "plate_number", "payment_deadline", "already_paid", "payment_date",
        F.coalesce(F.col("zone_id"), F.lit(0)).cast("double").alias("zone"),
        F.coalesce(F.col("surcharge_rate"), F.lit(0.0)).alias("amount"),
        F.col("surcharge_rate").isNull().cast("double").alias("amount_missing"),
        F.hour("fine_date").cast("double").alias("hour"),
        F.dayofweek("fine_date").cast("double").alias("weekday"),
        F.coalesce(F.col("registered"), F.lit(0.0)).alias("registered"),
        F.log1p(F.col("plate_fines").cast("double")).alias("plate_fines"),
        plate_format_ok(F.col("plate_number")).cast("double").alias("standard_plate"))


def outcomes(features: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Fines due before ``as_of`` with label 1.0 when paid late or not at all."""
    due = features.where(F.col("payment_deadline") < F.lit(as_of))
    late = ((F.col("already_paid") != "YES")
            | (F.col("payment_date").isNotNull() & (F.col("payment_date") > F.col("payment_deadline"))))
    return due.withColumn("label", late.cast("double"))


def risk_pipeline() -> Pipeline:
    encoder = OneHotEncoder(inputCols=["zone"], outputCols=["zone_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["zone_vec", *NUMERIC], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[encoder, assembler, model])


def train(labelled: DataFrame) -> PipelineModel:
    return risk_pipeline().fit(labelled)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("risk", vector_to_array(F.col("probability"))[1])


def late_payment_risk(register: Register, as_of: dt.datetime) -> DataFrame:
    """Unpaid fines not yet due at ``as_of``, with the estimated chance of a late payment."""
    feats = fine_features(register).checkpoint(eager=True)
    model = train(outcomes(feats, as_of))
    pending = feats.where((F.col("already_paid") == "NO") & (F.col("payment_deadline") >= F.lit(as_of)))
    return score(model, pending).select("id", "plate_number", "payment_deadline", "risk")
