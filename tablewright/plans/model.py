"""Trip duration model: learn duration from pickup time, place, passengers
and vendor on the clean trips, and report held-out accuracy.

Training is Spark ML (gradient-boosted trees), so it runs distributed over
the clean table. Trips are split into training and held-out sets by a hash
of the trip id, which keeps the split stable across runs and partitionings.
The target is ``log(1 + duration)``, so long trips do not dominate the
error; the report compares the model with predicting the training mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.trips import clean_trips, read_trips
from tablewright.session import new_work_dir
from tablewright.sources.warehouse import stored

FEATURES = ("weekday", "hour_of_day", "pickup_longitude", "pickup_latitude", "passenger_count", "vendor_id")
HELD_OUT_PERCENT = 20


def duration_frame(clean: DataFrame) -> DataFrame:
    """Features, log target and the train / held-out split of clean trips."""
    held_out = F.pmod(F.xxhash64("id"), F.lit(100)) < HELD_OUT_PERCENT
    return clean.select(
        "id",
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
        F.log1p(F.col("trip_duration").cast("double")).alias("label"),
        held_out.alias("held_out"),
    ).filter(F.col("label").isNotNull())


def fit_duration_model(train: DataFrame, max_iter: int = 20, max_depth: int = 4, seed: int = 0):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="skip")
    booster = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[assembler, booster]).fit(train)


def evaluate(model, frame: DataFrame) -> DataFrame:
    """RMSE and R² of the model and of the training-mean baseline, per split."""
    train_mean = frame.filter(~F.col("held_out")).agg(F.avg("label")).first()[0]
    scored = model.transform(frame)
    err = F.col("prediction") - F.col("label")
    base = F.lit(train_mean) - F.col("label")
    stats = scored.groupBy(F.when(F.col("held_out"), "held_out").otherwise("train").alias("split")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sqrt(F.avg(err * err)).alias("rmse_log"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse_log"),
    )
    return stats.withColumn(
        "r2", 1 - (F.col("rmse_log") * F.col("rmse_log")) / (F.col("baseline_rmse_log") * F.col("baseline_rmse_log"))
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the clean trips and report accuracy on training and held-out trips."""
    clean = duration_frame(clean_trips(read_trips(spark, data_dir)))
    frame = stored(clean, new_work_dir(spark, "duration_frame"))  # training reads it many times
    model = fit_duration_model(frame.filter(~F.col("held_out")))
    return evaluate(model, frame)
