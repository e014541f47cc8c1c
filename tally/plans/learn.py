"""Learned models over flight records, built with Spark ML pipelines.

The delay classifier predicts whether a flight arrives 15 or more minutes late
from schedule facts only (calendar, scheduled clock times and duration,
carrier, airports, distance) - never from actual times, delays, cancellation
or diversion fields, which are unknown before departure.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.lineage import scratch_path
from tally.sources.tables import load

LATE_MINUTES = 15
FIRST_SCORED_YEAR = 2008
CATEGORICAL = ["carrier", "scode", "dcode", "month_c", "dow_c", "dep_hour", "arr_hour"]
NUMERIC = ["log_dist", "sched_minutes", "sched_missing", "day_frac"]


def schedule_features(flights: DataFrame) -> DataFrame:
    """Add the model's input columns, derived from schedule fields only."""
    return flights.select(
        "*",
        F.col("month").cast("string").alias("month_c"),
        F.col("dow").cast("string").alias("dow_c"),
        F.expr("sdtime div 100").cast("string").alias("dep_hour"),
        F.expr("satime div 100").cast("string").alias("arr_hour"),
        F.log1p(F.coalesce(F.col("dist"), F.lit(0)).cast("double")).alias("log_dist"),
        (F.coalesce(F.col("setime"), F.lit(0)).cast("double") / 60.0).alias("sched_minutes"),
        F.col("setime").isNull().cast("double").alias("sched_missing"),
        (F.coalesce(F.col("day"), F.lit(15)).cast("double") / 31.0).alias("day_frac"),
        (F.col("adelay") >= LATE_MINUTES).alias("label"),
    )


def delay_pipeline() -> Pipeline:
    indexed = [f"{c}_i" for c in CATEGORICAL]
    onehot = [f"{c}_v" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
            VectorAssembler(inputCols=onehot + NUMERIC, outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label_d", maxIter=20, regParam=0.001
            ),
        ]
    )


def training_rows(flights: DataFrame) -> DataFrame:
    return schedule_features(
        flights.where((F.col("year") < FIRST_SCORED_YEAR) & F.col("adelay").isNotNull())
    ).withColumn("label_d", F.col("label").cast("double"))


def scored_rows(flights: DataFrame) -> DataFrame:
    return schedule_features(
        flights.where((F.col("year") == FIRST_SCORED_YEAR) & F.col("adelay").isNotNull())
    )


def fit_delay_model(flights: DataFrame) -> PipelineModel:
    """Fit on flights before the first scored year that have a recorded delay."""
    return delay_pipeline().fit(training_rows(flights))


def score_flights(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """``(year, month, day, carrier, fn, scode, dcode, sdtime, label, score)``."""
    scored = model.transform(scored_rows(flights))
    return scored.select(
        "year", "month", "day", "carrier", "fn", "scode", "dcode", "sdtime", "label",
        vector_to_array("probability")[1].alias("score"),
    )


def flight_delay_classifier(flights: DataFrame, model_path: str) -> DataFrame:
    """Fit, save the fitted pipeline to ``model_path``, reload it and score."""
    fit_delay_model(flights).write().save(model_path)
    return score_flights(PipelineModel.load(model_path), flights)


def flight_delay_classifier_from(spark: SparkSession, root: str) -> DataFrame:
    flights = load(spark, root, "flights")
    return flight_delay_classifier(flights, scratch_path(spark, "flight_delay_model"))
