"""Model jobs: predicting missing daily plot yields."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions.text import leading_date, number
from fieldlens.sources.landing import Survey

FEATURE_ANSWERS = {"area_text": "plot_area_rai", "tenure": "plot_PGS_tenure",
                   "crop": "plot_crop_main", "planted": "plot_date_planted",
                   "yield_text": "plot_PGS_yield_day"}


def _code(c: str):
    """Category code with blanks named, since model attributes need names."""
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("(blank)")).otherwise(F.col(c))


def plot_features(plots: DataFrame) -> DataFrame:
    """Model inputs per plot: numeric area, tenure and crop codes (blank as
    '(blank)'), planting year, and the reported yield when it is a number."""
    return plots.select(
        "load_id", "record_no",
        _code("tenure").alias("tenure"), _code("crop").alias("crop"),
        number("area_text").alias("area"),
        F.year(leading_date("planted")).cast("double").alias("planted_year"),
        number("yield_text").alias("observed_yield"))


def yield_model(features: DataFrame, upper_quantile: float = 0.99) -> Pipeline:
    """Pipeline: impute area and planting year by median, one-hot tenure and
    crop, then linear regression on the reported yield."""
    stages = [
        Imputer(inputCols=["area", "planted_year"], outputCols=["area_f", "planted_f"],
                strategy="median"),
        StringIndexer(inputCols=["tenure", "crop"], outputCols=["tenure_i", "crop_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["tenure_i", "crop_i"], outputCols=["tenure_v", "crop_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["area_f", "planted_f", "tenure_v", "crop_v"],
                        outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="observed_yield",
                         predictionCol="predicted_yield", regParam=0.01, loss="huber"),
    ]
    return Pipeline(stages=stages)


def fit_and_predict(features: DataFrame) -> DataFrame:
    """Train on all plots with a reported yield of 0 or more and predict for
    every plot.  The Huber loss keeps typing errors, such as an 11-digit
    yield, from dominating."""
    train = features.filter(F.col("observed_yield") >= 0)
    if train.isEmpty():
        # Nothing reported to learn from: no prediction.
        return features.withColumn("predicted_yield", F.lit(None).cast("double"))
    model = yield_model(features).fit(train)
    return model.transform(features)


def plot_yield_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current plot with its reported yield (when a number), the
    model's predicted yield, and the imputed yield: reported if present,
    else predicted (floored at 0)."""
    plots = Survey(spark, base_dir).plots.answers(FEATURE_ANSWERS)
    scored = fit_and_predict(plot_features(plots))
    predicted = F.greatest(F.col("predicted_yield"), F.lit(0.0))
    return scored.select("load_id", "record_no", "tenure", "crop", "area", "planted_year",
                         "observed_yield", predicted.alias("predicted_yield"),
                         F.coalesce("observed_yield", predicted).alias("imputed_yield"))
