"""Forecasts of app revenue from a user's first week."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from engagekit.operators.encoding import frequency_dictionary, index_columns, keyed_split
from engagekit.operators.ordering import materialize
from engagekit.plans.models import latest_model_dir, new_model_dir, publish_model
from engagekit.sources.tables import load_table

# Days whose revenue is known when the forecast is made, and the day it is made for.
KNOWN_DAYS, TARGET_DAY = 7, 30
CATEGORIES = ("app_id", "country")
TRAIN_SHARE, SEED = 0.8, 42
TREES, TREE_DEPTH, STEP, SAMPLED = 40, 4, 0.1, 0.8


def finite(column: str) -> Column:
    """The value, or NULL where it is NaN or infinite."""
    return F.when(F.abs(column) < float("inf"), F.col(column))


def first_week_rows(ltv: DataFrame) -> DataFrame:
    """Distinct snapshots with a whole first week of ad revenue, as model inputs.

    ``known`` is the revenue by day 6, ``actual`` that by day 30 where it is there. Inputs are
    the revenue of the first week, day by day, and what is known at the install: the
    weekday and month, the app and the country. ``split`` keeps a user's rows on one side.
    """
    ad, bought = ([f"ltv_{kind}_d{k}" for k in range(KNOWN_DAYS)] for kind in ("ad", "iap"))
    rows = ltv.distinct().select(
        "user_pseudo_id", "app_id", "install_date", "country", finite(f"ltv_ad_d{TARGET_DAY}").alias("actual"),
        *[finite(c).alias(c) for c in ad], *[F.coalesce(finite(c), F.lit(0.0)).alias(c) for c in bought],
        F.coalesce(F.weekday("install_date"), F.lit(-1)).alias("install_weekday"),
        F.coalesce(F.month("install_date"), F.lit(0)).alias("install_month"))
    rows = rows.dropna(subset=ad).withColumn("known", F.col(ad[-1]))
    return keyed_split(rows, "user_pseudo_id", TRAIN_SHARE, SEED).withColumn(
        "split", F.when(F.col("actual").isNull(), "forecast").otherwise(F.col("split")))


def with_inputs(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``inputs``: the vector of the model's inputs. Unseen categories share the last index."""
    indexes = {c: f"{c}_index" for c in CATEGORIES}
    names = [f"ltv_{kind}_d{k}" for kind in ("ad", "iap") for k in range(KNOWN_DAYS)]
    return VectorAssembler(inputCols=[*names, "install_weekday", "install_month", *indexes.values()], outputCol="inputs").transform(
        index_columns(rows, dictionary, indexes, handle_invalid="keep"))


def train_forecast(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Fit boosted trees on the train rows and save them at ``path`` with their dictionary.

    The trees learn what is earned between day 6 and day 30. Categories are numbered by how
    frequent they are among the train rows, so any number of them is one input each.
    """
    train = rows.where(F.col("split") == "train")
    frequency_dictionary(train, list(CATEGORIES)).write.parquet(f"{path}/dictionary")
    examples = with_inputs(train, spark.read.parquet(f"{path}/dictionary")).withColumn(
        "growth", F.col("actual") - F.col("known")).persist(StorageLevel.MEMORY_AND_DISK)
    if not examples.isEmpty():
        GBTRegressor(featuresCol="inputs", labelCol="growth", predictionCol="growth_forecast", maxIter=TREES, maxDepth=TREE_DEPTH,
                     stepSize=STEP, subsamplingRate=SAMPLED, seed=SEED).fit(examples).write().save(f"{path}/trees")
    examples.unpersist()


def predict(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Add ``prediction``, the revenue by day 30, from the model saved at ``path``.

    A model without any train row expects no more revenue than there is by day 6.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary")
    if dictionary.isEmpty():
        return rows.withColumn("prediction", F.col("known"))
    return GBTRegressionModel.load(f"{path}/trees").transform(with_inputs(rows, dictionary)).withColumn(
        "prediction", F.col("known") + F.col("growth_forecast"))


def fit_quality(predictions: DataFrame) -> DataFrame:
    """R² and root mean squared error per split with known revenue."""
    squares = F.sum((F.col("actual") - F.col("prediction")) ** 2)
    return predictions.where(F.col("actual").isNotNull()).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), (1 - F.try_divide(squares, F.var_pop("actual") * F.count(F.lit(1)))).alias("r2"),
        F.sqrt(squares / F.count(F.lit(1))).alias("rmse"))


def ltv_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Ad revenue by day 30 of every user with a whole first week, also where day 30 lies ahead.

    Fits a new model, and saves it with its encoders and a report of its fit.
    """
    rows = materialize(first_week_rows(load_table(spark, base, "ltv_snapshots")))
    path = new_model_dir(spark, "ltv_forecast", base)
    train_forecast(spark, rows, path)
    predictions = predict(spark, rows, path)
    fit_quality(predictions).write.parquet(f"{path}/report")
    publish_model(spark, path)
    return predictions.select("user_pseudo_id", "app_id", "install_date", "split", "actual", "prediction")


def ltv_forecast_quality(spark: SparkSession, base: str) -> DataFrame:
    """R² and root mean squared error of a new forecast model on its train and holdout users."""
    ltv_forecast(spark, base)
    return spark.read.parquet(f"{latest_model_dir(spark, 'ltv_forecast', base)}/report")
