"""A tuned model of course ratings, checked on ratings that it hasn't seen."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import to_rating
from engagekit.operators.encoding import keyed_split
from engagekit.operators.ordering import materialize
from engagekit.plans.models import dense_ids, latest_model_dir, new_model_dir, publish_model
from engagekit.sources.tables import from_rows, load_table

TRAIN_SHARE, SEED, INNER_SEED = 0.8, 42, 43
RANK, ROUNDS = 8, 10
# (ratings that count as evidence against an effect, penalty on the factors or None without factors).
SETTINGS = ((25.0, None), (100.0, None), (100.0, 10.0), (100.0, 40.0))


def rating_rows(raw: DataFrame) -> DataFrame:
    """Finite ratings with dense int ids (``user``, ``item``) and their split; a user's ratings of one course stay together."""
    finite = raw.where(F.abs("proportionWatched") < float("inf")).select("userId", "courseId", to_rating("proportionWatched").alias("rating"))
    keyed = keyed_split(finite.withColumn("__pair", F.concat_ws(":", "userId", "courseId")), "__pair", TRAIN_SHARE, SEED)
    inner = keyed_split(keyed, "__pair", TRAIN_SHARE, INNER_SEED, out="part").drop("__pair")
    return materialize(inner.join(dense_ids(finite, "userId", "user"), "userId").join(dense_ids(finite, "courseId", "item"), "courseId"))


def fit(spark: SparkSession, train: DataFrame, setting: tuple[float, float | None], path: str) -> None:
    """Save a model at ``path``: the mean, an effect per course and per user, and factors of what is left.

    Effects are drawn towards 0 where there are few ratings, so rare users and courses stay near the mean.
    """
    evidence, penalty = setting
    mean = train.agg(F.avg("rating")).first()[0] or 0.0
    from_rows(spark, [(mean,)], "mean double").write.parquet(f"{path}/mean")
    left = train.withColumn("left", F.col("rating") - mean)
    for key in ("item", "user"):
        effects = left.groupBy(key).agg((F.sum("left") / (F.count(F.lit(1)) + evidence)).alias(f"{key}_effect"))
        effects.write.parquet(f"{path}/{key}")
        left = left.join(spark.read.parquet(f"{path}/{key}"), key).withColumn("left", F.col("left") - F.col(f"{key}_effect"))
    if penalty is not None and mean:
        ALS(rank=RANK, maxIter=ROUNDS, regParam=penalty, userCol="user", itemCol="item", ratingCol="left", coldStartStrategy="nan",
            seed=SEED).fit(left).write().save(f"{path}/factors")


def predict(spark: SparkSession, rows: DataFrame, setting: tuple[float, float | None], path: str) -> DataFrame:
    """Add ``prediction`` to (user, item) rows; what the model doesn't know adds nothing to the mean."""
    mean = spark.read.parquet(f"{path}/mean").first()[0]
    known = rows.join(spark.read.parquet(f"{path}/item"), "item", "left").join(spark.read.parquet(f"{path}/user"), "user", "left")
    parts = [F.coalesce(f"{key}_effect", F.lit(0.0)) for key in ("item", "user")]
    if setting[1] is not None and mean:
        known = ALSModel.load(f"{path}/factors").setPredictionCol("__factors").transform(known)
        parts.append(F.nanvl(F.coalesce(F.col("__factors").cast("double"), F.lit(0.0)), F.lit(0.0)))
    return known.withColumn("prediction", sum(parts, F.lit(mean))).drop("item_effect", "user_effect", "__factors")


def _rmse(rows: DataFrame) -> float:
    return rows.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0] or 0.0


def rating_model(spark: SparkSession, base: str) -> DataFrame:
    """Every rating with its split and the prediction of the tuned model, which is saved with a report."""
    rows = rating_rows(load_table(spark, base, "course_ratings"))
    path = new_model_dir(spark, "rating_model", base)
    train = rows.where(F.col("split") == "train")
    inner, checked = (train.where(F.col("part") == p) for p in ("train", "holdout"))
    errors = []
    for i, setting in enumerate(SETTINGS):
        fit(spark, inner, setting, f"{path}/candidate-{i}")
        errors.append(_rmse(predict(spark, checked, setting, f"{path}/candidate-{i}")))
    best = SETTINGS[errors.index(min(errors))]
    fit(spark, train, best, f"{path}/model")
    predicted = materialize(predict(spark, rows, best, f"{path}/model"))
    mean = F.lit(spark.read.parquet(f"{path}/model/mean").first()[0])
    report = predicted.groupBy("split").agg(
        F.count(F.lit(1)).alias("ratings"), F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("rating") - mean) ** 2)).alias("rmse_of_mean"), F.lit(best[0]).alias("evidence"),
        F.lit(best[1]).cast("double").alias("penalty"))
    report.write.parquet(f"{path}/report")
    publish_model(spark, path)
    return predicted.select("userId", "courseId", "split", "rating", "prediction")


def rating_model_quality(spark: SparkSession, base: str) -> DataFrame:
    """Root mean squared error of a new rating model on train and holdout, beside that of the mean rating, with its settings."""
    rating_model(spark, base)
    return spark.read.parquet(f"{latest_model_dir(spark, 'rating_model', base)}/report")
