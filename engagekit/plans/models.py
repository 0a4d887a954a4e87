"""Model jobs: price regression, trial-conversion tree, retention classifier, recommender.

Models and their encoders are saved to a new folder below the session's
checkpoint root (``engagekit/models/<name>/<dataset digest>/<id>``) and
published in an append-only log there, where the scoring jobs find the latest;
a scoring job trains the model first if none was saved for its dataset yet.
"""

from __future__ import annotations

import hashlib
import sys
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from engagekit.functions.columns import group_country, label_at_least, to_rating
from engagekit.ml.features import (PRICE_CATEGORIES, RETENTION_CATEGORIES, price_rows, price_vectors,
                                   retention_rows, retention_vectors)
from engagekit.ml.models import grid, positive_probability, tune
from engagekit.ml.trees import leaf_rules, save_tree
from engagekit.operators.encoding import frequency_dictionary, keyed_split
from engagekit.operators.ordering import materialize, positions
from engagekit.plans.subscribers import latest_snapshots
from engagekit.session import work_dir
from engagekit.sources.tables import from_rows, load_table

# Seed of the keyed train/holdout splits and of the estimators.
SEED = 42
# Price model: train share, tuning grid (regParam x elasticNetParam), single ridge fit.
PRICE_TRAIN = 0.8
PRICE_REGS = (0.01, 0.1, 0.5)
PRICE_MIXES = (0.0, 0.5, 1.0)
PRICE_FIT_REG = 0.1
# Retention model: train share and tuning grid (regParam x elasticNetParam).
RETENTION_TRAIN = 0.9
RETENTION_REGS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
RETENTION_MIXES = (0.0, 0.5, 1.0)
# Conversion tree: train share, depth and bins per continuous feature.
CONVERSION_TRAIN = 0.9
TREE_DEPTH = 3
TREE_BINS = 32
# Recommender: factor rank, iterations, regularization; courses per user; users reported.
ALS_RANK = 10
ALS_ITERATIONS = 10
ALS_REG = 0.1
RECOMMENDATIONS = 5
REPORT_USERS = 5


def model_root(spark: SparkSession, name: str, base: str) -> str:
    digest = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:16]
    return work_dir(spark, "models", name, digest)


def new_model_dir(spark: SparkSession, name: str, base: str) -> str:
    """A fresh folder for one trained model and its encoders (never reused)."""
    return f"{model_root(spark, name, base)}/{uuid.uuid4().hex}"


def publish_model(spark: SparkSession, path: str) -> None:
    """Record ``path`` as the latest saved model of its kind (append-only log)."""
    root = path.rsplit("/", 1)[0]
    (from_rows(spark, [(path,)], "path string").withColumn("saved_at", F.current_timestamp())
     .coalesce(1).write.mode("append").json(f"{root}/_saved"))


def latest_model_dir(spark: SparkSession, name: str, base: str) -> str | None:
    try:
        log = spark.read.schema("path string, saved_at timestamp").json(
            f"{model_root(spark, name, base)}/_saved")
    except AnalysisException:
        return None
    row = log.orderBy(F.col("saved_at").desc(), F.col("path").desc()).first()
    return None if row is None else row["path"]


# ---------------------------------------------------------------- price model

def _price_data(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    rows = price_rows(load_table(spark, base, "house_listings"))
    dictionary = frequency_dictionary(rows, list(PRICE_CATEGORIES))
    return price_vectors(rows, dictionary), dictionary


def _regression(reg: float = PRICE_FIT_REG, mix: float = 0.0, max_iter: int = 100, tol: float = 1e-6) -> LinearRegression:
    return LinearRegression(featuresCol="vec", labelCol="price", regParam=reg, elasticNetParam=mix,
                            standardization=True, fitIntercept=True, maxIter=max_iter, tol=tol)


def price_linear_fit(spark: SparkSession, base: str) -> DataFrame:
    """Ridge (0.1) least-squares price model on all eligible sales: its coefficients.

    Features count by their population deviation, and the penalty is 0.1 over that of the
    price. Up to 4,096 features the normal equations are solved; more of them are fitted
    in passes over the rows, to the same minimum.
    """
    data, _ = _price_data(spark, base)
    model = _regression(max_iter=1000, tol=1e-12).fit(data)
    rows = [(-1, float(model.intercept))] + [(i, float(c)) for i, c in enumerate(model.coefficients)]
    return from_rows(spark, rows, "position int, coefficient double")


def _fit_report(predictions: DataFrame, split: str) -> DataFrame:
    stats = predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("price") - F.col("prediction")) ** 2).alias("sse"),
        F.var_pop("price").alias("var"))
    return stats.select(
        F.lit(split).alias("split"), "rows",
        (F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("rows"))).alias("r2"),
        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"))


def train_price_model(spark: SparkSession, base: str):
    """Tuned elastic-net price model; saved with its dictionary. Returns
    (model, chosen (reg, mix), candidate scores, split rows)."""
    data, dictionary = _price_data(spark, base)
    data = keyed_split(data, "listing_id", PRICE_TRAIN, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    train = data.where(F.col("split") == "train")
    estimator = _regression()
    maps = grid(estimator, regParam=PRICE_REGS, elasticNetParam=PRICE_MIXES)
    evaluator = RegressionEvaluator(labelCol="price", predictionCol="prediction", metricName="r2")
    tuned = tune(estimator, maps, train, "listing_id", evaluator)
    path = new_model_dir(spark, "price_model", base)
    tuned.model.write().save(f"{path}/regression")
    dictionary.write.parquet(f"{path}/dictionary")
    _candidate_frame(spark, tuned).write.parquet(f"{path}/candidates")
    publish_model(spark, path)
    return tuned, data


def _candidate_frame(spark: SparkSession, tuned) -> DataFrame:
    rows = [(float(m["regParam"]), float(m["elasticNetParam"]), float(s)) for m, s in tuned.candidates]
    return from_rows(spark, rows, "reg_param double, elastic_net_param double, validation_r2 double")


def price_model(spark: SparkSession, base: str) -> DataFrame:
    """Train and holdout fit of the tuned price model with the chosen penalties."""
    tuned, data = train_price_model(spark, base)
    scored = tuned.model.transform(data)
    reg = tuned.model.getRegParam()
    mix = tuned.model.getElasticNetParam()
    report = _fit_report(scored.where(F.col("split") == "train"), "train").unionByName(
        _fit_report(scored.where(F.col("split") == "holdout"), "holdout"))
    result = from_rows(spark, report.collect(), report.schema)
    data.unpersist()
    return result.select("split", "rows", "r2", "rmse", F.lit(float(reg)).alias("reg_param"),
                         F.lit(float(mix)).alias("elastic_net_param"))


def price_tuning_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Validation R² of each of the nine penalty pairs tried when tuning
    on the current sales."""
    train_price_model(spark, base)[1].unpersist()
    path = latest_model_dir(spark, "price_model", base)
    return spark.read.parquet(f"{path}/candidates")


def price_model_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Price estimates for every sale with a living area, from the saved model."""
    path = latest_model_dir(spark, "price_model", base)
    if path is None:
        train_price_model(spark, base)[1].unpersist()
        path = latest_model_dir(spark, "price_model", base)
    model = LinearRegressionModel.load(f"{path}/regression")
    dictionary = spark.read.parquet(f"{path}/dictionary")
    rows = price_rows(load_table(spark, base, "house_listings"), require_price=False)
    scored = model.transform(price_vectors(rows, dictionary))
    return scored.select("listing_id", "sale_date", "prediction")


# ---------------------------------------------------------- conversion tree

def _trials_labelled(spark: SparkSession, base: str) -> DataFrame:
    return (load_table(spark, base, "free_trials")
            .withColumn("country_group", group_country("country"))
            .withColumn("label", label_at_least("payments_made", 1).cast("double")))


CONVERSION_NUMBERS = ("rebill_period", "chapter_access_count", "seconds_watched")


def train_conversion_model(spark: SparkSession, base: str) -> tuple[PipelineModel, DataFrame]:
    """Depth-3 Gini tree on (rebill_period, chapter_access_count, seconds_watched,
    country index). The country index, fitted on all trials, is categorical
    through its column metadata, and is shown on standard error. Returns the saved
    pipeline and the split rows."""
    trials = keyed_split(_trials_labelled(spark, base), "trial_id", CONVERSION_TRAIN, SEED)
    indexer = StringIndexer(inputCol="country_group", outputCol="country_index",
                            stringOrderType="frequencyDesc").fit(trials)
    assembler = VectorAssembler(
        inputCols=[*CONVERSION_NUMBERS, "country_index"],
        outputCol="vec")
    tree = DecisionTreeClassifier(featuresCol="vec", labelCol="label", maxDepth=TREE_DEPTH,
                                  maxBins=TREE_BINS, impurity="gini", seed=SEED)
    model = Pipeline(stages=[indexer, assembler, tree]).fit(trials.where(F.col("split") == "train"))
    print("Country groups of the conversion tree:", ", ".join(f"{i} = {g}" for i, g in enumerate(indexer.labels)),
          file=sys.stderr)
    path = new_model_dir(spark, "conversion_model", base)
    model.write().save(f"{path}/pipeline")
    save_tree(model.stages[-1], f"{path}/tree")
    from_rows(spark, [(float(i), g) for i, g in enumerate(indexer.labels)],
                          "country_index double, country_group string").write.parquet(f"{path}/dictionary")
    publish_model(spark, path)
    return model, trials


def conversion_country_index(spark: SparkSession, base: str) -> DataFrame:
    """Which index stands for which country group in the latest saved conversion tree."""
    return spark.read.parquet(f"{latest_model_dir(spark, 'conversion_model', base)}/dictionary")


def conversion_model(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the conversion tree on its training and holdout trials."""
    model, trials = train_conversion_model(spark, base)
    scored = model.transform(trials)
    report = (scored.groupBy("split")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")))
    return from_rows(spark, report.collect(), "split string, rows bigint, accuracy double")


def conversion_tree_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Holdout trials with label, predicted label and the leaf's conversion share.

    The tree is fitted on the current trials.
    """
    model, trials = train_conversion_model(spark, base)
    scored = model.transform(trials.where(F.col("split") == "holdout"))
    return scored.select("trial_id", F.col("label").cast("int").alias("label"),
                         F.col("prediction").cast("int").alias("prediction"),
                         positive_probability().alias("probability"))


def conversion_tree_rules(spark: SparkSession, base: str) -> DataFrame:
    """The conversion tree fitted on the current trials, one rule per leaf with its trials and conversions.

    A trial meets a leaf's rule if its country group is listed and each number is above its
    ``_above`` and at most its ``_to`` bound, where there is one; it meets exactly one.
    """
    model, trials = train_conversion_model(spark, base)
    rules = leaf_rules(spark, f"{latest_model_dir(spark, 'conversion_model', base)}/tree",
                       [*CONVERSION_NUMBERS, "country_group"], {"country_group": model.stages[0].labels})
    leaf = F.coalesce(*[F.when(r.condition(), F.lit(i)) for i, r in enumerate(rules, 1)])
    counts = trials.groupBy(leaf.alias("leaf")).agg(F.count(F.lit(1)).alias("trials"), F.sum("label").cast("bigint").alias("converted"))
    bounds = [f"{c}_{side} double" for c in CONVERSION_NUMBERS for side in ("above", "to")]
    rows = [(i, list(r.within["country_group"]), *[side.get(c) for c in CONVERSION_NUMBERS for side in (r.above, r.up_to)], r.prediction)
            for i, r in enumerate(rules, 1)]
    shown = from_rows(spark, rows, f"leaf int, country_groups array<string>, {', '.join(bounds)}, prediction int")
    return shown.join(counts, "leaf", "left").select(
        *shown.columns[:-1], *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("trials", "converted")], "prediction")


# --------------------------------------------------------- retention model

def _retention_data(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    rows = retention_rows(load_table(spark, base, "subscriber_months"))
    dictionary = frequency_dictionary(rows, list(RETENTION_CATEGORIES), null_last=True)
    return retention_vectors(rows, dictionary), dictionary


def _logistic(reg: float = 0.0, mix: float = 0.0, max_iter: int = 100, tol: float = 1e-6) -> LogisticRegression:
    return LogisticRegression(featuresCol="vec", labelCol="label_d", regParam=reg, elasticNetParam=mix,
                              fitIntercept=True, standardization=True, threshold=0.5,
                              maxIter=max_iter, tol=tol, family="binomial")


def retention_logistic_fit(spark: SparkSession, base: str) -> DataFrame:
    """Unpenalised logistic regression of next-month retention: its coefficients."""
    data, _ = _retention_data(spark, base)
    data = data.withColumn("label_d", F.col("label").cast("double"))
    model = _logistic(0.0, 0.0, max_iter=500, tol=1e-12).fit(data)
    rows = [(-1, float(model.intercept))] + [(i, float(c)) for i, c in enumerate(model.coefficients)]
    return from_rows(spark, rows, "position int, coefficient double")


def train_retention_model(spark: SparkSession, base: str):
    data, dictionary = _retention_data(spark, base)
    data = (keyed_split(data, "subscriber_id", RETENTION_TRAIN, SEED)
            .withColumn("label_d", F.col("label").cast("double"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    estimator = _logistic()
    maps = grid(estimator, regParam=RETENTION_REGS, elasticNetParam=RETENTION_MIXES)
    evaluator = MulticlassClassificationEvaluator(labelCol="label_d", predictionCol="prediction",
                                                  metricName="accuracy")
    tuned = tune(estimator, maps, data.where(F.col("split") == "train"), "subscriber_id", evaluator)
    path = new_model_dir(spark, "retention_model", base)
    tuned.model.write().save(f"{path}/classifier")
    dictionary.write.parquet(f"{path}/dictionary")
    publish_model(spark, path)
    return tuned, data


def retention_model(spark: SparkSession, base: str) -> DataFrame:
    """Train and holdout accuracy of the tuned retention classifier, with its penalties."""
    tuned, data = train_retention_model(spark, base)
    scored = tuned.model.transform(data)
    report = (scored.groupBy("split")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.avg((F.col("prediction") == F.col("label_d")).cast("double")).alias("accuracy")))
    result = from_rows(spark, report.collect(), "split string, rows bigint, accuracy double")
    data.unpersist()
    return result.select("split", "rows", "accuracy",
                         F.lit(float(tuned.model.getRegParam())).alias("reg_param"),
                         F.lit(float(tuned.model.getElasticNetParam())).alias("elastic_net_param"))


def retention_model_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Retention probability of each subscriber's latest month when still active."""
    path = latest_model_dir(spark, "retention_model", base)
    if path is None:
        train_retention_model(spark, base)[1].unpersist()
        path = latest_model_dir(spark, "retention_model", base)
    model = LogisticRegressionModel.load(f"{path}/classifier")
    dictionary = spark.read.parquet(f"{path}/dictionary")
    latest = latest_snapshots(load_table(spark, base, "subscriber_months"))
    rows = latest.where(F.col("is_cancelled") == F.lit(False))
    scored = model.transform(retention_vectors(rows, dictionary))
    probability = positive_probability()
    return scored.select("subscriber_id", probability.alias("probability"),
                         F.when(probability > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"))


# ------------------------------------------------------------ recommender

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def dense_ids(ids: DataFrame, col: str, out: str) -> DataFrame:
    """(col, out): ``col``'s distinct values numbered 0.. in order (ALS needs int ids).

    The map grows with the users or courses, so it is hinted to be merged, never broadcast.
    """
    numbered = positions(ids.select(col).distinct(), [col], out)
    return materialize(numbered.select(col, F.col(out).cast("int").alias(out))).hint("merge")


def _ratings(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Ratings as (user int, item int, rating); plus id maps when ids exceed the int range."""
    raw = (load_table(spark, base, "course_ratings").where(F.col("proportionWatched").isNotNull())
           .select("userId", "courseId", to_rating("proportionWatched").alias("rating")))
    bounds = raw.agg(F.min("userId"), F.max("userId"), F.min("courseId"), F.max("courseId")).first()
    fits = all(b is None or INT_MIN <= b <= INT_MAX for b in bounds)
    if fits:
        return (raw.select(F.col("userId").cast("int").alias("user"),
                           F.col("courseId").cast("int").alias("item"), "rating"), None, None)
    users = dense_ids(raw, "userId", "user")
    items = dense_ids(raw, "courseId", "item")
    ratings = raw.join(users, "userId").join(items, "courseId").select("user", "item", "rating")
    return ratings, users, items


def fit_recommender(spark: SparkSession, base: str):
    """Explicit-feedback ALS (rank 10, 10 iterations, regularization 0.1).

    Returns (model, ratings, user id map, item id map); the maps are None when
    the platform ids already fit ALS's int ids.
    """
    als = ALS(rank=ALS_RANK, maxIter=ALS_ITERATIONS, regParam=ALS_REG, implicitPrefs=False,
              nonnegative=False, userCol="user", itemCol="item", ratingCol="rating",
              coldStartStrategy="nan", seed=SEED)
    ratings, users, items = _ratings(spark, base)
    return als.fit(ratings), ratings, users, items


def _flatten(recs: DataFrame, users: DataFrame | None, items: DataFrame | None) -> DataFrame:
    flat = recs.select("user", F.posexplode("recommendations").alias("pos", "rec")).select(
        "user", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.item").alias("item"), F.col("rec.rating").alias("rating"))
    if users is None:
        return flat.select(F.col("user").cast("bigint").alias("userId"), "rank",
                           F.col("item").cast("bigint").alias("courseId"), "rating")
    return (flat.join(users, "user").join(items, "item")
            .select("userId", "rank", "courseId", "rating"))


def course_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Top five courses (or fewer when fewer are rated) for every rated user."""
    model, _, users, items = fit_recommender(spark, base)
    return _flatten(model.recommendForAllUsers(RECOMMENDATIONS), users, items)


def recommendation_report(spark: SparkSession, base: str) -> DataFrame:
    """Recommendation sentences for five users (the smallest ids)."""
    model, ratings, user_map, item_map = fit_recommender(spark, base)
    users = ratings.select("user").distinct().orderBy("user").limit(REPORT_USERS)
    recs = _flatten(model.recommendForUserSubset(users, RECOMMENDATIONS), user_map, item_map)
    return recs.select(
        "userId", "rank",
        F.format_string("User %d: recommendation %d is course %d (predicted rating %.1f)",
                        "userId", "rank", "courseId", "rating").alias("line"))
