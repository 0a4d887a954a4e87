"""Model jobs: closed-form and maximum-likelihood checks, and the laws of each result."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagekit.plans import houses, models, subscribers
from tests.support import duck


def _features(df):
    rows = df.collect()
    return np.array([r.features for r in rows], dtype=float), np.array([float(r.label) for r in rows])


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
def test_price_linear_fit_is_the_ridge_minimiser(spark, request, base_name):
    sf001 = request.getfixturevalue(base_name)
    x, y = _features(houses.price_features(spark, sf001))
    n, p = x.shape
    mean, std = x.mean(0), x.std(0)
    live = std > 0
    xs = (x[:, live] - mean[live]) / std[live]
    ys = (y - y.mean()) / y.std()
    w = np.linalg.solve(xs.T @ xs / n + 0.1 / y.std() * np.eye(live.sum()), xs.T @ ys / n)
    coef = np.zeros(p)
    coef[live] = w * y.std() / std[live]
    intercept = y.mean() - coef @ mean
    got = {r.position: r.coefficient for r in models.price_linear_fit(spark, sf001).collect()}
    assert len(got) == p + 1
    assert got[-1] == pytest.approx(intercept, rel=1e-6, abs=1e-3)
    for j in range(p):
        assert got[j] == pytest.approx(coef[j], rel=1e-6, abs=1e-3)


def test_price_fit_handles_thousands_of_zipcodes(spark, tmp_path):
    # Made-up sales in 5,000 zipcodes, more than normal equations are solved for.
    rng = np.random.default_rng(2)
    codes = np.concatenate((np.arange(5000), rng.integers(0, 5000, 10_000)))
    rooms, size, n = rng.integers(1, 6, 15_000), rng.integers(500, 4000, 15_000), 15_000
    price = 50_000.0 * rooms + 150.0 * size + rng.normal(0, 1e5, 5000)[codes] + rng.normal(0, 3e4, n)
    spark.createDataFrame([(i, float(price[i]), int(rooms[i]), 1.0, int(size[i]), int(size[i]) // 2 + int(codes[i]) % 7, 1.0, 3, 7,
                            int(codes[i]), 0) for i in range(n)],
                          "listing_id long, price double, bedrooms int, bathrooms double, sqft_living int, sqft_above int, floors double, "
                          "condition int, grade int, zipcode int, waterfront int").write.parquet(f"{tmp_path}/house_listings.parquet")
    counts = np.bincount(codes)
    order = sorted(range(5000), key=lambda z: (-counts[z], str(z)))
    slot = np.empty(5000, int)
    slot[order] = np.arange(5000)
    x = np.zeros((n, 5 + 4999))
    x[:, :5] = np.c_[rooms, np.ones(n), size, (size // 2 + codes % 7) / size, np.ones(n)]
    held = np.flatnonzero(slot[codes] < 4999)
    x[held, 5 + slot[codes[held]]] = 1
    std = x.std(0)
    live = std > 1e-9
    xs, ys = (x[:, live] - x[:, live].mean(0)) / std[live], (price - price.mean()) / price.std()
    coef = np.zeros(x.shape[1])
    coef[live] = np.linalg.solve(xs.T @ xs / n + 0.1 / price.std() * np.eye(live.sum()), xs.T @ ys / n) * price.std() / std[live]
    got = {r.position: r.coefficient for r in models.price_linear_fit(spark, str(tmp_path)).collect()}
    assert len(got) == x.shape[1] + 1
    assert np.allclose([got[j] for j in range(x.shape[1])], coef, rtol=1e-4, atol=1)
    assert got[-1] == pytest.approx(price.mean() - coef @ x.mean(0), rel=1e-4)


def test_sparse_and_listed_features_are_equal(spark, odd):
    from engagekit.ml import features
    from engagekit.operators.encoding import frequency_dictionary
    for table, rows, categories, listed, vectors in (
            ("house_listings", features.price_rows, features.PRICE_CATEGORIES, features.price_features, features.price_vectors),
            ("subscriber_months", features.retention_rows, features.RETENTION_CATEGORIES, features.retention_features,
             features.retention_vectors)):
        data = rows(spark.read.parquet(f"{odd}/{table}.parquet"))
        dictionary = frequency_dictionary(data.limit(40), list(categories), null_last=True)
        got = vectors(listed(data, dictionary), dictionary).select("features", "vec").collect()
        assert got and all(r.vec.toArray().tolist() == r.features for r in got)


def test_price_model_laws(spark, sf001):
    report = {r.split: r for r in models.price_model(spark, sf001).collect()}
    eligible = duck(sf001).sql(
        "SELECT count(*) FROM house_listings WHERE price IS NOT NULL AND sqft_living > 0").fetchall()[0][0]
    assert report["train"].rows + report["holdout"].rows == eligible
    assert report["holdout"].r2 > 0
    pair = (report["train"].reg_param, report["train"].elastic_net_param)
    assert pair == (report["holdout"].reg_param, report["holdout"].elastic_net_param)
    candidates = models.price_tuning_candidates(spark, sf001).collect()
    assert len(candidates) == 9
    assert {(c.reg_param, c.elastic_net_param) for c in candidates} == {
        (r, m) for r in (0.01, 0.1, 0.5) for m in (0.0, 0.5, 1.0)}
    best = max(candidates, key=lambda c: c.validation_r2)
    assert (best.reg_param, best.elastic_net_param) == pair


def test_price_scoring(spark, sf001):
    scored = models.price_model_scoring(spark, sf001)
    total = duck(sf001).sql("SELECT count(*) FROM house_listings WHERE sqft_living > 0").fetchall()[0][0]
    assert scored.count() == total
    prices = duck(sf001).sql(
        "SELECT listing_id, sale_date, price FROM house_listings WHERE sqft_living > 0").fetchall()
    pred = [r.prediction for r in scored.collect()]
    assert len(pred) == len(prices)
    joined = scored.join(spark.createDataFrame(
        [(a, b, c) for a, b, c in prices if c is not None], "listing_id long, sale_date date, price double"),
        ["listing_id", "sale_date"]).distinct()
    stats = joined.agg(F.sum((F.col("price") - F.col("prediction")) ** 2), F.var_pop("price"), F.count("*")).first()
    assert 1 - stats[0] / (stats[1] * stats[2]) > 0


def test_unseen_category_gets_zero_slots(spark, sf001):
    from engagekit.ml.features import price_features, price_rows
    from engagekit.operators.encoding import frequency_dictionary
    rows = price_rows(spark.read.parquet(f"{sf001}/house_listings.parquet"))
    dictionary = frequency_dictionary(rows, ["condition", "grade", "zipcode", "waterfront"])
    # A made-up sale in a zipcode the dictionary has never seen.
    odd = rows.limit(1).withColumn("zipcode", F.lit(1))
    known = price_features(rows.limit(1), dictionary).first().features
    unseen = price_features(odd, dictionary).first().features
    assert len(unseen) == len(known)
    sizes = {r.column_name: r["count"] for r in dictionary.groupBy("column_name").count().collect()}
    start = 5 + sizes["condition"] - 1 + sizes["grade"] - 1
    assert unseen[start:start + sizes["zipcode"] - 1] == [0.0] * (sizes["zipcode"] - 1)


def _majority(labels):
    labels = list(labels)
    return max(labels.count(0), labels.count(1)) / len(labels)


def test_conversion_model_laws(spark, sf001):
    report = {r.split: r for r in models.conversion_model(spark, sf001).collect()}
    assert report["train"].rows + report["holdout"].rows == 2000 or \
        report["train"].rows + report["holdout"].rows == duck(sf001).sql(
            "SELECT count(*) FROM free_trials").fetchall()[0][0]
    preds = models.conversion_tree_predictions(spark, sf001).collect()
    assert len(preds) == report["holdout"].rows
    assert all((p.prediction == 1) == (p.probability > 0.5) for p in preds)
    assert len({p.probability for p in preds}) <= 8
    accuracy = sum(p.prediction == p.label for p in preds) / len(preds)
    assert accuracy == pytest.approx(report["holdout"].accuracy)
    assert accuracy >= _majority(p.label for p in preds) - 0.01


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
def test_retention_logistic_fit_is_the_mle(spark, request, base_name):
    sf001 = request.getfixturevalue(base_name)
    x, y = _features(subscribers.retention_features(spark, sf001))
    a = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(a.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = a.T @ (y - p)
        hess = a.T @ (a * (p * (1 - p))[:, None])
        beta += np.linalg.solve(hess, grad)
    got = {r.position: r.coefficient for r in models.retention_logistic_fit(spark, sf001).collect()}
    assert got[-1] == pytest.approx(beta[0], rel=1e-4, abs=1e-4)
    for j in range(x.shape[1]):
        assert got[j] == pytest.approx(beta[j + 1], rel=1e-4, abs=1e-4)


def test_retention_model_and_scoring_laws(spark, sf001):
    report = {r.split: r for r in models.retention_model(spark, sf001).collect()}
    kept = duck(sf001).sql("SELECT count(*) FROM subscriber_months WHERE is_cancelled = false").fetchall()[0][0]
    assert report["train"].rows + report["holdout"].rows == kept
    assert report["train"].reg_param in (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
    assert report["train"].elastic_net_param in (0.0, 0.5, 1.0)
    scored = models.retention_model_scoring(spark, sf001).collect()
    latest = {r.subscriber_id for r in subscribers.subscriber_latest_month(spark, sf001)
              .where(F.col("is_cancelled") == False).collect()}
    assert {r.subscriber_id for r in scored} == latest and len(scored) == len(latest)
    assert all((r.prediction == 1) == (r.probability > 0.5) for r in scored)


def test_recommendation_laws(spark, sf001):
    recs = models.course_recommendations(spark, sf001).collect()
    rated = duck(sf001).sql("""SELECT userId, courseId FROM course_ratings
                               WHERE proportionWatched IS NOT NULL""").fetchall()
    users = {u for u, _ in rated}
    courses = {c for _, c in rated}
    k = min(5, len(courses))
    by_user = {}
    for r in recs:
        by_user.setdefault(r.userId, []).append(r)
    assert set(by_user) == users
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, k + 1))
        assert len({r.courseId for r in rows}) == k and {r.courseId for r in rows} <= courses
        assert all(a.rating >= b.rating for a, b in zip(rows, rows[1:]))
    report = models.recommendation_report(spark, sf001).collect()
    assert len({r.userId for r in report}) == 5


def test_depth_one_tree_splits_at_the_best_gini_threshold(spark, sf001):
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler
    from engagekit.plans import trials
    rows = (spark.read.parquet(f"{sf001}/free_trials.parquet")
            .withColumn("label", F.when(F.col("payments_made") >= 1, 1.0).otherwise(0.0)))
    vec = VectorAssembler(inputCols=["chapter_access_count"], outputCol="vec").transform(rows)
    tree = DecisionTreeClassifier(featuresCol="vec", labelCol="label", maxDepth=1, maxBins=32,
                                  impurity="gini", seed=42).fit(vec)
    import re
    threshold = float(re.search(r"If \(feature 0 <= ([0-9.]+)\)", tree.toDebugString).group(1))
    best = trials.conversion_best_split(spark, sf001).first()
    assert threshold == pytest.approx(best.threshold)


def test_saved_country_index_matches_the_dictionary_job(spark, odd):
    from engagekit.plans import trials
    models.conversion_model(spark, odd)
    saved = spark.read.parquet(f"{models.latest_model_dir(spark, 'conversion_model', odd)}/dictionary")
    expected = trials.conversion_country_dictionary(spark, odd)
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, expected.collect()))


def test_recommender_handles_ids_beyond_int_range(spark, tmp_path):
    # Made-up ratings whose ids do not fit in 32 bits.
    rows = [(10 ** 12 + u, 5 * 10 ** 11 + c, (u * 7 + c * 3) % 10 / 10.0)
            for u in range(12) for c in range(6) if (u + c) % 3]
    base = str(tmp_path)
    spark.createDataFrame(rows, "userId long, courseId long, proportionWatched double") \
        .write.parquet(f"{base}/course_ratings.parquet")
    recs = models.course_recommendations(spark, base).collect()
    assert {r.userId for r in recs} == {u for u, _, _ in rows}
    assert {r.courseId for r in recs} <= {c for _, c, _ in rows}
    assert all(r.rank <= 5 for r in recs)


def test_recommender_broadcasts_no_id_map(spark, tmp_path):
    # Made-up ratings whose ids do not fit in 32 bits.
    rows = [(10 ** 12 + u, 5 * 10 ** 11 + c, 0.5) for u in range(4) for c in range(3)]
    spark.createDataFrame(rows, "userId long, courseId long, proportionWatched double").write.parquet(f"{tmp_path}/course_ratings.parquet")
    ratings, users, items = models._ratings(spark, str(tmp_path))
    recs = ratings.groupBy("user").agg(F.collect_list(F.struct("item", "rating")).alias("recommendations"))
    for df in (ratings, models._flatten(recs, users, items)):
        assert sorted(df.select("rating").distinct().collect()) == [(50.0,)]
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
