"""House sale jobs: zipcode statistics and quantiles, category dictionaries, keyed split, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.ml.features import PRICE_CATEGORIES, price_features as build_price_features, price_rows
from engagekit.operators.encoding import frequency_dictionary, keyed_split as split_by_key
from engagekit.sources.tables import load_table, read_csv

QUANTILE_ACCURACY = 10_000
SPLIT_SEED = 42
TRAIN_WEIGHT = 0.8


def _houses(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "house_listings")


def zipcode_prices(houses: DataFrame) -> DataFrame:
    """Sales and price statistics per zipcode (every priced sale, resales included)."""
    return (houses.where(F.col("price").isNotNull())
            .groupBy("zipcode")
            .agg(F.count(F.lit(1)).alias("sales"), F.avg("price").alias("avg_price"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.avg(F.when(F.col("sqft_living") > 0, F.col("price") / F.col("sqft_living")))
                 .alias("avg_price_per_sqft")))


def house_price_by_zipcode(spark: SparkSession, base: str) -> DataFrame:
    """Sales and price statistics per zipcode."""
    return zipcode_prices(_houses(spark, base))


def house_price_from_files(spark: SparkSession, csv_files: str) -> DataFrame:
    """The same statistics straight from CSV files with a header, whose types are inferred."""
    return zipcode_prices(read_csv(spark, csv_files))


HOUSE_PRICE_BY_ZIPCODE_SQL = """
SELECT zipcode, count(*) AS sales, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price,
       avg(CASE WHEN sqft_living > 0 THEN price / sqft_living END) AS avg_price_per_sqft
FROM house_listings WHERE price IS NOT NULL GROUP BY zipcode
"""


def price_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate price quartiles per zipcode in one aggregation pass."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (_houses(spark, base).where(F.col("price").isNotNull())
            .groupBy("zipcode").agg(q.alias("q"))
            .select("zipcode", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def category_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Frequency index of every categorical house column value."""
    return frequency_dictionary(_houses(spark, base), list(PRICE_CATEGORIES))


CATEGORY_DICTIONARY_SQL = """
WITH v AS (
  SELECT 'condition' AS column_name, CAST(condition AS VARCHAR) AS label FROM house_listings
  UNION ALL SELECT 'grade', CAST(grade AS VARCHAR) FROM house_listings
  UNION ALL SELECT 'zipcode', CAST(zipcode AS VARCHAR) FROM house_listings
  UNION ALL SELECT 'waterfront', CAST(waterfront AS VARCHAR) FROM house_listings),
c AS (SELECT column_name, label, count(*) AS rows FROM v WHERE label IS NOT NULL GROUP BY 1, 2)
SELECT column_name, label,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, label ASC) - 1 AS DOUBLE) AS index,
       rows
FROM c
"""


def keyed_split(spark: SparkSession, base: str, seed: int = SPLIT_SEED,
                train_weight: float = TRAIN_WEIGHT) -> DataFrame:
    """Train/holdout side of every sale, fixed by a hash of seed and listing id."""
    return split_by_key(_houses(spark, base).select("listing_id", "sale_date"),
                        "listing_id", train_weight, seed)


KEYED_SPLIT_SQL = f"""
SELECT listing_id, sale_date,
       CASE WHEN CAST(('0x' || substr(md5('{SPLIT_SEED}:' || CAST(listing_id AS VARCHAR)), 1, 8)) AS BIGINT)
                 / 4294967296.0 < {TRAIN_WEIGHT} THEN 'train' ELSE 'holdout' END AS split
FROM house_listings
"""


def price_features(spark: SparkSession, base: str) -> DataFrame:
    """Label and ordered feature list of every eligible sale."""
    rows = price_rows(_houses(spark, base))
    dictionary = frequency_dictionary(rows, list(PRICE_CATEGORIES))
    return build_price_features(rows, dictionary).select(
        "listing_id", "sale_date", F.col("price").alias("label"), "features")


PRICE_FEATURES_SQL = """
WITH r AS (SELECT * FROM house_listings WHERE price IS NOT NULL AND sqft_living > 0),
v AS (
  SELECT 'condition' AS column_name, CAST(condition AS VARCHAR) AS label FROM r
  UNION ALL SELECT 'grade', CAST(grade AS VARCHAR) FROM r
  UNION ALL SELECT 'zipcode', CAST(zipcode AS VARCHAR) FROM r
  UNION ALL SELECT 'waterfront', CAST(waterfront AS VARCHAR) FROM r),
c AS (SELECT column_name, label, count(*) AS rows FROM v GROUP BY 1, 2),
d AS (SELECT column_name, label,
             row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, label ASC) - 1 AS idx,
             count(*) OVER (PARTITION BY column_name) AS m FROM c)
SELECT r.listing_id, r.sale_date, r.price AS label,
       [CAST(r.bedrooms AS DOUBLE), r.bathrooms, CAST(r.sqft_living AS DOUBLE),
        CAST(r.sqft_above AS DOUBLE) / CAST(r.sqft_living AS DOUBLE), r.floors]
       || list_transform(range(dc.m - 1), lambda i: CASE WHEN i = dc.idx THEN 1.0 ELSE 0.0 END)
       || list_transform(range(dg.m - 1), lambda i: CASE WHEN i = dg.idx THEN 1.0 ELSE 0.0 END)
       || list_transform(range(dz.m - 1), lambda i: CASE WHEN i = dz.idx THEN 1.0 ELSE 0.0 END)
       || list_transform(range(dw.m - 1), lambda i: CASE WHEN i = dw.idx THEN 1.0 ELSE 0.0 END)
       AS features
FROM r
JOIN d dc ON dc.column_name = 'condition' AND dc.label = CAST(r.condition AS VARCHAR)
JOIN d dg ON dg.column_name = 'grade' AND dg.label = CAST(r.grade AS VARCHAR)
JOIN d dz ON dz.column_name = 'zipcode' AND dz.label = CAST(r.zipcode AS VARCHAR)
JOIN d dw ON dw.column_name = 'waterfront' AND dw.label = CAST(r.waterfront AS VARCHAR)
"""
