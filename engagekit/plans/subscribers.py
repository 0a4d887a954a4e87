"""Subscriber snapshot jobs: monthly status, retention by segment, latest month, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import label_above
from engagekit.ml.features import RETENTION_CATEGORIES, retention_features as build_features, retention_rows
from engagekit.operators.encoding import frequency_dictionary
from engagekit.operators.engagement import utc_date
from engagekit.sources.tables import load_table

SNAPSHOT_FIELDS = ("is_cancelled", "payment_method_type", "country", "rebill_period_in_months",
                   "firstSub", "all_time_views", "last_month_views", "next_month_views")


def _months(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "subscriber_months")


def monthly_subscriber_status(spark: SparkSession, base: str) -> DataFrame:
    """Per observation month: subscribers seen, cancelled, and of unknown status.

    Reduced per (month, subscriber) first, so neither a hot month nor a hot
    subscriber concentrates raw rows in one task.
    """
    per_subscriber = (_months(spark, base)
                      .groupBy("observation_date", "subscriber_id")
                      .agg(F.max(F.col("is_cancelled").cast("int")).alias("any_cancelled"),
                           F.count("is_cancelled").alias("known")))
    return (per_subscriber.groupBy("observation_date")
            .agg(F.count(F.lit(1)).alias("subscribers"),
                 F.count(F.when(F.col("any_cancelled") == 1, F.lit(1))).alias("cancelled"),
                 F.count(F.when(F.col("known") == 0, F.lit(1))).alias("unknown")))


MONTHLY_SUBSCRIBER_STATUS_SQL = """
WITH s AS (SELECT observation_date, subscriber_id, bool_or(is_cancelled) AS anyc,
                  count(is_cancelled) AS known
           FROM subscriber_months GROUP BY 1, 2)
SELECT observation_date, count(*) AS subscribers,
       count(*) FILTER (WHERE anyc) AS cancelled, count(*) FILTER (WHERE known = 0) AS unknown
FROM s GROUP BY observation_date
"""


def retention_rate_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Share of active subscriber rows retained next month, by payment method and country."""
    return (_months(spark, base).where(F.col("is_cancelled") == F.lit(False)).distinct()
            .groupBy("payment_method_type", "country")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(label_above("next_month_views", 0)).cast("bigint").alias("retained"))
            .withColumn("retention_rate", F.col("retained") / F.col("rows")))


RETENTION_RATE_BY_SEGMENT_SQL = """
SELECT payment_method_type, country, count(*) AS rows,
       CAST(sum(CASE WHEN next_month_views > 0 THEN 1 ELSE 0 END) AS BIGINT) AS retained,
       CAST(sum(CASE WHEN next_month_views > 0 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS retention_rate
FROM (SELECT DISTINCT * FROM subscriber_months WHERE is_cancelled = false) d
GROUP BY payment_method_type, country
"""


def latest_snapshots(months: DataFrame) -> DataFrame:
    """Latest row per subscriber, with ``conflict`` when different rows share that date.

    One partially aggregated pass: the smallest and the largest (date desc,
    fields) tuples of a subscriber are equal exactly when its latest date holds
    a single distinct row; the smallest (nulls first) is the row kept.
    """
    fields = [F.col(c) for c in SNAPSHOT_FIELDS]
    neg_day = (-F.unix_date("observation_date")).alias("neg_day")
    low = F.min(F.struct(neg_day, *fields)).alias("low")
    high = F.max(F.struct(F.col("observation_date").alias("day"), *fields)).alias("high")
    agg = months.groupBy("subscriber_id").agg(low, high)
    same = None
    for c in SNAPSHOT_FIELDS:
        eq = F.col(f"low.{c}").eqNullSafe(F.col(f"high.{c}"))
        same = eq if same is None else same & eq
    return agg.select("subscriber_id", F.date_from_unix_date(-F.col("low.neg_day")).alias("observation_date"),
                      *[F.col(f"low.{c}").alias(c) for c in SNAPSHOT_FIELDS],
                      (~same).alias("conflict"))


def subscriber_latest_month(spark: SparkSession, base: str) -> DataFrame:
    """Latest monthly snapshot per subscriber, deduplicated, conflicts flagged."""
    return latest_snapshots(_months(spark, base))


SUBSCRIBER_LATEST_MONTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM subscriber_months),
l AS (SELECT * FROM d WHERE observation_date =
        (SELECT max(observation_date) FROM d d2 WHERE d2.subscriber_id = d.subscriber_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY
                 is_cancelled NULLS FIRST, payment_method_type NULLS FIRST, country NULLS FIRST,
                 rebill_period_in_months NULLS FIRST, firstSub NULLS FIRST, all_time_views NULLS FIRST,
                 last_month_views NULLS FIRST, next_month_views NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY subscriber_id) AS n FROM l)
SELECT subscriber_id, observation_date, is_cancelled, payment_method_type, country,
       rebill_period_in_months, firstSub, all_time_views, last_month_views, next_month_views,
       n > 1 AS conflict
FROM r WHERE rn = 1
"""


def retention_features(spark: SparkSession, base: str) -> DataFrame:
    """Features and label of every active subscriber month."""
    rows = retention_rows(_months(spark, base))
    dictionary = frequency_dictionary(rows, list(RETENTION_CATEGORIES), null_last=True)
    return build_features(rows, dictionary).select("features", "label")


RETENTION_FEATURES_SQL = """
WITH r AS (SELECT * FROM subscriber_months WHERE is_cancelled = false),
v AS (
  SELECT 'payment_method_type' AS column_name, payment_method_type AS label FROM r
  UNION ALL SELECT 'country', country FROM r
  UNION ALL SELECT 'rebill_period_in_months', CAST(rebill_period_in_months AS VARCHAR) FROM r),
c AS (SELECT column_name, label, count(*) AS rows FROM v GROUP BY 1, 2),
d AS (SELECT column_name, label,
             row_number() OVER (PARTITION BY column_name
                                ORDER BY label IS NULL, rows DESC, label ASC) - 1 AS idx,
             count(*) OVER (PARTITION BY column_name) AS m FROM c)
SELECT list_transform(range(dp.m - 1), lambda i: CASE WHEN i = dp.idx THEN 1.0 ELSE 0.0 END)
       || list_transform(range(dc.m - 1), lambda i: CASE WHEN i = dc.idx THEN 1.0 ELSE 0.0 END)
       || list_transform(range(dr.m - 1), lambda i: CASE WHEN i = dr.idx THEN 1.0 ELSE 0.0 END)
       || [CAST(coalesce(r.firstSub, 0) AS DOUBLE), CAST(coalesce(r.all_time_views, 0) AS DOUBLE),
           CAST(coalesce(r.last_month_views, 0) AS DOUBLE)] AS features,
       CASE WHEN r.next_month_views > 0 THEN 1 ELSE 0 END AS label
FROM r
JOIN d dp ON dp.column_name = 'payment_method_type' AND dp.label IS NOT DISTINCT FROM r.payment_method_type
JOIN d dc ON dc.column_name = 'country' AND dc.label IS NOT DISTINCT FROM r.country
JOIN d dr ON dr.column_name = 'rebill_period_in_months'
         AND dr.label IS NOT DISTINCT FROM CAST(r.rebill_period_in_months AS VARCHAR)
"""


def subscriber_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Per starting month and months since: subscribers still active, and their share of the cohort.

    A subscriber's rows are reduced to its set of active months, which is then read out
    against its first one; pauses leave gaps.
    """
    month = F.trunc("observation_date", "month")
    active = (_months(spark, base).where(F.col("is_cancelled") == F.lit(False))
              .groupBy("subscriber_id").agg(F.collect_set(month).alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


SUBSCRIBER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT subscriber_id, CAST(date_trunc('month', observation_date) AS DATE) AS m
           FROM subscriber_months WHERE is_cancelled = false),
c AS (SELECT subscriber_id, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_size,
       count(*) AS active, CAST(count(*) AS DOUBLE) / cohort_size AS retention
FROM a JOIN c USING (subscriber_id) JOIN s USING (cohort_month)
GROUP BY 1, 2, 3
"""


def retention_history_features(spark: SparkSession, base: str) -> DataFrame:
    """What the subscription history said before each subscriber month.

    Changes are reduced to one row per subscriber and day first, so that the ordered rows of
    a subscriber are at most its days, and a month never sees a change of its own first day.
    """
    changes = load_table(spark, base, "subscription_changes")
    last = F.max_by(F.struct(F.lower(F.trim("op")).alias("op"), "plan", "monthly_price"), F.struct("changed_at", "change_id"))
    days = changes.groupBy("subscriber_id", utc_date("changed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"), last.alias("last")).withColumn("last", F.struct("day", "last.*"))
    months = _months(spark, base).select("subscriber_id", F.col("observation_date").alias("day")).distinct()
    earlier = Window.partitionBy("subscriber_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    both = days.unionByName(months, allowMissingColumns=True).withColumn("day", F.unix_date("day"))
    seen = both.select("subscriber_id", "day", F.col("changes").isNull().alias("asked"), F.sum("changes").over(earlier).alias("changes"),
                       F.max("last").over(earlier).alias("last")).where("asked")
    kept = F.col("last.op") != "delete"
    return seen.select(
        "subscriber_id", F.date_from_unix_date("day").alias("observation_date"), F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
        (F.col("day") - F.unix_date("last.day")).alias("days_since_change"), kept.alias("subscribed"),
        F.when(kept, F.col("last.plan")).alias("plan"), F.when(kept, F.col("last.monthly_price")).alias("monthly_price"))


RETENTION_HISTORY_FEATURES_SQL = """
WITH m AS (SELECT DISTINCT subscriber_id, observation_date FROM subscriber_months),
c AS (SELECT *, timezone('UTC', changed_at) AS utc, lower(trim(op)) <> 'delete' AS kept FROM subscription_changes),
j AS (SELECT m.*, c.* EXCLUDE (subscriber_id), count(change_id) OVER (PARTITION BY m.subscriber_id, observation_date) AS changes,
             row_number() OVER (PARTITION BY m.subscriber_id, observation_date ORDER BY changed_at DESC, change_id DESC) AS rn
      FROM m LEFT JOIN c ON c.subscriber_id = m.subscriber_id AND utc < observation_date)
SELECT subscriber_id, observation_date, changes, CAST(observation_date - CAST(utc AS DATE) AS INTEGER) AS days_since_change,
       kept AS subscribed, CASE WHEN kept THEN plan END AS plan, CASE WHEN kept THEN monthly_price END AS monthly_price
FROM j WHERE rn = 1
"""
