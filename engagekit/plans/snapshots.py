"""App revenue (LTV) and segment snapshot jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import concat_series, mask_by_day, null_to_zero, parse_period_code
from engagekit.operators.encoding import frequency_dictionary, index_columns
from engagekit.sources.tables import load_table

# Snapshot period-code columns and the letter each code carries.
PERIOD_CODES = (("snapshot_ts_day_of_week", "D"), ("snapshot_ts_week_of_year", "W"),
                ("snapshot_ts_month_of_year", "M"))

# The seven categorical mode columns of segment snapshots.
SEGMENT_MODES = (
    "mode_event_ad_track_action_name_string_value",
    "mode_event_ad_track_status_result_string_value",
    "mode_event_ad_track_status_internet_string_value",
    "mode_event_ad_track_status_Ad_position_string_value",
    "mode_event_paid_ad_impression_all_ad_format_string_value",
    "mode_event_name",
    "mode_event_in_app_purchase_subscription_int_value",
)

LTV_DAYS = 61          # ltv_*_d0 .. ltv_*_d60
LABEL_DAYS = 31        # the label series covers ltv_ad_d0 .. ltv_ad_d30
MASKED_DAYS = 7        # first-week days hidden by the weekday mask


def _ltv(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "ltv_snapshots")


def _segments(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "segment_snapshots")


def period_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw day/week/month code and the number it parses to."""
    segments = _segments(spark, base)
    parts = [segments.select(F.lit(col).alias("column"), F.col(col).alias("code")).distinct()
             .withColumn("value", parse_period_code("code", letter))
             for col, letter in PERIOD_CODES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PERIOD_CODES_SQL = " UNION ALL ".join(
    f"""SELECT '{col}' AS "column", code,
               TRY_CAST(trim(replace(code, '{letter}', '')) AS FLOAT) AS value
        FROM (SELECT DISTINCT {col} AS code FROM segment_snapshots) t{i}"""
    for i, (col, letter) in enumerate(PERIOD_CODES))


def ltv_label_series(spark: SparkSession, base: str) -> DataFrame:
    """Day 0-30 ad revenue as the legacy joined text and as a list."""
    days = [f"ltv_ad_d{k}" for k in range(LABEL_DAYS)]
    return _ltv(spark, base).select(
        "user_pseudo_id", concat_series(days).alias("labels"),
        F.array(*[F.col(c) for c in days]).alias("label_values"))


def ltv_day_mask(spark: SparkSession, base: str) -> DataFrame:
    """First-week ad revenue with days not yet reached on the snapshot weekday cleared."""
    ltv = _ltv(spark, base).withColumn(
        "day_of_week", parse_period_code("snapshot_ts_day_of_week", "D"))
    return ltv.withColumns(mask_by_day("ltv_ad_d", "day_of_week", MASKED_DAYS)).select(
        "user_pseudo_id", "day_of_week", *[f"ltv_ad_d{k}" for k in range(MASKED_DAYS)])


LTV_DAY_MASK_SQL = """
WITH t AS (SELECT *, TRY_CAST(trim(replace(snapshot_ts_day_of_week, 'D', '')) AS FLOAT) AS dow
           FROM ltv_snapshots)
SELECT user_pseudo_id, dow AS day_of_week, """ + ", ".join(
    f"CASE WHEN dow >= {k + 1} THEN ltv_ad_d{k} END AS ltv_ad_d{k}" for k in range(MASKED_DAYS)
) + " FROM t"


def ltv_cohort_curve(spark: SparkSession, base: str) -> DataFrame:
    """Mean cumulative revenue by install month and day 0-60 over distinct snapshots."""
    days = F.array(*[F.struct(F.lit(k).alias("day"), F.col(f"ltv_total_d{k}").alias("total"),
                              F.col(f"ltv_ad_d{k}").alias("ad")) for k in range(LTV_DAYS)])
    curve = (_ltv(spark, base).distinct()
             .select(F.trunc("install_date", "month").alias("install_month"),
                     F.inline(days))
             .groupBy("install_month", "day")
             .agg(F.count("total").alias("users"), F.avg("total").alias("avg_ltv_total"),
                  F.avg("ad").alias("avg_ltv_ad")))
    return curve.where(F.col("users") > 0).select(
        "install_month", F.col("day").cast("int").alias("day"), "users", "avg_ltv_total", "avg_ltv_ad")


LTV_COHORT_CURVE_SQL = """
WITH d AS (SELECT DISTINCT * FROM ltv_snapshots),
u AS (""" + " UNION ALL ".join(
    f"SELECT CAST(date_trunc('month', install_date) AS DATE) AS install_month, {k} AS day, "
    f"ltv_total_d{k} AS total, ltv_ad_d{k} AS ad FROM d" for k in range(LTV_DAYS)) + """)
SELECT install_month, CAST(day AS INTEGER) AS day, count(total) AS users,
       avg(total) AS avg_ltv_total, avg(ad) AS avg_ltv_ad
FROM u GROUP BY install_month, day HAVING count(total) > 0
"""


def segment_category_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row count and share of every value (NULL included) of the seven mode columns."""
    values = _segments(spark, base).select(
        *[F.col(c).cast("string").alias(c) for c in SEGMENT_MODES]).unpivot(
        [], list(SEGMENT_MODES), "column_name", "value")
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("__total"))
    return (counts.join(F.broadcast(totals), "column_name")
            .select("column_name", "value", "rows",
                    (F.col("rows").cast("double") / F.col("__total").cast("double")).alias("share")))


SEGMENT_CATEGORY_PROFILE_SQL = """
WITH v AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM segment_snapshots"
    for c in SEGMENT_MODES) + """)
SELECT column_name, value, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY column_name) AS DOUBLE) AS share
FROM v GROUP BY column_name, value
"""


# The six string mode columns of LTV snapshots (double-underscore spelling) and
# the integer subscription mode column, which is zero-filled instead of indexed.
LTV_MODES = (
    "mode__event__ad_track__action_name__string_value",
    "mode__event__ad_track__status_result__string_value",
    "mode__event__ad_track__status_internet__string_value",
    "mode__event__ad_track__status_Ad_position__string_value",
    "mode__event__paid_ad_impression_all__ad_format__string_value",
    "mode__event_name",
)
LTV_SUBSCRIPTION = "mode__event__in_app_purchase__subscription__int_value"
# Daily columns kept as features: ad revenue days 0-30; later ad days and every
# in-app and total day are dropped because they overlap the prediction target.
LTV_KEPT_AD_DAYS = 31


def trim_horizon(df: DataFrame) -> DataFrame:
    """Drop ltv_ad days 31-60 and all ltv_iap and ltv_total days (0-60)."""
    dropped = ([f"ltv_ad_d{k}" for k in range(LTV_KEPT_AD_DAYS, LTV_DAYS)]
               + [f"ltv_iap_d{k}" for k in range(LTV_DAYS)]
               + [f"ltv_total_d{k}" for k in range(LTV_DAYS)])
    return df.drop(*dropped)


def ltv_feature_rows(ltv: DataFrame) -> DataFrame:
    """LTV training rows, in the original order of steps.

    Rows with a day-0 ad revenue; the later horizon trimmed; the day 0-30 label
    text built (before masking, so days 7-30 stay visible); period codes parsed;
    the subscription mode zero-filled; first-week days masked by the weekday;
    the six string modes indexed by frequency with NULL and unseen values at
    the index after the last (the source columns stay).
    """
    rows = trim_horizon(ltv.where(F.col("ltv_ad_d0").isNotNull()))
    rows = rows.withColumn("labels", concat_series([f"ltv_ad_d{k}" for k in range(LABEL_DAYS)]))
    rows = rows.withColumns({col: parse_period_code(col, letter) for col, letter in PERIOD_CODES})
    rows = rows.withColumn(LTV_SUBSCRIPTION, null_to_zero(LTV_SUBSCRIPTION))
    rows = rows.withColumns(mask_by_day("ltv_ad_d", "snapshot_ts_day_of_week", MASKED_DAYS))
    dictionary = frequency_dictionary(rows, list(LTV_MODES))
    return index_columns(rows, dictionary, {c: f"{c}_index" for c in LTV_MODES}, handle_invalid="keep")


def ltv_features(spark: SparkSession, base: str) -> DataFrame:
    """Training features of the LTV snapshots (label text, parsed codes, masks, indexes)."""
    return ltv_feature_rows(_ltv(spark, base))
