"""Free-trial jobs: country groups, conversion rates, watch-time quantiles and the best split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import EUROPE_COUNTRIES, TOP_COUNTRIES, group_country, label_at_least, register_function
from engagekit.operators.encoding import frequency_dictionary
from engagekit.operators.ordering import materialize, positions, running_totals
from engagekit.sources.tables import load_table

# percentile_approx accuracy: rank error at most 1/ACCURACY of the group's rows.
QUANTILE_ACCURACY = 10_000


def _trials(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "free_trials")


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


_GROUP_SQL = (f"CASE WHEN country IN ({_in(TOP_COUNTRIES)}) THEN country "
              f"WHEN country IN ({_in(EUROPE_COUNTRIES)}) THEN 'EUROPE' ELSE 'OTHER' END")


def country_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each trial's country and the bucket the conversion model uses."""
    return _trials(spark, base).select(
        "trial_id", "country", group_country("country").alias("country_group"))


COUNTRY_GROUPS_SQL = f"SELECT trial_id, country, {_GROUP_SQL} AS country_group FROM free_trials"


def trial_conversion_by_country_group(spark: SparkSession, base: str) -> DataFrame:
    """Trials, conversions, conversion rate and mean valid watch time per country group."""
    return (_trials(spark, base)
            .withColumn("country_group", group_country("country"))
            .groupBy("country_group")
            .agg(F.count(F.lit(1)).alias("trials"),
                 F.sum(label_at_least("payments_made", 1)).cast("bigint").alias("converted"),
                 F.avg(F.when(F.col("seconds_watched") >= 0, F.col("seconds_watched")))
                 .alias("avg_seconds_watched"))
            .select("country_group", "trials", "converted",
                    (F.col("converted") / F.col("trials")).alias("conversion_rate"),
                    "avg_seconds_watched"))


TRIAL_CONVERSION_BY_COUNTRY_GROUP_SQL = f"""
SELECT country_group, count(*) AS trials,
       CAST(sum(CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS converted,
       CAST(sum(CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS conversion_rate,
       avg(CASE WHEN seconds_watched >= 0 THEN seconds_watched END) AS avg_seconds_watched
FROM (SELECT *, {_GROUP_SQL} AS country_group FROM free_trials) t
GROUP BY country_group
"""


def trial_conversion_in_sql(spark: SparkSession, base: str) -> DataFrame:
    """Trials and conversions per country group, written in SQL with ``country_group`` as a function.

    The function stays registered in the session, so analysts can group any table's
    countries as the conversion model does.
    """
    register_function(spark, "country_group", "country STRING", "STRING", _GROUP_SQL)
    return spark.sql("""SELECT country_group(country) AS country_group, count(*) AS trials,
                               count(CASE WHEN payments_made >= 1 THEN 1 END) AS converted
                        FROM {trials} GROUP BY 1""", trials=_trials(spark, base))


TRIAL_CONVERSION_IN_SQL_SQL = f"""
SELECT {_GROUP_SQL} AS country_group, count(*) AS trials, count(*) FILTER (WHERE payments_made >= 1) AS converted
FROM free_trials GROUP BY 1
"""


def watch_time_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid watch time per country group."""
    q = F.percentile_approx("seconds_watched", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (_trials(spark, base).where(F.col("seconds_watched") >= 0)
            .withColumn("country_group", group_country("country"))
            .groupBy("country_group").agg(q.alias("q"))
            .select("country_group", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def conversion_country_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Index of each country group in the conversion model's encoding."""
    groups = _trials(spark, base).withColumn("country_group", group_country("country"))
    return frequency_dictionary(groups, ["country_group"]).select(
        F.col("index").alias("country_index"), F.col("label").alias("country_group"))


CONVERSION_COUNTRY_DICTIONARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country_group ASC) - 1 AS DOUBLE) AS country_index,
       country_group
FROM (SELECT {_GROUP_SQL} AS country_group FROM free_trials) t
GROUP BY country_group
"""


def conversion_best_split(spark: SparkSession, base: str) -> DataFrame:
    """Best Gini threshold on chapter_access_count for the conversion label.

    Rows are first reduced to one per distinct value (counts and positives,
    partially aggregated in every task) and materialized. Running totals over
    those values are computed range by range, without a single-task sort.
    """
    per_value = materialize(
        _trials(spark, base)
        .select(F.col("chapter_access_count").alias("v"), label_at_least("payments_made", 1).alias("y"))
        .groupBy("v").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos")))
    totals = per_value.agg(F.sum("n"), F.sum("pos")).first()
    if not totals[0]:
        return spark.createDataFrame([], CONVERSION_BEST_SPLIT_SCHEMA)
    tn, tp = float(totals[0]), float(totals[1])
    cum = materialize(positions(running_totals(per_value, ["v"], {"ln": "n", "lp": "pos"}), ["v"], "i"))
    pairs = cum.join(cum.select((F.col("i") - 1).alias("i"), F.col("v").alias("next_v")), "i")
    lshare = F.col("lp") / F.col("ln")
    rshare = (F.lit(tp) - F.col("lp")) / (F.lit(tn) - F.col("ln"))

    def gini(p):
        return F.lit(1.0) - p * p - (F.lit(1.0) - p) * (F.lit(1.0) - p)

    return (pairs.select(((F.col("v") + F.col("next_v")) / F.lit(2.0)).alias("threshold"),
                         F.col("ln").alias("left_rows"), (F.lit(int(tn)) - F.col("ln")).alias("right_rows"),
                         lshare.alias("left_positive_share"), rshare.alias("right_positive_share"),
                         ((F.col("ln") * gini(lshare) + (F.lit(tn) - F.col("ln")) * gini(rshare))
                          / F.lit(tn)).alias("impurity"))
            .orderBy("impurity", "threshold").limit(1))


CONVERSION_BEST_SPLIT_SCHEMA = ("threshold double, left_rows bigint, right_rows bigint, "
                                "left_positive_share double, right_positive_share double, impurity double")

CONVERSION_BEST_SPLIT_SQL = """
WITH pv AS (SELECT chapter_access_count AS v, count(*) AS n,
                   sum(CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END) AS pos
            FROM free_trials GROUP BY 1),
c AS (SELECT v, lead(v) OVER (ORDER BY v) AS next_v,
             sum(n) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ln,
             sum(pos) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lp,
             sum(n) OVER () AS tn, sum(pos) OVER () AS tp FROM pv),
s AS (SELECT (v + next_v) / 2.0 AS threshold, CAST(ln AS BIGINT) AS left_rows,
             CAST(tn - ln AS BIGINT) AS right_rows,
             CAST(lp AS DOUBLE) / ln AS lsh, CAST(tp - lp AS DOUBLE) / (tn - ln) AS rsh, ln, tn
      FROM c WHERE next_v IS NOT NULL)
SELECT threshold, left_rows, right_rows, lsh AS left_positive_share, rsh AS right_positive_share,
       (ln * (1.0 - lsh * lsh - (1.0 - lsh) * (1.0 - lsh))
        + (tn - ln) * (1.0 - rsh * rsh - (1.0 - rsh) * (1.0 - rsh))) / tn AS impurity
FROM s ORDER BY impurity, threshold LIMIT 1
"""
