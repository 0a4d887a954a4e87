"""Subscription change-history jobs: state as of a time, intervals and batch merges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.operators import history as H
from engagekit.operators.engagement import utc_date
from engagekit.session import new_run_dir
from engagekit.sources import buckets
from engagekit.sources.tables import load_table

DEFAULT_AS_OF = datetime.fromisoformat("2024-07-01T00:00:00+00:00")
VALUES = ("plan", "country", "monthly_price")
OUT = ("subscriber_id", "changed_at", "change_id", "plan", "country", "monthly_price")
MERGE_BATCHES = 4


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "subscription_changes")


def table_as_of(spark: SparkSession, base: str, at: datetime | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Current subscriptions as they stood at ``at`` (UTC)."""
    return H.as_of(_changes(spark, base), "subscriber_id", "changed_at", "change_id", VALUES,
                   at, H.op_is("op", "delete")).select(*OUT)


TABLE_AS_OF_SQL = """
WITH c AS (SELECT * FROM subscription_changes WHERE changed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY changed_at DESC, change_id DESC) AS rn
      FROM c)
SELECT subscriber_id, changed_at, change_id, plan, country, monthly_price
FROM r WHERE rn = 1 AND lower(trim(op)) <> 'delete'
"""


def subscription_history_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Validity interval of every subscription version, the current one flagged."""
    return H.validity_intervals(_changes(spark, base), "subscriber_id", "changed_at", "change_id",
                                H.op_is("op", "delete")).select(
        "change_id", "subscriber_id", "plan", "country", "monthly_price",
        "valid_from", "valid_to", "is_current")


SUBSCRIPTION_HISTORY_INTERVALS_SQL = """
WITH o AS (SELECT *, lead(changed_at) OVER (PARTITION BY subscriber_id ORDER BY changed_at, change_id) AS nxt
           FROM subscription_changes)
SELECT change_id, subscriber_id, plan, country, monthly_price, changed_at AS valid_from,
       nxt AS valid_to, nxt IS NULL AS is_current
FROM o WHERE lower(trim(op)) <> 'delete'
"""


def change_state_rows(changes: DataFrame) -> DataFrame:
    """Changes in the column layout of a merge state (with a deletion flag)."""
    return changes.select(*OUT, H.op_is("op", "delete").alias("deleted"))


def merge_change_batch(spark: SparkSession, target: str, batch: DataFrame, step: str) -> bool:
    """Merge one batch into the subscription state at ``target``; returns whether it was new.

    ``step`` names the batch; a batch already merged is skipped, so a replay changes
    nothing. Only the key buckets that the batch touches are rewritten.
    """
    return buckets.merge(spark, target, change_state_rows(batch), ["subscriber_id"], step, lambda state, rows: H.merge_latest(
        state, rows, "subscriber_id", "changed_at", "change_id", (*VALUES, "deleted")))


def current_subscriptions(spark: SparkSession, target: str) -> DataFrame:
    """Visible rows of a merged subscription state (tombstones hidden)."""
    state = buckets.read(spark, target)
    if state is None:
        return spark.createDataFrame([], "subscriber_id bigint, changed_at timestamp, change_id bigint, plan string, "
                                         "country string, monthly_price double")
    return state.where(~F.col("deleted")).select(*OUT)


def change_id_batches(changes: DataFrame, batches: int) -> list[tuple[int, int]]:
    """Contiguous change_id ranges of about equal size (arrival batches)."""
    probs = [i / batches for i in range(1, batches)]
    cuts = changes.approxQuantile("change_id", probs, 0.001) if probs else []
    lo_hi = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if lo_hi[0] is None:
        return []
    bounds = [lo_hi[0] - 1, *sorted(set(int(c) for c in cuts)), lo_hi[1]]
    return [(bounds[i], bounds[i + 1]) for i in range(len(bounds) - 1) if bounds[i] < bounds[i + 1]]


def subscription_merge(spark: SparkSession, base: str, target: str | None = None,
                       batches: int = MERGE_BATCHES) -> DataFrame:
    """Apply the change history batch by batch (change_id order) to a current-state table.

    Stopping and rerunning resumes after the last committed batch; the returned
    rows are the target's visible contents afterwards.
    """
    target = target or new_run_dir(spark, "subscription_merge")
    changes = _changes(spark, base)
    for lo, hi in change_id_batches(changes, batches):
        batch = changes.where((F.col("change_id") > lo) & (F.col("change_id") <= hi))
        merge_change_batch(spark, target, batch, f"change_id:{lo}:{hi}")
    return current_subscriptions(spark, target)


SUBSCRIPTION_MERGE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY changed_at DESC, change_id DESC) AS rn
           FROM subscription_changes)
SELECT subscriber_id, changed_at, change_id, plan, country, monthly_price
FROM r WHERE rn = 1 AND lower(trim(op)) <> 'delete'
"""


def subscription_plan_mix(spark: SparkSession, base: str,
                          at: datetime | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Subscriptions active at ``at`` per plan (as stored; NULL is its own plan),
    with their mean monthly price."""
    return (table_as_of(spark, base, at).groupBy("plan")
            .agg(F.count(F.lit(1)).alias("subscribers"),
                 F.avg("monthly_price").alias("avg_monthly_price")))


SUBSCRIPTION_PLAN_MIX_SQL = """
SELECT plan, count(*) AS subscribers, avg(monthly_price) AS avg_monthly_price
FROM (""" + TABLE_AS_OF_SQL + """) s GROUP BY plan
"""


def revenue_changes(changes: DataFrame) -> DataFrame:
    """(month, subscriber_id, before, after): recurring revenue of the subscribers whose last change of a month sets a price.

    A subscriber pays the monthly price of its latest change; nothing after a delete, and
    nothing when the price is missing, not finite or not above 0. Months without a change of
    a subscriber move nothing and have no row, so a long history costs its changes only.
    """
    price = F.col("monthly_price")
    pays = ~H.op_is("op", "delete") & (price > 0) & (price < float("inf"))
    month = F.trunc(utc_date("changed_at"), "month").alias("month")
    last = changes.groupBy(month, "subscriber_id").agg(
        F.max_by(F.when(pays, price).otherwise(0.0), F.struct("changed_at", "change_id")).alias("after"))
    earlier = Window.partitionBy("subscriber_id").orderBy("month")
    return last.withColumn("before", F.coalesce(F.lag("after").over(earlier), F.lit(0.0)))


def monthly_revenue_movements(spark: SparkSession, base: str) -> DataFrame:
    """Recurring revenue at each month's end and what moved it since the month before.

    Revenue and subscribers are running totals of the movements: one row per month is all
    that is ordered, whatever the number of subscribers.
    """
    changes = _changes(spark, base)
    rise = F.col("after") - F.col("before")

    def total(when) -> F.Column:
        return F.sum(F.when(when, F.abs(rise)).otherwise(0.0))

    moved = revenue_changes(changes).groupBy("month").agg(
        F.sum((F.col("after") > 0).cast("long") - (F.col("before") > 0).cast("long")).alias("joined"),
        total((F.col("before") == 0) & (rise > 0)).alias("new_revenue"),
        total((F.col("before") > 0) & (rise > 0)).alias("expansion"),
        total((F.col("after") > 0) & (rise < 0)).alias("contraction"),
        total((F.col("after") == 0) & (rise < 0)).alias("lost_revenue"))
    movements = ["new_revenue", "expansion", "contraction", "lost_revenue"]
    month = F.trunc(utc_date("changed_at"), "month")
    span = changes.agg(F.min(month).alias("low"), F.max(month).alias("high"))
    months = span.where("low is not null").select(F.explode(F.sequence("low", "high", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    subscribers = F.sum(F.coalesce("joined", F.lit(0))).over(so_far)
    revenue = F.sum(F.coalesce(F.col("new_revenue") + F.col("expansion") - F.col("contraction") - F.col("lost_revenue"),
                               F.lit(0.0))).over(so_far)
    return months.join(moved, "month", "left").select(
        "month", subscribers.cast("bigint").alias("subscribers"),
        F.when(subscribers > 0, revenue).otherwise(0.0).alias("revenue"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in movements])


MONTHLY_REVENUE_MOVEMENTS_SQL = """
WITH c AS (SELECT *, CAST(date_trunc('month', timezone('UTC', changed_at)) AS DATE) AS m FROM subscription_changes),
months AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM c), (SELECT max(m) FROM c), INTERVAL 1 MONTH)) AS DATE) AS month),
latest AS (SELECT month, subscriber_id, op, monthly_price,
                  row_number() OVER (PARTITION BY month, subscriber_id ORDER BY changed_at DESC, change_id DESC) AS rn
           FROM months JOIN c ON m <= month),
r AS (SELECT month, subscriber_id, CASE WHEN lower(trim(op)) <> 'delete' AND monthly_price > 0 AND isfinite(monthly_price)
                                        THEN monthly_price ELSE 0 END AS now
      FROM latest WHERE rn = 1),
b AS (SELECT *, coalesce(lag(now) OVER (PARTITION BY subscriber_id ORDER BY month), 0) AS before FROM r)
SELECT month, count(*) FILTER (WHERE now > 0) AS subscribers, CAST(sum(now) AS DOUBLE) AS revenue,
       CAST(sum(CASE WHEN before = 0 THEN now ELSE 0 END) AS DOUBLE) AS new_revenue,
       CAST(sum(CASE WHEN before > 0 AND now > before THEN now - before ELSE 0 END) AS DOUBLE) AS expansion,
       CAST(sum(CASE WHEN now > 0 AND now < before THEN before - now ELSE 0 END) AS DOUBLE) AS contraction,
       CAST(sum(CASE WHEN now = 0 THEN before ELSE 0 END) AS DOUBLE) AS lost_revenue
FROM b GROUP BY month
"""
