"""Applying the subscription change history as a stream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from engagekit.plans.changes import current_subscriptions, merge_change_batch
from engagekit.streaming import batch_step, read_landing, start

CHANGE_SCHEMA = ("change_id bigint, subscriber_id bigint, changed_at timestamp, op string, "
                 "plan string, country string, monthly_price double")


def subscription_merge_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                              trigger: Mapping[str, object] | None = None,
                              max_files_per_trigger: int | None = None):
    """Upsert every micro-batch of changes into the current-state table.

    Uses the batch merge (latest (changed_at, change_id) wins, deletes kept as
    tombstones), named by checkpoint and batch, so replays are no-ops and a new
    checkpoint skips nothing.
    """
    changes = read_landing(spark, landing, CHANGE_SCHEMA, max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_change_batch(spark, target, batch, batch_step(batch, epoch))

    return start(changes.writeStream.foreachBatch(merge), checkpoint, trigger)


def merged_subscriptions(spark: SparkSession, target: str) -> DataFrame:
    return current_subscriptions(spark, target)
