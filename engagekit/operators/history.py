"""Change histories: state as of a time, validity intervals and merges.

A change history has a key, an effective time and an arrival sequence that
breaks ties of time. The latest change of a key is the maximum of
(time, sequence); taking that maximum is an aggregate with map-side partial
results, so a key with a huge history never lands in one task as raw rows, and
merging batches in any order (or twice) gives the same state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators.ordering import ranges


def op_is(op: Column | str, name: str) -> Column:
    """Operation match after trimming spaces and ignoring case."""
    op = F.col(op) if isinstance(op, str) else op
    return F.lower(F.trim(op)) == F.lit(name.lower())


def utc_timestamp(at: datetime | str) -> Column:
    """A timestamp literal read as UTC, independent of the session time zone."""
    if isinstance(at, str):
        at = datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    since_epoch = at - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (since_epoch.days * 86_400 + since_epoch.seconds) * 1_000_000 + since_epoch.microseconds
    return F.timestamp_micros(F.lit(micros))


def latest_per_key(changes: DataFrame, key: str, time_col: str, seq_col: str,
                   values: Sequence[str]) -> DataFrame:
    """The change with the greatest (time, seq) per key, all given columns kept."""
    latest = F.max(F.struct(F.col(time_col), F.col(seq_col), *[F.col(c) for c in values])).alias("r")
    return changes.groupBy(key).agg(latest).select(
        key, *[F.col(f"r.{c}").alias(c) for c in (time_col, seq_col, *values)])


def as_of(changes: DataFrame, key: str, time_col: str, seq_col: str, values: Sequence[str],
          at: datetime | str | None, deleted: Column) -> DataFrame:
    """State at ``at`` (all changes when None): latest change per key unless it deletes.

    Arrival order does not matter; a late change takes its place by time.
    """
    rows = changes.withColumn("__deleted", deleted)
    if at is not None:
        rows = rows.where(F.col(time_col) <= utc_timestamp(at))
    latest = latest_per_key(rows, key, time_col, seq_col, [*values, "__deleted"])
    return latest.where(~F.col("__deleted")).drop("__deleted")


def next_by_key(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in ``order``
    (NULL for a key's last row), without grouping a key's rows in one task.

    A key with a huge history is spread over several ranges of (key, order). The
    next row is taken inside the range, and for a range's last row from the first
    row of the next range.
    """
    sort_cols = [key, *order]
    ranged = ranges(df, sort_cols, partitions)
    inside = Window.partitionBy("__range").orderBy(*sort_cols)
    firsts = ranged.groupBy("__range").agg(F.min(F.struct(*sort_cols, F.col(value).alias("__value"))).alias("first"))
    following = firsts.select("__range", F.lead("first").over(Window.orderBy("__range")).alias("__first"))
    after = F.coalesce(F.lead(F.struct(F.col(key).alias("key"), F.col(value).alias("value"))).over(inside),
                       F.struct(F.col(f"__first.{key}").alias("key"), F.col("__first.__value").alias("value")))
    return (ranged.join(following, "__range").withColumn("__after", after)
            .withColumn(out, F.when(F.col("__after.key") == F.col(key), F.col("__after.value")))
            .drop("__range", "__first", "__after"))


def validity_intervals(changes: DataFrame, key: str, time_col: str, seq_col: str,
                       deleted: Column) -> DataFrame:
    """Each non-delete change with ``valid_from``, ``valid_to`` (the key's next
    change, of any kind) and ``is_current``; deletes only close intervals."""
    ordered = next_by_key(changes.withColumn("__deleted", deleted), key, [time_col, seq_col],
                          time_col, "valid_to")
    return (ordered.where(~F.col("__deleted"))
            .withColumn("valid_from", F.col(time_col))
            .withColumn("is_current", F.col("valid_to").isNull())
            .drop("__deleted"))


def merge_latest(state: DataFrame | None, batch: DataFrame, key: str, time_col: str,
                 seq_col: str, values: Sequence[str]) -> DataFrame:
    """Upsert a batch into keyed state: per key the greater (time, seq) wins.

    ``values`` must include a deletion flag; deleted keys stay in the state as
    tombstones, so an older change replayed later cannot bring them back.
    """
    cols = [key, time_col, seq_col, *values]
    rows = batch.select(*cols)
    if state is not None:
        rows = state.select(*cols).unionByName(rows)
    return latest_per_key(rows, key, time_col, seq_col, values)
