"""Loading raw exports into clean tables, with quarantine and safe reruns.

View files: a row is valid when its chapter id is present and in the catalog.
Valid rows are kept once; invalid rows go to a quarantine with a reason. Work is done in
*loads*: a load takes the rows of all files that no committed load has read, writes its
clean rows, quarantine, per-file report and file list under its own id, and is visible only
once logged in ``_commits``. A load that stopped before is never read, and the next one
takes its files again. A file that grew is read again as a whole, and only what is new in
it is added. So no row is lost or stored twice, in batches and streams alike.

Subscriber exports: rows collapse per (subscriber, month); a key whose rows
disagree is quarantined as a conflict instead of guessing a winner.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from engagekit.sources.files import FILE_FIELDS, files_of, not_loaded, with_file

VIEW_COLUMNS = ("user_id", "chapter_id", "viewed_at", "logged_at", "source_file")
VIEW_SCHEMA = ("user_id bigint, chapter_id bigint, viewed_at timestamp, logged_at timestamp, "
               "source_file string")


def read_committed(spark: SparkSession, root: str, part: str) -> DataFrame | None:
    """Rows of ``part`` ('clean', 'quarantine', 'report', 'files') from committed loads.

    Each part is one table partitioned by ``load_id``; a semi join with the commit log
    leaves out the partitions of loads that stopped.
    """
    try:
        log = spark.read.schema("load_id string").json(f"{root}/_commits").distinct()
        reader = spark.read.schema(f"{VIEW_SCHEMA}, load_id string") if part == "clean" else spark.read
        df = reader.parquet(f"{root}/{part}")
    except AnalysisException:
        return None
    df = df.join(log, "load_id", "left_semi")
    return df.select(*VIEW_COLUMNS) if part == "clean" else df


def _write_load(df: DataFrame, path: str) -> None:
    """Add the rows of one load as a new partition; nothing is replaced."""
    df.write.mode("append").partitionBy("load_id").parquet(path)


def tag_views(raw: DataFrame, chapters: DataFrame) -> DataFrame:
    """Raw view rows with ``reason``: NULL, 'missing_chapter' or 'unknown_chapter'."""
    known = chapters.select("chapter_id").distinct().withColumn("__known", F.lit(True))
    return (raw.join(known, "chapter_id", "left")
            .withColumn("reason", F.when(F.col("chapter_id").isNull(), F.lit("missing_chapter"))
                        .when(F.col("__known").isNull(), F.lit("unknown_chapter")))
            .select(*raw.columns, "reason"))


def ingest_view_load(spark: SparkSession, raw: DataFrame, chapters: DataFrame, root: str) -> str | None:
    """Load the view rows of all files not loaded yet into ``root``; returns the load's id (None if there are none).

    ``raw`` is a table of view files as it was read, or a batch of a stream with its files
    (``with_file``). Rows from elsewhere are compared with what earlier loads stored.
    """
    rows = not_loaded(with_file(raw).select(*VIEW_COLUMNS, *FILE_FIELDS), read_committed(spark, root, "files"))
    tagged = tag_views(rows, chapters).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lo, hi, n = tagged.agg(F.min("logged_at"), F.max("logged_at"), F.count(F.lit(1))).first()
        if not n:
            return None
        clean = tagged.where(F.col("reason").isNull()).select(*VIEW_COLUMNS).distinct()
        prior = read_committed(spark, root, "clean")
        if prior is not None:
            # Copies share logged_at, so only earlier rows inside this load's range can be
            # copies; the filter reaches the scan and skips the files of other periods.
            clean = clean.join(prior.where(F.col("logged_at").between(lo, hi)), list(VIEW_COLUMNS), "left_anti")
        held = [*VIEW_COLUMNS, "file_path", "reason"]
        invalid = tagged.where(F.col("reason").isNotNull()).select(*held)
        earlier = read_committed(spark, root, "quarantine")
        if earlier is not None:
            # A file that grew still holds the rows that were quarantined before.
            again = tagged.select(F.col("file_path").alias("__path")).distinct()
            invalid = invalid.exceptAll(earlier.join(again, F.col("file_path").eqNullSafe(F.col("__path")), "left_semi").select(*held))
        load_id = f"load-{uuid.uuid4().hex}"
        tag = F.lit(load_id).alias("load_id")
        _write_load(clean.select("*", tag), f"{root}/clean")
        _write_load(invalid.select("*", tag), f"{root}/quarantine")
        kept = (spark.read.schema(f"{VIEW_SCHEMA}, load_id string").parquet(f"{root}/clean").where(F.col("load_id") == load_id)
                .groupBy("source_file").agg(F.count(F.lit(1)).alias("kept")))
        report = (tagged.groupBy("source_file")
                  .agg(F.count(F.lit(1)).alias("read"), F.count("reason").alias("quarantined"))
                  .join(kept, "source_file", "left")
                  .select("source_file", "read", F.coalesce("kept", F.lit(0)).alias("kept"), "quarantined", tag))
        _write_load(report, f"{root}/report")
        _write_load(files_of(tagged).select("*", tag), f"{root}/files")
        spark.createDataFrame([(load_id,)], "load_id string").coalesce(1).write.mode("append").json(f"{root}/_commits")
    finally:
        tagged.unpersist()
    return load_id


def collapse_by_key(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(one row per key whose rows all agree, every distinct row of disagreeing keys).

    One partially aggregated pass finds the smallest and largest row of each
    key; they are equal exactly when the key has a single distinct row.
    """
    values = [c for c in rows.columns if c not in keys]
    whole = F.struct(*[F.col(c) for c in values])
    per_key = rows.groupBy(*keys).agg(F.min(whole).alias("lo"), F.max(whole).alias("hi"))
    same = None
    for c in values:
        eq = F.col(f"lo.{c}").eqNullSafe(F.col(f"hi.{c}"))
        same = eq if same is None else same & eq
    per_key = per_key.withColumn("agree", same)
    good = per_key.where("agree").select(*keys, *[F.col(f"lo.{c}").alias(c) for c in values])
    bad_keys = per_key.where(~F.col("agree")).select(*keys)
    conflicts = (rows.distinct().join(bad_keys, list(keys), "left_semi")
                 .withColumn("reason", F.lit("conflict")))
    return good.select(*rows.columns), conflicts.select(*rows.columns, "reason")
