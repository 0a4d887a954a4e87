"""Streaming jobs over chapter views: clean ingest, live course scores, daily viewers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import completion_points, ratio
from engagekit.operators import engagement as eng
from engagekit.operators.ingest import VIEW_SCHEMA, ingest_view_load
from engagekit.sources import versioned
from engagekit.sources.files import with_file
from engagekit.streaming import batch_step, query_steps, read_landing, start

# Days a view may arrive after it happened and still be counted for its day.
LATENESS_ALLOWANCE = "31 days"


def view_ingest_stream(spark: SparkSession, landing: str, chapters: DataFrame, root: str,
                       checkpoint: str, trigger: Mapping[str, object] | None = None,
                       max_files_per_trigger: int | None = None):
    """Load view files as they land: clean rows, quarantine and report per load.

    Every micro-batch is one load. A replayed batch, or a new checkpoint that starts over,
    finds its files loaded and adds nothing.
    """
    views = with_file(read_landing(spark, landing, VIEW_SCHEMA, max_files_per_trigger=max_files_per_trigger))

    def load(batch: DataFrame, epoch: int) -> None:
        ingest_view_load(spark, batch, chapters, root)

    return start(views.writeStream.foreachBatch(load), checkpoint, trigger)


def course_score_stream(spark: SparkSession, landing: str, chapters: DataFrame, root: str,
                        checkpoint: str, trigger: Mapping[str, object] | None = None,
                        max_files_per_trigger: int | None = None):
    """Course scores kept current as views land.

    Views that a user has sent before are dropped by a first state; a second one keeps, per
    (user, course), the catalog rows of every new chapter and the time of the batch that
    brought it, so what was watched before a batch is known without a look at older data.
    Each batch emits only the pairs with new chapters; the per-course score
    table (one row per course) is updated with their sum and committed as the
    batch's version, so the complete current scores are published after every
    batch and a replayed batch is skipped. A new checkpoint counts from nothing again,
    beginning with the first landed file. No watermark: late views count.
    """
    listing = (chapters.groupBy("chapter_id", "course_id").agg(F.count(F.lit(1)).alias("k"))
               .where(F.col("course_id").isNotNull()))
    views = (read_landing(spark, landing, VIEW_SCHEMA, max_files_per_trigger=max_files_per_trigger)
             .where(F.col("chapter_id").isNotNull()).select("user_id", "chapter_id"))
    # The current time is one and the same for all rows of a batch, also when it is replayed.
    earlier = F.filter("chapters", lambda c: c["at"] != F.current_timestamp())
    changes = (views.join(listing, "chapter_id", "inner")
               .dropDuplicates(["user_id", "course_id", "chapter_id"])
               .select("user_id", "course_id", F.struct(F.current_timestamp().alias("at"), "k").alias("chapter"))
               .groupBy("user_id", "course_id")
               .agg(F.sum("chapter.k").alias("watched"), F.collect_list("chapter").alias("chapters"))
               .select("course_id", "watched",
                       F.aggregate(earlier, F.lit(0).cast("bigint"), lambda n, c: n + c["k"]).alias("before")))

    def publish(batch: DataFrame, epoch: int) -> None:
        step = batch_step(batch, epoch)
        if versioned.step_version(spark, root, step) is not None:
            return
        gained = completion_points(ratio("watched", "total")) - completion_points(ratio("before", "total"))
        deltas = (batch.groupBy("course_id", "before", "watched").agg(F.count(F.lit(1)).alias("users"))
                  .join(eng.course_sizes(chapters), "course_id")
                  .groupBy("course_id").agg(F.sum(gained * F.col("users")).cast("bigint").alias("delta")))
        latest, current = versioned.latest_version(spark, root), versioned.latest_version(spark, root, query_steps(batch))
        if current is None:
            scores = deltas.select("course_id", F.col("delta").alias("score"))
        else:
            scores = (versioned.read_version(spark, root, current)
                      .join(deltas, "course_id", "full")
                      .select("course_id", (F.coalesce("score", F.lit(0))
                                            + F.coalesce("delta", F.lit(0))).cast("bigint").alias("score")))
        versioned.commit(spark, root, 0 if latest is None else latest + 1, step, scores)

    return start(changes.writeStream.outputMode("update").foreachBatch(publish), checkpoint, trigger)


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """The latest published course scores."""
    return versioned.read_latest(spark, root)


def daily_viewer_stream(spark: SparkSession, landing: str, chapters: DataFrame, output: str,
                        checkpoint: str, trigger: Mapping[str, object] | None = None,
                        lateness: str = LATENESS_ALLOWANCE, max_files_per_trigger: int | None = None):
    """Distinct viewers per course and UTC view day, emitted once a day is closed.

    A day closes when the watermark (latest view time seen minus ``lateness``)
    passes its end; its row is then appended to a Parquet file sink, which
    commits exactly once per batch. Two chained aggregations: distinct
    (day, course, user), then a count per (day, course).
    """
    listing = eng.catalog_listing(chapters)
    views = (read_landing(spark, landing, VIEW_SCHEMA, max_files_per_trigger=max_files_per_trigger)
             .where(F.col("chapter_id").isNotNull())
             .withWatermark("viewed_at", lateness)
             .join(listing, "chapter_id", "inner"))
    per_user = views.groupBy(F.window("viewed_at", "1 day").alias("day"), "course_id", "user_id").count()
    per_day = (per_user.groupBy(F.window(F.window_time("day"), "1 day").alias("day"), "course_id")
               .agg(F.count(F.lit(1)).alias("viewers"))
               .select(eng.utc_date("day.start").alias("view_date"), "course_id", "viewers"))
    writer = per_day.writeStream.outputMode("append").format("parquet").option("path", output)
    return start(writer, checkpoint, trigger)
