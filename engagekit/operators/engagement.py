"""Course engagement: who watched how much of which course.

The catalog (``chapters``) maps chapter ids to course ids. It may repeat a row
or file one chapter under two courses; a repeated row counts each time in a
course's size and in a viewer's count, exactly as a plain inner join counts it.
Views are reduced to distinct (user, chapter) pairs first, so repeat views and
re-sent rows never change a score.

Shuffle plan at scale: distinct pairs shuffle on (user_id, chapter_id) after a
map-side partial dedup; the catalog join is a size-checked broadcast; the
per-(user, course) count shuffles on both keys. No step groups on user alone,
so a crawler account holding a large share of all views is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import completion_points, ratio


def distinct_views(views: DataFrame) -> DataFrame:
    """One row per (user_id, chapter_id) viewed; NULL chapters dropped."""
    return (views.where(F.col("chapter_id").isNotNull())
            .select("user_id", "chapter_id").distinct())


def catalog_rows(chapters: DataFrame) -> DataFrame:
    """The catalog as (chapter_id, course_id) rows, repeats kept."""
    return chapters.select("chapter_id", "course_id")


def catalog_listing(chapters: DataFrame) -> DataFrame:
    """Distinct (chapter_id, course_id) listings of the catalog."""
    return chapters.select("chapter_id", "course_id").distinct()


def attach_course(pairs: DataFrame, chapters: DataFrame) -> DataFrame:
    """Inner join of view pairs to every catalog row of their chapter."""
    return (pairs.join(catalog_rows(chapters), "chapter_id", "inner")
            .select("chapter_id", "user_id", "course_id"))


def course_sizes(chapters: DataFrame) -> DataFrame:
    """Catalog rows per course (repeated rows count), as ``total``."""
    return chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias("total"))


def user_course_progress(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per (user, course): chapters watched, course size, fraction and points."""
    watched = (attach_course(distinct_views(views), chapters)
               .groupBy("user_id", "course_id").agg(F.count(F.lit(1)).alias("watched")))
    return (watched.join(course_sizes(chapters), "course_id", "inner")
            .select("user_id", "course_id", "watched", "total",
                    ratio("watched", "total").alias("fraction"))
            .withColumn("points", completion_points("fraction")))


def score_courses(progress: DataFrame) -> DataFrame:
    """Sum of completion points per course."""
    return progress.groupBy("course_id").agg(F.sum("points").cast("bigint").alias("score"))


def score_report_lines(scores: DataFrame) -> DataFrame:
    """One sentence per scored course."""
    return scores.select(
        F.format_string("Point of course: %d is: %d", "course_id", "score").alias("line"))


def common_viewers(viewers: DataFrame, block: int = 1000) -> DataFrame:
    """Per pair of courses (course_id < other_id) with common viewers: how many there are.

    ``viewers`` has one row per user and course. Pairs are added up in every task before
    they are shuffled. A user with more than ``block`` courses is split: each part pairs about
    ``block`` of them with all, so an account that opens everything is no single task's work.
    """
    parts = viewers.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts")).where(F.col("parts") > 1)
    split = viewers.join(parts, "user_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    left = split.select("user_id", "course_id", F.pmod(F.xxhash64("course_id"), "parts").alias("part"))
    right = split.select("user_id", F.col("course_id").alias("other_id"),
                         F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return (left.join(right, ["user_id", "part"]).where(F.col("course_id") < F.col("other_id"))
            .groupBy("course_id", "other_id").agg(F.count(F.lit(1)).alias("common_viewers")))


def learning_sessions(views: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Runs of one user's views in which each follows the one before within ``pause_minutes``.

    Views are first joined to runs within every hour, and the few runs of an hour then across
    hours, so a user with a huge number of views is spread over as many tasks as hours.
    """
    pause = pause_minutes * 60_000_000
    rows = views.select("user_id", "chapter_id", F.unix_micros("viewed_at").alias("start")).distinct().withColumn(
        "end", F.col("start")).withColumn("hour", F.floor(F.col("start") / F.lit(3_600_000_000)))

    def runs(parts: DataFrame, keys: list[str], count: F.Column, chapters: F.Column) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("start", "end")
        starts = F.coalesce((F.col("start") - F.lag("end").over(order) > pause).cast("int"), F.lit(0))
        return (parts.withColumn("__starts", starts).withColumn("__run", F.sum("__starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy(*keys, "__run").agg(F.min("start").alias("start"), F.max("end").alias("end"), count.alias("views"),
                                             chapters.alias("chapters")))

    hourly = runs(rows, ["user_id", "hour"], F.count(F.lit(1)), F.collect_set("chapter_id"))
    whole = runs(hourly, ["user_id"], F.sum("views"), F.array_distinct(F.flatten(F.collect_list("chapters"))))
    return whole.select("user_id", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
                        F.col("views").cast("bigint").alias("views"), F.size("chapters").cast("bigint").alias("chapters"))


def views_per_chapter(views: DataFrame) -> DataFrame:
    """Per chapter id: distinct viewers and distinct (user, view time) views."""
    return (views.where(F.col("chapter_id").isNotNull())
            .select("chapter_id", "user_id", "viewed_at").distinct()
            .groupBy("chapter_id")
            .agg(F.count_distinct("user_id").alias("viewers"), F.count(F.lit(1)).alias("views")))


def course_view_rows(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct (user, chapter, view time) rows, once per distinct course listing."""
    triples = (views.where(F.col("chapter_id").isNotNull())
               .select("user_id", "chapter_id", "viewed_at").distinct())
    return triples.join(catalog_listing(chapters), "chapter_id", "inner")


def utc_date(ts_col: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(F.col(ts_col)) / F.lit(micros_per_day)).cast("int"))
