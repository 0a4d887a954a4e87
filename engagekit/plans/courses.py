"""Course engagement jobs: catalog sizes, progress, scores, audiences and drop-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import to_rating
from engagekit.operators import engagement as eng
from engagekit.operators.ordering import materialize
from engagekit.sources.sinks import write_lines
from engagekit.sources.tables import load_table, read_pairs

# Approximate distinct counting: relative standard deviation of the HyperLogLog++ sketch.
VIEWERS_RSD = 0.02


def _views(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "chapter_views")


def _chapters(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "chapters")


def chapter_totals(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows per course; repeated chapter rows count each time."""
    return eng.course_sizes(_chapters(spark, base))


CHAPTER_TOTALS_SQL = """
SELECT course_id, count(*) AS total FROM chapters GROUP BY course_id
"""


def distinct_views(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (user, chapter) pairs viewed; unknown chapters are kept."""
    return eng.distinct_views(_views(spark, base))


DISTINCT_VIEWS_SQL = """
SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE chapter_id IS NOT NULL
"""


def views_with_course(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct view pair joined to every catalog row of its chapter."""
    return eng.attach_course(eng.distinct_views(_views(spark, base)), _chapters(spark, base))


VIEWS_WITH_COURSE_SQL = """
SELECT v.chapter_id, v.user_id, c.course_id
FROM (SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE chapter_id IS NOT NULL) v
JOIN chapters c ON c.chapter_id = v.chapter_id
"""

_PROGRESS_SQL = """
WITH v AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE chapter_id IS NOT NULL),
w AS (SELECT v.user_id, c.course_id, count(*) AS watched
      FROM v JOIN chapters c ON c.chapter_id = v.chapter_id GROUP BY v.user_id, c.course_id),
t AS (SELECT course_id, count(*) AS total FROM chapters GROUP BY course_id),
p AS (SELECT w.user_id, w.course_id, w.watched, t.total,
             CAST(w.watched AS DOUBLE) / CAST(t.total AS DOUBLE) AS fraction
      FROM w JOIN t ON t.course_id = w.course_id)
"""


def user_course_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per user and course: watched chapters, course size, fraction and points."""
    return eng.user_course_progress(_views(spark, base), _chapters(spark, base))


USER_COURSE_PROGRESS_SQL = _PROGRESS_SQL + """
SELECT user_id, course_id, watched, total, fraction,
       CAST(CASE WHEN fraction > 0.9 THEN 10 WHEN fraction > 0.5 THEN 4
                 WHEN fraction > 0.25 THEN 2 ELSE 0 END AS INTEGER) AS points
FROM p
"""


def course_scores(spark: SparkSession, base: str) -> DataFrame:
    """Completion points of every viewer summed per course."""
    return eng.score_courses(user_course_progress(spark, base))


COURSE_SCORES_SQL = _PROGRESS_SQL + """
SELECT course_id,
       CAST(sum(CASE WHEN fraction > 0.9 THEN 10 WHEN fraction > 0.5 THEN 4
                     WHEN fraction > 0.25 THEN 2 ELSE 0 END) AS BIGINT) AS score
FROM p GROUP BY course_id
"""


def course_score_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The course scores as sentences, e.g. 'Point of course: 12 is: 40'.

    With ``out_dir`` the lines are also written there as text (a new folder).
    """
    lines = eng.score_report_lines(course_scores(spark, base))
    if out_dir is not None:
        write_lines(lines, out_dir)
        return spark.read.text(out_dir).withColumnRenamed("value", "line")
    return lines


COURSE_SCORE_REPORT_SQL = """
SELECT 'Point of course: ' || CAST(course_id AS VARCHAR) || ' is: ' || CAST(score AS VARCHAR) AS line
FROM (""" + COURSE_SCORES_SQL + """) s
"""


def course_points_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Users per course and completion tier, with their share of the course's users."""
    tiers = (user_course_progress(spark, base)
             .groupBy("course_id", "points").agg(F.count(F.lit(1)).alias("users")))
    per_course = Window.partitionBy("course_id")
    return tiers.withColumn(
        "share", F.col("users").cast("double") / F.sum("users").over(per_course).cast("double"))


COURSE_POINTS_DISTRIBUTION_SQL = _PROGRESS_SQL + """
, q AS (SELECT course_id,
               CAST(CASE WHEN fraction > 0.9 THEN 10 WHEN fraction > 0.5 THEN 4
                         WHEN fraction > 0.25 THEN 2 ELSE 0 END AS INTEGER) AS points
        FROM p)
SELECT course_id, points, count(*) AS users,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY course_id) AS DOUBLE) AS share
FROM q GROUP BY course_id, points
"""


def view_based_ratings(spark: SparkSession, base: str) -> DataFrame:
    """0-100 ratings from the watched fraction of each (user, course)."""
    return user_course_progress(spark, base).select(
        F.col("user_id").alias("userId"), F.col("course_id").alias("courseId"),
        to_rating("fraction").alias("rate"))


VIEW_BASED_RATINGS_SQL = _PROGRESS_SQL + """
SELECT user_id AS userId, course_id AS courseId, fraction * 100.0 AS rate FROM p
"""


def course_rating_scale(spark: SparkSession, base: str) -> DataFrame:
    """Watched proportions of the ratings table as 0-100 ratings."""
    return load_table(spark, base, "course_ratings").select(
        "userId", "courseId", to_rating("proportionWatched").alias("rate"))


COURSE_RATING_SCALE_SQL = """
SELECT userId, courseId, proportionWatched * 100.0 AS rate FROM course_ratings
"""


def catalog_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Chapters with more than one catalog row: plain repeats or several courses."""
    return (_chapters(spark, base).groupBy("chapter_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("course_id").alias("courses"))
            .where(F.col("rows") > 1)
            .withColumn("kind", F.when(F.col("courses") > 1, F.lit("multi_course"))
                        .otherwise(F.lit("repeated"))))


CATALOG_CONFLICTS_SQL = """
SELECT chapter_id, count(*) AS rows, count(DISTINCT course_id) AS courses,
       CASE WHEN count(DISTINCT course_id) > 1 THEN 'multi_course' ELSE 'repeated' END AS kind
FROM chapters GROUP BY chapter_id HAVING count(*) > 1
"""


def course_engagement_summary(spark: SparkSession, base: str) -> DataFrame:
    """One line per catalog course: title, size, viewers, views and score."""
    chapters = _chapters(spark, base)
    catalog = (chapters.groupBy("course_id")
               .agg(F.count_distinct("chapter_id").alias("chapters")))
    titles = (load_table(spark, base, "course_titles").where(F.col("title").isNotNull())
              .groupBy("course_id").agg(F.min("title").alias("title")))
    audience = (eng.course_view_rows(_views(spark, base), chapters)
                .groupBy("course_id")
                .agg(F.count_distinct("user_id").alias("viewers"),
                     F.count(F.lit(1)).alias("views")))
    scores = course_scores(spark, base)
    return (catalog
            .join(titles, "course_id", "left")
            .join(audience, "course_id", "left")
            .join(scores, "course_id", "left")
            .select("course_id", "title", "chapters",
                    F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
                    F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
                    F.coalesce("score", F.lit(0)).cast("bigint").alias("score")))


COURSE_ENGAGEMENT_SUMMARY_SQL = """
WITH cat AS (SELECT course_id, count(DISTINCT chapter_id) AS chapters FROM chapters GROUP BY course_id),
lst AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
tit AS (SELECT course_id, min(title) AS title FROM course_titles WHERE title IS NOT NULL GROUP BY course_id),
aud AS (SELECT l.course_id, count(DISTINCT v.user_id) AS viewers, count(*) AS views
        FROM (SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views
              WHERE chapter_id IS NOT NULL) v
        JOIN lst l ON l.chapter_id = v.chapter_id GROUP BY l.course_id),
sc AS (""" + COURSE_SCORES_SQL + """)
SELECT cat.course_id, tit.title, cat.chapters,
       coalesce(aud.viewers, 0) AS viewers, coalesce(aud.views, 0) AS views,
       CAST(coalesce(sc.score, 0) AS BIGINT) AS score
FROM cat LEFT JOIN tit ON tit.course_id = cat.course_id
LEFT JOIN aud ON aud.course_id = cat.course_id
LEFT JOIN sc ON sc.course_id = cat.course_id
"""


def chapter_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Chapters of each course ranked by distinct viewers (ties share a rank)."""
    listing = eng.catalog_listing(_chapters(spark, base))
    stats = eng.views_per_chapter(_views(spark, base))
    by_viewers = Window.partitionBy("course_id").orderBy(F.col("viewers").desc())
    return (listing.join(stats, "chapter_id", "left")
            .select("course_id", "chapter_id",
                    F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
                    F.coalesce("views", F.lit(0)).cast("bigint").alias("views"))
            .withColumn("rank", F.rank().over(by_viewers).cast("int")))


CHAPTER_POPULARITY_SQL = """
WITH lst AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
st AS (SELECT chapter_id, count(DISTINCT user_id) AS viewers, count(*) AS views
       FROM (SELECT DISTINCT chapter_id, user_id, viewed_at FROM chapter_views
             WHERE chapter_id IS NOT NULL) d GROUP BY chapter_id),
j AS (SELECT lst.course_id, lst.chapter_id, coalesce(st.viewers, 0) AS viewers,
             coalesce(st.views, 0) AS views
      FROM lst LEFT JOIN st ON st.chapter_id = lst.chapter_id)
SELECT course_id, chapter_id, viewers, views,
       CAST(rank() OVER (PARTITION BY course_id ORDER BY viewers DESC) AS INTEGER) AS rank
FROM j
"""


def course_dropoff(spark: SparkSession, base: str) -> DataFrame:
    """Share of a course's viewers reaching each chapter, in catalog order."""
    views = _views(spark, base)
    listing = eng.catalog_listing(_chapters(spark, base))
    pairs = eng.distinct_views(views)
    chapter_viewers = pairs.groupBy("chapter_id").agg(F.count(F.lit(1)).alias("viewers"))
    course_viewers = (pairs.join(listing, "chapter_id", "inner")
                      .select("course_id", "user_id").distinct()
                      .groupBy("course_id").agg(F.count(F.lit(1)).alias("course_viewers")))
    in_order = Window.partitionBy("course_id").orderBy("chapter_id")
    positions = listing.withColumn("position", F.row_number().over(in_order).cast("int"))
    return (positions.join(course_viewers, "course_id", "inner")
            .join(chapter_viewers, "chapter_id", "left")
            .select("course_id", "position", "chapter_id",
                    F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
                    (F.coalesce("viewers", F.lit(0)).cast("double")
                     / F.col("course_viewers").cast("double")).alias("share")))


COURSE_DROPOFF_SQL = """
WITH lst AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
v AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE chapter_id IS NOT NULL),
chv AS (SELECT chapter_id, count(*) AS viewers FROM v GROUP BY chapter_id),
cv AS (SELECT lst.course_id, count(DISTINCT v.user_id) AS course_viewers
       FROM v JOIN lst ON lst.chapter_id = v.chapter_id GROUP BY lst.course_id),
pos AS (SELECT course_id, chapter_id,
               CAST(row_number() OVER (PARTITION BY course_id ORDER BY chapter_id) AS INTEGER) AS position
        FROM lst)
SELECT pos.course_id, pos.position, pos.chapter_id, coalesce(chv.viewers, 0) AS viewers,
       CAST(coalesce(chv.viewers, 0) AS DOUBLE) / CAST(cv.course_viewers AS DOUBLE) AS share
FROM pos JOIN cv ON cv.course_id = pos.course_id
LEFT JOIN chv ON chv.chapter_id = pos.chapter_id
"""


def daily_course_viewers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct viewers and views per course and UTC view date (late rows included)."""
    rows = eng.course_view_rows(_views(spark, base), _chapters(spark, base))
    return (rows.withColumn("view_date", eng.utc_date("viewed_at"))
            .groupBy("view_date", "course_id")
            .agg(F.count_distinct("user_id").alias("viewers"), F.count(F.lit(1)).alias("views")))


DAILY_COURSE_VIEWERS_SQL = """
WITH lst AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
v AS (SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views WHERE chapter_id IS NOT NULL)
SELECT CAST(timezone('UTC', v.viewed_at) AS DATE) AS view_date, lst.course_id,
       count(DISTINCT v.user_id) AS viewers, count(*) AS views
FROM v JOIN lst ON lst.chapter_id = v.chapter_id
GROUP BY 1, 2
"""


def course_viewers_approx(spark: SparkSession, base: str) -> DataFrame:
    """Distinct viewers per course from mergeable HyperLogLog++ sketches.

    Each task keeps one small sketch per course, so memory stays bounded and
    only sketches cross the shuffle, however hot a course is.
    """
    listing = eng.catalog_listing(_chapters(spark, base))
    return (_views(spark, base).where(F.col("chapter_id").isNotNull())
            .select("user_id", "chapter_id")
            .join(listing, "chapter_id", "inner")
            .groupBy("course_id")
            .agg(F.approx_count_distinct("user_id", VIEWERS_RSD).alias("viewers")))


def course_completion_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per course: viewers with progress, completers (over 90% watched), their rate
    and the mean watched fraction."""
    progress = user_course_progress(spark, base)
    return (progress.groupBy("course_id")
            .agg(F.count(F.lit(1)).alias("viewers"),
                 F.count(F.when(F.col("points") == 10, F.lit(1))).alias("completers"),
                 F.avg("fraction").alias("avg_fraction"))
            .withColumn("completion_rate", F.col("completers") / F.col("viewers"))
            .select("course_id", "viewers", "completers", "completion_rate", "avg_fraction"))


COURSE_COMPLETION_RATES_SQL = _PROGRESS_SQL + """
SELECT course_id, count(*) AS viewers, count(*) FILTER (WHERE fraction > 0.9) AS completers,
       CAST(count(*) FILTER (WHERE fraction > 0.9) AS DOUBLE) / count(*) AS completion_rate,
       avg(fraction) AS avg_fraction
FROM p GROUP BY course_id
"""


def user_learning_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user: courses started, courses completed, total completion points and
    mean watched fraction over the courses started."""
    progress = user_course_progress(spark, base)
    return (progress.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("courses"),
                 F.count(F.when(F.col("points") == 10, F.lit(1))).alias("completed"),
                 F.sum("points").cast("bigint").alias("points"),
                 F.avg("fraction").alias("avg_fraction")))


USER_LEARNING_SUMMARY_SQL = _PROGRESS_SQL + """
SELECT user_id, count(*) AS courses, count(*) FILTER (WHERE fraction > 0.9) AS completed,
       CAST(sum(CASE WHEN fraction > 0.9 THEN 10 WHEN fraction > 0.5 THEN 4
                     WHEN fraction > 0.25 THEN 2 ELSE 0 END) AS BIGINT) AS points,
       avg(fraction) AS avg_fraction
FROM p GROUP BY user_id
"""


def course_scores_from_files(spark: SparkSession, view_files: str, chapter_files: str) -> DataFrame:
    """Course scores straight from comma-separated files without a header.

    ``view_files`` (user, chapter, ...) and ``chapter_files`` (chapter, course, ...) may hold
    wildcards. The first two fields of a line count; one that is no whole number fails the job.
    """
    views = read_pairs(spark, view_files, "bigint", "bigint", ("user_id", "chapter_id"))
    chapters = read_pairs(spark, chapter_files, "bigint", "bigint", ("chapter_id", "course_id"))
    return eng.score_courses(eng.user_course_progress(views, chapters))


SIMILAR_COURSES = 10


def similar_courses(spark: SparkSession, base: str) -> DataFrame:
    """The ten courses with the most similar audience for each course: common viewers over viewers of either."""
    viewers = materialize(eng.distinct_views(_views(spark, base)).join(eng.catalog_listing(_chapters(spark, base)), "chapter_id")
                          .select("user_id", "course_id").distinct())
    sizes = viewers.groupBy("course_id").agg(F.count(F.lit(1)).alias("viewers"))
    pairs = eng.common_viewers(viewers)
    both = pairs.select(F.inline(F.array(*[F.struct(F.col(a).alias("course_id"), F.col(b).alias("similar_course_id"))
                                           for a, b in (("course_id", "other_id"), ("other_id", "course_id"))])), "common_viewers")
    either = F.col("viewers") + F.col("others") - F.col("common_viewers")
    compared = (both.join(sizes, "course_id")
                .join(sizes.select(F.col("course_id").alias("similar_course_id"), F.col("viewers").alias("others")), "similar_course_id")
                .withColumn("similarity", F.col("common_viewers") / either))
    order = Window.partitionBy("course_id").orderBy(F.desc("similarity"), "similar_course_id")
    return compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SIMILAR_COURSES).select(
        "course_id", "rank", "similar_course_id", "common_viewers", "similarity")


SIMILAR_COURSES_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, course_id FROM chapter_views JOIN chapters USING (chapter_id)),
n AS (SELECT course_id, count(*) AS viewers FROM v GROUP BY 1),
p AS (SELECT a.course_id, b.course_id AS similar_course_id, count(*) AS common_viewers
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.course_id <> b.course_id GROUP BY 1, 2),
s AS (SELECT p.*, CAST(common_viewers AS DOUBLE) / (n.viewers + o.viewers - common_viewers) AS similarity
      FROM p JOIN n USING (course_id) JOIN n o ON o.course_id = similar_course_id)
SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, similar_course_id) AS INTEGER) AS rank,
       similar_course_id, common_viewers, similarity
FROM s QUALIFY rank <= {SIMILAR_COURSES}
"""


def learning_sessions(spark: SparkSession, base: str) -> DataFrame:
    """When and how long users study at a stretch, with pauses of up to 30 minutes."""
    return eng.learning_sessions(_views(spark, base))


LEARNING_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views),
s AS (SELECT *, CASE WHEN viewed_at - lag(viewed_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY viewed_at, chapter_id)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY viewed_at, chapter_id ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT user_id, min(viewed_at) AS session_start, max(viewed_at) AS session_end, count(*) AS views,
       count(DISTINCT chapter_id) AS chapters
FROM r GROUP BY user_id, run
"""
