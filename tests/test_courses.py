import pytest

from engagekit.plans import courses
from tests.support import assert_same

CASES = [
    (courses.chapter_totals, courses.CHAPTER_TOTALS_SQL),
    (courses.distinct_views, courses.DISTINCT_VIEWS_SQL),
    (courses.views_with_course, courses.VIEWS_WITH_COURSE_SQL),
    (courses.user_course_progress, courses.USER_COURSE_PROGRESS_SQL),
    (courses.course_scores, courses.COURSE_SCORES_SQL),
    (courses.course_score_report, courses.COURSE_SCORE_REPORT_SQL),
    (courses.course_points_distribution, courses.COURSE_POINTS_DISTRIBUTION_SQL),
    (courses.view_based_ratings, courses.VIEW_BASED_RATINGS_SQL),
    (courses.course_rating_scale, courses.COURSE_RATING_SCALE_SQL),
    (courses.catalog_conflicts, courses.CATALOG_CONFLICTS_SQL),
    (courses.course_engagement_summary, courses.COURSE_ENGAGEMENT_SUMMARY_SQL),
    (courses.chapter_popularity, courses.CHAPTER_POPULARITY_SQL),
    (courses.course_dropoff, courses.COURSE_DROPOFF_SQL),
    (courses.daily_course_viewers, courses.DAILY_COURSE_VIEWERS_SQL),
    (courses.course_completion_rates, courses.COURSE_COMPLETION_RATES_SQL),
    (courses.user_learning_summary, courses.USER_LEARNING_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
def test_course_viewers_within_error(spark, request, base_name):
    from tests.support import duck
    base = request.getfixturevalue(base_name)
    exact = dict(duck(base).sql("""
        SELECT l.course_id, count(DISTINCT v.user_id)
        FROM chapter_views v JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) l
          ON l.chapter_id = v.chapter_id
        GROUP BY l.course_id""").fetchall())
    got = {r.course_id: r.viewers for r in courses.course_viewers_approx(spark, base).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[c] - exact[c]) / exact[c] for c in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_utc_date_ignores_session_time_zone(spark):
    from engagekit.operators.engagement import utc_date
    df = spark.sql("SELECT TIMESTAMP '2024-01-01 23:30:00 UTC' AS ts")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert str(df.select(utc_date("ts")).first()[0]) == "2024-01-01"
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert str(df.select(utc_date("ts")).first()[0]) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_score_report_lines_written_to_text(spark, odd, tmp_path):
    out = str(tmp_path / "report")
    written = sorted(r.line for r in courses.course_score_report(spark, odd, out_dir=out).collect())
    direct = sorted(r.line for r in courses.course_score_report(spark, odd).collect())
    assert written == direct and all(line.startswith("Point of course: ") for line in written)
