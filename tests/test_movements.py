"""Revenue movements, cohorts, histories, similar courses, sessions, drift and scores from files."""

import datetime

import pytest

from engagekit.operators.engagement import common_viewers, learning_sessions
from engagekit.plans import changes, courses, segments, subscribers
from engagekit.sources.tables import load_table
from tests.support import assert_same

CASES = [
    (changes.monthly_revenue_movements, changes.MONTHLY_REVENUE_MOVEMENTS_SQL),
    (subscribers.subscriber_retention_cohorts, subscribers.SUBSCRIBER_RETENTION_COHORTS_SQL),
    (courses.similar_courses, courses.SIMILAR_COURSES_SQL),
    (courses.learning_sessions, courses.LEARNING_SESSIONS_SQL),
    (subscribers.retention_history_features, subscribers.RETENTION_HISTORY_FEATURES_SQL),
    (segments.segment_drift, segments.SEGMENT_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), sql, base)


def test_revenue_law_and_months_without_changes(spark, tmp_path):
    # Made-up changes: a rise, a fall, a delete, a comeback, and prices that count as nothing.
    at = lambda m, d=1: datetime.datetime(2024, m, d, tzinfo=datetime.timezone.utc)
    rows = [(1, 7, at(1), "insert", 10.0), (2, 7, at(1, 5), "update", 20.0), (3, 7, at(4), "update ", 5.0), (4, 7, at(5), " DELETE", 9.0),
            (5, 7, at(7), "insert", 3.0), (6, 8, at(2), "insert", float("nan")), (7, 8, at(3), "update", -1.0), (8, 9, at(6), "insert", None)]
    spark.createDataFrame([(i, s, t, o, "p", "GB", p) for i, s, t, o, p in rows],
                          "change_id long, subscriber_id long, changed_at timestamp, op string, plan string, country string, monthly_price double"
                          ).write.parquet(f"{tmp_path}/subscription_changes.parquet")
    got = [tuple(r)[1:] for r in changes.monthly_revenue_movements(spark, str(tmp_path)).orderBy("month").collect()]
    assert got == [(1, 20.0, 20.0, 0.0, 0.0, 0.0), (1, 20.0, 0.0, 0.0, 0.0, 0.0), (1, 20.0, 0.0, 0.0, 0.0, 0.0), (1, 5.0, 0.0, 0.0, 15.0, 0.0),
                   (0, 0.0, 0.0, 0.0, 0.0, 5.0), (0, 0.0, 0.0, 0.0, 0.0, 0.0), (1, 3.0, 3.0, 0.0, 0.0, 0.0)]


def test_cohorts_with_pauses_and_repeats(spark, tmp_path):
    # Made-up months: subscriber 1 pauses in February, 2 is never known to be active, 3 starts later.
    day = lambda m: datetime.date(2024, m, 1)
    rows = [(1, day(1), False), (1, day(1), False), (1, day(2), True), (1, day(3), False), (2, day(1), None), (3, day(3), False), (3, day(3), True)]
    spark.createDataFrame(rows, "subscriber_id long, observation_date date, is_cancelled boolean").write.parquet(f"{tmp_path}/subscriber_months.parquet")
    got = sorted(map(tuple, subscribers.subscriber_retention_cohorts(spark, str(tmp_path)).collect()))
    assert got == [(day(1), 0, 1, 1, 1.0), (day(1), 2, 1, 1, 1.0), (day(3), 0, 1, 1, 1.0)]


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_common_viewers_match_brute_force_with_a_very_active_user(spark, block):
    seen = {1: set(range(20)), 2: {3, 4}, 3: {4, 5, 6}, 4: {19}}
    viewers = spark.createDataFrame([(u, c) for u, s in seen.items() for c in s], "user_id long, course_id long")
    got = {(r.course_id, r.other_id): r.common_viewers for r in common_viewers(viewers, block).collect()}
    assert got == {(a, b): n for a in range(20) for b in range(a + 1, 20) if (n := sum({a, b} <= s for s in seen.values()))}


def test_scores_from_files(spark, tmp_path):
    # Made-up headerless files; a view without a chapter and a repeated line change nothing.
    (tmp_path / "views-1.csv").write_text("1,10,2024-01-01\n1,10,2024-01-02\n2,,2024-01-01\n")
    (tmp_path / "views-2.csv").write_text("1,11\n3,12,x,y\n")
    (tmp_path / "chapters.csv").write_text("10,5\n11,5\n12,6\n13,6\n14,6\n")
    got = courses.course_scores_from_files(spark, f"{tmp_path}/views-*.csv", f"{tmp_path}/chapters.csv")
    assert sorted(map(tuple, got.collect())) == [(5, 10), (6, 2)]
    (tmp_path / "views-3.csv").write_text("1,1.5\n")
    with pytest.raises(Exception):
        courses.course_scores_from_files(spark, f"{tmp_path}/views-*.csv", f"{tmp_path}/chapters.csv").collect()


def test_sessions_across_hours_and_midnight(spark):
    # Made-up views: pauses of exactly and of just over 30 minutes, a null chapter and a repeated row.
    at = lambda h, m, s=0, d=1: datetime.datetime(2024, 1, d, h, m, s, tzinfo=datetime.timezone.utc)
    rows = [(1, 5, at(22, 50)), (1, 5, at(23, 20)), (1, None, at(23, 50)), (1, 6, at(0, 20, d=2)), (1, 6, at(0, 20, d=2)),
            (1, 6, at(0, 50, 1, 2)), (2, 5, at(0, 0))]
    got = sorted(map(tuple, learning_sessions(spark.createDataFrame(rows, "user_id long, chapter_id long, viewed_at timestamp"))
                     .selectExpr("user_id", "unix_seconds(session_start)", "unix_seconds(session_end)", "views", "chapters").collect()))
    second = lambda t: int(t.timestamp())
    assert got == [(1, second(at(22, 50)), second(at(0, 20, d=2)), 4, 2), (1, second(at(0, 50, 1, 2)), second(at(0, 50, 1, 2)), 1, 1),
                   (2, second(at(0, 0)), second(at(0, 0)), 1, 1)]


def test_drift_of_equal_and_swapped_tables(spark, odd):
    before, after = (load_table(spark, odd, t) for t in ("segment_snapshots", "segment_arrivals"))
    assert all(r.drift == 0 and r.new_share in (0, None) for r in segments.drift(before, before).collect())
    there, back = ({r.column_name: r.drift for r in segments.drift(*t).collect()} for t in ((before, after), (after, before)))
    assert there == pytest.approx(back) and all(0 <= x <= 1 for x in there.values())
    assert all(r.drift is None for r in segments.drift(before, after.limit(0)).where("column_name = 'session_count'").collect())
