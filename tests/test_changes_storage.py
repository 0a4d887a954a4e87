import pytest
from pyspark.sql import functions as F

from engagekit.plans import changes, storage
from engagekit.operators.ingest import read_committed
from engagekit.sources.tables import load_table
from tests.support import assert_same, duck

CASES = [
    (changes.table_as_of, changes.TABLE_AS_OF_SQL),
    (changes.subscription_history_intervals, changes.SUBSCRIPTION_HISTORY_INTERVALS_SQL),
    (changes.subscription_merge, changes.SUBSCRIPTION_MERGE_SQL),
    (changes.subscription_plan_mix, changes.SUBSCRIPTION_PLAN_MIX_SQL),
    (storage.table_read_selected, storage.TABLE_READ_SELECTED_SQL),
    (storage.table_dump_tsv, storage.TABLE_DUMP_TSV_SQL),
    (storage.table_append, storage.TABLE_APPEND_SQL),
    (storage.view_files_ingest, storage.VIEW_FILES_INGEST_SQL),
    (storage.subscriber_months_ingest, storage.SUBSCRIBER_MONTHS_INGEST_SQL),
    (storage.segment_features, storage.SEGMENT_FEATURES_SQL),
    (storage.segment_features_readable, storage.SEGMENT_FEATURES_READABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), sql, base)


def test_merge_replay_and_resume(spark, odd, tmp_path):
    target = str(tmp_path / "subs")
    first = changes.subscription_merge(spark, odd, target=target, batches=3)
    expected = sorted(map(tuple, first.collect()))
    # Rerunning every batch (a replay after a stop) changes nothing.
    again = changes.subscription_merge(spark, odd, target=target, batches=3)
    assert sorted(map(tuple, again.collect())) == expected
    # Applying the batches in reverse order gives the same state.
    other = str(tmp_path / "reversed")
    hist = load_table(spark, odd, "subscription_changes")
    for lo, hi in reversed(changes.change_id_batches(hist, 3)):
        batch = hist.where((F.col("change_id") > lo) & (F.col("change_id") <= hi))
        changes.merge_change_batch(spark, other, batch, f"{lo}:{hi}")
    assert sorted(map(tuple, changes.current_subscriptions(spark, other).collect())) == expected


def test_read_selected_pushes_filter_and_columns(spark, sf001):
    df = storage.table_read_selected(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,GB)]" in plan
    assert "ReadSchema: struct<trial_id:bigint,country:string,seconds_watched:int>" in plan


def test_tsv_round_trip_keeps_values(spark, tmp_path):
    # Made-up titles with tabs, quotes, padding, commas, non-ASCII text, empties and NULL.
    rows = [(1, " padded "), (2, "a,b"), (3, "tab\there"), (4, 'quote "x"'), (5, ""), (6, None),
            (7, "Ünïcødé"), (8, "line\nbreak")]
    df = spark.createDataFrame(rows, "course_id long, title string")
    back = storage.dump_tsv(spark, df, str(tmp_path / "tsv"))
    assert sorted(map(tuple, back.collect()), key=lambda r: int(r[0])) == [
        (str(i), t) for i, t in rows]
    header = spark.read.text(str(tmp_path / "tsv")).first()
    with pytest.raises(Exception):
        storage.dump_tsv(spark, df, str(tmp_path / "tsv"))


def test_append_is_exactly_once(spark, odd, tmp_path):
    target = str(tmp_path / "target")
    src = load_table(spark, odd, "segment_snapshots")
    assert storage.append_once(spark, src, target, "first")
    assert not storage.append_once(spark, src, target, "first")
    assert storage.read_appended(spark, target).count() == src.count()
    storage.append_once(spark, src.select(*reversed(src.columns)), target, "second")
    both = storage.read_appended(spark, target)
    assert both.columns == src.columns and both.count() == 2 * src.count()


def test_view_ingest_quarantines_and_reruns(spark, odd, tmp_path):
    root = str(tmp_path / "views")
    raw = load_table(spark, odd, "chapter_views")
    chapters = load_table(spark, odd, "chapters")
    storage.ingest_views(spark, raw, chapters, root)
    clean = read_committed(spark, root, "clean").count()
    quarantine = read_committed(spark, root, "quarantine")
    con = duck(odd)
    missing, unknown = con.sql("""SELECT count(*) FILTER (WHERE chapter_id IS NULL),
        count(*) FILTER (WHERE chapter_id IS NOT NULL AND chapter_id NOT IN (SELECT chapter_id FROM chapters))
        FROM chapter_views""").fetchall()[0]
    got = {r.reason: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    assert got == {k: v for k, v in {"missing_chapter": missing, "unknown_chapter": unknown}.items() if v}
    report = read_committed(spark, root, "report").agg(F.sum("read"), F.sum("kept"), F.sum("quarantined")).first()
    assert report[0] == raw.count() and report[1] == clean and report[2] == missing + unknown
    # A second run over the same files adds nothing.
    storage.ingest_views(spark, raw, chapters, root)
    assert read_committed(spark, root, "clean").count() == clean
    assert read_committed(spark, root, "quarantine").count() == missing + unknown


def test_subscriber_ingest_quarantine_and_rerun(spark, odd, tmp_path):
    root = str(tmp_path / "subs")
    exports = load_table(spark, odd, "subscriber_months")
    first = storage.merge_subscriber_months(spark, exports, root, "load-a")
    n = first.count()
    assert storage.merge_subscriber_months(spark, exports, root, "load-a").count() == n
    assert storage.merge_subscriber_months(spark, exports, root, "load-b").count() == n
    conflicts = storage.read_subscriber_quarantine(spark, root)
    expected = duck(odd).sql("""WITH d AS (SELECT DISTINCT * FROM subscriber_months)
        SELECT count(*) FROM d JOIN (SELECT subscriber_id, observation_date FROM d GROUP BY 1, 2
        HAVING count(*) > 1) k USING (subscriber_id, observation_date)""").fetchall()[0][0]
    assert conflicts.count() == expected
    assert {r.reason for r in conflicts.select("reason").distinct().collect()} <= {"conflict"}


def test_strict_csv_header_rejects_reordered_columns(spark, tmp_path):
    # Made-up subscriber exports; the second file swaps two header names.
    good = tmp_path / "good.csv"
    bad = tmp_path / "bad.csv"
    header = ("subscriber_id,observation_date,is_cancelled,payment_method_type,country,"
              "rebill_period_in_months,firstSub,all_time_views,last_month_views,next_month_views")
    good.write_text(header + "\n1,2024-01-01,false,VISA,GB,1,0,3,1,2\n")
    swapped = header.replace("firstSub,all_time_views", "all_time_views,firstSub")
    bad.write_text(swapped + "\n1,2024-01-01,false,VISA,GB,1,3,0,1,2\n")
    assert storage.read_subscriber_exports(spark, str(good)).count() == 1
    with pytest.raises(Exception):
        storage.read_subscriber_exports(spark, str(bad)).collect()


def test_preview_returns_a_table_row(spark, odd):
    got = storage.table_preview(spark, odd).collect()
    table = {tuple(r) for r in load_table(spark, odd, "course_titles").collect()}
    assert len(got) == 1 and tuple(got[0]) in table


def test_view_files_read_with_fixed_schema_and_ingested(spark, odd, tmp_path):
    # Made-up daily view files; the second repeats a line and names an unknown chapter.
    header = "user_id,chapter_id,viewed_at,logged_at,source_file\n"
    (tmp_path / "views-0001.csv").write_text(header + "7,4101,2024-01-01T10:00:00Z,2024-01-01T10:00:05Z,views-0001.csv\n")
    (tmp_path / "views-0002.csv").write_text(
        header + "7,4102,2024-01-02T10:00:00Z,2024-01-02T10:00:05Z,views-0002.csv\n"
        + "7,4102,2024-01-02T10:00:00Z,2024-01-02T10:00:05Z,views-0002.csv\n"
        + "8,999999,2024-01-02T11:00:00Z,2024-01-02T11:00:05Z,views-0002.csv\n"
        + "9,,2024-01-02T12:00:00Z,2024-01-02T12:00:05Z,views-0002.csv\n")
    raw = storage.read_view_files(spark, str(tmp_path / "views-*.csv"))
    assert raw.count() == 5
    chapters = spark.createDataFrame([(4101, 1), (4102, 1)], "chapter_id long, course_id long")
    root = str(tmp_path / "clean")
    clean = storage.ingest_views(spark, raw, chapters, root)
    assert clean.count() == 2
    reasons = sorted(r.reason for r in read_committed(spark, root, "quarantine").collect())
    assert reasons == ["missing_chapter", "unknown_chapter"]
    (tmp_path / "bad.csv").write_text("chapter_id,user_id,viewed_at,logged_at,source_file\n96,7,,,x\n")
    with pytest.raises(Exception):
        storage.read_view_files(spark, str(tmp_path / "bad.csv")).collect()
