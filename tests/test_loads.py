"""New data always arrives, and a plain rerun adds nothing."""

import datetime
import os
import shutil
import subprocess
import sys
import textwrap

from pyspark.sql import functions as F

from engagekit.operators.ingest import read_committed
from engagekit.plans import changes, storage
from engagekit.plans.snapshots import SEGMENT_MODES
from engagekit.sources import buckets
from engagekit.sources.tables import load_table
from engagekit.streaming import changes as change_streams
from engagekit.streaming import views as view_streams
from engagekit.streaming import words as word_streams

DRAIN = {"availableNow": True}


def rows(df):
    return sorted(map(str, map(tuple, df.collect())))


def test_appended_table_follows_a_growing_source(spark, odd, tmp_path):
    source, target = f"{tmp_path}/base/segment_snapshots.parquet", f"{tmp_path}/target"
    table = load_table(spark, odd, "segment_snapshots")
    run = lambda: rows(storage.table_append(spark, f"{tmp_path}/base", target))
    table.limit(40).coalesce(1).write.parquet(source)
    first = run()
    assert len(first) == 40 and run() == first
    table.limit(7).union(table.limit(7)).coalesce(1).write.mode("append").parquet(source)
    assert run() == rows(spark.read.parquet(source)) and len(run()) == 54
    # A known file that is replaced by a longer one brings its new rows only.
    name = next(f for f in sorted(os.listdir(source)) if f.endswith(".parquet"))
    spark.read.parquet(f"{source}/{name}").union(table.limit(3)).coalesce(1).write.parquet(f"{tmp_path}/longer")
    longer = next(f for f in os.listdir(f"{tmp_path}/longer") if f.endswith(".parquet"))
    shutil.copy(f"{tmp_path}/longer/{longer}", f"{source}/{name}")
    (tmp_path / "base/segment_snapshots.parquet" / f".{name}.crc").unlink(missing_ok=True)
    spark.catalog.refreshByPath(source)
    assert run() == rows(spark.read.parquet(source)) and len(run()) == 57


def test_grown_view_file_brings_its_new_rows(spark, tmp_path):
    # Made-up view lines; the file is sent again with two more.
    path, root = tmp_path / "views-1.csv", str(tmp_path / "clean")
    chapters = spark.createDataFrame([(4101, 1)], "chapter_id long, course_id long")
    line = lambda u, c: f"{u},{c},2024-01-01T10:00:00Z,2024-01-01T10:00:05Z,views-1.csv\n"
    text = "user_id,chapter_id,viewed_at,logged_at,source_file\n" + line(1, 4101) + line(2, "") + line(2, "") + line(3, 5)
    counts = []
    for more in ("", "", line(4, 4101) + line(2, ""), ""):
        text += more
        path.write_text(text)
        clean = storage.ingest_views(spark, storage.read_view_files(spark, str(path)), chapters, root)
        counts.append((clean.count(), read_committed(spark, root, "quarantine").count()))
    assert counts == [(1, 3), (1, 3), (2, 4), (2, 4)]


def test_months_that_disagree_later_are_quarantined(spark, tmp_path):
    # Made-up months of two subscribers; a later export contradicts one row and repeats the other.
    schema, root = storage.SUBSCRIBER_SCHEMA, str(tmp_path / "months")
    month = lambda s, m, views: (s, datetime.date(2024, m, 1), False, "VISA", "GB", 1, 0, views, 1, 1)
    exports = [[month(1, 1, 5), month(2, 1, 5)], [month(1, 1, 6), month(2, 1, 5), month(2, 2, 7)], [month(1, 1, 6)]]
    kept = []
    for export in exports:
        spark.createDataFrame(export, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/base/subscriber_months.parquet")
        for _ in range(2):
            got = storage.subscriber_months_ingest(spark, str(tmp_path / "base"), root)
            kept.append(sorted((r.subscriber_id, r.observation_date.month) for r in got.collect()))
    assert kept == [[(1, 1), (2, 1)]] * 2 + [[(2, 1), (2, 2)]] * 4
    assert sorted(r.all_time_views for r in storage.read_subscriber_quarantine(spark, root).collect()) == [5, 6]


def test_untouched_buckets_keep_their_files(spark, tmp_path):
    root = str(tmp_path / "table")
    keep_new = lambda old, new: new if old is None else old.select("k", "v").join(new, "k", "left_anti").unionByName(new)
    assert buckets.merge(spark, root, spark.range(200).select(F.col("id").alias("k"), F.lit(0).alias("v")), ["k"], "first", keep_new)
    before = buckets.bucket_paths(spark, root)
    change = spark.createDataFrame([(7, 1)], "k long, v int")
    assert buckets.merge(spark, root, change, ["k"], "second", keep_new) and not buckets.merge(spark, root, change, ["k"], "second", keep_new)
    after = buckets.bucket_paths(spark, root)
    assert len(before) > 4 and sum(before[b] != after[b] for b in before) == 1
    assert {r.k: r.v for r in buckets.read(spark, root).collect()} == {k: int(k == 7) for k in range(200)}


def test_a_new_checkpoint_skips_nothing(spark, odd, tmp_path):
    views, lines, history = (load_table(spark, odd, t) for t in ("chapter_views", "subtitle_lines", "subscription_changes"))
    chapters = load_table(spark, odd, "chapters")
    at = lambda name: f"{tmp_path}/{name}"
    results = []
    for checkpoint, half in (("a", 0), ("b", 1)):
        for name, table, key in (("views", views, "user_id"), ("lines", lines, "line_id"), ("changes", history, "change_id")):
            table.where(F.pmod(F.xxhash64(key), F.lit(2)) == half).write.mode("append").parquet(at(f"landing/{name}"))
        for query in (view_streams.view_ingest_stream(spark, at("landing/views"), chapters, at("clean"), at(f"{checkpoint}1"), DRAIN),
                      view_streams.course_score_stream(spark, at("landing/views"), chapters, at("scores"), at(f"{checkpoint}2"), DRAIN),
                      word_streams.word_count_stream(spark, at("landing/lines"), at("words"), at(f"{checkpoint}3"), DRAIN),
                      change_streams.subscription_merge_stream(spark, at("landing/changes"), at("merged"), at(f"{checkpoint}4"), DRAIN)):
            query.awaitTermination()
    from engagekit.plans import courses, words
    assert rows(read_committed(spark, at("clean"), "clean")) == rows(storage.view_files_ingest(spark, odd))
    invalid = views.join(chapters, "chapter_id", "left_anti").count()
    assert read_committed(spark, at("clean"), "quarantine").count() == invalid
    assert rows(view_streams.current_scores(spark, at("scores")).select("course_id", "score")) == rows(courses.course_scores(spark, odd))
    assert rows(word_streams.current_counts(spark, at("words"))) == rows(words.word_count(spark, odd))
    assert rows(change_streams.merged_subscriptions(spark, at("merged"))) == rows(changes.table_as_of(spark, odd, None))


def test_next_batch_keeps_the_indexes_in_use(spark, odd):
    earlier, later = (load_table(spark, odd, t) for t in ("segment_snapshots", "segment_arrivals"))
    table = storage.segment_features_incremental(spark, odd)
    before = storage.segment_features(spark, odd)
    assert table.columns == before.columns and table.count() == earlier.count() + later.count()
    assert before.exceptAll(table).isEmpty()
    known = storage.encode_segments(earlier)[1]
    expected, _ = storage.encode_segments(later, known)
    new = table.exceptAll(before)
    for mode in SEGMENT_MODES:
        size = known.where(F.col("column_name") == mode).count()
        index = lambda df: sorted(r[0] for r in df.select(mode).collect() if r[0] is not None and r[0] < size)
        assert index(new) == index(expected)
        assert new.where(F.col(mode) >= size).count() == later.where(F.col(mode).isNotNull()).count() - len(index(expected))


def test_empty_history(spark, odd, tmp_path):
    load_table(spark, odd, "subscription_changes").limit(0).write.parquet(f"{tmp_path}/subscription_changes.parquet")
    assert changes.subscription_merge(spark, str(tmp_path)).count() == 0
    assert changes.monthly_revenue_movements(spark, str(tmp_path)).count() == 0


def test_jobs_run_in_a_plain_local_session(tmp_path, odd):
    script = textwrap.dedent(f"""
        from pyspark.sql import SparkSession
        from engagekit.plans import words
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        assert spark.conf.get("spark.checkpoint.dir", None) is None
        print(words.word_count(spark, {odd!r}).count(), "words")
    """)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_SUBMIT_ARGS"} | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": repo}
    out = subprocess.run([sys.executable, "-c", script], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0 and "words" in out.stdout, out.stderr[-2000:]
