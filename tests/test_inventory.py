"""Readers, writers, encoders and properties of the building blocks."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from engagekit.functions.columns import register_function
from engagekit.operators import engagement as eng
from engagekit.operators.encoding import decode_index, frequency_dictionary, index_columns, keyed_split, one_hot
from engagekit.plans import snapshots, words
from engagekit.sources.tables import read_csv, read_pairs
from tests.support import duck


def test_read_pairs_and_globs(spark, tmp_path):
    # Made-up headerless view files; every comma splits and extra fields are ignored.
    (tmp_path / "views-1.csv").write_text("5,31\n5,32,extra\n")
    (tmp_path / "views-2.csv").write_text("6,40\n")
    (tmp_path / "titles.csv").write_text("1,How to Spark, part 1\n")
    pairs = read_pairs(spark, str(tmp_path / "views-*.csv"), names=("user_id", "chapter_id"))
    assert sorted(map(tuple, pairs.collect())) == [(5, 31), (5, 32), (6, 40)]
    titles = read_pairs(spark, str(tmp_path / "titles.csv"), value_type="string")
    assert titles.first()[1] == "How to Spark"
    (tmp_path / "bad.csv").write_text("x,1\n")
    with pytest.raises(Exception):
        read_pairs(spark, str(tmp_path / "bad.csv")).collect()
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        with pytest.raises(Exception):
            read_pairs(spark, str(tmp_path / "bad.csv")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_csv_with_header_infers_types(spark, tmp_path):
    # Made-up house rows split over two files.
    (tmp_path / "h1.csv").write_text("price,bedrooms\n100.5,3\n")
    (tmp_path / "h2.csv").write_text("price,bedrooms\n200.0,4\n")
    df = read_csv(spark, str(tmp_path / "h*.csv"))
    assert dict(df.dtypes) == {"price": "double", "bedrooms": "int"} and df.count() == 2


def test_registered_function_runs_in_sql(spark):
    register_function(spark, "country_bucket", "c STRING", "STRING",
                      "CASE WHEN c IN ('GB', 'US') THEN c ELSE 'OTHER' END")
    got = spark.sql("SELECT country_bucket('GB'), country_bucket('gb'), country_bucket(NULL)").first()
    assert tuple(got) == ("GB", "OTHER", "OTHER")
    df = spark.createDataFrame([("US",)], "c string").select(F.call_function("country_bucket", "c"))
    assert df.first()[0] == "US"


def test_encoders_on_small_values(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    d = frequency_dictionary(df, ["v"])
    assert {r.label: r["index"] for r in d.collect()} == {"c": 0.0, "a": 1.0, "b": 2.0}
    new = spark.createDataFrame([("c",), ("a",), ("b",), (None,), ("z",)], "v string")
    keep = [r.i for r in index_columns(new, d, {"v": "i"}, handle_invalid="keep").collect()]
    assert keep == [0.0, 1.0, 2.0, 3.0, 3.0]
    null = [r.i for r in index_columns(new, d, {"v": "i"}).collect()]
    assert null == [0.0, 1.0, 2.0, None, None]
    with pytest.raises(Exception):
        index_columns(new, d, {"v": "i"}, handle_invalid="error").collect()
    hot = index_columns(new, d, {"v": "i"}).select(one_hot("i", 3).alias("h")).collect()
    assert [r.h for r in hot] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0], [0.0, 0.0]]
    back = decode_index(index_columns(new, d, {"v": "i"}), d, "v", "i", "w").collect()
    assert [r.w for r in back] == ["c", "a", "b", None, None]
    nums = spark.createDataFrame([(2,), (10,), (3,), (3,)], "n int")
    assert [r.label for r in frequency_dictionary(nums, ["n"]).orderBy("index").collect()] == ["3", "10", "2"]


def test_null_category_is_indexed_and_decoded(spark):
    import engagekit.operators.encoding as enc
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    d = frequency_dictionary(df, ["v"], null_last=True)
    indexed = enc.index_columns(df, d, {"v": "i"})
    assert [r.i for r in indexed.collect()] == [2.0, 1.0, 0.0, 0.0, 3.0]
    back = enc.decode_index(indexed, d, "v", "i", "w").collect()
    assert sorted((r.v or "", r.w or "") for r in back) == sorted((r.v or "", r.v or "") for r in back)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=60))
def test_keyed_split_ignores_partitioning(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    a = {(r.k, r.split) for r in keyed_split(df.repartition(1), "k", 0.8, 42).collect()}
    b = {(r.k, r.split) for r in keyed_split(df.repartition(7), "k", 0.8, 42).collect()}
    assert a == b
    assert len({k for k, _ in a}) == len(a)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(1, 8)), min_size=1, max_size=30),
       st.integers(1, 3))
def test_repeat_views_never_change_scores(spark, views, repeat):
    chapters = spark.createDataFrame([(c, 1 + c % 3) for c in range(1, 9)] + [(2, 1)],
                                     "chapter_id long, course_id long")
    once = spark.createDataFrame(views, "user_id long, chapter_id long")
    many = spark.createDataFrame(views * repeat, "user_id long, chapter_id long")
    score = lambda v: sorted(map(tuple, eng.score_courses(eng.user_course_progress(v, chapters)).collect()))
    assert score(once) == score(many)


def test_word_count_from_text_files(spark, sf001, tmp_path):
    lines = [r.line for r in spark.read.parquet(f"{sf001}/subtitle_lines.parquet").orderBy("line_id").collect()]
    text = tmp_path / "subtitles.txt"
    text.write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = {r.word: r["count"] for r in words.word_count_files(spark, str(text), str(tmp_path / "out")).collect()}
    expected = dict(duck(sf001).sql(words.WORD_COUNT_SQL).fetchall())
    assert got == expected


def test_ltv_features(spark, odd):
    feats = snapshots.ltv_features(spark, odd)
    cols = feats.columns
    assert "ltv_ad_d30" in cols and "ltv_ad_d31" not in cols
    assert not any(c.startswith(("ltv_iap_", "ltv_total_")) for c in cols)
    assert all(f"{c}_index" in cols for c in snapshots.LTV_MODES)
    rows = feats.collect()
    n = duck(odd).sql("SELECT count(*) FROM ltv_snapshots WHERE ltv_ad_d0 IS NOT NULL").fetchall()[0][0]
    assert len(rows) == n
    for r in rows:
        day = r.snapshot_ts_day_of_week
        for k in range(7):
            if day is None or day < k + 1:
                assert r[f"ltv_ad_d{k}"] is None
        assert r[snapshots.LTV_SUBSCRIPTION] is not None
    name = snapshots.LTV_MODES[0]
    sizes = {r[name] for r in rows}
    nulls = [r[f"{name}_index"] for r in rows if r[name] is None]
    assert all(i == len(sizes - {None}) for i in nulls)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_next_by_key_spans_ranges_of_a_hot_key(spark, partitions):
    from engagekit.operators.history import next_by_key
    # One key holds a third of the rows; ties in time are broken by seq.
    rows = [(1, t // 2, t) for t in range(300)] + [(k, t, 1000 + k * 10 + t) for k in range(2, 62) for t in range(10)]
    df = spark.createDataFrame(rows, "k long, t long, seq long")
    got = {r.seq: r.nxt for r in next_by_key(df, "k", ["t", "seq"], "t", "nxt", partitions).collect()}
    expected = {}
    by_key = {}
    for k, t, seq in rows:
        by_key.setdefault(k, []).append((t, seq))
    for k, items in by_key.items():
        items.sort()
        for (t, seq), nxt in zip(items, items[1:] + [None]):
            expected[seq] = None if nxt is None else nxt[0]
    assert got == expected


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_running_totals_and_positions_match_pandas(spark, partitions):
    from engagekit.operators.ordering import positions, running_totals
    # Made-up rows: one group value holds a third of them.
    rows = [(i, (i * 37) % 101, 5 if i % 3 == 0 else i % 7) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, v long, w long")
    got = {r.id: (r.cum_w, r.pos) for r in positions(
        running_totals(df, ["v", "id"], {"cum_w": "w"}, partitions), ["v", "id"], "pos", partitions).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    expected, total = {}, 0
    for pos, (i, _, w) in enumerate(ordered):
        total += w
        expected[i] = (total, pos)
    assert got == expected
    desc = {r.id: r.pos for r in positions(df, [F.col("v").desc(), F.col("id").asc()], "pos", partitions).collect()}
    assert desc == {i: p for p, (i, _, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}


def test_ordering_with_more_ranges_than_rows(spark):
    from engagekit.operators.ordering import positions, running_totals
    df = spark.createDataFrame([(3, 1), (1, 2), (2, 3)], "v long, w long")
    got = sorted((r.v, r.pos, r.cum) for r in positions(
        running_totals(df, ["v"], {"cum": "w"}, partitions=20), ["v"], "pos", partitions=20).collect())
    assert got == [(1, 0, 2), (2, 1, 5), (3, 2, 6)]
    empty = spark.createDataFrame([], "v long, w long")
    assert positions(empty, ["v"], "pos", partitions=4).count() == 0


def test_positions_of_many_rows_with_more_columns(spark):
    from engagekit.operators.ordering import positions
    rows = spark.range(300_000).select((F.col("id") * 7919 % 300_000).alias("v"), F.md5(F.col("id").cast("string")).alias("extra"))
    assert positions(rows, ["v"], "pos", partitions=8).where("v != pos").count() == 0


def test_many_categories_are_indexed_in_place(spark):
    df = spark.range(60_000).select("id", F.concat(F.lit("c"), F.col("id")).alias("v"))
    indexed = index_columns(df, frequency_dictionary(df, ["v"]), {"v": "v"})
    assert indexed.columns == ["id", "v"] and indexed.select("v").distinct().count() == 60_000
