"""Stopped jobs rerun safely: a write that was never committed is never read."""

import pytest
from hypothesis import given, settings, strategies as st

from engagekit.functions.text import normalize_word, split_tokens
from engagekit.operators import ingest
from engagekit.operators.ingest import read_committed
from engagekit.plans import changes
from engagekit.sources import buckets
from engagekit.sources.tables import load_table


class Stop(Exception):
    pass


def test_view_load_stopped_before_commit_reruns_once(spark, odd, tmp_path, monkeypatch):
    raw = load_table(spark, odd, "chapter_views")
    chapters = load_table(spark, odd, "chapters")
    clean_root, crash_root = str(tmp_path / "clean"), str(tmp_path / "crash")
    ingest.ingest_view_load(spark, raw, chapters, clean_root)
    expected = read_committed(spark, clean_root, "clean").count()

    real = ingest._write_load

    def stop_after_report(df, path):
        real(df, path)
        if path.endswith("/report"):
            raise Stop()

    monkeypatch.setattr(ingest, "_write_load", stop_after_report)
    with pytest.raises(Stop):
        ingest.ingest_view_load(spark, raw, chapters, crash_root)
    assert read_committed(spark, crash_root, "clean") is None
    monkeypatch.setattr(ingest, "_write_load", real)
    ingest.ingest_view_load(spark, raw, chapters, crash_root)
    assert read_committed(spark, crash_root, "clean").count() == expected
    assert read_committed(spark, crash_root, "quarantine").count() == \
        read_committed(spark, clean_root, "quarantine").count()


def test_merge_step_stopped_before_commit_reruns_once(spark, odd, tmp_path, monkeypatch):
    target = str(tmp_path / "subs")
    expected = sorted(map(tuple, changes.subscription_merge(spark, odd, target=str(tmp_path / "ok")).collect()))
    real = buckets.record
    calls = {"n": 0}

    def stop_on_second(spark_, root, entry):
        calls["n"] += 1
        if calls["n"] == 2:
            raise Stop()
        return real(spark_, root, entry)

    monkeypatch.setattr(buckets, "record", stop_on_second)
    with pytest.raises(Stop):
        changes.subscription_merge(spark, odd, target=target)
    monkeypatch.setattr(buckets, "record", real)
    got = sorted(map(tuple, changes.subscription_merge(spark, odd, target=target).collect()))
    assert got == expected


def java_split_words(line: str) -> list[str]:
    """Single-space split with trailing empty tokens dropped; letters kept, lower-cased."""
    parts = line.split(" ")
    if line != "":
        while parts and parts[-1] == "":
            parts.pop()
    return ["".join(ch for ch in p if ("a" <= ch <= "z") or ("A" <= ch <= "Z")).lower() for p in parts]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=[" ", "\t", "a", "B", "é", "İ", "K", "1", "'", "-"], max_size=12),
                min_size=1, max_size=40))
def test_tokens_match_brute_force(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id int, line string")
    got = {r.id: list(r.words) for r in df.selectExpr("id", "line").select(
        "id", split_tokens("line").alias("tokens")).selectExpr(
        "id", "transform(tokens, t -> lower(regexp_replace(t, '[^A-Za-z]', ''))) AS words").collect()}
    assert got == {i: java_split_words(line) for i, line in enumerate(lines)}
    direct = df.select("id", normalize_word("line").alias("w")).collect()
    assert all(r.w == java_split_words(lines[r.id].replace(" ", ""))[0] if lines[r.id].replace(" ", "") else True
               for r in direct)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 5), st.sampled_from(["insert", "update", " Delete ", "UPDATE"]),
                          st.sampled_from(["a", "b", None])), min_size=1, max_size=40))
def test_latest_change_per_key_matches_brute_force(spark, rows):
    from engagekit.operators.history import as_of, op_is
    # Made-up change history: key, time (ties allowed), op, value; change ids in arrival order.
    data = [(i, k, t, op, v) for i, (k, t, op, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k long, t long, op string, v string")
    got = sorted(map(tuple, as_of(df, "k", "t", "seq", ["v"], None, op_is("op", "delete"))
                     .select("k", "t", "seq", "v").collect()))
    latest = {}
    for seq, k, t, op, v in data:
        if k not in latest or (t, seq) > (latest[k][1], latest[k][0]):
            latest[k] = (seq, t, op, v)
    expected = sorted((k, t, seq, v) for k, (seq, t, op, v) in latest.items() if op.strip().lower() != "delete")
    assert got == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from([None, "x", "y"]), st.sampled_from([None, 1, 2])),
                min_size=1, max_size=30))
def test_collapse_by_key_matches_brute_force(spark, rows):
    from engagekit.operators.ingest import collapse_by_key
    # Made-up exports: key, and two nullable fields; repeats and conflicts allowed.
    df = spark.createDataFrame(rows, "k long, a string, b int")
    good, bad = collapse_by_key(df, ["k"])
    distinct = {}
    for r in set(rows):
        distinct.setdefault(r[0], set()).add(r)
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, good.collect()), key=key) == sorted(
        (next(iter(v)) for v in distinct.values() if len(v) == 1), key=key)
    assert sorted(map(tuple, bad.collect()), key=key) == sorted(
        (r + ("conflict",) for v in distinct.values() if len(v) > 1 for r in v), key=key)
