import pytest

from engagekit.operators import words as W
from engagekit.plans import words
from tests.support import assert_same, duck

CASES = [
    (words.subtitle_tokens, words.SUBTITLE_TOKENS_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.keep_boring_words, words.KEEP_BORING_WORDS_SQL),
    (words.remove_boring_words, words.REMOVE_BORING_WORDS_SQL),
    (words.derived_boring_words, words.DERIVED_BORING_WORDS_SQL),
    (words.course_word_counts, words.COURSE_WORD_COUNTS_SQL),
    (words.course_keywords, words.COURSE_KEYWORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), sql, base)


def test_token_rules(spark):
    lines = spark.createDataFrame(
        [(1, "a  b  "), (2, " a"), (3, ""), (4, "  "), (5, "a\tb"), (6, "Don't stop 42"), (7, "Café")],
        "line_id long, line string")
    got = {}
    for r in W.tokenize_lines(lines).collect():
        got.setdefault(r.line_id, []).append((r.position, r.word))
    assert got[1] == [(0, "a"), (1, ""), (2, "b")]
    assert got[2] == [(0, ""), (1, "a")]
    assert got[3] == [(0, "")]
    assert 4 not in got
    assert got[5] == [(0, "ab")]
    assert got[6] == [(0, "dont"), (1, "stop"), (2, "")]
    assert got[7] == [(0, "caf")]


def test_word_count_is_sorted_and_written_once(spark, sf001, tmp_path):
    out = str(tmp_path / "counts")
    df = words.word_count(spark, sf001, out_dir=out)
    ws = [r.word for r in df.collect()]
    assert ws == sorted(ws)
    written = [line.value for line in spark.read.text(out).collect()]
    assert [w[1:].rsplit(",", 1)[0] for w in written] == ws
    with pytest.raises(Exception):
        words.word_count(spark, sf001, out_dir=out)


def test_keep_and_remove_partition_tokens(spark, odd):
    total = words.subtitle_tokens(spark, odd).count()
    assert words.keep_boring_words(spark, odd).count() + words.remove_boring_words(spark, odd).count() == total


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
def test_frequent_words_bounds(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    exact = dict(duck(base).sql(words.WORD_COUNT_SQL).fetchall())
    n = sum(exact.values())
    got = {r.word: r.estimate for r in words.frequent_words_approx(spark, base).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0005 * n
        assert abs(est - exact[w]) <= 0.0005 * n


def test_frequent_items_sketch_is_bounded_under_skew(spark):
    # Made-up words: one holds a third of the rows, the rest is a long tail of singletons.
    rows = [("hot",)] * 3000 + [(f"w{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "word string").repartition(7)
    got = {r.word: r.estimate for r in W.frequent_items(df, "word", 0.01, 0.005).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.005 * 9000


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
def test_vocabulary_within_error(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    exact = dict(duck(base).sql(words._TOKENS_SQL + """
        SELECT course_id, count(DISTINCT word) FROM t WHERE word <> '' GROUP BY course_id""").fetchall())
    got = {r.course_id: r.distinct_words for r in words.course_vocabulary_approx(spark, base).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[c] - exact[c]) / exact[c] for c in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
