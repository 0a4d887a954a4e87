import random
import re

import pytest
from pyspark.sql import functions as F

from engagekit.llm import ngram_join
from engagekit.llm.ngram_join import drop_near_copies, marked, similar_documents
from engagekit.llm.passages import without_repeats


def brute_force(rows, width, percent):
    sets = {}
    for doc, text in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root[a], root[b]))
                root = {d: x if r == y else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in sets}


def copies(seed):
    """Made-up texts with near copies at many distances."""
    rng = random.Random(seed)
    rows = [(0, None), (1, ""), (2, " \t"), (3, "one Two"), (4, "one two"), (5, "Élan a b"), (6, "élan a b")]
    for _ in range(25):
        words = [rng.choice("abcdefghij") * rng.randint(1, 9) + str(rng.randint(0, 99)) for _ in range(rng.choice((5, 12, 40, 200)))]
        for _ in range(rng.randint(1, 6)):
            own = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 30)):
                own[rng.randrange(len(own))] = f"x{rng.random()}"
            rows.append((len(rows), " ".join(own[rng.randint(0, 2):])))
    return rows


@pytest.mark.parametrize("width,percent,block", [(3, 90, 2_000_000), (5, 80, 2_000_000), (5, 80, 300)])
def test_components_match_brute_force(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", block)
    rows = copies(width + block)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width, percent).collect()}
    expected = brute_force(rows, width, percent)
    assert got == expected
    assert len({c for _, c in expected.values()}) < len(rows) - 10


def test_rows_without_ids_or_with_shared_ids_link_others(spark):
    # Made-up texts: two documents are alike only through a row without an id, two rows share an id.
    words = [f"w{i}" for i in range(100)]
    change = lambda at: " ".join("x" if i in at else w for i, w in enumerate(words))
    rows = [(1, change(range(0, 6))), (None, change(())), (2, change(range(94, 100))), (3, "a b c d e f"), (3, change(range(50, 90)))]
    got = sorted(((r.doc_id is None, r.doc_id), r.component_id) for r in similar_documents(
        spark.createDataFrame(rows * 2, "doc_id long, text string"), 3, 90).collect() if r.doc_id)
    assert got == [((False, i), c) for i, c in ((1, 1), (1, 1), (2, 1), (2, 1), (3, 3), (3, 3), (3, 3), (3, 3))]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(5, text, "a"), (3, text + " x", "b"), (9, None, None), (None, "alone", "c")],
                                 "doc_id long, text string, lang string")
    assert {(r.doc_id, r.lang) for r in drop_near_copies(docs).collect()} == {(3, "b"), (9, None), (None, "c")}
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_one_row_stays_of_repeated_rows_and_copies_without_ids(spark):
    # Made-up texts, each longer than a passage that is cut when it occurs again.
    texts = [" ".join(f"{name}{i}" for i in range(100)) for name in "abcd"]
    docs = spark.createDataFrame(
        [(1, texts[0])] * 3 + [(None, texts[1])] * 2 + [(None, texts[1] + " x"), (None, texts[2]), (7, texts[2]), (1, texts[3])]
        + [(2, None)] * 2, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long")).repartition(3)
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in without_repeats(left).collect()]
    assert len(rows) == 6 and rows.count((2, None)) == 2
    assert {(1, texts[0]), (7, texts[2]), (1, texts[3])} < set(rows)
    assert sum(i is None and t in (texts[1], texts[1] + " x") for i, t in rows) == 1


def test_texts_without_partners_are_not_shuffled(spark, monkeypatch):
    rows = spark.range(2000).withColumn("text", F.concat(F.lit("text "), "id"))
    wanted = spark.range(0, 2000, 100)
    found = marked(rows, F.col("id"), wanted)
    assert "hashpartitioning(id" not in found._jdf.queryExecution().executedPlan().toString()
    for mark_rows in (1, 8, 1 << 19):
        monkeypatch.setattr(ngram_join, "MARK_ROWS", mark_rows)
        ids = {r.id for r in marked(rows, F.col("id"), wanted).collect()}
        others = {r.id for r in marked(rows, F.col("id"), wanted, "left_anti").collect()}
        assert ids >= set(range(0, 2000, 100)) and not ids & others and len(ids | others) == 2000
    assert len(ids) < 30
