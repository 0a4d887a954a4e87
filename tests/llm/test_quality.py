import os
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from engagekit.llm.quality import document_quality, judge_documents, text_statistics


def by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


@given(st.text(alphabet="ab é#|\n\t\x1c ", max_size=60))
def test_counts_match_their_definition(text):
    assert text_statistics(text.encode())[:5] == by_definition(text)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "one two " * 40, 0), (None, " ".join(map(str, range(60))), 0)],
                                 "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(9, 1), (1, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in judge_documents(docs, labels).collect()}
    assert [rows[i].kept for i in (1, 2, 3, None)] == [False, False, False, True]
    assert judge_documents(docs.limit(0), labels).count() == 0


def test_verdict_separates_labelled_documents(spark):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    judged = document_quality(spark, base).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] >= 0.99 and kept[0] <= 0.1
