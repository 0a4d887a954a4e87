import hashlib
import re

import pytest

from engagekit.llm.infilling import fill_in_middle, infilled_documents, restored_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """(form, n, output, prefix_chars, middle_chars), one unit at a time."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return "plain", len(units), text, None, None
    if h[3] % 100 < 80:
        return "spm", len(units), f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return "psm", len(units), f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


# Made-up texts for the test.
TEXTS = ["", None, "one", " ", "one two\tthree\n\n four  ", " été 日本 語\x1cx", "a <P> b c d", "<S", "\x00 nul \x0b",
         "x" * 70_000, "word  " * 30_000, "\t" * 5000, "<<S<M x> <P"]


def test_rows_match_a_plain_version_and_can_be_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "kept") for i in range(-20, 300)]
    got = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(5)).withColumn(
        "restored", restored_text("output", "form")).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "spm", "psm"}
    for r in got:
        text = TEXTS[r.doc_id % len(TEXTS)]
        assert (r.form, r.n, r.output, r.prefix_chars, r.middle_chars) == expected(r.doc_id, text)
        assert r.restored == (text or "")


def test_rows_without_an_id_stay_plain_and_repeated_rows_stay(spark):
    rows = fill_in_middle(spark.createDataFrame([(None, "a b c"), (7, "d e"), (7, "d e")], "doc_id long, text string")).collect()
    assert [r.form for r in rows if r.doc_id is None] == ["plain"]
    assert len(rows) == 3 and len({r for r in rows if r.doc_id == 7}) == 1


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_whole_table(spark, request, folder):
    base = request.getfixturevalue(folder)
    texts = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{base}/documents.parquet").collect())
    got = sorted(infilled_documents(spark, base).collect())
    assert len(got) == len(texts)
    for r, (doc_id, text) in zip(got, texts):
        form, n, output, prefix, middle = expected(doc_id, text)
        assert (r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars) == (doc_id, n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
