from engagekit.llm.licenses import NOTICES, license_notices


def test_notices_are_found_in_place(spark):
    filler = " ".join(f"word{i}" for i in range(300))
    rows = [(i, f"{filler} {text.upper()}\n{filler}") for i, text in enumerate(NOTICES.values())]
    rows += [(90, None), (91, ""), (92, filler), (93, "Released under the"), (94, NOTICES["BSD"].replace("source", "any")),
             (95, f"{NOTICES['MIT']} {NOTICES['Apache-2.0']}"), (95, f"{NOTICES['MIT']} {NOTICES['Apache-2.0']}")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, notice string")
    notices = spark.createDataFrame([*NOTICES.items(), ("none", None)], "notice string, text string")
    found = {(r.doc_id, r.notice): r for r in license_notices(docs, notices).collect()}
    expected = {(i, name) for i, name in enumerate(NOTICES)} | {(95, "MIT"), (95, "Apache-2.0")}
    assert set(found) == expected
    assert all(found[i, name].containment == 1 for i, name in enumerate(NOTICES))
    assert license_notices(docs.limit(0), notices).count() == 0


def test_changed_notices_pass_at_four_fifths(spark):
    text = NOTICES["MIT-permission"]
    docs = spark.createDataFrame([(1, text.replace("restriction", "limits")), (2, text.replace("copy of this", "x y z"))],
                                 "doc_id long, text string")
    notices = spark.createDataFrame([("m", text)], "notice string, text string")
    assert {r.doc_id for r in license_notices(docs, notices).collect()} == {1}
