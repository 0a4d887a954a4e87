import hashlib

from engagekit.llm.warc import read_records, write_archives

LONG = "é<p>x</p>" * 200


def test_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b\r\nc", LONG), (2, None, LONG), (3, "u", LONG + "."), (4, "u", None), (5, "u", ""),
             (6, "u", "short"), (7, "u", "short"), (8, "http://a/é", LONG), (9, "u", "x" * 1000), (10, "u", "x" * 1000),
             (11, "u", "y" * 999), (12, "u", "y" * 999), (13, "u", "\r\n\r\n" * 400)]
    table = spark.createDataFrame([(*p, "n", 1) for p in pages],
                                  "page_id long, url string, html string, digest string, source int").repartition(3)
    index = write_archives(table, str(tmp_path / "w"))
    rows = {r.page_id: r for r in read_records(index).collect()}
    assert len(rows) == len(pages) == index.count()
    for page, _, html in pages:
        body, row = (html or "").encode(), rows[page]
        same = max(p for p, _, h in pages if (h or "") == (html or ""))
        source = same if len(body) >= 1000 and same != page else None
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (row.record_type, row.refers_to) == ("response" if source is None else "revisit", source)
        assert row.payload == (body if source is None else None)


def test_selected_records_and_empty_table(spark, tmp_path):
    table = spark.createDataFrame([(i, f"u{i}", str(i) * 50) for i in range(40)], "page_id long, url string, html string")
    index = write_archives(table, str(tmp_path / "w"))
    picked = read_records(index.where("page_id % 7 = 0")).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in picked} == {i: str(i) * 50 for i in range(0, 40, 7)}
    assert read_records(write_archives(table.limit(0), str(tmp_path / "e"))).count() == 0
