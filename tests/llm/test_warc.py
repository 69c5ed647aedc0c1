from __future__ import annotations

import pytest

from tandem.llm.warc import archive, parse_record, read_archive, read_archives, record, write_archives

PAGES = [(5, "http://a/é x", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "http://b", None), (7, "u\r\nX: y", ""), (1, "http://c", "é😀" * 5000)]


def test_pages_come_back_whole(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "a"), archive_bytes=5)
    rows = {r.page_id: r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        5: ("revisit", 2), 2: ("response", None), 9: ("revisit", 7), 7: ("response", None), 1: ("response", None)
    }
    assert all(bytes(rows[i].payload).decode() == (html or "") for i, _, html in PAGES if rows[i].payload is not None)


def test_bad_records_are_refused():
    good = record(1, "http://a", b"text", None)
    assert parse_record(good)["payload"] == b"text"
    for bad in (good[:-1], good.replace(b"text", b"texx"), good.replace(b"WARC-Date", b"X-Date"), b"HTTP/1.1" + good):
        with pytest.raises(ValueError):
            parse_record(bad)
    packed = archive([good, good], b"text http response " * 40)
    assert list(read_archive(packed)) == [good, good]
    with pytest.raises(ValueError):
        list(read_archive(packed[:-9]))
