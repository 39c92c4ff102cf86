import hashlib

import pytest
from pyspark.sql import functions as F

from lapis.llm import warc


def test_archives_round_trip(spark, tmp_path):
    long, odd = "é" * 600, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 2
    pages = [(1, "http://a/?x=1", long), (2, "http://b/", long), (3, None, long), (4, "u\r\nX: y", "short"), (5, "u", "short"), (6, "u", None), (7, "u", odd), (7, "u", odd), (None, "u", "z" * 2000), (8, "u", "x" * 3_000_000), (9, "", "\r\n\r\n")]
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    records = warc.read_records(spark, str(tmp_path / "w"))
    assert records.count() == 3 * len(pages)
    got = warc.assemble_captures(records).select(F.col("metadata.page_id").alias("page"), "type", "payload", "digest", "revisits", "request").collect()
    assert len(got) == len(pages)
    for r in got:
        html = next((h or "").encode() for k, _, h in pages if str(k or "") == r.page)
        assert r.digest == "sha1:" + hashlib.sha1(html).hexdigest()
        assert r.request.head.startswith("GET ")
        if r.page in ("1", "2"):
            assert (r.type, r.revisits.size, r.revisits.metadata["page_id"]) == ("revisit", 1200, "3")
        else:
            assert (r.type, bytes(r.payload), r.revisits) == ("response", html, None)


def test_no_pages(spark, tmp_path):
    warc.write_captures(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).count() == 0


def test_a_cut_archive_is_an_error():
    with pytest.raises(ValueError):
        list(warc.parse_records([b"WARC/1.1\r\nWARC-", b"Type: response"]))
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    with pytest.raises(ValueError):
        list(warc.parse_records([record, record[:-6]]))


def test_only_one_record_is_held():
    """Records are complete as soon as their pieces are, whatever their size."""
    record = b"WARC/1.1\r\nContent-Length: 12\r\n\r\nab\r\n\r\nWARC/x\r\n\r\n"
    read = 0

    def pieces():
        nonlocal read
        for k in range(0, 50 * len(record), 3):
            read = k
            yield (record * 50)[k : k + 3]

    for n, row in enumerate(warc.parse_records(pieces()), 1):
        assert row[-1] == b"ab\r\n\r\nWARC/x" and read < n * len(record)
    assert n == 50
