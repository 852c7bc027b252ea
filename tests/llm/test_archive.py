import base64
import hashlib
import re

import pytest

from riskframe.llm import warc
from riskframe.session import work_path

PAGES = [
    (3, "http://a/1", "<p>é</p>", 1), (1, "http://a/2", "<p>é</p>", 1), (2, "http://b/\r\nX: y", "<p>é</p>", 1), (4, None, None, 1),
    (5, "http://c", "", 1), (6, "http://d", "one\r\n\r\ntwo\r\nWARC/1.1\r\n", 1), (7, "http://e", "z" * 50000, 1), (7, "http://e", "z" * 50000, 1),
    (None, "http://f", "no id", 1), (8, "http://g/\u2028WARC-Payload-Digest: x\x85WARC-Type: y", "eight", 1),
    (9, "http://hé/WARC-Refers-To: <urn:page:9>", "nine", 1),
]


def payload(record):
    body = bytes(record).partition(b"\r\n\r\n")[2]
    assert body.endswith(b"\r\n\r\n")
    return body[:-4]


@pytest.mark.parametrize("records_per_part", [1, 10_000])
def test_archive_round_trip(spark, monkeypatch, records_per_part):
    monkeypatch.setattr(warc, "RECORDS_PER_PART", records_per_part)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int").repartition(3)
    path = work_path(spark, "tests", hashlib.sha1(str(id(pages)).encode()).hexdigest() + str(records_per_part))
    warc.write_archive(pages, path)
    got = warc.read_archive(spark, path).collect()
    first = {}
    for k, _, html, _ in PAGES:
        if k is not None:
            first[html or ""] = min(k, first.get(html or "", k))
    want = []
    for k, _, html, _ in PAGES:
        raw, again = (html or "").encode(), k is not None and first[html or ""] != k
        want.append((str(k), raw, base64.b32encode(hashlib.sha1(raw).digest()).decode(), "revisit" if again else "response",
                     str(first[html or ""]) if again else None))
    assert sorted((str(r.page_id), payload(r.record), r.payload_digest, r.record_type, r.refers_to) for r in got) == sorted(want, key=lambda w: w[:4])
    for r in got:
        head = bytes(r.record).partition(b"\r\n\r\n")[0].decode()
        assert head.startswith("WARC/1.1\r\n") and r.payload_bytes == len(payload(r.record))
        assert re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", head)
        assert len(head.splitlines()) == head.count("\r\n") + 1
    assert spark.read.parquet(f"{path}/payloads").count() == len({html or "" for _, _, html, _ in PAGES})


def test_short_payloads_are_never_revisits_and_empty_tables_work(spark):
    pages = spark.createDataFrame(PAGES[:3], "page_id long, url string, html string, digest int")
    for name, rows, least, n in (("short", pages, 100, 3), ("none", pages.limit(0), 0, 0)):
        path = work_path(spark, "tests", f"{name}-{hashlib.sha1(str(id(rows)).encode()).hexdigest()}")
        warc.write_archive(rows, path, min_revisit_bytes=least)
        assert [r.record_type for r in warc.read_archive(spark, path).collect()] == ["response"] * n
