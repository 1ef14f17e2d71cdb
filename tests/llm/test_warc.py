"""Archives are read back as written; the pages are made up for the test."""

from __future__ import annotations

import gzip
import hashlib

from starload.llm.warc import open_folder, read_archives, records, write_archives

LONG = "é" * 60
PAGES = [
    (5, "http://a.example/x y\r\nWARC-Type: forged", LONG),
    (3, "http://a.example/", LONG),
    (9, None, LONG),
    (1, "http://b.example/", "short"),
    (2, "http://b.example/", "short"),
    (4, "", None),
    (6, "http://c.example/", ""),
    (7, "http://c.example/", "WARC/1.1\r\n\r\n" * 30),
    (8, "http://c.example/", "x" * 3_000_000),
    (None, "http://d.example/", LONG),
]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, payload int").repartition(3)
    manifest = write_archives(pages, scratch, file_bytes=1_000).collect()
    assert sum(m.records for m in manifest) == len(PAGES) and len(manifest) > 2
    got = {r.page_id: r for r in read_archives(spark, scratch).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        row, first = got[page_id], 3 if page_id in (5, 9) else None
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == ("revisit" if first else "response", first)
        assert row.payload == (None if first else payload)


def test_files_are_sorted_and_equal_on_every_run(spark, scratch):
    pages = spark.createDataFrame([p for p in PAGES if p[0]], "page_id long, url string, html string")
    content = []
    for folder, parts in ((f"{scratch}/a", 1), (f"{scratch}/b", 4)):
        names = sorted(m.file for m in write_archives(pages.repartition(parts), folder).collect())
        system, path = open_folder(folder)
        content.append([system.open_input_stream(f"{path}/{n}", compression=None).read() for n in names])
        ids = [h["WARC-Record-ID"] for n in names for h, _ in records(gzip.GzipFile(fileobj=system.open_input_stream(f"{path}/{n}", compression=None))) if "WARC-Record-ID" in h]
        assert ids == [f"<urn:page:{k}>" for k in range(1, 10)]
    assert content[0] == content[1]


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert read_archives(spark, scratch).collect() == []
