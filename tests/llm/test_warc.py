"""WARC archives: every page comes back, each record from its own gzip member."""

import gzip
import hashlib
import json
import os

from wardwatch.llm.warc import normalise, read_archives, write_archives

LONG = "<p>é</p>" * 200
# Made up: a url with a line break, as an attempt to forge a header.
FORGED_URL = "http://a.example/\r\nWARC-Type: metadata"
PAGES = [(1, "http://a.example/1", LONG), (4, None, LONG), (2, FORGED_URL, LONG + "x"), (3, "http://a.example/3", None), (5, "u", ""), (6, "u", "short"),
         (7, "u", "short"), (8, "u", "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 3), (None, "u", "no id"), (4, None, LONG)]


def archived(spark, scratch, rows):
    pages = spark.createDataFrame([(*r, "other") for r in rows], "page_id bigint, url string, html string, digest string").repartition(3)
    write_archives(pages, f"{scratch}/streams")
    return normalise(spark, f"{scratch}/streams", f"{scratch}/archives")


def test_pages_come_back_with_repeats_as_revisits(spark, scratch):
    archives = archived(spark, scratch, PAGES)
    got = read_archives(archives, f"{scratch}/archives").collect()
    assert len(got) == len(PAGES)
    html = {page: (text or "").encode() for page, _, text in PAGES}
    for row in got:
        assert row["payload_bytes"] == len(html[row["page_id"]])
        assert row["payload_digest"] == hashlib.sha1(html[row["page_id"]]).hexdigest()
        assert bytes(row["payload"]) == (b"" if row["page_id"] == 1 else html[row["page_id"]])
    kinds = {(r["page_id"], r["record_type"], r["refers_to"]) for r in got}
    assert kinds == {(1, "revisit", 4), *((p, "response", None) for p in (2, 3, 4, 5, 6, 7, 8, None))}
    assert {r["url"] for r in got if r["page_id"] == 2} == {FORGED_URL.replace("\r\n", "").replace(" ", "")}


def test_each_index_entry_is_one_gzip_member(spark, scratch):
    for row in archived(spark, scratch, PAGES).collect():
        path = f"{scratch}/archives/{row['archive']}"
        data, entries = open(path, "rb").read(), [json.loads(line) for line in open(f"{path}.idx")]
        assert sum(e["length"] for e in entries) == len(data) == row["n_bytes"] and len(entries) == row["n_records"]
        for e in entries:
            record = gzip.decompress(data[e["offset"] : e["offset"] + e["length"]])
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and e["id"].encode() in record
    assert not [name for name in os.listdir(f"{scratch}/archives") if "part-" in name.split(".")[-1]]


def test_no_pages_give_no_records(spark, scratch):
    assert read_archives(archived(spark, scratch, []), f"{scratch}/archives").collect() == []
