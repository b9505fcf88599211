"""Archives by exact round trips."""

import gzip
import hashlib
import os

from shiftledger.llm.queries import archived_pages
from shiftledger.sources.output import stored
from shiftledger.llm.warc import assemble_captures, page_records, parse_archive, read_archives, write_archives

LONG = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 200
PAGES = [(4, "http://a.com/x", LONG), (2, "http://b.com", LONG), (2, "http://b.com", LONG), (9, None, LONG), (None, "http://c.com/\r\nq", LONG),
         (5, "", None), (6, "http://d.com", ""), (7, "http://d.com", "short"), (8, "http://d.com", "short")]


def test_pages_survive_the_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    write_archives(page_records(pages), os.path.join(scratch, "warc"), 4)
    records = stored(read_archives(spark, os.path.join(scratch, "warc"), 100), "records")
    assert records.count() == 3 * len(PAGES)
    captures = assemble_captures(records).collect()
    assert len(captures) == len(PAGES) and all(len(c["requests"]) == len(c["metadata"]) == 1 for c in captures)
    got = sorted((c["metadata"][0]["payload"].decode().split()[1:], c["response"]["warc_type"], bytes(c["response"]["payload"]).decode()) for c in captures)
    assert got == sorted((([str(i)] if i is not None else []), "response" if h != LONG or i == 2 else "revisit", (h or "") if h != LONG or i == 2 else "")
                         for i, _, h in PAGES)


def test_pages_table_of_the_query(spark, scratch, odd_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    pages = pages.union(spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url", "html"))
    pages.write.parquet(os.path.join(scratch, "pages.parquet"))
    rows, first = pages.collect(), {}
    for r in rows:
        body = (r["html"] or "").encode()
        if len(body) >= 100 and r["page_id"] is not None:
            first[body] = min(first.get(body, r["page_id"]), r["page_id"])
    expected = []
    for r in rows:
        body = (r["html"] or "").encode()
        original = first.get(body, r["page_id"])
        again = original != r["page_id"]
        expected.append((r["page_id"], len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", original if again else None))
    assert sorted(map(str, map(tuple, archived_pages(spark, scratch).collect()))) == sorted(map(str, expected))


def test_archives_compressed_record_by_record():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    for content in (record * 2, gzip.compress(record) * 2, gzip.compress(record * 2)):
        assert [r["payload"] for r in parse_archive(content)] == [b"abc"] * 2
