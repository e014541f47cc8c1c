"""Archives: exact round trip, and revisits by a plain grouping."""

import base64
import hashlib

from tally.llm.warc import archived_pages, read_archives, write_archives

SCHEMA = "page_id bigint, url string, html string, digest string, first string"
# Made-up pages; one holds text that looks like a record's head.
HTML = ["<p>a</p>", "", None, "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>", "<p>a</p>", "x" * 300_000, "", "b\n", "b"]


def rows():
    out = [(i, f"http://h/{i}", h, "d", None) for i, h in enumerate(HTML)]
    return out + [(0, "http://h/again", "<p>a</p>", None, None), (-5, None, "b", None, None), (None, "http://h/\r\nx: y", "b", None, None)]


def b32(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip_and_revisits(spark, tmp_out):
    path = tmp_out + "/archives"
    pages = spark.createDataFrame(rows(), SCHEMA)
    got = archived_pages(pages.repartition(3), path).collect()
    first = {}
    for i, _, html, *_ in rows():
        if i is not None:
            first[b32(html)] = min(i, first.get(b32(html), i))
    expected = []
    seen = set()
    for i, _, html, *_ in sorted(rows(), key=lambda r: (r[0] is None, r[0] or 0)):
        d = b32(html)
        kind = "revisit" if d in seen else "response"
        seen.add(d)
        expected.append((i, len((html or "").encode()), d, kind, first[d] if kind == "revisit" else None))
    assert sorted(map(str, (tuple(r[:5]) for r in got))) == sorted(map(str, expected))
    full = read_archives(spark, path).where("record_type = 'response'").collect()
    assert {bytes(r.payload) for r in full} == {(h or "").encode() for _, _, h, *_ in rows()}
    ids = [r.record_id for r in got]
    assert len(set(ids)) == len(ids)


def test_small_payloads_stay_responses_and_empty_table(spark, tmp_out):
    pages = spark.createDataFrame(rows(), SCHEMA)
    write_archives(pages, tmp_out + "/a", min_bytes=2)
    got = read_archives(spark, tmp_out + "/a").collect()
    assert {r.payload_bytes for r in got if r.record_type == "revisit"} == {8}
    assert archived_pages(pages.limit(0), tmp_out + "/b").count() == 0
