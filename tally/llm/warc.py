"""Deduplicated WARC archives of web pages.

Every page gets a record with fresh headers. Of pages with the same payload one
keeps it in a response record; the others become revisit records that name it.
Only headers (an id, a digest, a length) are shuffled to find the copies.

The archives are written by Spark's text writer, which puts a line feed after
each row: a record ends in one, so the files are gzipped WARC/1.1 and a lost
executor costs a task, never a half-written archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.lineage import cut, numbered, scratch_path
from tally.sources.tables import load

PAGES_PER_FILE = 10_000  # bounds the file that a reading task holds
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, target_uri string, page_id {id}, refers_to {id}, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers carry it: 40 bits at a time are 8 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line breaks in a value are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def _record_id(row: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws("/", row.cast("string"), digest).cast("binary"))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``(same, first)`` for each payload that several pages have: its digest and the page that keeps it."""
    heads = pages.select(
        "digest", F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "row").alias("head")
    ).where(F.octet_length("body") >= min_bytes)
    repeated = heads.groupBy("digest").agg(F.min("head").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written first: Spark then shuffles both sides of the join and can split a hot payload.
    return cut(repeated.select(F.col("digest").alias("same"), "first"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: datetime | None = None) -> None:
    """Write one WARC record per row of ``pages (page_id, url, html)`` to new files under ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest page_id (of repeated rows the first stored, null ids last) is the
    response that the others revisit. A null html is an empty payload; a null url
    or page_id leaves its header out.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = numbered(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("body"))).select("row", "item.*")
    rows = rows.withColumn("digest", payload_digest(F.col("body").cast("binary")))
    joined = rows.join(_originals(rows, min_bytes), (F.col("digest") == F.col("same")) & (F.octet_length("body") >= min_bytes), "left")
    revisit = F.coalesce(F.col("first.row") != F.col("row"), F.lit(False))
    length = F.octet_length("body")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), length.cast("string"), F.lit("\r\n\r\n")
    )
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        _field("WARC-Record-ID", _record_id(F.col("row"), F.col("digest"))),
        _field("WARC-Date", F.lit(stamp)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("Page-ID", F.col("page_id")),
        F.when(
            revisit,
            F.concat(
                _field("WARC-Profile", F.lit(PROFILE)),
                _field("WARC-Refers-To", _record_id(F.col("first.row"), F.col("digest"))),
                _field("Refers-To-Page-ID", F.col("first.page_id")),
            ),
        ).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(revisit, 0).otherwise(length)).cast("string"),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(head, http, F.when(revisit, "").otherwise(F.col("body")), F.lit("\r\n\r"))
    joined.select(record.alias("value")).write.option("lineSep", "\n").option("maxRecordsPerFile", PAGES_PER_FILE).text(path, compression="gzip")


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """``(headers, HTTP head, payload)`` of each record of an archive, found by their lengths."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        start, stop = end + 4, end + 4 + int(fields["Content-Length"])
        body = data.index(b"\r\n\r\n", start, stop) + 4
        yield fields, data[start:body], data[body:stop]
        if data[stop : stop + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} is cut short")
        at = stop + 4


def read_archives(spark: SparkSession, path: str, payloads: bool = True, id_type: str = "bigint") -> DataFrame:
    """The records (``RECORDS``) of the archives under ``path``.

    Digest and length are those of the full payload, for revisits too; a response
    whose payload doesn't match its digest fails the read. ``payloads=False``
    leaves the payload null.
    """
    schema = RECORDS.format(id="string")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, http, payload in _records(gzip.decompress(content.as_py())):
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{fields['WARC-Record-ID']} doesn't match its digest")
                    size = int(http.rsplit(b"Content-Length: ", 1)[1].split(b"\r", 1)[0])
                    rows.append((
                        fields["WARC-Record-ID"], kind, fields.get("WARC-Target-URI"), fields.get("Page-ID"),
                        fields.get("Refers-To-Page-ID"), digest, size, payload if payloads and kind == "response" else None,
                    ))
                kinds = [pa.string()] * 6 + [pa.int64(), pa.binary()]
                names = [c.split()[0] for c in schema.split(", ")]
                for i in range(0, len(rows), 1000):
                    columns = zip(*rows[i : i + 1000], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    found = files.mapInArrow(parse, schema)
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` as archives under ``path`` and list them from there, one row per page row."""
    write_archives(pages, path)
    records = read_archives(pages.sparkSession, path, payloads=False, id_type=dict(pages.dtypes)["page_id"])
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id", "target_uri")


def archived_pages_from(spark: SparkSession, root: str) -> DataFrame:
    return archived_pages(load(spark, root, "pages"), scratch_path(spark, "archives"))
