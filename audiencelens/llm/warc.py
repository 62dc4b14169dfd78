"""WARC archives in which each payload is stored once.

Headers are grouped by payload digest: of the pages with one payload, that
with the largest page_id is written as a response, the others as revisit
records that refer to it and carry no payload. Archives are written and read
by Spark's own file sources, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Two line ends close each record.
RECORD_END = "\r\n\r\n"
#: Pages in one archive file, which a reading task holds in memory.
PAGES_PER_FILE = 2000
READ_BYTES = 1 << 20
RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = """page_id bigint, url string, record_type string, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload string"""


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 of a string's SHA-1, as WARC digests are written."""
    digest = F.sha1(text.cast("binary"))
    # 40 bits are 10 hexadecimal digits and 8 base-32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """page_id, url, payload, payload_digest and refers_to of every page.

    ``refers_to`` is the page that holds an equal payload of at least
    ``min_bytes`` bytes, null for pages that hold their own. Only digests
    with more than one page are joined back, so a page without copies never
    meets a hot group.
    """
    payload = F.coalesce("html", F.lit(""))
    read = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("payload_digest"))
    headers = read.where(F.octet_length("payload") >= min_bytes).groupBy("payload_digest")
    originals = (
        headers.agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
        .where(F.col("first") < F.col("original"))
        .drop("first")
    )
    refers = F.when(F.col("page_id") < F.col("original"), F.col("original"))
    return read.join(originals, "payload_digest", "left").withColumn("refers_to", refers).drop("original")


def header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))


def record_text(resolved: DataFrame) -> Column:
    """A whole record but for its closing line ends."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        header("Content-Length", F.octet_length("payload")),
        F.lit("\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record_id = F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    reference = F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))
    # A line end or space in an address would end or split its header line.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]+", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", url),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(header("WARC-Refers-To", reference), header("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write a record for every page to gzip-compressed archives under ``path``.

    A null html is an empty payload and a null url an empty address; other
    columns are not read. Rows repeated with the same page_id and payload are
    all responses, unless a larger page_id has that payload. An empty table
    gives archives without records.
    """
    records = resolve_revisits(pages, min_bytes)
    (
        records.select(record_text(records).alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", PAGES_PER_FILE)
        .text(path)
    )


class ArchiveReader:
    """Reads records one by one from a compressed archive."""

    def __init__(self, archive: memoryview) -> None:
        self.rest, self.unzip, self.buffer = archive, zlib.decompressobj(31), b""

    def fill(self) -> bool:
        if self.unzip.eof:
            self.rest = memoryview(self.unzip.unused_data + bytes(self.rest))
            self.unzip = zlib.decompressobj(31)
        if not self.rest:
            return False
        self.buffer += self.unzip.decompress(self.rest[:READ_BYTES])
        self.rest = self.rest[READ_BYTES:]
        return True

    def take(self, size: int) -> bytes:
        while len(self.buffer) < size:
            if not self.fill():
                raise ValueError("an archive ends within a record")
        found, self.buffer = self.buffer[:size], self.buffer[size:]
        return found

    def records(self) -> Iterator[tuple[dict[str, str], bytes]]:
        while self.buffer or self.fill():
            while (end := self.buffer.find(b"\r\n\r\n")) < 0:
                if not self.fill():
                    if self.buffer:
                        raise ValueError("an archive ends within a header")
                    return
            headers = parse_headers(self.take(end + 4))
            yield headers, self.take(int(headers["content-length"]))
            self.take(len(RECORD_END))


def parse_headers(block: bytes) -> dict[str, str]:
    lines = block.decode().split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines) if name}


def page_of(record_id: str | None) -> int | None:
    found = re.fullmatch(rf"<{RECORD_ID}(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def page_row(headers: dict[str, str], block: bytes) -> dict:
    """A record's row; a response's size and digest are taken from its payload."""
    end = block.index(b"\r\n\r\n") + 4
    row = {
        "page_id": page_of(headers["warc-record-id"]),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "refers_to": page_of(headers.get("warc-refers-to")),
    }
    if row["record_type"] == "revisit":
        size = int(parse_headers(block[:end])["content-length"])
        return row | {"payload_bytes": size, "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"), "payload": None}
    payload = block[end:]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return row | {"payload_bytes": len(payload), "payload_digest": digest, "payload": payload.decode()}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row for every record under ``path``; a revisit's payload is null."""
    columns = [
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string()),
    ]
    schema = pa.schema(columns)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for headers, block in ArchiveReader(memoryview(archive.as_buffer())).records():
                    row = page_row(headers, block)
                    rows.append(row if with_payload else row | {"payload": None})
                    size += len(block) if with_payload else 100
                    if size > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, RECORD_SCHEMA)
