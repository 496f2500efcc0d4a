"""Web archives: writing pages as WARC records and reading archives back.

A record larger than the segment size is written as segments, each a record of its
own; the reader groups continuation records by the record they continue, orders
them by segment number, checks the total length, and decodes the chunked transfer
framing of the payload.  Pages with equal payloads are stored once, the others as
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = (
    "kind string, record_id string, target_uri string, refers_to string, digest string, origin string, "
    "segment long, total_length long, block binary"
)
_PAYLOAD = (
    "kind string, record_id string, target_uri string, refers_to string, digest string, payload_bytes long, "
    "payload binary, complete boolean"
)
_HEADERS = {
    "kind": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To",
    "digest": "WARC-Payload-Digest", "origin": "WARC-Segment-Origin-ID", "segment": "WARC-Segment-Number",
    "total_length": "WARC-Segment-Total-Length",
}


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in the framing of HTTP's chunked transfer."""
    parts = [payload[at:at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%X\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(data: bytes) -> bytes | None:
    """The payload inside chunked framing; None if the framing is broken or cut off."""
    parts, at = [], 0
    while (end := data.find(b"\r\n", at)) >= 0:
        try:
            size = int(data[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        at = end + 2
        if size < 0 or data[at + size:at + size + 2] != b"\r\n":
            return None
        parts.append(data[at:at + size])
        at += size + 2
    return None


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str,
                 segment: int) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end each: a revisit, or a response in segments."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    uri = None if url is None else re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": record_id, "WARC-Date": date,
        "WARC-Target-URI": uri or None, "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        size = b"Content-Length: %d\r\n\r\n" % len(payload)
        yield _record(fields | {"WARC-Refers-To": refers_to, "WARC-Profile": _SAME_PAYLOAD}, head + size)
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload, 8192)
    parts = [block[at:at + segment] for at in range(0, len(block), segment)]
    if len(parts) == 1:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"{record_id[:-1]}:{number}>", "WARC-Date": date,
            "WARC-Segment-Number": number, "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
        }, part)


def record_name(page_id: Column, url: Column, payload: Column) -> Column:
    """The record id of a page: its ``page_id``, then checksums that keep pages of the same id apart."""
    return F.format_string("<urn:page:%s:%s:%x>", F.coalesce(page_id.cast("string"), F.lit("none")), F.sha1(payload), F.xxhash64(url))


def page_of(record_id: Column) -> Column:
    """The ``page_id`` in a record id, null if the page has none."""
    return F.regexp_extract(record_id, "^<urn:page:([^:]*):", 1).try_cast("long")


def write_archives(pages: DataFrame, folder: str, date: str, segment: int = 16384, least_revisit: int = 0) -> None:
    """Write a record for each row (page_id, url, html) of ``pages`` to gzipped archives in ``folder``.

    The payload is the html in UTF-8; a null html is an empty payload.  Of the pages
    with equal payloads of at least ``least_revisit`` bytes, the one with the smallest
    ``page_id`` is stored and the others refer to it; rows that share this ``page_id``
    are all stored.  Each archive holds at most 4096 records, which bounds its size.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn(
        "id", record_name(F.col("page_id"), F.col("url"), F.col("payload")))
    sums = rows.select("page_id", "id", F.sha1("payload").alias("sum"), F.length("payload").alias("size"))
    first = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "id"))).alias("first")
    first = sums.where(F.col("size") >= least_revisit).groupBy("sum").agg(first, F.count("*").alias("n"))
    first = first.where("n > 1 and first is not null").select("sum", "first")
    refers_to = F.when(F.col("first").isNotNull() & ~F.col("first.page_id").eqNullSafe(F.col("page_id")), F.col("first.id"))
    rows = rows.withColumn("sum", F.sha1("payload")).join(first, "sum", "left").select("id", "url", "payload", refers_to.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = page_records(row["id"], row["url"], row["payload"], row["refers_to"], date, segment)
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary())], names=["record"])

    (
        rows.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
        .write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", 4096).text(folder)
    )


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one archive, gzipped or not, each with the columns of ``read_records``."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(fields.get("content-length", 0))
        found = {column: fields.get(header.lower()) for column, header in _HEADERS.items()}
        for name in ("segment", "total_length"):
            found[name] = found[name] and int(found[name])
        yield found | {"block": data[end + 4:end + 4 + size]}
        at = data.find(b"WARC/", end + 4 + size)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, segments apart."""
    schema = spark.createDataFrame([], _RECORD).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = schema.fieldNames()
        types = {"segment": pa.int64(), "total_length": pa.int64(), "block": pa.binary()}
        arrow = pa.schema([(name, types.get(name, pa.string())) for name in names])
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in parse_archive(content.as_py()):
                    rows.append(row)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, schema)


def _payload(blocks: list[bytes], total: int | None) -> tuple[bytes | None, bool, int | None]:
    """The payload of a record, whether it is whole, and the length that its header tells."""
    block = b"".join(blocks)
    head, _, body = block.partition(b"\r\n\r\n")
    told = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        body = unchunked(body)
    return body, body is not None and total in (None, len(block)), told and int(told[1])


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per whole record: its headers, decoded payload, and whether it is complete.

    Segmented records are put together.  ``complete`` is false if a segment is
    missing, the total length differs, the chunked framing is broken, or the payload
    does not have the digest in the header.  A revisit has no payload of its own, only
    the digest and size of the payload it stands for.
    """
    records = read_records(spark, folder)
    own = ["kind", "record_id", "target_uri", "refers_to", "digest"]
    whole = records.where("segment is null").select(*own, F.array("block").alias("blocks"), "total_length", F.lit(True).alias("joined"))
    part = F.struct("segment", "block", *own, "total_length")
    parts = (
        records.where("segment is not null")
        .groupBy(F.coalesce("origin", "record_id").alias("whole"))
        .agg(F.sort_array(F.collect_list(part)).alias("all"))
        .withColumn("times", F.size(F.filter("all", lambda s: s.segment == 1)))  # a page stored twice has each segment twice
        .select("*", F.array_distinct("all").alias("parts"))
        .select(
            *[F.col("parts")[0][name].alias(name) for name in own], F.col("parts.block").alias("blocks"),
            F.array_max("parts.total_length").alias("total_length"),
            (F.array_max("parts.total_length").isNotNull() & (F.col("parts")[0]["segment"] == 1)
             & (F.element_at("parts", -1)["segment"] == F.size("parts"))).alias("joined"),
            F.explode(F.sequence(F.lit(1), F.greatest("times", F.lit(1)))).alias("time"))
        .drop("time")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                payload, complete, size = _payload(row.pop("blocks"), row.pop("total_length"))
                digest = (row["digest"] or "").removeprefix("sha1:") or None
                if row["kind"] == "revisit":
                    payload = None
                elif payload is not None:
                    complete &= digest in (None, found := payload_digest(payload))
                    digest, size = found, len(payload)
                rows.append(row | {"digest": digest, "payload": payload, "complete": complete and row.pop("joined"),
                                   "payload_bytes": size})
            names = [("kind", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()),
                     ("refers_to", pa.string()), ("digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary()), ("complete", pa.bool_())]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(names))

    return whole.unionByName(parts).mapInArrow(run, _PAYLOAD)
