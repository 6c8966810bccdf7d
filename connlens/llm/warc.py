"""Web archives (WARC 1.1): writing pages with revisits and segments, and reading them back whole.

A long HTTP response is cut into segments: the record itself and continuation records that
name it as their origin. The reader groups continuations by origin, orders them by segment
number, checks the total length and decodes the chunked transfer framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.streaming.storage import stored

#: Bytes of one segment at most, of one chunk of the transfer framing, and records of one file.
SEGMENT_BYTES, CHUNK_BYTES, FILE_RECORDS = 16 << 10, 4 << 10, 1000

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    parts = [b"%x\r\n%b\r\n" % (len(x), x) for x in (body[i : i + size] for i in range(0, len(body), size))]
    return b"".join(parts) + b"0\r\n\r\n"


def from_chunks(data: bytes) -> bytes:
    """The body of a chunked transfer; raises ValueError if the framing is broken or cut off."""
    parts, at = [], 0
    while True:
        end = data.index(b"\r\n", at)
        size = int(data[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2
        if data[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than its size")
        parts.append(data[at : at + size])
        at += size + 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """One record without its last line break, which the writer of lines adds."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n"


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit of another page's equal payload, or the response in segments."""
    digest = payload_digest(payload)
    name = "" if page_id is None else page_id
    own = f"<urn:page:{name}:{digest}>"
    uri = (url or f"urn:page:{name}").replace("\r", "%0D").replace("\n", "%0A")
    common = {"WARC-Record-ID": own, "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record({"WARC-Type": "revisit", **common, "WARC-Profile": profile, "WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>"}, b"")
        return
    block = _HTTP + to_chunks(payload)
    kind = {"Content-Type": "application/http;msgtype=response"}
    if len(block) <= segment_bytes:
        yield _record({"WARC-Type": "response", **common, **kind}, block)
        return
    cuts = range(0, len(block), segment_bytes)
    for number, start in enumerate(cuts, 1):
        part = block[start : start + segment_bytes]
        if number == 1:
            yield _record({"WARC-Type": "response", **common, "WARC-Segment-Number": 1, **kind}, part)
            continue
        headers = {"WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{number}>", "WARC-Date": date, "WARC-Target-URI": uri}
        headers |= {"WARC-Segment-Origin-ID": own, "WARC-Segment-Number": number}
        yield _record({**headers, "WARC-Segment-Total-Length": len(block) if number == len(cuts) else None}, part)


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    revisit_from: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write every row of ``pages`` to gzipped archive files in the new folder ``folder``.

    Of equal payloads of at least ``revisit_from`` bytes, the page with the largest id is
    written as a response and the others as revisits of it; smaller payloads are all written.
    A null payload is empty. Rows that repeat an id with the same payload are written alike.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    digest = F.sha1("payload").alias("digest")
    holders = stored(rows.select("id", digest).groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1"), "payloads")
    joined = rows.withColumn("digest", digest).join(holders, "digest", "left")
    others = (F.octet_length("payload") >= revisit_from) & ~F.col("id").eqNullSafe(F.col("holder"))
    joined = joined.select("id", "url", "payload", F.when(others, F.col("holder")).alias("refers_to"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [r for row in zip(*(c.to_pylist() for c in batch.columns)) for r in page_records(*row, date, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    texts = joined.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
    texts.write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive file."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode().partition(":")
            headers[key.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


_FIELDS = {
    "type": "warc-type",
    "record_id": "warc-record-id",
    "uri": "warc-target-uri",
    "digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive files: header fields as text, and the block."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    rows, size = [], 0
                    for headers, block in parse_records(stream):
                        rows.append((*(headers.get(x) for x in _FIELDS.values()), block))
                        size += len(block)
                        if size > 8 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                    yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * (len(_FIELDS) + 1)
        kinds = [pa.string()] * len(_FIELDS) + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*_FIELDS, "block"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(parse, ", ".join(f"{x} string" for x in _FIELDS) + ", block binary")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``(record_id, uri, digest, payload, problem)`` per response, with its segments put together.

    Only segmented responses are shuffled. ``problem`` says why a payload could not be restored
    (``segments``: one is missing or the total length differs; ``framing``; ``digest``) and is
    null otherwise; the payload is null then.
    """
    records = read_records(spark, folder)
    whole = records.where("type = 'response' and segment is null").select("record_id", "uri", "digest", F.array(F.struct(F.lit(1).alias("number"), "block", F.lit(None).cast("long").alias("total"))).alias("parts"))
    part = F.struct(F.col("segment").cast("int").alias("number"), "block", F.col("total_length").cast("long").alias("total"))
    segments = records.where("segment is not null").groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
    joined = segments.agg(F.max("uri").alias("uri"), F.max("digest").alias("digest"), F.collect_list(part).alias("parts"))

    def restore(parts: list[dict], digest: str | None, segmented: bool) -> tuple[bytes | None, str | None]:
        by_number = {x["number"]: x for x in parts}
        numbers = sorted(by_number)
        block = b"".join(by_number[n]["block"] for n in numbers)
        if segmented and (numbers != list(range(1, len(numbers) + 1)) or by_number[numbers[-1]]["total"] != len(block)):
            return None, "segments"
        try:
            head, _, body = block.partition(b"\r\n\r\n")
            payload = from_chunks(body) if b"transfer-encoding: chunked" in head.lower() else body
        except ValueError:
            return None, "framing"
        return (payload, None) if digest == f"sha1:{payload_digest(payload)}" else (None, "digest")

    def assemble(segmented: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for row in batch.to_pylist():
                    payload, problem = restore(row["parts"], row["digest"], segmented)
                    # Rows written twice have every segment twice.
                    copies = max(1, sum(x["number"] == 1 for x in row["parts"]))
                    out += [(row["record_id"], row["uri"], row["digest"], payload, problem)] * copies
                columns = list(zip(*out)) or [[]] * 5
                kinds = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["record_id", "uri", "digest", "payload", "problem"])

        return run

    schema = "record_id string, uri string, digest string, payload binary, problem string"
    return whole.mapInArrow(assemble(False), schema).union(joined.mapInArrow(assemble(True), schema))


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` per page of the archive.

    A revisit takes its payload's length from the response that it refers to; a payload that
    could not be restored has a null length.
    """
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+):", 1)
    as_id = lambda c: F.when(page(c) != "", page(c).cast("long"))
    own = F.substring_index("digest", ":", -1).alias("payload_digest")
    responses = stored(read_pages(spark, folder).select("record_id", F.octet_length("payload").cast("long").alias("payload_bytes"), own), "responses")
    revisits = read_records(spark, folder).where("type = 'revisit'").select("record_id", "refers_to", own)
    lengths = responses.select(F.col("record_id").alias("refers_to"), "payload_bytes").distinct()
    found = revisits.join(lengths, "refers_to", "left")
    return responses.select(
        as_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")
    ).union(found.select(as_id("record_id"), "payload_bytes", "payload_digest", F.lit("revisit"), as_id("refers_to")))
