"""Web archives: writing pages as WARC records and putting them together again.

A payload is sent as an HTTP response in chunked transfer coding. A response longer than a
segment is spread over a first record and continuation records, which name the first as
their origin. A page whose payload was archived before becomes a revisit record.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import read_table, ship_package
from modelyard.llm.staging import shared_path, stage_table

VERSION = b"WARC/1.1"
CAPTURE = (
    "record_id string, page_id long, url string, record_type string, refers_to_id string, payload_digest string, payload binary"
)


def record_id(page_id: int | None, digest: str) -> str:
    """A record's URN, the same whenever a page with this payload is archived."""
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.md5(f'{page_id} {digest}'.encode()).digest())}>"


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in chunked transfer coding."""
    parts = []
    for i in range(0, len(payload), size):
        chunk = payload[i : i + size]
        parts += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding; chunk extensions and trailers are passed over."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
        if len(parts[-1]) < size or body[at - 2 : at] != b"\r\n":
            raise ValueError("a chunk is shorter than it says")


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response message."""
    head, _, body = block.partition(b"\r\n\r\n")
    return dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items() if v is not None), b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None, date: str, segment: int) -> Iterator[bytes]:
    """The records of one page: a revisit, a whole response, or a response in segments."""
    own = record_id(page_id, digest)
    # a header can't hold line breaks
    target = None if url is None else " ".join(url.split())
    common = {"WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Page-ID": page_id}
    http = {"Content-Type": "application/http; msgtype=response"}
    if first_id is not None and first_id != page_id:
        refers = {"WARC-Refers-To": record_id(first_id, digest), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": own, **common, **refers, **http}, b"HTTP/1.1 200 OK\r\n\r\n")
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload, 16_384)
    parts = [block[i : i + segment] for i in range(0, len(block), segment)]
    number = 1 if len(parts) > 1 else None
    yield _record({"WARC-Type": "response", "WARC-Record-ID": own, **common, **http, "WARC-Segment-Number": number}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        total = len(block) if n == len(parts) else None
        headers = {"WARC-Type": "continuation", "WARC-Record-ID": record_id(page_id, f"{digest} {n}"), "WARC-Date": date}
        yield _record({**headers, "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": n, "WARC-Segment-Total-Length": total}, part)


def write_archives(
    pages: DataFrame,
    path: str,
    date: str = "2000-01-01T00:00:00Z",
    segment: int = 32_768,
    least_revisit: int = 100,
    records_per_file: int = 4_096,
) -> None:
    """Archive ``page_id``, ``url`` (may be missing) and ``html`` as gzipped WARC files under ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the smallest
    id is a response and the others revisit it. A null html is an empty payload. Pages with a
    null id are responses unless an equal page has an id. Other columns are not archived.
    """
    ship_package(pages.sparkSession)
    url = F.col("url") if "url" in pages.columns else F.lit(None)
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), url.cast("string").alias("url"), payload.alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    # the html stays out of the aggregate: a common payload is one row of each task
    seen = pages.where(F.octet_length("html") >= least_revisit).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    marked = pages.join(seen.where("n > 1").drop("n"), "digest", "left").select("page_id", "url", "html", "digest", "first_id")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i).cast(pa.binary()) if i == 2 else batch.column(i) for i in range(5)]
            held, size = [], 0
            for page_id, link, body, digest, first_id in zip(*(c.to_pylist() for c in columns)):
                for record in page_records(page_id, link, body, digest, first_id, date, segment):
                    held.append(record)
                    size += len(record)
                if size > 16 << 20:
                    yield pa.record_batch({"record": pa.array(held, pa.binary())})
                    held, size = [], 0
            yield pa.record_batch({"record": pa.array(held, pa.binary())})

    # the text writer writes a value's bytes as they are, and two line ends close a record
    written = marked.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    written.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in a gzipped archive, one member or many."""
    held = bytearray()
    while data:
        member = zlib.decompressobj(31)
        held += member.decompress(data)
        data = member.unused_data
    at, view = 0, memoryview(held)
    while (at := held.find(VERSION[:5], at)) >= 0:
        end = held.index(b"\r\n\r\n", at)
        lines = bytes(view[at:end]).decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        if end + 4 + size > len(held):
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, bytes(view[end + 4 : end + 4 + size])
        at = end + 4 + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every capture under ``path`` with its decoded payload (null for revisits).

    Continuation records are grouped by their origin, ordered by segment number and checked
    against the total length; a gap or another length is an error, and a segment that is
    stored twice counts once. An empty folder of archives gives an empty result.
    """
    ship_package(spark)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")

    def parse(segmented: bool):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for archive in batch.column(0):
                    held, size = [], 0
                    for h, block in read_records(archive.as_py()):
                        if h["warc-type"] not in ("response", "revisit", "continuation") or ("warc-segment-number" in h) != segmented:
                            continue
                        page = h.get("warc-page-id")
                        row = {
                            "record_id": h.get("warc-segment-origin-id", h["warc-record-id"]),
                            "page_id": None if page is None else int(page),
                            "url": h.get("warc-target-uri"),
                            "record_type": h["warc-type"],
                            "refers_to_id": h.get("warc-refers-to"),
                            "payload_digest": h.get("warc-payload-digest", "").rpartition(":")[2],
                            "payload": block if segmented else http_payload(block) if h["warc-type"] == "response" else None,
                        }
                        if segmented:
                            row |= {"number": int(h["warc-segment-number"]), "total": int(h.get("warc-segment-total-length", 0))}
                        held.append(row)
                        size += len(block)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema=kinds[segmented])
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema=kinds[segmented])

        return rows

    text = [pa.field(n, pa.string()) for n in ("url", "record_type", "refers_to_id", "payload_digest")]
    fields = [pa.field("record_id", pa.string()), pa.field("page_id", pa.int64()), *text, pa.field("payload", pa.binary())]
    kinds = {False: pa.schema(fields), True: pa.schema([*fields, pa.field("number", pa.int32()), pa.field("total", pa.int64())])}

    whole = archives.mapInArrow(parse(False), CAPTURE)
    segments = archives.mapInArrow(parse(True), CAPTURE + ", number int, total long")
    parts = segments.groupBy("record_id").agg(
        *(F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in ("page_id", "url", "payload_digest")),
        F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("number", "payload"))).alias("segments"),
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                found = {s["number"]: s["payload"] for s in row.pop("segments")}
                block, total = b"".join(found.values()), row.pop("total")
                if list(found) != list(range(1, len(found) + 1)) or len(block) != total:
                    raise ValueError(f"segments of {row['record_id']}: {list(found)} with {len(block)} of {total} bytes")
                row |= {"record_type": "response", "refers_to_id": None, "payload": http_payload(block)}
            yield pa.RecordBatch.from_pylist(rows, schema=kinds[False])

    return whole.unionByName(parts.mapInArrow(join, CAPTURE))


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and give each page's payload size, digest and record type."""
    path = shared_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    found = read_archives(spark, path).select(
        "record_id", "page_id", "record_type", "refers_to_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )
    found = stage_table(found, "captures")
    responses = found.where("record_type = 'response'").dropDuplicates(["record_id"])
    original = responses.select(F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest"))
    # written first, so that a page with very many revisits is a join that Spark can split
    original = stage_table(original, "responses")
    return found.join(original, "refers_to_id", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
