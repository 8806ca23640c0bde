"""Web archives: writing pages as WARC records and putting them together again.

Pages go out in chunked transfer framing. A page larger than a segment becomes
a response record and continuation records, which name the first record and
their number. A page with the payload of another is stored as a revisit record
without payload. Reading needs no order: continuation records are grouped by
their origin wherever they lie, put in order, checked against the total length
and freed from the framing.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.session import scratch_path

SEGMENT = 32 << 10  # bytes of a record's block
CHUNK = 8 << 10
RECORDS_PER_FILE = 2000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def _pieces(data: bytes, size: int) -> Iterator[bytes]:
    """Pieces of about ``size`` bytes that end between characters."""
    first = 0
    while first < len(data):
        last = min(first + size, len(data))
        while last < len(data) and data[last] & 0xC0 == 0x80:
            last += 1
        yield data[first:last]
        first = last


def frame(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    return b"".join([*(b"%x\r\n%b\r\n" % (len(x), x) for x in _pieces(payload, CHUNK)), b"0\r\n\r\n"])


def unframe(body: bytes) -> bytes:
    """The payload of a chunked body."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        if len(out[-1]) != size or body[line + 2 + size:line + 4 + size] != b"\r\n":
            raise ValueError("broken chunk in a response body")
        at = line + 4 + size


def _record(kind: str, block: bytes, **fields: object) -> str:
    head = [f"WARC-Type: {kind}", *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items() if v is not None),
            f"Content-Length: {len(block)}"]
    return "WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n" + block.decode()


def _records(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
             date: str) -> Iterator[str]:
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {url} {digest}')}>"
    common = {"WARC_Record_ID": name, "WARC_Date": date, "WARC_Page_ID": page,
              "WARC_Target_URI": "".join((url or "").split()) or None, "WARC_Payload_Digest": f"sha256:{digest}"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", b"", **common, WARC_Profile=profile, WARC_Refers_To_Page_ID=refers_to)
        return
    block = _HTTP + frame(payload)
    parts = list(_pieces(block, SEGMENT))
    yield _record("response", parts[0], **common, WARC_Segment_Number=1 if len(parts) > 1 else None)
    for i, part in enumerate(parts[1:], 2):
        yield _record("continuation", part, WARC_Record_ID=f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {i}')}>",
                      WARC_Date=date, WARC_Segment_Origin_ID=name, WARC_Segment_Number=i,
                      WARC_Segment_Total_Length=len(block) if i == len(parts) else None)


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", shared_from: int = 100) -> None:
    """Write (page_id, url, html) as compressed WARC files to a new folder.

    Of pages with equal payloads of at least ``shared_from`` bytes the one with
    the smallest id holds the payload, the others revisit it. Null html counts
    as empty. Other columns are not read.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    copies = (pages.where(F.octet_length("html") >= shared_from).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    pages = pages.join(copies, "digest", "left").select(
        "page_id", "url", F.when(~again, F.col("html")).alias("html"), "digest", F.when(again, F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 200):
                part = batch.slice(row, 200).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([r for x in part for r in _records(
                    x["page_id"], x["url"], (x["html"] or "").encode(), x["digest"], x["refers_to"], date)], pa.string())],
                    ["value"])

    # Every record ends in two line ends, which the writer adds.
    (pages.mapInArrow(run, "value string").write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a compressed WARC file."""
    with gzip.open(io.BytesIO(archive)) as file:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("no WARC record where one should start")
            fields = {}
            while (line := file.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            yield fields, file.read(int(fields["content-length"]))


def _payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return unframe(body) if b"transfer-encoding: chunked" in head.lower() else body


_PAGE = "page_id long, record_type string, refers_to long, stated string, payload_bytes long, payload_digest string"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All pages of the WARC files in a folder, whole.

    Returns page_id, record_type, refers_to, and size and SHA-256 of the full
    payload; a revisit has those of the page that it refers to. A missing
    segment, a wrong total length or a wrong digest fails the read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                rows = []
                for f, block in parse(file.as_buffer().to_pybytes()):
                    number = f.get("warc-segment-number")
                    page, refers = (int(x) if (x := f.get(k)) else None for k in ("warc-page-id", "warc-refers-to-page-id"))
                    row = {"page_id": page, "record_type": f["warc-type"], "refers_to": refers,
                           "stated": f.get("warc-payload-digest", "").removeprefix("sha256:")}
                    if number:
                        row |= {"origin": f.get("warc-segment-origin-id", f["warc-record-id"]), "number": int(number),
                                "total": int(f.get("warc-segment-total-length", 0)), "block": block}
                    elif f["warc-type"] == "response":
                        payload = _payload(block)
                        row |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema)

    def join(table: pa.Table) -> pa.Table:
        parts = sorted(table.to_pylist(), key=lambda r: r["number"])
        block = b"".join(x["block"] for x in parts)
        if [x["number"] for x in parts] != [*range(1, len(parts) + 1)] or parts[-1]["total"] != len(block):
            raise ValueError(f"segments missing of record {parts[0]['origin']}")
        payload = _payload(block)
        row = {k: parts[0][k] for k in ("page_id", "record_type", "refers_to", "stated")}
        row |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
        return pa.Table.from_pylist([row], pa.schema(list(schema)[:6]))

    text, number = pa.string(), pa.int64()
    schema = pa.schema([("page_id", number), ("record_type", text), ("refers_to", number), ("stated", text),
                        ("payload_bytes", number), ("payload_digest", text), ("origin", text), ("number", number),
                        ("total", number), ("block", pa.binary())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInArrow(run, f"{_PAGE}, origin string, number long, total long, block binary")
    whole = records.where("origin IS NULL").drop("origin", "number", "total", "block")
    pages = whole.union(records.where("origin IS NOT NULL").groupBy("origin").applyInArrow(join, _PAGE))
    wrong = F.raise_error(F.concat(F.lit("payload differs from its digest: page "), F.col("page_id").cast("string")))
    first = pages.where("record_type = 'response'")
    held = first.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("_size"),
                        F.col("payload_digest").alias("_digest")).dropDuplicates(["refers_to"])
    again = pages.where("record_type = 'revisit'").join(held, "refers_to", "left")
    pages = first.withColumns({"_size": F.lit(None), "_digest": F.lit(None)}).unionByName(again)
    digest = F.coalesce("payload_digest", "_digest")
    return pages.select("page_id", F.coalesce("payload_bytes", "_size").alias("payload_bytes"),
                        F.when(digest.eqNullSafe(F.col("stated")), digest).otherwise(wrong).alias("payload_digest"),
                        "record_type", "refers_to")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``pages``, written to WARC files in the shared folder and read back."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path)
