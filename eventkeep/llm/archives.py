"""WARC archives written and read as chunk rows.

A payload larger than ``CHUNK`` becomes several records, as the format's
segmentation rules have it: the first, then ``continuation`` records. Spark
sees them as rows of a record identifier and a chunk number, each with the
digest of the payload up to there, so neither side holds a whole payload's
archive form in memory. Spark's text source does the reading and writing, on
any file system it knows.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.llm.common import new_folder, originals

CHUNK = 1 << 20
BATCH = 8 << 20
GAP = b"\r\n\r\n"
CHUNK_COLUMNS = (
    "page_id long, record_type string, refers_to long, chunk int, last boolean, data binary, "
    "payload_bytes long, payload_digest string"
)


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with the payload's length and digest, and refers_to.

    Among equal payloads of ``least_bytes`` or more, the largest page_id is the
    original, to which the others refer; elsewhere refers_to is null. A null
    html is an empty payload, and repeated rows are archived as often. Rows
    without a page_id are archived in full.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "bytes": F.octet_length("payload").cast("long")}
    )
    slim = hashed.where(F.col("bytes") >= least_bytes).select("page_id", "digest")
    refers = originals(slim, "digest", "page_id", largest=True)
    return hashed.join(refers, "page_id", "left").withColumnRenamed("original", "refers_to")


def record_chunks(records: DataFrame, date: str) -> DataFrame:
    """WARC records as bytes, by page_id and chunk; see ``with_originals`` for ``records``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                page, url, data, digest, total, refers = (batch.column(k)[i] for k in range(6))
                page, total, refers = page.as_py(), total.as_py(), refers.as_py()
                data = memoryview(data.as_buffer()) if refers is None else memoryview(b"")
                name, count = f"<urn:page:{'' if page is None else page}>", max(1, -(-len(data) // CHUNK))
                running = hashlib.sha1()
                for chunk in range(count):
                    part = data[chunk * CHUNK : (chunk + 1) * CHUNK]
                    running.update(part)
                    kind = "continuation" if chunk else "response" if refers is None else "revisit"
                    head = [
                        "WARC/1.1",
                        f"WARC-Type: {kind}",
                        f"WARC-Record-ID: {name if not chunk else f'{name[:-1]}:{chunk}>'}",
                        f"WARC-Date: {date}",
                        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]+', '%20', url.as_py() or 'about:blank')}",
                        f"WARC-Payload-Digest: sha1:{base32(bytes.fromhex(digest.as_py()))}",
                        f"Payload-Length: {total}",
                        "Content-Type: text/html; charset=utf-8",
                        f"Content-Length: {len(part)}",
                    ]
                    if refers is not None:
                        head.append(f"WARC-Refers-To: <urn:page:{refers}>")
                    if count > 1:
                        head += [f"WARC-Segment-Number: {chunk + 1}", f"Digest-So-Far: sha1:{base32(running.digest())}"]
                    if chunk:
                        head.append(f"WARC-Segment-Origin-ID: {name}")
                    if chunk == count - 1 > 0:
                        head.append(f"WARC-Segment-Total-Length: {total}")
                    rows.append((page, chunk, "\r\n".join(head).encode() + GAP + part))
                    size += len(part)
                    if size > BATCH:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["page_id", "chunk", "record"])
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["page_id", "chunk", "record"])

    columns = records.select("page_id", "url", "payload", "digest", "bytes", "refers_to")
    return columns.mapInArrow(write, "page_id long, chunk long, record binary")


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` into gzip-compressed WARC files in ``folder``."""
    records = record_chunks(with_originals(pages, least_bytes), date)
    records.select(F.col("record").cast("string")).write.text(folder, compression="gzip", lineSep=GAP.decode())


def parsed(stream: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of a WARC stream that comes in pieces."""
    rest = b""
    for piece in stream:
        rest += piece
        while (end := rest.find(GAP)) >= 0:
            head = dict(line.split(": ", 1) for line in rest[:end].decode().split("\r\n")[1:])
            upto = end + len(GAP) + int(head["Content-Length"])
            if len(rest) < upto + len(GAP):
                break
            yield head, rest[end + len(GAP) : upto]
            rest = rest[upto + len(GAP) :]
    if rest:
        raise ValueError(f"the archive ends within a record: {rest[:80]!r}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk rows of the archives in ``folder``.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the end of
    the chunk, so those of the last chunk are the whole payload's; a revisit
    has those of the payload it refers to. Compressed files aren't split, so a
    task meets the chunks of a record in order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in CHUNK_COLUMNS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.string()]
        rows, held, running, size = [], 0, hashlib.sha1(), 0
        page = lambda text: int(number) if (number := text.split(":")[2].rstrip(">")) else None
        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)
        for head, data in parsed(row.as_buffer().to_pybytes() + GAP for batch in batches for row in batch.column(0)):
            kind, total = head["WARC-Type"], int(head["Payload-Length"])
            chunk = int(head.get("WARC-Segment-Number", 1)) - 1
            if not chunk:
                running, size = hashlib.sha1(), 0
            running.update(data)
            size += len(data)
            if kind == "revisit":
                last, size, digest = True, total, head["WARC-Payload-Digest"].removeprefix("sha1:")
            else:
                last, digest = size == total, base32(running.digest())
                if last and f"sha1:{digest}" != head["WARC-Payload-Digest"]:
                    raise ValueError(f"the payload of {head['WARC-Record-ID']} differs from its digest")
            refers = page(head["WARC-Refers-To"]) if kind == "revisit" else None
            rows.append((page(head["WARC-Record-ID"]), kind, refers, chunk, last, data, size, digest))
            held += len(data)
            if held > BATCH:
                yield as_batch()
                rows, held = [], 0
        if rows:
            yield as_batch()

    text = spark.read.text(folder, lineSep=GAP.decode())
    return text.select(F.col("value").cast("binary")).mapInArrow(read, CHUNK_COLUMNS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list each page's record."""
    folder = new_folder(spark)
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    last = read_archives(spark, folder).where("last")
    kind = F.when(F.col("record_type") == "revisit", "revisit").otherwise("response")
    return last.select("page_id", "payload_bytes", "payload_digest", kind.alias("record_type"), "refers_to")
