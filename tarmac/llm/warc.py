"""Writes web pages as WARC archives and reads such archives back.

An archive is a run of gzip members, one for each record. Archives are written
and read through Spark's own file sources, so any file system that Spark
reaches will do, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 32 << 20
_CHUNK = 1 << 16
_RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
            "payload_bytes bigint, payload binary, problem string")
_READ = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                   ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                   ("payload", pa.binary()), ("problem", pa.string())])


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page: str, url: str | None, payload: bytes, refers_to: str | None, digest: str, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', '_', url or f'urn:page:{page}')}", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            f"WARC-Block-Digest: {_sha1(block)}", f"Content-Length: {len(block)}"]
    if refers_to:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def with_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                  min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages with payload, its SHA-1 and, for repeats, the page that keeps it.

    Of pages with equal payloads of at least ``min_bytes``, the largest id
    keeps the payload. Null html is an empty payload. Rows that repeat the
    largest id all keep theirs. Rows without an id are left out.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    page = (pages.where(F.col(page_id).isNotNull())
            .select(F.col(page_id).alias("page"), F.col(url).alias("url"), payload.alias("payload"),
                    F.sha1(payload).alias("digest")))
    kept = (page.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
            .agg(F.max("page").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (page.join(kept, "digest", "left")
            .withColumn("refers_to", F.when(F.col("keeper") != F.col("page"), F.col("keeper"))).drop("keeper"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES,
                   date: dt.datetime | None = None) -> None:
    """Writes the rows of ``with_revisits`` as archives of about
    ``archive_bytes`` each, one file for each archive."""
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = bytearray()
        for batch in batches:
            for page, url, payload, digest, refers_to in zip(*(batch.column(k) for k in range(5))):
                held += record_bytes(page.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), digest.as_py(), stamp)
                if len(held) >= archive_bytes:
                    yield pa.record_batch([pa.array([bytes(held)], pa.binary())], ["archive"])
                    held.clear()
        if held:
            yield pa.record_batch([pa.array([bytes(held)], pa.binary())], ["archive"])

    rows = pages.select(F.col("page").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    # Spark's text writer puts out a string's bytes as they are and a separator after each
    # row; a zero byte after the last member is padding to every gzip reader.
    (rows.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder))


def members(content: bytes) -> Iterator[bytes]:
    """The gzip members of an archive, inflated one after the other."""
    at, size = 0, len(content)
    while at < size:
        if content[at] == 0:
            at += 1
            continue
        inflater, parts = zlib.decompressobj(31), []
        while not inflater.eof:
            piece = content[at:at + _CHUNK]
            if not piece:
                raise EOFError("the archive ends inside a record")
            parts.append(inflater.decompress(piece))
            at += len(piece) - len(inflater.unused_data)
        yield b"".join(parts)


def parse_record(member: bytes) -> dict:
    """Fields of one record; ``problem`` names what does not hold."""
    head, _, rest = member.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    name = lambda key: m[1] if (m := re.fullmatch(r"<urn:page:(.*)>", fields.get(key, ""))) else None
    size = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else -1
    block = rest[:max(size, 0)]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    problem = ("version" if not lines[0].startswith("WARC/") else "length" if size < 0 or rest[size:] != b"\r\n\r\n"
               else "block digest" if fields.get("warc-block-digest") != _sha1(block)
               else "payload digest" if kind == "response" and digest != _sha1(payload) else None)
    try:
        plain = base64.b32decode(digest.removeprefix("sha1:")).hex()
    except ValueError:
        plain, problem = None, problem or "payload digest"
    return {"record_id": name("warc-record-id"), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
            "refers_to": name("warc-refers-to"), "payload_digest": plain,
            "payload_bytes": int(length[1]) if length else len(payload),
            "payload": payload if kind == "response" else None, "problem": problem}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in ``folder``, read in sequence within each.

    A record whose framing or digest does not hold has its ``problem`` named;
    an archive that ends inside a record or cannot be inflated gives one last
    row with that problem and no id.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                try:
                    for member in members(content.as_py()):
                        rows.append(parse_record(member))
                        held += len(member)
                        if held > ARCHIVE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _READ)
                            rows, held = [], 0
                except (zlib.error, EOFError) as error:
                    rows.append({"problem": f"archive: {error}"})
                yield pa.RecordBatch.from_pylist(rows, _READ)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, _RECORDS)
