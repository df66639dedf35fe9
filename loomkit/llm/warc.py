"""Web archives in the WARC format, compressed with Zstandard.

An archive starts with a skippable frame that holds the compression dictionary;
each record after it is a frame of its own, so a reader can decode any record
alone.  The dictionary is trained on a bounded sample of pages.

Archives are written by Spark's text sink, which works on every file system
Spark can write to and leaves no partial file behind a lost executor: an archive
is one line in a file of its own, and the "line separator" is an empty skippable
frame, which every Zstandard decoder passes over.  A partition starts a new archive
whenever one is full, so any can be read back in one piece.

Defined results: null html is an empty payload; a null url becomes
``about:blank``; a damaged archive raises ValueError.  Rows that repeat a page each
get a record, and so do rows without an id, which never refer to another.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.training import draw
from loomkit.session import fresh_dir
from loomkit.sources.tables import read_table

# Zstandard frames: magic numbers of a data frame, of the dictionary's skippable
# frame, and an empty skippable frame (all ASCII, as a line separator must be).
FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)

# The dictionary and the pages it is trained on: at most so many, of so many characters.
DICTIONARY_BYTES = 65_536
SAMPLE_PAGES = 400
SAMPLE_CHARACTERS = 20_000

# Compressed records of an archive, about, before the next one is begun.
ARCHIVE_BYTES = 64_000_000

# Payloads below this size are always stored, as a reference would save nothing.
SHORTEST_SHARED = 100

VERSION = b"WARC/1.1"
RECORD_ID = "<urn:page:%s>"
RECORD_SCHEMA = (
    "record_type string, page_id bigint, url string, payload binary, payload_bytes bigint, "
    "payload_digest string, refers_to bigint"
)


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a fixed sample of pages, or nothing when
    they are too few to learn from."""
    usual = pages.where(F.length("html").between(1, SAMPLE_CHARACTERS)).select("page_id", "html")
    sample = draw(usual, "page_id", SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r["html"].encode() for r in sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def payload_digest() -> Column:
    return F.sha2(F.col("html").cast("binary"), 256).alias("digest")


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """``(page_id, digest, refers_to)`` of pages whose payload another page with a
    smaller id has too.  Only ids and digests are shuffled."""
    digests = pages.where(F.octet_length("html") >= SHORTEST_SHARED).select("page_id", payload_digest()).distinct()
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
    return digests.join(first.where("pages > 1"), "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to")


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that keeps
    only the HTTP headers and names the record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID % ("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = RECORD_ID % refers_to
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """First line, fields by lower-case name, and what follows the empty line."""
    head, found, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.split(b"\r\n")
    if not found or not all(b":" in line for line in lines):
        raise ValueError("a header block is damaged")
    return first, {k.strip().lower().decode(): v.strip().decode() for k, v in (x.split(b":", 1) for x in lines)}, rest


def read_record(data: bytes) -> dict:
    """A record as a row of ``RECORD_SCHEMA``; raises ValueError unless its
    version, fields, lengths and payload digest are right."""
    version, fields, rest = _headers(data)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - fields.keys()
    if version != VERSION or missing:
        raise ValueError(f"not a {VERSION.decode()} record, or fields are missing: {sorted(missing)}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block has another length than its header says")
    _, http, payload = _headers(rest[:size])
    digest, stored = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"] == "response"
    if stored and (len(payload) != int(http["content-length"]) or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload has another length or digest than its headers say")
    number = lambda name: fields.get(name, "").removesuffix(">").rpartition(":")[2]
    page = lambda name: int(number(name)) if number(name) else None
    return {
        "record_type": fields["warc-type"],
        "page_id": page("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "payload": payload if stored else None,
        "payload_bytes": int(http["content-length"]),
        "payload_digest": digest,
        "refers_to": page("warc-refers-to"),
    }


def frames(archive: memoryview) -> Iterator[tuple[int, memoryview]]:
    """The frames of an archive, each with its magic number.  A data frame's
    end follows from the sizes of its blocks."""
    at = 0
    while at < len(archive):
        if len(archive) - at < 8:
            raise ValueError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", archive, at)
        if magic in SKIPPABLE_MAGICS:
            end = at + 8 + size
        elif magic == FRAME_MAGIC:
            end, last = at + zstandard.frame_header_size(archive[at : at + 18]), False
            while not last:
                block = int.from_bytes(archive[end : end + 3], "little")
                last, repeated = block & 1, block >> 1 & 3 == 1
                end += 3 + (1 if repeated else block >> 3)
                if end > len(archive):
                    raise ValueError("the archive ends within a frame")
            end += 4 * zstandard.get_frame_parameters(archive[at : at + 18]).has_checksum
        else:
            raise ValueError(f"no Zstandard frame at byte {at}")
        if end > len(archive):
            raise ValueError("the archive ends within a frame")
        yield magic, archive[at:end]
        at = end


def read_archive(archive: bytes) -> Iterator[dict]:
    """The records of one archive."""
    decoder = zstandard.ZstdDecompressor()
    for place, (magic, frame) in enumerate(frames(memoryview(archive))):
        if magic == DICTIONARY_MAGIC and not place:
            content = bytes(frame[8:])
            if content[:4] == struct.pack("<I", FRAME_MAGIC):
                content = decoder.decompress(content)
            decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        elif magic == FRAME_MAGIC:
            try:
                yield read_record(decoder.decompressobj().decompress(frame))
            except zstandard.ZstdError as error:
                raise ValueError(f"frame {place} cannot be decoded") from error


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) as archives into a new ``folder``,
    at least one per partition, each payload once."""
    dictionary = train_dictionary(pages)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options, start = {}, []
        if dictionary:
            options["dict_data"] = zstandard.ZstdCompressionDict(dictionary)
            content = zstandard.ZstdCompressor().compress(dictionary)
            start = [struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content]
        encoder = zstandard.ZstdCompressor(level=3, write_checksum=True, **options)
        archive, size = [], 0
        for batch in batches:
            for page, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                archive.append(encoder.compress(write_record(page, url, (html or "").encode(), refers_to, date)))
                size += len(archive[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(start + archive)], pa.binary())], ["archive"])
                    archive, size = [], 0
        if archive:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(start + archive)], pa.binary())], ["archive"])

    marked = pages.select("page_id", "url", "html", payload_digest())
    records = marked.join(repeated_payloads(pages), ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    lines = records.mapInArrow(compress, "archive binary").select(F.col("archive").cast("string"))
    writer = lines.write.option("lineSep", EMPTY_FRAME.decode()).option("compression", "none")
    writer.option("maxRecordsPerFile", 1).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, as ``RECORD_SCHEMA``."""
    schema = pa.schema(
        [(n, {"bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in map(str.split, RECORD_SCHEMA.split(", "))]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for record in read_archive(content.as_buffer()):
                    held.append(record)
                    size += len(record["payload"] or b"")
                    if size > 16_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    archives = spark.read.format("binaryFile").load(folder).select("content")
    return archives.mapInArrow(decode, RECORD_SCHEMA)


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as web archives and read back, to prove an archive
    complete before the pages themselves are given up."""
    folder = fresh_dir(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
