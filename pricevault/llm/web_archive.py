"""Web archives (WARC) compressed with Zstandard: one frame per record, with a shared dictionary.

An archive begins with a skippable frame that holds the dictionary; every record is a frame of its own, so a
reader can start at any record. Payloads stored before are written as revisit records that point to the
first one. Spark's own writers and readers move the bytes, so archives may lie in any store that Spark knows.
Its text writer ends each row with a separator. Here that is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm import arrays
from pricevault.llm.frames import NO_ID, id_or_last, id_or_null
from pricevault.sources.tables import read_table, work_dir

SKIPPABLE = 0x184D2A50
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", SKIPPABLE, 0)
SAMPLE_BYTES = 1 << 20
DICTIONARY_BYTES = 16 << 10
FEED_BYTES = 64 << 10


def make_dictionary(payloads: list[bytes]) -> bytes:
    """A compression dictionary from the first pages of an archive; empty if they are too few or too alike."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def format_record(page: dict) -> bytes:
    """A response record with the payload, or a revisit record that names the response's page."""
    payload, first = page["payload"], page["refers_to"]
    body = b"" if first is not None else payload
    uri = "".join(c if c.isprintable() else "%{:02X}".format(ord(c)) for c in page["url"] or "about:blank")
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Payload-Length": str(len(payload)),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(body)),
    }
    if first is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers and payload of one record; raises ValueError if version, lengths or digest don't hold."""
    head, split, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if lines[0] not in ("WARC/1.0", "WARC/1.1") or not split:
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    length = int(headers["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['WARC-Record-ID']}: {len(rest) - 4} bytes, {length} announced")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if headers["WARC-Type"] == "response" and (hashlib.sha256(rest[:length]).hexdigest() != digest or length != int(headers["WARC-Payload-Length"])):
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload doesn't match its digest or length")
    page = lambda name: int(headers[name][len("<urn:page:") : -1]) if name in headers else None
    return {
        "page_id": page("WARC-Record-ID"), "url": headers["WARC-Target-URI"], "payload": rest[:length] if headers["WARC-Type"] == "response" else None,
        "payload_bytes": int(headers["WARC-Payload-Length"]), "payload_digest": digest, "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To"),
    }


def frames(archive: bytes) -> Iterator[bytes]:
    """The content of every data frame, with the dictionary from the leading skippable frame if there is one."""
    view, at = memoryview(archive), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if magic & 0xFFFFFFF0 == SKIPPABLE:
            if magic == DICTIONARY_FRAME and at == 0 and size:
                stored = bytes(view[8 : 8 + size])
                if stored[:4] == zstandard.FRAME_HEADER:  # dictionaries may be compressed themselves
                    stored = decompressor.decompress(stored)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stored))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(view[at : at + FEED_BYTES]))
            at = min(at + FEED_BYTES, len(view)) - len(frame.unused_data)
        yield b"".join(parts)


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The dictionary frame, then a frame for each page. A task writes one archive."""
    pages = (p for b in batches for part in arrays.slices(b, "payload") for p in part.to_pylist())
    sample, size = [], 0
    for page in pages:
        sample.append(page)
        size += len(page["payload"])
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return
    dictionary = make_dictionary([p["payload"] for p in sample if p["payload"]])
    yield pa.RecordBatch.from_pydict({"frame": pa.array([struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary], pa.binary())})
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=True, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    for page in chain(sample, pages):
        yield pa.RecordBatch.from_pydict({"frame": pa.array([compressor.compress(format_record(page))], pa.binary())})


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100) -> None:
    """Write a record for each row of (``page_id``, ``url``, ``html``) into archives under ``path``.

    Null html is an empty payload. Of equal payloads of ``least_bytes`` or more the smallest page id is the
    response and all others revisit it. Rows that repeat this id are responses, too. A null id is the largest.
    Each partition of the shuffle by payload becomes one archive.
    """
    rows = pages.select(id_or_last("page_id").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    long_rows = rows.filter(F.octet_length("payload") >= least_bytes)
    shared = long_rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = rows.join(shared, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))
    packed = rows.drop("first").mapInArrow(_compress, "frame binary")
    packed.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode("latin-1")).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``; ``payload`` is null for revisits."""
    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in frames(archive.as_py()):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > arrays.SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    records = files.mapInArrow(run, schema)
    return records.withColumns({"page_id": id_or_null("page_id"), "refers_to": F.when(F.col("refers_to") != NO_ID, F.col("refers_to"))})


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each record says about its payload."""
    path = work_dir(spark, "web-archive")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
