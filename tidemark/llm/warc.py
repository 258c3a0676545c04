"""Web archives: writing WARC files and reading them back in splits."""

from __future__ import annotations

import base64
import hashlib
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_folder

SPLIT_BYTES = 16 << 20
MAGIC = b"\x1f\x8b\x08"
#: Printable characters that a URI keeps; others, line ends above all, are escaped.
URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"
DATE = "2026-01-01T00:00:00Z"

FILES = "path string, size long"
RECORDS = "headers map<string,string>, payload binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it. Spark's name for
    S3 folders, ``s3a``, is understood too."""
    path = re.sub("^s3[an]:", "s3:", path)
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def archive_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member holding a ``response``, or a ``revisit`` of the page
    ``refers_to`` that leaves the payload out."""
    uri = urllib.parse.quote(url or f"urn:page:{page_id}", safe=URI_CHARACTERS)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``, ``refers_to``) as WARC
    files, one per task, and return their paths and sizes.

    A task writes under a name of its own and reports it at the end, so a
    file left by a lost or repeated task is never listed. Evaluate the result
    once, for instance by writing it down.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        size = 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                    page_id, url, html, refers_to = (x.as_py() for x in row)
                    size += out.write(archive_record(page_id, url, (html or "").encode(), refers_to))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, FILES)


def member(stream, start: int, whole: bool = True) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``start`` and its end, or None if no
    WARC record begins there. With ``whole`` false, only its beginning is read."""
    stream.seek(start)
    unpacker, parts, read = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof:
            packed = stream.read(1 << 16 if whole else 1 << 10)
            if not packed:
                return None
            read += len(packed)
            parts.append(unpacker.decompress(packed))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                return None
            if not whole:
                break
    except zlib.error:
        return None
    return b"".join(parts), start + read - len(unpacker.unused_data)


def first_member(stream, start: int, end: int) -> int | None:
    """Where the first record that starts in ``[start, end)`` begins. The magic
    bytes also occur by chance inside packed data, so each place that shows
    them is tried by unpacking a record's first header line there."""
    at, kept = start, b""
    while at < end + len(MAGIC) - 1:
        stream.seek(at)
        chunk = kept + stream.read(min(1 << 20, end + len(MAGIC) - 1 - at))
        if len(chunk) == len(kept):
            return None
        base, found = at - len(kept), chunk.find(MAGIC)
        while found >= 0:
            if member(stream, base + found, whole=False):
                return base + found
            found = chunk.find(MAGIC, found + 1)
        at = base + len(chunk)
        kept = chunk[1 - len(MAGIC) :]
    return None


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers and the payload of its HTTP message. Records of another
    kind, such as conversions to plain text, are payload throughout."""
    head, _, rest = content.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http = headers.get("Content-Type", "").startswith("application/http")
    return headers, block.partition(b"\r\n\r\n")[2] if http else block


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the WARC ``files`` (``path``, ``size``): its ``headers``
    and ``payload``.

    A file is read by as many tasks as it has splits. A task finds the first
    record that starts in its byte range and reads on, past the range's end if
    need be, until a record starts outside. Files may hold any number of
    records, none included. A damaged record stops the job with an error that
    names its place, so no record after it goes missing unnoticed.
    """
    spark = files.sparkSession
    starts = F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes))
    splits = files.select("path", F.explode(starts).alias("start")).repartition(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1), "path", "start"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, inner = open_store(path)
                with store.open_input_file(inner) as stream:
                    size, rows, held = stream.size(), [], 0
                    at = first_member(stream, start, start + split_bytes) if start else 0
                    while at is not None and at < size:
                        # The next split looks for its first record, so this one makes sure that it begins here.
                        inside = at < start + split_bytes
                        if not (found := member(stream, at, whole=inside)):
                            raise ValueError(f"{path} has a damaged record at byte {at}")
                        if not inside:
                            break
                        content, at = found
                        headers, payload = parse_record(content)
                        rows.append({"headers": list(headers.items()), "payload": payload})
                        held += len(payload)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.mapInArrow(read, RECORDS)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the largest ``page_id`` with the same payload, or null
    on that page itself. Null and empty payloads are equal to each other."""
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.withColumn("_payload", F.sha2(payload, 256))
    newest = keyed.groupBy("_payload").agg(F.max("page_id").alias("_newest"))
    return (
        keyed.join(newest, "_payload")
        .withColumn("refers_to", F.when(F.col("_newest") != F.col("page_id"), F.col("_newest")))
        .drop("_payload", "_newest")
    )


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, equal payloads once, and list what the archives hold."""
    folder = fresh_folder(spark, "warc")
    write_archives(mark_revisits(spark.read.parquet(f"{root}/pages.parquet")), folder).write.parquet(f"{folder}/files")
    records = read_archives(spark.read.parquet(f"{folder}/files"))
    header = lambda name: F.col("headers")[name]
    page = lambda name: F.regexp_extract(header(name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    response = header("WARC-Type") == "response"
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(header("WARC-Payload-Length")).cast("long").alias("payload_bytes"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )
