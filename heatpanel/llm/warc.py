"""Web archives written from page rows and read back as a table of chunks.

Archives are WARC 1.1 files with one gzip member per record.  Reading yields
rows of (record, chunk number) that hold at most one chunk of payload each, with
the length and SHA-1 digest of the payload so far, so that no task ever holds a
whole record however large it is.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ..session import scratch_path
from .tables import read_table, stored

CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 30
REVISIT_FROM = 1000
MANIFEST = "archive string, records bigint, bytes bigint"
CHUNKS = {"record_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "record_uri": pa.string(),
          "refers_to_uri": pa.string(), "chunk": pa.int64(), "data": pa.binary(), "payload_bytes": pa.int64(),
          "payload_digest": pa.string(), "last": pa.bool_()}
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file that all executors share."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def with_revisits(pages: DataFrame, from_bytes: int = REVISIT_FROM) -> DataFrame:
    """``pages`` (record_id, url, payload) with payload_digest and refers_to.

    Of the records with equal payloads of at least ``from_bytes`` bytes the one
    with the largest record_id is kept in full, and the others refer to it.
    Rows without an id are always kept in full.  Columns of these names are replaced.
    """
    digested = pages.drop("payload_digest", "refers_to").withColumn("payload_digest", F.sha1("payload"))
    ids = digested.where(F.octet_length("payload") >= from_bytes).select("record_id", "payload_digest")
    kept = ids.groupBy("payload_digest").agg(F.max("record_id").alias("refers_to"))
    revisits = ids.join(kept, "payload_digest").where("record_id < refers_to").distinct()
    return digested.join(revisits, ["record_id", "payload_digest"], "left")


def _urn(record_id: int | None) -> str:
    return f"<urn:page:{'' if record_id is None else record_id}>"


def _record(row: dict, date: str) -> Iterator[bytes]:
    """One record as pieces of bytes; a revisit holds the HTTP head alone."""
    revisit = row["refers_to"] is not None
    payload = b"" if revisit else row["payload"]
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(row["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((row["url"] or "").split()),
        "WARC-Payload-Digest": "sha1:" + row["payload_digest"],
        "WARC-Payload-Length": len(row["payload"]),
    }
    if revisit:
        head |= {"WARC-Refers-To": _urn(row["refers_to"]),
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(HTTP_HEAD) + len(payload)}
    yield ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + HTTP_HEAD
    for at in range(0, len(payload), CHUNK):
        yield payload[at:at + CHUNK]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write the rows of ``with_revisits`` as archives in ``folder``; returns the stored list of archives.

    Every task attempt writes files of its own name, and only those of the
    attempt that succeeded are listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        out, name, records = None, "", 0

        def closed():
            size = out.tell()
            out.close()
            return pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records], "bytes": [size]})

        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in batch.schema.names}  # one payload at a time
                if out is None:
                    name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(level=1, wbits=31)
                for piece in _record(row, date):
                    out.write(packer.compress(piece))
                out.write(packer.flush())
                records += 1
                if out.tell() >= archive_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    rows = pages.select("record_id", "url", "payload", "payload_digest", "refers_to")
    return stored(rows.mapInArrow(write, MANIFEST), "archives")


def read_records(stream) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Headers and payload pieces of every record of an uncompressed archive stream.

    The pieces of a record must be used up before the next record is asked for.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while field := stream.readline().strip():
            key, _, value = field.decode().partition(":")
            head[key.strip().lower()] = value.strip()
        left = int(head["content-length"])
        if head.get("content-type", "").startswith("application/http"):
            while left:
                line = stream.readline()
                left -= len(line)
                if not line.strip():
                    break

        def payload(left=left):
            while left:
                piece = stream.read(min(CHUNK, left))
                if not piece:
                    raise EOFError("the archive ends within a record")
                left -= len(piece)
                yield piece

        yield head, payload()


def _page(uri: str | None) -> int | None:
    """The page that an id of :func:`write_archives` stands for; none for the ids of other writers."""
    number = re.fullmatch(r"urn:page:(-?\d+)", uri or "")
    return int(number[1]) if number else None


def _ahead(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, bool]]:
    """Each piece, and whether it is the last; one empty piece if there is none."""
    piece = next(pieces, b"")
    for after in pieces:
        yield piece, False
        piece = after
    yield piece, True


def read_chunks(archives: DataFrame) -> DataFrame:
    """The payloads of ``archives`` (archive) as rows of one chunk each, numbered from 0.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with the
    chunk; in the row marked ``last`` they are those of the whole payload.  A
    revisit and an empty payload give one row without data; a revisit's length
    and digest are those it states, if any.  Archives of other writers are read
    too: their record ids stand in ``record_uri``, and ``record_id`` is null.
    """

    def read(batches):
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                store, path = open_store(archive)
                with store.open_input_stream(path, compression=None) as raw, \
                        io.BufferedReader(gzip.GzipFile(fileobj=raw), CHUNK) as stream:
                    yield from _batches(read_records(stream))

    n = archives.count()
    return archives.select("archive").repartition(max(1, n)).mapInArrow(read, from_arrow_schema(pa.schema(CHUNKS)))


def _batches(records) -> Iterator[pa.RecordBatch]:
    """Chunk rows in batches that hold little more than one chunk of data."""
    rows, held = [], 0

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), CHUNKS.values())], list(CHUNKS))

    for head, pieces in records:
        uri, refers_to = (head[k].strip("<>") if k in head else None for k in ("warc-record-id", "warc-refers-to"))
        own = _page(uri), head["warc-type"], _page(refers_to), uri, refers_to
        if head["warc-type"] == "revisit":
            for _ in pieces:
                pass
            size, digest = head.get("warc-payload-length"), head.get("warc-payload-digest")
            rows.append((*own, 0, None, size and int(size), digest and digest.removeprefix("sha1:"), True))
            continue
        digest, size = hashlib.sha1(), 0
        for number, (piece, last) in enumerate(_ahead(pieces)):
            digest.update(piece)
            size += len(piece)
            held += len(piece)
            rows.append((*own, number, piece or None, size, digest.hexdigest(), last))
            if held >= CHUNK:
                yield batch()
                rows, held = [], 0
    if rows:
        yield batch()


def archive_pages(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write all pages to archives and list, from the archives, what each record holds."""
    pages = read_table(spark, base_dir, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    archives = write_archives(with_revisits(pages), folder or scratch_path(spark, "warc"))
    return read_chunks(archives).where("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
