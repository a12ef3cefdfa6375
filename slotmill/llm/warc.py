"""Writing web pages to WARC archives and reading archives in splits.

Each record is a gzip member of its own. A reading task gets a byte range of a
file, looks for gzip magic in it, checks a candidate by decoding its first bytes
as a WARC header, and owns the records that start inside its range.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 16 << 20

#: Splits are read by one task each, up to this many tasks.
MAX_READERS = 20_000
READ_BYTES = 1 << 20

RECORD = "id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_ARROW = pa.schema([("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _one_line(value: str | None) -> str:
    return " ".join((value or "").split())


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member. A revisit keeps the response's HTTP header, with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{_one_line(page_id)}>",
             f"WARC-Target-URI: {_one_line(url)}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page to archives in ``folder`` (a path or URI all executors share); returns the files' paths and sizes.

    Of pages with equal payloads that with the largest id is written in full and the
    others revisit it; pages with equal largest ids are all written in full. Null
    pages are empty. Every attempt writes a file of its own, and only files of
    attempts that succeeded are returned, so a lost executor leaves no double records.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = rows.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(F.col("page_id").eqNullSafe(F.col("first_id")) | F.col("first_id").isNull(), None).otherwise(F.col("first_id").cast("string"))
    rows = rows.join(shared, "digest", "left").select(F.col("page_id").cast("string"), "url", "html", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")
        store.create_dir(root, recursive=True)
        name, out, size = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            for i in range(batch.num_rows):
                page, address, text, refers_to = (c[i].as_py() for c in batch.columns)
                size += out.write(record(page, address, text.encode(), refers_to))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "length": [size]})

    return rows.mapInArrow(write, "path string, length long")


class _Range:
    """Buffered bytes of a file from an offset on."""

    def __init__(self, file, start: int):
        file.seek(start)
        self._file, self.at, self.data = file, start, b""

    def more(self) -> bool:
        new = self._file.read(READ_BYTES)
        self.data += new
        return bool(new)

    def skip(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _starts_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data[:4096], 16).startswith(b"WARC/")
    except zlib.error:
        return False


def read_members(file, start: int, end: int) -> Iterator[bytes]:
    """The unpacked records whose gzip members start from ``start`` to before ``end``."""
    source = _Range(file, start)
    while source.at < end:
        while len(source.data) < 4096 and source.more():
            pass
        place = source.data.find(MAGIC)
        if place < 0:
            source.skip(max(len(source.data) - 2, 0))
            if not source.more():
                return
            continue
        source.skip(place)
        while len(source.data) < 4096 and source.more():
            pass
        if source.at >= end:
            return
        if not _starts_record(source.data):
            source.skip(1)
            continue
        member, parts = zlib.decompressobj(31), []
        while True:
            parts.append(member.decompress(source.data))
            if member.eof:
                source.skip(len(source.data) - len(member.unused_data))
                break
            source.skip(len(source.data))
            if not source.more():
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]

    def page(name: str) -> str | None:
        return fields[name].removeprefix("<urn:page:").removesuffix(">") or None if name in fields else None

    revisit = fields["warc-type"] == "revisit"
    return {"id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else sha1_base32(payload),
            "payload_bytes": int(sizes[0]) if revisit and sizes else len(payload), "payload": None if revisit else payload}


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row per record of the archives in ``files`` (``path``, ``length``), with the columns of RECORD."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    splits = files.select("path", starts.alias("start"))
    # Given a number, Spark keeps that many tasks, where it would merge rows as small as these into one.
    splits = splits.repartition(max(min(splits.count(), MAX_READERS), 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(split["path"] if ":/" in split["path"] else f"file://{split['path']}")
                rows, size = [], 0
                with store.open_input_file(path) as file:
                    for data in read_members(file, split["start"], split["start"] + split_bytes):
                        rows.append(parse_record(data))
                        size += len(data)
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _ARROW)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return splits.mapInArrow(read, RECORD)


def archive_and_read(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages to archives in ``folder`` and read them back.

    The list of files is stored beside them, so that later steps never write again.
    """
    write_archives(pages, f"{folder}/archives").write.parquet(f"{folder}/files")
    return read_archives(spark.read.parquet(f"{folder}/files"))
