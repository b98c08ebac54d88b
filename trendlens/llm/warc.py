"""Web archives: writing pages as WARC records, and reading archives back.

Each record is a gzip member of its own. Archives are written and read as
streams, so a task holds one record at a time, on any file system that
pyarrow knows (local paths, hdfs://, s3://, gs://).

A payload that another record already holds is not stored again: its record
is a revisit that names the record with the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.sources.storage import new_folder, store_table

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 * 1024 * 1024
READ_BYTES = 1 << 20
WARC_DATE = "1970-01-01T00:00:00Z"  # of pages whose crawl time is not known
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"

RECORD_SCHEMA = "page_id bigint, record_type string, url string, payload_digest string, payload_bytes bigint, " \
                "refers_to bigint, payload binary"


def _member(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": WARC_DATE,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "WARC-Refers-To": f"<{_PAGE}{refers_to}>" if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes (page_id, url, html) as archives in `folder`; returns (path, n_records) per archive.

    Null html is an empty payload. Of pages with equal payloads of
    REVISIT_BYTES or more, the one with the largest page_id holds it; the
    others are revisits. Pages without an id always hold their payload. A
    task that runs again writes new files, and only files of finished tasks
    are in the returned list, which is stored: read that, not the folder.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Only digests are grouped; a digest that many pages share costs a row per task.
    holders = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.join(holders, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") != F.col("holder"), F.col("holder")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
        files.create_dir(base)
        done, out, n, size = [], None, 0, 0
        for batch in batches:
            for page_id, url, body, digest, refers_to in zip(*(c for c in batch.columns)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, n, size = files.open_output_stream(f"{base}/{name}", compression=None), 0, 0
                member = _member(page_id.as_py(), url.as_py(), body.as_py(), digest.as_py(), refers_to.as_py())
                out.write(member)
                n, size = n + 1, size + len(member)
                if size >= archive_bytes:
                    out.close()
                    done, out = [*done, (f"{folder}/{name}", n)], None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", n))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()),
                                          pa.array([d[1] for d in done], pa.int64())], ["path", "n_records"])

    return store_table(rows.mapInArrow(run, "path string, n_records bigint"), "warc-archives")


class _Archive:
    """The decompressed bytes of an archive, read bit by bit, one gzip member after another."""

    def __init__(self, stream):
        self.stream, self.unzip, self.raw, self.ready = stream, zlib.decompressobj(31), b"", bytearray()

    def _more(self) -> bool:
        if self.unzip.eof:
            self.raw, self.unzip = self.unzip.unused_data, zlib.decompressobj(31)
        self.raw = self.raw or self.stream.read(READ_BYTES)
        if not self.raw:
            return False
        self.ready += self.unzip.decompress(self.raw, READ_BYTES)
        if not self.unzip.eof:
            self.raw = self.unzip.unconsumed_tail
        return True

    def line(self) -> bytes | None:
        """The next line without its end, or None after the last."""
        while (end := self.ready.find(b"\r\n")) < 0:
            if not self._more():
                if self.ready:
                    raise ValueError("the archive ends within a header")
                return None
        found = bytes(self.ready[:end])
        del self.ready[:end + 2]
        return found

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self._more():
                raise ValueError("the archive ends within a record")
        found = bytes(self.ready[:n])
        del self.ready[:n]
        return found

    def fields(self) -> dict[str, str]:
        found = {}
        while line := self.line():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found


def _page_id(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number.removeprefix("-").isdigit() else None


def read_records(stream) -> Iterator[dict]:
    """The response and revisit records of one archive, in order; other records are passed over.

    Raises ValueError if a block or payload does not have the digest that
    its record states, or if the archive breaks off.
    """
    archive = _Archive(stream)
    while (version := archive.line()) is not None:
        if not version:
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        head = archive.fields()
        block = archive.take(int(head["content-length"]))
        if archive.take(4) != b"\r\n\r\n":
            raise ValueError(f"record {head.get('warc-record-id')} is longer than it states")
        _verify(head, "warc-block-digest", block)
        if head.get("warc-type") not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")[1:])}
        revisit = head["warc-type"] == "revisit"
        if not revisit:
            _verify(head, "warc-payload-digest", payload)
        digest = head.get("warc-payload-digest", "")
        yield {
            "page_id": _page_id(head.get("warc-record-id")), "record_type": head["warc-type"],
            "url": head.get("warc-target-uri"),
            "payload_digest": base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None,
            "payload_bytes": int(stated.get(b"content-length", len(payload))) if revisit else len(payload),
            "refers_to": _page_id(head.get("warc-refers-to")), "payload": None if revisit else payload,
        }


def _verify(head: dict[str, str], name: str, data: bytes) -> None:
    kind, _, value = head.get(name, "").partition(":")
    if kind == "sha1" and base64.b32encode(hashlib.sha1(data).digest()).decode() != value:
        raise ValueError(f"{name} of record {head.get('warc-record-id')} does not match")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives that column `path` names, with their payloads; see RECORD_SCHEMA.

    An archive is read by one task, as a gzip stream has to be; archives are
    spread over the tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
                rows, size = [], 0
                with files.open_input_stream(name, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(record)
                        size += len(record["payload"] or b"")
                        if size >= 8 * READ_BYTES or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(run, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes the pages as archives, in a new shared folder unless one is given, and reads them back."""
    return read_archives(write_archives(pages, folder or new_folder(pages.sparkSession, "warc")))
