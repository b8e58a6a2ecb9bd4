"""WARC archives of web pages with a two-level index of their captures.

Each page becomes one record, compressed on its own, so that it can be read
alone.  Of pages with equal payloads one is stored as a response; the others
are revisit records that refer to it.

The index lists the captures sorted by their keys: the URL with its host
reversed, so that a site's pages stand together, then the page and its digest.
Its lines lie in compressed blocks.  Each index file ends with a directory of
its blocks, and one row for each file tells its first key.  A lookup searches
the files, then the directory, then reads one block and the record itself.

Archives and index lie in one folder that all executors can write to.  A
repeated task writes a file of its own name, and only files of successful tasks
are listed, so lost executors leave at most unused files.

Null payloads are empty, and a null URL has the key ``-``.  Rows that are equal
in URL, page and payload are looked up as one capture.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import Workspace
from viewpulse.sources.tables import read_table

#: Smaller payloads are always stored: a reference would save nothing.
LEAST_REVISIT_BYTES = 1_000
BLOCK_LINES = 1_000
_DATE = "1970-01-01T00:00:00Z"


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query``: host reversed and in lower case, no scheme, user, port or fragment."""
    plain = F.regexp_replace(url, "#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?([^/:?]*)", 1))
    rest = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    key = F.when(host == "", plain).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest))
    return F.coalesce(F.regexp_replace(key, r"\s", "%20"), F.lit("-"))


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it."""
    return (fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)) if uri.startswith("file:") else fs.FileSystem.from_uri(uri)


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _uri(url: str | None) -> str:
    return re.sub(r"\s", "%20", url or "")


def _record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the length of its payload in the HTTP header."""
    payload, revisit = page["payload"], page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {_uri(page['url'])}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Page: {page['page_id']}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To-Target-URI: {_uri(page['refers_to_url'])}", f"WARC-Refers-To-Date: {date}", f"X-Refers-To-Page: {page['refers_to']}"]
    body = http if revisit else http + payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Type, payload, page and digest of one record; the payload of a revisit is None."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return {"record_type": fields["WARC-Type"], "payload": None if revisit else payload, "payload_bytes": length, "digest": digest, "refers_to": int(fields["X-Refers-To-Page"]) if revisit else None}


def _write_archives(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _located(folder)
        name, at, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                keys, places = [], []
                for page in batch.to_pylist():
                    out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                    record = _gzip(_record(page, date))
                    out.write(record)
                    keys.append(page["key"])
                    places.append(json.dumps([name, at, len(record)]))
                    at += len(record)
                yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.string()), "place": pa.array(places, pa.string())})
        finally:
            if out:
                out.close()

    return run


def _write_index(folder: str, block_lines: int):
    """Writes sorted captures as one index file: compressed blocks, then their directory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _located(folder)
        name, at, out = f"captures-{uuid.uuid4().hex}.idx.gz", 0, None
        directory: list[list] = []
        lines: list[str] = []

        def flush() -> None:
            nonlocal at, out
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            block = _gzip("\n".join(lines).encode())
            out.write(block)
            directory.append([lines[0].partition(" ")[0], at, len(block)])
            at += len(block)
            lines.clear()

        for batch in batches:
            for key, place in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                lines.append(f"{key} {place}")
                if len(lines) == block_lines:
                    flush()
        if lines:
            flush()
        if out:
            block = _gzip(json.dumps(directory).encode())
            out.write(block)
            out.close()
            yield pa.RecordBatch.from_pydict({"first": [directory[0][0]], "file": [name], "at": pa.array([at], pa.int64()), "size": pa.array([len(block)], pa.int64())})

    return run


class CaptureReader:
    """Finds captures by key with two binary searches and two range reads."""

    def __init__(self, folder: str, files: list[tuple[str, str, int, int]]):
        self.store, self.path = _located(folder)
        self.files = files
        self.firsts = [first.encode() for first, *_ in files]
        self._open = lru_cache(maxsize=64)(lambda name: self.store.open_input_file(f"{self.path}/{name}"))
        self._directory = lru_cache(maxsize=4)(self._read_directory)
        self._block = lru_cache(maxsize=4)(self._read_block)

    def read(self, name: str, at: int, size: int) -> bytes:
        file = self._open(name)
        file.seek(at)
        return zlib.decompress(file.read(size), 31)

    def _read_directory(self, number: int) -> tuple[list[bytes], list[list]]:
        _, name, at, size = self.files[number]
        blocks = json.loads(self.read(name, at, size))
        return [block[0].encode() for block in blocks], blocks

    def _read_block(self, name: str, at: int, size: int) -> dict[str, str]:
        return dict(line.split(" ", 1) for line in self.read(name, at, size).decode().split("\n"))

    def place(self, key: str) -> tuple[str, int, int] | None:
        """File, offset and size of the record with ``key``."""
        number = bisect_right(self.firsts, key.encode()) - 1
        if number < 0:
            return None
        firsts, blocks = self._directory(number)
        _, at, size = blocks[bisect_right(firsts, key.encode()) - 1]
        found = self._block(self.files[number][1], at, size).get(key)
        return tuple(json.loads(found)) if found else None


_CAPTURE = "page_id long, found boolean, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"


def _look_up(folder: str, shared):
    types = [("page_id", pa.int64()), ("found", pa.bool_()), ("record_type", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = CaptureReader(folder, shared.value)
        for batch in batches:
            wanted = [(reader.place(key), page) for key, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            wanted.sort(key=lambda w: w[0] or ("",))  # records in the order in which they lie in the files
            for i in range(0, len(wanted), 1_000):
                rows = []
                for place, page in wanted[i:i + 1_000]:
                    record = parse_record(reader.read(*place)) if place else {}
                    digest = record.pop("digest", None)
                    if record.get("payload") is not None:
                        digest = hashlib.sha1(record["payload"]).hexdigest()
                    rows.append(record | {"page_id": page, "found": bool(place), "payload_digest": digest})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(types))

    return run


class Archive:
    """Archives and index of one table of pages, written to ``folder``."""

    def __init__(self, folder: str, files: DataFrame):
        self.folder = folder
        #: One row for each index file; there are as many as the sort had partitions.
        self.files = sorted((tuple(r) for r in files.select("first", "file", "at", "size").collect()), key=lambda f: f[0].encode())

    def look_up(self, wanted: DataFrame) -> DataFrame:
        """The captures of ``wanted (key, page_id)``; the key is that of :func:`capture_key`."""
        shared = wanted.sparkSession.sparkContext.broadcast(self.files)
        near = wanted.select("key", "page_id").repartitionByRange("key").sortWithinPartitions("key")
        return near.mapInArrow(_look_up(self.folder, shared), _CAPTURE)


def _payload() -> Column:
    return F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))


def capture_key() -> Column:
    """What identifies the capture of a row of pages: URL, page and payload."""
    return F.concat_ws("|", url_key(F.col("url")), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.sha1(_payload()))


def write_archive(pages: DataFrame, work: Workspace, date: str = _DATE, block_lines: int = BLOCK_LINES) -> Archive:
    """Writes ``pages (page_id, url, html)`` and the index of their captures."""
    folder = f"{work.path}/archive"
    store, path = _located(folder)
    store.create_dir(path, recursive=True)
    digest = F.sha1(_payload()).alias("digest")
    known = work.save(pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", "url", digest), "digests")
    latest = known.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("latest"), F.count("*").alias("n")).where("n > 1")
    originals = work.save(latest.select("digest", F.col("latest.page_id").alias("refers_to"), F.col("latest.url").alias("refers_to_url")), "originals")
    revisits = known.drop("url").join(originals, "digest").where("page_id <> refers_to").distinct().withColumnsRenamed({"page_id": "_page", "digest": "_digest"})
    rows = pages.select("page_id", "url", capture_key().alias("key"), digest, _payload().alias("payload"))
    marked = rows.join(revisits, (F.col("page_id") == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left").drop("_page", "_digest")
    captures = work.save(marked.mapInArrow(_write_archives(folder, date), "key string, place string"), "captures")
    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    return Archive(folder, work.save(ordered.mapInArrow(_write_index(folder, block_lines), "first string, file string, at long, size long"), "index_files"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, then reads each one back through the index."""
    pages = read_table(spark, tables_dir, "pages").select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    archive = write_archive(pages, Workspace(spark, "archived_pages"))
    found = archive.look_up(pages.select(capture_key().alias("key"), "page_id"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
