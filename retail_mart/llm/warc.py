"""WARC archives of web pages with a two-level capture index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_right
from collections import OrderedDict
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.common import cut, shared_uri, stored, table
from retail_mart.session import new_run_folder

#: Payloads below this many bytes are stored in full each time.
REVISIT_BYTES = 0
#: Captures in one compressed block of the index.
BLOCK_LINES = 512
#: Records that one task reads back, about.
TASK_RECORDS = 5_000
CAPTURE_DATE = "1970-01-01T00:00:00Z"
OPEN_FILES = 64
END = b"\r\n\r\n"


def url_key(url: str | None) -> str:
    """Sort key that puts the pages of a host and its subdomains together: reversed host, then the rest.

    A null address has the key "-"; one that can't be split is its own key.
    """
    if url is None:
        return "-"
    address = quote(url.strip().lower(), safe="%/:=&?~#+!$,;'@()*[]")
    try:
        parts = urlsplit(address)
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return address
    rest = f"{parts.path or '/'}{'?' + parts.query if parts.query else ''}"
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))}{port}){rest}" if host else address


def page_name(page_id: int) -> bytes:
    """A page's record id."""
    return b"<urn:page:%d>" % page_id


def record(page_id: int, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One gzipped WARC record; with `original`, a revisit that keeps only the response's head."""
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + END
    block = head if original is not None else head + payload
    lines = [b"WARC/1.1", b"WARC-Type: " + (b"revisit" if original is not None else b"response"), b"WARC-Record-ID: " + page_name(page_id),
             b"WARC-Date: " + CAPTURE_DATE.encode(), b"WARC-Payload-Digest: sha1:" + digest]
    if url is not None:
        lines.append(b"WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]").encode())
    if original is not None:
        lines += [b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", b"WARC-Refers-To: " + page_name(original)]
    lines += [b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    return gzip.compress(b"\r\n".join(lines) + END + block + END, 3, mtime=0)


def read_record(data: bytes) -> dict:
    """What one gzipped record holds; the digest of a stored payload is computed from its bytes."""
    head, _, rest = gzip.decompress(data).partition(END)
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, _, payload = rest[:int(fields[b"Content-Length"])].partition(END)
    kind = fields[b"WARC-Type"].decode()
    number = lambda name: int(re.search(rb"\d+", fields[name])[0])
    stored_digest = fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:").decode()
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if kind == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (digest, len(payload)) != (stored_digest, size):
            raise ValueError(f"record of page {number(b'WARC-Record-ID')} is damaged")
    return {"page_id": number(b"WARC-Record-ID"), "payload_bytes": size, "payload_digest": stored_digest, "record_type": kind,
            "refers_to": number(b"WARC-Refers-To") if kind == "revisit" else None}


class Files:
    """Range reads from shared files, some of which stay open."""

    def __init__(self) -> None:
        self.open: OrderedDict[str, pa.NativeFile] = OrderedDict()

    def read(self, uri: str, offset: int, length: int) -> bytes:
        if uri not in self.open:
            if len(self.open) >= OPEN_FILES:
                self.open.popitem(last=False)[1].close()
            system, path = fs.FileSystem.from_uri(uri)
            self.open[uri] = system.open_input_file(path)
        self.open.move_to_end(uri)
        return self.open[uri].read_at(length, offset)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write one archive per task under `folder`; rows out: where each page's record lies.

    Of pages with equal payloads of at least `revisit_bytes` bytes, the one with the
    largest page_id is stored and the others refer to it. A null html is an empty payload.
    """
    payloads = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    keyed = payloads.withColumn("digest", F.sha2("payload", 256))
    latest = cut(keyed.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    joined = keyed.join(latest, "digest", "left").withColumn(
        "original", F.when((F.length("payload") >= revisit_bytes) & (F.col("original") != F.col("page_id")), F.col("original")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, offset, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None  # a repeated task writes a file of its own
        for batch in batches:
            if out is None:
                system, path = fs.FileSystem.from_uri(uri)
                system.create_dir(path.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(path, compression=None)
            rows = []
            for page in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "original"))):
                data = record(*page)
                out.write(data)
                rows.append((url_key(page[1]), page[0], uri, offset, len(data)))
                offset += len(data)
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    return joined.select("page_id", "url", "payload", "original").mapInArrow(run, "key string, page_id long, file string, offset long, length long")


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Sort captures by key into compressed blocks; rows out, one for each index file: its first capture and its directory.

    Each file ends with the sparse directory of its blocks: first key and page, offset and length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, offset, lines, directory, out = f"{folder}/{uuid.uuid4().hex}.idx", 0, [], [], None

        def flush() -> int:
            data = gzip.compress("\n".join("\t".join(map(str, line)) for line in lines).encode(), 3, mtime=0)
            directory.append((*lines[0][:2], offset, len(data)))
            out.write(data)
            lines.clear()
            return offset + len(data)

        for batch in batches:
            for line in zip(*(batch[c].to_pylist() for c in ("key", "page_id", "file", "offset", "length"))):
                if out is None:
                    system, path = fs.FileSystem.from_uri(uri)
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path, compression=None)
                lines.append(line)
                if len(lines) == block_lines:
                    offset = flush()
        if lines:
            offset = flush()
        if out is not None:
            data = gzip.compress("\n".join("\t".join(map(str, entry)) for entry in directory).encode(), 3, mtime=0)
            out.write(data)
            out.close()
            yield pa.record_batch({"key": [directory[0][0]], "page_id": [directory[0][1]], "file": [uri], "offset": [offset], "length": [len(data)]})

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return ordered.mapInArrow(run, "key string, page_id long, file string, offset long, length long")


class CaptureIndex:
    """Finds a page's record: binary search over the files, then their blocks, then one block's captures."""

    def __init__(self, index_files: list[tuple]) -> None:
        self.index_files = sorted(index_files)
        self.files = Files()
        self.kept: OrderedDict[tuple, list] = OrderedDict()

    def lines(self, uri: str, offset: int, length: int) -> list[tuple]:
        """The rows of a directory or block, sorted as stored."""
        place = (uri, offset)
        if place not in self.kept:
            if len(self.kept) >= OPEN_FILES:
                self.kept.popitem(last=False)
            rows = [line.split("\t") for line in gzip.decompress(self.files.read(uri, offset, length)).decode().split("\n")]
            self.kept[place] = [(row[0], int(row[1]), *row[2:]) for row in rows]
        self.kept.move_to_end(place)
        return self.kept[place]

    def find(self, key: str, page_id: int) -> tuple[str, int, int] | None:
        """File, offset and length of the record, or None if there was no such capture."""
        last = lambda rows: rows[at - 1] if (at := bisect_right(rows, (key, page_id, chr(0x10FFFF)))) else None
        if not (file := last(self.index_files)) or not (block := last(self.lines(*file[2:]))):
            return None
        entry = last(self.lines(file[2], int(block[2]), int(block[3])))
        return (entry[2], int(entry[3]), int(entry[4])) if entry and entry[:2] == (key, page_id) else None


def find_records(wanted: DataFrame, index_files: list[tuple]) -> DataFrame:
    """Look up pages (page_id, url) in the index; rows out: (file, offset, length), without pages that were never captured.

    Pages are looked up in the order of the index, so that a task reads each of its blocks once.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"key": pa.array(map(url_key, batch["url"].to_pylist()), pa.string()), "page_id": batch["page_id"]})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(index_files)
        for batch in batches:
            places = [index.find(*page) for page in zip(batch["key"].to_pylist(), batch["page_id"].to_pylist())]
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "offset", "length"), place)) for place in places if place], PLACE)

    keyed = wanted.select(F.col("page_id").cast("long").alias("page_id"), "url").mapInArrow(keys, "key string, page_id long")
    return (keyed.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
            .mapInArrow(find, "file string, offset long, length long"))


def read_pages(wanted: DataFrame, index_files: list[tuple]) -> DataFrame:
    """Find pages (page_id, url) through the index and read their records by range, in the order of the archives.

    Rows out: (page_id, payload_bytes, payload_digest, record_type, refers_to); pages without a capture are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = Files()
        for batch in batches:
            rows = [read_record(files.read(*place)) for place in zip(*(batch[c].to_pylist() for c in PLACE.names))]
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    places = cut(find_records(wanted, index_files))
    tasks = max(1, -(-places.count() // TASK_RECORDS))  # places are small, but their records are not
    return (places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


PLACE = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
SCHEMA = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages under the shared folder, index them, and read every one back through the index.

    The shared folder must be one that pyarrow can open (a mounted path, HDFS, S3 or GCS).
    """
    pages = pages.where("page_id is not null")
    folder = shared_uri(new_run_folder(pages.sparkSession, "archives"))
    captures = stored(write_archives(pages, folder), "captures")
    index_files = [tuple(row) for row in stored(write_index(captures, f"{folder}/index"), "index-files").collect()]  # one row for each file
    return read_pages(pages, index_files)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and read back every page."""
    return archived_pages(table(spark, folder, "pages"))
