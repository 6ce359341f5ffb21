"""Web pages as WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A seek table at
the end of each bundle tells where every frame lies, so a reader fetches one
record by its frame and its offset inside that frame.  The bundles follow the
Zstandard seekable format: any ``zstd`` tool unpacks them to plain WARC.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.llm.common import saved
from leasebook.sources.storage import fresh_dir

FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LOCATION = "page_id long, path string, frame int, offset long, length long"
DESCRIPTION = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


class Record(NamedTuple):
    page_id: int | None
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None  # a revisit has none


def _name(page_id: int | None) -> bytes:
    return b"<urn:page:%s>" % (b"" if page_id is None else b"%d" % page_id)


def _number(name: bytes) -> int | None:
    return int(name[10:-1]) if len(name) > 11 else None


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                  written: str) -> bytes:
    """One WARC record.  A revisit keeps the page's HTTP header and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    target = re.sub(rb"[\x00-\x20\x7f]", lambda m: b"%%%02X" % m[0][0], (url or "").encode()) or _name(page_id)[1:-1]
    head = [b"WARC/1.1", b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"),
            b"WARC-Record-ID: " + _name(page_id), b"WARC-Target-URI: " + target, b"WARC-Date: " + written.encode(),
            b"WARC-Payload-Digest: sha256:" + digest.encode()]
    if refers_to is not None:
        head += [b"WARC-Refers-To: " + _name(refers_to), b"WARC-Profile: " + REVISIT_PROFILE]
    head += [b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, at: int) -> tuple[dict[bytes, bytes], int]:
    """The named fields that start at ``at``, and where what follows them begins."""
    end = data.index(b"\r\n\r\n", at)
    return dict(line.split(b": ", 1) for line in data[at:end].split(b"\r\n")[1:]), end + 4


def parse_record(data: bytes, at: int = 0) -> tuple[Record, int]:
    """The record at ``at`` and the place of the next one.  Raises ValueError if
    the payload is not the one its digest was made from."""
    fields, block = _headers(data, at)
    http, body = _headers(data, block)
    end = block + int(fields[b"Content-Length"])
    digest, kind = fields[b"WARC-Payload-Digest"].removeprefix(b"sha256:").decode(), fields[b"WARC-Type"].decode()
    payload = data[body:end] if kind == "response" else None
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload of {fields[b'WARC-Record-ID'].decode()}")
    return Record(_number(fields[b"WARC-Record-ID"]), kind, _number(fields.get(b"WARC-Refers-To", b"")), digest,
                  int(http[b"Content-Length"]), payload), end + 4


class BundleWriter:
    """Appends records to a bundle and tells where each one lies."""

    def __init__(self, sink):
        self.sink, self.compressor = sink, zstandard.ZstdCompressor()
        self.frames, self.waiting, self.size = [], [], 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame, offset inside the frame and length of the record."""
        if self.size >= FRAME_BYTES:
            self._end_frame()
        place = len(self.frames), self.size, len(record)
        self.waiting.append(record)
        self.size += len(record)
        return place

    def _end_frame(self) -> None:
        packed = self.compressor.compress(b"".join(self.waiting))
        self.sink.write(packed)
        self.frames.append((len(packed), self.size))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries
                        + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))


class Bundle:
    """A bundle open for reading, frame by frame in any order."""

    def __init__(self, path: str):
        store, at = pafs.FileSystem.from_uri(path)
        self.file = store.open_input_file(at)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"no seek table in {path}")
        sizes = struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count))
        self.places, start = [], 0
        for packed, _ in sizes:
            self.places.append((start, packed))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start))

    def __iter__(self) -> Iterator[Record]:
        for number in range(len(self.places)):
            data, at = self.frame(number), 0
            while at < len(data):
                record, at = parse_record(data, at)
                yield record


def read_record(path: str, frame: int, offset: int) -> Record:
    """One record by its location, without reading the rest of the bundle."""
    return parse_record(Bundle(path).frame(frame), offset)[0]


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) into bundles
    under ``folder`` and return where it lies: page_id, path, frame, offset, length.

    Of equal payloads of ``least_bytes`` or more, the one with the smallest
    page_id is kept and the others become revisits of it.  Rows that repeat
    that page_id, and copies none of which has an id, are all kept.  A null
    html is an empty payload; a null url is written as the record's own name.
    ``folder`` must be open to all executors through pyarrow.  Every attempt of
    a task writes a bundle of its own, and only those of successful attempts
    are in the returned table.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    # Stored first, so that a short list of repeated payloads is broadcast and the pages stay where they are.
    repeated = saved(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                     .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                     .where("copies > 1").select("digest", "first"), "repeated")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    records = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        name, bundle = f"{uuid.uuid4().hex}.warc.zst", None
        for batch in batches:
            if not len(batch):
                continue
            if bundle is None:
                store.create_dir(root, recursive=True)
                sink = store.open_output_stream(f"{root}/{name}", compression=None)
                bundle = BundleWriter(sink)
            places = [bundle.add(format_record(*(value.as_py() for value in row), written)) for row in zip(*batch.columns)]
            frame, offset, length = zip(*places)
            yield pa.record_batch({
                "page_id": batch.column(0), "path": pa.array([f"{folder}/{name}"] * len(batch)),
                "frame": pa.array(frame, pa.int32()), "offset": pa.array(offset), "length": pa.array(length)})
        if bundle is not None:
            bundle.close()
            sink.close()

    return saved(records.mapInArrow(write, LOCATION), "records")


def read_archives(records: DataFrame) -> DataFrame:
    """Read the bundles that ``records`` names, a task for each, and describe every
    record: page_id, payload_bytes, payload_digest, record_type and refers_to."""
    paths = saved(records.select("path").distinct(), "bundles")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = [{name: getattr(record, name) for name in schema.names} for record in Bundle(path)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return paths.coalesce(1).repartition(max(1, paths.count())).mapInArrow(read, DESCRIPTION)


def page_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to a new folder of the shared location and describe each
    page from its archive (see ``write_archives`` and ``read_archives``)."""
    return read_archives(write_archives(pages, fresh_dir(pages.sparkSession, "corpus", "archives")))
