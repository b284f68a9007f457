"""Web archives in seekable Zstandard bundles.

A task writes its pages as WARC records into one bundle.  Records are packed
into frames that decompress independently, and a seek table at the end lists
the frames' sizes.  The index maps each record's id to its frame and its place
in the decompressed frame, so one record can be read without the others.

Of several pages with the same payload only the one with the largest id stores
it; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.scratch import Scratch

FRAME_BYTES = 1 << 20
LEVEL = 3
#: Magic numbers of skippable frames and of the seekable format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
INDEX = "page_id long, file string, frame int, offset long, length long"


def _location(path: str):
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


class BundleWriter:
    """Writes records to a stream, a frame at a time."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, write_checksum=False)
        self.frames: list[tuple[int, int]] = []
        self.waiting: list[bytes] = []
        self.size = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Returns the record's frame and its offset in that frame."""
        if self.size and self.size + len(record) > self.frame_bytes:
            self._flush()
        place = len(self.frames), self.size
        self.waiting.append(record)
        self.size += len(record)
        return place

    def _flush(self) -> None:
        packed = self.compressor.compress(b"".join(self.waiting))
        self.stream.write(packed)
        self.frames.append((len(packed), self.size))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class BundleReader:
    """Reads single frames of a bundle through its seek table."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError("the file has no seek table at its end")
        table = file.read_at(8 * count, size - 9 - 8 * count)
        self.starts, self.sizes, at = [], [], 0
        for packed, plain in struct.iter_unpack("<II", table):
            self.starts.append((at, packed))
            self.sizes.append(plain)
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed = self.starts[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=self.sizes[number])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """A ``response`` record, or a ``revisit`` with headers only when it refers to a page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{_ID}{page_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    fields.append(("WARC-Payload-Digest", "sha1:" + payload_digest(payload)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{_ID}{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers and payload of a record; a revisit's payload is None."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?im)^Content-Length: (\d+)", http)[1])
    number = lambda value: int(value[len(_ID) + 1 : -1]) if value else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "payload": None if revisit else payload,
        "payload_bytes": size,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")),
    }


def write_archives(pages: DataFrame, folder: str, least_shared: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page of ``page_id, url, html`` to bundles in ``folder``; returns the index.

    Equal payloads of at least ``least_shared`` bytes are stored once.  A null
    page is an empty payload.  Rows with a null id are not archived, since a
    record needs one.  Each attempt of a task writes a file of its own, and
    the index names only the files of attempts that succeeded.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.where(F.col("page_id").isNotNull()).select(F.col("page_id").cast("long"), "url", html.alias("html"), F.unhex(F.sha1(html.cast("binary"))).alias("_digest"))
    shared = keyed.where(F.octet_length("html") >= least_shared).groupBy("_digest").agg(F.max("page_id").alias("_holder"), F.count("*").alias("_copies")).where("_copies > 1").drop("_copies")
    revisited = keyed.join(shared, "_digest", "left").withColumn("refers_to", F.when(F.col("_holder") != F.col("page_id"), F.col("_holder")))

    def write(batches):
        store, inside = _location(folder)
        store.create_dir(inside, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        stream, writer = None, None
        for batch in batches:
            if not len(batch):
                continue
            if writer is None:
                stream = store.open_output_stream(f"{inside}/{name}", compression=None)
                writer = BundleWriter(stream)
            out = []
            for page_id, url, text, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                record = warc_record(page_id, url, text.encode(), refers_to, date)
                out.append((page_id, f"{folder}/{name}", *writer.add(record), len(record)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(map(list, zip(*out)), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))], names=["page_id", "file", "frame", "offset", "length"])
        if writer is not None:
            writer.close()
            stream.close()

    return revisited.select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX)


def read_archives(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that an index (or a part of one) names.

    Each frame that holds a wanted record is decompressed once.
    """
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    if not payloads:
        del kinds["payload"]
    frames = index.groupBy("file", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("records"))

    def read(batches):
        opened, reader = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != opened:
                    store, inside = _location(row["file"])
                    opened, reader = row["file"], BundleReader(store.open_input_file(inside))
                frame = reader.frame(row["frame"])
                found = [parse_record(frame[r["offset"] : r["offset"] + r["length"]]) for r in row["records"]]
                yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], t) for c, t in kinds.items()], names=list(kinds))

    sql = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return frames.sortWithinPartitions("file", "frame").mapInArrow(read, ", ".join(f"{c} {sql[t]}" for c, t in kinds.items()))


def page_archives(spark, tables_dir: str) -> DataFrame:
    """Archive every page, and read what each record says back from the bundles."""
    scratch = Scratch(spark, "archives")
    index = scratch.table(write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), scratch.path("bundles")), "index")
    return read_archives(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
