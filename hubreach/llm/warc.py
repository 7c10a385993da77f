"""WARC archives as a Spark data source, and writing pages to them.

``spark.read.format("warc").load(folder)`` plans whole archive files into
partitions and gives one row per record.  Filters on the record type and on
header columns are pushed down: a record's headers are read first, and the
payload of a record that no filter wants is skipped without being decoded.

Archives hold one gzip member per record.  Each member's own header carries its
compressed length in the extra field ``sl``, so a reader can step over it;
members without that field are inflated to find their end.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from hubreach.plans.workspace import run_folder

FIELDS = "record_type string, record_id string, target_uri string, payload_digest string, refers_to string, payload_length long, payload binary"

HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "payload_length": "X-Payload-Length",
}
"""The header behind each column; the last one gives a revisit the length of what it repeats."""

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://") else path)


def gzip_member(record: bytes) -> bytes:
    """One gzip member that names its own length in the extra field ``sl``."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    tail = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    length = 24 + len(body) + len(tail)
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    return head + body + tail


def record_bytes(headers: dict[str, str | None], payload: bytes) -> bytes:
    """A WARC/1.1 record; headers without a value are left out, line breaks in values become blanks."""
    lines = ["WARC/1.1", *(f"{k}: {' '.join(v.split())}" for k, v in headers.items() if v is not None), f"Content-Length: {len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


class ArchiveFile:
    """Reads the records of one archive in order, headers first."""

    def __init__(self, file):
        self.file = file

    def members(self) -> Iterator[tuple[int, int | None]]:
        """Start of each gzip member and its length, where the member names it."""
        at, size = 0, self.file.size()
        while at < size:
            self.file.seek(at)
            head = self.file.read(24)
            named = head[:4] == b"\x1f\x8b\x08\x04" and head[12:14] == b"sl"
            length = struct.unpack("<I", head[16:20])[0] if named else None
            yield at, length
            at += length if length is not None else self.inflated_length(at)

    def inflated_length(self, start: int) -> int:
        """Length of a member that doesn't name it, found by inflating it piece by piece."""
        self.file.seek(start)
        unpack, read, data = zlib.decompressobj(16 + zlib.MAX_WBITS), 0, b""
        while not unpack.eof:
            if not data:
                data = self.file.read(CHUNK)
                read += len(data)
            if not data:
                raise ValueError("an archive ends inside a record")
            unpack.decompress(data, CHUNK)
            data = unpack.unconsumed_tail
        return read - len(unpack.unused_data)

    def records(self, wanted) -> Iterator[tuple[dict[str, str], bytes]]:
        """Headers and payload of the records whose headers are ``wanted``."""
        for at, _ in self.members():
            self.file.seek(at)
            unpack, text, data = zlib.decompressobj(16 + zlib.MAX_WBITS), b"", b""
            while b"\r\n\r\n" not in text and not unpack.eof:
                data = data or self.file.read(4096)
                if not data:
                    raise ValueError("an archive ends inside a record")
                text += unpack.decompress(data, 4096)
                data = unpack.unconsumed_tail
            head, _, start = text.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
            if wanted(headers):
                parts = [start]
                while not unpack.eof and (data or (data := self.file.read(CHUNK))):
                    parts.append(unpack.decompress(data))
                    data = b""
                yield headers, b"".join(parts)[: int(headers["Content-Length"])]


class ArchivePartition(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class ArchiveReader(DataSourceReader):
    """Plans files into partitions and reads the records that pass the pushed filters."""

    def __init__(self, folder: str, schema, partition_bytes: int):
        self.folder, self.schema, self.partition_bytes = folder, schema, partition_bytes
        self.allowed: dict[str, set | None] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for wanted in filters:
            name = wanted.attribute[0] if hasattr(wanted, "attribute") else None
            if name not in HEADERS or name == "payload_length" or not isinstance(wanted, (EqualTo, In, IsNotNull)):
                yield wanted
                continue
            values = None if isinstance(wanted, IsNotNull) else {wanted.value} if isinstance(wanted, EqualTo) else set(wanted.value)
            before = self.allowed.get(name)
            self.allowed[name] = before if values is None else values if before is None else before & values

    def partitions(self) -> list[ArchivePartition]:
        store, path = open_store(self.folder)
        files = sorted((i.path, i.size) for i in store.get_file_info(fs.FileSelector(path, allow_not_found=True, recursive=True)) if i.path.endswith(".warc.gz"))
        planned, held = [[]], 0
        for name, size in files:
            if planned[-1] and held + size > self.partition_bytes:
                planned.append([])
                held = 0
            planned[-1].append(name)
            held += size
        return [ArchivePartition(paths) for paths in planned]

    def wanted(self, headers: dict[str, str]) -> bool:
        values = ((headers.get(HEADERS[name]), allowed) for name, allowed in self.allowed.items())
        return all(value is not None and (allowed is None or value in allowed) for value, allowed in values)

    def read(self, partition: ArchivePartition) -> Iterator[tuple]:
        store, _ = open_store(self.folder)
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for headers, payload in ArchiveFile(file).records(self.wanted):
                    values = [headers.get(h) for h in HEADERS.values()]
                    values[-1] = int(values[-1]) if values[-1] is not None else len(payload)
                    yield (*values, payload)


class ArchiveSource(DataSource):
    """The ``warc`` format.  Option ``partitionBytes``: archive bytes per partition, 64 MB by default."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return FIELDS

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], schema, int(self.options.get("partitionBytes", 64 << 20)))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of every ``.warc.gz`` file below ``folder``."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").load(folder)


def base32_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", html: str = "html", least_bytes: int = 0) -> DataFrame:
    """Writes a record per row of ``pages`` below ``folder``; returns the files with their number of records.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id is stored in full and the others become revisit records that
    refer to it; rows that repeat the smallest id are each stored in full.  Null
    html is an empty payload, a null id or address leaves its header out, and an empty
    table writes no file.  A task that runs twice replaces its own file.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("id"), F.col(uri).alias("uri"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    first = rows.filter(F.length("payload") >= least_bytes).groupBy("sha1").agg(F.min("id").alias("first"))
    rows = rows.join(first, "sha1", "left").select("id", "uri", "payload", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).alias("refers_to"))

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, path = open_store(folder)
        name, count, file = f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz", 0, None
        for batch in batches:
            for one, address, body, refers_to in zip(*(batch.column(i) for i in range(4))):
                body = body.as_py()
                headers = {
                    "WARC-Type": "response" if refers_to.as_py() is None else "revisit",
                    "WARC-Record-ID": f"<urn:page:{one.as_py()}>" if one.is_valid else None,
                    "WARC-Date": date,
                    "WARC-Target-URI": address.as_py(),
                    "WARC-Payload-Digest": f"sha1:{base32_digest(body)}",
                    "X-Payload-Length": str(len(body)),
                }
                if refers_to.as_py() is not None:
                    headers |= {"WARC-Refers-To": f"<urn:page:{refers_to.as_py()}>", "WARC-Profile": REVISIT_PROFILE}
                    body = b""
                if file is None:
                    store.create_dir(path, recursive=True)
                    file = store.open_output_stream(name, compression=None)
                file.write(gzip_member(record_bytes(headers, body)))
                count += 1
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    return rows.mapInArrow(write, "file string, records long")


def archived_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes ``pages`` to archives and reads their records back.

    Returns page_id, url, payload_bytes, payload_digest, record_type and refers_to.
    The length of a response comes from the payload that was read, the digest from its
    header.  A page without an id has null there.
    """
    spark = pages.sparkSession
    folder = folder or run_folder(spark, "archives")
    write_archives(pages, folder).agg(F.sum("records")).collect()
    records = read_archives(spark, folder)
    page = lambda column: F.regexp_extract(column, "^<urn:page:(.*)>$", 1).try_cast("long")
    full = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.col("target_uri").alias("url"),
        F.when(full, F.length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.substring("payload_digest", 6, 32).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
