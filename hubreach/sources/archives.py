"""Landed feed archives (zip files holding ``<table>.txt`` CSVs) as a Spark data source.

``spark.read.format("feed_archive").option("table", "stop_times").load(folder)`` plans each
member file of that table as a partition of its own, so the large members of many
archives are decoded side by side and other members aren't touched.  A task streams
its member; no task or driver holds an archive or a table.  A schema given to the
reader limits the columns that are kept.
"""

from __future__ import annotations

import csv
import io
import os
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv as pacsv
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from hubreach.sources.feed import FEED_COLUMNS, FEED_TABLES
from hubreach.sources.regions import scope_ids
from hubreach.sources.shipping import ship_module

BLOCK_BYTES = 4 << 20
"""Bytes of text that are decoded at a time; a line must fit in."""


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def member_columns(packed: zipfile.ZipFile, member: str, columns: list[str]) -> Iterator[tuple[int, list[pa.Array]]]:
    """Row count and text of ``columns`` in a header CSV, batch by batch; missing columns and empty fields are null.

    Lines with fewer or more fields than the header come last, with null for what they lack.
    """
    with packed.open(member) as raw:
        lines = csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline=""))
        skipped, header = next(((i, line) for i, line in enumerate(lines) if line), (0, []))
    if not header:
        return
    places = {name.strip().lower(): i for i, name in enumerate(header)}
    wanted = [places.get(name) for name in columns]
    uneven: list[str] = []

    def set_aside(line: pacsv.InvalidRow) -> str:
        uneven.append(line.text)
        return "skip"

    names = [str(i) for i in range(len(header))]
    with packed.open(member) as raw:
        batches = pacsv.open_csv(
            raw,
            pacsv.ReadOptions(use_threads=False, block_size=BLOCK_BYTES, column_names=names, skip_rows_after_names=skipped + 1),
            pacsv.ParseOptions(newlines_in_values=True, invalid_row_handler=set_aside),
            pacsv.ConvertOptions(column_types=dict.fromkeys(names, pa.string()), null_values=[""], strings_can_be_null=True),
        )
        for batch in batches:
            yield len(batch), [pa.nulls(len(batch), pa.string()) if at is None else batch.column(at) for at in wanted]
    rows = list(csv.reader(uneven))
    yield len(rows), [pa.array([row[at] or None if at is not None and at < len(row) else None for row in rows], pa.string()) for at in wanted]


class Member(InputPartition):
    def __init__(self, archive: str, name: str):
        self.archive, self.name = archive, name


class FeedArchiveReader(DataSourceReader):
    """Plans the members that hold one table and reads their rows as text."""

    def __init__(self, folder: str, table: str, columns: list[str]):
        self.folder, self.table, self.columns = folder, table, columns

    def partitions(self) -> list[Member]:
        store, path = open_store(self.folder)
        archives = sorted(i.path for i in store.get_file_info(fs.FileSelector(path, recursive=True)) if i.path.lower().endswith(".zip"))
        members = []
        for archive in archives:
            with store.open_input_file(archive) as file, zipfile.ZipFile(file) as packed:
                names = [n for n in packed.namelist() if os.path.basename(n).lower() == f"{self.table}.txt" and not n.startswith("__MACOSX/")]
                members += [Member(archive, name) for name in sorted(names)]
        return members

    def read(self, partition: Member | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # no archive has the table
            return
        store, _ = open_store(self.folder)
        feed_id = os.path.splitext(os.path.basename(partition.archive))[0]
        with store.open_input_file(partition.archive) as file, zipfile.ZipFile(file) as packed:
            for count, fields in member_columns(packed, partition.name, self.columns[1:]):
                yield pa.RecordBatch.from_arrays([pa.repeat(feed_id, count), *fields], self.columns)


class FeedArchiveSource(DataSource):
    """The ``feed_archive`` format.  Option ``table`` names the feed table to read."""

    @classmethod
    def name(cls) -> str:
        return "feed_archive"

    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in ["feed_id", *(c for c, _ in FEED_COLUMNS[self.options["table"]])])

    def reader(self, schema) -> FeedArchiveReader:
        return FeedArchiveReader(self.options["path"], self.options["table"], schema.names)


def read_feed_archives(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every feed table of the archives below ``folder`` as text, keyed by table name.

    Rows carry ``feed_id``, the archive's file name, and ids that are unique among the
    feeds.  Missing columns and empty fields are null; a table that an archive lacks
    adds no rows; several members with one table's name are read together.
    """
    for module in (__name__, "hubreach.sources.feed", "hubreach.sources.regions"):
        ship_module(module)
    spark.dataSource.register(FeedArchiveSource)
    scan = spark.read.format("feed_archive")
    return {table: scope_ids(scan.option("table", table).load(folder), table) for table in FEED_TABLES}
