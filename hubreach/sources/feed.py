"""Loading feed tables by name.

A feed is a folder holding one table per file: ``<table>.parquet`` (a file or
a folder of part files) or a header CSV ``<table>.txt``.  Columns are bound by
name, case-insensitively; every declared column that a file lacks is added as
null, so optional timetable columns can be omitted; extra columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of each feed table, in output order, with their Spark types.
FEED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "stops": [
        ("stop_id", "string"), ("stop_code", "string"), ("stop_name", "string"),
        ("stop_lat", "double"), ("stop_lon", "double"), ("zone_id", "string"),
        ("location_type", "string"), ("parent_station", "string"), ("platform_code", "string"),
    ],
    "routes": [
        ("route_id", "string"), ("agency_id", "string"), ("route_short_name", "string"),
        ("route_long_name", "string"), ("route_desc", "string"), ("route_type", "int"),
        ("route_url", "string"), ("route_color", "string"), ("route_text_color", "string"),
    ],
    "trips": [
        ("trip_id", "string"), ("route_id", "string"), ("service_id", "string"),
        ("trip_headsign", "string"), ("direction_id", "int"), ("block_id", "string"),
        ("shape_id", "string"),
    ],
    "stop_times": [
        ("trip_id", "string"), ("arrival_time", "string"), ("departure_time", "string"),
        ("stop_id", "string"), ("stop_sequence", "int"), ("stop_headsign", "string"),
        ("pickup_type", "int"), ("drop_off_type", "int"), ("shape_dist_traveled", "double"),
        ("timepoint", "int"),
    ],
    "calendar": [
        ("service_id", "string"), ("monday", "int"), ("tuesday", "int"), ("wednesday", "int"),
        ("thursday", "int"), ("friday", "int"), ("saturday", "int"), ("sunday", "int"),
        ("start_date", "string"), ("end_date", "string"),
    ],
    "calendar_dates": [("service_id", "string"), ("date", "string"), ("exception_type", "int")],
    "shapes": [
        ("shape_id", "string"), ("shape_pt_lat", "double"), ("shape_pt_lon", "double"),
        ("shape_pt_sequence", "int"), ("shape_dist_traveled", "double"),
    ],
}

FEED_TABLES = list(FEED_COLUMNS)

DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
WEEKDAYS = DAYS[:5]
WEEKEND_DAYS = DAYS[5:]


def conform(df: DataFrame, columns: list[tuple[str, str]], text_only: bool = False) -> DataFrame:
    """Bind ``df``'s columns to the declared ones by case-insensitive name.

    Declared columns come first, in declared order and lower-case; a missing
    one becomes a typed null.  Undeclared columns follow unchanged.  With
    ``text_only`` every declared column is returned as string; otherwise the
    stored type is kept and typing is left to the caller.
    """
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for name, typ in columns:
        src = by_lower.get(name)
        target = "string" if text_only else typ
        if src is None:
            out.append(F.lit(None).cast(target).alias(name))
        elif text_only:
            out.append(F.col(f"`{src}`").cast("string").alias(name))
        else:
            out.append(F.col(f"`{src}`").alias(name))
    declared = {n for n, _ in columns}
    extras = [F.col(f"`{c}`") for c in df.columns if c.lower() not in declared]
    return df.select(*out, *extras)


def read_csv_text(spark: SparkSession, path: str | list[str], file_column: str | None = None) -> DataFrame:
    """A header CSV, or several with one header, as text columns bound by header name.

    Quotes may be doubled inside quoted fields; an empty field (quoted or
    not) reads as null; values are not trimmed; a leading byte-order mark is
    dropped from the first header.  Fields hold no line breaks, so a large file
    is read in many parts.  ``file_column`` adds the URI of each row's file.
    """
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    fields = [F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c.lstrip("\ufeff").strip()) for c in df.columns]
    return df.select(*fields, *([F.col("_metadata.file_path").alias(file_column)] if file_column else []))


def scan_feed_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A feed table from a header CSV: declared columns as verbatim text, bound by name.

    Missing optional columns are added as null; an empty field reads as null.
    """
    return conform(read_csv_text(spark, path), FEED_COLUMNS[table], text_only=True)


def _on_file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its own file system."""
    files, hadoop_path = _on_file_system(spark, path)
    return bool(files.exists(hadoop_path))


def file_stamps(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time of every file at or under ``path``, in path order."""
    files, hadoop_path = _on_file_system(spark, path)
    found, stamps = files.listFiles(hadoop_path, True), []
    while found.hasNext():
        file = found.next()
        stamps.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(stamps)


PART_BYTES = 4 << 20
"""Bytes of input files for which a shuffle gets one more partition."""


def file_parts(rows: DataFrame) -> int:
    """How often ``PART_BYTES`` go into the files that ``rows`` are read from."""
    spark = rows.sparkSession
    java = spark.sparkContext._jvm.java.net
    files = [_on_file_system(spark, java.URI(name)) for name in rows.inputFiles()]
    return sum(store.getFileStatus(path).getLen() for store, path in files) // PART_BYTES


def shuffle_parts(rows: DataFrame) -> int:
    """Partitions for a shuffle of ``rows``: the session's count, or more if the files read are large."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), file_parts(rows))


def outgrown(rows: DataFrame) -> bool:
    """Whether ``rows`` need more than the session's shuffle partitions."""
    return shuffle_parts(rows) > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over enough partitions if the session's are too few, else as they are."""
    return rows.repartition(shuffle_parts(rows), *keys) if outgrown(rows) else rows


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, or of the first file with any text in a folder."""
    files, _ = _on_file_system(spark, path)
    java = spark.sparkContext._jvm.java.io
    for name, length, _ in file_stamps(spark, path):
        if length and not name.rsplit("/", 1)[-1].startswith(("_", ".")):
            reader = java.BufferedReader(java.InputStreamReader(files.open(_on_file_system(spark, name)[1]), "UTF-8"))
            try:
                return reader.readLine()
            finally:
                reader.close()
    return ""


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, in name order."""
    files, hadoop_path = _on_file_system(spark, path)
    return sorted(entry.getPath().getName() for entry in files.listStatus(hadoop_path) if entry.isDirectory())


def table_path(spark: SparkSession, feed_dir: str, name: str) -> tuple[str, str]:
    """Location and format of a feed table: Parquet if present, else ``.txt`` CSV."""
    base = feed_dir.rstrip("/")
    parquet = f"{base}/{name}.parquet"
    if path_exists(spark, parquet):
        return parquet, "parquet"
    return f"{base}/{name}.txt", "csv"


def read_table(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """One feed table by name, with its declared columns bound by name."""
    path, fmt = table_path(spark, feed_dir, name)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return conform(df, FEED_COLUMNS[name]) if name in FEED_COLUMNS else df
    df = read_csv_text(spark, path)
    return conform(df, FEED_COLUMNS[name], text_only=True) if name in FEED_COLUMNS else df


class Feed:
    """Named set of the raw tables of one feed folder (plus the boundary layer)."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.feed_dir = feed_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.feed_dir, name)

    def localities(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.feed_dir.rstrip('/')}/localities.parquet")
