"""Decoding of zipped ESRI shapefiles into a boundary table, on the executors.

Follows the public *ESRI Shapefile Technical Description* (1998): the ``.shp``
file holds polygon records (type 5, or 15/25 with Z/M values, which are
ignored) as parts with clockwise shells and counter-clockwise holes; the
``.dbf`` file (dBASE III) holds one attribute record per shape; ``.prj``
names the coordinate system and ``.cpg`` the text encoding.

Archives are listed with ``binaryFile`` and each is decoded inside one task
by ``mapInPandas``.  Within an archive the first folder, walking top-down in
name order, that holds shapefile parts is used; every ``.shp`` in it is one
layer.  A whole archive is one binary value, so it must stay under 2 GB.
"""

from __future__ import annotations

import io
import os
import re
import struct
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubreach.sources.shipping import ship_module

from hubreach.functions.geometry import GEOMETRY_TYPE

SHAPE_PARTS = (".shp", ".shx", ".dbf", ".prj", ".cpg")
BATCH_RECORDS = 5_000

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.ArrayType(T.ArrayType(T.ArrayType(
            T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
        )))),
        T.StructField("crs", T.StringType()),
    ]
)


def shapefile_folder(names: list[str]) -> str | None:
    """The first folder, top-down in name order, holding shapefile parts ('' is the root)."""
    folders: dict[str, list[str]] = {}
    for n in names:
        if n.endswith("/"):
            continue
        d, f = os.path.split(n)
        if f.lower().endswith(SHAPE_PARTS):
            folders.setdefault(d, []).append(f)
    if not folders:
        return None
    # A top-down walk visiting sub-folders in name order meets folders in the
    # order of their path components.
    return min(folders, key=lambda d: tuple(d.split("/")) if d else ())


def signed_area(ring: list[tuple[float, float]]) -> float:
    """Shoelace signed area (positive when counter-clockwise)."""
    s = 0.0
    x0, y0 = ring[0]
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        s += (ax - x0) * (by - y0) - (bx - x0) * (ay - y0)
    return s / 2


def _ring_contains(ring: list[tuple[float, float]], x: float, y: float) -> bool:
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            inside = not inside
    return inside


def group_rings(rings: list[list[tuple[float, float]]]) -> list[list[list[tuple[float, float]]]]:
    """Polygons from shapefile parts: clockwise rings are shells, others holes of the shell holding them."""
    polygons: list[list[list[tuple[float, float]]]] = []
    holes = []
    for r in rings:
        if len(r) == 0:
            continue
        if signed_area(r) <= 0:
            polygons.append([r])
        else:
            holes.append(r)
    for h in holes:
        target = None
        for p in polygons:
            if _ring_contains(p[0], h[0][0], h[0][1]):
                target = p
                break
        if target is None:
            polygons.append([h])
        else:
            target.append(h)
    return polygons


def read_shp(data: bytes) -> Iterator[list[list[tuple[float, float]]] | None]:
    """Ring lists of the polygon records of a ``.shp`` file, in record order (None for null shapes)."""
    pos = 100
    n = len(data)
    while pos + 8 <= n:
        _, words = struct.unpack(">ii", data[pos:pos + 8])
        start = pos + 8
        pos = start + words * 2
        (shape_type,) = struct.unpack("<i", data[start:start + 4])
        if shape_type == 0:
            yield None
            continue
        if shape_type not in (5, 15, 25):
            raise ValueError(f"unsupported shape type {shape_type}")
        num_parts, num_points = struct.unpack("<ii", data[start + 36:start + 44])
        parts = list(struct.unpack(f"<{num_parts}i", data[start + 44:start + 44 + 4 * num_parts]))
        p0 = start + 44 + 4 * num_parts
        coords = struct.unpack(f"<{2 * num_points}d", data[p0:p0 + 16 * num_points])
        points = list(zip(coords[0::2], coords[1::2]))
        bounds = parts + [num_points]
        yield [points[bounds[i]:bounds[i + 1]] for i in range(num_parts)]


def read_dbf(data: bytes, encoding: str) -> Iterator[dict[str, str | None] | None]:
    """Attribute records of a dBASE III ``.dbf`` file, field names lower-cased (None for deleted records)."""
    num_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields = []
    pos = 32
    while pos < header_len - 1 and data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00")[0].decode("ascii", "replace").strip().lower()
        ftype = chr(data[pos + 11])
        flen = data[pos + 16]
        fields.append((name, ftype, flen))
        pos += 32
    for i in range(num_records):
        rec = data[header_len + i * record_len: header_len + (i + 1) * record_len]
        if not rec or rec[0:1] == b"*":
            yield None
            continue
        off = 1
        out: dict[str, str | None] = {}
        for name, ftype, flen in fields:
            raw = rec[off:off + flen]
            off += flen
            text = raw.decode(encoding, "replace")
            value = text.rstrip(" \x00") if ftype == "C" else text.strip(" \x00")
            out[name] = value if value != "" else None
        yield out


_AUTHORITY = re.compile(r'AUTHORITY\["EPSG",\s*"?(\d+)"?\]\s*\]\s*$', re.I)
_ZONE = re.compile(r"(GDA_?1994|GDA_?94|GDA_?2020)_MGA_ZONE_(\d+)", re.I)
_UTM = re.compile(r"WGS_?(?:19)?84_UTM_ZONE_(\d+)([NS])", re.I)


def crs_from_prj(text: str | None) -> str | None:
    """EPSG code named by a ``.prj`` WKT text, or None when it cannot be told."""
    if not text:
        return None
    t = text.strip()
    m = _AUTHORITY.search(t)
    if m:
        return f"EPSG:{m.group(1)}"
    u = t.upper()
    if "WEB_MERCATOR" in u or "PSEUDO-MERCATOR" in u or "POPULAR VISUALISATION" in u:
        return "EPSG:3857"
    m = _ZONE.search(u)
    if m:
        zone = int(m.group(2))
        return f"EPSG:{78 * 100 + zone}" if "2020" in m.group(1) else f"EPSG:{28300 + zone}"
    m = _UTM.search(u)
    if m:
        return f"EPSG:{(32600 if m.group(2).upper() == 'N' else 32700) + int(m.group(1))}"
    if u.startswith("GEOGCS"):
        if "GDA2020" in u or "GDA_2020" in u:
            return "EPSG:7844"
        if "GDA_1994" in u or "GDA94" in u:
            return "EPSG:4283"
        if "WGS_1984" in u or "WGS 84" in u or "WGS84" in u:
            return "EPSG:4326"
    return None


def _decode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in DECODED_SCHEMA.fields]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                names = z.namelist()
                folder = shapefile_folder(names)
                if folder is None:
                    continue
                members = {os.path.basename(n).lower(): n for n in names if os.path.dirname(n) == folder}
                for shp in sorted(k for k in members if k.endswith(".shp")):
                    stem = shp[:-4]

                    def part(ext: str) -> bytes | None:
                        key = stem + ext
                        return z.read(members[key]) if key in members else None

                    cpg = part(".cpg")
                    encoding = cpg.decode("ascii", "replace").strip() if cpg else "utf-8"
                    prj = part(".prj")
                    crs = crs_from_prj(prj.decode("utf-8", "replace") if prj else None)
                    if prj and crs is None:
                        raise ValueError(f"unknown coordinate system of {stem} in {path}")
                    dbf = part(".dbf")
                    attrs = read_dbf(dbf, encoding or "utf-8") if dbf else iter(())
                    rows = []
                    for i, rings in enumerate(read_shp(part(".shp") or b"")):
                        a = next(attrs, {})
                        if a is None:  # deleted, and its shape with it
                            continue
                        geom = None
                        if rings is not None:
                            geom = [[[{"x": x, "y": y} for x, y in r] for r in poly] for poly in group_rings(rings)]
                        rows.append([str(path), stem, i, a, geom, crs])
                        if len(rows) >= BATCH_RECORDS:
                            yield pd.DataFrame(rows, columns=cols)
                            rows = []
                    if rows:
                        yield pd.DataFrame(rows, columns=cols)


def read_shapefile_archives(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Decoded records of every shapefile layer in the zip archives of ``folder``."""
    arch = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")
    ship_module(__name__)
    return arch.mapInPandas(_decode_archives, DECODED_SCHEMA)


def boundary_table(decoded: DataFrame) -> DataFrame:
    """Decoded records as a boundary layer in degrees: code, name, council, record number, geometry.

    Layers in a projected coordinate system are reprojected; the distinct
    systems are few (one per layer), so they are listed before planning.
    """
    from hubreach.operators.spatial import reproject_to_wgs84

    base = decoded.select(
        F.col("attributes")["loc_code"].alias("loc_code"),
        F.col("attributes")["locality"].alias("locality"),
        F.col("attributes")["council"].alias("council"),
        F.col("record_no"),
        F.col("geometry").cast(GEOMETRY_TYPE).alias("geometry"),
        F.coalesce(F.col("crs"), F.lit("EPSG:4326")).alias("crs"),
    )
    systems = [r["crs"] for r in base.select("crs").distinct().collect()]
    parts = [reproject_to_wgs84(base.filter(F.col("crs") == c), c) for c in systems]
    if not parts:
        return base.drop("crs")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("crs")
