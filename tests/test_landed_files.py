"""Feed archives and zipped shapefiles built by the test, decoded by the library."""

import io
import os
import struct
import zipfile

from hubreach.sources import archives, shapefile


def test_feed_archives_tag_and_prefix(spark, scratch):
    for feed_id in ("east", "west"):
        with zipfile.ZipFile(os.path.join(scratch, f"{feed_id}.zip"), "w") as z:
            z.writestr("gtfs/stops.txt", "\ufeffstop_name,stop_id,stop_lat,stop_lon\n\"Main St, north\",007,-37.5,145.0\n")
            z.writestr("gtfs/trips.txt", "route_id,trip_id,service_id\nR1,T1,WK\nR1,T2,\n")
    tables = archives.read_feed_archives(spark, scratch)
    stops = sorted(tuple(r) for r in tables["stops"].select("feed_id", "stop_id", "stop_name", "stop_lat").collect())
    assert stops == [("east", "east:007", "Main St, north", "-37.5"), ("west", "west:007", "Main St, north", "-37.5")]
    trips = {(r["feed_id"], r["trip_id"]): r["service_id"] for r in tables["trips"].collect()}
    assert trips[("east", "east:T1")] == "east:WK" and trips[("west", "west:T2")] is None
    assert tables["stop_times"].count() == 0


def test_members_are_read_as_columns(scratch):
    path = os.path.join(scratch, "north.zip")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("stops.txt", '\ufeff\r\n Stop_ID ,stop_name,note\r\n1,"Main ""A"" St\n north",x\r\n\r\n2\r\n"",b"c,\r\n3,"d, ""e""",y,z\r\n')
        z.writestr("routes.txt", "")
    with zipfile.ZipFile(path) as packed:
        batches = list(archives.member_columns(packed, "stops.txt", ["stop_id", "stop_name", "stop_lat"]))
        assert not list(archives.member_columns(packed, "routes.txt", ["route_id"]))
    rows = [row for _, fields in batches for row in zip(*[field.to_pylist() for field in fields])]
    assert rows == [("1", 'Main "A" St\n north', None), (None, 'b"c', None), ("2", None, None), ("3", 'd, "e"', None)]
    assert sum(count for count, _ in batches) == 4


def _square(x0, y0, side, clockwise):
    pts = [(x0, y0), (x0, y0 + side), (x0 + side, y0 + side), (x0 + side, y0), (x0, y0)]
    return pts if clockwise else pts[::-1]


def _shp(records):
    body = b""
    for i, rings in enumerate(records):
        pts = [p for r in rings for p in r]
        content = struct.pack("<i4d2i", 5, 0, 0, 0, 0, len(rings), len(pts))
        starts, n = [], 0
        for r in rings:
            starts.append(n)
            n += len(r)
        content += struct.pack(f"<{len(starts)}i", *starts) + b"".join(struct.pack("<2d", *p) for p in pts)
        body += struct.pack(">2i", i + 1, len(content) // 2) + content
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(body)) // 2) + struct.pack("<2i", 1000, 5) + bytes(64)
    return header + body


def _dbf(rows):
    fields = [(b"LOC_CODE", 5), (b"LOCALITY", 20)]
    out = io.BytesIO()
    out.write(struct.pack("<4BIHH20x", 3, 126, 1, 1, len(rows), 32 + 32 * len(fields) + 1, 1 + 25))
    for name, size in fields:
        out.write(struct.pack("<11sc4xBB14x", name, b"C", size, 0))
    out.write(b"\r")
    for code, name in rows:
        out.write(b" " + code.encode().ljust(5) + name.encode("utf-8").ljust(20))
    return out.getvalue()


def test_shapefile_archive_decodes(spark, scratch):
    records = [
        [_square(0, 0, 4, True), _square(1, 1, 2, False)],
        [_square(10, 0, 1, True), _square(20, 0, 1, True)],
    ]
    with zipfile.ZipFile(os.path.join(scratch, "layer.zip"), "w") as z:
        z.writestr("notes/readme.txt", "not a layer")
        z.writestr("a/b/loc.shp", _shp(records))
        z.writestr("a/b/loc.dbf", _dbf([("00417", "Zürich"), ("00001", "")]))
        z.writestr("a/b/loc.prj", 'PROJCS["GDA2020_MGA_Zone_56",GEOGCS["GCS_GDA2020"]]')
        z.writestr("a/b/loc.cpg", "UTF-8")
        z.writestr("z/other.shp", _shp(records[:1]))
    decoded = shapefile.read_shapefile_archives(spark, scratch).orderBy("record_no").collect()
    assert [r["layer"] for r in decoded] == ["loc", "loc"]
    assert decoded[0]["crs"] == "EPSG:7856"
    assert decoded[0]["attributes"] == {"loc_code": "00417", "locality": "Zürich"}
    assert decoded[1]["attributes"]["locality"] is None
    first = decoded[0]["geometry"]
    assert len(first) == 1 and len(first[0]) == 2
    assert len(decoded[1]["geometry"]) == 2
    assert shapefile.crs_from_prj('GEOGCS["GCS_WGS_1984"]') == "EPSG:4326"
    assert shapefile.crs_from_prj('PROJCS["x",AUTHORITY["EPSG","3857"]]') == "EPSG:3857"
    assert shapefile.crs_from_prj('PROJCS["WGS_1984_UTM_Zone_56S"]') == "EPSG:32756"
