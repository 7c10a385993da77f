import math
import random

import pytest
from pyspark.sql import functions as F

from hubreach.functions import geometry as G
from hubreach.functions.projection import to_wgs84_point
from hubreach.operators.spatial import locality_cells, locality_centroids, reproject_to_wgs84, stop_locality

SCHEMA = f"name string, geometry {G.GEOMETRY_TYPE}, px double, py double"


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


SQUARE_WITH_HOLE = [[ring((0, 0), (4, 0), (4, 4), (0, 4)), ring((1, 1), (1, 3), (3, 3), (3, 1))]]
NOTCHED = [[ring((0, 0), (4, 0), (4, 4), (2, 1), (0, 4))]]
TWO_PARTS = [[ring((0, 0), (1, 0), (1, 1), (0, 1))], [ring((5, 5), (6, 5), (6, 6), (5, 6))]]


@pytest.mark.parametrize(
    "geometry, px, py, expected",
    [
        (SQUARE_WITH_HOLE, 0.5, 0.5, True),
        (SQUARE_WITH_HOLE, 2.0, 2.0, False),
        (SQUARE_WITH_HOLE, 1.0, 2.0, False),
        (SQUARE_WITH_HOLE, 4.0, 2.0, False),
        (SQUARE_WITH_HOLE, 0.0, 0.0, False),
        (SQUARE_WITH_HOLE, 4.0, 4.0, False),
        (SQUARE_WITH_HOLE, 5.0, 2.0, False),
        (NOTCHED, 2.0, 2.0, False),
        (NOTCHED, 2.0, 0.5, True),
        (NOTCHED, 2.0, 1.0, False),
        (TWO_PARTS, 5.5, 5.5, True),
        (TWO_PARTS, 3.0, 3.0, False),
    ],
)
def test_strictly_contains(spark, geometry, px, py, expected):
    df = spark.createDataFrame([("g", geometry, px, py)], SCHEMA)
    assert df.select(G.strictly_contains("geometry", "px", "py")).first()[0] is expected


def test_centroid_and_area(spark):
    df = spark.createDataFrame(
        [("a", [[ring((0, 0), (2, 0), (2, 2), (0, 2))]]), ("b", SQUARE_WITH_HOLE),
         ("c", [[ring((0, 0), (0, 2), (2, 2), (2, 0))], [ring((10, 0), (12, 0), (12, 2), (10, 2))]])],
        f"loc_code string, geometry {G.GEOMETRY_TYPE}",
    )
    got = {r["loc_code"]: r for r in locality_centroids(df).collect()}
    assert got["a"]["area"] == pytest.approx(4.0) and got["a"]["centroid_x"] == pytest.approx(1.0)
    assert got["b"]["area"] == pytest.approx(12.0) and got["b"]["centroid_y"] == pytest.approx(2.0)
    assert got["c"]["area"] == pytest.approx(8.0) and got["c"]["centroid_x"] == pytest.approx(6.0)


def test_wkt_and_geojson(spark):
    df = spark.createDataFrame([("g", TWO_PARTS, 0.0, 0.0)], SCHEMA)
    wkt = df.select(G.to_wkt("geometry")).first()[0]
    assert wkt.startswith("MULTIPOLYGON (((0.0 0.0, 1.0 0.0, 1.0 1.0")
    assert wkt.count("((") == 2
    gj = df.select(F.to_json(G.geojson_geometry("geometry"))).first()[0]
    assert '"type":"MultiPolygon"' in gj and "[[[[0.0,0.0],[1.0,0.0]" in gj


def test_reprojection(spark):
    r = 6378137.0
    lon, lat = 145.123456, -37.654321
    x = r * math.radians(lon)
    y = r * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
    df = spark.createDataFrame([("m", [[[{"x": x, "y": y}]]])], f"loc_code string, geometry {G.GEOMETRY_TYPE}")
    v = reproject_to_wgs84(df, "EPSG:3857").first()["geometry"][0][0][0]
    assert v["x"] == pytest.approx(lon, rel=1e-12) and v["y"] == pytest.approx(lat, rel=1e-12)
    utm = spark.createDataFrame([("u", [[[{"x": 500000.0, "y": 10000000.0}]]])], f"loc_code string, geometry {G.GEOMETRY_TYPE}")
    v = reproject_to_wgs84(utm, "EPSG:32756").first()["geometry"][0][0][0]
    assert v["x"] == pytest.approx(153.0) and v["y"] == pytest.approx(0.0, abs=1e-9)
    same = reproject_to_wgs84(utm, "EPSG:4326").first()["geometry"][0][0][0]
    assert same["x"] == 500000.0
    with pytest.raises(ValueError):
        to_wgs84_point("EPSG:2193")


def test_stops_in_wide_detailed_and_repeated_polygons(spark):
    turn = [2 * math.pi * i / 5000 for i in range(5000)]
    star = [[ring(*((20 + (9 + math.sin(40 * t)) * math.cos(t), (9 + math.sin(40 * t)) * math.sin(t)) for t in turn))]]
    wide = [[ring((-60, -30), (60, -30), (60, 40), (-60, 40))]]
    shapes = {"hole": SQUARE_WITH_HOLE, "notch": NOTCHED, "parts": TWO_PARTS, "star": star, "wide": wide}
    table = spark.createDataFrame([(n, n, g) for n, g in shapes.items()], f"loc_code string, locality string, geometry {G.GEOMETRY_TYPE}")
    assert locality_cells(table.filter("loc_code = 'wide'").select(G.bounds("geometry").alias("box"))).count() < 100
    rng = random.Random(6)
    points = [(rng.choice([0, 1, 2, 3, 4, 0.5, 5.5]), rng.choice([0, 1, 2, 3, 4, 0.5, 5.5])) for _ in range(60)]
    points += [(rng.uniform(8, 32), rng.uniform(-12, 12)) for _ in range(100)]
    stops = spark.createDataFrame([(str(i), float(x), float(y)) for i, (x, y) in enumerate(points)], "stop_id string, stop_lon double, stop_lat double")
    twice = table.union(table.filter("loc_code in ('star', 'parts')"))
    found = sorted((r.stop_id, r.loc_code) for r in stop_locality(stops, twice).dropna().collect())
    pairs = stops.crossJoin(twice).filter(G.strictly_contains("geometry", "stop_lon", "stop_lat"))
    assert found == sorted((r.stop_id, r.loc_code) for r in pairs.collect()) and len(found) > 200
