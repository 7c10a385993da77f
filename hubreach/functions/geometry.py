"""Column expressions over locality geometries.

A geometry is ``array<array<array<struct<x:double, y:double>>>>``: a list of
polygons, each a list of rings (the shell first, holes after), each a closed
list of vertices.  ``x`` is longitude and ``y`` latitude.  All expressions are
built from Spark's higher-order array functions, so they run inside the JVM on
whichever executor holds the row; no geometry library is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vertices(geometry: Column | str) -> Column:
    """All vertices of a geometry as one flat array."""
    return F.flatten(F.flatten(_col(geometry)))


def bounds(geometry: Column | str) -> Column:
    """``struct(xmin, ymin, xmax, ymax)`` of all vertices."""
    v = vertices(geometry)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def ring_edges(ring: Column) -> Column:
    """Edges ``struct(a, b)`` of a ring, wrapping from the last vertex to the first.

    Rings are stored closed, so the wrap edge is a point and never matters; it
    makes an unclosed ring behave as if it were closed.
    """
    following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(ring, following, lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def _cross(e: Column, px: Column, py: Column) -> Column:
    a, b = e["a"], e["b"]
    return (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])


def crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """Whether the edge crosses the ray from the point towards +x.

    Uses the sign of the cross product instead of the intersection abscissa,
    so no division is involved.
    """
    a, b = e["a"], e["b"]
    spans = (a["y"] > py) != (b["y"] > py)
    return spans & ((_cross(e, px, py) > 0) == (b["y"] > a["y"]))


def on_edge(e: Column, px: Column, py: Column) -> Column:
    a, b = e["a"], e["b"]
    return (
        (_cross(e, px, py) == 0)
        & (px >= F.least(a["x"], b["x"]))
        & (px <= F.greatest(a["x"], b["x"]))
        & (py >= F.least(a["y"], b["y"]))
        & (py <= F.greatest(a["y"], b["y"]))
    )


def strictly_contains(geometry: Column | str, px: Column | str, py: Column | str) -> Column:
    """True when the point lies strictly inside some polygon of the geometry.

    Inside a polygon means an odd number of ray crossings over all its rings
    (so holes and their islands work) and no edge or vertex of the polygon
    through the point.  Coordinates are compared exactly as stored.
    """
    x, y = _col(px), _col(py)

    def inside(part: Column) -> Column:
        crossings = F.aggregate(
            part,
            F.lit(0),
            lambda acc, ring: acc + F.size(F.filter(ring_edges(ring), lambda e: crosses_ray(e, x, y))),
        )
        on_boundary = F.exists(part, lambda ring: F.exists(ring_edges(ring), lambda e: on_edge(e, x, y)))
        return ((crossings % 2) == 1) & ~on_boundary

    return F.exists(_col(geometry), inside)


def _ring_moments(ring: Column) -> Column:
    """Signed shoelace area and first moments of a ring.

    Vertices are shifted to the ring's first vertex before the sums, which
    keeps precision for coordinates far from the origin; the moments are then
    shifted back.
    """
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]

    def step(acc: Column, e: Column) -> Column:
        ax = e["a"]["x"] - x0
        ay = e["a"]["y"] - y0
        bx = e["b"]["x"] - x0
        by = e["b"]["y"] - y0
        c = ax * by - bx * ay
        return F.struct(
            (acc["a"] + c / 2).alias("a"),
            (acc["mx"] + (ax + bx) * c / 6).alias("mx"),
            (acc["my"] + (ay + by) * c / 6).alias("my"),
        )

    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    s = F.aggregate(ring_edges(ring), zero, step)
    sign = F.signum(s["a"])
    area = F.abs(s["a"])
    return F.struct(
        area.alias("a"),
        (sign * s["mx"] + area * x0).alias("mx"),
        (sign * s["my"] + area * y0).alias("my"),
    )


def area_moments(geometry: Column | str) -> Column:
    """``struct(a, mx, my)``: net absolute area and first moments of a geometry.

    Shells add, holes subtract, whatever the ring orientation; all polygons of
    the geometry add up.
    """
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def add(acc: Column, m: Column) -> Column:
        return F.struct(
            (acc["a"] + m["a"]).alias("a"),
            (acc["mx"] + m["mx"]).alias("mx"),
            (acc["my"] + m["my"]).alias("my"),
        )

    def signed(ring: Column, i: Column) -> Column:
        m = _ring_moments(ring)
        w = F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        return F.struct((m["a"] * w).alias("a"), (m["mx"] * w).alias("mx"), (m["my"] * w).alias("my"))

    rings = F.flatten(F.transform(_col(geometry), lambda part: F.transform(part, signed)))
    return F.aggregate(rings, zero, add)


def _num(c: Column) -> Column:
    return c.cast("string")


def to_wkt(geometry: Column | str) -> Column:
    """Well-known text ``MULTIPOLYGON`` with vertices in stored order, x before y."""

    def ring_text(r: Column) -> Column:
        pts = F.transform(r, lambda v: F.concat(_num(v["x"]), F.lit(" "), _num(v["y"])))
        return F.concat(F.lit("("), F.array_join(pts, ", "), F.lit(")"))

    def part_text(p: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring_text), ", "), F.lit(")"))

    g = _col(geometry)
    body = F.array_join(F.transform(g, part_text), ", ")
    return F.when(g.isNotNull(), F.concat(F.lit("MULTIPOLYGON ("), body, F.lit(")")))


def geojson_geometry(geometry: Column | str) -> Column:
    """GeoJSON ``MultiPolygon`` struct, or null for a null geometry."""
    g = _col(geometry)
    coords = F.transform(
        g, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.array(v["x"], v["y"])))
    )
    return F.when(
        g.isNotNull(), F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates"))
    )
