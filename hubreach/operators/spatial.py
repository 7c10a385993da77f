"""Locality boundaries and the stop-to-locality spatial join.

The point-in-polygon join is two equi-joins.  Each locality's bounding box is cut
into square cells of a size that suits it, so stops meet only localities whose box
holds them.  The exact test counts edges as rows: a polygon's edges are dealt into
bands of latitude, a stop meets those of its own band, and an odd number of
crossings to its east puts it inside.  So neither a wide nor a detailed polygon
is the work of one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubreach.functions import geometry as G
from hubreach.sources.feed import file_parts, shuffle_parts

DEFAULT_CELL_DEGREES = 0.02
"""Side of the smallest grid cells in degrees; a typical suburb spans a few cells."""

BAND_EDGES = 32
"""Edges of a polygon for each band of latitude that it is cut into."""

STOP_LOTS = 8
"""Lots that the calls of one stop are dealt into, unless the feed's files are small."""

NOT_FOUND = "not found"
"""Name given to a boundary record without a name."""


def boundary_normalize(boundaries: DataFrame) -> DataFrame:
    """Code, name and geometry with lower-case column names; a null name becomes 'not found'."""
    lower = boundaries.toDF(*[c.lower() for c in boundaries.columns])
    return lower.select(
        F.col("loc_code").cast("string").alias("loc_code"),
        F.coalesce(F.col("locality"), F.lit(NOT_FOUND)).alias("locality"),
        F.col("geometry"),
    )


def grid_levels(cell: float) -> range:
    """Levels of the grid; the cells of each have four times the side of the level below."""
    return range(1 + max(0, math.ceil(math.log(360 / (8 * cell), 4))))


def locality_cells(records: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """``records`` once for each grid cell that their ``box`` touches, with ``level``, ``cx`` and ``cy``.

    A record uses the lowest level on which its box is at most eight cells long,
    so it has at most 81 cells however wide it is.
    """
    box = F.col("box")
    extent = F.greatest(box["xmax"] - box["xmin"], box["ymax"] - box["ymin"])
    level = F.least(sum(F.when(extent > 8 * cell * 4**i, 1).otherwise(0) for i in grid_levels(cell)), F.lit(grid_levels(cell)[-1]))
    sized = records.filter(box["xmin"].isNotNull()).withColumn("level", level)
    for axis in ("x", "y"):
        first, last = (F.floor(box[f"{axis}{end}"] / (cell * F.pow(F.lit(4.0), "level"))) for end in ("min", "max"))
        sized = sized.select("*", F.explode(F.sequence(first, last)).alias(f"c{axis}"))
    return sized


def band_of(y: Column) -> Column:
    """The band of a record that holds a latitude."""
    height = F.col("box.ymax") - F.col("box.ymin")
    return F.when(height > 0, F.floor((y - F.col("box.ymin")) / height * F.col("bands"))).otherwise(0)


def polygon_edges(records: DataFrame) -> DataFrame:
    """The edges of every polygon ``part`` of the records, once for each ``band`` that they touch."""
    parts = records.select("record", "box", "bands", F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select("record", "box", "bands", "part", F.explode("rings").alias("ring"))
    edges = rings.select("record", "box", "bands", "part", F.explode(G.ring_edges(F.col("ring"))).alias("edge"))
    first, last = (band_of(end("edge.a.y", "edge.b.y")) for end in (F.least, F.greatest))
    return edges.select("record", "part", "edge", F.explode(F.sequence(first, last)).alias("band"))


def stop_locality(stops: DataFrame, boundaries: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Every stop with each locality record that strictly contains it.

    A stop inside several records gives one row per record; a stop inside
    none, or with a null coordinate, gives one row with null code and name.
    Points on an edge or vertex are not inside.  ``boundaries`` must already
    be normalised (``loc_code, locality, geometry``).
    """
    px, py, box = F.col("px"), F.col("py"), F.col("box")
    records = boundaries.select(
        F.xxhash64("loc_code", "locality", "geometry").alias("record"), "loc_code", "locality", "geometry",
        G.bounds("geometry").alias("box"), F.ceil(F.size(G.vertices("geometry")) / BAND_EDGES).alias("bands"),
    )
    # A record that is stored several times has each edge as many times.
    labels = records.groupBy("record", "loc_code", "locality", "box", "bands").agg(F.count("*").alias("times"))
    points = stops.select(F.col("stop_lon").alias("px"), F.col("stop_lat").alias("py")).dropna().distinct()
    places = F.array(*[
        F.struct(F.lit(i).alias("level"), F.floor(px / (cell * 4.0**i)).alias("cx"), F.floor(py / (cell * 4.0**i)).alias("cy"))
        for i in grid_levels(cell)
    ])
    near = points.select("px", "py", F.inline(places)).join(locality_cells(labels, cell), ["level", "cx", "cy"])
    near = near.filter((px > box["xmin"]) & (px < box["xmax"]) & (py > box["ymin"]) & (py < box["ymax"]))
    near = near.select("px", "py", "record", "times", band_of(py).alias("band"))
    edge = F.col("edge")
    # The edges multiply the rows, so the count of tasks is fixed before they are met.
    near = near.repartition(shuffle_parts(stops), "record", "band")
    tested = near.join(polygon_edges(records), ["record", "band"]).groupBy("px", "py", "record", "part", "times").agg(
        F.count_if(G.crosses_ray(edge, px, py)).alias("crossed"), F.max(G.on_edge(edge, px, py)).alias("touched")
    )
    inside = tested.filter((F.col("crossed") / F.col("times") % 2 == 1) & ~F.col("touched")).select("px", "py", "record").distinct()
    found = F.array_repeat(F.struct("loc_code", "locality"), F.col("times").cast("int"))
    held = inside.join(labels, "record").groupBy("px", "py").agg(F.flatten(F.collect_list(found)).alias("places"))
    placed = stops.select("stop_id", F.col("stop_lon").alias("px"), F.col("stop_lat").alias("py")).join(held, ["px", "py"], "left")
    placed = placed.select("stop_id", F.explode_outer("places").alias("m"))
    return placed.select("stop_id", F.col("m.loc_code").alias("loc_code"), F.col("m.locality").alias("locality"))


def stop_locality_sets(stop_loc: DataFrame) -> DataFrame:
    """Located stops only, one row per stop with its localities as an array."""
    return (
        stop_loc.filter(F.col("loc_code").isNotNull())
        .groupBy("stop_id")
        .agg(F.collect_list(F.struct(F.col("loc_code").alias("code"), F.col("locality").alias("name"))).alias("locs"))
    )


def join_stops(calls: DataFrame, stops: DataFrame, how: str = "inner") -> DataFrame:
    """Calls with what ``stops`` says of their stop; it has each ``stop_id`` once.

    The calls of each stop are dealt into lots, so that no task gets a hub's calls whole.
    Small feeds do without.
    """
    if file_parts(calls) < STOP_LOTS:
        return calls.join(stops, "stop_id", how)
    lots = calls.withColumn("_lot", F.pmod(F.xxhash64("trip_id"), F.lit(STOP_LOTS)))
    every_lot = F.explode(F.array(*[F.lit(lot).cast("bigint") for lot in range(STOP_LOTS)]))
    dealt = lots.repartition(shuffle_parts(calls), "stop_id", "_lot")
    return dealt.join(stops.withColumn("_lot", every_lot), ["stop_id", "_lot"], how).drop("_lot")


def located_calls(calls: DataFrame, stop_loc: DataFrame, how: str = "inner") -> DataFrame:
    """Calls with the localities of their stop as ``locs``."""
    return join_stops(calls, stop_locality_sets(stop_loc), how)


def boundary_export(boundaries: DataFrame) -> DataFrame:
    """Normalised boundaries as ``loc_code, locality, wkt`` for other tools."""
    return boundaries.select("loc_code", "locality", G.to_wkt("geometry").alias("wkt"))


def hub_geometry(localities: DataFrame, hub: str) -> DataFrame:
    """The boundary record with the smallest ``record_no`` whose name equals ``hub``.

    A filter plus a top-1 per name; the filter leaves only the few records of
    one name, so the final ordering is over a handful of rows.
    """
    return (
        localities.filter(F.col("locality") == F.lit(hub))
        .orderBy("record_no")
        .limit(1)
        .select("loc_code", "locality", "record_no", "geometry")
    )


def locality_centroids(localities: DataFrame) -> DataFrame:
    """Planar area-weighted centroid and net area of each record, in stored coordinates."""
    m = localities.select("loc_code", G.area_moments("geometry").alias("m"))
    return m.select(
        "loc_code",
        F.try_divide(F.col("m.mx"), F.col("m.a")).alias("centroid_x"),
        F.try_divide(F.col("m.my"), F.col("m.a")).alias("centroid_y"),
        F.col("m.a").alias("area"),
    )


def attach_geometry(rows: DataFrame, localities: DataFrame, code_col: str = "locality_code") -> DataFrame:
    """Rows with the geometry of the record whose ``loc_code`` equals ``code_col``."""
    g = localities.select(F.col("loc_code").alias("_code"), "geometry")
    return rows.join(g, rows[code_col] == g["_code"], "left").drop("_code")


def reproject_to_wgs84(boundaries: DataFrame, crs: str | int, column: str = "geometry") -> DataFrame:
    """Boundaries with every vertex converted from ``crs`` to longitude/latitude degrees.

    Nesting and vertex order are kept.  Geographic layers pass unchanged; an
    unsupported coordinate system raises ``ValueError``.
    """
    from hubreach.functions.projection import to_wgs84_point

    point = to_wgs84_point(crs)
    g = F.transform(column, lambda p: F.transform(p, lambda r: F.transform(r, point)))
    return boundaries.withColumn(column, g.cast(G.GEOMETRY_TYPE))
