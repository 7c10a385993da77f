"""Jobs over the locality boundary layer and the stop-to-locality join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubreach import DEFAULT_AS_OF, DEFAULT_HUB
from hubreach.operators import service_km as K
from hubreach.operators import spatial as SP
from hubreach.operators import typing as TY
from hubreach.plans.timetable import route_trips, typed_shapes, typed_stops, typed_trips
from hubreach.plans.workspace import run_folder, store_table
from hubreach.sources.feed import Feed
from hubreach.sources.summary_files import write_parquet


def localities(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The boundary layer as stored."""
    return Feed(spark, feed_dir).localities()


def boundary_normalize(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Boundaries reduced to code, name (null filled) and geometry."""
    return SP.boundary_normalize(localities(spark, feed_dir))


def stop_locality(spark: SparkSession, feed_dir: str, cell: float = SP.DEFAULT_CELL_DEGREES) -> DataFrame:
    """Every stop with the locality records strictly containing it (lazy)."""
    return SP.stop_locality(typed_stops(spark, feed_dir), boundary_normalize(spark, feed_dir), cell)


def boundary_export(spark: SparkSession, feed_dir: str, output: str | None = None) -> DataFrame:
    """Write normalised boundaries as code, name and WKT Parquet; return the stored rows."""
    out = output or run_folder(spark, "boundaries")
    write_parquet(SP.boundary_export(boundary_normalize(spark, feed_dir)), out)
    return spark.read.parquet(out)


def stop_locality_join(
    spark: SparkSession, feed_dir: str, export: str | None = None, cell: float = SP.DEFAULT_CELL_DEGREES
) -> DataFrame:
    """The stop-to-locality table, after exporting the boundaries it used."""
    boundary_export(spark, feed_dir, export)
    return stop_locality(spark, feed_dir, cell)


def typed_stop_locality(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stop-to-locality table with text stop id and code."""
    return TY.typed_stop_locality(stop_locality(spark, feed_dir))


def hub_geometry(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB) -> DataFrame:
    """The first boundary record named like the hub."""
    return SP.hub_geometry(localities(spark, feed_dir), hub)


def locality_centroids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Planar area-weighted centroid of every record."""
    return SP.locality_centroids(localities(spark, feed_dir))


def locality_service_km(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Vehicle kilometres of the week inside every locality, per mode."""
    lines = K.run_lines(route_trips(spark, feed_dir, as_of), typed_trips(spark, feed_dir), typed_shapes(spark, feed_dir))
    return K.locality_service_km(store_table(lines, "lines"), localities(spark, feed_dir))
