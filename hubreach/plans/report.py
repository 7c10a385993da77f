"""The whole hub analysis as one job.

The weekly summary is stored once, or read if an earlier job stored it; every hub table is then derived from the stored copy and written as Parquet
under one output folder, one sub-folder per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubreach import DEFAULT_AS_OF, DEFAULT_HUB
from hubreach.operators import hub as H
from hubreach.operators import spatial as SP
from hubreach.plans.spatial import localities
from hubreach.plans.stored import stored_summary
from hubreach.plans.workspace import run_folder


def hub_tables(summary: DataFrame, boundaries: DataFrame, hub: str | None) -> dict[str, DataFrame]:
    """Every hub analysis table from one summary, keyed by table name.

    Polygons are in ``localities`` alone, for maps to join by code.
    """
    rows = H.hub_connection_rows(summary, hub)
    counts = H.connected_locality_counts(rows)
    combos = H.locality_mode_combo(rows)
    shared = H.shared_mode_localities(rows)
    gaps = H.mode_time_gap(shared)
    by_mode = H.service_drop_by_mode(rows)
    metrics = H.accessibility_metrics(rows)
    thresholds = H.accessibility_thresholds(metrics)
    quadrants = H.accessibility_quadrants(metrics, thresholds)
    routes = H.direct_routes_by_locality(rows)
    centroids = SP.locality_centroids(boundaries)
    return {
        "hub_connection_rows": rows,
        "direct_routes_by_locality": routes,
        "localities": boundaries.select("loc_code", "geometry"),
        "connected_locality_counts": counts,
        "locality_mode_combo": combos,
        "mode_combo_counts": H.mode_combo_counts(combos),
        "mode_combo_weekend_drop": H.mode_combo_weekend_drop(rows),
        "mode_weekend_drop": H.mode_weekend_drop(counts),
        "travel_time_ecdf": H.travel_time_ecdf(rows),
        "travel_time_histogram": H.travel_time_histogram(rows),
        "shared_mode_localities": shared,
        "mode_time_gap": gaps,
        "mode_gap_cumulative": H.mode_gap_cumulative(gaps),
        "mode_gap_scaled": H.mode_gap_scaled(gaps),
        "faster_mode_label": H.faster_mode_label(gaps),
        "reach_share": H.reach_share(rows),
        "reach_curve": H.reach_curve(rows),
        "reach_split": H.reach_split(rows),
        "service_drop_by_mode": by_mode,
        "service_drop_by_locality": H.service_drop_by_locality(by_mode),
        "accessibility_metrics": metrics,
        "accessibility_thresholds": thresholds,
        "accessibility_quadrants": quadrants,
        "quadrant_counts": H.quadrant_counts(quadrants),
        "quadrant_by_mode_combo": H.quadrant_by_mode_combo(rows, quadrants),
        "result_centre": routes.join(centroids, routes["locality_code"] == centroids["loc_code"]).groupBy("hub").agg(
            F.avg("centroid_x").alias("mean_x"), F.avg("centroid_y").alias("mean_y"),
            F.median("centroid_x").alias("median_x"), F.median("centroid_y").alias("median_y"),
            F.count("*").alias("n"),
        ),
    }


def hub_connectivity_report(
    spark: SparkSession, feed_dir: str, hub: str | None = DEFAULT_HUB, as_of=DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Write every hub table for ``hub`` (every locality when None); return an index of them.

    The index has one row per table: its name, folder and row count.
    """
    summary = stored_summary(spark, feed_dir, as_of)
    out = (output or run_folder(spark, "hub-report")).rstrip("/")
    tables = hub_tables(summary, localities(spark, feed_dir), hub)
    index = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "table_name string, path string, row_count bigint")
