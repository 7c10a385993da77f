"""Hub connectivity jobs: each reads the weekly summary and returns one analysis
table for one hub, or for every locality as hub.

The first job over a feed and week computes and stores the summary; later ones
read the stored copy and no calls.

Single-hub jobs drop the ``hub`` column; the all-hub jobs keep it as their
first key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubreach import DEFAULT_AS_OF, DEFAULT_HUB
from hubreach.functions import geometry as G
from hubreach.operators import hub as H
from hubreach.operators import spatial as SP
from hubreach.plans.spatial import localities
from hubreach.plans.stored import stored_summary
from hubreach.plans.workspace import run_folder, store_table
from hubreach.sources.summary_files import write_text_lines


def _rows(spark, feed_dir, hub, as_of) -> DataFrame:
    return H.hub_connection_rows(stored_summary(spark, feed_dir, as_of), hub)


def _single(df: DataFrame) -> DataFrame:
    return df.drop("hub")


def hub_connection_rows(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Summary rows touching the hub with mode, day type and the other end."""
    return _single(_rows(spark, feed_dir, hub, as_of))


def direct_routes_by_locality(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekday direct routes into the hub per connected locality."""
    return _single(H.direct_routes_by_locality(_rows(spark, feed_dir, hub, as_of)))


def connected_locality_counts(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct connected localities overall, by mode, day type and both."""
    return _single(H.connected_locality_counts(_rows(spark, feed_dir, hub, as_of)))


def approx_connected_locality_counts(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """As ``connected_locality_counts`` with approximate distinct counting."""
    return _single(H.connected_locality_counts(_rows(spark, feed_dir, hub, as_of), approximate=True))


def locality_mode_combo(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mode combination serving each connected locality."""
    return _single(H.locality_mode_combo(_rows(spark, feed_dir, hub, as_of)))


def mode_combo_counts(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Localities per mode combination with share."""
    return _single(H.mode_combo_counts(H.locality_mode_combo(_rows(spark, feed_dir, hub, as_of))))


def mode_combo_weekend_drop(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekday versus weekend localities per mode combination."""
    return _single(H.mode_combo_weekend_drop(_rows(spark, feed_dir, hub, as_of)))


def mode_weekend_drop(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekday versus weekend localities per mode."""
    return _single(H.mode_weekend_drop(H.connected_locality_counts(_rows(spark, feed_dir, hub, as_of))))


def travel_time_ecdf(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cumulative distribution of weekday median times per mode."""
    return _single(H.travel_time_ecdf(_rows(spark, feed_dir, hub, as_of)))


def travel_time_histogram(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF, width: int = 5) -> DataFrame:
    """Weekday median times per mode in fixed-width bins."""
    return _single(H.travel_time_histogram(_rows(spark, feed_dir, hub, as_of), width))


def shared_mode_localities(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekday bus and rail rows of localities served by both."""
    return _single(H.shared_mode_localities(_rows(spark, feed_dir, hub, as_of)))


def _gaps(spark, feed_dir, hub, as_of):
    return H.mode_time_gap(H.shared_mode_localities(_rows(spark, feed_dir, hub, as_of)))


def mode_time_gap(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bus minus rail weekday time per locality served by both."""
    return _single(_gaps(spark, feed_dir, hub, as_of))


def mode_gap_cumulative(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cumulative count and share of localities by growing gap."""
    return _single(H.mode_gap_cumulative(_gaps(spark, feed_dir, hub, as_of)))


def mode_gap_scaled(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gap scaled to 0-1 across the hub's localities."""
    return _single(H.mode_gap_scaled(_gaps(spark, feed_dir, hub, as_of)))


def faster_mode_label(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which mode is faster per locality, as a sentence."""
    return _single(H.faster_mode_label(_gaps(spark, feed_dir, hub, as_of)))


def reach_share(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF, minutes: int = 30) -> DataFrame:
    """Codes reaching the hub within ``minutes`` on weekdays, and their share."""
    return H.reach_share(_rows(spark, feed_dir, hub, as_of), minutes, per_hub=False)


def hub_outbound_reach(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF, minutes: int = 30) -> DataFrame:
    """Codes that the hub reaches within ``minutes`` on weekdays, and their share."""
    return H.reach_share(_rows(spark, feed_dir, hub, as_of), minutes, per_hub=False, outbound=True)


def reach_curve(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Names reaching the hub within each threshold 0-60 minutes, per mode."""
    return _single(H.reach_curve(_rows(spark, feed_dir, hub, as_of)))


def reach_split(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF, minutes: int = 30) -> DataFrame:
    """Bus and rail weekday rows split by reachability within ``minutes``."""
    return _single(H.reach_split(_rows(spark, feed_dir, hub, as_of), minutes))


def service_drop_by_mode(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekday versus weekend daily trips per locality and mode."""
    return _single(H.service_drop_by_mode(_rows(spark, feed_dir, hub, as_of)))


def service_drop_by_locality(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekday versus weekend daily trips per locality name."""
    return _single(H.service_drop_by_locality(H.service_drop_by_mode(_rows(spark, feed_dir, hub, as_of))))


def accessibility_metrics(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekday trips and fastest time per locality name."""
    return _single(H.accessibility_metrics(_rows(spark, feed_dir, hub, as_of)))


def accessibility_thresholds(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quadrant cut points with the ranges of both measures."""
    return H.accessibility_thresholds(H.accessibility_metrics(_rows(spark, feed_dir, hub, as_of)), per_hub=False)


def _quadrants(rows):
    m = H.accessibility_metrics(rows)
    return H.accessibility_quadrants(m, H.accessibility_thresholds(m))


def accessibility_quadrants(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fast/slow and frequent/infrequent class per locality."""
    return _single(_quadrants(_rows(spark, feed_dir, hub, as_of)))


def quadrant_counts(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Localities per accessibility quadrant."""
    return _single(H.quadrant_counts(_quadrants(_rows(spark, feed_dir, hub, as_of))))


def quadrant_by_mode_combo(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quadrants against weekday mode combinations."""
    rows = _rows(spark, feed_dir, hub, as_of)
    return _single(H.quadrant_by_mode_combo(rows, _quadrants(rows)))


def hub_leg_reach(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF, max_legs: int = 3) -> DataFrame:
    """Fewest weekday direct legs from each code into the hub."""
    return H.hub_leg_reach(stored_summary(spark, feed_dir, as_of), hub, max_legs)


def attach_geometry(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekday direct routes per locality with the locality polygon."""
    routes = direct_routes_by_locality(spark, feed_dir, hub, as_of)
    return SP.attach_geometry(routes, localities(spark, feed_dir)).select(
        "locality_code", "locality", "number_of_routes", "geometry"
    )


def result_centre(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean and median centroid of the hub's directly connected localities."""
    routes = direct_routes_by_locality(spark, feed_dir, hub, as_of)
    c = SP.locality_centroids(localities(spark, feed_dir))
    j = routes.join(c, routes["locality_code"] == c["loc_code"])
    return j.agg(
        F.avg("centroid_x").alias("mean_x"), F.avg("centroid_y").alias("mean_y"),
        F.median("centroid_x").alias("median_x"), F.median("centroid_y").alias("median_y"),
        F.count("*").alias("n"),
    )


def hub_geojson_features(
    spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Weekday direct routes per locality as GeoJSON features, written one per line."""
    routes = direct_routes_by_locality(spark, feed_dir, hub, as_of)
    g = SP.attach_geometry(routes, localities(spark, feed_dir))
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct("locality_code", "locality", "number_of_routes").alias("properties"),
            G.geojson_geometry("geometry").alias("geometry"),
        ),
        {"ignoreNullFields": "false"},
    )
    features = store_table(g.select(F.col("locality_code").alias("loc_code"), feature.alias("feature")), "features")
    write_text_lines(features, "feature", output or run_folder(spark, "hub-features"))
    return features


def hub_map_layers(spark: SparkSession, feed_dir: str, hub: str = DEFAULT_HUB, as_of=DEFAULT_AS_OF, minutes: int = 30) -> DataFrame:
    """Every map of the hub in one table: each coloured locality with value, label and polygon."""
    layers = H.map_layers(_rows(spark, feed_dir, hub, as_of), minutes)
    return _single(SP.attach_geometry(layers, localities(spark, feed_dir)))


def _all_rows(spark, feed_dir, as_of):
    return H.hub_connection_rows(stored_summary(spark, feed_dir, as_of), None)


def all_hubs_connected_counts(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For every destination locality, distinct origin names overall and by day type."""
    s = stored_summary(spark, feed_dir, as_of)
    return s.groupBy(F.col("to_locality").alias("hub")).agg(
        F.count_distinct("from_locality").alias("connected"),
        F.count_distinct(F.when(F.col("weekday") == 1, F.col("from_locality"))).alias("weekday_connected"),
        F.count_distinct(F.when(F.col("weekday") == 0, F.col("from_locality"))).alias("weekend_connected"),
    )


def all_hubs_reach_share(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, minutes: int = 30) -> DataFrame:
    """For every destination locality, the share of weekday origin codes within ``minutes``."""
    s = stored_summary(spark, feed_dir, as_of).filter(F.col("weekday") == 1)
    agg = s.groupBy(F.col("to_locality").alias("hub")).agg(
        F.count_distinct(F.when(F.col("travel_time_median") <= minutes, F.col("from_loc_code"))).alias("reachable_codes"),
        F.count_distinct("from_loc_code").alias("total_codes"),
    )
    return agg.select("hub", "reachable_codes", "total_codes",
                      F.try_divide(F.col("reachable_codes").cast("double"), F.col("total_codes")).alias("share"))


def all_hubs_accessibility_quadrants(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accessibility quadrants of every hub's connected localities, per hub."""
    return _quadrants(_all_rows(spark, feed_dir, as_of))


def all_hubs_service_drop(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekend loss of daily trips into every hub, per connected locality name."""
    return H.service_drop_by_locality(H.service_drop_by_mode(_all_rows(spark, feed_dir, as_of)))
