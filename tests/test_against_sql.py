"""The Spark jobs against independently written DuckDB SQL over the raw tables."""

import duckdb
import pandas as pd
import pytest

from hubreach.plans import reference_sql as RS
from hubreach.plans import hub, spatial, summary, timetable

TABLES = ["stops", "routes", "trips", "stop_times", "calendar", "calendar_dates", "shapes", "localities"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def same_rows(spark_df, duck_df, float_places=6):
    a = spark_df.toPandas()
    b = duck_df[list(a.columns)]

    def norm(df):
        df = df.copy()
        for c in df.columns:
            if df[c].dtype.kind == "M":
                df[c] = df[c].dt.date
            elif df[c].dtype.kind in "fiu" or str(df[c].dtype) in ("Int64", "Int32"):
                df[c] = df[c].astype("float64").round(float_places)
            df[c] = df[c].astype(object).where(df[c].notna(), None).astype(str)
        return df.sort_values(list(df.columns)).reset_index(drop=True)

    a, b = norm(a), norm(b)
    assert len(a) == len(b)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def close_rows(spark_df, duck_df, keys):
    a = spark_df.toPandas().set_index(keys).sort_index()
    b = duck_df.set_index(keys)[list(a.columns)].sort_index()
    assert len(a) == len(b)
    assert a.index.equals(b.index)
    for c in a.columns:
        if a[c].dtype.kind == "f":
            assert ((a[c] - b[c]).abs() < 1e-9).all(), c
        else:
            assert (a[c].astype(str) == b[c].astype(str)).all(), c


def test_stop_locality(spark, sf001, duck):
    same_rows(spatial.stop_locality(spark, sf001), duck.execute(RS.STOP_LOCALITY_JOIN).df())


def test_summary(spark, sf001, duck):
    same_rows(summary.summary_frame(spark, sf001), duck.execute(RS.WEEKLY_TRANSIT_SUMMARY).df())


def test_pattern_stats(spark, sf001, duck):
    from hubreach.operators.rollup import PATTERN_KEY
    close_rows(summary.od_pattern_stats(spark, sf001), duck.execute(RS.OD_PATTERN_STATS).df(), PATTERN_KEY)


def test_mode_stats(spark, sf001, duck):
    from hubreach.operators.rollup import SUMMARY_KEY
    close_rows(summary.od_mode_stats(spark, sf001), duck.execute(RS.OD_MODE_STATS).df(), SUMMARY_KEY)


def test_stop_pairs(spark, sf001, duck):
    got = summary.stop_pairs(spark, sf001).groupBy().agg({"travel_time": "sum", "*": "count"}).first()
    want = duck.execute("WITH " + RS.WEEKLY_TIMETABLE_SQL + "," + RS.STOP_PAIRS_SQL +
                        " SELECT count(*), sum(travel_time) FROM pairs").fetchone()
    assert got["count(1)"] == want[0]
    assert got["sum(travel_time)"] == pytest.approx(want[1], rel=1e-12)


JOBS = {
    "stop_pairs_by_route": lambda s, d: summary.stop_pairs(s, d),
    "active_services": timetable.active_services,
    "trip_day_flags": timetable.trip_day_flags,
    "typed_calendar": timetable.typed_calendar,
    "typed_stop_times": timetable.typed_stop_times,
    "service_week": timetable.service_week,
    "route_weekly_status": timetable.route_weekly_status,
    "typed_stops": timetable.typed_stops,
    "typed_trips": timetable.typed_trips,
    "typed_routes": timetable.typed_routes,
    "typed_shapes": timetable.typed_shapes,
    "typed_calendar_dates": timetable.typed_calendar_dates,
    "feed_table_counts": timetable.feed_table_counts,
    "active_trips": timetable.active_trips,
    "route_trips": timetable.route_trips,
    "weekly_timetable": timetable.weekly_timetable,
    "boundary_normalize": spatial.boundary_normalize,
    "hub_geometry": spatial.hub_geometry,
    "route_status_join": timetable.route_status_join,
    "od_pairs": summary.od_pairs,
}


@pytest.mark.parametrize(
    "name",
    ["hub_connection_rows", "direct_routes_by_locality", "connected_locality_counts", "service_drop_by_mode",
     "accessibility_metrics", "reach_share", "all_hubs_connected_counts", "all_hubs_reach_share",
     "active_services", "trip_day_flags", "stop_pairs_by_route", "locality_mode_combo", "mode_combo_counts",
     "travel_time_histogram", "travel_time_ecdf", "reach_split", "shared_mode_localities", "mode_time_gap",
     "reach_curve", "typed_calendar", "typed_stop_times", "service_week", "route_weekly_status",
     "accessibility_thresholds", "accessibility_quadrants", "quadrant_counts", "mode_gap_cumulative",
     "mode_gap_scaled", "faster_mode_label", "mode_weekend_drop", "service_drop_by_locality", "typed_stops",
     "typed_trips", "typed_routes", "typed_shapes", "typed_calendar_dates", "feed_table_counts", "active_trips",
     "route_trips", "weekly_timetable", "boundary_normalize", "hub_geometry", "mode_combo_weekend_drop",
     "hub_leg_reach", "route_status_join", "od_pairs", "quadrant_by_mode_combo", "all_hubs_service_drop"],
)
def test_query_against_sql(spark, sf001, duck, name):
    job = JOBS.get(name) or getattr(hub, name)
    got = job(spark, sf001)
    want = duck.execute(RS.BY_QUERY[name]).df()
    if "geometry" in got.columns:
        # Geometry passes through unchanged on both sides; compare its vertex count.
        from pyspark.sql import functions as F
        from hubreach.functions.geometry import vertices
        got = got.withColumn("geometry", F.size(vertices("geometry")))
        want["geometry"] = want["geometry"].map(lambda g: sum(len(r) for p in g for r in p))
    same_rows(got, want)
