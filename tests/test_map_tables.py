"""Map and boundary jobs with values worked out from the three squares of the golden feed."""

import json

import pytest

from golden_feed import write_golden_feed
from hubreach.operators.validation import validate_calls
from hubreach.plans import hub, report, spatial, summary, timetable
from hubreach.sources.feed import conform, FEED_COLUMNS


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden_feed(spark, str(tmp_path_factory.mktemp("golden")))


def test_features_are_written_and_returned(spark, golden, scratch):
    rows = hub.hub_geojson_features(spark, golden, "Hub", output=f"{scratch}/features").collect()
    written = {r[0] for r in spark.read.text(f"{scratch}/features").collect()}
    assert {r.feature for r in rows} == written and {r.loc_code for r in rows} == {"001", "002"}
    alder = json.loads(next(r.feature for r in rows if r.loc_code == "001"))
    assert alder["properties"] == {"locality_code": "001", "locality": "Alder", "number_of_routes": 3}
    assert alder["geometry"]["type"] == "MultiPolygon" and alder["geometry"]["coordinates"][0][0][1] == [0.125, 0.0]


def test_centre_and_polygons_of_connected_localities(spark, golden):
    centre = hub.result_centre(spark, golden, "Hub").first()
    assert tuple(centre) == (pytest.approx(0.125), pytest.approx(0.0625), pytest.approx(0.125), pytest.approx(0.0625), 2)
    placed = {r.locality_code: (r.number_of_routes, len(r.geometry[0][0])) for r in hub.attach_geometry(spark, golden, "Hub").collect()}
    assert placed == {"001": (3, 5), "002": (1, 5)}


def test_exported_boundaries(spark, golden, scratch):
    spatial.boundary_export(spark, golden, f"{scratch}/boundaries")
    stored = {r.loc_code: r.wkt for r in spark.read.parquet(f"{scratch}/boundaries").collect()}
    assert stored["001"] == "MULTIPOLYGON (((0.0 0.0, 0.125 0.0, 0.125 0.125, 0.0 0.125, 0.0 0.0)))" and len(stored) == 3


def test_typed_stop_locality(spark, golden):
    found = spatial.typed_stop_locality(spark, golden)
    assert dict(found.dtypes) == {"stop_id": "string", "loc_code": "string", "locality": "string"}
    assert {r.stop_id for r in found.filter("loc_code is null").collect()} == {"e1", "x1"}


def test_quadrants_of_every_hub(spark, golden):
    found = hub.all_hubs_accessibility_quadrants(spark, golden)
    one = hub.accessibility_quadrants(spark, golden, "Hub")
    assert sorted(map(tuple, found.filter("hub = 'Hub'").drop("hub").collect())) == sorted(map(tuple, one.collect()))
    assert {r.hub for r in found.collect()} == {"Birch", "Hub"}


def test_approximate_results_of_small_groups_are_exact(spark, golden):
    exact, near = (sorted(map(str, f(spark, golden, "Hub").collect())) for f in (hub.connected_locality_counts, hub.approx_connected_locality_counts))
    assert exact == near
    medians = {tuple(r)[:-1]: r.travel_time_median for r in summary.approx_od_mode_medians(spark, golden).collect()}
    for row in summary.summary_frame(spark, golden).collect():
        assert row.travel_time_min <= medians[tuple(row)[:-1]] <= row.travel_time_max


def test_report_stores_every_table(spark, golden, scratch):
    index = {r.table_name: r for r in report.hub_connectivity_report(spark, golden, None, output=f"{scratch}/report").collect()}
    assert index["localities"].row_count == 3 and index["hub_connection_rows"].row_count == 12
    for name, row in index.items():
        assert spark.read.parquet(row.path).count() == row.row_count, name


def test_calls_that_pass_stay_as_they_are(spark, golden, scratch):
    columns = FEED_COLUMNS["stop_times"]
    calls = conform(spark.read.parquet(f"{golden}/stop_times.parquet"), columns)
    first = calls.filter("trip_id = 't1' and stop_id = 'a1'")
    odd = spark.createDataFrame([("t1", "8", "8:00:00", "a1", 1), ("none", "8:00:00", None, "a1", 1), ("t1", None, None, "none", 1)] * 2,
                                "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int")
    passed, failed = validate_calls(calls.union(first).union(first).union(conform(odd, columns)), *(spark.read.parquet(f"{golden}/{t}.parquet") for t in ("trips", "stops")))
    assert passed.exceptAll(calls).count() == calls.exceptAll(passed).count() == 0
    assert sorted(r.reason for r in failed.collect()) == ["bad_time"] * 2 + ["repeat"] * 2 + ["unknown_stop"] * 2 + ["unknown_trip"] * 2
    assert timetable.feed_row_validation(spark, golden, f"{scratch}/checked").count() == 0
    assert spark.read.parquet(f"{scratch}/checked").count() == calls.count()
