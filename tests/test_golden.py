import pytest

from golden_feed import GOLDEN_SUMMARY, write_golden_feed
from hubreach.plans import spatial, summary, timetable


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden_feed(spark, str(tmp_path_factory.mktemp("golden")))


def test_stop_pairs(spark, golden):
    pairs = summary.stop_pairs(spark, golden).collect()
    assert len(pairs) == 16
    t7 = {(p["from_stop_id"], p["to_stop_id"]): p["travel_time"] for p in pairs if p["trip_id"] == "t7"}
    assert t7 == {("a1", "b1"): 0.0, ("a1", "h1"): 12.0, ("b1", "h1"): 11.0}
    t10 = {(p["from_stop_id"], p["to_stop_id"]): p["travel_time"] for p in pairs if p["trip_id"] == "t10"}
    assert t10[("h1", "b1")] == 0.0


def test_stop_locality(spark, golden):
    got = {(r["stop_id"], r["loc_code"]) for r in spatial.stop_locality(spark, golden).collect()}
    assert got == {("a1", "001"), ("a2", "001"), ("b1", "002"), ("h1", "003"), ("e1", None), ("x1", None)}


def test_summary(spark, golden):
    rows = [tuple(r) for r in summary.summary_frame(spark, golden).collect()]
    assert sorted(rows) == sorted(GOLDEN_SUMMARY)


def test_summary_csv_roundtrip(spark, golden, scratch):
    stored = summary.weekly_transit_summary(spark, golden, output=scratch + "/summary")
    assert sorted(tuple(r) for r in stored.collect()) == sorted(GOLDEN_SUMMARY)
    again = summary.weekly_transit_summary(spark, golden, output=scratch + "/summary")
    assert again.count() == len(GOLDEN_SUMMARY)


def test_rollup_levels(spark, golden):
    l2 = {(r["route_short_name"], r["weekday"], r["weekend"], r["from_loc_code"], r["to_loc_code"]): r
          for r in summary.od_route_stats(spark, golden).collect()}
    r10 = l2[("10", 1, 0, "001", "003")]
    assert r10["number_of_trips"] == 1.5 and r10["travel_time"] == pytest.approx(22.5)
    l3 = [r for r in summary.od_mode_stats(spark, golden).collect()
          if (r["route_type"], r["weekday"], r["from_loc_code"], r["to_loc_code"]) == (3, 1, "001", "003")]
    assert l3[0]["trips_sum"] == 2.5 and l3[0]["time_median"] == pytest.approx(26.25)


def test_week_selection(spark, golden):
    services = {r["service_id"] for r in timetable.active_services(spark, golden).collect()}
    assert services == {"WK", "FR", "SA", "SU", "ALL"}
    status = {r["route_short_name"]: (r["weekday"], r["weekend"]) for r in timetable.route_weekly_status(spark, golden).collect()}
    assert status == {"10": (1, 1), "RL": (1, 1), "20": (1, 0)}


def test_all_weeks_block_equals_week(spark, golden, scratch):
    weeks = summary.weekly_summary_all_weeks(spark, golden, "2026-01-05", "2026-01-19", output=scratch + "/weeks")
    block = [tuple(r)[1:] for r in weeks.filter("week_start = date'2026-01-12'").collect()]
    assert sorted(block) == sorted(GOLDEN_SUMMARY)
    first = weeks.filter("week_start = date'2026-01-05'").count()
    assert first > 0
    again = summary.weekly_summary_all_weeks(spark, golden, "2026-01-19", "2026-01-19", output=scratch + "/weeks")
    assert again.filter("week_start = date'2026-01-12'").count() == len(GOLDEN_SUMMARY)
