"""Work that must be spread further the larger a feed is."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hubreach.operators import pairs as P
from hubreach.operators import rollup as R
from hubreach.operators.spatial import STOP_LOTS, located_calls
from hubreach.operators.validation import classify_calls
from hubreach.plans import summary
from hubreach.sources import feed


@pytest.fixture()
def small_parts(monkeypatch):
    """Any feed counts as a large one."""
    monkeypatch.setattr(feed, "PART_BYTES", 20_000)


def test_shuffles_get_more_partitions_with_larger_files(spark, sf001, small_parts):
    calls = feed.read_table(spark, sf001, "stop_times")
    session = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert feed.shuffle_parts(calls) > 4 * session
    assert feed.shuffle_parts(spark.range(5).toDF("trip_id")) == session
    timetable = summary.weekly_timetable(spark, sf001)
    arrays = P.trip_call_arrays(P.timed_calls(timetable), ["trip_id", *P.TRIP_ATTRIBUTES])
    assert arrays.rdd.getNumPartitions() > 4 * session


@pytest.fixture()
def hub_calls(spark, scratch, monkeypatch):
    """A call at the same stop for each of 2,000 trips, in a file of just enough parts for lots."""
    columns = ["id as trip_id", "'S' as stop_id", "1 as stop_sequence", "'08:00:00' as arrival_time", "'08:00:00' as departure_time"]
    spark.range(2000).selectExpr(*columns).coalesce(1).write.parquet(f"{scratch}/calls")
    calls = spark.read.parquet(f"{scratch}/calls")
    monkeypatch.setattr(feed, "PART_BYTES", 1)
    monkeypatch.setattr(feed, "PART_BYTES", feed.file_parts(calls) // STOP_LOTS)
    return calls


def tasks_with_rows(rows):
    return rows.groupBy(F.spark_partition_id()).count().count()


def test_a_hubs_calls_are_placed_by_several_tasks(spark, hub_calls):
    stops = spark.createDataFrame([("S", "1", "A"), ("S", "2", "B")], "stop_id string, loc_code string, locality string")
    placed = located_calls(hub_calls, stops, "left")
    assert placed.count() == 2000 and {len(r.locs) for r in placed.collect()} == {2}
    assert tasks_with_rows(placed) > 3


def test_a_hubs_calls_are_checked_by_several_tasks(spark, hub_calls):
    trips = spark.range(1000).select(F.col("id").alias("trip_id"))
    checked = classify_calls(hub_calls, trips, spark.createDataFrame([("S",), ("S",)], "stop_id string"))
    assert checked.groupBy("reason").count().orderBy("reason").collect() == [(None, 1000), ("unknown_trip", 1000)]
    assert tasks_with_rows(checked) > 3


def test_spreading_changes_no_row_of_the_summary(spark, sf001, monkeypatch):
    def rows():
        return sorted(map(tuple, summary.summary_frame(spark, sf001).collect()))

    expected = rows()
    monkeypatch.setattr(feed, "PART_BYTES", 50_000)
    assert expected and rows() == expected


def test_rows_repeated_for_each_week_are_not_shuffled(spark):
    flags = ", ".join(f"{day} int" for day in R.DAYS)
    places = ", ".join(f"{key} string" for key in R.LOC_KEYS)
    schema = f"first_active date, last_active date, route_type int, route_short_name string, {places}, weekday int, weekend int, {flags}, number_of_trips long, h_sum long, n_pairs long"
    weeks = (dt.date(2026, 1, 5), dt.date(2026, 1, 19))
    sums = spark.createDataFrame([(*weeks, 3, "7", "a", "b", "A", "B", 1, 0, 1, 1, 1, 1, 1, 0, 0, 4, 6000, 6)], schema)
    keys = ["week_start"]
    level1 = R.pattern_means(R.patterns_by_week(sums, ["first_active", "last_active"]), keys)
    found = R.transit_summary(R.mode_stats(R.route_stats(level1, keys), keys), keys)
    assert sorted((r.week_start.day, r.number_of_trips_per_day, r.travel_time_median) for r in found.collect()) == [(5, 4, 10), (12, 4, 10), (19, 4, 10)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "Exchange" not in plan[: plan.index("Generate")] and "Exchange" in plan
