"""File readers, call validation and plan shape."""

import os

from pyspark.sql import functions as F

from hubreach.operators.validation import validate_calls
from hubreach.plans import summary
from hubreach.sources import feed


def test_csv_binds_by_header(spark, scratch):
    path = os.path.join(scratch, "trips.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\ufeffservice_id,trip_headsign,trip_id,route_id,direction_id\n")
        f.write('WK,"Say ""hi"", then go",007,R1,1\n')
        f.write("WK,,008,R1,\n")
    got = feed.scan_feed_csv(spark, path, "trips").collect()
    assert got[0]["trip_id"] == "007" and got[0]["trip_headsign"] == 'Say "hi", then go'
    assert got[0]["block_id"] is None and got[1]["trip_headsign"] is None and got[1]["direction_id"] is None
    assert got[0]["direction_id"] == "1"


def test_validation_reasons(spark):
    # Made-up call rows: one unknown trip, one unknown stop, one junk time, a row three times.
    stop_times = spark.createDataFrame(
        [("T1", "08:00:00", "08:00:00", "S1", 1), ("T9", "08:00:00", "08:00:00", "S1", 2),
         ("T1", "08:05:00", "08:05:00", "S9", 3), ("T1", "24:5", "08:05:00", "S1", 4),
         ("T1", None, None, "S2", 5), ("T1", "09:00:00", "09:00:00", "S2", 6),
         ("T1", "09:00:00", "09:00:00", "S2", 6), ("T1", "09:00:00", "09:00:00", "S2", 6)],
        "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int",
    )
    trips = spark.createDataFrame([("T1",)], "trip_id string")
    stops = spark.createDataFrame([("S1",), ("S2",)], "stop_id string")
    passed, bad = validate_calls(stop_times, trips, stops)
    reasons = sorted((r["stop_sequence"], r["reason"]) for r in bad.collect())
    assert reasons == [(2, "unknown_trip"), (3, "unknown_stop"), (4, "bad_time"), (6, "repeat"), (6, "repeat")]
    assert passed.count() == 3


def test_flagship_plan_has_no_python_or_cartesian(spark, sf001):
    plan = summary.summary_frame(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "Generate" in plan


def test_pairs_independent_of_partitioning(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = summary.summary_frame(spark, sf001).agg(F.sum("number_of_trips_per_day"), F.count("*")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = summary.summary_frame(spark, sf001).agg(F.sum("number_of_trips_per_day"), F.count("*")).first()
    assert tuple(a) == tuple(b)
