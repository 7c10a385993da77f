"""How a day's direct trips between two localities are spread over the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubreach.operators.pairs import explode_pairs, timed_calls, trip_call_arrays
from hubreach.operators.rollup import LOC_KEYS
from hubreach.operators.spatial import located_calls


def pair_departures(timetable: DataFrame, stop_loc: DataFrame, day: str) -> DataFrame:
    """When each trip of ``day`` first leaves one locality for another: trips counted by pair and ``departure``.

    A trip leaves at the earliest departure of the calls in the first locality that a
    later call in the other one follows.  Calls outside every locality are left out
    before pairing, and pairs are reduced inside their trip.
    """
    calls = located_calls(timed_calls(timetable).filter(F.col(day) == 1), stop_loc)
    pairs = explode_pairs(trip_call_arrays(calls, ["trip_id"], extra=[F.col("locs").alias("locs")]))
    pairs = pairs.select("trip_id", F.explode("a.locs").alias("f"), "b.locs", F.col("a.dep").alias("departure"))
    pairs = pairs.select("trip_id", "f", F.explode("locs").alias("t"), "departure").filter("f.code != t.code")
    ends = [F.col("f.code").alias("from_loc_code"), F.col("t.code").alias("to_loc_code"), F.col("f.name").alias("from_locality"), F.col("t.name").alias("to_locality")]
    trips = pairs.groupBy("trip_id", *ends).agg(F.min("departure").alias("departure"))
    return trips.groupBy(*LOC_KEYS, "departure").agg(F.count("*").alias("trips"))


def departure_gaps(departures: DataFrame) -> DataFrame:
    """First and last departure of each pair and the longest and median gap between neighbours.

    Trips that leave together have gaps of 0; a single trip has none.  However many
    trips a pair has, its window holds one row for each second with a departure.
    """
    before = F.lag("departure").over(Window.partitionBy(*LOC_KEYS).orderBy("departure"))
    gaps = F.array(
        F.struct((F.col("departure") - before).alias("gap"), F.lit(1).cast("bigint").alias("times"), F.col("trips").alias("counted")),
        F.struct(F.lit(0).alias("gap"), (F.col("trips") - 1).alias("times"), F.lit(0).cast("bigint").alias("counted")),
    )
    spread = departures.select(*LOC_KEYS, "departure", gaps.alias("gaps")).select(*LOC_KEYS, "departure", F.inline("gaps"))
    gap = F.when(F.col("times") > 0, F.col("gap"))
    return spread.groupBy(*LOC_KEYS).agg(
        F.sum("counted").alias("trips"),
        F.min("departure").alias("first_departure_secs"),
        F.max("departure").alias("last_departure_secs"),
        F.max(gap).alias("longest_gap_secs"),
        F.percentile(gap, F.lit(0.5), F.col("times")).alias("median_gap_secs"),
    )
