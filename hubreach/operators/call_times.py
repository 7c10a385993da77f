"""Times for calls that the timetable leaves open, between their timed neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def fill_call_times(calls: DataFrame) -> DataFrame:
    """Every call with an arrival and departure, and whether they were ``filled``.

    Takes typed calls.  A call with one readable time has it for both.  A call with none
    lies between the nearest timed calls of its trip by ``stop_sequence``: its share of the
    way, by distance if all three distances are finite and in order, else by sequence,
    is its share of the time.  A call before the first or after the last timed one stays
    without times.  Repeated rows stay; among neighbours with one sequence number the last
    to leave and the first to arrive count, then the largest and smallest distance.
    """
    arrival = F.coalesce("arrival_time_secs", "departure_time_secs")
    departure = F.coalesce("departure_time_secs", "arrival_time_secs")
    distance = F.col("shape_dist_traveled")
    timed = arrival.isNotNull()
    trip = Window.partitionBy("trip_id")
    smaller = trip.orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    larger = trip.orderBy(F.desc("stop_sequence")).rangeBetween(Window.unboundedPreceding, -1)
    at = F.col("stop_sequence").alias("seq")
    before = F.max(F.when(timed, F.struct(at, departure.alias("time"), distance.alias("dist")))).over(smaller)
    after = F.min(F.when(timed, F.struct(at, arrival.alias("time"), distance.isNull().alias("open"), distance.alias("dist")))).over(larger)
    placed = calls.select(
        "trip_id", "stop_id", "stop_sequence", distance.alias("dist"), arrival.alias("arrival"), departure.alias("departure"),
        before.alias("p"), after.alias("n"),
    )
    p, n, dist = F.col("p.dist"), F.col("n.dist"), F.col("dist")
    measured = _finite(p) & _finite(n) & _finite(dist) & (p < n) & dist.between(p, n)
    by_sequence = (F.col("stop_sequence") - F.col("p.seq")) / (F.col("n.seq") - F.col("p.seq"))
    share = F.when(measured, (dist - p) / (n - p)).otherwise(by_sequence)
    between = F.col("p.time") + share * F.when(F.col("n.time") > F.col("p.time"), F.col("n.time") - F.col("p.time")).otherwise(0)
    known = F.col("arrival").isNotNull()
    inside = F.when(F.col("p").isNotNull() & F.col("n").isNotNull(), between)
    return placed.select(
        "trip_id", "stop_id", "stop_sequence",
        F.when(known, F.col("arrival").cast("double")).otherwise(inside).alias("arrival_secs"),
        F.when(known, F.col("departure").cast("double")).otherwise(inside).alias("departure_secs"),
        (~known & F.col("p").isNotNull() & F.col("n").isNotNull()).alias("filled"),
    )
