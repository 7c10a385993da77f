"""Expansion of trips into ordered stop pairs.

Only direct, single-trip connections count: every call of a trip is paired
with every later call of the same trip, so a trip of ``n`` calls gives
``n(n-1)/2`` pairs.  Calls are ordered by ``stop_sequence``, then arrival and
departure seconds and stop id; gaps in the sequence do not matter.  Calls
without both times are left out.

The calls of a trip are gathered into one sorted array per trip (one shuffle
on ``trip_id``) and the pairs are produced by two nested ``explode``s, which
stay inside whole-stage code generation and stream straight into whatever
aggregation follows.  A trip's array is bounded by the number of calls of that
trip, never by the size of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubreach.functions.rounding import travel_hundredths
from hubreach.sources.feed import DAYS, shuffle_parts

TRIP_ATTRIBUTES = ["route_short_name", "route_type", *DAYS, "weekday", "weekend"]

PAIR_COLUMNS = [
    "from_stop_id", "to_stop_id", "pickup_from", "drop_off_to", "trip_id", "route_short_name",
    "route_type", "travel_time", *DAYS, "weekday", "weekend",
]


def timed_calls(timetable: DataFrame) -> DataFrame:
    """Calls that can form pairs: both times parse and the route has a short name."""
    return timetable.filter(
        F.col("arrival_time_secs").isNotNull()
        & F.col("departure_time_secs").isNotNull()
        & F.col("route_short_name").isNotNull()
    )


def _call_struct(extra: list[Column]) -> Column:
    # Field order is the sort order of the calls within a trip.
    return F.struct(
        F.col("stop_sequence").alias("seq"),
        F.col("arrival_time_secs").alias("arr"),
        F.col("departure_time_secs").alias("dep"),
        F.col("stop_id").alias("stop_id"),
        F.col("pickup_type").alias("pickup"),
        F.col("drop_off_type").alias("drop_off"),
        *extra,
    )


def trip_call_arrays(calls: DataFrame, keys: list[str], extra: list[Column] | None = None) -> DataFrame:
    """One row per trip (``keys``, led by ``trip_id``) with its calls as an ordered ``calls`` array.

    The pair expansion that follows multiplies the rows many times over, so the
    partition count is fixed here, by the size of the input, rather than left to
    adaptive coalescing, which only sees the small shuffle of calls and would
    pack the whole expansion into a few tasks.

    Where the route is a key, the trips of a route share few tasks, so that sums by route
    shrink before they are shuffled.  Each route is dealt into lots, which grow in number
    with the input; the ``lot`` stays a column for groups that follow.
    """
    n = shuffle_parts(calls)
    if "route_short_name" in keys:
        keys = [*keys, "lot"]
        calls = calls.withColumn("lot", F.pmod(F.xxhash64("trip_id"), F.lit(n // 8 + 1)))
        dealt = calls.repartition(n, "route_short_name", "route_type", "lot")
    else:
        dealt = calls.repartition(n, "trip_id")
    return dealt.groupBy(*keys).agg(F.sort_array(F.collect_list(_call_struct(extra or []))).alias("calls"))


def explode_pairs(trips: DataFrame) -> DataFrame:
    """Rows ``(a, b)`` for every earlier call ``a`` and later call ``b`` of each trip."""
    first = trips.select("*", F.posexplode("calls").alias("i", "a"))
    n = F.size("calls")
    return first.select(
        "*", F.explode(F.slice("calls", F.col("i") + 2, n - F.col("i") - 1)).alias("b")
    ).drop("calls", "i")


def pair_travel_hundredths(a: str = "a", b: str = "b") -> Column:
    """``max(later arrival - earlier departure, 0)`` in whole hundredths of a minute."""
    return travel_hundredths(F.col(f"{b}.arr") - F.col(f"{a}.dep"))


def stop_pair_rows(calls: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """All ordered pairs of timed calls of each trip with travel time and day flags.

    ``travel_time`` is in minutes rounded to 2 decimals; ``pickup_from`` is the
    earlier call's pickup type and ``drop_off_to`` the later call's drop-off
    type.  Pickup and drop-off rules are carried, not applied.  Further columns
    of the calls named in ``extra`` come out as ``from_`` and ``to_`` columns.
    """
    extra = extra or []
    pairs = explode_pairs(trip_call_arrays(calls, ["trip_id", *TRIP_ATTRIBUTES], [F.col(c).alias(c) for c in extra]))
    return pairs.select(
        F.col("a.stop_id").alias("from_stop_id"),
        F.col("b.stop_id").alias("to_stop_id"),
        F.col("a.pickup").alias("pickup_from"),
        F.col("b.drop_off").alias("drop_off_to"),
        "trip_id",
        "route_short_name",
        "route_type",
        (pair_travel_hundredths() / 100.0).alias("travel_time"),
        *DAYS,
        "weekday",
        "weekend",
        *[F.col(f"{end}.{c}").alias(f"{side}_{c}") for c in extra for end, side in (("a", "from"), ("b", "to"))],
    )


def stop_pairs(timetable: DataFrame) -> DataFrame:
    """All ordered call pairs of each trip of a timetable; see ``stop_pair_rows``."""
    return stop_pair_rows(timed_calls(timetable))
