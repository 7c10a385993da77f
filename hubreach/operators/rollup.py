"""Origin-destination rollup of stop pairs into the weekly summary.

Three levels, each taking a mean or median of the level below, so they cannot
be merged into one aggregation:

1. pattern: per route name, locality pair and the seven day flags, the
   distinct trips and the mean pair travel time (over pairs, not trips);
2. route: per route name and locality pair, the median trip count across day
   patterns and the unweighted mean of the pattern means;
3. mode: per route type and locality pair, the distinct route names, the sum
   of the route medians and the min, max and median of route times.

Services, route ids and directions are not keys, so timetables with equal day
flags pool.  Rows with a null key (a stop outside every locality, a route
without a short name) are dropped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubreach.functions.rounding import whole_minutes
from hubreach.operators.spatial import located_calls
from hubreach.operators.pairs import TRIP_ATTRIBUTES, explode_pairs, pair_travel_hundredths, stop_pair_rows, timed_calls, trip_call_arrays
from hubreach.sources.feed import DAYS, shuffle_parts

LOC_KEYS = ["from_loc_code", "to_loc_code", "from_locality", "to_locality"]
SUMMARY_KEY = ["route_type", "from_loc_code", "to_loc_code", "from_locality", "to_locality", "weekday", "weekend"]
PATTERN_KEY = ["route_type", "route_short_name", *LOC_KEYS, "weekday", "weekend", *DAYS]
ROUTE_KEY = ["route_short_name", "route_type", *LOC_KEYS, "weekday", "weekend"]

SUMMARY_COLUMNS = [
    *SUMMARY_KEY, "number_of_routes", "number_of_trips_per_day",
    "travel_time_min", "travel_time_max", "travel_time_median",
]

CHANGE_VALUES = ["number_of_routes", "number_of_trips_per_day", "travel_time_median"]


def od_pairs(timetable: DataFrame, stop_loc: DataFrame) -> DataFrame:
    """Stop pairs with the locality code and name of both ends.

    A stop in two localities multiplies the pair; an unknown or unlocated
    stop gives null code and name.  Calls are tagged before pairing, so the
    pairs, many times as many, are never shuffled.
    """
    calls = located_calls(timed_calls(timetable), stop_loc, "left")
    pairs = stop_pair_rows(calls, extra=["locs"]).select("*", F.explode_outer("from_locs").alias("f"))
    ends = [F.col(f"{end}.{field}").alias(f"{side}_{name}") for end, side in (("f", "from"), ("t", "to")) for field, name in (("code", "loc_code"), ("name", "locality"))]
    return pairs.select("*", F.explode_outer("to_locs").alias("t")).select(
        "from_stop_id", "to_stop_id", "trip_id", "route_short_name", "route_type", "travel_time",
        *DAYS, "weekday", "weekend", "pickup_from", "drop_off_to", *ends,
    )


def trip_locality_sums(
    timetable: DataFrame, stop_loc: DataFrame, keep_same_locality: bool = True, keys: list[str] | None = None
) -> DataFrame:
    """Per trip and locality pair: the summed pair travel time and pair count.

    Calls are tagged with their stops' localities before pairing (an
    unlocated call cannot reach any group, and dropping a call removes
    exactly its own pairs), pairs are generated per trip and summed at once
    per trip and locality pair, so stop pairs are never materialised or
    shuffled.  Travel times are summed as integer hundredths of a minute, so
    later means are exact.  The grouping keeps the partitioning of the call
    arrays, so it adds no shuffle.  ``keys`` are further columns that tell trips apart.
    """
    # Calls without a mode or day flags reach no group.
    calls = located_calls(timed_calls(timetable).dropna(subset=TRIP_ATTRIBUTES), stop_loc)
    trip_keys = ["trip_id", *TRIP_ATTRIBUTES, *(keys or [])]
    per_trip = trip_call_arrays(calls, trip_keys, extra=[F.col("locs").alias("locs")])
    trip_keys.append("lot")
    pairs = explode_pairs(per_trip).select(
        *trip_keys, F.col("a.locs").alias("fl"), F.col("b.locs").alias("tl"), pair_travel_hundredths().alias("h")
    )
    tagged = pairs.select(*trip_keys, F.explode("fl").alias("f"), "tl", "h").select(
        *trip_keys, "f", F.explode("tl").alias("t"), "h"
    )
    if not keep_same_locality:
        tagged = tagged.filter(F.col("f.code") != F.col("t.code"))
    loc_cols = [
        F.col("f.code").alias("from_loc_code"),
        F.col("t.code").alias("to_loc_code"),
        F.col("f.name").alias("from_locality"),
        F.col("t.name").alias("to_locality"),
    ]
    return tagged.groupBy(*trip_keys, *loc_cols).agg(F.sum("h").alias("h_sum"), F.count("*").alias("n_pairs"))


def pattern_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Per-trip locality sums added up by pattern: distinct trips, summed travel time and pairs."""
    return sums.groupBy(*keys, *PATTERN_KEY).agg(
        F.count("*").alias("number_of_trips"), F.sum("h_sum").alias("h_sum"), F.sum("n_pairs").alias("n_pairs")
    )


def added_patterns(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Pattern sums of disjoint sets of trips added up."""
    return sums.groupBy(*keys, *PATTERN_KEY).agg(*[F.sum(c).alias(c) for c in ("number_of_trips", "h_sum", "n_pairs")])


def patterns_by_week(sums: DataFrame, span: list[str]) -> DataFrame:
    """Pattern sums of services active from one week to another (``span``), added up for each ``week_start``.

    The rows are dealt by locality pair before they are repeated for their weeks, and every
    level of the rollup groups by that pair, so no repeated row is shuffled.
    """
    dealt = sums.repartition(shuffle_parts(sums), "from_loc_code", "to_loc_code")
    weeks = F.explode(F.sequence(*span, F.expr("interval 7 days"))).alias("week_start")
    return added_patterns(dealt.select("*", weeks), ["week_start"])


def pattern_means(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Level 1 from pattern sums: the mean is over pairs."""
    return sums.select(*keys, *PATTERN_KEY, "number_of_trips", (F.col("h_sum") / (F.col("n_pairs") * 100.0)).alias("travel_time"))


def pattern_level(sums: DataFrame) -> DataFrame:
    """Level 1 from per-trip locality sums: distinct trips and the mean over pairs."""
    return pattern_means(pattern_sums(sums, []), [])


def pattern_stats(timetable: DataFrame, stop_loc: DataFrame, keep_same_locality: bool = True) -> DataFrame:
    """Level 1 straight from the timetable, without materialising stop pairs."""
    return pattern_level(trip_locality_sums(timetable, stop_loc, keep_same_locality))


def route_stats(level1: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Level 2: median trips across day patterns and the mean of the pattern means."""
    keys = keys or []
    return level1.groupBy(*keys, *ROUTE_KEY).agg(
        F.lit(1).cast("bigint").alias("number_of_routes"),
        F.median(F.col("number_of_trips").cast("double")).alias("number_of_trips"),
        F.avg("travel_time").alias("travel_time"),
    )


def mode_stats(level2: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Level 3: route count, summed median trips and route travel-time spread."""
    keys = keys or []
    return level2.groupBy(*keys, *SUMMARY_KEY).agg(
        F.count("*").alias("number_of_routes"),  # level 2 has each route name once
        F.sum("number_of_trips").alias("trips_sum"),
        F.min("travel_time").alias("time_min"),
        F.max("travel_time").alias("time_max"),
        F.median("travel_time").alias("time_median"),
    )


def transit_summary(level3: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The published summary: floored daily trips and whole-minute times.

    Times are rounded half-to-even and raised to at least one minute; rows
    whose two locality codes are equal are dropped.
    """
    keys = keys or []
    return level3.filter(F.col("from_loc_code") != F.col("to_loc_code")).select(
        *keys,
        *SUMMARY_KEY,
        F.col("number_of_routes").cast("bigint").alias("number_of_routes"),
        F.floor("trips_sum").cast("bigint").alias("number_of_trips_per_day"),
        whole_minutes("time_min").alias("travel_time_min"),
        whole_minutes("time_max").alias("travel_time_max"),
        whole_minutes("time_median").alias("travel_time_median"),
    )


def connection_changes(summaries: DataFrame, first_week: date, last_week: date) -> DataFrame:
    """What each week changes in the summary against the week before.

    ``summaries`` holds the weekly summaries by ``week_start``.  A connection is a mode,
    an ordered pair of codes and the two day flags; it is ``added``, ``removed`` or, if its
    routes, daily trips or median time differ, ``changed``.  A week without rows is an
    empty summary.  The first week has none before it and isn't compared.  Every row is
    read and shuffled once, by its pair of codes, and meets its own week and the next in
    one aggregation.
    """
    key = ["week_start", "route_type", "from_loc_code", "to_loc_code", "weekday", "weekend"]
    values = F.struct(*CHANGE_VALUES).alias("values")
    names = ["from_locality", "to_locality"]
    turns = F.array(
        F.struct(F.col("week_start"), F.lit(True).alias("later")), F.struct(F.date_add("week_start", 7).alias("week_start"), F.lit(False).alias("later"))
    )
    dealt = summaries.select(*key, *names, *CHANGE_VALUES).repartition(shuffle_parts(summaries), "from_loc_code", "to_loc_code")
    both = dealt.select(F.inline(turns), *key[1:], *names, values).filter(
        (F.col("week_start") > F.lit(first_week)) & (F.col("week_start") <= F.lit(last_week))
    )
    met = both.groupBy(*key).agg(
        *[F.max(name).alias(name) for name in names],
        F.max(F.when(~F.col("later"), F.col("values"))).alias("before"),
        F.max(F.when(F.col("later"), F.col("values"))).alias("after"),
    )
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    sides = [
        F.col(f"{side}.{field}").alias(f"{name}_{side}")
        for name, field in [("routes", "number_of_routes"), ("trips", "number_of_trips_per_day"), ("time", "travel_time_median")]
        for side in ("before", "after")
    ]
    return met.filter(~F.col("before").eqNullSafe(F.col("after"))).select(*key[:4], *names, *key[4:], change.alias("change"), *sides)


def withdrawal_loss(weekday_routes: DataFrame) -> DataFrame:
    """Per route, the locality pairs it serves, those only it serves, and the localities it alone serves.

    Takes the weekday rows of ``route_stats``.  A route is a name and a mode.  A locality is
    cut off without a route if no other route links it with any other locality.
    """
    route = F.struct("route_short_name", "route_type").alias("route")
    links = weekday_routes.filter("from_loc_code != to_loc_code").select(route, "from_loc_code", "to_loc_code").distinct()
    served = links.groupBy("route").agg(F.count("*").alias("connections"))

    def only_route(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        alone = rows.groupBy(*keys).agg(F.min("route").alias("route"), F.max("route").alias("other")).filter("route = other")
        return alone.groupBy("route").agg(F.count("*").alias(name))

    ends = links.select("route", F.explode(F.array("from_loc_code", "to_loc_code")).alias("code"))
    lost = only_route(links, ["from_loc_code", "to_loc_code"], "lost_connections")
    joined = served.join(lost, "route", "left").join(only_route(ends, ["code"], "cut_off_localities"), "route", "left")
    return joined.na.fill(0).select("route.*", "connections", "lost_connections", "cut_off_localities")
