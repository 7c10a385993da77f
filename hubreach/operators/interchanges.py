"""Waits of passengers who change from one route to another at a stop."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubreach.operators.pairs import timed_calls
from hubreach.sources.feed import shuffle_parts
from hubreach.sources.shipping import ship_module

LOT_CALLS = 50_000
"""Calls of a stop for each lot that its routes are dealt into."""

WAIT_COLUMNS = ["stop_id", "from_route", "to_route", "arrivals", "caught", "median_wait_secs"]

WAITS_AT_ONCE = 1 << 20
"""Waits that a task works out in one step."""


def route_lots(calls: DataFrame, name: str) -> DataFrame:
    """The times of each stop by lot of routes: ``<name>_routes``, ``<name>_sizes`` and ``<name>_times`` in order."""
    lots = calls.groupBy("stop_id").agg((1 + F.floor(F.count("*") / LOT_CALLS)).alias(f"{name}_lots"))
    routes = calls.groupBy("stop_id", "route").agg(F.sort_array(F.collect_list("time")).alias("times")).join(lots, "stop_id")
    routes = routes.withColumn(f"{name}_lot", F.pmod(F.xxhash64("route"), F.col(f"{name}_lots")))
    dealt = routes.groupBy("stop_id", f"{name}_lots", f"{name}_lot").agg(F.collect_list(F.struct("route", "times")).alias("all"))
    columns = {"routes": F.col("all.route"), "sizes": F.transform("all.times", F.size), "times": F.flatten("all.times")}
    return dealt.select("stop_id", f"{name}_lots", f"{name}_lot", *[value.alias(f"{name}_{c}") for c, value in columns.items()])


def lot_waits(routes, sizes, times, to_routes, to_sizes, to_times) -> Iterator[tuple]:
    """From, to, arrivals, caught and median wait of every two routes of two lots at one stop, as arrays."""
    ends = np.cumsum(to_sizes)
    group = np.repeat(np.arange(len(routes)), sizes).astype(np.int64)
    step = max(1, WAITS_AT_ONCE // len(times))
    for first in range(0, len(to_routes), step):
        some = np.arange(len(to_routes[first : first + step]), dtype=np.int64)
        leaves = to_times[ends[first] - to_sizes[first] : ends[first + len(some) - 1]] + (np.repeat(some, to_sizes[first : first + step]) << 32)
        wanted = (times + (some[:, None] << 32)).ravel()
        place = np.searchsorted(leaves, wanted)
        wait = np.append(leaves, np.int64(len(some)) << 32)[place] - wanted
        pair = (group + some[:, None] * len(routes)).ravel()
        # The next departure of all is another route's if this one has none left.
        caught = (place < len(leaves)) & (np.append(leaves, -1)[place] >> 32 == wanted >> 32)
        waits = np.sort((pair[caught] << 32) + wait[caught]) & 0xFFFFFFFF
        count = np.bincount(pair[caught], minlength=len(some) * len(routes))
        start = np.cumsum(count) - count
        middle = np.full(len(count), np.nan)
        has = count > 0
        middle[has] = (waits[(start + (count - 1) // 2)[has]] + waits[(start + count // 2)[has]]) / 2
        yield np.tile(routes, len(some)), np.repeat(to_routes[first : first + step], len(routes)), np.tile(sizes, len(some)), count, middle


def waits_of_lots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in filter(len, batches):
        found = [(np.full(len(part[0]), row[0], object), *part) for row in rows.itertuples(index=False) for part in lot_waits(*row[1:])]
        waits = pd.DataFrame(dict(zip(WAIT_COLUMNS, map(np.concatenate, zip(*found)))))
        yield waits[waits["from_route"] != waits["to_route"]]


def interchange_waits(timetable: DataFrame, day: str) -> DataFrame:
    """For every stop and ordered pair of routes: arrivals, those that catch a departure, and their median wait.

    An arrival is a call with an earlier one in its trip, a departure one with a later
    one; calls that are equal in every column count once.  An arrival waits for the
    other route's next departure at its time or later, however long.

    A stop's routes are dealt into lots by its calls, and every two lots are worked out
    together as arrays of times, so a busy stop is spread over tasks and no wait is a row.
    """
    ship_module(__name__)
    calls = timed_calls(timetable).filter(F.col(day) == 1).distinct()
    trip = Window.partitionBy("trip_id")
    calls = calls.select(
        "stop_id", "route_short_name", "arrival_time_secs", "departure_time_secs",
        (F.col("stop_sequence") > F.min("stop_sequence").over(trip)).alias("arrives"),
        (F.col("stop_sequence") < F.max("stop_sequence").over(trip)).alias("departs"),
    )
    route = F.col("route_short_name").alias("route")
    arrivals = route_lots(calls.filter("arrives").select("stop_id", route, F.col("arrival_time_secs").cast("bigint").alias("time")), "from")
    departures = calls.filter("departs").select("stop_id", route, F.col("departure_time_secs").cast("bigint").alias("time")).distinct()
    departures = route_lots(departures, "to")

    def every_lot(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{name}_lots") - 1)).alias(f"{name}_lot")

    lots = departures.select("stop_id", "to_lots").distinct()
    meetings = arrivals.join(lots, "stop_id").select("*", every_lot("to")).drop("to_lots")
    lots = arrivals.select("stop_id", "from_lots").distinct()
    others = departures.join(lots, "stop_id").select("*", every_lot("from")).drop("from_lots")
    met = meetings.join(others, ["stop_id", "from_lot", "to_lot"])
    # The count is fixed, as these few bytes give many waits.
    met = met.repartition(shuffle_parts(timetable), "stop_id", "from_lot", "to_lot").select("stop_id", *[f"{name}_{c}" for name in ("from", "to") for c in ("routes", "sizes", "times")])
    return met.mapInPandas(waits_of_lots, "stop_id string, from_route string, to_route string, arrivals bigint, caught bigint, median_wait_secs double")
