"""Quarantine of call rows that fail basic checks.

Each failing row gets the first reason that applies:

* ``unknown_trip``  its trip id is not a trip of the feed;
* ``unknown_stop``  its stop id is not a stop of the feed;
* ``bad_time``      an arrival or departure text is present but does not parse;
* ``repeat``        it equals an earlier row in every column (of ``k`` equal
  rows, ``k - 1`` are reported).

Null times are valid (untimed intermediate calls).  Repeats are found by
grouping on every column, which counts equal rows as they come, so a row
repeated a million times costs one group.  Its copies are re-emitted in chunks of bounded size, never as one giant array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubreach.functions.timetext import service_seconds
from hubreach.operators.spatial import join_stops
from hubreach.sources.feed import spread

REPEAT_CHUNK = 10_000

QUARANTINE_COLUMNS = ["trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time", "reason"]


def _bad_time(c: str):
    return F.col(c).isNotNull() & service_seconds(c).isNull()


def classify_calls(stop_times: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Calls with a ``reason`` column: the first failing check among the first three, else null.

    Stops are checked first, as trips share out the calls evenly for the groups that follow.
    """
    known_trips = trips.select("trip_id", F.lit(True).alias("_trip_ok")).distinct()
    known_stops = stops.select("stop_id", F.lit(True).alias("_stop_ok")).distinct()
    checked = join_stops(stop_times, known_stops, "left")
    j = spread(checked, "trip_id").join(known_trips, "trip_id", "left")
    reason = (
        F.when(F.col("_trip_ok").isNull(), F.lit("unknown_trip"))
        .when(F.col("_stop_ok").isNull(), F.lit("unknown_stop"))
        .when(_bad_time("arrival_time") | _bad_time("departure_time"), F.lit("bad_time"))
    )
    return j.select(*stop_times.columns, reason.alias("reason"))


def checked_calls(stop_times: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Every call row unchanged, with the ``reason`` why it fails or null if it passes.

    Of equal rows that pass the first three checks one passes and the others are repeats.
    """
    cols = stop_times.columns
    groups = classify_calls(stop_times, trips, stops).groupBy(*cols, "reason").agg(F.count("*").alias("_k"))
    chunk = F.explode(F.sequence(F.lit(0), F.floor((F.col("_k") - 1) / REPEAT_CHUNK).cast("int"))).alias("_c")
    chunks = groups.select(*cols, "reason", "_k", chunk)
    first = F.col("_c") * REPEAT_CHUNK
    copies = chunks.select(*cols, "reason", F.explode(F.sequence(first, F.least(first + REPEAT_CHUNK, F.col("_k")) - 1)).alias("_n"))
    return copies.select(*cols, F.coalesce("reason", F.when(F.col("_n") > 0, "repeat")).alias("reason"))


def validate_calls(stop_times: DataFrame, trips: DataFrame, stops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split calls into ``(passed, quarantined)``.

    ``passed`` holds one copy of every row that passes the checks;
    ``quarantined`` holds every failing row with its reason.
    """
    checked = checked_calls(stop_times, trips, stops)
    return checked.filter("reason is null").drop("reason"), checked.filter("reason is not null").select(*QUARANTINE_COLUMNS)
