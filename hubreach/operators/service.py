"""Service selection for the analysed week and the timetable joins.

The week is the Monday on or after an ``as_of`` date and the six days after
it.  A service is active when its validity range shares at least one day with
the week, whatever its day flags say; service exceptions are not applied, so
services known only from exceptions are absent.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubreach.functions.timetext import week_start
from hubreach.sources.feed import DAYS, WEEKDAYS, WEEKEND_DAYS, spread


SPAN = ["first_active", "last_active"]
"""Columns with the weeks of a service, carried by its trips and their calls."""


def as_date(value) -> _dt.date:
    """Accept a ``date`` or ISO ``yyyy-mm-dd`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def week_bounds(as_of) -> tuple[_dt.date, _dt.date]:
    """First (Monday) and last (Sunday) day of the week analysed for ``as_of``."""
    d = as_date(as_of)
    start = d + _dt.timedelta(days=(7 - d.weekday()) % 7)
    return start, start + _dt.timedelta(days=6)


def service_weeks(dates: DataFrame, column: str = "as_of") -> DataFrame:
    """For each date of ``column``, the analysed week: ``as_of, week_start, week_end``."""
    d = F.col(column)
    return dates.select(
        d.alias("as_of"),
        week_start(d).alias("week_start"),
        F.date_add(week_start(d), 6).alias("week_end"),
    )


def active_services(calendar: DataFrame, as_of) -> DataFrame:
    """Typed calendar rows whose validity range overlaps the week, with day flags.

    Rows with an unparsable start or end date never match.
    """
    start, end = week_bounds(as_of)
    return calendar.filter(
        (F.col("start_date") <= F.lit(end)) & (F.col("end_date") >= F.lit(start))
    ).select("service_id", *DAYS)


def services_with_exceptions(calendar: DataFrame, calendar_dates: DataFrame, as_of) -> DataFrame:
    """The services of the week with the days on which they really run.

    An exception of type 1 adds its date's day to the service, type 2 removes it;
    an added day wins over a removed one, and other types change nothing.  A service
    outside its range, or known only from exceptions, takes part if it gains a day.
    An active one that loses its last day drops; one that never had a day stays.
    """
    start, end = week_bounds(as_of)
    kinds = [F.min(F.when(F.dayofweek("date") == i % 7 + 1, F.col("exception_type"))).alias(f"on_{day}") for i, day in enumerate(DAYS, 1)]
    changes = calendar_dates.filter(F.col("date").between(start, end) & F.col("exception_type").isin(1, 2)).groupBy("service_id").agg(*kinds)
    planned = active_services(calendar, as_of).withColumn("planned", any_flag(DAYS))
    changed = planned.join(changes, "service_id", "full").select(
        "service_id",
        "planned",
        *[F.when(F.col(f"on_{day}").isNotNull(), 2 - F.col(f"on_{day}")).otherwise(F.coalesce(day, F.when(F.col("planned").isNull(), 0))).alias(day) for day in DAYS],
    )
    return changed.filter((any_flag(DAYS) == 1) | (F.col("planned") == 0)).drop("planned")


def active_service_spans(calendar: DataFrame, first_week: _dt.date, last_week: _dt.date) -> DataFrame:
    """Services active in some week from ``first_week`` to ``last_week``, with their flags and weeks.

    ``first_active`` and ``last_active`` are the Mondays of the first and last such week;
    the service is active in every week between.
    """
    own_first = F.date_sub(F.next_day("start_date", "Mon"), 7)
    first, last = F.greatest(own_first, F.lit(first_week)), F.least("end_date", F.lit(last_week))
    valid = calendar.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date")) & (first <= last))
    last_monday = F.date_sub(F.next_day(last, "Mon"), 7)
    return valid.select("service_id", *DAYS, first.alias("first_active"), last_monday.alias("last_active"))


def active_trips(trips: DataFrame, services: DataFrame) -> DataFrame:
    """Trips on an active service, with the service's day flags."""
    t = trips.select("trip_id", "route_id", "service_id", "direction_id")
    return t.join(services, "service_id").select(
        "trip_id", "route_id", "service_id", "direction_id", *DAYS, *[c for c in services.columns if c not in ("service_id", *DAYS)]
    )


def route_trips(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Active trips joined to their route's agency, short name and type."""
    r = routes.select("route_id", "agency_id", "route_short_name", "route_type")
    extra = [c for c in trips.columns if c not in ("trip_id", "route_id", "service_id", "direction_id", *DAYS)]
    return trips.join(r, "route_id").select(
        "trip_id", "route_id", "agency_id", "route_short_name", "route_type",
        "service_id", "direction_id", *DAYS, *extra,
    )


def any_flag(days: list[str]) -> Column:
    """1 when any of the day flags is 1, else 0."""
    cond = None
    for d in days:
        c = F.col(d) == 1
        cond = c if cond is None else (cond | c)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def all_flags(days: list[str]) -> Column:
    """1 when every one of the day flags is 1, else 0."""
    cond = None
    for d in days:
        c = F.col(d) == 1
        cond = c if cond is None else (cond & c)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def trip_day_flags(route_trips_df: DataFrame) -> DataFrame:
    """Per trip: weekday = runs on some Monday-Friday, weekend = on Saturday or Sunday."""
    extra = [c for c in route_trips_df.columns if c in SPAN]
    return route_trips_df.select(
        *extra, "trip_id", "route_short_name", "route_type", *DAYS,
        any_flag(WEEKDAYS).alias("weekday"), any_flag(WEEKEND_DAYS).alias("weekend"),
    )


def route_weekly_status(route_trips_df: DataFrame) -> DataFrame:
    """Per route name: runs every weekday / both weekend days in the week.

    A name runs on a day when any of its trips' services has that flag.  Only
    names running all weekdays or both weekend days are returned.
    """
    per_day = (
        route_trips_df.filter(F.col("route_short_name").isNotNull())
        .groupBy("route_short_name")
        .agg(*[F.max(d).alias(d) for d in DAYS])
    )
    return (
        per_day.select(
            "route_short_name",
            all_flags(WEEKDAYS).alias("weekday"),
            all_flags(WEEKEND_DAYS).alias("weekend"),
        )
        .filter((F.col("weekday") == 1) | (F.col("weekend") == 1))
    )


def route_status_join(route_trips_df: DataFrame, status: DataFrame) -> DataFrame:
    """Active trips with their route name's weekly status (null when it has none)."""
    s = status.select(
        "route_short_name",
        F.col("weekday").alias("route_weekday"),
        F.col("weekend").alias("route_weekend"),
    )
    return route_trips_df.join(s, "route_short_name", "left").select(
        *route_trips_df.columns, "route_weekday", "route_weekend"
    )


def weekly_timetable(stop_times: DataFrame, trip_flags: DataFrame) -> DataFrame:
    """Every call of an active trip with its seconds, route and day flags."""
    calls = stop_times.select(
        "trip_id", "stop_id", "stop_sequence", "arrival_time_secs", "departure_time_secs",
        "pickup_type", "drop_off_type",
    )
    return spread(calls, "trip_id").join(trip_flags, "trip_id").select(
        "trip_id", "stop_id", "stop_sequence", "arrival_time_secs", "departure_time_secs",
        "pickup_type", "drop_off_type", "route_short_name", "route_type", *DAYS, "weekday", "weekend",
        *[c for c in trip_flags.columns if c in SPAN],
    )
