"""Jobs over the typed feed: typing, week selection and the timetable joins.

Every job takes ``(spark, feed_dir)`` plus optional parameters and returns a
lazy DataFrame.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubreach import DEFAULT_AS_OF
from hubreach.operators import levels as L
from hubreach.operators import service as S
from hubreach.operators import typing as TY
from hubreach.operators.call_times import fill_call_times
from hubreach.operators.interchanges import interchange_waits as waits_between_routes
from hubreach.operators.validation import QUARANTINE_COLUMNS, checked_calls
from hubreach.plans.workspace import run_folder, store_table
from hubreach.sources.feed import FEED_TABLES, Feed


def typed(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    """A feed table read by name and typed."""
    return TY.typed_table(Feed(spark, feed_dir).raw(table), table)


def typed_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stops with text ids and double coordinates."""
    return typed(spark, feed_dir, "stops")


def typed_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Routes with text ids and names and integer route type."""
    return typed(spark, feed_dir, "routes")


def typed_trips(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips with text ids and integer direction."""
    return typed(spark, feed_dir, "trips")


def typed_stop_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calls with integer fields and arrival/departure seconds."""
    return typed(spark, feed_dir, "stop_times")


def typed_calendar(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calendar with integer day flags and date validity range."""
    return typed(spark, feed_dir, "calendar")


def typed_calendar_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Service exceptions with a date and integer exception type."""
    return typed(spark, feed_dir, "calendar_dates")


def typed_shapes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Shape points with double coordinates and integer sequence."""
    return typed(spark, feed_dir, "shapes")


def feed_table_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows held by each feed table, after typing (typing drops no row).

    One small aggregation per table, combined by ``unionByName``.
    """
    parts = [
        typed(spark, feed_dir, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in FEED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def service_week(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The analysed week for every distinct valid start date of the calendar."""
    cal = typed_calendar(spark, feed_dir)
    dates = cal.select(F.col("start_date").alias("as_of")).filter(F.col("as_of").isNotNull()).distinct()
    return S.service_weeks(dates, "as_of")


def active_services(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Services whose validity overlaps the analysed week."""
    return S.active_services(typed_calendar(spark, feed_dir), as_of)


def active_trips(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trips on an active service with its day flags."""
    return S.active_trips(typed_trips(spark, feed_dir), active_services(spark, feed_dir, as_of))


def route_trips(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active trips joined to their routes."""
    return S.route_trips(typed_routes(spark, feed_dir), active_trips(spark, feed_dir, as_of))


def trip_day_flags(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active trips flagged for weekday and weekend running."""
    return S.trip_day_flags(route_trips(spark, feed_dir, as_of))


def route_weekly_status(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Route names running on all weekdays or both weekend days."""
    return S.route_weekly_status(route_trips(spark, feed_dir, as_of))


def route_status_join(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active trips with their route name's weekly status."""
    rt = route_trips(spark, feed_dir, as_of)
    return S.route_status_join(rt, S.route_weekly_status(rt))


def services_with_exceptions(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Services of the week with the days added and removed by service exceptions."""
    return S.services_with_exceptions(typed_calendar(spark, feed_dir), typed_calendar_dates(spark, feed_dir), as_of)


def weekly_timetable(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, services: DataFrame | None = None) -> DataFrame:
    """Every call of every active trip with seconds, route and day flags.

    ``services`` replaces the services that the calendar alone gives for the week.
    """
    services = active_services(spark, feed_dir, as_of) if services is None else services
    trips = S.route_trips(typed_routes(spark, feed_dir), S.active_trips(typed_trips(spark, feed_dir), services))
    return S.weekly_timetable(typed_stop_times(spark, feed_dir), S.trip_day_flags(trips))


def feed_row_validation(spark: SparkSession, feed_dir: str, output: str | None = None) -> DataFrame:
    """Split the calls into those that pass and those that fail or repeat, and return the latter.

    One pass writes both below ``output``: ``failed=false`` holds the passing rows
    unchanged, ``failed=true`` the quarantined ones with their reason.
    """
    feed = Feed(spark, feed_dir)
    checked = checked_calls(feed.raw("stop_times"), feed.raw("trips"), feed.raw("stops"))
    out = output or run_folder(spark, "checked-calls")
    checked.withColumn("failed", F.col("reason").isNotNull()).write.mode("overwrite").partitionBy("failed").parquet(out)
    stored = spark.read.schema(checked.schema.add("failed", "boolean")).parquet(out)
    return stored.filter("failed").select(*QUARANTINE_COLUMNS)


def untimed_call_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every call with times, those of untimed calls worked out from their neighbours."""
    return fill_call_times(typed_stop_times(spark, feed_dir))


def daily_service_levels(spark: SparkSession, feed_dir: str, first_date="2025-11-03", last_date="2026-07-05") -> DataFrame:
    """Trips and most vehicles out at once, for every date and mode, service exceptions applied."""
    first, last = S.as_date(first_date), S.as_date(last_date)
    calls = typed_stop_times(spark, feed_dir)
    spans = store_table(L.trip_spans(typed_trips(spark, feed_dir), typed_routes(spark, feed_dir), calls), "trip-spans")
    # Trips that left on earlier dates may still be under way on the first one.
    latest = spans.agg(F.max("ends")).first()[0] or 0
    dates = L.service_dates(typed_calendar(spark, feed_dir), typed_calendar_dates(spark, feed_dir), first - timedelta(days=latest // L.DAY), last)
    return L.daily_levels(spans, store_table(dates, "service-dates"), first, last)


def interchange_waits(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, day: str = "monday") -> DataFrame:
    """How long passengers wait on ``day`` when they change between two routes, for every stop."""
    return waits_between_routes(weekly_timetable(spark, feed_dir, as_of), day)
