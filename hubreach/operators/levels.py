"""How many trips run on each date, and how many vehicles are out at once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubreach.sources.feed import DAYS

DAY = 86400


def service_dates(calendar: DataFrame, calendar_dates: DataFrame, first: date, last: date) -> DataFrame:
    """The dates from ``first`` to ``last`` on which each service runs, exceptions applied.

    An added date (type 1) wins over a removed one (type 2); other types change nothing.
    Services that only exceptions name take part.
    """
    lower, upper = F.greatest("start_date", F.lit(first)), F.least("end_date", F.lit(last))
    flags = F.array(*DAYS)
    planned = calendar.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (lower <= upper))
    planned = planned.select("service_id", flags.alias("flags"), F.explode(F.sequence(lower, upper)).alias("date"))
    planned = planned.filter(F.element_at("flags", F.weekday("date") + 1) == 1).select("service_id", "date", F.lit(3).alias("kind"))
    changes = calendar_dates.filter(F.col("date").between(first, last) & F.col("exception_type").isin(1, 2))
    marks = planned.unionAll(changes.select("service_id", "date", F.col("exception_type").alias("kind")))
    # The smallest kind decides: added, removed, planned.
    return marks.groupBy("service_id", "date").agg(F.min("kind").alias("kind")).filter("kind != 2").select("service_id", "date")


def trip_spans(trips: DataFrame, routes: DataFrame, calls: DataFrame) -> DataFrame:
    """Trips counted by service, mode and span: from the smallest departure to the largest arrival.

    Only calls with both times count; a trip without such calls has no span.
    """
    timed = calls.filter("arrival_time_secs is not null and departure_time_secs is not null")
    spans = timed.groupBy("trip_id").agg(F.min("departure_time_secs").alias("begins"), F.max("arrival_time_secs").alias("ends"))
    known = trips.select("trip_id", "route_id", "service_id").join(routes.select("route_id", "route_type"), "route_id")
    return known.join(spans, "trip_id", "left").groupBy("service_id", "route_type", "begins", "ends").agg(F.count("*").alias("trips"))


def weekly_marks(dates: DataFrame) -> DataFrame:
    """Where each service starts (``step`` 1) and stops (-1) running on a day of the week.

    A service that runs every Monday of half a year has two marks, not 26 dates.
    """
    marks = F.array(F.struct(F.col("date"), F.lit(1).alias("step")), F.struct(F.date_add("date", 7).alias("date"), F.lit(-1).alias("step")))
    return dates.select("service_id", F.inline(marks)).groupBy("service_id", "date").agg(F.sum("step").alias("step")).filter("step != 0")


def sums_by_date(marked: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``value``, given as changes from one week to the next, as its sum on every date and ``keys`` where it isn't 0."""
    changes = marked.groupBy("date", *keys).agg(F.sum(value).alias(value))
    week = Window.partitionBy(F.weekday("date"), *keys).orderBy("date")
    sums = changes.select("date", *keys, F.sum(value).over(week).alias(value), F.lead("date").over(week).alias("until"))
    dates = F.explode(F.sequence("date", F.date_sub("until", 7), F.expr("interval 7 days"))).alias("date")
    return sums.filter(f"{value} != 0").select(dates, *keys, value)


def daily_levels(spans: DataFrame, dates: DataFrame, first: date, last: date) -> DataFrame:
    """Per date and mode: trips that run, the most under way at one moment, and its first second.

    A trip under way past midnight counts on the next date too.  Comings and goings are
    added up by service and meet the few marks where it starts or stops running, not its
    dates.  Only their sums, at most one for each second of a date, are repeated for dates.
    """
    marks = weekly_marks(dates)
    running = spans.groupBy("service_id", "route_type").agg(F.sum("trips").alias("trips")).join(marks, "service_id")
    running = sums_by_date(running.withColumn("trips", F.col("trips") * F.col("step")), ["route_type"], "trips")
    later = F.explode(F.sequence(F.floor(F.col("begins") / DAY), F.floor((F.col("ends") - 1) / DAY))).alias("later")
    pieces = spans.filter("begins < ends").select("service_id", "route_type", "trips", "begins", "ends", later)
    moves = F.array(
        F.struct(F.greatest(F.col("begins") - F.col("later") * DAY, F.lit(0)).alias("sec"), F.col("trips").alias("change")),
        F.struct(F.least(F.col("ends") - F.col("later") * DAY, F.lit(DAY)).alias("sec"), (-F.col("trips")).alias("change")),
    )
    moves = pieces.select("service_id", "route_type", "later", F.inline(moves)).groupBy("service_id", "route_type", "later", "sec").agg(F.sum("change").alias("change"))
    marked = moves.join(marks, "service_id").select(
        F.date_add("date", F.col("later").cast("int")).alias("date"), "route_type", "sec", (F.col("change") * F.col("step")).alias("change")
    )
    moved = sums_by_date(marked, ["route_type", "sec"], "change")
    so_far = F.sum("change").over(Window.partitionBy("date", "route_type").orderBy("sec"))
    busy = moved.withColumn("vehicles", so_far).filter("vehicles > 0").groupBy("date", "route_type").agg(
        F.max(F.struct("vehicles", (-F.col("sec")).alias("sooner"))).alias("peak")
    )
    none = F.lit(0).cast("bigint")
    return running.join(busy, ["date", "route_type"], "full").filter(F.col("date").between(first, last)).select(
        "date", "route_type", F.coalesce("trips", none).alias("trips"),
        F.coalesce("peak.vehicles", none).alias("peak_vehicles"),
        F.coalesce(-F.col("peak.sooner"), F.lit(0)).cast("int").alias("peak_secs"),
    )
