"""The weekly origin-destination summary, from raw feed and boundaries.

Plan shape: calendar -> active services -> trips -> routes -> calls (shuffle
on ``trip_id``) -> per-trip call arrays -> pairs -> per-trip locality sums ->
three rollup levels (each a partial plus final aggregation).  The joins
are plain: adaptive execution broadcasts a side by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubreach import DEFAULT_AS_OF
from hubreach.operators import departures as D
from hubreach.operators import pairs as P
from hubreach.operators import rollup as R
from hubreach.operators import service as S
from hubreach.plans.spatial import stop_locality
from hubreach.plans.timetable import (
    services_with_exceptions, typed_calendar, typed_routes, typed_stop_times, typed_trips, weekly_timetable,
)
from hubreach.plans.workspace import cut_lineage, run_folder, store_table
from hubreach.sources import summary_files as SF


def _stop_loc(spark, feed_dir):
    return stop_locality(spark, feed_dir)


def stop_pairs(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All ordered call pairs of the week's active trips (lazy)."""
    return P.stop_pairs(weekly_timetable(spark, feed_dir, as_of))


def stop_pairs_by_route(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Write the week's stop pairs partitioned by route name and read them back."""
    out = output or run_folder(spark, "stop-pairs")
    SF.write_pairs_by_route(stop_pairs(spark, feed_dir, as_of), out)
    return SF.read_pairs_by_route(spark, out).select(*P.PAIR_COLUMNS)


def od_pairs(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stop pairs with both ends' locality code and name."""
    return R.od_pairs(weekly_timetable(spark, feed_dir, as_of), _stop_loc(spark, feed_dir))


def od_pattern_stats(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Level 1 of the rollup, same-locality rows included."""
    return R.pattern_stats(weekly_timetable(spark, feed_dir, as_of), _stop_loc(spark, feed_dir))


def od_route_stats(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Level 2 of the rollup, same-locality rows included."""
    return R.route_stats(od_pattern_stats(spark, feed_dir, as_of))


def od_mode_stats(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Level 3 of the rollup, same-locality rows included, unrounded."""
    return R.mode_stats(od_route_stats(spark, feed_dir, as_of))


def summary_frame(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, services: DataFrame | None = None) -> DataFrame:
    """The weekly summary as a lazy DataFrame; ``services`` as in ``weekly_timetable``.

    Same-locality pairs are dropped before any aggregation: the locality codes
    are group keys at every level, so this changes no other row.
    """
    level1 = R.pattern_stats(
        weekly_timetable(spark, feed_dir, as_of, services), _stop_loc(spark, feed_dir), keep_same_locality=False)
    return R.transit_summary(R.mode_stats(R.route_stats(level1)))


def service_exceptions_week(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The weekly summary as the week really runs, holidays and extra services included."""
    return summary_frame(spark, feed_dir, as_of, services_with_exceptions(spark, feed_dir, as_of))


def weekly_transit_summary(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Compute the weekly summary, write it as header CSV and return the stored rows.

    The output folder is replaced in full, so a rerun after a failure gives
    the same files.
    """
    out = output or run_folder(spark, "transit-summary")
    # The ordered write samples its input to pick sort ranges; storing the
    # summary first keeps that sample from recomputing the whole plan.
    SF.write_summary_csv(cut_lineage(summary_frame(spark, feed_dir, as_of)), out)
    return SF.read_summary_csv(spark, out)


def summary_csv_roundtrip(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """The summary as the analysis stage receives it: written as CSV, read back typed."""
    return weekly_transit_summary(spark, feed_dir, as_of, output)


def approx_od_mode_medians(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, accuracy: int = 10000) -> DataFrame:
    """The summary with ``percentile_approx`` medians of route travel times.

    For very large summaries the exact median needs every route time of a
    group; the approximate form keeps a bounded sketch per group instead.
    """
    level1 = R.pattern_stats(
        weekly_timetable(spark, feed_dir, as_of), _stop_loc(spark, feed_dir), keep_same_locality=False)
    level2 = R.route_stats(level1)
    level3 = level2.groupBy(*R.SUMMARY_KEY).agg(
        F.count_distinct("route_short_name").alias("number_of_routes"),
        F.sum("number_of_trips").alias("trips_sum"),
        F.min("travel_time").alias("time_min"),
        F.max("travel_time").alias("time_max"),
        F.percentile_approx("travel_time", 0.5, accuracy).alias("time_median"),
    )
    return R.transit_summary(level3)


FEED_FIRST_WEEK = "2025-11-03"
FEED_LAST_WEEK = "2026-06-29"


def weekly_summary_all_weeks(
    spark: SparkSession,
    feed_dir: str,
    first_week=FEED_FIRST_WEEK,
    last_week=FEED_LAST_WEEK,
    output: str | None = None,
) -> DataFrame:
    """The weekly summary for every Monday from ``first_week`` to ``last_week``.

    Pairs do not depend on the week, only which trips run does.  So every trip active
    in some listed week is expanded once, and the sums of trips that run in the same
    weeks are added up before they are repeated for each of them, with the week as one
    more key of every level of the rollup.  The result is stored partitioned by
    ``week_start`` with dynamic partition overwrite, so rerunning one week
    (``first_week`` = ``last_week``) replaces only that week's folder.
    """
    start = S.as_date(first_week)
    end = S.as_date(last_week)
    weeks = spark.range(0, (end - start).days // 7 + 1).select(
        F.date_add(F.lit(start), (F.col("id") * 7).cast("int")).alias("week_start")
    )
    services = S.active_service_spans(typed_calendar(spark, feed_dir), start, end)
    trips = S.route_trips(typed_routes(spark, feed_dir), S.active_trips(typed_trips(spark, feed_dir), services))
    timetable = S.weekly_timetable(typed_stop_times(spark, feed_dir), S.trip_day_flags(trips))
    sums = R.trip_locality_sums(timetable, _stop_loc(spark, feed_dir), keep_same_locality=False, keys=S.SPAN)
    keys = ["week_start"]
    level1 = R.pattern_means(R.patterns_by_week(R.pattern_sums(sums, S.SPAN), S.SPAN), keys)
    summary = R.transit_summary(R.mode_stats(R.route_stats(level1, keys), keys), keys)
    out = output or run_folder(spark, "weekly-summaries")
    (
        # A row without localities stands for each listed week, so that a week without
        # service replaces what an earlier run stored for it.
        summary.unionByName(weeks, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_start")
        .parquet(out)
    )
    stored = spark.read.schema(summary.schema).parquet(out).filter("from_loc_code is not null")
    return stored.select("week_start", *R.SUMMARY_COLUMNS)


def weekly_connection_changes(
    spark: SparkSession, feed_dir: str, first_week=FEED_FIRST_WEEK, last_week=FEED_LAST_WEEK, summaries: str | None = None
) -> DataFrame:
    """Connections that each week adds, removes or alters against the week before.

    ``summaries`` is a folder that ``weekly_summary_all_weeks`` wrote, which is compared
    without a look at the feed; without it the summaries are written first.
    """
    if summaries is None:
        summaries = run_folder(spark, "weekly-summaries")
        weekly_summary_all_weeks(spark, feed_dir, first_week, last_week, summaries)
    stored = spark.read.parquet(summaries).filter("from_loc_code is not null")
    return R.connection_changes(stored, S.as_date(first_week), S.as_date(last_week))


def od_departure_gaps(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, day: str = "monday") -> DataFrame:
    """How evenly the direct trips of a day between two localities are spread."""
    return D.departure_gaps(D.pair_departures(weekly_timetable(spark, feed_dir, as_of), _stop_loc(spark, feed_dir), day))


def od_route_detail(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Write each route's day patterns per locality pair, so that one route can be read alone."""
    out = output or run_folder(spark, "route-detail")
    days = F.concat(*[F.col(d).cast("string") for d in S.DAYS]).alias("days")
    detail = od_pattern_stats(spark, feed_dir, as_of).select(
        "route_short_name", "route_type", *R.LOC_KEYS, days, "number_of_trips", "travel_time"
    )
    SF.write_route_detail(detail, out)
    return SF.read_route_detail(spark, out)


def route_withdrawal_loss(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What the region would lose on weekdays without each route."""
    return R.withdrawal_loss(store_table(od_route_stats(spark, feed_dir, as_of).filter("weekday = 1"), "route-stats"))
