"""hubreach: public-transport connectivity analysis on Apache Spark.

From a timetable feed (stops, routes, trips, stop_times, calendar) and a
locality boundary layer, the package selects one week of service, expands
every trip into its ordered stop pairs, places stops in localities with a
distributed point-in-polygon join and rolls the pairs up into a weekly
origin-destination summary.  On top of that summary it provides analyses for
any hub locality (or every locality at once): coverage by mode, travel-time
distributions, bus and rail comparison, reachability, weekend service loss and
accessibility classes.

Layout:

* ``functions``  column expressions (time text, dates, rounding, geometry)
* ``sources``    readers and writers (feed tables, CSV, archives, shapefiles)
* ``operators``  DataFrame -> DataFrame steps of the jobs
* ``plans``      whole jobs taking ``(spark, feed_dir)`` and returning a DataFrame
* ``streaming``  the summary kept current from a stream of call files
"""

DEFAULT_AS_OF = "2026-01-10"
"""Date whose following week (Monday on or after it) is analysed by default."""

DEFAULT_HUB = "Harbourgate"
"""Locality name the hub analyses use by default."""
