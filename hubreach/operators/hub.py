"""Connectivity analyses of hub localities over the weekly summary.

Every table carries the hub as a ``hub`` column and uses it in each group,
join and window key, so one run analyses one hub or all of them at once and
no window is ever unpartitioned.  From the inbound filter on, rows are those
with ``to_locality = hub``; *weekday* rows are those labelled ``Weekday``.

The analyses read the summary, whose size is bounded by the number of
connected locality pairs rather than by the size of the timetable; windows
partitioned by hub therefore hold at most one row per locality.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubreach.functions.labels import day_type, mode_combination, mode_label
from hubreach.functions.rounding import clip_negative, half_even

HUB_ROW_COLUMNS = [
    "from_loc_code", "to_loc_code", "from_locality", "to_locality", "weekday", "weekend",
    "number_of_routes", "number_of_trips_per_day", "travel_time_min", "travel_time_max",
    "travel_time_median", "mode", "day_type", "locality", "locality_code",
]


def hub_connection_rows(summary: DataFrame, hub: str | None = None) -> DataFrame:
    """Summary rows touching the hub, labelled with mode, day type and the other end.

    With ``hub=None`` every locality name is a hub: each summary row appears
    once for each distinct name at its two ends.  The other end is the to
    side when ``from_locality`` is the hub, else the from side.
    """
    if hub is None:
        rows = summary.select("*", F.explode(F.array_distinct(F.array("from_locality", "to_locality"))).alias("hub"))
    else:
        rows = summary.filter(
            (F.col("from_locality") == F.lit(hub)) | (F.col("to_locality") == F.lit(hub))
        ).withColumn("hub", F.lit(hub))
    outbound = F.col("from_locality") == F.col("hub")
    return rows.select(
        "hub",
        "from_loc_code", "to_loc_code", "from_locality", "to_locality", "weekday", "weekend",
        "number_of_routes", "number_of_trips_per_day", "travel_time_min", "travel_time_max",
        "travel_time_median",
        mode_label("route_type").alias("mode"),
        day_type("weekday").alias("day_type"),
        F.when(outbound, F.col("to_locality")).otherwise(F.col("from_locality")).alias("locality"),
        F.when(outbound, F.col("to_loc_code")).otherwise(F.col("from_loc_code")).alias("locality_code"),
    )


def inbound(rows: DataFrame) -> DataFrame:
    """Rows arriving at the hub."""
    return rows.filter(F.col("to_locality") == F.col("hub"))


def inbound_weekday(rows: DataFrame) -> DataFrame:
    """Inbound rows labelled Weekday."""
    return inbound(rows).filter(F.col("day_type") == "Weekday")


def _with_mode(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("mode").isNotNull())


def direct_routes_by_locality(rows: DataFrame) -> DataFrame:
    """Weekday direct routes into the hub summed per connected locality code and name.

    A locality served on weekdays by both a weekday-only and a seven-day
    timetable of one mode has two Weekday rows, and both count.
    """
    return inbound_weekday(rows).groupBy("hub", "locality_code", "locality").agg(
        F.sum("number_of_routes").cast("bigint").alias("number_of_routes")
    )


def connected_locality_counts(rows: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct connected locality names: overall, by mode, by day type and by both.

    One aggregation over four grouping sets.  Rows without a mode count in the
    overall and day-type groupings only.  ``approximate`` counts by theta sketches
    for very large summaries: exact up to 4096 localities, within about 5% beyond.
    """
    sketched = F.theta_sketch_estimate(F.theta_sketch_agg("locality"))
    distinct = (sketched if approximate else F.count_distinct("locality")).alias("localities")
    sets = [["hub"], ["hub", "mode"], ["hub", "day_type"], ["hub", "mode", "day_type"]]
    cube = inbound(rows).groupingSets(sets, "hub", "mode", "day_type").agg(
        distinct, (F.grouping("mode") * 2 + F.grouping("day_type")).alias("gid")
    )
    label = (
        F.when(F.col("gid") == 3, "all")
        .when(F.col("gid") == 1, "mode")
        .when(F.col("gid") == 2, "day")
        .otherwise("mode_day")
    )
    keep = ~(((F.col("gid") == 0) | (F.col("gid") == 1)) & F.col("mode").isNull())
    return cube.filter(keep).select(
        "hub", label.alias("grouping"), "mode", "day_type", F.col("localities").cast("bigint").alias("localities")
    )


def mode_combos(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mode combination per ``keys`` over rows with a mode."""
    return _with_mode(rows).groupBy("hub", *keys).agg(
        mode_combination(F.collect_set("mode")).alias("mode_combo")
    )


def locality_mode_combo(rows: DataFrame) -> DataFrame:
    """Per connected locality name, the modes serving it on any day ('Bus Only', 'Bus + Rail')."""
    return mode_combos(inbound(rows), ["locality"])


def mode_combo_counts(combos: DataFrame) -> DataFrame:
    """Localities per mode combination with the share of all connected localities."""
    counts = combos.groupBy("hub", "mode_combo").agg(F.count("*").alias("locality_count"))
    total = F.sum("locality_count").over(Window.partitionBy("hub"))
    return counts.select("hub", "mode_combo", "locality_count", (F.col("locality_count") * 100.0 / total).alias("percent"))


def _nullif_zero(c: Column) -> Column:
    return F.when(c > 0, c)


def mode_combo_weekend_drop(rows: DataFrame) -> DataFrame:
    """Per mode combination: localities on weekdays versus weekends and the percentage lost."""
    on = {day: F.max(F.when(F.col("day_type") == day, 1)).alias(day) for day in ("Weekday", "Weekend")}
    modes = F.collect_set("mode").alias("modes")
    served = inbound(rows).groupBy("hub", "locality").agg(modes, *on.values()).filter(F.size("modes") > 0)
    agg = served.groupBy("hub", mode_combination(F.col("modes")).alias("mode_combo")).agg(
        *[_nullif_zero(F.count(day)).alias(day) for day in on]
    )
    wd, we = F.col("Weekday"), F.col("Weekend")
    return agg.select(
        "hub", "mode_combo", wd.alias("weekday_localities"), we.alias("weekend_localities"),
        half_even((wd - we) / wd * 100.0, 1).alias("pct_diff"),
    )


def mode_weekend_drop(counts: DataFrame) -> DataFrame:
    """Per mode: localities on weekdays versus weekends and the unrounded percentage change."""
    md = counts.filter(F.col("grouping") == "mode_day")
    agg = md.groupBy("hub", "mode").agg(
        F.max(F.when(F.col("day_type") == "Weekday", F.col("localities"))).alias("weekday_localities"),
        F.max(F.when(F.col("day_type") == "Weekend", F.col("localities"))).alias("weekend_localities"),
    )
    wd, we = F.col("weekday_localities"), F.col("weekend_localities")
    return agg.select("hub", "mode", wd, we, ((wd - we) / wd * 100.0).alias("pct_drop"))


def travel_time_ecdf(rows: DataFrame) -> DataFrame:
    """Cumulative share of weekday inbound rows per mode at each median travel time."""
    w = Window.partitionBy("hub", "mode").orderBy("travel_time_median")
    return _with_mode(inbound_weekday(rows)).select(
        "hub", "mode", "locality", "locality_code", "travel_time_median", F.cume_dist().over(w).alias("cume")
    )


def travel_time_histogram(rows: DataFrame, width: int = 5) -> DataFrame:
    """Weekday inbound rows per mode in fixed-width bins of median travel time."""
    b = (F.floor(F.col("travel_time_median") / width) * width).cast("int")
    return _with_mode(inbound_weekday(rows)).groupBy("hub", "mode", b.alias("bin_start")).agg(
        F.count("*").alias("rows")
    )


def shared_mode_localities(rows: DataFrame, modes: tuple[str, str] = ("Bus", "Rail")) -> DataFrame:
    """Weekday inbound rows of two modes, for localities (by name) served by both."""
    r = inbound_weekday(rows).filter(F.col("mode").isin(*modes))
    both = r.groupBy("hub", "locality").agg(F.count_distinct("mode").alias("n")).filter(F.col("n") == len(modes))
    return r.join(both.select("hub", "locality"), ["hub", "locality"], "left_semi").select(
        "hub", "locality", "locality_code", "mode", "number_of_trips_per_day", "travel_time_median"
    )


def mode_time_gap(shared: DataFrame) -> DataFrame:
    """Bus minus rail median weekday time per locality name and code served by both."""
    agg = shared.groupBy("hub", "locality", "locality_code").agg(
        F.median(F.when(F.col("mode") == "Bus", F.col("travel_time_median"))).alias("bus"),
        F.median(F.when(F.col("mode") == "Rail", F.col("travel_time_median"))).alias("rail"),
    )
    return agg.dropna(subset=["bus", "rail"]).select(
        "hub", "locality", "locality_code", F.lit("Weekday").alias("day_type"),
        "bus", "rail", (F.col("bus") - F.col("rail")).alias("bus_minus_rail"),
    )


def mode_gap_cumulative(gaps: DataFrame) -> DataFrame:
    """Running count and percentage of localities as the bus minus rail gap grows.

    Tied gaps are numbered by name, then code.
    """
    order = Window.partitionBy("hub").orderBy("bus_minus_rail", "locality", "locality_code")
    n = F.count("*").over(Window.partitionBy("hub"))
    pos = F.row_number().over(order)
    return gaps.select(
        "hub", "day_type", "locality", "locality_code", "bus_minus_rail",
        pos.cast("bigint").alias("cum_count"), (pos * 100.0 / n).alias("cum_percent"),
    )


def mode_gap_scaled(gaps: DataFrame) -> DataFrame:
    """The gap scaled to 0-1 across the hub's localities; 0.5 when all are equal."""
    w = Window.partitionBy("hub")
    lo, hi = F.min("bus_minus_rail").over(w), F.max("bus_minus_rail").over(w)
    scaled = F.when(hi == lo, F.lit(0.5)).otherwise((F.col("bus_minus_rail") - lo) / (hi - lo))
    return gaps.select("hub", "locality", "locality_code", "bus_minus_rail", scaled.alias("scaled"))


def faster_mode_label(gaps: DataFrame) -> DataFrame:
    """A sentence per locality on whether bus or train is faster, by whole minutes."""
    g = F.col("bus_minus_rail")
    n = half_even(F.abs(g)).cast("bigint").cast("string")
    text = (
        F.when(g < 0, F.concat(F.lit("Bus is faster by "), n, F.lit(" min")))
        .when(g > 0, F.concat(F.lit("Train is faster by "), n, F.lit(" min")))
        .otherwise(F.lit("Bus and Train have same time"))
    )
    return gaps.select("hub", "locality", "locality_code", "bus_minus_rail", text.alias("faster_text"))


def reach_share(rows: DataFrame, minutes: int = 30, per_hub: bool = True, outbound: bool = False) -> DataFrame:
    """Distinct connected codes reaching the hub within ``minutes`` on weekdays, and their share.

    With ``outbound`` it counts the codes that the hub reaches instead.  With ``per_hub=False`` (a single hub already selected) one row is returned
    even when there is no connection, with a null share.
    """
    leaving = (F.col("from_locality") == F.col("hub")) & (F.col("day_type") == "Weekday")
    r = rows.filter(leaving) if outbound else inbound_weekday(rows)
    aggs = [
        F.lit(minutes).cast("int").alias("minutes"),
        F.count_distinct(F.when(F.col("travel_time_median") <= minutes, F.col("locality_code"))).alias("reachable_codes"),
        F.count_distinct("locality_code").alias("total_codes"),
    ]
    out = r.groupBy("hub").agg(*aggs) if per_hub else r.agg(*aggs)
    share = F.try_divide(F.col("reachable_codes").cast("double"), F.col("total_codes"))
    keys = ["hub"] if per_hub else []
    return out.select(*keys, "minutes", "reachable_codes", "total_codes", share.alias("share"))


def reach_curve(rows: DataFrame, top: int = 60, step: int = 5) -> DataFrame:
    """Per mode and threshold ``0, step, .., top``: names reaching the hub within it.

    One pass: the fastest time per mode and name, expanded to every threshold
    and counted; thresholds with no name give 0.
    """
    best = _with_mode(inbound_weekday(rows)).groupBy("hub", "mode", "locality").agg(
        F.min("travel_time_median").alias("t")
    )
    grid = best.select("hub", "mode", "t", F.explode(F.sequence(F.lit(0), F.lit(top), F.lit(step))).alias("minutes"))
    agg = grid.groupBy("hub", "mode", "minutes").agg(
        F.count_if(F.col("t") <= F.col("minutes")).alias("within"), F.count("*").alias("total")
    )
    return agg.select(
        "hub", "mode", F.col("minutes").cast("int"), "within", "total",
        (F.col("within") * 100.0 / F.col("total")).alias("percent"),
    )


def reach_split(rows: DataFrame, minutes: int = 30, modes: tuple[str, ...] = ("Bus", "Rail")) -> DataFrame:
    """Weekday inbound rows of the chosen modes flagged reachable within ``minutes``."""
    return inbound_weekday(rows).filter(F.col("mode").isin(*modes)).select(
        "hub", "mode", "locality", "locality_code", "travel_time_median",
        (F.col("travel_time_median") <= minutes).alias("reachable"),
    )


def _pct_drop(drop: Column, base: Column) -> Column:
    return clip_negative(half_even(F.try_divide(drop.cast("double"), base) * 100.0, 1))


def service_drop_by_mode(rows: DataFrame) -> DataFrame:
    """Weekday versus weekend daily trips into the hub per locality and mode, with the drop."""
    agg = _with_mode(inbound(rows)).groupBy("hub", "locality", "locality_code", "mode").agg(
        F.coalesce(F.sum(F.when(F.col("day_type") == "Weekday", F.col("number_of_trips_per_day"))), F.lit(0)).cast("bigint").alias("mode_weekday_trips"),
        F.coalesce(F.sum(F.when(F.col("day_type") == "Weekend", F.col("number_of_trips_per_day"))), F.lit(0)).cast("bigint").alias("mode_weekend_trips"),
    )
    wd, we = F.col("mode_weekday_trips"), F.col("mode_weekend_trips")
    return agg.select(
        "hub", "locality", "locality_code", "mode", wd, we,
        (wd - we).alias("mode_drop"),
        F.when(wd != 0, _pct_drop(wd - we, wd)).alias("mode_pct_drop"),
    )


def service_drop_by_locality(by_mode: DataFrame) -> DataFrame:
    """All-mode weekday versus weekend daily trips per locality name, with the drop."""
    agg = by_mode.groupBy("hub", "locality").agg(
        F.sum("mode_weekday_trips").cast("bigint").alias("weekday_trips"),
        F.sum("mode_weekend_trips").cast("bigint").alias("weekend_trips"),
    )
    wd, we = F.col("weekday_trips"), F.col("weekend_trips")
    return agg.select(
        "hub", "locality", wd, we, (wd - we).alias("drop"),
        F.when(wd != 0, _pct_drop(wd - we, wd)).alias("pct_drop"),
    )


def accessibility_metrics(rows: DataFrame) -> DataFrame:
    """Per locality name: total weekday daily trips and the fastest mode's median time.

    The name's smallest code (text order) represents it.
    """
    per_mode = _with_mode(inbound_weekday(rows)).groupBy("hub", "locality", "locality_code", "mode").agg(
        F.sum("number_of_trips_per_day").alias("trips"), F.median("travel_time_median").alias("time")
    )
    return per_mode.groupBy("hub", "locality").agg(
        F.min("locality_code").alias("locality_code"),
        F.sum("trips").cast("bigint").alias("total_weekday_trips"),
        F.min("time").alias("fastest_travel_time"),
    )


def accessibility_thresholds(metrics: DataFrame, per_hub: bool = True) -> DataFrame:
    """Medians (the quadrant cut points), minima and maxima of the two measures."""
    aggs = [
        F.median("fastest_travel_time").alias("time_threshold"),
        F.median("total_weekday_trips").alias("trips_threshold"),
        F.min("fastest_travel_time").alias("time_min"),
        F.max("fastest_travel_time").alias("time_max"),
        F.min("total_weekday_trips").cast("bigint").alias("trips_min"),
        F.max("total_weekday_trips").cast("bigint").alias("trips_max"),
    ]
    return metrics.groupBy("hub").agg(*aggs) if per_hub else metrics.agg(*aggs)


QUADRANTS = ["Fast + Frequent", "Fast + Infrequent", "Slow + Frequent", "Slow + Infrequent"]


def accessibility_quadrants(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Fast/slow and frequent/infrequent class of each locality against the hub's medians.

    Ties at a median count as fast and frequent.  ``quadrant_code`` numbers
    the quadrants that occur, in label order, from 0.
    """
    t = thresholds.select("hub", "time_threshold", "trips_threshold")
    j = metrics.join(t, "hub")
    fast = F.col("fastest_travel_time") <= F.col("time_threshold")
    frequent = F.col("total_weekday_trips") >= F.col("trips_threshold")
    label = F.concat(
        F.when(fast, F.lit("Fast")).otherwise(F.lit("Slow")),
        F.lit(" + "),
        F.when(frequent, F.lit("Frequent")).otherwise(F.lit("Infrequent")),
    )
    q = j.select("hub", "locality", "locality_code", "total_weekday_trips", "fastest_travel_time", label.alias("quadrant"))
    code = F.dense_rank().over(Window.partitionBy("hub").orderBy("quadrant")) - 1
    return q.select("*", code.cast("int").alias("quadrant_code"))


def quadrant_counts(quadrants: DataFrame) -> DataFrame:
    """Localities per quadrant and their share of the hub's localities."""
    agg = quadrants.groupBy("hub", "quadrant").agg(
        F.count_distinct("locality").alias("localities"), F.count("*").alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("hub"))
    return agg.select("hub", "quadrant", "localities", (F.col("localities") * 100.0 / total).alias("percent"))


def quadrant_by_mode_combo(rows: DataFrame, quadrants: DataFrame) -> DataFrame:
    """Quadrants cross-tabulated with each locality code's weekday mode combination."""
    combos = mode_combos(inbound_weekday(rows), ["locality", "locality_code"]).select(
        "hub", F.col("locality_code").alias("code"), "mode_combo"
    )
    j = quadrants.join(combos, (quadrants["hub"] == combos["hub"]) & (quadrants["locality_code"] == combos["code"]), "left")
    return j.groupBy(quadrants["hub"], "mode_combo", "quadrant").agg(
        F.count_distinct("locality_code").alias("localities")
    )


def hub_leg_reach(summary: DataFrame, hub: str, max_legs: int = 3) -> DataFrame:
    """Fewest direct weekday legs from each locality code into the hub, up to ``max_legs``.

    Breadth-first over the code graph of weekday summary rows, written as a
    chain of semi joins: the codes with an edge into the targets are at one
    leg, the codes with an edge into those at two legs at most, and so on; the
    fewest legs of a code is the minimum over the rounds it appears in.  The
    loop runs ``max_legs`` times regardless of the data and each round only
    reads the previous one.
    """
    wd = summary.filter(F.col("weekday") == 1)
    edges = wd.select(F.col("from_loc_code").alias("src"), F.col("to_loc_code").alias("dst")).distinct()
    targets = (
        summary.filter(F.col("from_locality") == F.lit(hub)).select(F.col("from_loc_code").alias("code"))
        .union(summary.filter(F.col("to_locality") == F.lit(hub)).select(F.col("to_loc_code").alias("code")))
        .distinct()
    )
    frontier = targets
    rounds = []
    for k in range(1, max_legs + 1):
        frontier = (
            edges.join(frontier, edges["dst"] == frontier["code"], "left_semi").select(F.col("src").alias("code")).distinct()
        )
        rounds.append(frontier.select("code", F.lit(k).alias("legs")))
    reached = rounds[0]
    for r in rounds[1:]:
        reached = reached.unionByName(r)
    best = reached.groupBy("code").agg(F.min("legs").alias("legs"))
    return best.join(targets, "code", "left_anti").select(F.col("code").alias("loc_code"), F.col("legs").cast("int"))


def map_layers(rows: DataFrame, minutes: int = 30) -> DataFrame:
    """The localities of every map with the value that colours them and its label.

    ``layer`` is ``routes`` (weekday direct routes), ``gap`` (bus minus rail minutes),
    ``reach`` (median minutes by mode, within ``minutes`` or not), ``drop_by_mode`` and ``drop``
    (percent of daily trips lost at weekends) or ``quadrant``.  ``mode`` and ``label`` are
    null where a map has none; a percentage that isn't defined is a null value.
    """
    by_mode = service_drop_by_mode(rows)
    places = by_mode.select("hub", "locality", "locality_code").distinct()
    metrics = accessibility_metrics(rows)
    gaps = faster_mode_label(mode_time_gap(shared_mode_localities(rows)))
    within = F.when(F.col("reachable"), "reachable").otherwise("unreachable")
    none = F.lit(None).cast("string")
    layers = [
        ("routes", direct_routes_by_locality(rows), none, "number_of_routes", none),
        ("gap", gaps, none, "bus_minus_rail", F.col("faster_text")),
        ("reach", reach_split(rows, minutes), F.col("mode"), "travel_time_median", within),
        ("drop_by_mode", by_mode, F.col("mode"), "mode_pct_drop", none),
        ("drop", places.join(service_drop_by_locality(by_mode), ["hub", "locality"]), none, "pct_drop", none),
        ("quadrant", accessibility_quadrants(metrics, accessibility_thresholds(metrics)), none, "quadrant_code", F.col("quadrant")),
    ]
    tables = [
        table.select(
            "hub", F.lit(name).alias("layer"), mode.alias("mode"), "locality", "locality_code",
            F.col(value).cast("double").alias("value"), label.alias("label"),
        )
        for name, table, mode, value, label in layers
    ]
    return reduce(DataFrame.unionAll, tables)
