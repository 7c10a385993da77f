"""Services, changes, gaps and times against values worked out by hand or in plain Python."""

import random
from datetime import date, timedelta
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from golden_feed import GOLDEN_SUMMARY, write_golden_feed
from hubreach.operators import departures, levels, rollup, service
from hubreach.operators.call_times import fill_call_times
from hubreach.plans import hub, stored, summary
from hubreach.sources.feed import DAYS

CALENDAR = f"service_id string, {', '.join(f'{d} int' for d in DAYS)}, start_date date, end_date date"
EXCEPTIONS = "service_id string, date date, exception_type int"
WEEK = date(2026, 1, 12)


def calendar(spark, flags, start=date(2026, 1, 1), end=date(2026, 3, 1)):
    return spark.createDataFrame([(s, *map(int, f), start, end) for s, f in flags.items()], CALENDAR)


def test_exceptions_change_the_days_of_the_week(spark):
    services = calendar(spark, {"plain": "1111100", "holiday": "1000000", "never": "0000000", "extra": "0000011"})
    old = calendar(spark, {"old": "1111111", "old but added": "1111111"}, end=date(2026, 1, 11))
    changes = [("holiday", WEEK, 2), ("never", date(2026, 2, 2), 1), ("extra", WEEK, 1), ("extra", WEEK, 1), ("extra", date(2026, 1, 18), 2),
               ("old but added", date(2026, 1, 14), 1), ("old", WEEK, 2), ("unlisted", date(2026, 1, 17), 1), ("plain", WEEK, 3), ("plain", None, 2)]
    found = service.services_with_exceptions(services.union(old), spark.createDataFrame(changes, EXCEPTIONS), "2026-01-10")
    assert {r.service_id: "".join(str(r[d]) for d in DAYS) for r in found.collect()} == {
        "plain": "1111100", "never": "0000000", "extra": "1000010", "old but added": "0010000", "unlisted": "0000010",
    }


def test_summary_of_the_week_as_it_runs(spark, tmp_path):
    feed = write_golden_feed(spark, str(tmp_path))
    assert sorted(map(tuple, summary.service_exceptions_week(spark, feed, "2026-01-24").collect())) == sorted(
        map(tuple, summary.summary_frame(spark, feed, "2026-01-24").collect()))
    # The one exception takes Wednesday from the weekday service, which still runs on weekdays.
    assert sorted(map(tuple, summary.service_exceptions_week(spark, feed).collect())) == sorted(GOLDEN_SUMMARY)


def test_gaps_between_departures(spark):
    trips = {("1", "2"): [10, 10, 40, 100], ("2", "1"): [5], ("1", "3"): [7, 7], ("3", "1"): [1, 2, 9]}
    rows = [(*pair, "A", "B", second, len(list(same))) for pair, seconds in trips.items() for second, same in groupby(seconds)]
    schema = "from_loc_code string, to_loc_code string, from_locality string, to_locality string, departure int, trips long"
    found = {(r[0], r[1]): tuple(r[4:]) for r in departures.departure_gaps(spark.createDataFrame(rows, schema)).collect()}
    for pair, seconds in trips.items():
        gaps = [b - a for a, b in zip(seconds, seconds[1:])]
        assert found[pair] == (len(seconds), seconds[0], seconds[-1], max(gaps, default=None), median(gaps) if gaps else None)


def test_first_departures_of_trips(spark, tmp_path):
    found = summary.od_departure_gaps(spark, write_golden_feed(spark, str(tmp_path))).collect()
    into_hub = next(tuple(r) for r in found if (r.from_loc_code, r.to_loc_code) == ("001", "003"))
    assert into_hub == ("001", "003", "Alder", "Hub", 4, 7 * 3600, 10 * 3600, 3600, 3600.0)


def test_what_a_withdrawn_route_takes_along(spark):
    rows = [("7", 3, "1", "2"), ("7", 3, "1", "2"), ("7", 2, "1", "2"), ("", 3, "2", "3"), ("7", 3, "2", "3"), ("007", 3, "4", "5"), ("007", 3, "1", "5"), ("9", 3, "1", "1")]
    table = spark.createDataFrame(rows, "route_short_name string, route_type int, from_loc_code string, to_loc_code string")
    assert {tuple(r) for r in rollup.withdrawal_loss(table).collect()} == {("7", 3, 2, 0, 0), ("7", 2, 1, 0, 0), ("", 3, 1, 0, 0), ("007", 3, 2, 2, 2)}


def filled_by_hand(calls):
    found = []
    for trip, stop, seq, arr, dep, dist in calls:
        if arr is not None or dep is not None:
            found.append((trip, stop, seq, arr if arr is not None else dep, dep if dep is not None else arr, False))
            continue
        timed = [(s, a if a is not None else d, d if d is not None else a, x) for t, _, s, a, d, x in calls if t == trip and (a is not None or d is not None)]
        p = max((c for c in timed if c[0] < seq), key=lambda c: (c[0], c[2], -1e9 if c[3] is None else c[3]), default=None)
        n = min((c for c in timed if c[0] > seq), key=lambda c: (c[0], c[1], 1e9 if c[3] is None else c[3]), default=None)
        time = None
        if p and n:
            share = (seq - p[0]) / (n[0] - p[0])
            if None not in (dist, p[3], n[3]) and p[3] < n[3] and p[3] <= dist <= n[3]:
                share = (dist - p[3]) / (n[3] - p[3])
            time = p[2] + share * max(n[1] - p[2], 0)
        found.append((trip, stop, seq, time, time, time is not None))
    return found


def test_open_times_lie_between_their_neighbours(spark):
    rng = random.Random(1)
    calls = []
    for t in range(60):
        time = 0
        for i in range(rng.randint(1, 9)):
            time += rng.randint(-3, 20)
            arr, dep = rng.choice([(time, time + 1), (time, None), (None, time), (None, None), (None, None)])
            calls.append((f"t{t}", f"s{i}", 5 * i - rng.choice([0, 0, 0, 5]), arr, dep, rng.choice([None, 1.5 * i, 1.5 * i, 1.5 * i, 3.0])))
    calls += calls[:5]
    schema = "trip_id string, stop_id string, stop_sequence int, arrival_time_secs int, departure_time_secs int, shape_dist_traveled double"
    found = sorted(map(str, map(tuple, fill_call_times(spark.createDataFrame(calls, schema)).collect())))
    want = [(t, s, q, None if a is None else float(a), None if d is None else float(d), f) for t, s, q, a, d, f in filled_by_hand(calls)]
    assert found == sorted(map(str, want))


def test_vehicles_out_at_once(spark):
    rng = random.Random(2)
    first, last = WEEK, WEEK + timedelta(days=9)
    flags = {f"s{i}": "".join(rng.choice("01") for _ in DAYS) for i in range(5)}
    table = calendar(spark, flags, start=WEEK - timedelta(days=3), end=WEEK + timedelta(days=6))
    changes = [(f"s{rng.randrange(7)}", WEEK + timedelta(days=rng.randrange(-3, 10)), rng.choice([1, 2, 3])) for _ in range(12)]
    changes = list({(s, d): (s, d, k) for s, d, k in changes}.values())
    spans = [(f"s{rng.randrange(7)}", rng.choice([2, 3]), b, b + rng.choice([0, 500, 4000, 90000])) for b in (rng.randrange(0, 100000, 250) for _ in range(40))]
    spans.append(("s1", 3, None, None))
    runs = {(s, WEEK + timedelta(days=k)) for s, f in flags.items() for k in range(-3, 7) if f[(WEEK + timedelta(days=k)).weekday()] == "1"}
    runs = (runs | {(s, d) for s, d, k in changes if k == 1}) - {(s, d) for s, d, k in changes if k == 2}
    want = {}
    for k in range(10):
        day = first + timedelta(days=k)
        for mode in (2, 3):
            mine = [(86400 * (d - day).days, s) for s, d in runs]
            number = sum(n == s and m == mode for at, n in mine if at == 0 for s, m, _, _ in spans)
            out = [(at + b, at + e) for at, n in mine for s, m, b, e in spans if s == n and m == mode and b is not None and b < e]
            moments = [max(b, 0) for b, e in out if b < 86400 and e > 0]
            peak = max(((sum(b <= m < e for b, e in out), -m) for m in moments), default=(0, 0))
            if number or moments:
                want[day, mode] = (number, peak[0], -peak[1])
    schema = "service_id string, route_type int, begins int, ends int"
    counted = spark.createDataFrame(spans, schema).groupBy("service_id", "route_type", "begins", "ends").agg(F.count("*").alias("trips"))
    dates = levels.service_dates(table, spark.createDataFrame(changes, EXCEPTIONS), first - timedelta(days=3), last)
    assert {(r[0], r[1]): tuple(r[2:]) for r in levels.daily_levels(counted, dates, first, last).collect()} == want


def test_a_second_analysis_reads_no_calls_and_a_changed_feed_is_noticed(spark, tmp_path, scratch):
    feed = write_golden_feed(spark, str(tmp_path))
    assert sorted(map(tuple, stored.stored_summary(spark, feed, store=scratch).collect())) == sorted(GOLDEN_SUMMARY)
    again = stored.stored_summary(spark, feed, store=scratch)
    assert all(scratch in path for path in again.inputFiles())
    hub.hub_connection_rows(spark, feed, "Hub").collect()
    assert not any("stop_times" in path for path in hub.service_drop_by_mode(spark, feed, "Hub").inputFiles())
    calls = spark.read.parquet(f"{feed}/stop_times.parquet").filter("trip_id != 't7'").collect()
    spark.createDataFrame(calls, spark.read.parquet(f"{feed}/stop_times.parquet").schema).write.mode("overwrite").parquet(f"{feed}/stop_times.parquet")
    assert all(r.route_type != 2 for r in stored.stored_summary(spark, feed, store=scratch).collect())
    assert stored.stored_summary(spark, feed, "2026-01-24", scratch).count() > 0


def test_map_layers(spark, tmp_path):
    feed = write_golden_feed(spark, str(tmp_path))
    found = {(r.layer, r["mode"], r.locality_code): (r.value, r.label, r.geometry is not None) for r in hub.hub_map_layers(spark, feed, "Hub").collect()}
    assert found[("routes", None, "001")] == (3.0, None, True)
    assert found[("gap", None, "001")] == (14.0, "Train is faster by 14 min", True)
    assert found[("reach", "Bus", "001")] == (26.0, "reachable", True)
    assert found[("drop_by_mode", "Rail", "002")] == (100.0, None, True)
    assert found[("drop", None, "001")] == (pytest.approx(66.7), None, True)
    assert found[("quadrant", None, "002")][1:] == ("Fast + Infrequent", True)


def test_reach_out_of_the_hub(spark, tmp_path):
    row = hub.hub_outbound_reach(spark, write_golden_feed(spark, str(tmp_path)), "Hub").first()
    assert tuple(row) == (30, 1, 1, 1.0)


def test_a_service_meets_marks_instead_of_dates(spark):
    mondays = [date(2026, 1, 5) + timedelta(days=7 * week) for week in range(26)]
    dates = [("whole", day) for day in mondays] + [("gap", day) for day in mondays if day != mondays[9]]
    marks = levels.weekly_marks(spark.createDataFrame(dates, "service_id string, date date"))
    end = mondays[-1] + timedelta(days=7)
    want = {("whole", mondays[0], 1), ("whole", end, -1), ("gap", mondays[0], 1), ("gap", mondays[9], -1), ("gap", mondays[10], 1), ("gap", end, -1)}
    assert {tuple(mark) for mark in marks.collect()} == want
    busy = marks.filter("service_id = 'gap'").select("date", (marks.step * 3).alias("trips"))
    assert sorted(map(tuple, levels.sums_by_date(busy, [], "trips").collect())) == [(day, 3) for day in mondays if day != mondays[9]]
