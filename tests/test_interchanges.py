"""Waits against a search through every departure."""

import random
from statistics import median

from hubreach.operators import interchanges
from hubreach.operators.interchanges import interchange_waits

SCHEMA = "trip_id string, stop_id string, stop_sequence int, arrival_time_secs int, departure_time_secs int, route_short_name string, monday int"


def test_equals_a_search_through_every_departure(spark):
    rng = random.Random(3)
    rows = []
    for t in range(60):
        route, time = rng.choice(["7", "007", "", "9", None]), rng.randrange(300)
        for i in range(rng.randint(1, 5)):
            time += rng.randrange(0, 20, 5)
            rows.append((f"t{t}", rng.choice("abcd"), i, rng.choice([time, time, time, None]), time + rng.choice([0, 5]), route, int(t % 9 > 0)))
    calls = {r for r in rows if None not in r and r[6]}
    order = {}
    for r in calls:
        order.setdefault(r[0], []).append(r[2])
    arrivals = [r for r in calls if r[2] > min(order[r[0]])]
    departures = [r for r in calls if r[2] < max(order[r[0]])]
    want = {}
    for stop in "abcd":
        for a in {r[5] for r in arrivals if r[1] == stop}:
            for b in {r[5] for r in departures if r[1] == stop} - {a}:
                times = [r[3] for r in arrivals if r[1] == stop and r[5] == a]
                next_ones = [min((d[4] - t for d in departures if d[1] == stop and d[5] == b and d[4] >= t), default=None) for t in times]
                waits = [w for w in next_ones if w is not None]
                want[stop, a, b] = (len(times), len(waits), median(waits) if waits else None)
    got = interchange_waits(spark.createDataFrame(rows + rows[:9], SCHEMA), "monday").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) > 20


def test_busy_stop_is_dealt_into_lots(spark, monkeypatch):
    monkeypatch.setattr(interchanges, "LOT_CALLS", 5)
    calls = [(f"{r}-{t}", s, i, 100 * t + 10 * i + r, 100 * t + 10 * i + r, str(r), 1) for r in range(6) for t in range(4) for i, s in enumerate("xhy")]
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in interchange_waits(spark.createDataFrame(calls, SCHEMA), "monday").collect() if r.stop_id == "h"}
    assert got == {(str(a), str(b)): (4, 4, b - a) if b > a else (4, 3, 100 + b - a) for a in range(6) for b in range(6) if a != b}
