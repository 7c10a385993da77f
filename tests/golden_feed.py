"""A hand-worked feed whose summary is known exactly.

Three square localities of side 0.125 on the equator - Alder, Birch and Hub -
six stops (one on the Alder/Birch edge, one outside every locality), four
routes and ten trips covering weekday, Friday-only, weekend, seven-day and
expired services, a loop through an unlocated stop and a one-call trip.
"""

from __future__ import annotations

import os

from hubreach.functions.geometry import GEOMETRY_TYPE

DAYS = "monday int, tuesday int, wednesday int, thursday int, friday int, saturday int, sunday int"


def square(xmin: float, ymin: float = 0.0, side: float = 0.125):
    pts = [(xmin, ymin), (xmin + side, ymin), (xmin + side, ymin + side), (xmin, ymin + side), (xmin, ymin)]
    return [[[{"x": x, "y": y} for x, y in pts]]]


def write_golden_feed(spark, folder: str) -> str:
    def save(rows, schema, name):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))

    save(
        [("001", "Alder", "C", 0, square(0.0)), ("002", "Birch", "C", 1, square(0.125)), ("003", "Hub", "C", 2, square(0.25))],
        f"loc_code string, locality string, council string, record_no long, geometry {GEOMETRY_TYPE}",
        "localities",
    )
    save(
        [("a1", 0.0625, 0.03125), ("a2", 0.0625, 0.0625), ("b1", 0.0625, 0.1875), ("h1", 0.0625, 0.3125),
         ("e1", 0.0625, 0.125), ("x1", 1.0, 1.0)],
        "stop_id string, stop_lat double, stop_lon double",
        "stops",
    )
    save(
        [("r1", "A", "10", 3), ("r1b", "A", "10", 3), ("r2", "A", "RL", 2), ("r3", "A", "20", 3)],
        "route_id string, agency_id string, route_short_name string, route_type int",
        "routes",
    )
    flags = {"WK": "1111100", "FR": "0000100", "SA": "0000010", "SU": "0000001", "ALL": "1111111", "OLD": "1111100"}
    save(
        [(s, *[int(c) for c in m], "20260101", "20260111" if s == "OLD" else "20260331") for s, m in flags.items()],
        f"service_id string, {DAYS}, start_date string, end_date string",
        "calendar",
    )
    save([("WK", "20260114", 2)], "service_id string, date string, exception_type int", "calendar_dates")
    trips = [("t1", "r1", "WK"), ("t2", "r1b", "WK"), ("t3", "r1", "FR"), ("t4", "r3", "WK"), ("t5", "r1", "SA"),
             ("t6", "r1", "SU"), ("t7", "r2", "ALL"), ("t8", "r1", "OLD"), ("t9", "r3", "WK"), ("t10", "r3", "WK")]
    save(trips, "trip_id string, route_id string, service_id string", "trips")
    calls = {
        "t1": [("a1", "08:00:00"), ("a2", "08:02:00"), ("h1", "08:20:00")],
        "t2": [("a1", "09:00:00"), ("h1", "09:22:00")],
        "t3": [("a1", "24:50:00"), ("h1", "25:15:00")],
        "t4": [("a1", "10:00:00"), ("x1", "10:05:00"), ("h1", "10:30:00")],
        "t5": [("a1", "08:00:00"), ("h1", "08:24:00")],
        "t6": [("a1", "08:00:00"), ("h1", "08:23:00")],
        "t7": [("a1", "07:00:00"), ("b1", "07:00:00", "07:01:00"), ("h1", "07:12:00")],
        "t8": [("a1", "06:00:00"), ("h1", "06:05:00")],
        "t9": [("a1", "12:00:00")],
        "t10": [("h1", "11:00:00"), ("b1", "10:59:00"), ("e1", "11:10:00")],
    }
    rows = []
    for trip, cs in calls.items():
        for i, c in enumerate(cs):
            arr = c[1]
            dep = c[2] if len(c) > 2 else c[1]
            rows.append((trip, arr, dep, c[0], 5 * (i + 1), 0, 0))
    save(rows, "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int, "
               "pickup_type int, drop_off_type int", "stop_times")
    save([("s1", -1.0, 1.0, 1, None)], "shape_id string, shape_pt_lat double, shape_pt_lon double, "
                                       "shape_pt_sequence int, shape_dist_traveled double", "shapes")
    return folder


GOLDEN_SUMMARY = [
    (2, "001", "002", "Alder", "Birch", 1, 1, 1, 1, 1, 1, 1),
    (2, "001", "003", "Alder", "Hub", 1, 1, 1, 1, 12, 12, 12),
    (2, "002", "003", "Birch", "Hub", 1, 1, 1, 1, 11, 11, 11),
    (3, "001", "003", "Alder", "Hub", 0, 1, 1, 1, 24, 24, 24),
    (3, "001", "003", "Alder", "Hub", 1, 0, 2, 2, 22, 30, 26),
    (3, "003", "002", "Hub", "Birch", 1, 0, 1, 1, 1, 1, 1),
]
