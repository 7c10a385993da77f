"""Pair expansion against a brute-force Python version on generated trips."""

from hypothesis import given, settings
from hypothesis import strategies as st

from hubreach.operators.pairs import stop_pairs

CALL = st.tuples(
    st.integers(0, 6),
    st.one_of(st.none(), st.integers(0, 100000)),
    st.integers(-300, 900),
    st.sampled_from(["a", "b", "c"]),
)
TRIPS = st.lists(st.lists(CALL, min_size=0, max_size=7), min_size=1, max_size=6)


def brute(trips):
    out = []
    for t, calls in enumerate(trips):
        timed = [(seq, arr, arr + dwell, stop) for seq, arr, dwell, stop in calls if arr is not None and arr + dwell is not None]
        timed.sort()
        for i in range(len(timed)):
            for j in range(i + 1, len(timed)):
                out.append((f"t{t}", timed[i][3], timed[j][3], round(max(timed[j][1] - timed[i][2], 0) / 60, 2)))
    return sorted(out)


@settings(max_examples=8, deadline=None)
@given(TRIPS)
def test_pairs_match_brute_force(spark, trips):
    rows = []
    for t, calls in enumerate(trips):
        for seq, arr, dwell, stop in calls:
            dep = None if arr is None else arr + dwell
            rows.append((f"t{t}", stop, seq, arr, dep, 0, 0, "R", 3, 1, 1, 1, 1, 1, 0, 0, 1, 0))
    schema = ("trip_id string, stop_id string, stop_sequence int, arrival_time_secs int, departure_time_secs int, "
              "pickup_type int, drop_off_type int, route_short_name string, route_type int, monday int, tuesday int, "
              "wednesday int, thursday int, friday int, saturday int, sunday int, weekday int, weekend int")
    got = stop_pairs(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["trip_id"], r["from_stop_id"], r["to_stop_id"], r["travel_time"]) for r in got) == brute(trips)
