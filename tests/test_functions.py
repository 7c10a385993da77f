import datetime as dt
import struct

from pyspark.sql import functions as F

from hubreach.functions.rounding import half_even, travel_hundredths, whole_minutes
from hubreach.functions.timetext import feed_date, service_seconds, week_start
from hubreach.operators.service import week_bounds
from hubreach.sources.shapefile import read_dbf


def test_service_seconds(spark):
    cases = [
        ("7:05:00", 25500), ("25:10:00", 90600), ("12:60:00", 12 * 3600 + 60 * 60), ("08:00:00", 28800),
        (" 08:15:00", 29700), ("", None), ("NaN", None), ("24:5", None), ("1200", None),
        ("12:00:", None), ("-1:00:00", None), (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(service_seconds("t")).collect()]
    assert got == [v for _, v in cases]


def test_feed_date(spark):
    cases = [("20260112", dt.date(2026, 1, 12)), ("20260230", None), ("2026-01-05", None), ("", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    assert [r[0] for r in df.select(feed_date("t")).collect()] == [v for _, v in cases]


def test_week_start_rule(spark):
    days = [dt.date(2026, 1, 10), dt.date(2026, 1, 11), dt.date(2026, 1, 12), dt.date(2026, 1, 13)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [dt.date(2026, 1, 12), dt.date(2026, 1, 12), dt.date(2026, 1, 12), dt.date(2026, 1, 19)]
    assert week_bounds("2026-01-10") == (dt.date(2026, 1, 12), dt.date(2026, 1, 18))
    assert week_bounds("2026-01-13") == (dt.date(2026, 1, 19), dt.date(2026, 1, 25))


def test_half_even_and_minutes(spark):
    df = spark.createDataFrame([(22.5,), (26.25,), (23.5,), (0.4,), (-2.5,), (None,)], "x double")
    got = df.select(half_even("x").alias("r"), whole_minutes("x").alias("m"), half_even(F.col("x") * 10, 0).alias("t")).collect()
    assert [r["r"] for r in got] == [22.0, 26.0, 24.0, 0.0, -2.0, None]
    assert [r["m"] for r in got] == [22, 26, 24, 1, 1, None]
    one_decimal = spark.createDataFrame([(0.25,), (0.35,), (12.45,)], "x double").select(half_even("x", 1)).collect()
    assert [r[0] for r in one_decimal] == [0.2, 0.4, 12.4]


def test_travel_hundredths_matches_python_round(spark):
    secs = list(range(0, 20000, 7)) + [-30]
    df = spark.createDataFrame([(s,) for s in secs], "s int")
    got = [r[0] for r in df.select(travel_hundredths("s")).collect()]
    assert got == [round(round(max(s, 0) / 60, 2) * 100) for s in secs]
    assert got[secs.index(49)] == round(49 / 60 * 100)


def test_deleted_attribute_records_keep_their_place():
    header = struct.pack("<4sIHH20x", b"\x03", 3, 65, 3) + struct.pack("<11sc4xB15x", b"NAME", b"C", 2) + b"\r"
    assert list(read_dbf(header + b" aa*bb cc", "utf-8")) == [{"name": "aa"}, None, {"name": "cc"}]
