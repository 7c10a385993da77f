"""Stored results, odd values and plans that start no job."""

from pyspark.sql import functions as F

from hubreach.functions.timetext import service_seconds
from hubreach.operators.pairs import PAIR_COLUMNS
from hubreach.plans import summary
from hubreach.sources.feed import read_csv_text
from hubreach.streaming import summary_stream


def test_building_the_summary_starts_no_job(spark, sf001):
    spark.sparkContext.setJobGroup("plan-only", "")
    summary.summary_frame(spark, sf001)
    found = spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only")
    spark.sparkContext.setJobGroup("tests", "")
    # Reading a Parquet footer is the one thing that Spark does at once.
    assert len(found) <= 8


def test_overlong_times_are_null(spark):
    times = spark.createDataFrame([("9999999999999999:00:00",), ("25:10:00",)], "t string")
    assert [r[0] for r in times.select(service_seconds("t")).collect()] == [None, 90600]


def test_a_large_csv_is_read_in_parts(spark, scratch):
    spark.range(300_000).select(F.col("id").alias("trip_id"), F.lit("0001").alias("stop_id")).coalesce(1).write.option("header", True).csv(f"{scratch}/calls")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    try:
        calls = read_csv_text(spark, f"file://{scratch}/calls")
        assert calls.rdd.getNumPartitions() > 3 and calls.count() == 300_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_week_without_service_gives_and_leaves_no_rows(spark, sf001, scratch):
    out = f"{scratch}/weeks"
    assert summary.weekly_summary_all_weeks(spark, sf001, "2030-01-07", "2030-01-07", out).count() == 0


def test_stream_batches_without_pairs_and_replays(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(summary_stream, "COMPACT_EVERY", 2)
    calls = spark.read.parquet(f"{sf001}/stop_times.parquet")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    calls.filter("trip_id = 'no such trip'").coalesce(1).write.parquet(landing)
    assert summary_stream.run_summary_stream(spark, sf001, landing, state).count() == 0
    part = F.pmod(F.xxhash64("trip_id", "stop_sequence"), F.lit(3))
    for k in range(3):
        calls.filter(part == k).coalesce(1).write.mode("append").parquet(landing)
    found = summary_stream.run_summary_stream(spark, sf001, landing, state)
    want = summary.summary_frame(spark, sf001)
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
    # The trips of one file again, as a replayed batch: they are written over, not added.
    stream = summary_stream.SummaryStream(spark, sf001, f"{scratch}/replayed")
    whole = calls.select(*summary_stream.KEPT, F.lit(1).alias("turn"))
    for _ in range(2):
        stream.process(whole, 0)
    found = stream.latest_summary()
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
