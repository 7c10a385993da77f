from hubreach.streaming import summary_stream as SS


def test_state_has_a_bounded_number_of_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SS, "STATE_PACKS", 4)
    landing = str(tmp_path / "calls")
    calls = spark.range(60).selectExpr("concat('t', id % 30) as trip_id", "'08:00:00' as arrival_time", "'08:00:00' as departure_time", "concat('s', id) as stop_id", "cast(id as int) as stop_sequence")
    for part in ("id < 30", "id >= 30 and id < 35"):
        calls.withColumn("id", calls["stop_sequence"]).filter(part).drop("id").coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(SS.CALLS).option("maxFilesPerTrigger", 1).parquet(landing)
    query = SS.changed_trips(stream).writeStream.format("memory").queryName("changed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] <= 4
    # The second file touches five trips, whose first calls come out again on both sides.
    counts = {r.turn: r["count"] for r in spark.table("changed").groupBy("turn").count().collect()}
    assert counts == {1: 30 + 10, -1: 5}
