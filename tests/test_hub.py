"""Hub analyses over small summaries built in the test."""

import pytest

from hubreach.operators import hub as H

HUB = "Hub"


def test_faster_label_halves(spark):
    from pyspark.sql import functions as F
    g = spark.createDataFrame([("A", "1", -0.5), ("B", "2", 3.5), ("C", "3", 0.0)], "locality string, locality_code string, bus_minus_rail double")
    got = {x["locality"]: x["faster_text"] for x in H.faster_mode_label(g.withColumn("hub", F.lit(HUB))).collect()}
    assert got == {"A": "Bus is faster by 0 min", "B": "Train is faster by 4 min", "C": "Bus and Train have same time"}
