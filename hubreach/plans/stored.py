"""Results stored once and used again while their inputs stay as they are.

A result is kept under a name made from its parameters and from the path, length and
modification time of every input file, so any changed, added or removed file gives
a new result.  A folder without its success mark, left by a job that was stopped,
is written again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hubreach import DEFAULT_AS_OF
from hubreach.plans.summary import summary_frame
from hubreach.plans.workspace import checkpoint_root
from hubreach.sources.feed import file_stamps, path_exists, table_path

SUMMARY_TABLES = ["calendar", "trips", "routes", "stop_times", "stops"]


def stored_result(
    spark: SparkSession, name: str, inputs: list[str], parameters: dict, build: Callable[[], DataFrame], store: str | None = None
) -> DataFrame:
    """The table that ``build`` gives, read from ``store`` if the same inputs and parameters gave it before.

    ``inputs`` are files or folders.  Without ``store`` results last as long as the
    session; a folder that several sessions share should change with the library's version.
    """
    stamps = [stamp for path in inputs for stamp in file_stamps(spark, path)]
    key = hashlib.sha256(json.dumps([parameters, stamps], default=str, sort_keys=True).encode()).hexdigest()
    path = f"{(store or checkpoint_root(spark)).rstrip('/')}/{name}-{key[:32]}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_summary(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """The weekly summary, computed from the feed only if this feed and week have no stored one."""
    inputs = [table_path(spark, feed_dir, table)[0] for table in SUMMARY_TABLES]
    inputs.append(f"{feed_dir.rstrip('/')}/localities.parquet")
    return stored_result(spark, "summary", inputs, {"as_of": as_of}, lambda: summary_frame(spark, feed_dir, as_of), store)
