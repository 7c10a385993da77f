"""The weekly summary kept current while call rows arrive as files.

``stop_times`` rows are read with Structured Streaming from a folder of Parquet
files; the other feed tables are static.  Rows of one trip may arrive in different
micro-batches, in any order.

The stream keeps the calls of all trips as keyed state, many trips to a key.  When new
ones arrive, it emits their trips' calls as they were and as they are.  Both go through the rollup's
first steps, and their difference is what the batch changes in the pattern sums.
So a batch costs what the trips it touches cost, however long the stream has run,
and late calls revise the pairs that their trip had before.

Each batch writes its changes to a folder of its own, which a replay after a failure
overwrites with the same rows.  Every ``COMPACT_EVERY`` batches the changes are added
to a new version of the totals.  The summary is rolled up from the latest totals
and the changes since when it is asked for.  Repeated rows stay separate calls, as in
the batch job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hubreach import DEFAULT_AS_OF
from hubreach.operators import rollup as R
from hubreach.operators import service as S
from hubreach.operators import typing as TY
from hubreach.plans.spatial import stop_locality
from hubreach.plans.timetable import trip_day_flags
from hubreach.plans.workspace import run_folder, store_table
from hubreach.sources.feed import FEED_COLUMNS, path_exists, subfolders
from hubreach.sources.shipping import ship_module

COMPACT_EVERY = 20

CALLS = ", ".join(f"{n} {t}" for n, t in FEED_COLUMNS["stop_times"])
KEPT = ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "pickup_type", "drop_off_type"]
KEPT_SCHEMA = pa.schema([(n, pa.int32() if t == "int" else pa.string()) for n, t in FEED_COLUMNS["stop_times"] if n in KEPT])
CHANGED_CALLS = ", ".join(f"{n} {t}" for n, t in FEED_COLUMNS["stop_times"] if n in KEPT) + ", turn int"

STATE_PACKS = 1024
"""Packs of trips whose calls are kept together; a stream keeps this number for life."""

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def changed_trips(calls: DataFrame) -> DataFrame:
    """For each trip with new calls: its calls before them (``turn`` -1) and with them (``turn`` 1)."""

    def remember(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pa.concat_tables([pa.Table.from_pandas(batch[KEPT], KEPT_SCHEMA, preserve_index=False) for batch in batches])
        before = pa.ipc.open_stream(state.get[0]).read_all() if state.exists else new.slice(0, 0)
        after = pa.concat_tables([before, new])
        packed = pa.BufferOutputStream()
        with pa.ipc.new_stream(packed, KEPT_SCHEMA, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
            out.write_table(after.combine_chunks())
        state.update((packed.getvalue().to_pybytes(),))
        touched = new["trip_id"].combine_chunks().unique()
        for calls, turn in ((before, -1), (after, 1)):
            rows = calls.filter(pc.is_in(calls["trip_id"], value_set=touched))
            if len(rows):
                yield rows.to_pandas(types_mapper={pa.int32(): pd.Int32Dtype()}.get).assign(turn=turn)

    ship_module(__name__)
    packs = calls.select(*KEPT, F.pmod(F.xxhash64("trip_id"), F.lit(STATE_PACKS)).alias("pack"))
    return packs.groupBy("pack").applyInPandasWithState(remember, CHANGED_CALLS, "calls binary", "append", GroupStateTimeout.NoTimeout)


class SummaryStream:
    """Folders and static inputs of one streaming summary."""

    def __init__(self, spark: SparkSession, feed_dir: str, state_dir: str, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.trips = store_table(trip_day_flags(spark, feed_dir, as_of), "stream-trips")
        self.places = store_table(stop_locality(spark, feed_dir), "stream-places")

    def pattern_changes(self, calls: DataFrame) -> DataFrame:
        """What changed calls add to the pattern sums; trips that are gone count below zero."""
        sides = []
        for turn in (1, -1):
            timetable = S.weekly_timetable(TY.typed_stop_times(calls.filter(F.col("turn") == turn)), self.trips)
            sums = R.pattern_sums(R.trip_locality_sums(timetable, self.places, keep_same_locality=False), [])
            sides.append(sums.withColumns({c: F.col(c) * turn for c in ("number_of_trips", "h_sum", "n_pairs")}))
        return R.added_patterns(sides[0].unionByName(sides[1]), [])

    def process(self, changed: DataFrame, batch_id: int) -> None:
        """Store what a batch changes; ``changed`` has the rows of ``changed_trips``."""
        # The state is read and written once, whatever reads the rows afterwards.
        changes = self.pattern_changes(store_table(changed, "stream-calls"))
        changes.write.mode("overwrite").parquet(f"{self.state_dir}/changes/batch={batch_id}")
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            self.totals(batch_id).write.mode("overwrite").parquet(f"{self.state_dir}/totals/v={batch_id}")

    def totals(self, last_batch: int) -> DataFrame:
        """The pattern sums after ``last_batch``: the newest totals before it and the changes since."""
        versions = self._numbers("totals", "v=")
        base = max((v for v in versions if v < last_batch), default=-1)
        paths = [f"{self.state_dir}/changes/batch={b}" for b in self._numbers("changes", "batch=") if base < b <= last_batch]
        paths += [f"{self.state_dir}/totals/v={base}"] if base >= 0 else []
        return R.added_patterns(self.spark.read.parquet(*paths), []).filter("number_of_trips > 0")

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        """The batches with a complete folder of this kind."""
        path = f"{self.state_dir}/{folder}"
        names = subfolders(self.spark, path) if path_exists(self.spark, path) else []
        return [int(n[len(prefix) :]) for n in names if n.startswith(prefix) and path_exists(self.spark, f"{path}/{n}/_SUCCESS")]

    def latest_summary(self) -> DataFrame:
        """The weekly summary of every call consumed so far."""
        batches = self._numbers("changes", "batch=")
        if not batches:
            from hubreach.sources.summary_files import SUMMARY_SCHEMA

            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        level1 = R.pattern_means(self.totals(max(batches)), [])
        return R.transit_summary(R.mode_stats(R.route_stats(level1)))


def run_summary_stream(
    spark: SparkSession,
    feed_dir: str,
    calls_dir: str,
    state_dir: str | None = None,
    as_of=DEFAULT_AS_OF,
    files_per_batch: int = 1,
) -> DataFrame:
    """Consume every call file now in ``calls_dir`` and return the current summary.

    Uses the ``availableNow`` trigger, so the query processes what has landed
    and stops; running it again later (same ``state_dir``) continues from the
    recorded progress with the files that arrived since.  The calls of all trips
    are kept in RocksDB on the executors' disks, with snapshots in ``state_dir``.
    """
    state = SummaryStream(spark, feed_dir, state_dir or run_folder(spark, "summary-stream"), as_of)
    calls = spark.readStream.schema(CALLS).option("maxFilesPerTrigger", files_per_batch).parquet(calls_dir)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            changed_trips(calls).writeStream.foreachBatch(state.process)
            .option("checkpointLocation", f"{state.state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)
    return state.latest_summary()
