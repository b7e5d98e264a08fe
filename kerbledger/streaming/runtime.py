"""Shared helpers for starting streaming queries, configuring state and writing to sinks.

Terminals upload days late and some clocks are a year off, so no job uses a watermark: late rows
are never dropped, and state is never evicted.

Each job stores its tables and checkpoints under one `root` directory. Spark replays an unfinished
batch on restart, so every sink here is idempotent.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from enum import Enum, auto
from posixpath import split

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbledger.sources.snapshots import SnapshotTable

# Session config key and default for the maximum shuffle partitions of a small-state query.
SMALL_STATE_PARTITIONS_KEY = "spark.kerbledger.smallStatePartitions"
SMALL_STATE_PARTITIONS = 16
# Number of previous table versions a stream retains for in-flight readers.
KEPT_VERSIONS = 10

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StateSize(Enum):
    """Expected size of a streaming query's state.

    SMALL is one row per park and period, regardless of payment volume. It uses few partitions,
    since each writes its own checkpoint and output files in every batch. LARGE grows with the data,
    so it uses the session's partition count and is stored off-heap in RocksDB unless the session
    is configured otherwise.
    """

    SMALL = auto()
    LARGE = auto()

    def settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the Spark config overrides for starting a query with this state size."""
        if self is StateSize.SMALL:
            max_partitions = spark.conf.get(
                SMALL_STATE_PARTITIONS_KEY, str(SMALL_STATE_PARTITIONS)
            )
            return {
                _SHUFFLE_PARTITIONS_KEY: min(
                    spark.conf.get(_SHUFFLE_PARTITIONS_KEY), max_partitions, key=int
                )
            }
        return {
            key: value
            for key, value in _ROCKSDB_CONF.items()
            if spark.conf.get(key, None) is None
        }


@contextmanager
def _temporary_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config while a query starts; the query keeps its own copy."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None,
    state: StateSize,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _temporary_conf(spark, state.settings(spark)):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_append_stream(
    df: DataFrame, root: str, table: str, every: str | None
) -> StreamingQuery:
    """Append a stream to the Parquet table `<root>/<table>` with exactly-once semantics.

    If `every` is a trigger interval such as `1 minute`, the query runs until stopped. Otherwise it
    processes the available data and terminates.
    """
    writer = df.writeStream.format("parquet").option("path", f"{root}/{table}")
    return _start_query(
        df.sparkSession, writer, f"{root}/checkpoints/{table}", every, StateSize.LARGE
    )


def start_foreach_batch(
    df: DataFrame,
    root: str,
    table: str,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None,
    state: StateSize = StateSize.LARGE,
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch of new or updated rows and its batch ID."""
    writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start_query(
        df.sparkSession, writer, f"{root}/checkpoints/{table}", every, state
    )


def start_upsert_stream(
    df: DataFrame,
    table: SnapshotTable,
    keys: Sequence[str],
    every: str | None,
    state: StateSize,
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into a table under the job's root."""

    def write_batch(batch_df, _):
        table.upsert(batch_df, keys)
        table.expire(KEPT_VERSIONS)

    return start_foreach_batch(df, *split(table.path), write_batch, every, state)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Emit one row per key, aggregated with `agg_exprs`, in the batch where the key first appears.

    `dropDuplicates` would shuffle every duplicate of a key to one task, whereas partial aggregation
    combines them before the shuffle. A key is new exactly when its earliest and latest batch
    timestamps are equal.
    """
    aggregated_df = (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"), *agg_exprs)
    )
    return aggregated_df.filter("is_new").drop("is_new")
