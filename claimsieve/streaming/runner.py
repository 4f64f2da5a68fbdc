"""Helpers for starting streaming queries that write to a stored table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimsieve.sources.store import UpsertTable

# Keyword arguments for DataStreamWriter.trigger. By default, process all available input and stop.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# State is never evicted, so keep it off-heap in RocksDB and use changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A running streaming ``query`` and a ``read`` function that returns its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], object],
    output: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``write_batch`` must be idempotent, as batches can replay."""
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        return writer.start(checkpointLocation=f"{output}/checkpoint")


def start_upsert_stream(
    agg_df: DataFrame, keys: Sequence[str], output: str, trigger: Trigger
) -> StreamJob:
    """Start a query that upserts the changed rows of a streaming aggregation in each batch."""
    table = UpsertTable(agg_df.sparkSession, f"{output}/table", agg_df.schema, keys)
    return StreamJob(start(agg_df, "update", table.add, output, trigger), table.read)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any state store options the session has not set.

    A query copies the session config on startup, so the defaults are only needed until then.
    """
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
