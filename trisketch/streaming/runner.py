"""Run a streaming query into a table store with exactly-once semantics per micro-batch."""

import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.session import default_settings
from trisketch.sources.table_store import Transaction, Snapshot, TableStore

_MICRO_BATCH_KEY = "micro_batch"
_POLL_SECONDS = 0.05
_LARGE_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerPolicy:
    """The trigger interval and stop condition of a streaming query.

    Without an ``interval`` such as ``"1 second"``, the query processes the input available at startup and stops. It
    also stops once ``until`` is true for the snapshot after a micro-batch, and is not resumed if it is already true.
    """

    interval: str | None = None
    until: Callable[[Snapshot], bool] | None = None


AVAILABLE_NOW = TriggerPolicy()


def run_stream(
    stream: DataFrame,
    table_store: TableStore,
    apply_batch: Callable[[DataFrame, Transaction], object],
    trigger: TriggerPolicy = AVAILABLE_NOW,
    *,
    output_mode: str = "append",
    large_state: bool = False,
    part: str = "",
    on_commit: Callable[[Any], None] = lambda result: None,
) -> Snapshot:
    """Run ``apply_batch`` in a transaction for each micro-batch and return the final snapshot.

    Each commit records its batch ID, so a batch that Spark replays after a restart is not applied twice.
    The streaming checkpoint is stored in the same directory, and later calls resume from it. With ``large_state``,
    aggregation state uses RocksDB unless the session configures a state store provider. Streams that alternate
    writes to one store each need a unique ``part``. ``on_commit`` receives the return value of ``apply_batch``.
    """
    load_key = _MICRO_BATCH_KEY + part
    snapshot = table_store.snapshot()
    if trigger.until and snapshot.has_load(load_key) and trigger.until(snapshot):
        return snapshot
    stop_requested = threading.Event()
    query = None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table_store.snapshot().has_load(load_key, batch_id):
            # Already committed, but Spark's state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            with table_store.commit(load_key, batch_id) as txn:
                result = apply_batch(batch_df, txn)
            on_commit(result)
        if trigger.until and trigger.until(table_store.snapshot()):
            stop_requested.set()
            # Block until query.stop() is called so that no further micro-batch starts.
            while query is None or query.isActive:
                time.sleep(_POLL_SECONDS)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{table_store.root.path}/_progress{part}")
        .trigger(
            **(
                {"processingTime": trigger.interval}
                if trigger.interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(process_batch)
    )
    # A query copies the session config when it starts, so the config can be restored immediately afterwards.
    with default_settings(
        stream.sparkSession, _LARGE_STATE_DEFAULTS if large_state else {}
    ):
        query = writer.start()
    try:
        # A query cannot be stopped from inside foreachBatch, so stop it from this thread.
        while not query.awaitTermination(_POLL_SECONDS) and not stop_requested.is_set():
            continue
    finally:
        query.stop()
    if not table_store.snapshot().has_load(load_key):
        with table_store.commit() as txn:
            apply_batch(_create_empty_batch(stream), txn)
    return table_store.snapshot()


def get_committed_batch_count(snapshot: Snapshot) -> int:
    """Return the number of committed micro-batches, which is also the next batch ID."""
    return snapshot.last_load(_MICRO_BATCH_KEY) + 1


def _create_empty_batch(stream: DataFrame) -> DataFrame:
    """Create an empty batch with the stream's schema, so that its tables are created even if no batch ever ran."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in stream.schema
    )
    return stream.sparkSession.range(0).select(*null_columns)
