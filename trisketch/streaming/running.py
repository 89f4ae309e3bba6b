"""Cumulative statistics of an item stream, held in Spark's state store and published after every micro-batch.

State never expires, so there is no watermark and arrival order does not matter.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.numeric import sums
from trisketch.operators.combine import union_by_name
from trisketch.operators.frequency.histogram import (
    ItemRange,
    item_counts,
    item_frequencies,
)
from trisketch.operators.frequency.sketch import CountSketch, SketchSpec, build_sketch
from trisketch.sources.running_tables import MergeOnReadTable
from trisketch.sources.table_store import Transaction, TableStore
from trisketch.streaming.runner import AVAILABLE_NOW, TriggerPolicy, run_stream


def running_counts(
    items: DataFrame,
    item_range: ItemRange,
    path: str,
    keys: Sequence[str] = (),
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ``counts`` table with columns ``keys, total_items, range_items``."""
    table_store = TableStore(
        items.sparkSession, path, {"range": asdict(item_range), "keys": keys}
    )
    return _publish_complete_output(
        item_counts(items, item_range, keys), table_store, "counts", trigger
    )


def running_frequencies(
    items: DataFrame,
    path: str,
    keys: Sequence[str] = (),
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the histogram ``keys, item, freq``, which ``load_frequencies`` can read even while the stream runs.

    Each micro-batch appends the counts it updated. Counts only increase, so an item's maximum is its current count.
    """
    table_store = TableStore(items.sparkSession, path, {"keys": keys})
    histogram = _build_histogram_table(keys)

    def append_updates(updates_df: DataFrame, txn: Transaction) -> None:
        histogram.add(txn, updates_df)

    freqs = item_frequencies(items, keys)
    return histogram.read(
        run_stream(
            freqs,
            table_store,
            append_updates,
            trigger,
            output_mode="update",
            large_state=True,
        )
    )


def load_frequencies(spark: SparkSession, path: str) -> DataFrame:
    """Load the histogram that ``running_frequencies`` wrote to ``path``, as of its last committed micro-batch."""
    snapshot = TableStore(spark, path).snapshot()
    return _build_histogram_table(snapshot.settings["keys"]).read(snapshot)


def running_sketch(
    items: DataFrame,
    spec: SketchSpec,
    path: str,
    keys: Sequence[str] = (),
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> CountSketch:
    """Maintain one sketch per key, readable with ``load_sketch``. State has one row per cell rather than per item."""
    table_store = TableStore(
        items.sparkSession, path, {"sketch": spec.as_settings(), "keys": keys}
    )
    cells = _publish_complete_output(
        build_sketch(items, spec, keys).cells, table_store, "cells", trigger
    )
    return CountSketch(cells, spec, tuple(keys))


def deduplicated_frequencies(
    messages: DataFrame, path: str, trigger: TriggerPolicy = AVAILABLE_NOW
) -> DataFrame:
    """Return ``item, freq, deliveries``, where ``freq`` counts each message once regardless of redeliveries.

    Messages are deduplicated on ``message_id, item``. A duplicate can arrive at any time, so the state store retains
    every message. Only each micro-batch's per-item increments are appended to the ``histogram`` table.
    """
    messages = messages.filter(F.isnotnull("item")).selectExpr(
        "message_id", "item", "current_timestamp() AS batch"
    )
    # In a stream, current_timestamp() is the micro-batch timestamp, so a message is new if it has only one timestamp.
    # Unlike dropDuplicates, this aggregation combines heavily duplicated messages map-side, before the shuffle.
    deduplicated_df = messages.groupBy("message_id", "item").agg(
        F.expr("bigint(min(batch) = max(batch)) AS freq")
    )
    increments_df = union_by_name(
        [deduplicated_df, messages.selectExpr("item", "1L AS deliveries")]
    )
    histogram = MergeOnReadTable(
        "histogram", lambda df: df.groupBy("item").agg(*sums("freq", "deliveries"))
    )

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        histogram.add(txn, histogram.combine(batch_df))

    table_store = TableStore(messages.sparkSession, path)
    return histogram.read(
        run_stream(
            increments_df,
            table_store,
            apply_batch,
            trigger,
            output_mode="update",
            large_state=True,
        )
    )


def _build_histogram_table(keys: Sequence[str]) -> MergeOnReadTable:
    return MergeOnReadTable(
        "histogram",
        lambda df: df.groupBy(*keys, "item").agg(F.max("freq").alias("freq")),
    )


def _publish_complete_output(
    aggregate_df: DataFrame,
    table_store: TableStore,
    table_name: str,
    trigger: TriggerPolicy,
) -> DataFrame:
    """Overwrite the table with the full aggregate after each micro-batch. Intended for aggregates of bounded size."""

    def overwrite_table(batch_df: DataFrame, txn: Transaction) -> None:
        txn.replace(table_name, batch_df)

    return run_stream(
        aggregate_df, table_store, overwrite_table, trigger, output_mode="complete"
    ).read(table_name)
