"""Detect bursts of triangles among new edges. Three new friendships within a day suggest coordinated accounts.

An edge's timestamp is the minimum over its records. It can only decrease as records arrive, and so can a triangle's
first and last timestamps. Both tables are therefore min aggregates and do not depend on arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators.combine import union_by_name
from trisketch.operators.graph.edges import (
    EDGE_COLUMNS,
    simple_edges,
    canonicalize_edges,
)
from trisketch.operators.graph.incremental import triangles_with_marked_edges
from trisketch.operators.graph.triangles import CORNERS
from trisketch.sources.running_tables import MergeOnReadTable
from trisketch.sources.table_store import Transaction, TableStore
from trisketch.streaming.runner import AVAILABLE_NOW, TriggerPolicy, run_stream
from trisketch.validation import require_positive
from trisketch.workspace import store

_TIMESTAMP_COLUMNS = ("opened_at", "closed_at")
_EDGES_TABLE = MergeOnReadTable(
    "edges", lambda df: simple_edges(df, created_at=F.min("created_at"))
)
_TRIANGLES_TABLE = MergeOnReadTable(
    "triangles",
    lambda df: df.groupBy(*CORNERS).agg(
        *(F.min(c).alias(c) for c in _TIMESTAMP_COLUMNS)
    ),
)


def follow_triangle_bursts(
    base_edges: DataFrame,
    edge_stream: DataFrame,
    path: str,
    burst_hours: int = 24,
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the triangles among streamed edges that are not in ``base_edges``, for ``load_triangle_bursts``.

    The stream has columns ``src, dst, created_at``. Rows with a null timestamp are dropped. Each micro-batch
    enumerates only the triangles of edges that it inserts or backdates.
    """
    require_positive(burst_hours=burst_hours)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        incoming = store(_EDGES_TABLE.combine(batch_df))
        existing = txn.with_saved(_EDGES_TABLE.name, incoming.rows.limit(0))
        known_edges = union_by_name(
            [
                canonicalize_edges(
                    base_edges.selectExpr(*EDGE_COLUMNS, "true AS in_base")
                ),
                existing.toDF(*EDGE_COLUMNS, "was"),
            ]
        )
        edge_versions = union_by_name(
            [
                incoming.rows,
                known_edges.join(incoming.for_join(), list(EDGE_COLUMNS), "left_semi"),
            ]
        )
        merged = simple_edges(
            edge_versions,
            created_at=F.min("created_at"),
            was=F.min("was"),
            in_base=F.count("in_base"),
        )
        changed = store(
            _with_timestamp_columns(
                merged.filter("in_base = 0 AND (was IS NULL OR created_at < was)")
            )
        )
        _TRIANGLES_TABLE.add(
            txn,
            triangles_with_marked_edges(
                _with_timestamp_columns(existing), changed, least=["opened_at"]
            ),
        )
        _EDGES_TABLE.add(
            txn, changed.rows.selectExpr(*EDGE_COLUMNS, "opened_at AS created_at")
        )

    state_store = TableStore(
        base_edges.sparkSession, path, {"burst_hours": burst_hours}
    )
    run_stream(
        edge_stream.select(*EDGE_COLUMNS, "created_at").dropna(),
        state_store,
        process_batch,
        trigger,
    )
    return load_triangle_bursts(base_edges.sparkSession, path)


def load_triangle_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Return ``v1, v2, v3, opened_at, closed_at, is_burst`` as of the last micro-batch. Safe while the stream runs."""
    snapshot = TableStore(spark, path).snapshot()
    is_burst = F.expr(
        f"closed_at <= opened_at + INTERVAL {snapshot.settings['burst_hours']:d} HOURS"
    )
    return _TRIANGLES_TABLE.read(snapshot).withColumn("is_burst", is_burst)


def _with_timestamp_columns(edges: DataFrame) -> DataFrame:
    return edges.select(
        *EDGE_COLUMNS, *(F.col("created_at").alias(name) for name in _TIMESTAMP_COLUMNS)
    )
