"""Incrementally updated merge-on-read tables. Each load appends its rows, which are merged at read time.

Each load is one atomic commit, so a load that fails midway has no effect and can safely be retried.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.numeric import sums
from trisketch.operators.combine import union_by_name
from trisketch.operators.frequency.histogram import item_frequencies, merge_frequencies
from trisketch.operators.graph.clustering import triangles_per_vertex
from trisketch.operators.graph.edges import EDGE_COLUMNS, simple_edges
from trisketch.operators.graph.incremental import triangles_with_marked_edges
from trisketch.operators.graph.triangles import orient_edges
from trisketch.operators.skew import hot_keys, salted_join
from trisketch.sources.running_tables import MergeOnReadTable
from trisketch.sources.table_store import TableStore
from trisketch.validation import require_positive
from trisketch.workspace import materialize, store


class EdgeTable:
    """A simple graph persisted as ``src, dst, in_base, first_created_at, last_received_at``.

    Every non-key column is a min or max aggregate, so loads are idempotent and can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)
        self._figures = {
            "in_base": F.bool_or("in_base"),
            "first_created_at": F.min("first_created_at"),
            "last_received_at": F.max("last_received_at"),
        }
        self._edges = MergeOnReadTable(
            "edges", lambda records: simple_edges(records, **self._figures)
        )

    def read(self) -> DataFrame:
        return self._edges.read(self._store.snapshot())

    def load_base(self, edges: DataFrame) -> None:
        """Upsert the ``src, dst`` edges of the base graph."""
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        self._merge(
            edges.select(*EDGE_COLUMNS, F.lit(True), null_timestamp, null_timestamp)
        )

    def load_arrivals(self, arrivals: DataFrame) -> None:
        """Upsert incoming edges with columns ``src, dst, created_at, received_at``."""
        self._merge(
            arrivals.select(*EDGE_COLUMNS, F.lit(False), "created_at", "received_at")
        )

    def _merge(self, records: DataFrame) -> None:
        with self._store.commit() as txn:
            self._edges.add(
                txn, self._edges.combine(records.toDF(*EDGE_COLUMNS, *self._figures))
            )


class HistogramTable:
    """An exact histogram persisted as ``item, freq``."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)
        self._histogram = MergeOnReadTable("histogram", merge_frequencies)

    def read(self) -> DataFrame:
        return self._histogram.read(self._store.snapshot())

    def start_with(self, items: DataFrame) -> DataFrame:
        """Add the initial items unless already initialized, and return the stored initial histogram."""
        if not self._store.snapshot().has_table("start"):
            with self._store.commit() as txn:
                self._histogram.add(txn, txn.replace("start", item_frequencies(items)))
        return self._store.read("start")

    def add(self, items: DataFrame, load: str) -> None:
        """Add the items to the histogram, unless a load with this name has already been committed."""
        if not self._store.snapshot().has_load(load):
            with self._store.commit(load) as txn:
                self._histogram.add(txn, item_frequencies(items))

    def add_batches(self, items: DataFrame, batch_keys: Sequence[str]) -> None:
        """Add complete batches, identified by the non-null ``batch_keys`` columns, skipping those already processed.

        Batch keys are committed with the histogram, so the result does not depend on how batches are split into loads.
        """
        with self._store.commit() as txn:
            freqs = item_frequencies(items, batch_keys)
            if txn.has_table("batches"):
                processed_batches = store(txn.read("batches"))
                hot_batches = hot_keys(freqs, batch_keys)
                freqs = salted_join(
                    freqs,
                    processed_batches.rows,
                    batch_keys,
                    "left_anti",
                    hot_left=hot_batches,
                    right_size=processed_batches.size,
                )
            freqs = materialize(freqs)
            MergeOnReadTable("batches").add(txn, freqs.select(*batch_keys).distinct())
            self._histogram.add(txn, merge_frequencies(freqs))


class VertexTriangleTable:
    """Triangle counts ``vertex, triangles`` for vertices in at least one triangle, persisted with the graph."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)
        self._counts = MergeOnReadTable(
            "vertex_triangles",
            lambda deltas: deltas.groupBy("vertex").agg(*sums("triangles")),
        )

    def read(self) -> DataFrame:
        return self._counts.read(self._store.snapshot())

    def add_edges(self, edges: DataFrame) -> DataFrame:
        """Add edges to the graph and return ``vertex, triangles_before, triangles_after`` where the count increased.

        After the initial load, only triangles that contain a new edge are enumerated.
        """
        with self._store.commit() as txn:
            if not txn.has_table("edges"):
                graph = orient_edges(edges)
                txn.replace("edges", graph.edges())
                counts = self._counts.add(txn, triangles_per_vertex(graph.triangles()))
                return counts.selectExpr(
                    "vertex", "0L AS triangles_before", "triangles AS triangles_after"
                )
            incoming_edges = store(simple_edges(edges))
            existing_edges = txn.read("edges")
            duplicate_edges = existing_edges.join(
                incoming_edges.for_join(), list(EDGE_COLUMNS), "left_semi"
            )
            new_edges = store(
                incoming_edges.rows.join(
                    duplicate_edges, list(EDGE_COLUMNS), "left_anti"
                )
            )
            deltas = store(
                triangles_per_vertex(
                    triangles_with_marked_edges(existing_edges, new_edges)
                )
            )
            previous_counts = txn.read(self._counts.name).join(
                deltas.for_join().select("vertex"), "vertex", "left_semi"
            )
            MergeOnReadTable("edges").add(txn, new_edges.rows)
            written_deltas = self._counts.add(txn, deltas.rows).withColumnRenamed(
                "triangles", "gained"
            )
        changes = (
            union_by_name([previous_counts, written_deltas])
            .groupBy("vertex")
            .agg(*sums("triangles", "gained"))
        )
        return changes.selectExpr(
            "vertex",
            "triangles AS triangles_before",
            "triangles + gained AS triangles_after",
        )


def split_loads(
    rows: DataFrame, split_column: Column, loads: int = 2
) -> dict[str, DataFrame]:
    """Split a backlog into loads by equal-width ranges of a non-null integer column, such as a day or batch number.

    Each load is named after its range.
    """
    require_positive(loads=loads)
    min_value, max_value = (
        bound or 0
        for bound in rows.agg(F.min(split_column), F.max(split_column)).first()
    )
    boundaries = [
        min_value + (max_value - min_value + 1) * n // loads for n in range(loads + 1)
    ]
    return {
        f"{lo} to {hi - 1}": rows.filter(split_column.between(lo, hi - 1))
        for lo, hi in pairwise(boundaries)
        if lo < hi
    }
