"""Incremental triangle counts by arrival date for a graph that grows from a stream of edges.

An edge is assigned to the day it was first received, and a triangle to the day of its latest edge. Each
micro-batch enumerates only the triangles of edges that it inserts or backdates. It can add triangles or move them
to an earlier day, so the result does not depend on processing order.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.clock import day_number
from trisketch.functions.numeric import explode_range, sums
from trisketch.operators.combine import union_by_name
from trisketch.operators.graph.edges import EDGE_COLUMNS, simple_edges
from trisketch.operators.graph.estimators import estimate_spread_aggregates
from trisketch.operators.graph.incremental import triangles_with_marked_edges
from trisketch.operators.graph.subgraphs import ByColor, Exact
from trisketch.operators.graph.triangles import orient_edges
from trisketch.sources.running_tables import MergeOnReadTable
from trisketch.sources.table_store import Transaction, TableStore
from trisketch.streaming.runner import AVAILABLE_NOW, TriggerPolicy, run_stream
from trisketch.workspace import store

# Sentinel day numbers: _MIN_DAY for edges of the base graph, _MAX_DAY for edges that have not arrived yet.
_MIN_DAY = -(2**31)
_MAX_DAY = 2**31 - 1
_EDGES_TABLE = MergeOnReadTable(
    "edges", lambda rows: simple_edges(rows, ["subgraph"], day=F.min("day"))
)


def follow_triangle_count(
    base_edges: DataFrame,
    edge_stream: DataFrame,
    path: str,
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> DataFrame:
    """Compute ``arrival_date, new_edges, new_triangles, total_triangles`` from a ``src, dst, received_at`` stream."""
    growth = _follow(base_edges, edge_stream, Exact(), path, trigger)
    return growth.selectExpr(
        "arrival_date",
        "edges AS new_edges",
        "triangles AS new_triangles",
        "total_triangles",
    )


def follow_triangle_estimate(
    base_edges: DataFrame,
    edge_stream: DataFrame,
    coloring: ByColor,
    path: str,
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> DataFrame:
    """Compute ``arrival_date, kept_edges`` and the spread of estimates across runs. Stores only monochromatic edges."""
    estimate = F.col("total_triangles") * coloring.colors**2
    growth = _follow(base_edges, edge_stream, coloring, path, trigger)
    return growth.groupBy("arrival_date").agg(
        F.sum("total_edges").alias("kept_edges"), *estimate_spread_aggregates(estimate)
    )


def _follow(
    base_edges: DataFrame,
    edge_stream: DataFrame,
    method: Exact | ByColor,
    path: str,
    trigger: TriggerPolicy,
) -> DataFrame:
    """Run the stream and return new and cumulative edge and triangle counts per ``subgraph`` and ``arrival_date``."""
    state_store = TableStore(
        base_edges.sparkSession,
        path,
        {"method": type(method).__name__, **asdict(method)},
    )
    if not state_store.snapshot().has_load("base"):
        with state_store.commit("base") as txn:
            graph = orient_edges(method.select(base_edges), ["subgraph"])
            base_day = F.lit(_MIN_DAY)
            growth = (
                graph.counts()
                .withColumnRenamed("simple_edges", "edges")
                .withColumn("day", base_day)
            )
            txn.in_parallel(
                txn.replace,
                edges=graph.edges().withColumn("day", base_day),
                growth=growth,
            )
    stream = edge_stream.select(*EDGE_COLUMNS, day_number("received_at").alias("day"))
    growth = run_stream(
        stream,
        state_store,
        lambda batch_df, txn: _merge_edge_batch(batch_df, method, txn),
        trigger,
    ).read("growth")
    cumulative_window = Window.partitionBy("subgraph").orderBy("day")
    return (
        growth.withColumns(
            {
                f"total_{name}": F.sum(name).over(cumulative_window)
                for name in ("edges", "triangles")
            }
        )
        .filter(F.col("day") != _MIN_DAY)
        .withColumn("arrival_date", F.date_from_unix_date("day"))
    )


def _merge_edge_batch(
    batch_df: DataFrame, method: Exact | ByColor, txn: Transaction
) -> None:
    """Upsert a micro-batch into the ``edges`` table and update the daily counts in the ``growth`` table."""
    join_keys = ["subgraph", *EDGE_COLUMNS]
    incoming = store(_EDGES_TABLE.combine(method.select(batch_df)))
    existing = txn.read("edges").withColumn("was", F.col("day"))
    edge_versions = union_by_name(
        [
            incoming.rows.withColumn("was", F.lit(_MAX_DAY)),
            existing.join(incoming.for_join(), join_keys, "left_semi"),
        ]
    )
    changed = store(
        simple_edges(
            edge_versions, ["subgraph"], day=F.min("day"), was=F.min("was")
        ).filter("day < was")
    )
    triangles = triangles_with_marked_edges(existing, changed, ["subgraph"])
    batch_days = (
        batch_df.select("day")
        .distinct()
        .withColumn("subgraph", explode_range(method.subgraphs))
    )
    counts_and_deltas = union_by_name(
        [
            txn.read("growth"),
            batch_days,
            _compute_daily_deltas(changed.rows, "edges"),
            _compute_daily_deltas(triangles, "triangles"),
        ]
    )
    txn.replace(
        "growth",
        counts_and_deltas.groupBy("subgraph", "day").agg(*sums("edges", "triangles")),
    )
    _EDGES_TABLE.add(txn, changed.rows.select(*join_keys, "day"))


def _compute_daily_deltas(rows: DataFrame, count_column: str) -> DataFrame:
    """For each new or backdated row, emit +1 on its ``day`` and -1 on its previous day (``was``), if it had one."""
    deltas = rows.filter("day < was").selectExpr(
        "subgraph", f"stack(2, day, 1, was, -1) AS (day, {count_column})"
    )
    return deltas.filter(F.col("day") != _MAX_DAY)
