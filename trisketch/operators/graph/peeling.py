"""Iterative peeling of edges with too little triangle support, using only joins and aggregations.

Each round (wave) only scans the mesh against a bitmap of the newly removed edges. Only the edges of the triangles lost
in that round are shuffled or written, so the total number of rows moved is on the order of the triangles lost.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.numeric import sums
from trisketch.operators.combine import union_by_name
from trisketch.operators.graph.edges import EDGE_COLUMNS
from trisketch.operators.graph.mesh import SIDES, EdgeSet, Mesh, count_sides
from trisketch.workspace import (
    MaterializedTable,
    with_join_hint,
    materialize_as_table,
    union_tables,
)

logger = logging.getLogger(__name__)

# Peeling stops early unless the removals per round halve within this many rounds, keeping the round count logarithmic.
WAVES_PER_HALVING = 6


class PeelingState:
    """Tracks a mesh and the edges removed from it because fewer than ``least`` of their triangles remain."""

    def __init__(self, mesh: Mesh, least: int):
        self._mesh, self._least = mesh, least
        self._tables: list[MaterializedTable] = []
        self.mark_fallen(mesh.edges.filter(F.col("support") < least))

    def mark_fallen(self, edges: DataFrame) -> None:
        """Replace the removed edges with the given ``edge, support`` rows, relative to the last compacted mesh."""
        self._fallen = [_store_edges(edges)]
        self._losses: list[MaterializedTable] = []

    def run(self) -> bool:
        """Peel until no more edges are removed and return True, or return False as soon as convergence is too slow."""
        removed_counts = [self._fallen[-1].size]
        while removed_counts[-1]:
            logger.info(
                "peeling wave %d removes %d edges",
                len(removed_counts),
                removed_counts[-1],
            )
            if (
                len(removed_counts) > WAVES_PER_HALVING
                and 2 * removed_counts[-1] > removed_counts[-1 - WAVES_PER_HALVING]
            ):
                return False
            removed_counts.append(self._next_wave())
        return True

    def compact(self) -> Mesh:
        """Rewrite the mesh without the removed edges and their triangles.

        Edges left below the minimum support are marked for removal in the next round.
        """
        triangles = materialize_as_table(self._marked_triangles())
        edges = materialize_as_table(
            self._standing(triangles.rows), sides="coalesce(sum(support), 0)"
        )
        self._mesh = Mesh(
            edges.rows,
            triangles.rows.filter("NOT is_lost").select(*SIDES),
            edges.figures["sides"],
        )
        self.mark_fallen(edges.rows.filter(F.col("support") < self._least))
        for stale_table in self._tables:
            stale_table.discard()
        self._tables = [triangles, edges]
        return self._mesh

    def standing_edges(self) -> DataFrame:
        """Return ``src, dst, support`` for the edges that are still in a triangle with no removed edge."""
        return self._standing(self._marked_triangles()).drop("edge")

    def _next_wave(self) -> int:
        *previously_removed, newly_removed = self._fallen
        lost_triangles = (
            _union_edge_sets([newly_removed])
            .mark(self._mesh.triangles, SIDES, "is_lost")
            .filter("is_lost")
        )
        if previously_removed:
            lost_triangles = (
                _union_edge_sets(previously_removed)
                .mark(lost_triangles, SIDES, "was_lost")
                .filter("NOT was_lost")
            )
        losses = _store_edges(count_sides(lost_triangles))
        support_deltas = [self._mesh.edges.select("edge", "support")]
        if self._losses:
            support_deltas.append(
                union_tables(self._losses).selectExpr("edge", "-support AS support")
            )
        prior_support = (
            _union_edge_sets([losses])
            .mark(union_by_name(support_deltas), ["edge"], "is_hit")
            .filter("is_hit")
        )
        totals = (
            union_by_name([prior_support, losses.rows.toDF("edge", "lost")])
            .groupBy("edge")
            .agg(*sums("support", "lost"))
        )
        self._fallen.append(
            _store_edges(
                totals.filter(
                    f"support >= {self._least} AND support - lost < {self._least}"
                )
            )
        )
        self._losses.append(losses)
        return self._fallen[-1].size

    def _marked_triangles(self) -> DataFrame:
        return _union_edge_sets(self._fallen).mark(
            self._mesh.triangles, SIDES, "is_lost"
        )

    def _standing(self, triangles: DataFrame) -> DataFrame:
        losses = count_sides(triangles.filter("is_lost")).toDF("edge", "lost")
        max_loss_rows = 3 * sum(table.figures["sides"] for table in self._fallen)
        joined = self._mesh.edges.join(
            with_join_hint(losses, max_loss_rows), "edge", "left"
        )
        return joined.selectExpr(
            "edge", *EDGE_COLUMNS, "support - coalesce(lost, 0) AS support"
        ).filter("support > 0")


def _store_edges(edges: DataFrame) -> MaterializedTable:
    return materialize_as_table(
        edges.select("edge", "support"), sides="coalesce(sum(support), 0)"
    )


def _union_edge_sets(tables: list[MaterializedTable]) -> EdgeSet:
    return EdgeSet(union_tables(tables), sum(table.size for table in tables))
