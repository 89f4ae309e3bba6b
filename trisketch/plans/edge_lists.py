"""Queries that clean, profile, color and split the ``social_edges`` edge list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.operators.graph import coloring, edges
from trisketch.plans.standard import COLOR_HASHES, COLORS, SEED
from trisketch.sources.tables import read_table


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw edge list rows, including invalid and duplicate ones. Jobs report this as their input size."""
    return edges.edge_count(read_table(spark, data_dir, "social_edges"))


def simple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simple undirected graph used for triangle counting, with each edge's row count as ``copies``."""
    return edges.simple_edges(
        read_table(spark, data_dir, "social_edges"), copies=F.count("*")
    )


def edge_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the edge list: null, self-loop and duplicate row counts, cleaned graph size and degree skew."""
    return edges.edge_list_profile(read_table(spark, data_dir, "social_edges"))


def color_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex one of four colors using a deterministic hash."""
    return coloring.color_vertices(
        read_table(spark, data_dir, "social_edges"), COLORS, COLOR_HASHES
    )


def monochrome_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose endpoints have the same color, which form the sparsified graph used for estimation."""
    return coloring.monochrome_edges(
        read_table(spark, data_dir, "social_edges"), COLORS, COLOR_HASHES
    )


def color_triple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate edges across color triples to produce subgraphs that can be searched independently."""
    return coloring.color_triple_edges(
        read_table(spark, data_dir, "social_edges"), COLORS, COLOR_HASHES
    )


def split_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the edges deterministically into four disjoint groups of roughly equal size."""
    return coloring.split_edges(
        read_table(spark, data_dir, "social_edges"), COLORS, SEED
    )
