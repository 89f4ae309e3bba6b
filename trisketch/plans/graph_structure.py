"""Triangle-based analysis of vertices, edges and communities in the social and web graphs."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.jobs import models
from trisketch.operators.graph import (
    clustering,
    communities,
    cores,
    groups,
    motifs,
    neighbors,
    roles,
    sampling,
    truss,
    web,
)
from trisketch.operators.graph.recommendations import recommend_edges
from trisketch.plans.standard import SEED
from trisketch.sources.table_store import TableStore, save_table
from trisketch.sources.tables import read_table
from trisketch.workspace import resolve_output_folder


def vertex_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's degree, exact triangle count and local clustering coefficient."""
    return clustering.vertex_clustering(read_table(spark, data_dir, "social_edges"))


def approx_vertex_triangles(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Estimate each vertex's triangle count from a sample, for ranking when exact counts are too expensive."""
    return sampling.approximate_vertex_triangles(
        read_table(spark, data_dir, "social_edges"), seed=seed
    )


def approx_clustering_by_degree(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Estimate the clustering coefficient by degree to within 0.02, without enumerating triangles."""
    return sampling.approximate_clustering_by_degree(
        read_table(spark, data_dir, "social_edges"), 0.02, seed
    )


def edge_triangle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles containing each edge as a measure of tie strength. Weak ties bridge communities."""
    return clustering.edge_support(read_table(spark, data_dir, "social_edges"))


def graph_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the social graph's triangle count, wedge count, transitivity and mean clustering coefficient."""
    return clustering.graph_transitivity(read_table(spark, data_dir, "social_edges"))


def circle_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each circle's cohesion from the edges and triangles among its members."""
    members = read_table(spark, data_dir, "circle_members").selectExpr(
        "circle_id AS group_id", "vertex_id AS vertex"
    )
    cohesion = groups.group_cohesion(
        read_table(spark, data_dir, "social_edges"), members
    )
    return cohesion.withColumnRenamed("group_id", "circle_id")


def triangles_closed_by_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each friend suggestion, report whether the edge already exists and how many triangles it would close."""
    edges, suggestions = (
        read_table(spark, data_dir, name)
        for name in ("social_edges", "friend_suggestions")
    )
    closure = neighbors.pair_closure(edges, suggestions.drop("accepted"))
    return closure.select(
        "suggestion_id", "already_linked", "triangles_closed", "jaccard"
    )


def suggestion_acceptance_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each suggestion's acceptance probability with a persisted model based on common-neighbor features."""
    edges, suggestions = (
        read_table(spark, data_dir, name)
        for name in ("social_edges", "friend_suggestions")
    )
    return models.predict_acceptance(
        edges, suggestions, resolve_output_folder(spark, output_dir)
    ).read("scores")


def friend_recommendation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each vertex's top ten new edges by triangles closed and write them to the ``recommendations`` table."""
    recommendations = recommend_edges(read_table(spark, data_dir, "social_edges"), k=10)
    store = TableStore(spark, resolve_output_folder(spark, output_dir))
    with store.commit() as transaction:
        transaction.replace("recommendations", recommendations)
    return store.snapshot().read("recommendations")


def prune_to_two_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social graph's 2-core, which drops dangling trees and chains but preserves every triangle."""
    return cores.two_core(read_table(spark, data_dir, "social_edges"))


def k_truss(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Return the social graph's k-truss, the subgraph in which every edge is in at least ``k - 2`` triangles."""
    return truss.k_truss(read_table(spark, data_dir, "social_edges"), k)


def truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest k for which each edge is in the k-truss, giving a hierarchy of nested communities."""
    return truss.truss_numbers(read_table(spark, data_dir, "social_edges"))


def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping communities, defined as sets of triangles connected by shared edges."""
    return communities.triangle_communities(read_table(spark, data_dir, "social_edges"))


def community_roles_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each vertex as a community core, community border, bridge or outlier and write the ``roles`` table."""
    vertex_roles = roles.community_roles(read_table(spark, data_dir, "social_edges"))
    return save_table(vertex_roles, resolve_output_folder(spark, output_dir), "roles")


def friend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vertex's neighbors into connected components, which are used to suggest circles."""
    return roles.friend_groups(read_table(spark, data_dir, "social_edges"))


def host_spam_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each web host's link and triangle features across all crawls for spam detection."""
    return web.host_features(read_table(spark, data_dir, "web_links"))


def spam_host_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each web host's spam probability with a persisted model based on link and triangle features."""
    links, labels = (
        read_table(spark, data_dir, name) for name in ("web_links", "host_labels")
    )
    return models.classify_spam_hosts(
        links, labels, resolve_output_folder(spark, output_dir)
    ).read("scores")


def link_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected link farms: groups of hosts connected by triangles of reciprocal links."""
    return web.link_farms(read_table(spark, data_dir, "web_links"))


def directed_triangle_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's triangles by link direction, to distinguish hierarchies from cycles and link exchanges."""
    return web.directed_triangle_census(read_table(spark, data_dir, "web_links"))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's connected component with its size and triangle count, to isolate the giant component."""
    return communities.graph_components(read_table(spark, data_dir, "social_edges"))


def vertex_four_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 4-cliques containing each vertex, to distinguish dense groups from chains of triangles."""
    return motifs.vertex_four_cliques(read_table(spark, data_dir, "social_edges"))


def membership_butterflies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the butterflies (two people sharing two circles) that contain each circle and each person."""
    members = read_table(spark, data_dir, "circle_members").toDF("circle", "person")
    return motifs.vertex_butterflies(members).toDF(
        "side", "node_id", "memberships", "butterflies"
    )
