"""Small test graphs and brute-force reference implementations of the graph algorithms."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from tests.helpers import LONG_MAX, LONG_MIN


def clique(vertices):
    return list(combinations(vertices, 2))


def path(vertices):
    return list(pairwise(vertices))


def wheel(hub, rim):
    return path([*rim, rim[0]]) + [(hub, vertex) for vertex in rim]


def book_graph(shared_edge, apexes):
    """Build a book graph: one triangle per apex, all sharing one edge."""
    return [shared_edge] + [
        (endpoint, apex) for apex in apexes for endpoint in shared_edge
    ]


def mixed_graph(seed):
    """Build a graph with two communities, two connected hubs, a tail and ids at both 64-bit limits.

    The edge list also contains reversed edges, duplicates, self-loops and null endpoints.
    """
    rng = random.Random(seed)
    dense_edges = [edge for edge in clique(range(-8, 8)) if rng.random() < 0.7]
    sparse_edges = [edge for edge in clique(range(5, 35)) if rng.random() < 0.25]
    edges = (
        dense_edges
        + sparse_edges
        + book_graph((0, 1000), range(20, 65))
        + path(range(64, 70))
        + clique([LONG_MIN, -1, LONG_MAX])
    )
    dirty_edges = [(dst, src) for src, dst in edges[::7]] + edges[::11]
    dirty_edges += [(3, 3), (99, 99), (None, 4), (98, None), (None, None)]
    return rng.sample(edges + dirty_edges, len(edges) + len(dirty_edges))


def canonicalize_edges(edges):
    return {
        (min(edge), max(edge))
        for edge in edges
        if None not in edge and edge[0] != edge[1]
    }


def neighbors(edges):
    adjacency = defaultdict(set)
    for src, dst in canonicalize_edges(edges):
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def compute_edge_support(edges):
    adjacency = neighbors(edges)
    return {
        (src, dst): len(adjacency[src] & adjacency[dst])
        for src, dst in canonicalize_edges(edges)
    }


def triangles(edges):
    adjacency = neighbors(edges)
    return {
        tuple(sorted((*edge, apex)))
        for edge in canonicalize_edges(edges)
        for apex in adjacency[edge[0]] & adjacency[edge[1]]
    }


def compute_k_truss(edges, k):
    """Return a mapping from each edge of the k-truss to its support."""
    support_by_edge = compute_edge_support(edges)
    while any(support < k - 2 for support in support_by_edge.values()):
        support_by_edge = compute_edge_support(
            [edge for edge, support in support_by_edge.items() if support >= k - 2]
        )
    return support_by_edge


def truss_numbers(edges):
    truss_by_edge = {}
    remaining_edges = canonicalize_edges(edges)
    k = 2
    while remaining_edges := compute_k_truss(remaining_edges, k):
        truss_by_edge.update(dict.fromkeys(remaining_edges, k))
        k += 1
    return truss_by_edge


def two_core(edges):
    remaining_edges = canonicalize_edges(edges)
    while leaves := {
        vertex
        for vertex, neighbor_ids in neighbors(remaining_edges).items()
        if len(neighbor_ids) == 1
    }:
        remaining_edges = {edge for edge in remaining_edges if leaves.isdisjoint(edge)}
    return remaining_edges


def merge_overlapping_sets(sets):
    """Transitively merge sets that share a member and return the resulting disjoint sets."""
    merged = []
    for members in map(set, sets):
        members = members.union(*(other for other in merged if other & members))
        merged = [other for other in merged if not other & members] + [members]
    return merged


def triangle_communities(edges):
    all_triangles = triangles(edges)
    return [
        (
            *min(community_edges),
            len(set().union(*community_edges)),
            len(community_edges),
            sum(triangle[:2] in community_edges for triangle in all_triangles),
        )
        for community_edges in merge_overlapping_sets(map(clique, all_triangles))
    ]


def link_farms(links):
    mutual_links = set(links) & {(dst, src) for src, dst in links}
    return [
        (host, min(farm), len(farm))
        for farm in merge_overlapping_sets(compute_k_truss(mutual_links, 4))
        for host in farm
    ]


def compute_community_roles(edges):
    adjacency = neighbors(edges)
    closed_neighborhoods = {
        vertex: neighbor_ids | {vertex} for vertex, neighbor_ids in adjacency.items()
    }
    similar_neighbors = {
        v: {
            w
            for w in neighbor_ids
            if 4 * len(closed_neighborhoods[v] & closed_neighborhoods[w]) ** 2
            >= len(closed_neighborhoods[v]) * len(closed_neighborhoods[w])
        }
        for v, neighbor_ids in adjacency.items()
    }
    cores = {
        vertex for vertex in similar_neighbors if len(similar_neighbors[vertex]) >= 3
    }
    labels = {
        core: min(group)
        for group in merge_overlapping_sets(
            {v} | similar_neighbors[v] & cores for v in cores
        )
        for core in group
    }
    labels |= {
        v: min(map(labels.get, similar_neighbors[v] & cores))
        for v in similar_neighbors.keys() - cores
        if similar_neighbors[v] & cores
    }
    community_sizes = Counter(labels.values())
    for vertex, neighbor_ids in adjacency.items():
        if vertex in labels:
            yield vertex, "core" if vertex in cores else "border", labels[
                vertex
            ], community_sizes[labels[vertex]]
        else:
            yield vertex, (
                "bridge"
                if len({labels[w] for w in neighbor_ids if w in labels}) > 1
                else "outlier"
            ), None, None


def compute_friend_groups(edges):
    adjacency = neighbors(edges)
    for vertex, friends in adjacency.items():
        for group in merge_overlapping_sets(
            {friend} | adjacency[friend] & friends for friend in friends
        ):
            yield vertex, min(group), len(group), sum(
                len(adjacency[member] & group) for member in group
            ) // 2
