"""DuckDB reference SQL for the queries in ``graph_structure`` that use neither iteration nor sampling."""

from trisketch.plans.shared_sql import SOCIAL_GRAPH_CTE, graph

_VERTICES_CTE = """
vertices AS (
    SELECT vertex, degree, coalesce(corners, 0) AS triangles,
           coalesce(2 * corners / (degree * (degree - 1)), 0) AS clustering
    FROM degrees
    LEFT JOIN (SELECT vertex, count(*) AS corners
               FROM (SELECT unnest([v1, v2, v3]) AS vertex FROM triangles) GROUP BY vertex) USING (vertex))"""

VERTEX_CLUSTERING = f"WITH {SOCIAL_GRAPH_CTE}, {_VERTICES_CTE} SELECT * FROM vertices"

GRAPH_TRANSITIVITY = f"""
WITH {SOCIAL_GRAPH_CTE}, {_VERTICES_CTE}
SELECT vertices, num_edges, triangles, wedges, 3 * triangles / nullif(wedges, 0) AS transitivity, mean_clustering
FROM (SELECT count(*) AS vertices, coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS wedges,
             avg(clustering) AS mean_clustering FROM vertices),
     (SELECT count(*) AS num_edges FROM edges),
     (SELECT count(*) AS triangles FROM triangles)"""

EDGE_TRIANGLE_SUPPORT = f"""
WITH {SOCIAL_GRAPH_CTE},
sides AS (
    SELECT src, dst, count(*) AS n
    FROM (SELECT unnest([v1, v1, v2]) AS src, unnest([v2, v3, v3]) AS dst FROM triangles) GROUP BY ALL)
SELECT src, dst, coalesce(n, 0) AS support, coalesce(n / (x.degree + y.degree - 2 - n), 0) AS overlap
FROM edges LEFT JOIN sides USING (src, dst) JOIN degrees x ON x.vertex = src JOIN degrees y ON y.vertex = dst"""

CIRCLE_COHESION = f"""
WITH members AS (SELECT DISTINCT * FROM circle_members),
within AS (
    SELECT x.circle_id, src, dst
    FROM social_edges
    JOIN members x ON x.vertex_id = src
    SEMI JOIN members y ON y.vertex_id = dst AND y.circle_id = x.circle_id),
{graph("within", "circle_id")}
SELECT circle_id, count(vertex_id) AS members,
       (SELECT count(*) FROM edges WHERE g = circle_id) AS inner_edges,
       (SELECT count(*) FROM triangles WHERE g = circle_id) AS triangles,
       (SELECT count(DISTINCT v) FROM (SELECT g, unnest([v1, v2, v3]) AS v FROM triangles) WHERE g = circle_id)
           / nullif(count(vertex_id), 0) AS participation
FROM members GROUP BY circle_id"""

TRIANGLES_CLOSED_BY_SUGGESTION = f"""
WITH {SOCIAL_GRAPH_CTE},
lists AS (SELECT vertex, list(neighbor) AS friends FROM arcs GROUP BY vertex),
pairs AS (
    SELECT suggestion_id, dst, coalesce(x.friends, []) AS ours, coalesce(y.friends, []) AS theirs
    FROM friend_suggestions LEFT JOIN lists x ON x.vertex = src LEFT JOIN lists y ON y.vertex = dst
    WHERE src <> dst)
SELECT suggestion_id, list_contains(ours, dst) AS already_linked, len(list_intersect(ours, theirs)) AS triangles_closed,
       coalesce(triangles_closed / nullif(len(list_distinct(ours || theirs)), 0), 0) AS jaccard
FROM pairs
UNION ALL BY NAME
SELECT suggestion_id FROM friend_suggestions WHERE (src <> dst) IS NOT TRUE"""

HOST_SPAM_FEATURES = f"""
WITH links AS (SELECT DISTINCT src, dst FROM web_links WHERE src <> dst), {graph("links")}, {_VERTICES_CTE},
mutual AS (SELECT src, dst FROM links INTERSECT SELECT dst, src FROM links)
SELECT host.vertex AS host_id,
       (SELECT count(*) FROM links WHERE dst = host.vertex) AS in_degree,
       (SELECT count(*) FROM links WHERE src = host.vertex) AS out_degree,
       (SELECT count(*) FROM mutual WHERE src = host.vertex) AS mutual_links,
       degree, triangles, clustering,
       (SELECT avg(other.clustering) FROM arcs JOIN vertices other ON other.vertex = arcs.neighbor
        WHERE arcs.vertex = host.vertex) AS neighbor_clustering
FROM vertices host"""

FRIEND_RECOMMENDATION_JOB = f"""
WITH {SOCIAL_GRAPH_CTE},
pairs AS (
    SELECT x.vertex, y.vertex AS candidate, count(*) AS common_neighbors
    FROM arcs x JOIN arcs y USING (neighbor) WHERE x.vertex <> y.vertex GROUP BY ALL)
SELECT vertex, candidate,
       row_number() OVER (PARTITION BY vertex ORDER BY common_neighbors DESC, candidate)::INT AS place, common_neighbors
FROM pairs ANTI JOIN (SELECT vertex, neighbor AS candidate FROM arcs) USING (vertex, candidate)
QUALIFY place <= 10"""

VERTEX_FOUR_CLIQUES = f"""
WITH {SOCIAL_GRAPH_CTE}, {_VERTICES_CTE},
members AS (
    SELECT unnest([x.v1, x.v2, x.v3, y.v3]) AS vertex
    FROM triangles x
    JOIN triangles y ON y.v1 = x.v1 AND y.v2 = x.v2
    SEMI JOIN edges ON src = x.v3 AND dst = y.v3)
SELECT vertex, vertices.triangles, coalesce(found, 0) AS four_cliques
FROM vertices LEFT JOIN (SELECT vertex, count(*) AS found FROM members GROUP BY vertex) USING (vertex)"""

MEMBERSHIP_BUTTERFLIES = """
WITH members AS MATERIALIZED (SELECT DISTINCT * FROM circle_members WHERE vertex_id IS NOT NULL),
shared AS MATERIALIZED (
    SELECT x.circle_id, vertex_id, count(*) OVER (PARTITION BY x.circle_id, y.circle_id) - 1 AS others
    FROM members x JOIN members y USING (vertex_id) WHERE x.circle_id <> y.circle_id),
mentions AS (
    SELECT circle_id, vertex_id, 1 AS is_member, 0 AS others FROM members
    UNION ALL SELECT circle_id, vertex_id, 0, others FROM shared)
SELECT side, node_id, sum(is_member)::BIGINT AS memberships, (sum(others) // 2)::BIGINT AS butterflies
FROM (SELECT unnest(['circle', 'person']) AS side, unnest([circle_id, vertex_id]) AS node_id, * FROM mentions)
GROUP BY side, node_id"""
