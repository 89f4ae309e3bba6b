"""DuckDB reference SQL for the queries in ``graph_updates``. Triangles are fully recomputed for each graph snapshot."""

from trisketch.plans.shared_sql import TRIANGLE_COLUMNS, RUNS_CTE, graph, same_color_sql

_EDGE_EVENTS_CTE = """
sightings AS (
    SELECT src, dst, true AS in_base FROM social_edges
    UNION ALL BY NAME
    SELECT *, false AS in_base FROM edge_arrivals)"""

_DAILY_GRAPHS_CTE = f"""{_EDGE_EVENTS_CTE},
days AS (SELECT DISTINCT received_at::DATE AS day FROM edge_arrivals UNION SELECT DATE '-infinity'),
{graph("(FROM days JOIN sightings ON in_base OR received_at::DATE <= day)", "day")}"""

EDGE_TABLE_UPSERT = f"""
WITH {_EDGE_EVENTS_CTE}
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, bool_or(in_base) AS in_base,
       min(created_at) AS first_created_at, max(received_at) AS last_received_at
FROM sightings WHERE src <> dst GROUP BY 1, 2"""

VERTEX_TRIANGLE_REFRESH = f"""
WITH {_EDGE_EVENTS_CTE},
{graph("(FROM (VALUES (false), (true)) stages(is_new) JOIN sightings ON in_base OR is_new)", "is_new")}
SELECT vertex, count(*) FILTER (NOT g) AS triangles_before, count(*) FILTER (g) AS triangles_after
FROM (SELECT g, unnest([v1, v2, v3]) AS vertex FROM triangles)
GROUP BY vertex HAVING triangles_after > triangles_before"""

STREAM_TRIANGLE_COUNT = f"""
WITH {_DAILY_GRAPHS_CTE},
sizes AS (
    SELECT day, (SELECT count(*) FROM edges WHERE g = day) AS total_edges,
           (SELECT count(*) FROM triangles WHERE g = day) AS total_triangles
    FROM days)
SELECT day AS arrival_date, total_edges - lag(total_edges) OVER (ORDER BY day) AS new_edges,
       total_triangles - lag(total_triangles) OVER (ORDER BY day) AS new_triangles, total_triangles
FROM sizes QUALIFY new_edges IS NOT NULL"""

STREAM_TRIANGLE_ESTIMATE = f"""
WITH {_DAILY_GRAPHS_CTE}, {RUNS_CTE},
kept AS (SELECT g AS day, run, count(*) AS n FROM edges, runs WHERE {same_color_sql(("src", "dst"), 8)} GROUP BY ALL),
found AS (SELECT g AS day, run, count(*) AS n FROM triangles, runs WHERE {same_color_sql(TRIANGLE_COLUMNS, 8)} GROUP BY ALL),
trials AS (
    SELECT day, coalesce(kept.n, 0) AS kept_edges, 64 * coalesce(found.n, 0) AS estimate
    FROM (FROM days, runs WHERE isfinite(day)) LEFT JOIN kept USING (day, run) LEFT JOIN found USING (day, run))
SELECT day AS arrival_date, sum(kept_edges)::BIGINT AS kept_edges,
       min(estimate) AS min_estimate, median(estimate) AS median_estimate, max(estimate) AS max_estimate
FROM trials GROUP BY day"""

STREAM_TRIANGLE_BURSTS = f"""
WITH {_EDGE_EVENTS_CTE},
new_pairs AS MATERIALIZED (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(created_at) AS time
    FROM sightings GROUP BY 1, 2 HAVING time IS NOT NULL AND NOT bool_or(in_base)),
{graph("new_pairs")}
SELECT v1, v2, v3, least(x.time, y.time, z.time) AS opened_at, greatest(x.time, y.time, z.time) AS closed_at,
       closed_at <= opened_at + INTERVAL 24 HOUR AS is_burst
FROM triangles
JOIN new_pairs x ON (x.src, x.dst) = (v1, v2)
JOIN new_pairs y ON (y.src, y.dst) = (v1, v3)
JOIN new_pairs z ON (z.src, z.dst) = (v2, v3)"""
