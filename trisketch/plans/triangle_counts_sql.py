"""DuckDB reference SQL for the queries in ``triangle_counts``."""

from trisketch.plans.shared_sql import (
    TRIANGLE_COLUMNS,
    GROUPED_TRIANGLES_CTE,
    RUNS_CTE,
    SOCIAL_GRAPH_CTE,
    color,
    graph,
    same_color_sql,
)

_CRAWL_GRAPHS_CTE = graph("web_links", "crawl_date")

_RUN_ESTIMATES_CTE = f"""{RUNS_CTE},
run_estimates AS (
    SELECT run, 16 * count(v1) FILTER ({same_color_sql(TRIANGLE_COLUMNS, 4)}) AS estimate
    FROM runs LEFT JOIN triangles ON true GROUP BY run)"""

_ESTIMATE_COLUMNS = """
(SELECT median(estimate) FROM run_estimates) AS color_estimate,
(SELECT 16 * count(*) FROM grouped_triangles) AS partition_estimate"""

_COLOR_SWEEP_CTES = f"""{SOCIAL_GRAPH_CTE}, {RUNS_CTE},
trials AS (SELECT * FROM runs, (SELECT unnest([1, 2, 4, 8, 16, 32, 64]) AS colors)),
kept AS (
    SELECT colors, run, count(src) FILTER ({same_color_sql(("src", "dst"), "colors")}) AS kept_edges
    FROM trials LEFT JOIN edges ON true GROUP BY colors, run),
found AS (
    SELECT colors, run, colors * colors * count(v1) FILTER ({same_color_sql(TRIANGLE_COLUMNS, "colors")}) AS estimate
    FROM trials LEFT JOIN triangles ON true GROUP BY colors, run),
sweep AS MATERIALIZED (
    SELECT colors, avg(kept_edges) AS mean_kept_edges,
           min(estimate) AS min_estimate, median(estimate) AS median_estimate, max(estimate) AS max_estimate
    FROM kept JOIN found USING (colors, run) GROUP BY colors)"""

COUNT_TRIANGLES = f"WITH {SOCIAL_GRAPH_CTE} SELECT count(*) AS triangles FROM triangles"

LIST_TRIANGLES = f"WITH {SOCIAL_GRAPH_CTE} SELECT v1, v2, v3 FROM triangles"

TRIANGLES_BY_CRAWL = f"""
WITH {_CRAWL_GRAPHS_CTE}
SELECT crawl_date, count(*) AS num_edges,
       (SELECT count(*) FROM edges WHERE g = crawl_date) AS simple_edges,
       (SELECT count(*) FROM triangles WHERE g = crawl_date) AS triangles
FROM web_links GROUP BY crawl_date"""

CRAWL_TRIANGLE_CHANGES = f"""
WITH {_CRAWL_GRAPHS_CTE},
calendar AS (
    SELECT crawl_date, lag(crawl_date) OVER (ORDER BY crawl_date) AS previous_date
    FROM (SELECT DISTINCT crawl_date FROM web_links)),
compared AS (
    SELECT crawl_date, bool_or(g = crawl_date) AS is_there, coalesce(bool_or(g = previous_date), false) AS was_there
    FROM calendar JOIN triangles ON g IN (crawl_date, previous_date) GROUP BY crawl_date, v1, v2, v3)
SELECT crawl_date, previous_date, count(*) FILTER (is_there) AS triangles,
       count(*) FILTER (NOT was_there) AS gained, count(*) FILTER (NOT is_there) AS lost
FROM calendar LEFT JOIN compared USING (crawl_date) GROUP BY ALL"""

TRIANGLES_BY_COLOR_TRIPLE = f"""
WITH {SOCIAL_GRAPH_CTE}
SELECT c[1] AS c1, c[2] AS c2, c[3] AS c3, num_edges, coalesce(found, 0) AS triangles
FROM (SELECT list_sort([{color("src")}, {color("dst")}, third::INT]) AS c, count(*) AS num_edges
      FROM edges, range(4) thirds(third) GROUP BY c)
LEFT JOIN (SELECT list_sort([{color("v1")}, {color("v2")}, {color("v3")}]) AS c, count(*) AS found
           FROM triangles GROUP BY c) USING (c)"""

TRIANGLES_BY_COLOR = f"""
WITH {SOCIAL_GRAPH_CTE}
SELECT *, 16 * sum(triangles) OVER ()::BIGINT AS estimate
FROM (SELECT c::INT AS color,
             (SELECT count(*) FROM edges WHERE {color("src")} = c AND {color("dst")} = c) AS num_edges,
             (SELECT count(*) FROM triangles
              WHERE {color("v1")} = c AND {color("v2")} = c AND {color("v3")} = c) AS triangles
      FROM range(4) colors(c))"""

TRIANGLES_BY_EDGE_GROUP = f"""
WITH {SOCIAL_GRAPH_CTE}, {GROUPED_TRIANGLES_CTE}
SELECT n::INT AS edge_group,
       (SELECT count(*) FROM grouped e WHERE e.edge_group = n) AS num_edges,
       (SELECT count(*) FROM grouped_triangles t WHERE t.edge_group = n) AS triangles,
       (SELECT 16 * count(*) FROM grouped_triangles) AS estimate
FROM range(4) numbers(n)"""

REPEAT_COLOR_ESTIMATES = f"""
WITH {SOCIAL_GRAPH_CTE}, {_RUN_ESTIMATES_CTE}
SELECT run, estimate, median(estimate) OVER () AS median_estimate FROM run_estimates"""

MEDIAN_TRIANGLE_ESTIMATE = f"""
WITH {SOCIAL_GRAPH_CTE}, {_RUN_ESTIMATES_CTE} SELECT median(estimate) AS estimate FROM run_estimates"""

COMPARE_TRIANGLE_ESTIMATORS = f"""
WITH {SOCIAL_GRAPH_CTE}, {_RUN_ESTIMATES_CTE}, {GROUPED_TRIANGLES_CTE}
SELECT (SELECT count(*) FROM social_edges) AS num_edges, {_ESTIMATE_COLUMNS}"""

TRIANGLE_ACCURACY_SWEEP = f"""
WITH {_COLOR_SWEEP_CTES}
SELECT *, abs(median_estimate - triangles) / nullif(triangles, 0) AS rel_error
FROM sweep, (SELECT count(*) AS triangles FROM triangles) WHERE colors <= 16"""

ADAPTIVE_COLOR_ESTIMATE = f"""
WITH {_COLOR_SWEEP_CTES},
judged AS (
    SELECT * EXCLUDE (mean_kept_edges),
           colors = 1 OR (median_estimate > 0 AND 10 * (max_estimate - min_estimate) <= median_estimate) AS settled
    FROM sweep)
SELECT * FROM judged WHERE colors >= (SELECT max(colors) FROM judged WHERE settled)"""

COPURCHASE_TRIANGLES = f"""
WITH bought_together AS (
    SELECT x.l_partkey AS src, y.l_partkey AS dst FROM lineitem x JOIN lineitem y USING (l_orderkey)),
{graph("bought_together")}, {_RUN_ESTIMATES_CTE}, {GROUPED_TRIANGLES_CTE}
SELECT (SELECT count(*) FROM edges) AS num_edges, (SELECT count(*) FROM triangles) AS triangles, {_ESTIMATE_COLUMNS}"""
