"""DuckDB reference SQL for the queries in ``edge_lists``."""

from trisketch.plans.shared_sql import EDGE_GROUP, SOCIAL_GRAPH_CTE, color

_NON_NULL_EDGES = "social_edges WHERE src IS NOT NULL AND dst IS NOT NULL"

EDGE_COUNT = "SELECT count(*) AS num_edges FROM social_edges"

SIMPLE_EDGES = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS copies
FROM social_edges WHERE src <> dst GROUP BY 1, 2"""

EDGE_LIST_PROFILE = f"""
WITH {SOCIAL_GRAPH_CTE}
SELECT num_rows, null_rows, loop_rows, num_rows - null_rows - loop_rows - simple_edges AS repeat_rows,
       simple_edges, vertices, max_degree, median_degree
FROM (SELECT count(*) AS num_rows, count(*) FILTER (src IS NULL OR dst IS NULL) AS null_rows,
             count(*) FILTER (src = dst) AS loop_rows FROM social_edges),
     (SELECT count(*) AS simple_edges FROM edges),
     (SELECT count(*) AS vertices, max(degree) AS max_degree, median(degree) AS median_degree FROM degrees)"""

COLOR_VERTICES = f"""
SELECT DISTINCT vertex, {color("vertex")} AS color FROM (SELECT unnest([src, dst]) AS vertex FROM {_NON_NULL_EDGES})"""

MONOCHROME_EDGES = f"""
SELECT {color("src")} AS color, src, dst FROM social_edges WHERE {color("src")} = {color("dst")}"""

COLOR_TRIPLE_EDGES = f"""
SELECT c[1] AS c1, c[2] AS c2, c[3] AS c3, src, dst
FROM (SELECT list_sort([{color("src")}, {color("dst")}, third::INT]) AS c, src, dst
      FROM range(4) thirds(third), {_NON_NULL_EDGES})"""

SPLIT_EDGES = (
    f"WITH {SOCIAL_GRAPH_CTE} SELECT src, dst, {EDGE_GROUP} AS edge_group FROM edges"
)
