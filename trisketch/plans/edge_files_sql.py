"""DuckDB reference SQL for the queries in ``edge_files``."""

from trisketch.plans.shared_sql import (
    TRIANGLE_COLUMNS,
    GROUPED_TRIANGLES_CTE,
    INTEGER_PATTERN,
    RUNS_CTE,
    graph,
    same_color_sql,
)

_PARSED_CTE = rf"""
parsed AS MATERIALIZED (
    SELECT *,
           TRY_CAST(split_part(line_text, ',', 1) AS BIGINT) AS src,
           TRY_CAST(split_part(line_text, ',', 2) AS BIGINT) AS dst,
           CASE WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
                WHEN len(string_split(line_text, ',')) <> 2 THEN 'field_count'
                WHEN NOT regexp_full_match(line_text, '{INTEGER_PATTERN},{INTEGER_PATTERN}') THEN 'not_integer'
                WHEN src IS NULL OR dst IS NULL THEN 'overflow' END AS reason
    FROM edge_lines)"""

_DATASETS_CTE = f"""{_PARSED_CTE},
datasets AS (
    SELECT dataset, if(count(reason) = 0, 'ok', 'rejected') AS status, count(*) AS num_edges
    FROM parsed GROUP BY dataset),
{graph("parsed", "dataset")}, {RUNS_CTE}"""


def _median_estimate_sql(num_colors: int, num_runs: int) -> str:
    return f"""(
    SELECT median({num_colors**2} * (SELECT count(*) FROM triangles WHERE g = dataset AND {same_color_sql(TRIANGLE_COLUMNS, num_colors)}))
    FROM runs WHERE run < {num_runs})"""


TRIANGLE_EXACT_JOB = f"""
WITH {_DATASETS_CTE}
SELECT *, if(status = 'ok', (SELECT count(*) FROM triangles WHERE g = dataset), NULL) AS triangles FROM datasets"""

TRIANGLE_ESTIMATE_JOB = f"""
WITH {_DATASETS_CTE}
SELECT *, 8 AS colors, 4 AS runs, if(status = 'ok', {_median_estimate_sql(8, 4)}, NULL) AS estimate FROM datasets"""

TRIANGLE_ESTIMATORS_JOB = f"""
WITH {_DATASETS_CTE}, {GROUPED_TRIANGLES_CTE}
SELECT *, 4 AS colors, 5 AS runs, if(status = 'ok', {_median_estimate_sql(4, 5)}, NULL) AS color_estimate,
       if(status = 'ok', (SELECT 16 * count(*) FROM grouped_triangles WHERE g = dataset), NULL) AS partition_estimate
FROM datasets"""

EDGE_FILE_VALIDATION = f"""
WITH {_PARSED_CTE}
SELECT dataset, file_name, count(*) AS num_lines,
       count(*) FILTER (reason = 'blank') AS blank_lines,
       count(*) FILTER (reason = 'field_count') AS field_count_lines,
       count(*) FILTER (reason = 'not_integer') AS not_integer_lines,
       count(*) FILTER (reason = 'overflow') AS overflow_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       first_bad_line IS NULL AS accepted
FROM parsed GROUP BY dataset, file_name"""

EDGE_FILE_INGEST = (
    f"WITH {_PARSED_CTE} SELECT dataset, src, dst FROM parsed WHERE reason IS NULL"
)
