"""DuckDB reference SQL for the end-of-stream results of the queries in ``line_streams``."""

from trisketch.plans.shared_sql import (
    IN_RANGE,
    INTEGER_PATTERN,
    frequency_report_cte,
    sketch_cte,
)

_LINES_CTE = f"""
lines AS MATERIALIZED (
    SELECT *, if(regexp_full_match(line_text, '{INTEGER_PATTERN}'), TRY_CAST(line_text AS BIGINT), NULL) AS item
    FROM stream_lines),
batches AS (
    SELECT *, sum(batch_size) OVER (PARTITION BY port ORDER BY batch_no)::BIGINT AS running_total
    FROM (SELECT port, batch_no, count(*) AS batch_size FROM lines GROUP BY ALL))"""


def _budgeted_report_cte(budget_expr: str) -> str:
    return f"""{_LINES_CTE},
budgets AS (SELECT port, ({budget_expr})::BIGINT AS budget FROM lines GROUP BY port),
counted AS (FROM batches JOIN budgets USING (port) WHERE running_total - batch_size < budget),
{frequency_report_cte("(FROM lines SEMI JOIN counted USING (port, batch_no))", "port", 512)}"""


PARSE_ITEMS = f"WITH {_LINES_CTE} SELECT line_id, port, batch_no, item FROM lines WHERE item IS NOT NULL"

STREAM_LINE_INGEST = PARSE_ITEMS

BATCH_SIZES = f"WITH {_LINES_CTE} SELECT * FROM batches"

STREAM_REPORT_JOB = f"""
WITH {_budgeted_report_cte("10000000")} SELECT g AS port, * EXCLUDE (g, f2, f2_est) FROM report"""

STREAM_TOP_ITEMS_JOB = f"""
WITH {_budgeted_report_cte("10000000")} SELECT g AS port, * EXCLUDE (g) FROM estimates WHERE freq_rank <= 10"""

STREAM_PROGRESS_JOB = f"""
WITH {_LINES_CTE},
so_far AS (SELECT b.port, b.batch_no, item FROM batches b JOIN lines l ON l.port = b.port AND l.batch_no <= b.batch_no),
{frequency_report_cte("so_far", "struct_pack(port, batch_no)", 512)}
SELECT port, batch_no, 5 AS sketch_depth, 512 AS sketch_width, 1::BIGINT AS range_lo, 1000000000::BIGINT AS range_hi,
       10 AS top_k, batch_size, total_items, range_items, distinct_items, f2_norm, f2_est_norm, avg_rel_error
FROM batches JOIN report ON g = struct_pack(port, batch_no)"""

STREAM_STOP_AT_BUDGET = f"""
WITH {_budgeted_report_cte("ceil(3 * count(*) / 5)")}
SELECT port, budget, last_batch_no, total_items, range_items, distinct_items, f2, f2_est
FROM (SELECT port, budget, max(batch_no) AS last_batch_no FROM counted GROUP BY ALL) JOIN report ON g = port"""

STREAM_REPORT_RESTART = f"""
WITH {_LINES_CTE}, {frequency_report_cte("lines", "port", 512)}
SELECT g AS port, sketch_row, total_items, range_items, distinct_items, f2,
       coalesce(row_moment, 0)::DECIMAL(38, 0) AS row_moment
FROM (FROM report, sketch_rows) LEFT JOIN row_moments USING (g, sketch_row)"""

STREAM_STATE_TABLES = f"""
WITH {_LINES_CTE}, {sketch_cte(f"(FROM lines WHERE {IN_RANGE})", "struct_pack(port, batch_no)")}
SELECT port, batch_no, batch_size, coalesce(n, 0) AS range_items, coalesce(distinct_items, 0) AS distinct_items,
       coalesce(reached, 0) AS sketch_cells, coalesce(squares, 0)::DECIMAL(38, 0) AS counter_squares
FROM (SELECT *, struct_pack(port, batch_no) AS g FROM batches)
LEFT JOIN exact USING (g)
LEFT JOIN (SELECT g, count(*) AS reached, sum(counter * counter) AS squares FROM cells GROUP BY g) USING (g)"""

STREAM_RECENT_REPORT = f"""
WITH {_LINES_CTE},
recent AS (FROM lines WHERE batch_no > (SELECT max(batch_no)::HUGEINT - 8 FROM lines)),
{frequency_report_cte("recent", "port", 512)}
SELECT g AS port, * EXCLUDE (g, f2, f2_est) FROM report"""

STREAM_WINDOW_REPORTS = f"""
WITH {_LINES_CTE},
starts AS (SELECT *, batch_no::HUGEINT - age AS first_batch_no FROM lines, range(8) ages(age)),
windowed AS (SELECT port, (first_batch_no // 4)::BIGINT AS window_no, item FROM starts WHERE first_batch_no % 4 = 0),
{frequency_report_cte("windowed", "struct_pack(port, window_no)", 512)}
SELECT g.port, g.window_no, * EXCLUDE (g, f2, f2_est) FROM report"""

STREAM_STATE_COMPACTION = f"""
WITH {_LINES_CTE},
old AS (FROM batches QUALIFY row_number() OVER (PARTITION BY port ORDER BY batch_no DESC) > 4),
folded AS (SELECT port, batch_no, max(batch_no) OVER (PARTITION BY port) AS new_no FROM old)
SELECT port, coalesce(new_no, batch_no) AS batch_no, item, count(*) AS freq
FROM lines LEFT JOIN folded USING (port, batch_no) WHERE {IN_RANGE} GROUP BY 1, 2, 3"""

HISTOGRAM_UPSERT = f"""
WITH {_LINES_CTE}
SELECT item, count(*) FILTER (is_old) AS old_freq, count(*) FILTER (NOT is_old) AS added, count(*) AS freq,
       CASE WHEN old_freq = 0 THEN 'inserted' WHEN added = 0 THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (SELECT item, true AS is_old FROM stream_items UNION ALL SELECT item, false FROM lines)
WHERE item IS NOT NULL GROUP BY item"""
