"""DuckDB reference SQL for the queries in ``sketches`` that use the standard hashes."""

from trisketch.plans.shared_sql import (
    frequency_report_cte,
    affine_hash_sql,
    histogram,
    sketch_cte,
)

_SKETCH_CTE = sketch_cte("stream_items")
_FEED_SKETCH_CTE = sketch_cte("stream_items", "feed")
_REPORT_COLUMNS = (
    "total_items, range_items, distinct_items, f2_norm, f2_est_norm, avg_rel_error"
)
_BUCKET_EXPR = affine_hash_sql("item", 512, "bucket_a", "bucket_b")
_SIGN_EXPR = f"(2 * {affine_hash_sql('item', 2, 'sign_a', 'sign_b')} - 1)"

SKETCH_UPDATES = f"WITH {_SKETCH_CTE} SELECT item, sketch_row, bucket, sign, sign * freq AS delta FROM updates"

BUILD_SKETCH = f"WITH {_SKETCH_CTE} SELECT sketch_row, bucket, counter FROM cells"

ESTIMATE_FREQUENCIES = f"WITH {_SKETCH_CTE} SELECT item, freq, est_freq FROM estimates"

PROBE_FREQUENCIES = f"""
WITH {_SKETCH_CTE}
SELECT probe_id, item, median({_SIGN_EXPR} * coalesce(counter, 0)) AS est_freq
FROM (SELECT *, {_BUCKET_EXPR} AS bucket FROM item_probes, sketch_rows) LEFT JOIN cells USING (sketch_row, bucket)
GROUP BY ALL"""

ESTIMATE_SECOND_MOMENT = f"""
WITH {_SKETCH_CTE}
SELECT sketch_row, coalesce(row_moment, 0)::DECIMAL(38, 0) AS row_moment, coalesce(f2_est, 0) AS f2_est, f2_est_norm
FROM sketch_rows LEFT JOIN row_moments USING (sketch_row) LEFT JOIN moments USING (g)"""

TOP_K_ESTIMATES = (
    f"WITH {_SKETCH_CTE} SELECT * EXCLUDE (g) FROM estimates WHERE freq_rank <= 10"
)

FREQUENCY_SUMMARY = f"""
WITH {frequency_report_cte("stream_items", "0", 512)}
SELECT {_REPORT_COLUMNS} FROM report
UNION ALL SELECT 0, 0, 0, NULL, NULL, NULL WHERE NOT EXISTS (FROM report)"""

FREQUENCY_SUMMARY_BY_SOURCE = f"""
WITH {frequency_report_cte("stream_items", "source_id", 64)}
SELECT g AS source_id, {_REPORT_COLUMNS} FROM report WHERE g IS NOT NULL"""

SKETCH_MERGE = f"""
WITH {_FEED_SKETCH_CTE}
SELECT sketch_row, bucket, sum(counter)::BIGINT AS counter, count(*) AS sketches FROM cells GROUP BY ALL"""

SKETCH_ROLLUP = f"""
WITH periods AS (
    SELECT struct_pack(feed, grain, period_start := date_trunc(grain, emitted_at)) AS period, item
    FROM stream_items, (VALUES ('hour'), ('day'), ('week')) grains(grain) WHERE emitted_at IS NOT NULL),
{sketch_cte("periods", "period")}
SELECT unnest(g), n AS occurrences, f2_est, f2_est_norm FROM moments"""

FEED_JOIN_SIZE = f"""
WITH {_FEED_SKETCH_CTE},
pairs AS (SELECT x.g AS feed_a, y.g AS feed_b FROM exact x JOIN exact y ON x.g < y.g),
shared AS (
    SELECT x.g AS feed_a, y.g AS feed_b, sum(x.freq * y.freq) AS size
    FROM freqs x JOIN freqs y USING (item) GROUP BY ALL),
products AS (
    SELECT x.g AS feed_a, y.g AS feed_b, sketch_row, sum(x.counter * y.counter) AS product
    FROM cells x JOIN cells y USING (sketch_row, bucket) GROUP BY ALL)
SELECT feed_a, feed_b, coalesce(size, 0)::DECIMAL(38, 0) AS join_size,
       median(coalesce(product, 0)::DOUBLE) AS join_size_est
FROM (FROM pairs, sketch_rows)
LEFT JOIN shared USING (feed_a, feed_b) LEFT JOIN products USING (feed_a, feed_b, sketch_row)
GROUP BY ALL"""

DAILY_HEAVY_CHANGERS = f"""
WITH {sketch_cte("stream_items", "emitted_at::DATE")},
changes AS (
    SELECT coalesce(x.g, y.g + 1) AS item_date, coalesce(x.item, y.item) AS item,
           coalesce(x.freq, 0) - coalesce(y.freq, 0) AS freq_change
    FROM freqs x FULL JOIN freqs y ON x.g = y.g + 1 AND x.item = y.item),
largest AS (
    SELECT *, rank() OVER (PARTITION BY item_date ORDER BY abs(freq_change) DESC) AS change_rank
    FROM changes
    WHERE freq_change <> 0 AND item_date IN (SELECT g FROM exact INTERSECT SELECT g + 1 FROM exact)
    QUALIFY change_rank <= 10)
SELECT item_date, item, change_rank, freq_change,
       median({_SIGN_EXPR} * (coalesce(x.counter, 0) - coalesce(y.counter, 0))) AS est_change
FROM (SELECT *, {_BUCKET_EXPR} AS bucket FROM largest, sketch_rows) probe
LEFT JOIN cells x ON x.g = item_date AND x.sketch_row = probe.sketch_row AND x.bucket = probe.bucket
LEFT JOIN cells y ON y.g = item_date - 1 AND y.sketch_row = probe.sketch_row AND y.bucket = probe.bucket
GROUP BY ALL"""

SKETCH_SIZE_SWEEP = f"""
WITH sizes AS (
    SELECT struct_pack(sketch_depth := d::INT, sketch_width := w) AS g
    FROM range(1, 6) depths(d), (VALUES (64), (512), (4096)) widths(w)),
{sketch_cte("(FROM stream_items, sizes)", "g", "g.sketch_width", "g.sketch_depth")}
SELECT unnest(g), avg_rel_error, f2_norm, f2_est_norm
FROM sizes
LEFT JOIN moments USING (g)
LEFT JOIN (SELECT g, avg(rel_error) AS avg_rel_error FROM estimates WHERE freq_rank <= 10 GROUP BY g) USING (g)"""

SKETCH_WIDTH_TUNING = f"""
WITH {sketch_cte("(FROM stream_items, range(10) doublings(times))", "(16 << times)::INT", "g")},
trials AS (
    SELECT g AS sketch_width, avg(rel_error) AS avg_rel_error, avg_rel_error <= 0.03 AS target_met
    FROM estimates WHERE freq_rank <= 20 GROUP BY g)
SELECT * FROM trials x WHERE NOT EXISTS (FROM trials y WHERE y.target_met AND y.sketch_width < x.sketch_width)"""

SKETCH_ERROR_BY_FREQUENCY = f"""
WITH {_SKETCH_CTE}
SELECT pow(2, floor(log2(freq)))::BIGINT AS freq_band, count(*) AS distinct_items,
       avg(abs(freq - est_freq)) AS mean_abs_error, max(abs(freq - est_freq)) AS max_abs_error,
       avg(rel_error) AS mean_rel_error, count(*) FILTER (est_freq < 0) AS negative_estimates
FROM estimates GROUP BY ALL"""

HASH_ALIAS_AUDIT = f"""
WITH {histogram("stream_items")}
SELECT x.item, x.freq, count(y.item) AS alias_items, coalesce(sum(y.freq), 0)::BIGINT AS alias_freq,
       first(y.item ORDER BY y.freq DESC, y.item) AS top_alias
FROM (FROM freqs WHERE freq_rank <= 100) x
LEFT JOIN freqs y ON x.item <> y.item AND (x.item::HUGEINT - y.item) % 8191 = 0
GROUP BY ALL"""
