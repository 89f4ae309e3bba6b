"""DuckDB reference SQL for the end-of-stream results of the exact queries in ``item_streams``."""

from trisketch.plans.shared_sql import IN_RANGE, histogram, sketch_cte

_TIMED_ITEMS_CTE = """
timed AS (
    SELECT *, date_trunc('hour', emitted_at) AS hour_start, received_at > hour_start + INTERVAL 70 MINUTE AS late
    FROM stream_items WHERE item IS NOT NULL AND emitted_at IS NOT NULL)"""

RUNNING_COUNTS = f"""
SELECT feed, count(*) AS total_items, count(*) FILTER ({IN_RANGE}) AS range_items FROM stream_items GROUP BY feed"""

RUNNING_FREQUENCIES = "SELECT feed, item, count(*) AS freq FROM stream_items WHERE item IS NOT NULL GROUP BY ALL"

RUNNING_SKETCH = f"WITH {sketch_cte('stream_items', 'feed')} SELECT g AS feed, sketch_row, bucket, counter FROM cells"

STREAM_DEDUPLICATED_FREQUENCIES = """
SELECT item, count(DISTINCT message_id) AS freq, count(*) AS deliveries
FROM stream_items WHERE item IS NOT NULL GROUP BY item"""

STREAM_HOURLY_MOMENTS = f"""
WITH {_TIMED_ITEMS_CTE}, {sketch_cte("(FROM timed WHERE NOT late)", "struct_pack(feed, hour_start)")}
SELECT unnest(g), coalesce(n, 0) AS occurrences, late_items, coalesce(distinct_items, 0) AS distinct_items,
       f2_norm, f2_est_norm
FROM (SELECT struct_pack(feed, hour_start) AS g, count(*) FILTER (late) AS late_items FROM timed GROUP BY g)
LEFT JOIN moments USING (g)"""

STREAM_SLIDING_TOP_ITEMS = f"""
WITH {_TIMED_ITEMS_CTE}, {histogram("(FROM timed, range(6) offsets(back))", "hour_start - to_hours(back)")}
SELECT g AS window_start, item, freq_rank, freq FROM freqs WHERE freq_rank <= 5"""

STREAM_SKEW_ALERTS = f"""
WITH {_TIMED_ITEMS_CTE},
spread AS (
    SELECT struct_pack(feed, hour_start := hour_start + to_hours(ahead), is_baseline := ahead > 0) AS scope, item
    FROM timed, range(25) offsets(ahead)),
{histogram("spread", "scope")}
SELECT h.g.feed AS feed, h.g.hour_start AS hour_start, h.n AS occurrences, h.f2_norm, b.f2_norm AS baseline_norm,
       (SELECT min(item) FROM freqs WHERE freqs.g = h.g AND freq_rank = 1) AS top_item
FROM exact h JOIN exact b ON h.g.feed = b.g.feed AND h.g.hour_start = b.g.hour_start
WHERE b.g.is_baseline AND NOT h.g.is_baseline AND least(h.n, b.n) >= 20 AND h.f2 * b.n * b.n > 8 * b.f2 * h.n * h.n"""
