"""DuckDB reference SQL for the queries in ``frequencies``."""

from trisketch.plans.shared_sql import IN_RANGE, histogram

_HISTOGRAM_CTE = histogram("stream_items")

FILTER_RANGE = f"SELECT message_id, item FROM stream_items WHERE {IN_RANGE}"

ITEM_FREQUENCIES = f"WITH {_HISTOGRAM_CTE} SELECT item, freq FROM freqs"

SECOND_MOMENT = f"""
WITH {_HISTOGRAM_CTE}
SELECT (SELECT count(*) FROM stream_items) AS total_items, coalesce(sum(freq), 0)::BIGINT AS range_items,
       count(*) AS distinct_items, coalesce(sum(freq * freq), 0)::DECIMAL(38, 0) AS f2,
       sum(freq * freq) / pow(sum(freq), 2) AS f2_norm
FROM freqs WHERE {IN_RANGE}"""

TOP_K_WITH_TIES = f"WITH {_HISTOGRAM_CTE} SELECT item, freq_rank, freq FROM freqs WHERE freq_rank <= 100"

TOP_ITEMS_BY_SOURCE = f"""
WITH {histogram("stream_items", "source_id")}
SELECT g AS source_id, item, freq_rank, freq, freq / n AS freq_share
FROM freqs JOIN exact USING (g) WHERE freq_rank <= 3"""

RANGE_FREQUENCY_STATS = f"""
WITH {_HISTOGRAM_CTE}
SELECT range_id, true AS is_valid, coalesce(sum(freq), 0)::BIGINT AS range_items, count(item) AS distinct_items,
       coalesce(sum(freq * freq), 0)::DECIMAL(38, 0) AS f2, sum(freq * freq) / pow(sum(freq), 2) AS f2_norm
FROM item_ranges LEFT JOIN freqs ON item BETWEEN lo AND hi WHERE lo <= hi GROUP BY range_id
UNION ALL BY NAME
SELECT range_id, false AS is_valid FROM item_ranges WHERE (lo <= hi) IS NOT TRUE"""
