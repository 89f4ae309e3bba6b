"""Straightforward DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, rule_verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), urls AS (
    SELECT row_number() OVER () AS page, page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule_host || rule_path) DESC) = 1
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), passages AS (
    SELECT doc, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS item_ids
    FROM (SELECT doc, item_id, unnest(range(start, start + width)) AS place
          FROM passages JOIN windows USING (width, phrase))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""
