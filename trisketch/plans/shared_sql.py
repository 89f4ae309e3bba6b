"""Shared DuckDB SQL fragments used to build the reference queries in the ``*_sql`` modules.

The queries implement each definition as directly as possible and share no algorithms with the Spark code.
"""

from collections.abc import Sequence

from trisketch.functions.hashing import DEFAULT_PRIME
from trisketch.plans.standard import (
    BUCKET_PAIRS,
    COLOR_PAIRS,
    ITEM_RANGE,
    SEED,
    SIGN_PAIRS,
)

IN_RANGE = f"item BETWEEN {ITEM_RANGE.lo} AND {ITEM_RANGE.hi}"
INTEGER_PATTERN = r"[ \t]*[+-]?[0-9]+[ \t]*"
EDGE_GROUP = (
    f"(('0x' || substr(md5(concat_ws(',', {SEED}, src, dst)), 1, 8))::BIGINT % 4)::INT"
)
RUNS_CTE = "runs(run, a, b) AS (VALUES {})".format(
    ", ".join(str((run, *pair)) for run, pair in enumerate(COLOR_PAIRS))
)
SKETCH_ROWS_CTE = (
    "sketch_rows(sketch_row, bucket_a, bucket_b, sign_a, sign_b) AS (VALUES {})".format(
        ", ".join(
            str((row, *bucket, *sign))
            for row, (bucket, sign) in enumerate(zip(BUCKET_PAIRS, SIGN_PAIRS))
        )
    )
)


def affine_hash_sql(
    value: str, buckets: int | str, a: int | str = "a", b: int | str = "b"
) -> str:
    """Return SQL for ``((a * value + b) mod prime) mod buckets`` using 128-bit arithmetic."""
    return f"((({a} * {value}::HUGEINT + {b}) % {DEFAULT_PRIME} + {DEFAULT_PRIME}) % {DEFAULT_PRIME} % {buckets})::INT"


def color(vertex: str) -> str:
    """Return SQL that assigns a vertex one of four colors using the first coloring hash."""
    return affine_hash_sql(vertex, 4, *COLOR_PAIRS[0])


def same_color_sql(vertices: Sequence[str], num_colors: int | str) -> str:
    """Return a predicate that all vertices have the same color under the hash coefficients in columns ``a, b``."""
    return " AND ".join(
        f"{affine_hash_sql(vertices[0], num_colors)} = {affine_hash_sql(vertex, num_colors)}"
        for vertex in vertices[1:]
    )


def graph(source: str, group_key: str = "0") -> str:
    """Build the ``edges``, ``arcs``, ``degrees`` and ``triangles`` CTEs for an edge list, keyed by column ``g``."""
    return f"""
edges AS MATERIALIZED (
    SELECT DISTINCT {group_key} AS g, least(src, dst) AS src, greatest(src, dst) AS dst FROM {source} WHERE src <> dst),
arcs AS MATERIALIZED (SELECT g, src AS vertex, dst AS neighbor FROM edges UNION ALL SELECT g, dst, src FROM edges),
degrees AS (SELECT g, vertex, count(*) AS degree FROM arcs GROUP BY ALL),
triangles AS MATERIALIZED (
    SELECT x.g, x.src AS v1, x.dst AS v2, y.dst AS v3
    FROM edges x
    JOIN edges y ON y.g = x.g AND y.src = x.dst
    SEMI JOIN edges z ON z.g = x.g AND z.src = x.src AND z.dst = y.dst)"""


SOCIAL_GRAPH_CTE = graph("social_edges")
TRIANGLE_COLUMNS = ("v1", "v2", "v3")

# Triangles whose three edges are in the same edge group. Must come after the CTEs from ``graph``.
GROUPED_TRIANGLES_CTE = f"""
grouped AS MATERIALIZED (SELECT *, {EDGE_GROUP} AS edge_group FROM edges),
grouped_triangles AS (
    SELECT t.g, x.edge_group
    FROM triangles t
    JOIN grouped x ON (x.g, x.src, x.dst) = (t.g, v1, v2)
    JOIN grouped y ON (y.g, y.src, y.dst, y.edge_group) = (t.g, v1, v3, x.edge_group)
    JOIN grouped z ON (z.g, z.src, z.dst, z.edge_group) = (t.g, v2, v3, x.edge_group))"""


def histogram(source: str, group_key: str = "0") -> str:
    """Build the ``freqs`` (with ``freq_rank``) and ``exact`` CTEs for an item table, keyed by column ``g``."""
    return f"""
freqs AS MATERIALIZED (
    SELECT *, rank() OVER (PARTITION BY g ORDER BY freq DESC) AS freq_rank
    FROM (SELECT {group_key} AS g, item, count(*) AS freq FROM {source} WHERE item IS NOT NULL GROUP BY 1, 2)),
exact AS (
    SELECT g, sum(freq)::BIGINT AS n, count(*) AS distinct_items, sum(freq::HUGEINT * freq) AS f2,
           f2 / pow(n, 2) AS f2_norm
    FROM freqs GROUP BY g)"""


def sketch_cte(
    source: str, group_key: str = "0", width: int | str = 512, depth: int | str = 5
) -> str:
    """Build the ``histogram`` CTEs plus ``updates``, ``cells``, ``row_moments``, ``moments`` and ``estimates``."""
    return f"""{histogram(source, group_key)},
{SKETCH_ROWS_CTE},
updates AS MATERIALIZED (
    SELECT freqs.*, sketch_row, {affine_hash_sql("item", width, "bucket_a", "bucket_b")} AS bucket,
           2 * {affine_hash_sql("item", 2, "sign_a", "sign_b")} - 1 AS sign
    FROM freqs, sketch_rows WHERE sketch_row < {depth}),
cells AS MATERIALIZED (SELECT g, sketch_row, bucket, sum(sign * freq)::BIGINT AS counter FROM updates GROUP BY ALL),
row_moments AS (SELECT g, sketch_row, sum(counter::HUGEINT * counter) AS row_moment FROM cells GROUP BY ALL),
moments AS (
    SELECT *, f2_est / pow(n, 2) AS f2_est_norm
    FROM exact JOIN (SELECT g, median(row_moment::DOUBLE) AS f2_est FROM row_moments GROUP BY g) USING (g)),
estimates AS (
    SELECT *, abs(freq - est_freq) / freq AS rel_error
    FROM (SELECT g, item, freq_rank, freq, median((sign * counter)::DOUBLE) AS est_freq
          FROM updates JOIN cells USING (g, sketch_row, bucket) GROUP BY ALL))"""


def frequency_report_cte(source: str, group_key: str, width: int) -> str:
    """Build the ``report`` CTE with counts, moments and top-10 error for in-range items, keyed by column ``g``."""
    return f"""{sketch_cte(f"(FROM {source} WHERE {IN_RANGE})", group_key, width)},
report AS (
    SELECT g, total_items, coalesce(n, 0) AS range_items, coalesce(distinct_items, 0) AS distinct_items,
           coalesce(f2, 0)::DECIMAL(38, 0) AS f2, coalesce(f2_est, 0) AS f2_est, f2_norm, f2_est_norm, avg_rel_error
    FROM (SELECT {group_key} AS g, count(*) AS total_items FROM {source} GROUP BY ALL)
    LEFT JOIN moments USING (g)
    LEFT JOIN (SELECT g, avg(rel_error) AS avg_rel_error FROM estimates WHERE freq_rank <= 10 GROUP BY g) USING (g))"""
