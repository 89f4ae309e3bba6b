"""Detect and remove documents that contain benchmark items, using phrase search over a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.llm.frames import document_key, pack_row, unpack_row
from trisketch.llm.positional_index import build_index, find_phrases, get_indexed_texts
from trisketch.workspace import store

_COVERED_WORDS_SQL = """aggregate(
    sort_array(collect_set(struct(start, stop))),
    named_struct('words', 0L, 'reach', 0L),
    (so_far, span) -> named_struct(
        'words', so_far.words + greatest(span.stop - greatest(span.start, so_far.reach), 0),
        'reach', greatest(so_far.reach, span.stop)),
    so_far -> so_far.words)"""


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    slop: int = 0,
    min_percent: float = 5,
) -> DataFrame:
    """Return ``id, n_words, n_hit, item_ids, contaminated`` per indexed text, given a benchmark of ``item_id, text``.

    A word counts as a hit if it is inside a match of ``window`` consecutive words from an item, or of the whole item
    if it is shorter. A match may contain up to ``slop`` extra words, which also count as hits. A text is contaminated
    if it has at least one hit and hits make up at least ``min_percent`` percent of its words.

    Texts and items that are null or have no words never match. Each indexed row produces one output row, regardless of
    its id. Duplicate items count once. Items with a null id produce hits but are omitted from ``item_ids``. Either
    input may be empty, and other columns are ignored.
    """
    matches = find_phrases(
        index, build_index(benchmark, "item_id"), window=window, slop=slop
    )
    hits = matches.groupBy("segment", "ordinal").agg(
        F.expr(f"{_COVERED_WORDS_SQL} AS n_hit"),
        F.expr("sort_array(collect_set(query_id)) AS item_ids"),
    )
    return (
        get_indexed_texts(index)
        .join(hits, ["segment", "ordinal"], "left")
        .selectExpr(
            "id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .withColumn(
            "contaminated",
            (F.col("n_hit") > 0)
            & (F.col("n_hit") * 100 >= F.col("n_words") * min_percent),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop rows flagged by ``measure_contamination`` with the given ``options``, leaving the others unchanged."""
    join_key = document_key(id_column, text_column)
    metrics = measure_contamination(
        build_index(docs, join_key, text_column), benchmark, **options
    )
    contaminated_keys = store(
        metrics.filter("contaminated").selectExpr("id AS document")
    )
    return unpack_row(
        pack_row(docs, document=join_key).join(
            contaminated_keys.for_join(), "document", "left_anti"
        )
    )
