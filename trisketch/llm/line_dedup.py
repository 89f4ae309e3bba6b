"""Fuzzy line deduplication by a deletion-neighborhood join (Bocek, Hunt and Stiller, 2007), using built-in functions.

Two lines are within k edits only if deleting at most k characters from each can make them equal. Each line therefore
emits its deletion variants as hashed join keys. A deletion either removes the character or replaces it with a gap
marker that records its position; a gap at the same position in both lines counts as one substitution. Lines that share
a key with few enough combined deletions are guaranteed to match, so each is compared only with the earliest of them.

A paragraph has thousands of variants, almost none of which match. For a single edit they can be pruned losslessly: the
edit falls in one window of the line and leaves the rest unchanged, so variants are needed only for windows whose
context also occurs around different content. Candidate windows are refined until they are a few characters wide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.frames import document_key, pack_row, unpack_row
from trisketch.operators.combine import union_by_name
from trisketch.operators.sieve import bloom_filter_matches, bloom_filter_misses
from trisketch.operators.skew import SkewAwareLookup, salted_join
from trisketch.session import SHUFFLE_CLEANUP_SETTINGS, default_settings
from trisketch.workspace import store, materialize_as_table

# Approximate final window width. All lines are first split in two; the few remaining candidates are split more finely.
WINDOW_WIDTH = 16
INITIAL_SPLITS = 2
REFINEMENT_SPLITS = 64

_SPLIT_LINES_SQL = r"split(text, '\n')"
_NON_BLANK_SQL = r"line RLIKE '\\S'"
# A newline is a safe marker because it is the only character that cannot occur within a line.
_GAP_MARKER_SQL = r"'\n'"


def remove_repeated_lines(
    docs: DataFrame,
    *,
    max_edits: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line that is within ``max_edits`` character edits of an earlier line.

    Adds ``n_lines`` (the number of non-blank input lines) and ``n_removed``. Lines are split on line feeds and ordered
    by document ID and line number. The earlier line may itself be removed. With ``max_edits > 1`` windows cannot be
    pruned and a line of n characters generates about (2n)^k / k! variants, which is practical only for short lines.

    Blank lines, null texts and empty texts are always preserved. Null IDs sort first. Different texts with the same ID
    are ordered by hash; rows with the same ID and text are treated as one document and get the same result. Empty
    input produces empty output. Existing columns with the same names are overwritten.
    """
    if max_edits < 0:
        raise ValueError(f"max_edits must not be negative, got {max_edits}")
    texts_df = pack_row(
        docs, document=document_key(id_column, text_column), text=F.col(text_column)
    )
    with default_settings(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        flagged_df = _join_line_numbers(
            texts_df, _find_duplicate_positions(texts_df.drop("row"), max_edits), "left"
        )
    deduped_text_sql = rf"""transform(array({_SPLIT_LINES_SQL}), lines ->
        array_join(transform(array_except(sequence(0, size(lines) - 1), line_numbers), i -> lines[i]), '\n'))[0]"""
    return unpack_row(
        flagged_df,
        **{text_column: F.expr(f"if(line_numbers IS NULL, text, {deduped_text_sql})")},
        n_lines=F.expr(
            f"coalesce(array_size(filter({_SPLIT_LINES_SQL}, line -> {_NON_BLANK_SQL})), 0L)"
        ),
        n_removed=F.expr("coalesce(array_size(line_numbers), 0L)"),
    )


def _find_duplicate_positions(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the position (``place``) of each line to remove.

    Exact duplicates are detected by a 128-bit hash and generate no variants.
    """
    lines_df = materialize_as_table(
        texts_df.selectExpr(
            "document", f"posexplode({_SPLIT_LINES_SQL}) AS (number, line)"
        )
        .filter(_NON_BLANK_SQL)
        .selectExpr("*", "length(line) AS length")
        .select(
            F.struct("document", "number").alias("place"),
            F.xxhash64("line").alias("content"),
            F.xxhash64("length", "line").alias("check"),
            _split_into_windows("line", "0L", INITIAL_SPLITS).alias("windows"),
        )
    ).rows
    hash_cols = ["content", "check"]
    agg_exprs = [F.min("place").alias("place"), F.count("*").alias("count")]
    duplicate_lookup = SkewAwareLookup(
        lines_df.groupBy(*hash_cols).agg(*agg_exprs).filter("count > 1"),
        hash_cols,
        "count",
    )
    exact_duplicates_df = (
        _join_matching_rows(lines_df, duplicate_lookup, "place AS first")
        .filter("first < place")
        .select("place")
    )
    if not max_edits:
        return exact_duplicates_df
    if max_edits == 1:
        lines_df = _filter_candidate_windows(
            lines_df.selectExpr("place", *hash_cols, "inline(windows)")
        )
    candidates_df = materialize_as_table(
        _join_line_numbers(
            texts_df, lines_df.groupBy(*hash_cols).agg(*agg_exprs), "inner"
        ).selectExpr(
            f"""inline(transform(array({_SPLIT_LINES_SQL}), lines -> transform(line_numbers, number ->
            named_struct('place', named_struct('document', document, 'number', number), 'line', lines[number])))[0])"""
        )
    ).rows
    windows_df = candidates_df.selectExpr(
        "place", "0L AS context", "0 AS head", "0 AS tail", "line AS window"
    )
    variants_df = _generate_deletion_variants(
        _refine_windows(windows_df) if max_edits == 1 else windows_df, max_edits
    )
    return exact_duplicates_df.unionByName(
        _verify_edit_distance(
            _join_variants(variants_df, max_edits), candidates_df, max_edits
        )
    )


def _join_line_numbers(
    texts_df: DataFrame, positions_df: DataFrame, how: str
) -> DataFrame:
    """Join each text to its ``line_numbers`` from ``positions_df``. Only texts that pass a Bloom filter are shuffled."""
    line_numbers = store(
        positions_df.groupBy("place.document").agg(
            F.collect_set("place.number").alias("line_numbers")
        )
    )
    joined_df = bloom_filter_matches(texts_df, line_numbers, ["document"]).join(
        line_numbers.rows.hint("merge"), "document", how
    )
    return (
        joined_df
        if how == "inner"
        else union_by_name(
            [joined_df, bloom_filter_misses(texts_df, line_numbers, ["document"])]
        )
    )


def _join_matching_rows(
    rows: DataFrame, lookup: SkewAwareLookup, *columns: str
) -> DataFrame:
    """Inner join ``rows`` to the lookup and add its ``columns``. It grows with the corpus, so it is never broadcast."""
    left_df = bloom_filter_matches(rows, lookup.stored, lookup.key)
    right_df = lookup.rows.selectExpr(*lookup.key, *columns)
    return salted_join(
        left_df,
        right_df,
        lookup.key,
        hot_left=lookup.hot_keys(*lookup.key),
        strategy="merge",
    )


def _split_into_windows(text_sql: str, context_sql: str, num_splits: int) -> Column:
    """Split a text of ``length`` characters into windows, each with a hash of its surrounding context.

    ``head`` and ``tail`` are the character counts before and after the window. The text is split twice: once to match
    texts of equal or greater length, and once as the ``longer`` of a pair, so both lines share the same boundaries.
    """
    width_sql = f"greatest({WINDOW_WIDTH}, int(ceil(shorter / {num_splits})))"
    tail_sql = f"greatest(shorter - head - {width_sql}, 0)"
    return F.expr(f"""flatten(transform(array(length, length - 1), (shorter, longer) ->
            transform(sequence(0, greatest(shorter - 1, 0), {width_sql}), head -> named_struct(
                'context', xxhash64({context_sql}, shorter, head, left({text_sql}, head), right({text_sql}, {tail_sql})),
                'head', head, 'tail', {tail_sql}, 'longer', longer))))""")


def _filter_candidate_windows(windows_df: DataFrame) -> DataFrame:
    """Keep windows whose ``context`` also occurs with a different ``content``."""
    contexts_df = windows_df.groupBy("context").agg(
        F.count("*").alias("count"),
        F.expr("min(content) < max(content) AND min(longer) = 0 AS is_contested"),
    )
    return _join_matching_rows(
        windows_df,
        SkewAwareLookup(contexts_df.filter("is_contested"), ["context"], "count"),
    )


def _window_content_sql(text_sql: str) -> str:
    return f"substr({text_sql}, head + 1, length({text_sql}) - head - tail)"


def _refine_windows(windows_df: DataFrame) -> DataFrame:
    """Repeatedly split windows and keep the candidates, until none is wider than ``2 * WINDOW_WIDTH``."""
    while True:
        subwindows_df = (
            windows_df.selectExpr(
                "place",
                "window",
                "length(window) AS length",
                "struct(context, head, tail) AS outer",
            )
            .select(
                "place",
                "window",
                "outer",
                F.inline(
                    _split_into_windows("window", "outer.context", REFINEMENT_SPLITS)
                ),
            )
            .withColumn("window", F.expr(_window_content_sql("window")))
            .withColumns(
                {
                    name: F.col(name) + F.col(f"outer.{name}")
                    for name in ("head", "tail")
                }
            )
            .withColumn("content", F.xxhash64("window"))
        )
        candidates = materialize_as_table(
            _filter_candidate_windows(subwindows_df).select(*windows_df.columns),
            widest="coalesce(max(length(window)), 0)",
        )
        windows_df = candidates.rows
        if candidates.figures["widest"] <= 2 * WINDOW_WIDTH:
            return windows_df


def _generate_deletion_variants(windows_df: DataFrame, max_edits: int) -> DataFrame:
    """Return each variant's hashed ``key``, its number of ``deletions``, and how many left no gap (``closed``)."""
    variants_df = windows_df.selectExpr(
        "*", "0 AS position", "0 AS deletions", "0 AS closed"
    )
    for _ in range(max_edits):
        # Deletions are applied left to right. The position past the last character means "no further deletions".
        variants_df = (
            variants_df.withColumn(
                "position", F.expr("explode(sequence(position, length(window)))")
            )
            .withColumn(
                "mark",
                F.expr(
                    f"explode_outer(if(position < length(window), array('', {_GAP_MARKER_SQL}), NULL))"
                ),
            )
            .withColumns(
                {
                    "window": F.expr(
                        "coalesce(overlay(window, mark, position + 1, 1), window)"
                    ),
                    "position": F.expr(
                        f"position + if(mark = {_GAP_MARKER_SQL}, 1, 0)"
                    ),
                    "deletions": F.expr("deletions + if(mark IS NULL, 0, 1)"),
                    "closed": F.expr("closed + if(mark = '', 1, 0)"),
                }
            )
        )
    return variants_df.selectExpr(
        "xxhash64(context, window) AS key",
        "place",
        "head",
        "tail",
        "deletions",
        "closed",
    )


def _join_variants(variants_df: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line with the earliest lines (``earlier``) that share a key, at most ``max_edits + 1`` per key."""
    earliest_df = variants_df.groupBy("key", F.col("closed").alias("also_closed")).agg(
        F.min("place").alias("earlier")
    )
    pairs_df = variants_df.join(earliest_df.hint("merge"), "key")
    matches_df = pairs_df.filter(
        f"earlier < place AND deletions + also_closed <= {max_edits}"
    )
    return matches_df.select("place", "earlier", "head", "tail").distinct()


def _verify_edit_distance(
    pairs_df: DataFrame, lines_df: DataFrame, max_edits: int
) -> DataFrame:
    """Verify pairs against the line text. Levenshtein is quadratic, so the shared prefix and suffix are excluded."""
    distance_sql = (
        f"levenshtein({_window_content_sql('line')}, {_window_content_sql('other')})"
    )
    # Force a sort-merge join: near-duplicate lines compress so well that Spark would underestimate their size and
    # broadcast them.
    lines_df = lines_df.hint("merge")
    return (
        pairs_df.join(lines_df, "place")
        .join(lines_df.selectExpr("place AS earlier", "line AS other"), "earlier")
        .filter(
            "left(line, head) = left(other, head) AND right(line, tail) = right(other, tail)"
        )
        .filter(f"{distance_sql} <= {max_edits}")
        .select("place")
    )
