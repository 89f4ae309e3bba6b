"""Mix data sources to target weights using capped water-filling and seeded sampling.

The sampling plan has one row per source: the number of full repetitions, and a cutoff on a seeded random value below
which a document gets one extra copy. The plan is applied with a lookup by source, so document text is never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.llm.frames import pack_row, unpack_row
from trisketch.operators.ranking import running_totals
from trisketch.operators.skew import SkewAwareLookup
from trisketch.workspace import materialize, store


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``source, weight``, assigning weights from ``pattern`` round-robin to the sorted sources (nulls last)."""
    sources_df = docs.select(F.col(source_column).alias("source")).distinct()
    sources_df = sources_df.selectExpr(
        "source", "source IS NULL AS is_null", "1 AS rank"
    )
    ranked_df = running_totals(sources_df, ["is_null", "source"], ["rank"])
    weights = F.lit([float(weight) for weight in pattern])
    return ranked_df.select(
        "source",
        weights[((F.col("rank") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def water_fill(sources_df: DataFrame, total: float) -> DataFrame:
    """Add a ``target`` column that allocates ``total`` in proportion to ``weight``, capped at each row's ``capacity``.

    Rows over capacity are capped and the excess is redistributed until no row exceeds its capacity. Each iteration
    runs one aggregation. If total capacity is insufficient, every row with positive weight is filled to capacity and
    the targets sum to less than ``total``.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level >= capacity
        num_capped, capped_total, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.withColumn("target", F.least(weight * level, capacity))
        level = max(level, (total - (capped_total or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def plan_repetitions(
    docs: DataFrame,
    weights: DataFrame,
    *,
    epochs: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, along with its source's ``source_size`` and ``target``.

    A budget of ``epochs`` times the corpus size is allocated according to the ``source, weight`` table, with each
    source capped at ``max_epochs`` times its own size. Documents are never split, and each source is within half a
    document of its target. ``size`` defaults to the word count of ``text``. Sampling depends only on the seed, IDs
    and sizes.

    A null source is treated as a regular source. Missing, null or negative weights and sizes count as 0, and sources
    with zero weight or size are excluded from the mix. Rows with duplicate or null IDs are all counted and get the
    same number of copies within a source. Empty input produces empty output. Existing columns with the same names
    are overwritten.
    """
    if epochs < 0 or max_epochs <= 0:
        raise ValueError(
            f"epochs must not be negative and max_epochs must be positive, got {epochs} and {max_epochs}"
        )
    source_key = _null_safe_source_key(source_column)
    random_value = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 11) / 2.0**53
    )
    size = F.greatest(word_count("text") if size is None else size, F.lit(0))
    draws_df = materialize(
        docs.select(
            source_key.alias("source"), random_value.alias("draw"), size.alias("size")
        )
    )
    target_lookup = SkewAwareLookup(
        _compute_targets(draws_df, weights, epochs, max_epochs), ["source"], "documents"
    )
    plan_lookup = SkewAwareLookup(
        target_lookup.rows.join(
            _compute_cutoffs(draws_df, target_lookup), "source", "left"
        ),
        ["source"],
        "documents",
    )
    plan_cols = {
        name: name for name in ("source_size", "target", "whole", "blocks", "cutoff")
    }
    planned_df = plan_lookup.attach(
        pack_row(docs, source=source_key, draw=random_value), ["source"], **plan_cols
    )
    return unpack_row(
        planned_df,
        "source_size",
        "target",
        copies=F.expr("int(whole + if(draw * blocks < cutoff, 1, 0))"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Repeat each row the number of times given by ``plan_repetitions``, numbering the copies in ``epoch``."""
    planned_df = pack_row(
        plan_repetitions(docs, weights, **options), copies=F.col("copies")
    ).filter("copies > 0")
    return unpack_row(
        planned_df.withColumn("epoch", F.expr("explode(sequence(1, copies))")), "epoch"
    )


def _null_safe_source_key(column: str) -> Column:
    """Wrap the column in a struct to make a null-safe join key, since null struct fields compare as equal."""
    return F.struct(F.col(column).alias("name"))


def _compute_targets(
    draws_df: DataFrame, weights: DataFrame, epochs: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target, split into full repetitions (``whole``) and a ``remainder`` to be sampled."""
    source_weights_df = weights.groupBy(
        _null_safe_source_key("source").alias("source")
    ).agg(F.max("weight").alias("weight"))
    source_stats = store(
        draws_df.groupBy("source")
        .agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
        .join(source_weights_df, "source", "left")
        .withColumn("weight", F.expr("greatest(double(weight), 0)"))
        .withColumn("capacity", F.col("source_size") * float(max_epochs)),
        total="coalesce(double(sum(source_size)), 0)",
    )
    return (
        water_fill(source_stats.rows, epochs * source_stats.figures["total"])
        .withColumn(
            "whole", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .selectExpr(
            "*",
            "target - whole * source_size AS remainder",
            "ceil(sqrt(documents)) AS blocks",
        )
    )


def _compute_cutoffs(draws_df: DataFrame, target_lookup: SkewAwareLookup) -> DataFrame:
    """Return ``source, cutoff``: the position in the seeded order where the cumulative size is closest to the remainder.

    A source's n documents are bucketed into sqrt(n) blocks along that order. Block totals identify the block containing
    the cutoff, and only that block is sorted, so no task processes more than about sqrt(n) rows per source.
    """
    positions_df = target_lookup.attach(
        draws_df, ["source"], blocks="blocks", remainder="remainder"
    ).filter("remainder > 0")
    positions_df = positions_df.withColumn(
        "position", F.expr("draw * blocks")
    ).withColumn("block", F.floor("position"))
    cutoff_blocks = store(
        _add_preceding_size(positions_df, "block", "remainder")
        .filter("before <= remainder AND remainder < before + size")
        .selectExpr("source", "block", "remainder - before AS missing")
    )
    cutoff_docs_df = positions_df.join(cutoff_blocks.for_join(), ["source", "block"])
    return (
        _add_preceding_size(cutoff_docs_df, "position", "block", "missing")
        .groupBy("source")
        .agg(
            F.expr(
                "min(if(before + size / 2 >= missing, position, block + 1)) AS cutoff"
            )
        )
    )


def _add_preceding_size(
    rows: DataFrame, order_column: str, *passthrough_columns: str
) -> DataFrame:
    totals_df = rows.groupBy("source", order_column, *passthrough_columns).agg(
        F.sum("size").alias("size")
    )
    return totals_df.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy("source").orderBy(order_column))
        - F.col("size"),
    )
