"""Sort-merge range join that matches strings to their prefixes.

In sorted order, the strings with a given prefix form one interval, and any two such intervals are nested or
disjoint. A sweep over the sorted interval endpoints and strings therefore needs only a stack: push when an interval
opens and pop when it closes. The stack is implemented as window columns: slot d holds the last prefix pushed at
depth d, and the current depth gives the number of active slots.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.operators.ranking import running_totals
from trisketch.workspace import materialize, store


def join_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join ``key, point`` rows to ``key, prefix`` rows where the point's key starts with the prefix's key.

    Returns ``point, prefix``. Prefix keys must be unique, and keys and payloads must not be null. Points with equal
    keys are distributed across tasks by their payload.
    """
    key = F.col("key").cast("binary")
    # Byte 0xFF never occurs in UTF-8, so this sorts after every string that starts with the key.
    upper_bound = F.concat(key, F.lit(b"\xff"))
    open_events = prefixes.select(key.alias("key"), F.lit(1).alias("depth"), "prefix")
    close_events = prefixes.select(upper_bound.alias("key"), F.lit(-1).alias("depth"))
    bounds = store(
        running_totals(
            open_events.unionByName(close_events, allowMissingColumns=True),
            ["key"],
            ["depth"],
        ),
        deepest="coalesce(max(depth), 1)",
    )
    slots = {
        f"slot_{d}": F.when(F.col("depth") == d, F.col("prefix"))
        for d in range(1, bounds.figures["deepest"] + 1)
    }
    events = bounds.rows.withColumns(slots).drop("prefix")
    events = events.unionByName(
        points.select(key.alias("key"), "point"), allowMissingColumns=True
    )
    # Interval endpoints have a null point, so they sort before points with the same key.
    matched = _forward_fill(events, ["key", "point"], ["depth", *slots]).filter(
        "point IS NOT NULL AND depth > 0"
    )
    return matched.select(
        "point",
        F.explode(F.slice(F.array(*slots), 1, F.col("depth").cast("int"))).alias(
            "prefix"
        ),
    )


def _forward_fill(
    rows: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``columns`` with the last preceding non-null value.

    Rows are range-partitioned into one block per shuffle partition, and each block is seeded with the last non-null
    values from the preceding blocks.
    """
    blocks = materialize(
        rows.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_over = (
        blocks.groupBy("block")
        .agg(
            *(
                F.max_by(c, F.when(F.isnotnull(c), F.struct(*order_by))).alias(c)
                for c in columns
            )
        )
        .select(
            "block",
            *(
                F.last(c, ignorenulls=True).over(preceding_blocks).alias(f"first_{c}")
                for c in columns
            ),
        )
    )
    window = (
        Window.partitionBy("block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks.withColumns(
            {c: F.last(c, ignorenulls=True).over(window) for c in columns}
        )
        .join(F.broadcast(carry_over), "block")
        .withColumns({c: F.coalesce(c, f"first_{c}") for c in columns})
        .select(*rows.columns)
    )
