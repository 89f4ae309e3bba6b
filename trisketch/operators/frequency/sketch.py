"""Count sketch (Charikar, Chen and Farach-Colton, 2002), stored as a DataFrame of cells.

Each sketch row hashes an item to one bucket and adds +1 or -1 to its counter. An item's frequency is estimated
as the median of sign * counter across rows, and the second moment as the median of the per-row sums of squared
counters. Sketches are linear: the sketch of two combined streams is the sum of their sketches.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import (
    DEFAULT_PRIME,
    AffineHashes,
    HashFamily,
    MixingHashes,
)
from trisketch.functions.numeric import (
    exact_square,
    row_median,
    normalized_moment,
    explode_range,
    sums,
    total,
)
from trisketch.operators.combine import (
    union_by_name,
    fill_missing_indices,
    with_global_aggregates,
)
from trisketch.operators.skew import SkewAwareLookup
from trisketch.session import get_broadcast_row_limit
from trisketch.validation import require_positive

CELL_COLUMNS = ("sketch_row", "bucket")
# Largest prime for which a table of all residues is small enough to pre-aggregate within each task.
_MAX_FOLDED_PRIME = 2**16


@dataclass(frozen=True)
class SketchSpec:
    """Width and hash families of a sketch. Only sketches with equal specs can be merged."""

    width: int
    bucket_hashes: HashFamily
    sign_hashes: HashFamily

    def __post_init__(self) -> None:
        require_positive(width=self.width)
        if len(self.bucket_hashes) != len(self.sign_hashes):
            raise ValueError("every sketch row needs one bucket hash and one sign hash")

    @classmethod
    def draw(
        cls, depth: int, width: int, seed: int, prime: int = DEFAULT_PRIME
    ) -> "SketchSpec":
        """Create a spec with random affine hashes. Items that are congruent modulo ``prime`` always collide."""
        require_positive(depth=depth)
        return cls(
            width,
            *(
                AffineHashes.draw(depth, f"{seed} {purpose}", prime)
                for purpose in ("bucket", "sign")
            ),
        )

    @classmethod
    def for_wide_ids(cls, depth: int, width: int, seed: int) -> "SketchSpec":
        """Create a spec whose error bounds hold for items across the full 64-bit range."""
        require_positive(depth=depth)
        return cls(width, MixingHashes(depth, seed), MixingHashes(depth, ~seed))

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "SketchSpec":
        hash_configs = (settings["bucket_hashes"], settings["sign_hashes"])
        return cls(
            settings["width"],
            *(
                (AffineHashes if "pairs" in cfg else MixingHashes)(**cfg)
                for cfg in hash_configs
            ),
        )

    def as_settings(self) -> dict[str, Any]:
        return {"depth": self.depth, **asdict(self)}

    @property
    def depth(self) -> int:
        return len(self.bucket_hashes)

    @property
    def small_prime(self) -> int | None:
        """The prime modulus shared by all hashes, or None if there is none or it is too large to pre-aggregate by."""
        bucket_hashes = self.bucket_hashes
        sign_hashes = self.sign_hashes
        if isinstance(bucket_hashes, AffineHashes) and isinstance(
            sign_hashes, AffineHashes
        ):
            return (
                bucket_hashes.prime
                if bucket_hashes.prime == sign_hashes.prime <= _MAX_FOLDED_PRIME
                else None
            )
        return None

    def bucket(self, row: int | str = "sketch_row") -> Column:
        """Return the bucket of the ``item`` column in the given sketch row."""
        return self.bucket_hashes.bucket("item", self.width, row)

    def sign(self, row: int | str = "sketch_row") -> Column:
        """Return the sign (-1 or 1) of the ``item`` column in the given sketch row."""
        return 2 * self.sign_hashes.bucket("item", 2, row) - 1


@dataclass(frozen=True)
class CountSketch:
    """One sketch per value of ``keys``, stored in ``cells`` as ``keys, sketch_row, bucket, counter, occurrences``.

    Storage is sparse: cells with no updates are omitted. ``occurrences`` is the unsigned count of items hashed
    to a cell, so its sum over any one sketch row is the length of the input stream.
    """

    cells: DataFrame
    spec: SketchSpec
    keys: tuple[str, ...] = ()

    def occurrences(self) -> DataFrame:
        """Return the total item count of each sketch as ``keys, occurrences``."""
        return (
            self.cells.filter("sketch_row = 0")
            .groupBy(*self.keys)
            .agg(*sums("occurrences"))
        )


def sketch_updates(items: DataFrame, spec: SketchSpec) -> DataFrame:
    """Explode each input row into one update per ``sketch_row``, with its item's ``bucket`` and ``sign``."""
    return items.withColumn("sketch_row", explode_range(spec.depth)).withColumns(
        {"bucket": spec.bucket(), "sign": spec.sign()}
    )


def aggregate_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the output of ``sketch_updates`` into cells, weighting each update by ``freq``."""
    return updates.groupBy(*keys, *CELL_COLUMNS).agg(
        F.expr("sum(sign * freq) AS counter"), F.sum("freq").alias("occurrences")
    )


def merge_hash_aliases(
    freqs: DataFrame, spec: SketchSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Merge items that are congruent modulo the spec's small prime, if any. The resulting sketch is unchanged."""
    if not spec.small_prime:
        return freqs
    return freqs.groupBy(
        *keys, F.pmod("item", F.lit(spec.small_prime)).alias("item")
    ).agg(*sums("freq"))


def build_sketch(
    items: DataFrame, spec: SketchSpec, keys: Sequence[str] = ()
) -> CountSketch:
    """Build a sketch from a batch or streaming DataFrame with one row per item occurrence."""
    return sketch_frequencies(
        items.filter(F.isnotnull("item")).withColumn("freq", F.lit(1)), spec, keys
    )


def sketch_frequencies(
    freqs: DataFrame, spec: SketchSpec, keys: Sequence[str] = ()
) -> CountSketch:
    """Build a sketch from rows weighted by ``freq``. Shuffle size does not grow with item cardinality."""
    if spec.small_prime and not freqs.isStreaming:
        freqs = merge_hash_aliases(freqs, spec, keys)
        if keys:
            # Merging aliases bounds each group's size, so a single task can compute its sketch and moments.
            freqs = freqs.repartition(*keys)
    return CountSketch(
        aggregate_updates(sketch_updates(freqs, spec), keys), spec, tuple(keys)
    )


def merge_sketches(*sketches: CountSketch, keys: Sequence[str] = ()) -> CountSketch:
    """Sum sketches grouped by ``keys``. Adds a ``sketches`` column counting those that contributed to each cell."""
    specs = {sketch.spec for sketch in sketches}
    if len(specs) != 1:
        raise ValueError(
            "only sketches with the same depth, width and hashes can be merged"
        )
    cells = (
        union_by_name(sketch.cells for sketch in sketches)
        .groupBy(*keys, *CELL_COLUMNS)
        .agg(*sums("counter", "occurrences"), F.count("*").alias("sketches"))
    )
    return CountSketch(cells, specs.pop(), tuple(keys))


def estimate_frequencies(sketch: CountSketch, queries: DataFrame) -> DataFrame:
    """Add ``est_freq`` to ``queries``, which must contain the sketch's keys and ``item``. Estimates may be negative.

    An unkeyed sketch within the broadcast limit is broadcast, so the queries are not shuffled. Otherwise each
    distinct item is estimated once and joined back, so that a hot item does not skew the join on cells.
    """
    spec = sketch.spec
    if sketch.keys or spec.depth * spec.width > get_broadcast_row_limit(
        queries.sparkSession
    ):
        lookup_keys = [*sketch.keys, "item"]
        counters = sketch.cells.select(*sketch.keys, *CELL_COLUMNS, "counter")
        row_estimates = sketch_updates(
            queries.groupBy(*lookup_keys).count(), spec
        ).join(counters, [*sketch.keys, *CELL_COLUMNS], "left")
        # One simple aggregate per sketch row supports whole-stage codegen, unlike the built-in median.
        row_aggregates = [
            F.expr(f"max(if(sketch_row = {n}, sign * coalesce(counter, 0), NULL))")
            for n in range(spec.depth)
        ]
        estimates = row_estimates.groupBy(*lookup_keys, "count").agg(
            row_median(row_aggregates).alias("est_freq")
        )
        joined = SkewAwareLookup(estimates, lookup_keys, "count").attach(
            queries, lookup_keys, est_freq="est_freq"
        )
        return joined.select(*queries.columns, "est_freq")
    counters = F.broadcast(
        sketch.cells.select(
            F.col("sketch_row") * spec.width + F.col("bucket"), "counter"
        )
    )
    joined = queries
    for row in range(spec.depth):
        with_cell_id = joined.withColumn(
            f"_cell{row}", row * spec.width + spec.bucket(row)
        )
        joined = with_cell_id.join(
            counters.toDF(f"_cell{row}", f"_counter{row}"), f"_cell{row}", "left"
        )
    row_estimates = [
        spec.sign(row) * F.coalesce(f"_counter{row}", F.lit(0))
        for row in range(spec.depth)
    ]
    return joined.select(*queries.columns, row_median(row_estimates).alias("est_freq"))


def row_moments(sketch: CountSketch) -> DataFrame:
    """Return each sketch row's exact sum of squared counters as ``keys, sketch_row, row_moment, occurrences``."""
    return sketch.cells.groupBy(*sketch.keys, "sketch_row").agg(
        total(exact_square("counter")).alias("row_moment"), *sums("occurrences")
    )


def estimate_second_moment(sketch: CountSketch) -> DataFrame:
    """Return ``keys, occurrences, f2_est, f2_est_norm``. Normalization uses the exact occurrence count."""
    aggregates = (
        agg_expr.alias(name) for name, agg_expr in _moment_aggregates().items()
    )
    estimates = row_moments(sketch).groupBy(*sketch.keys).agg(*aggregates)
    return estimates.withColumn(
        "f2_est_norm", normalized_moment("f2_est", "occurrences")
    )


def second_moment_by_row(sketch: CountSketch) -> DataFrame:
    """Return ``sketch_row, row_moment`` per row of a single sketch, with the overall ``f2_est`` and ``f2_est_norm``."""
    aggregates = _moment_aggregates()
    moments = fill_missing_indices(row_moments(sketch), "sketch_row", sketch.spec.depth)
    return with_global_aggregates(
        moments, f2_est=aggregates["f2_est"], length=aggregates["occurrences"]
    ).select(
        "sketch_row",
        "row_moment",
        "f2_est",
        normalized_moment("f2_est", "length").alias("f2_est_norm"),
    )


def _moment_aggregates() -> dict[str, Column]:
    return {
        "occurrences": F.expr("coalesce(max(occurrences), 0)"),
        "f2_est": F.expr("coalesce(median(row_moment), 0)"),
    }
