"""Text quality filters based on the Zstandard compression ratio.

Spam, templates and repeated text compress much better than prose, while encoded data and noise compress much worse.
Longer prose also compresses better, so the accepted ratio band depends on text length. Each text is compressed both
whole, to detect long-range repetition, and in fixed-size chunks, to detect bad sections that the overall ratio hides.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.llm.arrays import expand_ranges
from trisketch.llm.frames import pack_row, unpack_row
from trisketch.llm.words import apply_text_udf

# (length in bytes, min ratio, max ratio). Prose in alphabetic scripts falls well within these limits.
PROSE_LIMITS = (
    (64, 0.45, 1.00),
    (128, 0.40, 1.00),
    (256, 0.35, 0.92),
    (512, 0.30, 0.81),
    (1024, 0.26, 0.75),
    (4096, 0.20, 0.66),
    (16384, 0.16, 0.58),
    (65536, 0.13, 0.56),
)
REASONS = ("repetitive", "incompressible", "repetitive_chunks", "incompressible_chunks")

_METRIC_TYPES = {
    "compression_ratio": "DOUBLE",
    "n_chunks": "BIGINT",
    "n_repetitive_chunks": "BIGINT",
    "n_incompressible_chunks": "BIGINT",
    "reason": "STRING",
}
_METRICS_SCHEMA = ", ".join(map(" ".join, _METRIC_TYPES.items()))
# Two length buckets per power of two, enough to cover Spark's maximum string length.
_NUM_LENGTH_BUCKETS = 63
# Total weight shared by all texts of the same length. Integer weights keep the quartiles independent of partitioning.
_LENGTH_WEIGHT = 1 << 20


@dataclass(frozen=True)
class CompressionBands:
    """Inclusive bounds on the compression ratio (compressed size / UTF-8 size, capped at 1).

    Bounds are interpolated on a log scale between the lengths in ``limits`` and clamped outside that range. A text is
    also rejected if the fraction of its chunks below ``chunk_band``, or the fraction above it, exceeds
    ``max_chunk_share``. ``chunk_band`` defaults to the band for a text of ``chunk_bytes`` bytes.
    """

    limits: Sequence[tuple[float, float, float]] = PROSE_LIMITS
    chunk_bytes: int = 1024
    max_chunk_share: float = 0.25
    level: int = 3
    chunk_band: tuple[float, float] | None = None

    def __post_init__(self):
        lengths = [length for length, _, _ in self.limits]
        if (
            not lengths
            or self.chunk_bytes < 1
            or any(a >= b for a, b in pairwise([0, *lengths]))
        ):
            raise ValueError(
                "chunk_bytes must be positive, and the limits must have positive, rising lengths"
            )

    def band_at(self, sizes: np.ndarray | int) -> list[np.ndarray]:
        """Return the minimum and maximum accepted ratios for the given sizes in bytes."""
        lengths, *bounds = np.array(self.limits).T
        return [
            np.interp(np.log(np.maximum(sizes, 1)), np.log(lengths), bound)
            for bound in bounds
        ]

    def band_of_chunks(self) -> tuple[float, float]:
        """Return the minimum and maximum accepted ratios for a chunk."""
        return self.chunk_band or tuple(map(float, self.band_at(self.chunk_bytes)))

    def findings(self, texts: pa.Array) -> pa.StructArray:
        """Compute the metric columns added by ``add_compression_metrics``."""
        compress = zstandard.ZstdCompressor(
            self.level, write_content_size=False
        ).compress
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        sizes = np.array([len(text) for text in encoded])
        chunk_size = self.chunk_bytes
        ratio = np.minimum(
            [len(compress(text)) for text in encoded] / np.maximum(sizes, 1), 1
        )
        n_chunks = np.where(sizes > chunk_size, -(sizes // -chunk_size), 0)
        text_idx, chunk_idx = expand_ranges(np.zeros_like(n_chunks), n_chunks)
        starts = np.minimum(
            chunk_idx * chunk_size, sizes[text_idx] - chunk_size
        ).tolist()
        compressed_sizes = np.array(
            [
                len(compress(encoded[i][pos : pos + chunk_size]))
                for i, pos in zip(text_idx.tolist(), starts)
            ]
        )

        (low, high), (chunk_low, chunk_high) = (
            self.band_at(sizes),
            self.band_of_chunks(),
        )
        outlier_masks = (
            compressed_sizes / chunk_size < chunk_low,
            np.minimum(compressed_sizes / chunk_size, 1) > chunk_high,
        )
        outlier_counts = [
            np.bincount(text_idx[mask], minlength=len(texts)) for mask in outlier_masks
        ]
        failed = np.array(
            [
                ratio < low,
                ratio > high,
                *(count > self.max_chunk_share * n_chunks for count in outlier_counts),
            ]
        )
        reason = pa.array(REASONS).take(
            pa.array(failed.argmax(axis=0), mask=~failed.any(axis=0))
        )
        return pa.StructArray.from_arrays(
            [ratio, n_chunks, *outlier_counts, reason], list(_METRIC_TYPES)
        )


def add_compression_metrics(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``compression_ratio, n_chunks, n_repetitive_chunks, n_incompressible_chunks`` and a rejection ``reason``.

    ``reason`` is the first applicable entry of ``REASONS``, or null if the text passes. Chunks cover the whole text,
    with the last overlapping the previous one; a text that fits in one chunk has no chunks. Rows are evaluated
    independently with no shuffle, so duplicates get the same result and empty input gives empty output. Null and empty
    texts have ratio 1, which the default bands accept. Existing columns with the same names are overwritten.
    """
    with_metrics = pack_row(
        docs, found=apply_text_udf(bands.findings, text_column, _METRICS_SCHEMA)
    )
    return unpack_row(with_metrics.select("row", "found.*"), *_METRIC_TYPES)


def filter_by_compression(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass the checks in ``add_compression_metrics``, without adding columns."""
    return docs.filter(
        apply_text_udf(bands.findings, text_column, _METRICS_SCHEMA)["reason"].isNull()
    )


def fit_bands(
    reference_docs: DataFrame,
    base: CompressionBands = CompressionBands(),
    *,
    tail: float = 0.005,
    margin: float = 0.05,
    min_texts: int = 50,
    text_column: str = "text",
) -> CompressionBands:
    """Fit bands for another kind of text, such as code or Chinese, using all of the known-good ``reference_docs``.

    Texts are bucketed by length, rounded to the nearest power of two. Each bucket with at least ``min_texts`` texts
    yields a band from the ``tail`` to the ``1 - tail`` quantile, widened by ``margin``. Null and empty texts are
    ignored, and rows are not deduplicated. Returns ``base`` if no bucket has enough texts.
    """
    length = F.pow(2, F.round(F.log2(F.octet_length(text_column)))).cast("long")
    # Round to limit cardinality, since an exact percentile keeps a counter per distinct value.
    ratio = F.round(
        apply_text_udf(base.findings, text_column, _METRICS_SCHEMA)[
            "compression_ratio"
        ],
        3,
    )
    buckets = reference_docs.select(
        length.alias("length"), ratio.alias("ratio")
    ).groupBy("length")
    bucket_stats = buckets.agg(
        F.percentile("ratio", [tail, 1 - tail]).alias("ends"),
        F.count("length").alias("texts"),
    )
    limits = sorted(
        (length, low * (1 - margin), high * (1 + margin))
        for length, (low, high), _ in bucket_stats.filter(
            F.col("texts") >= max(min_texts, 1)
        ).collect()
    )
    return replace(base, limits=tuple(limits)) if limits else base


def narrow_bands(
    docs: DataFrame,
    base: CompressionBands = CompressionBands(),
    *,
    fences: tuple[float, float] = (1.5, 3.0),
    base_weight: float = 4.0,
    text_column: str = "text",
) -> CompressionBands:
    """Narrow the whole-text bands to the ratio distribution of all ``docs`` that pass ``base``. Requires no labels.

    Bands wide enough for any prose also accept junk that is a clear outlier within one corpus, so Tukey's fences are
    applied per length bucket. ``fences`` gives the IQR multipliers below the first and above the third quartile. The
    upper one is larger because names and accents make good text compress worse. If a corpus mixes scripts or kinds of
    text, narrow each subset separately, or the minority subsets will be treated as outliers.

    Each distinct byte length has equal weight, so duplicates cannot dominate a bucket. ``base`` acts as a prior worth
    ``base_weight`` distinct lengths, which keeps the bands wide for sparse buckets. Null and empty texts are ignored,
    and empty input returns ``base``. Only counts per length and ratio are shuffled, and one row per bucket is collected.
    """
    if min(fences) < 0 or base_weight <= 0:
        raise ValueError(
            "fences must not be negative, and base_weight must be positive"
        )
    bucket_stats = _quartiles_by_length_bucket(docs, base, text_column).collect()
    if not bucket_stats:
        return base
    weights, q1, q3 = np.zeros((3, _NUM_LENGTH_BUCKETS))
    for bucket, weight, quartiles in bucket_stats:
        weights[bucket], (q1[bucket], q3[bucket]) = weight, quartiles
    lengths = 2 ** (np.arange(_NUM_LENGTH_BUCKETS) / 2)
    blend_factor = weights / (weights + base_weight)
    low, high = base.band_at(lengths)
    low += blend_factor * np.maximum(q1 - fences[0] * (q3 - q1) - low, 0)
    high += blend_factor * np.minimum(q3 + fences[1] * (q3 - q1) - high, 0)
    limits = tuple(zip(lengths.tolist(), low.tolist(), high.tolist()))
    return replace(base, limits=limits, chunk_band=base.band_of_chunks())


def _quartiles_by_length_bucket(
    docs: DataFrame, base: CompressionBands, text_column: str
) -> DataFrame:
    metrics = apply_text_udf(base.findings, text_column, _METRICS_SCHEMA)
    # Use a conditional count: filtering on the UDF result would make Spark compress every text twice.
    passed_count = F.count_if(F.isnull("found.reason") & (F.col("length") > 0))
    return (
        docs.select(F.octet_length(text_column).alias("length"), metrics.alias("found"))
        .groupBy(
            "length", F.expr("floor(1000 * found.compression_ratio) / 1000 AS ratio")
        )
        .agg(passed_count.alias("texts"))
        .filter("texts > 0")
        .selectExpr(
            "*",
            f"texts * {_LENGTH_WEIGHT} DIV sum(texts) OVER (PARTITION BY length) AS weight",
        )
        .groupBy(F.expr("int(round(2 * log2(length))) AS class"))
        .agg(
            F.sum("weight") / _LENGTH_WEIGHT,
            F.percentile("ratio", [0.25, 0.75], F.col("weight")),
        )
    )
