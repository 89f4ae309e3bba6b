"""Tests for text statistics and compression-ratio filters. All spam and noise samples are synthetic."""

import base64
import math
import random
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
import zstandard

from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    create_numbered_text_df,
    random_text,
    create_text_df,
    vocabulary,
    add_conflicting_columns,
)
from trisketch.llm.compression_bands import (
    PROSE_LIMITS,
    REASONS,
    CompressionBands,
    fit_bands,
    add_compression_metrics,
    filter_by_compression,
    narrow_bands,
)
from trisketch.llm.text_statistics import add_text_statistics

WORDS = vocabulary(1, 2000, "eeettaaoinshrdlu")


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_band(size, limits):
    size = min(max(size, limits[0][0]), limits[-1][0])
    left, right = next(pair for pair in pairwise(limits) if size <= pair[1][0])
    fraction = math.log(size / left[0]) / math.log(right[0] / left[0])
    return [left[i] + fraction * (right[i] - left[i]) for i in (1, 2)]


def reference_compression_metrics(text, limits=PROSE_LIMITS):
    def compression_ratio(data):
        return min(
            len(zstandard.ZstdCompressor(3, write_content_size=False).compress(data))
            / max(len(data), 1),
            1.0,
        )

    def get_band_violations(data, limits=PROSE_LIMITS):
        low, high = reference_band(len(data), limits)
        return compression_ratio(data) < low, compression_ratio(data) > high

    data = (text or "").encode()
    chunks = (
        [data[: start + 1024][-1024:] for start in range(0, len(data), 1024)]
        if len(data) > 1024
        else []
    )
    violation_counts = [
        sum(get_band_violations(chunk)[side] for chunk in chunks) for side in (0, 1)
    ]
    failure_flags = [
        *get_band_violations(data, limits),
        *(4 * count > len(chunks) for count in violation_counts),
    ]
    return (
        compression_ratio(data),
        len(chunks),
        *violation_counts,
        REASONS[failure_flags.index(True)] if any(failure_flags) else None,
    )


def reference_narrow_limits(texts):
    def weighted_quantile(weights, q):
        ratios = sorted(weights)
        cumulative_weights = list(accumulate(map(weights.get, ratios)))
        rank = q * (cumulative_weights[-1] - 1)
        lower, upper = (
            ratios[bisect_right(cumulative_weights, round_fn(rank))]
            for round_fn in (math.floor, math.ceil)
        )
        return lower + rank % 1 * (upper - lower)

    metrics = [
        (len(text.encode()), reference_compression_metrics(text))
        for text in texts
        if text
    ]
    passed = [
        (size, math.floor(1000 * ratio) / 1000)
        for size, (ratio, *_, reason) in metrics
        if not reason
    ]
    counts_by_size = Counter(size for size, _ in passed)
    size_buckets = [Counter() for _ in range(63)]
    limits = []
    for (size, ratio), count in Counter(passed).items():
        size_buckets[round(2 * math.log2(size))][ratio] += (
            count * 2**20 // counts_by_size[size]
        )
    for bucket_index, weights in enumerate(size_buckets):
        low, high = reference_band(2 ** (bucket_index / 2), PROSE_LIMITS)
        if num_distinct_sizes := weights.total() / 2**20:
            q1 = weighted_quantile(weights, 0.25)
            q3 = weighted_quantile(weights, 0.75)
            low = (4 * low + num_distinct_sizes * max(low, q1 - 1.5 * (q3 - q1))) / (
                4 + num_distinct_sizes
            )
            high = (4 * high + num_distinct_sizes * min(high, q3 + 3 * (q3 - q1))) / (
                4 + num_distinct_sizes
            )
        limits.append((2 ** (bucket_index / 2), low, high))
    return limits


def generate_articles(rng, count, words=WORDS):
    return [random_text(rng, rng.randint(150, 900), words) for _ in range(count)]


def random_base64(rng, length):
    return base64.b64encode(rng.randbytes(length)).decode()[:length]


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        *"aabA<   \n\n\xa0\x1c\x85\0",
        "é😀",
        "#|",
        "\r\n",
        "\t\v\f",
        " a b a ",
        " a b a ",
    ]
    texts = [
        None,
        "",
        "a b",
        "a a a a",
        *("".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(600)),
    ]
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        add_text_statistics(create_numbered_text_df(spark, texts)).drop("text"),
        expected,
    )
    assert_rows_equal(
        add_text_statistics(create_numbered_text_df(spark, texts[:3])).drop("text"),
        expected[:3],
    )


def test_compression_metrics_match_reference(spark):
    rng = random.Random(2)
    text_generators = [
        lambda n: random_text(rng, n // 6, WORDS),
        lambda n: random_base64(rng, n),
        lambda n: "büy now " * (n // 9),
    ]
    texts = [
        "".join(rng.choice(text_generators)(2 ** rng.randint(3, 13)) for _ in range(3))
        for _ in range(200)
    ]
    expected = [
        (doc_id, *reference_compression_metrics(text))
        for doc_id, text in enumerate([*texts, "x" * 1024, "x" * 1025])
    ]
    assert {row[-1] for row in expected} == {None, *REASONS}
    assert_rows_equal(
        add_compression_metrics(
            create_numbered_text_df(spark, [*texts, "x" * 1024, "x" * 1025])
        ).drop("text"),
        expected,
    )


def test_accepts_prose_of_any_length_and_reports_each_rejection_reason(spark):
    rng = random.Random(3)
    expected_reasons = {
        **{
            random_text(rng, length, WORDS): None
            for length in (3, 20, 60, 300, 2000, 50_000)
        },
        random_text(rng, 400, WORDS) * 8: "repetitive",
        random_base64(rng, 3000): "incompressible",
        random_text(rng, 1000, WORDS) + " click here" * 400: "repetitive_chunks",
        random_text(rng, 1000, WORDS[:150])
        + random_base64(rng, 4000): "incompressible_chunks",
    }
    assert {
        row.text: row.reason
        for row in add_compression_metrics(
            create_numbered_text_df(spark, expected_reasons)
        ).collect()
    } == expected_reasons


def test_bands_fitted_on_logs_accept_held_out_logs(spark):
    rng = random.Random(4)

    def generate_logs(count):
        line_counts = (int(2 ** rng.uniform(4, 7)) for _ in range(count))
        return [
            "".join(
                f"GET /catalog/page/{rng.randrange(999)} 200 OK\n" for _ in range(n)
            )
            for n in line_counts
        ]

    bands = fit_bands(create_numbered_text_df(spark, [*generate_logs(600), None, ""]))
    held_out_df = create_numbered_text_df(spark, generate_logs(100))
    assert (
        filter_by_compression(held_out_df).count() < 10
        and filter_by_compression(held_out_df, bands).count() >= 98
    )
    assert filter_by_compression(
        create_numbered_text_df(
            spark, ["GET / 200 OK\n" * 99, random_text(rng, 300, WORDS)]
        ),
        bands,
    ).isEmpty()
    assert fit_bands(create_numbered_text_df(spark, [])) == CompressionBands()


def test_narrowed_limits_match_brute_force_on_edge_cases_regardless_of_partitioning(
    spark,
):
    rng = random.Random(6)
    texts = [
        None,
        "",
        "é",
        random_base64(rng, 900),
        *generate_articles(rng, 300),
        *generate_articles(rng, 2) * 9,
        random_text(rng, 50_000, WORDS),
    ]
    docs_df = add_conflicting_columns(
        create_numbered_text_df(spark, texts), "length", "found", "ratio"
    )
    bands = narrow_bands(docs_df)
    np.testing.assert_allclose(bands.limits, reference_narrow_limits(texts))
    assert bands == narrow_bands(docs_df.repartition(7))
    assert bands.band_of_chunks() == CompressionBands().band_of_chunks()
    assert (
        narrow_bands(create_numbered_text_df(spark, [None, ""]))
        == narrow_bands(docs_df.limit(0))
        == CompressionBands()
    )
    with pytest.raises(ValueError, match="base_weight"):
        narrow_bands(docs_df, base_weight=0)


def test_narrowed_bands_reject_low_diversity_texts_when_half_the_corpus_is_duplicates(
    spark,
):
    rng = random.Random(7)
    low_diversity_texts = generate_articles(rng, 30, WORDS[:60])
    bands = narrow_bands(
        create_numbered_text_df(
            spark,
            [
                *generate_articles(rng, 600),
                *low_diversity_texts,
                *low_diversity_texts[:1] * 630,
            ],
        )
    )
    prose_df, low_diversity_df = (
        create_numbered_text_df(spark, generate_articles(rng, 100, words))
        for words in (WORDS, WORDS[:60])
    )
    assert (
        filter_by_compression(low_diversity_df).count() == 100
        and filter_by_compression(low_diversity_df, bands).isEmpty()
    )
    assert filter_by_compression(prose_df, bands).count() == 100


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = random_text(random.Random(5), 100_000, WORDS) + " spam" * 100_000
    docs_df = add_conflicting_columns(
        create_text_df(spark, [(1, None), (None, ""), (2, long_text), (2, long_text)]),
        "found",
        "reason",
    )
    metrics_df = add_compression_metrics(add_text_statistics(docs_df))
    expected = [(0, None)] * 2 + [(200_000, "repetitive_chunks")] * 2
    assert metrics_df.select("n_words", "reason").collect() == expected
    assert_columns_preserved(metrics_df, "found")
    assert filter_by_compression(docs_df).collect() == docs_df.collect()[:2]
    assert (
        add_compression_metrics(add_text_statistics(docs_df.limit(0))).collect() == []
    )


@pytest.mark.parametrize(
    "change", [{"limits": []}, {"limits": [(9, 0, 1), (9, 0, 1)]}, {"chunk_bytes": 0}]
)
def test_rejects_invalid_band_config(change):
    with pytest.raises(ValueError):
        CompressionBands(**change)
