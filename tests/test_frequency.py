"""Tests for histograms, count sketches and top-k items."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.helpers import LONG_MIN, assert_rows_equal, create_df, create_items_df
from trisketch.operators.frequency import histogram, reports, sketch
from trisketch.operators.frequency.histogram import ItemRange
from trisketch.operators.frequency.sketch import SketchSpec
from trisketch.operators.ranking import top_k_with_ties
from trisketch.plans.standard import SKETCH
from trisketch.sources.sketches import load_sketch, save_sketch
from trisketch.sources.table_store import TableStore

STREAM = [1, 1, 1, 1, 2, 2, 3, 3, 4, 5, 0, 6]
IN_RANGE_ITEMS = STREAM[:10]


def create_small_spec(depth):
    return SketchSpec(
        4, SKETCH.bucket_hashes.first(depth), SKETCH.sign_hashes.first(depth)
    )


def test_small_sketch_has_expected_cells(spark):
    matrix = [[-5, 1, -2, 2], [4, -1, -1, -4], [5, None, None, -1]]
    expected = [
        (row, bucket, n)
        for row, counters in enumerate(matrix)
        for bucket, n in enumerate(counters)
        if n
    ]
    count_sketch = sketch.build_sketch(
        create_items_df(spark, [*IN_RANGE_ITEMS, None]), create_small_spec(3)
    )
    assert_rows_equal(count_sketch.cells.drop("occurrences"), expected)


@pytest.mark.parametrize(
    ("depth", "estimates"), [(3, [5, 2, 4, 1, 1, None]), (2, [4.5, 3, 3, 1, 3, None])]
)
def test_estimates_are_medians_across_sketch_rows(spark, both_paths, depth, estimates):
    probes = [1, 2, 3, 4, 5, None]
    count_sketch = sketch.build_sketch(
        create_items_df(spark, IN_RANGE_ITEMS), create_small_spec(depth)
    )
    assert dict(
        sketch.estimate_frequencies(
            count_sketch, create_items_df(spark, probes)
        ).collect()
    ) == dict(zip(probes, estimates))


def test_summarizes_small_stream(spark):
    summary_df = reports.summarize_items(
        create_items_df(spark, STREAM), ItemRange(1, 5), create_small_spec(3), k=2
    )
    assert_rows_equal(summary_df, [(12, 10, 5, 0.26, 0.34, (1 / 4 + 0 + 1) / 3)])


def test_ratios_are_null_when_no_items_are_in_range(spark):
    summary_df = reports.summarize_items(
        create_items_df(spark, [0, None]), ItemRange(1, 5), create_small_spec(3), k=2
    )
    assert summary_df.collect() == [(2, 0, 0, None, None, None)]


def test_second_moment_is_exact_beyond_64_bits(spark):
    freqs_df = create_df(spark, [(1, 10**15 + 1), (2, 3)], "item BIGINT, freq BIGINT")
    assert histogram.second_moment(freqs_df).first().f2 == (10**15 + 1) ** 2 + 9


@pytest.mark.parametrize(
    "spec",
    [
        SKETCH,
        SketchSpec.draw(2, 8, seed=1, prime=2**31 - 1),
        SketchSpec.for_wide_ids(3, 8, seed=1),
    ],
)
def test_merging_saved_sketches_matches_sketch_of_all_items(spark, tmp_path, spec):
    batches = {"first": [*STREAM, LONG_MIN], "second": [8192, -3, 1, None]}
    for name, items in batches.items():
        save_sketch(
            sketch.build_sketch(create_items_df(spark, items), spec), tmp_path / name
        )
    merged_sketch = sketch.merge_sketches(
        *(load_sketch(spark, tmp_path / name) for name in batches)
    )
    expected_sketch = sketch.build_sketch(
        create_items_df(spark, batches["first"] + batches["second"]), spec
    )
    assert merged_sketch.spec == spec
    assert_rows_equal(
        merged_sketch.cells.drop("sketches"), expected_sketch.cells.collect()
    )
    assert TableStore(spark, tmp_path / "second").read("occurrences").collect() == [
        (3,)
    ]


@pytest.mark.parametrize(
    "other",
    [
        replace(SKETCH, width=64),
        replace(create_small_spec(4), width=512),
        SketchSpec.draw(5, 512, seed=1),
    ],
)
def test_merge_rejects_sketches_with_different_specs(spark, other):
    items_df = create_items_df(spark, STREAM)
    with pytest.raises(ValueError, match="same depth, width and hashes"):
        sketch.merge_sketches(
            sketch.build_sketch(items_df, SKETCH), sketch.build_sketch(items_df, other)
        )


def test_merging_histograms_sums_frequencies(spark):
    histogram_dfs = (
        histogram.item_frequencies(create_items_df(spark, items))
        for items in (STREAM[:5], [*STREAM[5:], None])
    )
    assert_rows_equal(
        histogram.merge_frequencies(*histogram_dfs), Counter(STREAM).items()
    )


def test_top_k_keeps_ties_and_skips_ranks(spark, both_paths):
    rng = random.Random(1)
    groups = {
        "flat": [1] * 300,
        "long tail": [9, 7, 7, 7, *[1] * 300],
        "short": [2],
        "mixed": [rng.randrange(1, 30) for _ in range(100)],
    }
    rows = [
        (name, item, freq)
        for name, freqs in groups.items()
        for item, freq in enumerate(freqs)
    ]
    ranked_rows = [
        (
            *row,
            1 + sum(f > row[2] for f in groups[row[0]]),
            row[2] / sum(groups[row[0]]),
        )
        for row in rows
    ]
    top_k_df = top_k_with_ties(
        create_df(spark, rows, "name STRING, item BIGINT, freq BIGINT"), 3, ["name"]
    )
    assert_rows_equal(top_k_df, [row for row in ranked_rows if row[3] <= 3])


@pytest.mark.parametrize(
    "make",
    [
        lambda: ItemRange(2, 1),
        lambda: SketchSpec.draw(0, 4, 1),
        lambda: SketchSpec.for_wide_ids(3, 0, 1),
    ],
)
def test_rejects_invalid_parameters(make):
    with pytest.raises(ValueError):
        make()


@pytest.mark.parametrize("width", [512, 300_000])
def test_duplicate_probes_each_return_an_estimate_at_any_width(
    spark, both_paths, width
):
    count_sketch = sketch.build_sketch(
        create_items_df(spark, [7, 7]), replace(SKETCH, width=width)
    )
    estimates_df = sketch.estimate_frequencies(
        count_sketch, create_items_df(spark, [7] * 30 + [None, None])
    )
    assert_rows_equal(estimates_df, [(7, 2.0)] * 30 + [(None, None)] * 2)
