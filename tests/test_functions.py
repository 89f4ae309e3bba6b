"""Tests for hashing, parsing and exact arithmetic functions."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import (
    LONG_MAX,
    LONG_MIN,
    assert_rows_equal,
    append_parquet_file,
    create_df,
    create_items_df,
)
from trisketch.functions.hashing import MAX_PRIME, AffineHashes, MixingHashes
from trisketch.functions.numeric import (
    exact_square,
    row_median,
    floor_power_of_two,
    product_sort_key,
)
from trisketch.functions.parsing import (
    parse_edge_lines,
    parse_item_lines,
    parse_items,
    filter_valid_lines,
)
from trisketch.workspace import cached

BOUNDARY_VALUES = [0, 1, -1, 8191, 8192, LONG_MAX, LONG_MIN]


def create_lines_df(spark, lines):
    return create_df(spark, [(line,) for line in lines], "line_text STRING")


@pytest.mark.parametrize("prime", [8191, MAX_PRIME])
def test_affine_hashes_match_exact_arithmetic_at_64_bit_limits(spark, prime):
    hashes = AffineHashes([(1237, 4099), (prime - 1, prime - 1)], prime)
    input_df = create_items_df(spark, BOUNDARY_VALUES).withColumn(
        "member", F.explode(F.lit([0, 1]))
    )
    expected = [
        (x, n, (a * x + b) % prime % 1000)
        for x in BOUNDARY_VALUES
        for n, (a, b) in enumerate(hashes.pairs)
    ]
    assert_rows_equal(
        input_df.select("*", hashes.bucket("item", 1000, "member")), expected
    )


def test_random_hashes_are_deterministic_for_a_seed():
    assert (
        AffineHashes.draw(50, seed=1)
        == AffineHashes.draw(50, seed=1)
        != AffineHashes.draw(50, seed=2)
    )
    assert len(set(AffineHashes.draw(50, seed=1).pairs)) == 50


@pytest.mark.parametrize(
    ("pairs", "prime"),
    [([], 8191), ([(0, 1)], 8191), ([(1, 8191)], 8191), ([(1, 1)], 2**61 - 1)],
)
def test_affine_hashes_reject_invalid_parameters(pairs, prime):
    with pytest.raises(ValueError):
        AffineHashes(pairs, prime)


def test_mixing_hashes_avoid_small_prime_collisions(spark):
    colliding_df = create_items_df(spark, [1 + 8191 * 2**n for n in range(50)])
    assert (
        colliding_df.select(AffineHashes.draw(1, seed=0).bucket("item", 2**20))
        .distinct()
        .count()
        == 1
    )
    assert (
        colliding_df.select(MixingHashes(1, seed=0).bucket("item", 2**20))
        .distinct()
        .count()
        == 50
    )


def test_parse_item_lines(spark):
    # Synthetic test data that is intentionally malformed.
    expected = [
        (" +007\t", 7, None),
        ("-0", 0, None),
        ("0" * 40 + str(LONG_MAX), LONG_MAX, None),
        (str(LONG_MIN), LONG_MIN, None),
        (" \t", None, "blank"),
        ("1.0", None, "not_integer"),
        ("1_000", None, "not_integer"),
        ("7\x85", None, "not_integer"),
        (str(LONG_MAX + 1), None, "overflow"),
    ]
    assert_rows_equal(
        parse_item_lines(create_lines_df(spark, [row[0] for row in expected])), expected
    )


def test_parse_edge_lines_reports_first_matching_error(spark):
    # Synthetic test data that is intentionally malformed.
    expected = [
        (" 3 , 4 ", None),
        ("", "blank"),
        ("5,6,7", "field_count"),
        ("# comment", "field_count"),
        ("1\t2", "field_count"),
        (f"x,{LONG_MAX + 1}", "not_integer"),
        ("1,", "not_integer"),
        (f"1,{LONG_MIN - 1}", "overflow"),
    ]
    assert_rows_equal(
        parse_edge_lines(create_lines_df(spark, [row[0] for row in expected])).drop(
            "src", "dst"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "later_filter", ["true", "item IS NOT NULL", "item BETWEEN 1 AND 5"]
)
def test_strict_parsing_reports_malformed_line_regardless_of_downstream_filter(
    spark, tmp_path, later_filter
):
    append_parquet_file(tmp_path, [("1",), ("oops",)], "line_text STRING")
    lines_df = spark.read.parquet(str(tmp_path))
    assert parse_items(lines_df).count() == 1
    with pytest.raises(PySparkException, match="oops"):
        parse_items(lines_df, strict=True).filter(later_filter).count()
    with cached(parse_item_lines(lines_df)) as parsed_df, pytest.raises(
        PySparkException, match="oops"
    ):
        filter_valid_lines(parsed_df, strict=True).filter(later_filter).count()


def test_square_and_floor_power_of_two_are_exact_for_large_counts(spark):
    counts = [1, 2, 3, 2**53 - 1, 2**53, LONG_MAX]
    expected = [(n * n, 1 << (n.bit_length() - 1)) for n in counts]
    assert_rows_equal(
        create_items_df(spark, counts).select(
            exact_square("item"), floor_power_of_two("item")
        ),
        expected,
    )


def test_row_median_averages_two_middle_values(spark):
    medians = [
        row_median([F.lit(value) for value in values])
        for values in ([10, 1, 3, 2], [5, -9, 7], [4])
    ]
    assert spark.range(1).select(*medians).first() == (2.5, 5.0, 4.0)


def test_products_beyond_38_digits_compare_exactly(spark):
    big = 10**35 + 7
    cases = [
        (big, big, big - 1, big + 1),
        (big - 1, big + 1, big, big),
        (2 * big, 3, big, 6),
    ]
    cases += [(3, 4, 2, 5), (0, big, 1, 1)]
    schema = ", ".join(f"{name} DECIMAL(38,0)" for name in "abcd")
    factors_df = create_df(spark, [tuple(map(Decimal, case)) for case in cases], schema)
    is_greater = product_sort_key(F.col("a"), F.col("b")) > product_sort_key(
        F.col("c"), F.col("d")
    )
    assert_rows_equal(
        factors_df.select("*", is_greater),
        [(a, b, c, d, a * b > c * d) for a, b, c, d in cases],
    )
