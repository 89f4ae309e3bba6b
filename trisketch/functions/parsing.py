"""Strict parsing of the ``line_text`` column of batch and streaming DataFrames.

A valid integer is an optional sign followed by ASCII digits, fits in 64 bits, and may be padded with spaces or tabs.
Malformed lines get null values and a rejection ``reason``, which is null for valid lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "blank"
FIELD_COUNT = "field_count"
NOT_INTEGER = "not_integer"
OVERFLOW = "overflow"
REJECTION_REASONS = (BLANK, FIELD_COUNT, NOT_INTEGER, OVERFLOW)

_VALUE_COLUMNS = ("item", "src", "dst")
_PADDING_PATTERN = r"[ \t]*+"
_INTEGER_PATTERN = rf"{_PADDING_PATTERN}[+-]?[0-9]++{_PADDING_PATTERN}"


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Parse each line as a single integer, adding ``item`` and ``reason`` columns."""
    reason = (
        F.when(_line_matches(_PADDING_PATTERN), BLANK)
        .when(_line_matches(_INTEGER_PATTERN), OVERFLOW)
        .otherwise(NOT_INTEGER)
    )
    parsed = lines.withColumn(
        "item",
        F.when(_line_matches(_INTEGER_PATTERN), F.col("line_text").try_cast("bigint")),
    )
    return parsed.withColumn("reason", F.when(F.isnull("item"), reason))


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse each line as two comma-separated integers, adding ``src``, ``dst`` and ``reason`` columns."""
    is_integer_pair = F.col("_two_integers")
    endpoints = {
        name: F.when(
            is_integer_pair,
            F.substring_index("line_text", ",", index).try_cast("bigint"),
        )
        for name, index in (("src", 1), ("dst", -1))
    }
    reason = (
        F.when(is_integer_pair, F.when(F.isnull("src") | F.isnull("dst"), OVERFLOW))
        .when(_line_matches(_PADDING_PATTERN), BLANK)
        .when(_line_matches("[^,]*+,[^,]*+"), NOT_INTEGER)
        .otherwise(FIELD_COUNT)
    )
    return (
        lines.withColumn(
            "_two_integers", _line_matches(f"{_INTEGER_PATTERN},{_INTEGER_PATTERN}")
        )
        .withColumns(endpoints)
        .withColumn("reason", reason)
        .drop("_two_integers")
    )


def filter_valid_lines(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Return valid lines without their raw text. With ``strict``, fail the job on a malformed line and report it."""
    is_valid = F.isnull("reason")
    if strict:
        error = F.raise_error(
            F.concat(
                F.lit("malformed line: "),
                F.to_json(F.struct(*malformed(parsed).columns)),
            )
        )
        # Raise from the value columns too: Spark may evaluate a downstream filter on them first and skip the line.
        checked_columns = {
            name: F.when(is_valid, F.col(name)).otherwise(error)
            for name in _VALUE_COLUMNS
            if name in parsed.columns
        }
        parsed, is_valid = parsed.withColumns(checked_columns), F.when(
            is_valid, True
        ).otherwise(error)
    return parsed.filter(is_valid).drop("line_text", "reason")


def malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text and rejection ``reason``."""
    return parsed.filter(F.isnotnull("reason")).drop(*_VALUE_COLUMNS)


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for valid lines to reduce storage size."""
    return parsed.withColumn(
        "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
    )


def parse_items(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Replace ``line_text`` with the parsed ``item``, skipping malformed lines or, with ``strict``, failing on them."""
    return filter_valid_lines(parse_item_lines(lines), strict)


def _line_matches(pattern: str) -> Column:
    # "$" would also match before a trailing Unicode line separator.
    return F.col("line_text").rlike(rf"\A{pattern}\z")
