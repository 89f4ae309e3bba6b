"""Numeric column helpers, including exact arithmetic for products of counts that overflow 64 bits."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"
_LIMB_BASE = 10**18


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sums(*columns: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to the original column name."""
    return [F.expr(f"coalesce(sum(`{column}`), 0) AS `{column}`") for column in columns]


def exact_product(left: str, right: str) -> Column:
    """The product of two BIGINT columns as DECIMAL(38,0)."""
    return F.expr(f"CAST(`{left}` AS DECIMAL(19,0)) * CAST(`{right}` AS DECIMAL(19,0))")


def exact_square(column: str) -> Column:
    """The square of a BIGINT column as DECIMAL(38,0)."""
    return exact_product(column, column)


def product_sort_key(left: Column, right: Column) -> Column:
    """Return a sort key that orders by ``left * right``, for integers from 0 to 10^36.

    The product can overflow every exact Spark type, so it is represented as a struct of three base-10^18 limbs.
    """

    def split_limbs(value: Column) -> tuple[Column, Column]:
        value = value.cast(EXACT)
        return (
            F.call_function("div", value, F.lit(_LIMB_BASE)).cast("decimal(19,0)"),
            value % _LIMB_BASE,
        )

    (left_high, left_low), (right_high, right_low) = split_limbs(left), split_limbs(
        right
    )
    carry, low = split_limbs(left_low * right_low)
    carry, middle = split_limbs(left_high * right_low + left_low * right_high + carry)
    return F.struct(
        (left_high * right_high + carry).alias("high"),
        middle.alias("middle"),
        low.alias("low"),
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning 0 when the denominator is 0."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def normalized_moment(moment: str, occurrences: str) -> Column:
    """Divide a second moment by the squared occurrence count: 1 for one distinct item, near 0 for a uniform stream."""
    return ratio(moment, F.pow(occurrences, 2))


def pair_count(size: Column) -> Column:
    """Return the number of unordered pairs among ``size`` elements."""
    size = size.cast("bigint")
    return F.shiftright(size * (size - 1), 1)


def row_median(values: Sequence[Column]) -> Column:
    """Return the row-wise median of non-null columns, averaging the two middle values for an even count."""
    sorted_values = F.sort_array(F.array(*values))
    middle, is_odd = divmod(len(values), 2)
    upper = sorted_values[middle].cast("double")
    return upper if is_odd else (sorted_values[middle - 1] + upper) / 2


def floor_power_of_two(column: str) -> Column:
    """Round a positive integer column down to the nearest power of two."""
    return F.expr(f"shiftleft(1L, length(bin(`{column}`)) - 1)")


def explode_range(count: int) -> Column:
    """Explode each row into ``count`` rows, numbered from 0 to ``count - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
