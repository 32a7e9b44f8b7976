"""Null-safe predicates that always evaluate to true or false."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare at this many decimal places to ignore rounding error in floating-point sums.
COMPARISON_DECIMALS = 9
COMPARISON_TOLERANCE = 0.5 * 10.0**-COMPARISON_DECIMALS


def is_one_of(value: Column, choices: Sequence) -> Column:
    """Test membership, returning false for null so that the negated predicate keeps null rows."""
    return value.isin(*choices).eqNullSafe(True)


def pair_flags(
    columns: Sequence[Column], first: str, second: str
) -> tuple[Column, Column, Column]:
    """Return three mutually exclusive flags: the columns contain only `first`, only `second`, or both."""
    has_first, has_second = (
        is_one_of(F.lit(value), columns) for value in (first, second)
    )
    return has_first & ~has_second, has_second & ~has_first, has_first & has_second


def in_exactly_one(first_col: Column, second_col: Column, value: str) -> Column:
    """Check whether exactly one of the two columns equals the value."""
    return first_col.eqNullSafe(value) != second_col.eqNullSafe(value)


def exceeds(value: Column, threshold: float) -> Column:
    """Check whether a value is strictly above the threshold, allowing for floating-point error.

    For example, the mean of 6.5 and 6.6 does not exceed 6.55.
    """
    return (value >= threshold + COMPARISON_TOLERANCE).eqNullSafe(True)
