"""Parse numbers and monetary amounts from strings and cents. Malformed or out-of-range values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.functions.text import replace_literals, trim_space

MONEY_TYPE = "decimal(20,2)"

# Formatting tokens to strip from an amount such as ': ~$1.5 million'.
_AMOUNT_FORMAT_TOKENS = ("~", ",", "$", ": ")


def null_if_non_finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(number) < float("inf"), number)


def whole_number(text: Column, min_digits: int = 1, max_digits: int = 18) -> Column:
    """Parse a string containing only ASCII digits as a bigint."""
    return F.regexp_extract(
        text, rf"\A[0-9]{{{min_digits},{max_digits}}}\z", 0
    ).try_cast("bigint")


def parse_grouped_number(text: Column, data_type: str = "double") -> Column:
    """Parse a number with optional comma thousands separators. Integer types truncate the fractional part."""
    stripped = F.replace(text, F.lit(","))
    return (
        stripped if data_type == "double" else stripped.try_cast("decimal(38,18)")
    ).try_cast(data_type)


def from_cents(cents: Column) -> Column:
    """Convert an integer price in cents to an exact decimal amount."""
    return (cents.cast("decimal(19,0)") * F.expr("0.01BD")).cast(MONEY_TYPE)


def money_amount(text: Column) -> Column:
    """An amount such as ': ~$1.5 million' or '$12,000' as money, rounded half up to cents."""
    stripped = replace_literals(text, [(token, "") for token in _AMOUNT_FORMAT_TOKENS])
    amount = F.regexp_substr(
        trim_space(F.replace(stripped, F.lit("million"))),
        F.lit(r"\A[0-9]++(?:\.[0-9]++)?\z"),
    )
    # Scale with scientific notation to preserve precision, so the value is rounded only once, in the cast.
    return F.concat(
        amount, F.when(stripped.contains("million"), "e6").otherwise("")
    ).try_cast(MONEY_TYPE)


def log_of_whole_part(number: Column) -> Column:
    """Return the natural logarithm of a number's integer part, or null if that part is not positive."""
    return F.when(number >= 1, F.log(F.floor(number)))
