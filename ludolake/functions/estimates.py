"""Parse review metrics and estimate sales and revenue from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.functions.numbers import MONEY_TYPE, parse_grouped_number

# Industry rule of thumb for units sold per review.
UNITS_PER_REVIEW = 50


def extract_review_percentage(review_summary: Column) -> Column:
    """Extract the positive percentage, e.g. 80 from '80% of the 1,500 user reviews are positive'."""
    return F.regexp_extract(review_summary, r"([0-9]++(?:\.[0-9]++)?)%", 1).try_cast(
        "double"
    )


def extract_review_count(review_summary: Column) -> Column:
    """Extract the review count, e.g. 1500 from '80% of the 1,500 user reviews are positive'."""
    return parse_grouped_number(
        F.regexp_extract(review_summary, r"the *+([0-9,]++(?:\.[0-9]++)?) *+user", 1)
    )


def split_ratings(total: Column, positive_pct: Column) -> tuple[Column, Column]:
    """Split `total` into positive and negative rating counts, without rounding."""
    return positive_pct / 100 * total, (100 - positive_pct) / 100 * total


def estimated_units(
    review_count: Column, units_per_review: int = UNITS_PER_REVIEW
) -> Column:
    """Estimate units sold from the review count. Return null on overflow."""
    return F.try_multiply(review_count, F.lit(units_per_review))


def estimate_revenue_from_owners(price: Column, owner_count: Column) -> Column:
    """Return the exact product of price and owner count, or null if either is null or it overflows `MONEY_TYPE`."""
    return F.try_multiply(price, owner_count).try_cast(MONEY_TYPE)


def estimate_revenue_from_reviews(
    price: Column, review_count: Column, units_per_review: int = UNITS_PER_REVIEW
) -> Column:
    """Multiply price by the units estimated from reviews. Null handling matches `estimate_revenue_from_owners`."""
    return estimate_revenue_from_owners(
        price, estimated_units(review_count.cast("decimal(19,0)"), units_per_review)
    )
