"""Business rules for prices and ratings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.numbers import non_finite_to_null, truncate

# Price tiers in dollars. Each tier excludes its lower bound and includes its upper bound.
TIER_BOUNDARIES = (0, 20, 50, 100, 999)
TIER_LABELS = ("Budget", "Mid", "Premium", "Luxury")

# Minimum star rating for a highly rated product, and the maximum possible rating.
HIGH_RATING = 4.0
MAX_RATING = 5.0


def round_price(price: Column) -> Column:
    """Round the price to cents; null for non-finite values.

    Uses half-even rounding on the scaled double, so 1.015 rounds to 1.01.
    Spark's ``round`` and ``bround`` use the decimal representation and would return 1.02.
    """
    return non_finite_to_null(F.rint(price * 100) / 100)


def cents(price: Column) -> Column:
    """Convert the price to integer cents so that sums do not depend on row order."""
    return truncate(F.rint(price * 100))


def price_tier(
    price: Column,
    edges: Sequence[float] = TIER_BOUNDARIES,
    labels: Sequence[str] = TIER_LABELS,
) -> Column:
    """Return the price's tier label, or null if it falls outside all tiers."""
    tiers = zip(edges[:-1], edges[1:], labels, strict=True)
    return F.coalesce(
        *(F.when((price > low) & (price <= high), name) for low, high, name in tiers)
    )


def high_rated(rate: Column, threshold: float = HIGH_RATING) -> Column:
    """Return whether the rating is at least ``threshold``; false if it is null or non-finite."""
    return F.coalesce(non_finite_to_null(rate) >= threshold, F.lit(False))
