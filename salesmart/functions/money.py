"""Monetary arithmetic in integer cents, so sums do not depend on Spark's aggregation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName, as_column


def cents_or_null(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding half away from zero and preserving nulls."""
    amount = as_column(amount)
    # Ties such as 1.005 need decimal rounding. It is expensive, so skip it for whole-cent amounts.
    fast_cents = F.rint(amount * 100)
    exact_cents = F.rint(F.round(amount, 2) * 100)
    return (
        F.when(fast_cents / 100 == amount, fast_cents)
        .otherwise(exact_cents)
        .cast("bigint")
    )


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to the nearest integer number of cents, treating null as zero."""
    return F.coalesce(cents_or_null(amount), F.lit(0))


def from_cents(amount: ColumnOrName) -> Column:
    """Convert cents to currency units."""
    return as_column(amount) / 100


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, rounding each to the nearest cent first."""
    return from_cents(F.sum(cents(amount)))
