"""Numeric helpers that keep rounding errors from affecting strict threshold comparisons."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.schemas import AMOUNT_TYPE, TOTAL_TYPE

# Relative tolerance: smaller differences between doubles are treated as rounding error.
FLOAT_TOLERANCE = 1e-14

# The widest decimal that Spark sums as a 64-bit integer, and the smallest amount that overflows it.
_NARROW_DECIMAL_TYPE = "decimal(8,2)"
_MILLION = 10**6


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def total_paid(lines: DataFrame, condition: Column | None = None) -> Column:
    """Aggregate function: return the ``total`` of ``paid_amt``, filtered by ``condition`` if given.

    Millions and remainders are summed separately, which is as exact as one wide decimal but faster
    to update and shuffle. Streaming queries use a single sum to match their checkpointed state.
    """
    amount = (
        F.col("paid_amt") if condition is None else F.when(condition, F.col("paid_amt"))
    )
    if lines.isStreaming or ("paid_amt", AMOUNT_TYPE) not in lines.dtypes:
        return total(amount)
    narrow = amount.try_cast(_NARROW_DECIMAL_TYPE)
    remainders = F.sum(
        F.coalesce(narrow, (amount % _MILLION).cast(_NARROW_DECIMAL_TYPE))
    )
    millions = F.sum(
        F.when(narrow.isNull(), F.call_function("div", amount, F.lit(_MILLION)))
    )
    combined = millions.cast("decimal(19,0)") * _MILLION + remainders
    return F.coalesce(combined, remainders, F.lit(0)).cast(TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide amounts or counts, returning a double, or null for a zero denominator.

    Operands are scaled to whole cents, which are exact as doubles, so equal fractions give
    identical results. Providers that all charge the list price therefore tie regardless of volume.
    """
    dividend, divisor = (
        (_to_column(col) * 100).cast("double") for col in (numerator, denominator)
    )
    return F.try_divide(dividend, divisor)


def exceeds(value: Column | str, threshold: Column | str) -> Column:
    """Check whether a double exceeds a threshold by more than the floating-point tolerance."""
    return (
        _to_column(value) - _to_column(threshold) > F.abs(threshold) * FLOAT_TOLERANCE
    )


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) <= sys.float_info.max, _to_column(value))
