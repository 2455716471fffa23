"""Sums, means and rates.

Every mean and rate is a single exact division of a sum by a count. Results are therefore
independent of partitioning and can be maintained incrementally by updating the sum and count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(38,2)"

# Decimal places for monetary averages, and for fractions before conversion to a percentage.
MEAN_PLACES = 6
SHARE_PLACES = 5


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two counts or amounts, rounding half away from zero to at most 6 decimal places.

    Spark rounds decimal division before ``round`` is applied, which can make 0.4999996 round up.
    Truncating the quotient one digit past ``places`` avoids this double rounding.
    Returns null if the denominator is zero.
    """
    if not 0 <= places <= MEAN_PLACES:
        raise ValueError(f"places must be between 0 and {MEAN_PLACES}")
    scale_factor = 10 ** (places + 1)
    scaled = numerator.cast(MONEY_TOTAL) * scale_factor
    divisor = denominator.cast(MONEY_TOTAL)
    truncated = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return (F.round(truncated, -1) / scale_factor).cast(
        f"decimal({27 + places},{places})"
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a percentage, to one decimal place for reporting."""
    return ratio(numerator.cast(MONEY_TOTAL) * 100, denominator, 1)


def round_percentage(percentage: Column, places: int) -> Column:
    """Cast a row-count percentage to the decimal type used by the marts, rounding half up."""
    return percentage.cast(f"decimal({15 + places},{places})")


def rate_pct(match_count: Column, row_count: Column, places: int) -> Column:
    """Return a mart percentage, first rounding the fraction to five places: 5 of 11 gives 45.46."""
    return round_percentage(ratio(match_count, row_count, SHARE_PLACES) * 100, places)


def weighted_rate(rate_col: str, weight_col: str, places: int) -> Column:
    """Aggregate stored rates into an average weighted by their underlying row counts."""
    return ratio(F.sum(F.col(rate_col) * F.col(weight_col)), F.sum(weight_col), places)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def conditional_sum(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over rows matching ``condition``, returning 0 if none match."""
    return total(F.when(condition, F.col(value_col)))


def rounded_avg(value: Column | str, places: int) -> Column:
    """Return the rounded mean of the non-null values, or null if there are none."""
    return ratio(F.sum(value), F.count(value), places)


def signed_log(value: Column | str) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, which compresses long tails and preserves sign and zero."""
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    return F.signum(x) * F.log1p(F.abs(x))
