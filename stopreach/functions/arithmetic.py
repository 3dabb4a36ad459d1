"""Exact integer arithmetic and aggregate expressions shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for the product of a bigint and an int.
WIDE_INTEGER = "decimal(30,0)"
# Euclid's algorithm needs fewer steps than this for any two bigints.
_EUCLID_STEPS = 93


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Round ``dividend / divisor`` to the nearest integer, ties to even, without converting to double.

    The divisor must be non-negative. If it is 0, the result is null.
    """
    divisor = F.nullif(divisor, F.lit(0))
    remainder = F.pmod(dividend, divisor)
    quotient = F.call_function("div", dividend - remainder, divisor)
    return quotient + (2 * remainder + F.pmod(quotient, F.lit(2)) > divisor).cast(
        "long"
    )


def gcd(a: Column, b: Column) -> Column:
    """Return the greatest common divisor of two non-negative bigints."""

    def euclid_step(pair: Column, _: Column) -> Column:
        return F.when(pair[1] == 0, pair).otherwise(F.array(pair[1], pair[0] % pair[1]))

    return F.aggregate(
        F.array_repeat(F.lit(0), _EUCLID_STEPS), F.array(a, b), euclid_step
    )[0]


def weighted_mean(value: str, weight: str = "population") -> Column:
    """Aggregate function: return the mean of ``value`` weighted by ``weight``."""
    return F.expr(f"sum({value} * double({weight})) / sum({weight})")


def sum_where(condition: Column, value: str) -> Column:
    """Aggregate function: return the sum of ``value`` over rows matching ``condition``, or 0 if none match."""
    return F.sum(F.when(condition, F.col(value)).otherwise(0))
