"""Exact rounding with ties rounded away from zero (HALF_UP).

Reports sort, rank and label on rounded values, so a floating-point error in the last digit would
change which rows appear. Every metric is therefore computed as an exact ratio of integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def widen_to_decimal(int_expr: str) -> str:
    """Return SQL that casts an integer to DECIMAL(38, 0) so products of counts cannot overflow."""
    return f"CAST({int_expr} AS DECIMAL(38, 0))"


def sum_of_products(left: str, right: str) -> str:
    """Return SQL for the exact sum of products of two 32-bit integers, as a 38-digit decimal.

    Each product is split into four 16-bit chunks that are summed as bigints. This is much faster
    than a decimal sum and cannot overflow below 2 ** 47 rows.
    """
    product = f"(BIGINT({left}) * {right})"
    total = widen_to_decimal(f"sum(shiftright({product}, 48))")
    for shift in (32, 16, 0):
        total = (
            f"({total} * {2**16} + sum(shiftright({product}, {shift}) & {2**16 - 1}))"
        )
    return total


def rounded_ratio(numerator: str, denominator: str, places: int = 0) -> Column:
    """Divide two integer SQL expressions and round to ``places`` decimal places.

    The denominator must be non-negative. Returns a bigint if ``places`` is 0 and a double
    otherwise. The result is null if the denominator is zero or either operand is null.
    """
    num = widen_to_decimal(numerator)
    denom = widen_to_decimal(denominator)
    scale = 10**places
    scaled_ratio = (
        f"IF(({denominator}) > 0, "
        f"({2 * scale} * {num} + IF(({numerator}) < 0, -1, 1) * {denom}) DIV (2 * {denom}), "
        "NULL)"
    )
    return expr(f"{scaled_ratio} / {scale}" if places else scaled_ratio)


def percent(part: str, total: str, places: int = 1) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return rounded_ratio(f"100L * ({part})", total, places)


def rounded_stddev(count: str, total: str, sum_of_squares: str) -> Column:
    """Return the sample standard deviation rounded to an integer; null for fewer than two values.

    The floating-point square root only supplies the integer part. Whether to round up is decided
    by comparing the exact variance with the square of the midpoint.
    """
    numerator = f"({widen_to_decimal(count)} * {sum_of_squares} - {widen_to_decimal(total)} * {total})"
    denominator = f"({widen_to_decimal(count)} * ({count} - 1))"
    floor = f"FLOOR(SQRT(DOUBLE({numerator}) / DOUBLE({denominator})))"
    rounds_up = (
        f"4 * {numerator} >= {denominator} * (2 * {floor} + 1) * (2 * {floor} + 1)"
    )
    return expr(f"IF({count} > 1, {floor} + IF({rounds_up}, 1, 0), NULL)")
