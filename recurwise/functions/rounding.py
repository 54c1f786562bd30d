"""Exact rounding, half away from zero.

Ratios and means are rounded from their exact value, never from a binary
double and never after an intermediate decimal rounding: the numerator and
denominator are scaled to integers and the k-place result is
``sign * floor((2*|N|*10^e + |D|) / (2*|D|)) / 10^k``.  All of it is decimal
arithmetic inside Catalyst (no UDF), exact up to 38 digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _as_integer(col: Column, scale: int) -> Column:
    """``col * 10^scale`` as an exact integral decimal."""
    if scale == 0:
        return col.cast(_INT)
    return (col * F.lit(10**scale).cast("decimal(19,0)")).cast(_INT)


def _floor_div(x: Column, y: Column) -> Column:
    """Exact ``floor(x / y)`` for non-negative integral decimals, y > 0."""
    return ((x - x % y) / y).cast(_INT)


def round_ratio_decimal(
    num: Column,
    den: Column,
    places: int,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """``num / den`` rounded half away from zero to ``places`` digits, as an exact decimal.

    ``num`` and ``den`` are integral or decimal columns whose scale is given by
    ``num_scale`` / ``den_scale``.  Null when either side is null or ``den`` is 0.
    """
    n = _as_integer(F.abs(num), num_scale)
    d = _as_integer(F.abs(den), den_scale)
    e = den_scale - num_scale + places
    if e >= 0:
        a, b = (n * F.lit(10**e).cast("decimal(19,0)")).cast(_INT), d
    else:
        a, b = n, (d * F.lit(10 ** (-e)).cast("decimal(19,0)")).cast(_INT)
    two = F.lit(2).cast("decimal(1,0)")
    q = _floor_div((two * a + b).cast(_INT), (two * b).cast(_INT))
    negative = (num < 0) != (den < 0)
    signed = q * F.when(negative, F.lit(-1)).otherwise(F.lit(1)).cast("decimal(1,0)")
    if places > 0:
        value = (signed * F.lit(f"{10 ** -places:.{places}f}").cast(f"decimal({places},{places})")).cast(
            f"decimal(38,{places})"
        )
    else:
        value = signed
    return F.when(den.isNull() | num.isNull() | (den == 0), F.lit(None).cast(f"decimal(38,{places})")).otherwise(
        value
    )


def round_ratio(
    num: Column,
    den: Column,
    places: int,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """``num / den`` rounded half away from zero to ``places`` digits, as double."""
    return round_ratio_decimal(num, den, places, num_scale, den_scale).cast("double")


def round_decimal(col: Column, places: int) -> Column:
    """Round an exact decimal half away from zero, then hand it out as double."""
    return F.round(col, places).cast("double")


# Exact for 2*|n|*10^k + |d| below 2^53: every operand and the integral quotient
# are exact doubles, and `%` on longs is exact.
_FAST_LIMIT = 10**11


def round_count_ratio(num: Column, den: Column, places: int) -> Column:
    """Exact half-away-from-zero ratio of two integral (bigint) columns, as ``decimal(38, places)``.

    A per-row hot path (seat utilization): long arithmetic when both values
    are below 10^11 in magnitude, the exact decimal path otherwise.
    """
    n, d = F.abs(num).cast("bigint"), F.abs(den).cast("bigint")
    x = F.lit(2) * n * F.lit(10**places) + d
    y = F.lit(2) * d
    q = ((x - x % y) / y).cast("bigint")
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    fast = (q * sign).cast(f"decimal(38,{places})") / F.lit(10**places)
    fast = fast.cast(f"decimal(38,{places})")
    small = (n < _FAST_LIMIT) & (d < _FAST_LIMIT)
    return (
        F.when(num.isNull() | den.isNull() | (den == 0), F.lit(None).cast(f"decimal(38,{places})"))
        .when(small, fast)
        .otherwise(round_ratio_decimal(num, den, places))
    )
