"""Exact decimal helpers.

Spark's ``trunc`` works on dates and a decimal cast rounds half up, so money
is cut with ``floor``/``ceil`` at a scale.  Results keep the decimal type; the
caller casts to the width it publishes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_to(c: Column | str, scale: int, precision: int | None = None) -> Column:
    """Cut ``c`` toward zero to ``scale`` decimals (1.239 -> 1.23, -1.239 -> -1.23)."""
    x = _col(c)
    out = F.when(x >= 0, F.floor(x, F.lit(scale))).otherwise(F.ceil(x, F.lit(scale)))
    if precision is not None:
        out = out.cast(DecimalType(precision, scale))
    return out


def floor_to(c: Column | str, scale: int, precision: int | None = None) -> Column:
    """Cut ``c`` down (toward minus infinity) to ``scale`` decimals."""
    out = F.floor(_col(c), F.lit(scale))
    if precision is not None:
        out = out.cast(DecimalType(precision, scale))
    return out


def dec(c: Column | str, precision: int, scale: int) -> Column:
    """Cast to ``decimal(precision, scale)``."""
    return _col(c).cast(DecimalType(precision, scale))


def thousandths(c: Column | str, precision: int = 34, scale: int = 12) -> Column:
    """``c / 1000`` computed exactly.

    The sum is first narrowed to ``decimal(precision, scale)`` so the product
    with 0.001 keeps every digit; a wide operand would make Spark drop
    decimals and round before the caller can truncate.  Twelve decimals are
    enough that three thirds make a whole again and that no other sum is
    lifted over a cent.
    """
    return dec(c, precision, scale) * F.lit(0.001).cast(DecimalType(3, 3))
