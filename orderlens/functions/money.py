"""Money and ratio expressions.

Money is ``decimal(18,2)`` on input and ``decimal(38,2)`` in results. Every rounding is
half away from zero on the exact decimal value; ratios are rounded from exact integer
arithmetic so that no intermediate division step can round twice.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RESULT_MONEY = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """Dashboard line revenue: a missing part counts as zero; null only if both are missing."""
    price, freight = _col(price), _col(freight)
    return F.coalesce(price + freight, price, freight)


def strict_line_value(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """SQL line value: null when either part is null, so the line adds nothing to a sum."""
    return _col(price) + _col(freight)


def r2(c: Column | str) -> Column:
    """Round an exact decimal half away from zero to cents, typed ``decimal(38,2)``."""
    return F.round(_col(c), 2).cast(RESULT_MONEY)


def _unscaled(c: Column, scale: int) -> Column:
    """The integer ``c * 10**scale`` as ``decimal(38,0)``; exact when ``c`` has at most ``scale`` decimals."""
    if scale:
        c = c * F.lit(10**scale)
    return c.cast("decimal(38,0)")


def round_ratio(
    num: Column | str,
    den: Column | str,
    *,
    num_scale: int = 0,
    den_scale: int = 0,
    times: int = 1,
    scale: int = 2,
) -> Column:
    """``times * num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num_scale`` and ``den_scale`` are the number of decimals the operands carry (2 for
    money, 0 for counts). Both operands become integers, and the rounded quotient is taken
    from the dividend less its remainder, so the result never depends on the precision Spark picks for
    a decimal division. Null when either operand is null or ``den`` is zero.
    """
    n = _unscaled(_col(num), num_scale)
    d = _unscaled(_col(den), den_scale)
    # x = times * (n / 10^ns) / (d / 10^ds); R = round(x * 10^scale) = round(N / D)
    big_n = n * F.lit(times * 10 ** (den_scale + scale))
    big_d = d * F.lit(10**num_scale)
    y = F.abs(big_d) * F.lit(2)
    x = F.abs(big_n) * F.lit(2) + F.abs(big_d)
    quotient = ((x - x % y) / y).cast("decimal(38,0)")
    signed = F.when((big_n < 0) != (big_d < 0), -quotient).otherwise(quotient)
    value = signed.cast("decimal(38,0)") / F.lit(10**scale)
    return F.when(d != 0, value.cast(f"decimal(38,{scale})"))


def safe_fraction(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den`` as a double; null when either is null or ``den`` is zero."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))
