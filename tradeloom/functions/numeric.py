"""Exact decimal arithmetic and rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Narrow operand types whose product Spark keeps at full scale: decimal(18,8) x
# decimal(19,8) is decimal(38,16).  Wider operands would make Spark round the
# product to 6 places, so larger values are multiplied as whole numbers.
_NARROW_LEFT = "decimal(18,8)"
_NARROW_RIGHT = "decimal(19,8)"
_LEFT_BOUND = 10**10
_RIGHT_BOUND = 10**11


def exact_product(left: Column, right: Column, result: str = "decimal(38,16)") -> Column:
    """``left * right`` of numbers with 8 decimal places, exact wherever ``result`` can hold it, else NULL."""
    fits = (F.abs(left) < F.lit(_LEFT_BOUND)) & (F.abs(right) < F.lit(_RIGHT_BOUND))
    exact = left.cast(_NARROW_LEFT) * right.cast(_NARROW_RIGHT)
    return F.when(fits, exact.cast(result)).otherwise(_product_of_steps(left, right).try_cast(result))


def _steps(value: Column) -> Column:
    """The size of a number with 8 decimal places as a whole number of 1e-8."""
    size = F.abs(value)
    whole, one = F.floor(size), F.lit(10**8).cast("decimal(9,0)")
    return F.try_add(F.try_multiply(whole.cast("decimal(28,0)"), one), ((size - whole) * one).cast("decimal(8,0)"))


def _product_of_steps(left: Column, right: Column) -> Column:
    """The exact product as text; NULL if it has more than 38 digits.

    Whole numbers of up to 38 digits multiply exactly.  The last 16 digits are the decimal places.  No decimal
    type of Spark's can take both parts through an addition, so they are put together as text.
    """
    product, places = F.try_multiply(_steps(left), _steps(right)), F.lit(10**16).cast("decimal(17,0)")
    fraction = product % places
    whole = ((product - fraction) / places).cast("decimal(22,0)")
    sign = F.when((left < 0) != (right < 0), "-").otherwise("")
    return F.concat(sign, whole.cast("string"), F.lit("."), F.lpad(fraction.cast("decimal(16,0)").cast("string"), 16, "0"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL for a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _pow2(k: Column) -> Column:
    """2**k as an exact ``decimal(38,0)`` for 0 <= k <= 124."""
    one = F.lit(1).cast("bigint")
    low = F.call_function("shiftleft", one, F.least(k, F.lit(62)).cast("int"))
    high = F.call_function("shiftleft", one, F.greatest(k - 62, F.lit(0)).cast("int"))
    return (low.cast("decimal(38,0)") * high.cast("decimal(38,0)")).cast("decimal(38,0)")


def round_half_even(c: Column, places: int) -> Column:
    """Round a double to ``places`` decimals the way Python's ``round`` does.

    Python rounds the double's exact binary value, ties to even.  Spark's
    ``bround`` rounds the double's shortest decimal text instead, which differs
    only when that text is a tie (…5 in the next place): 0.15 is stored a hair
    below 0.15, so Python gives 0.1 where ``bround`` gives 0.2.  At such ties
    the exact value m * 2**e is compared with the decimal text D / 10**20 in
    exact ``decimal(38,0)`` arithmetic.  Meant for magnitudes from about 1e-6
    to 1e9, as ratios, means and fractions are.
    """
    x = c.cast("double")
    ax = F.abs(x)
    text = ax.cast("decimal(38,20)")
    scaled = text * F.lit(10**places)
    is_tie = (scaled - F.floor(scaled)) == F.lit(0.5)
    exp = F.floor(F.log2(ax)).cast("int") - 52
    mant = (ax * F.pow(F.lit(2.0), -exp)).cast("bigint")
    # m * 10**20 compared with D * 2**-e, with D = text * 10**20.
    e20 = F.lit(str(10**20)).cast("decimal(38,0)")
    left = (mant.cast("decimal(38,0)") * e20).cast("decimal(38,0)")
    right = ((text * e20).cast("decimal(38,0)") * _pow2(-exp)).cast("decimal(38,0)")
    down = F.floor(scaled) / F.lit(10**places)
    up = (F.floor(scaled) + 1) / F.lit(10**places)
    magnitude = (
        F.when(~is_tie | (ax == 0), F.bround(ax, places))
        .when(left > right, up.cast("double"))
        .when(left < right, down.cast("double"))
        .otherwise(F.bround(ax, places))
    )
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x < 0, -magnitude).otherwise(magnitude)
