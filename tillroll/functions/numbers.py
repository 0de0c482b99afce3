"""Number parsing and exact rounding.

Ratios in the reports are rounded half up on the exact rational value, not on
a binary double: 23/40 is 0.575 exactly and rounds to 0.58.  ``ratio_half_up``
does this with integer arithmetic on DECIMAL(38,0), so it is exact for any
counts or cent amounts and raises (ANSI mode) instead of overflowing.
"""

from pyspark.sql import functions as F

from tillroll.functions._cols import as_col

WHOLE_NUMBER_PATTERN = r"\A-?[0-9]+(\.0+)?\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

_EXACT = "decimal(38,0)"


def whole_number(c, dtype="bigint"):
    """Text holding a whole number (``1001``, ``-1``, ``1001.0``) to an
    integer type; anything else (``x``, ``1e3``, ``2.5``, empty) is null, and
    so is a value that does not fit ``dtype``."""
    c = as_col(c)
    digits = F.regexp_extract(c, r"^(-?[0-9]+)", 1)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast(dtype))


def decimal_number(c, dtype="decimal(18,4)"):
    """Plain decimal text (``3``, ``2.49``, ``1.130``) to a decimal; null
    otherwise."""
    c = as_col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(dtype))


def to_cents(c):
    """A money amount with at most two decimals as an exact integer number of
    cents."""
    return (as_col(c) * 100).cast(_EXACT)


def ratio_half_up(numerator, denominator, places):
    """``numerator / denominator`` rounded half away from zero to ``places``
    decimals, as a double.  Both inputs must be whole numbers (counts, cents).
    Null when the denominator is 0 or null."""
    n = as_col(numerator).cast(_EXACT)
    d = as_col(denominator).cast(_EXACT)
    scale = 10 ** places
    an, ad = F.abs(n), F.abs(d)
    q = F.call_function("div", an * F.lit(2 * scale).cast(_EXACT) + ad, ad * 2)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def round_half_up_decimal(c, places):
    """Round a decimal half away from zero; Spark's ``round`` on decimals is
    exact HALF_UP."""
    return F.round(as_col(c), places)


def div_half_up(numerator, denominator):
    """Whole-number quotient rounded half away from zero, as DECIMAL(38,0);
    null when the denominator is 0 or null.  Inputs must be whole numbers."""
    n = as_col(numerator).cast(_EXACT)
    d = as_col(denominator).cast(_EXACT)
    an, ad = F.abs(n), F.abs(d)
    q = F.call_function("div", an * 2 + ad, ad * 2).cast(_EXACT)
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -q).otherwise(q))


def count_ratio_half_up(numerator, denominator, places):
    """``ratio_half_up`` for counts, in 64-bit integer arithmetic: exact while
    ``2 * numerator * 10**places`` fits in a long, and an error (ANSI mode)
    rather than a wrong value beyond that."""
    n = as_col(numerator).cast("bigint")
    d = as_col(denominator).cast("bigint")
    scale = 10 ** places
    an, ad = F.abs(n), F.abs(d)
    q = F.call_function("div", an * (2 * scale) + ad, ad * 2)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))
