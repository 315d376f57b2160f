"""Exact integer-based rounding, truncated means and formatting.

Reports round ratios half away from zero *on the exact value*. Floating point can land on the
wrong side of a half (29 / 200 * 100 is 14.499... in doubles), and decimal division rounds its
own result at a fixed scale, so both can be off by one for large counts. Instead every ratio is
rounded with integer arithmetic on ``decimal(38,0)`` values:

    round_half_away(n / d, p) = sign(n) * ((2 * |n| * 10**p + d) div (2 * d)) / 10**p

which is exact for any counts Spark can hold. For means of per-group means, each group's mean is cut
to ``MEAN_PLACES`` decimals, again as an integer; the mean over ``k`` groups is then less than
``k`` units too small in sum, and adding those ``k`` before the last division rounds exact halves
away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"

# Decimal places at which a group's mean is cut before the mean over groups is taken.
MEAN_PLACES = 18


def integral_divide(num: Column, den: Column) -> Column:
    """``num div den``: the exact integral quotient, truncated toward zero, as a bigint."""
    return F.call_function("div", num, den)


def truncated_mean(total: Column, count: Column) -> Column:
    """Mean with its fraction dropped, as a bigint; null when ``count`` is 0 or null."""
    return F.when(count > 0, integral_divide(total.cast("long"), count.cast("long")))


def round_ratio_units(num: Column, den: Column, places: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, in units of 10**-places.

    The result is an exact integer (bigint); null when ``den`` is not positive or either side
    is null.
    """
    n = num.cast(EXACT)
    d = den.cast(EXACT)
    magnitude = integral_divide(F.abs(n) * F.lit(2 * 10**places) + d, d * F.lit(2))
    return F.when(d > 0, F.when(n < 0, -magnitude).otherwise(magnitude))


def round_ratio(num: Column, den: Column, places: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double."""
    units = round_ratio_units(num, den, places).cast("double")
    return units if places == 0 else units / F.lit(float(10**places))


def percent_units(part: Column, whole: Column, places: int = 0) -> Column:
    """``100 * part / whole`` rounded half away from zero, in units of 10**-places."""
    return round_ratio_units(part.cast(EXACT) * F.lit(100), whole, places)


def mean_units(total: Column, count: Column) -> Column:
    """``total / count`` cut to ``MEAN_PLACES`` decimals, in units of 10**-MEAN_PLACES.

    The whole part and the fraction are divided apart, so neither outgrows a bigint; null when
    ``count`` is not positive or either side is null.
    """
    n, d, scale = total.cast(EXACT), count.cast(EXACT), F.lit(10**MEAN_PLACES).cast(EXACT)
    whole, fraction = integral_divide(n, d).cast(EXACT), integral_divide((n % d) * scale, d).cast(EXACT)
    return F.when(d > 0, (whole * scale + fraction).cast(EXACT))


def mean_of_means(units_sum: Column, groups: Column, places: int = 0) -> Column:
    """Mean over ``groups`` means whose ``mean_units`` add up to ``units_sum``.

    Rounded half away from zero to ``places`` decimals, as a double; null without groups.
    """
    n, k = units_sum.cast(EXACT), groups.cast(EXACT)
    d, shift = (k * F.lit(10**MEAN_PLACES).cast(EXACT)).cast(EXACT), F.lit(10**places).cast(EXACT)
    magnitude = integral_divide((F.abs(n) * F.lit(2) + k) * shift + d, d * F.lit(2))
    value = F.when(k > 0, F.when(n < 0, -magnitude).otherwise(magnitude)).cast("double")
    return value if places == 0 else value / F.lit(float(10**places))


def format_two_places(units: Column) -> Column:
    """Text of a value held in hundredths, with two decimals and comma grouping (1,234.50)."""
    value = (units.cast(EXACT) / F.lit(100)).cast("decimal(38,2)")
    return F.format_number(value, 2)
