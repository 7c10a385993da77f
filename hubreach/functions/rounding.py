"""Rounding rules shared by the summary and the hub analyses.

Every rounding in the outputs is to nearest with exact halves going to the
even neighbour (22.5 gives 22, 23.5 gives 24).  ``rint`` implements exactly
that on doubles; a prior ``round(x, 9)`` removes the last-bit noise that
summation order leaves on averages, so values that are mathematically an
exact half are treated as one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even(x: Column | str, decimals: int = 0) -> Column:
    """Round to ``decimals`` places, exact halves to even; null stays null."""
    v = F.round(_col(x).cast("double"), 9)
    if decimals == 0:
        return F.rint(v)
    scale = float(10**decimals)
    return F.rint(F.round(v * scale, 9)) / scale


def whole_minutes(x: Column | str) -> Column:
    """Minutes rounded half-to-even and raised to at least 1, as an integer."""
    r = half_even(x)
    return F.when(r.isNotNull(), F.greatest(r, F.lit(1.0))).cast("int")


def clip_negative(x: Column | str) -> Column:
    """Negative values become 0; null stays null."""
    c = _col(x)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def travel_hundredths(seconds: Column | str) -> Column:
    """Non-negative seconds as minutes in whole hundredths, rounded to nearest.

    ``round(secs / 60, 2) * 100`` without floating point: ``(10 * secs + 3)
    div 6``.  ``10 * secs / 6`` never ends in an exact half, so there is no tie.
    """
    s = F.greatest(_col(seconds).cast("bigint"), F.lit(0).cast("bigint"))
    return F.floor((s * 10 + 3) / 6).cast("bigint")
