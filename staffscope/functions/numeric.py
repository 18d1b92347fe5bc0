"""Rounding and safe arithmetic.

Two rounding rules are in use:

* ``round_like_python`` rounds the exact binary value of a double and sends
  true ties to the even digit, as Python's ``round(x, 2)`` does.  Scores are
  rounded this way (4.325 -> 4.33 because the double lies above the tie;
  4.625 -> 4.62 because it is an exact tie).  ``format_number`` formats the
  exact double with half-even rounding, which gives exactly that result.
* ``round_half_up`` rounds half away from zero, as SQL ``numeric`` does.  For
  doubles it first casts to a wide decimal, which also absorbs the summation
  noise of floating aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_like_python(col: Column, places: int = 2) -> Column:
    pattern = "0." + "0" * places if places > 0 else "0"
    exact = F.call_function("format_number", col, F.lit(pattern)).cast("double")
    # Formatting is slow.  Away from ties the scaled value, off by less than 2e-7, has the same nearest integer.
    scale = F.lit(float(10 ** places))
    scaled = col * scale
    clear = (F.abs(scaled) < 1e9) & (F.abs(F.abs(scaled - F.rint(scaled)) - 0.5) > 1e-6)
    return F.when(clear, F.rint(scaled) / scale).otherwise(exact)


def round_half_up(col: Column, places: int) -> Column:
    """Round a double half away from zero and return a double.

    Values too large for the wide decimal have no digits left to round in it, and stay as they are.
    """
    value = col.cast("double")
    return F.when(F.abs(value) < 1e15, F.round(value.try_cast("decimal(28,12)"), places).cast("double")).when(~F.isnan(value), value)


def nan_to_null(col: Column) -> Column:
    return F.nanvl(col, F.lit(None).cast("double"))
