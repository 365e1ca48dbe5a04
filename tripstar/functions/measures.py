"""Exact rounded means from additive totals.

Summaries store `trip_count` and `total_duration`, never means, so that they
can be rolled up and maintained incrementally. A mean is derived on read with
integer arithmetic and rounded half away from zero, which a floating point
`round(total / n, 2)` does not guarantee (201 s over 200 trips must be 1.01).
Totals and counts here are never negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: Column, n: Column, digits: int = 2) -> Column:
    """total / n rounded half away from zero to `digits` decimals, as a double.

    With digits == 0 the result is a whole number as a long.
    """
    total = total.cast("decimal(38,0)")
    n = n.cast("decimal(38,0)")
    scale = 10 ** digits
    # Integer division: a decimal quotient would be rounded before it is cut off.
    q = F.call_function("div", total * (2 * scale) + n, n * 2).cast("long")
    if digits == 0:
        return q
    return q.cast("double") / scale


def rounded_pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded half away from zero, exact."""
    return rounded_mean(part.cast("decimal(38,0)") * 100, whole, digits)
