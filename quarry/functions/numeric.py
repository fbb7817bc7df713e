"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Fractional division; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL (an aggregate).

    Written with the regression sums so that a zero variance gives NULL instead of a
    division error under ANSI mode.
    """
    x, y = x.cast("double"), y.cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Mean of ``value`` where each row counts ``weight`` times (an aggregate); NULL values don't count."""
    return F.try_divide(F.sum(value.cast("double") * weight), F.sum(F.when(value.isNotNull(), weight)).cast("double"))


def weighted_pearson(x: Column, y: Column, weight: Column) -> Column:
    """``pearson`` where each row counts ``weight`` times. Values far from 0 should be shifted near it first."""
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    rows = F.sum(F.when(both, weight)).cast("double")

    def spread(a: Column, b: Column) -> Column:
        return F.sum(a * b * weight) - F.try_divide(F.sum(a * weight) * F.sum(b * weight), rows)

    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varied, F.try_divide(spread(x, y), F.sqrt(spread(x, x)) * F.sqrt(spread(y, y))))


def share_pct(part: Column, whole: Column, places: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return F.round(F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double")), places)
