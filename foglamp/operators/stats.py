"""Grouped statistics as built-in aggregates: slopes, correlations, least squares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def varies(x: Column) -> Column:
    """True when the non-NULL values of ``x`` in the group take two or more values."""
    return F.min(x) < F.max(x)


def slope_as_written(y: Column, x: Column) -> Column:
    """Slope (E[x]E[y] - E[xy]) / (E[x]^2 - E[x^2]) where E[y] runs over every row.

    E[x], E[x^2] and E[xy] skip rows with NULL x. Written with centred
    moments, ``(covar_pop(x, y') + E[x](E[y'] - E[y])) / var_pop(x)`` with y'
    the y of rows having x, to avoid cancellation. NULL unless x varies.
    """
    y_with_x = F.when(x.isNotNull(), y)
    num = F.covar_pop(x, y_with_x) + F.avg(x) * (F.avg(y_with_x) - F.avg(y))
    return F.when(varies(x), F.try_divide(num, F.var_pop(x)))


def slope_pairwise(y: Column, x: Column) -> Column:
    """Ordinary least-squares slope over rows with both values; NULL unless x varies."""
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x), F.when(both, y)
    return F.when(varies(xx), F.try_divide(F.covar_pop(xx, yy), F.var_pop(xx)))


def correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over rows with both values; NULL for under two rows or a constant side."""
    both = a.isNotNull() & b.isNotNull()
    aa, bb = F.when(both, a), F.when(both, b)
    ok = (F.count(aa) >= 2) & varies(aa) & varies(bb)
    r = F.try_divide(F.covar_pop(aa, bb), F.stddev_pop(aa) * F.stddev_pop(bb))
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
