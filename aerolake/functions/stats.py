"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_value(c: Column | str = "value") -> Column:
    """Plain arithmetic mean of the non-null values, null for an empty group.

    Readings carry at most six decimals, so the sum is taken exactly in
    DECIMAL(18, 6) and divided once: the result does not depend on how the
    rows were partitioned or in which order partial sums were merged.  A
    group with a value that the decimal can't hold unchanged uses ``avg`` instead.
    """
    v = F.col(c) if isinstance(c, str) else c
    d = v.try_cast("decimal(18,6)")
    exact = F.sum(d).cast("double") / F.nullif(F.count(v), F.lit(0))
    return F.when(F.bool_and(v.isNull() | v.eqNullSafe(d.cast("double"))), exact).otherwise(F.avg(v))


def mean_parts(c: str = "value") -> list[Column]:
    """Aggregates of a group from which :func:`mean_of_parts` gives the mean of several groups."""
    v, d = F.col(c), F.col(c).try_cast("decimal(18,6)")
    return [
        F.count(v).alias("n_values"),
        F.sum(d).alias("exact_sum"),
        F.sum(v).alias("plain_sum"),
        F.bool_and(v.isNull() | v.eqNullSafe(d.cast("double"))).alias("is_exact"),
    ]


def mean_of_parts() -> Column:
    """What :func:`mean_value` would give over all rows of the groups that :func:`mean_parts` summed."""
    n = F.nullif(F.sum("n_values"), F.lit(0))
    return F.when(F.bool_and("is_exact"), F.sum("exact_sum").cast("double") / n).otherwise(F.sum("plain_sum") / n)


def correlation(x: str, y: str) -> Column:
    """Pearson correlation over a group, null for under three rows or if all values of one side are equal.

    ``corr`` fails on such groups in ANSI mode, even inside a condition that leaves them out.
    """
    varied = (F.count(F.lit(1)) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varied, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))
