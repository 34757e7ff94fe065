"""Ratios and means reported as doubles.

Sums stay exact decimals; only the final division is done in double
precision, as ``double(numerator) / double(denominator)``, so the result
does not depend on intermediate decimal scales.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when either is null or the denominator is 0."""
    return F.when(
        denominator != 0, numerator.cast("double") / denominator.cast("double")
    )


def mean(col: Column) -> Column:
    """Aggregate: mean of the non-null values as a double; null when there are none."""
    n = F.count(col)
    return F.when(n > 0, F.sum(col).cast("double") / n.cast("double"))


def growth_pct(current: Column, prior: Column) -> Column:
    """(current - prior) / prior * 100 as a double; null when either is null or prior is 0."""
    return F.when(
        prior != 0, (current - prior).cast("double") / prior.cast("double") * 100.0
    )
