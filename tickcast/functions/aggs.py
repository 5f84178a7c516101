"""Aggregate expressions with exact-decimal semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(col: str) -> Column:
    """Mean of a decimal column as a double: exact decimal sum, one final division.

    Spark's own ``avg`` of ``decimal(38,8)`` keeps only 12 decimals, which
    loses digits on prices near 1e-6; summing exactly and dividing once in
    double keeps full double precision.
    Where the exact sum would have too many digits, doubles are summed.
    """
    return F.coalesce(F.try_sum(col).cast("double"),
                      F.sum(F.col(col).cast("double"))) / F.count(col)


def mean_of_sums(sum_col: str, count_col: str) -> Column:
    """Mean from pre-aggregated exact sums and counts (map-side combine).

    Null where one of the sums had too many digits, which leaves it null.
    """
    lost = F.bool_or(F.col(sum_col).isNull() & (F.col(count_col) > 0))
    return F.when(~lost, F.try_sum(sum_col).cast("double") / F.sum(count_col))
