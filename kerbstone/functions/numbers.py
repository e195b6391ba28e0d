"""Rounding and aggregation helpers shared by reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_hundredths(value: Column) -> Column:
    """Round to two decimals by applying half-even rounding to ``value * 100``."""
    return F.rint(value * 100) / 100


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def approximate_percentiles(
    column: str, percents: Sequence[int], alias_template: str
) -> list[Column]:
    """Estimate percentiles from one shared sketch, with a rank error of at most 0.05% per group."""
    estimates = F.percentile_approx(
        column, [percent / 100 for percent in percents], 2000
    )
    return [
        estimates[index].alias(alias_template.format(percent))
        for index, percent in enumerate(percents)
    ]


def exact_slope(y: str, x: str, where: str) -> Column:
    """Return the least-squares slope of two integer columns, or null if ``x`` is constant.

    ``regr_slope`` updates its means in floating point, so its result depends on row order and can
    be nonzero for a flat line. This version uses exact integer arithmetic until the final division.
    """
    n, sum_x, sum_y, sum_xx, sum_xy = (
        f"cast(sum(if({where}, {term}, 0)) AS decimal(19, 0))"
        for term in ("1", x, y, f"bigint({x}) * {x}", f"bigint({x}) * {y}")
    )
    numerator = f"{n} * {sum_xy} - {sum_x} * {sum_y}"
    denominator = f"{n} * {sum_xx} - {sum_x} * {sum_x}"
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def median_of_sorted(values: str) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    lower, upper = (
        f"get({values}, int((size({values}) - {offset}) div 2))" for offset in (1, 0)
    )
    return F.expr(f"({lower} + {upper}) / 2")
