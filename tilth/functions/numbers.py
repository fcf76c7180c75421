"""Numeric parsing, floating-point comparisons and basic statistics."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    expr,
    least,
    log,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from tilth.functions import ColumnLike, as_column

DECIMALS = 6

# Spark's cast alone would also accept Java number formats such as "1d", "0x1p3" and "NaN".
_NUMBER_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def parse_number(column: str) -> Column:
    """Parse a string column as a double, ignoring outer spaces. Empty strings, decimal commas and words become null."""
    return expr(
        f"IF({column} RLIKE r'{_NUMBER_PATTERN}', try_cast({column} AS double), NULL)"
    )


def round_for_comparison(value: ColumnLike, decimals: int = DECIMALS) -> Column:
    """Round ``value`` so that floating-point summation order does not affect comparisons."""
    return F.round(value, decimals)


def exceeds(value: ColumnLike, threshold: Column | float) -> Column:
    """Return whether the rounded ``value`` exceeds ``threshold``. Rounding is slow, so a cheap check runs first."""
    value = as_column(value)
    return (value + 10.0**-DECIMALS > threshold) & (
        round_for_comparison(value) > threshold
    )


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def ratio_if_positive(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator)


def min_max_index(
    value: ColumnLike, minimum: ColumnLike, maximum: ColumnLike
) -> Column:
    """Min-max scale ``value`` so that ``minimum`` maps to 0 and ``maximum`` to 1. Equal bounds both map to 0."""
    value, minimum, maximum = map(as_column, (value, minimum, maximum))
    value_range = when(
        round_for_comparison(maximum) != round_for_comparison(minimum),
        maximum - minimum,
    ).otherwise(1.0)
    return (value - minimum) / value_range


def coefficient_of_variation(stddev: ColumnLike, mean: ColumnLike) -> Column:
    """Return the coefficient of variation if the mean is positive, otherwise 0."""
    return when(
        round_for_comparison(mean) > 0, as_column(stddev) / as_column(mean)
    ).otherwise(0.0)


def has_variation(value: ColumnLike) -> Column:
    """Return whether a group has more than one distinct value after rounding."""
    return round_for_comparison(F.max(value)) != round_for_comparison(F.min(value))


def correlation(x: ColumnLike, y: ColumnLike) -> Column:
    """Return a group's Pearson correlation, or null for a constant column, where ``corr`` would raise."""
    return try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))


def sum_columns(columns) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(lambda acc, column: acc + column, columns)


# Numerator and denominator coefficients for the normal quantile, highest power first, from Wichura (1988),
# "Algorithm AS 241". Accurate to about 1e-16 for probabilities between 1e-11 and 1 - 1e-11.
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)


def normal_quantile(probability: ColumnLike) -> Column:
    """Return the standard normal quantile (inverse CDF) for the given probability."""
    probability = as_column(probability)
    offset = probability - 0.5
    central_quantile = offset * _evaluate_rational(
        0.180625 - offset * offset, *_CENTRAL_COEFFICIENTS
    )
    tail_arg = sqrt(-log(least(probability, 1 - probability)))
    tail_quantile = signum(offset) * _evaluate_rational(
        tail_arg - 1.6, *_TAIL_COEFFICIENTS
    )
    return when(F.abs(offset) <= 0.425, central_quantile).otherwise(tail_quantile)


def _evaluate_rational(x: Column, numerator, denominator) -> Column:
    def evaluate_polynomial(coefficients):
        return reduce(lambda acc, coefficient: acc * x + coefficient, coefficients)

    return evaluate_polynomial(numerator) / evaluate_polynomial(denominator)
