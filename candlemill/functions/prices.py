"""Price validation and arithmetic. Undefined results are always null, never NaN or an error."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.schemas import PRICE_COLUMNS

# Levels within this tolerance count as equal, so floating-point error never triggers a signal.
PRICE_TOLERANCE = 1e-7


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def is_finite(name: str) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.col(name).isNotNull() & (F.abs(name) < math.inf)


def is_complete_bar() -> Column:
    """Check whether a row has a timestamp, a symbol and four finite prices."""
    return (
        F.col("s").isNotNull()
        & F.col("sym").isNotNull()
        & all_of(map(is_finite, PRICE_COLUMNS))
    )


def is_impossible_bar() -> Column:
    """Check for a non-positive price, or an open or close outside the bar's high-low range."""
    out_of_range = (F.greatest("o", "c") > F.col("h")) | (
        F.least("o", "c") < F.col("l")
    )
    return (F.least(*PRICE_COLUMNS) <= 0) | out_of_range


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(name), F.col(name))


def nan_to_null(name: str) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(name), F.col(name))


def round3(value: Column) -> Column:
    """Round half to even to 3 decimals using the binary value; `bround` uses decimal digits."""
    return F.rint(value * 1000) / 1000


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return F.try_divide(part, total) * 100


def simple_return(start_price: Column, end_price: Column) -> Column:
    """Return the relative change between two prices, or null unless both are positive."""
    return F.when(
        (start_price > 0) & (end_price > 0), F.try_divide(end_price, start_price) - 1
    )


def exceeds(value: Column, threshold: Column) -> Column:
    """Check whether `value` exceeds `threshold` by more than `PRICE_TOLERANCE`."""
    return value - threshold > PRICE_TOLERANCE


def array_median(values: Column) -> Column:
    """Return the median of a non-empty array, averaging the middle two for an even length."""
    sorted_values = F.sort_array(values)
    length = F.size(values)
    lower_index = F.shiftright(length - 1, 1)
    upper_index = F.shiftright(length, 1)
    return (F.get(sorted_values, lower_index) + F.get(sorted_values, upper_index)) / 2
