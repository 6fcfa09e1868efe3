"""Column expressions for values, means and changes. None raises on invalid input in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    get,
    lit,
    regexp_replace,
    rint,
    shiftright,
    signum,
    sort_array,
    translate,
    try_divide,
    when,
)

from sheetmart.functions.labels import strip_label
from sheetmart.schema import VALUE_TYPE

# A mean this small relative to its terms is treated as floating-point cancellation error.
CANCELLATION_TOLERANCE = 1e-13
# A percent change comes from a ratio near 100 + |change|, so its error is about 20 ULPs of a
# double of that magnitude. This is that error in hundredths, per unit of the ratio.
_HALF_TOLERANCE = 5e-13
# Above this magnitude, a double can't distinguish a rounding tie from nearby values.
_LARGEST_HALF = 1e8

_MANTISSA = r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def parse_value(cell: Column) -> Column:
    """Parse a cell as a decimal rounded to 12 places; null if non-numeric or of magnitude >= 1e16."""
    # Even try_cast raises or hangs on huge exponents. Such values either become zero or overflow.
    is_castable = cell.rlike(_MANTISSA + r"(?:[eE][+-]?0*[0-9]{1,3})?\s*+\z")
    rounds_to_zero = cell.rlike(_MANTISSA + r"[eE][+-]?[0-9]++\s*+\z") & (
        cell.try_cast("double") == 0
    )
    zero = lit(0).cast(VALUE_TYPE)
    return coalesce(
        when(is_castable, cell.try_cast(VALUE_TYPE)), when(rounds_to_zero, zero)
    )


def parse_brazilian_number(cell: Column) -> Column:
    """Parse a number in Brazilian format, such as ``1.234,5``, ``1 234`` or ``85%``.

    Percentages are not divided by 100. Dots are thousands separators if they precede a decimal
    comma or if there are several; otherwise a single dot is a decimal point.
    """
    text = regexp_replace(strip_label(cell), r"\h?%\z", "")
    grouping_pattern = r"(\h[0-9]{3})+(,[0-9]+)?|(\.[0-9]{3})+(,[0-9]+|\.[0-9]{3})"
    is_grouped = text.rlike(rf"\A[+-]?[0-9]{{1,3}}({grouping_pattern})\z")
    digits = when(is_grouped, regexp_replace(text, r"[.\h]", "")).otherwise(text)
    return parse_value(translate(digits, ",", "."))


def mean_from_total(total: Column, count: Column) -> Column:
    """Compute the mean as a double from an exact decimal total; null if the count is zero."""
    return try_divide(total.cast("double"), count)


def exact_mean(value: Column | str) -> Column:
    """Aggregate non-null decimals to their mean. The exact sum makes it independent of row order."""
    return mean_from_total(F.sum(value), F.count(value))


def mean_of_means(mean: Column | str) -> Column:
    """Aggregate doubles to their mean, returning exactly 0 when they cancel out.

    A residual such as 1e-17 would turn an undefined percent change from zero into a huge one.
    """
    average = avg(mean)
    return when(
        F.abs(average) <= CANCELLATION_TOLERANCE * avg(F.abs(mean)), 0.0
    ).otherwise(average)


def array_median(values: Column) -> Column:
    """Return the median of a short array with no nulls, or null if the array is empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change, or 0 if either input is null or ``previous`` is zero."""
    return coalesce(try_divide((current - previous) * 100, previous) + 0.0, lit(0.0))


def round_half_up(value: Column) -> Column:
    """Round to two decimals, ties away from zero, allowing for floating-point error near ties."""
    magnitude = F.abs(value)
    tolerance = when(
        magnitude < _LARGEST_HALF, (100 + magnitude) * _HALF_TOLERANCE
    ).otherwise(0.0)
    # Adding 0.0 normalizes negative zero.
    return rint(value * 100 + signum(value) * tolerance) / 100 + 0.0


def half_tolerance_sql(value_sql: str) -> str:
    """Return standard SQL for the tie tolerance used by ``round_half_up``, in hundredths."""
    tolerance = f"(100 + ABS({value_sql})) * {_HALF_TOLERANCE:E}"
    return (
        f"CASE WHEN ABS({value_sql}) < {_LARGEST_HALF:E} THEN {tolerance} ELSE 0E0 END"
    )


def mean_in_hundredths(total: Column, count: Column) -> Column:
    """Return the mean in integer hundredths, ties away from zero, with no intermediate rounding."""
    half_hundredths = call_function(
        "div", total, count * lit("0.005").cast("decimal(3,3)")
    )
    return call_function(
        "div", half_hundredths + signum(half_hundredths).cast("long"), lit(2)
    )
