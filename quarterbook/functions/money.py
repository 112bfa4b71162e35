"""Parsing and cent-precision arithmetic for monetary amounts.

Amounts always use decimal types and round half away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions.text import (
    ColumnOrName,
    as_column,
    is_true,
    matches_fully,
    strip,
)

AMOUNT_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(38,2)"

# Reports treat amounts of this magnitude or greater as filing errors.
OUTLIER_THRESHOLD = 1_000_000_000

BALANCE_PATTERN = r"-?[0-9]{1,17}(?:[.,][0-9]+)?"
PLAIN_AMOUNT_PATTERN = r"-?[0-9]+(?:\.[0-9]*)?"
BRAZILIAN_AMOUNT_PATTERN = (
    r"-?(?:[0-9]+|[1-9][0-9]{0,2}(?:\.[0-9]{3}){1,6})(?:,[0-9]+)?"
)
MANTISSA_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
EXPONENT_PATTERN = r"(?:[eE][+-]?[0-9]+)"


def parse_balance(text: ColumnOrName) -> Column:
    """Parse a ledger balance such as ``1234,56`` or ``-7.5``; null if malformed."""
    trimmed = F.trim(text)
    return F.when(
        matches_fully(trimmed, BALANCE_PATTERN),
        _comma_to_dot(trimmed).cast(AMOUNT_TYPE),
    )


def parse_dot_amount(text: ColumnOrName) -> Column:
    """Parse a dot-decimal number with an optional exponent; null if malformed or on overflow."""
    number = strip(text)
    # The decimal cast would expand an exponent like e-999999999 digit by digit.
    is_near_zero = F.abs(number.try_cast("double")) < 0.001
    scientific = F.when(is_near_zero, "0").otherwise(number)
    return (
        F.when(matches_fully(number, MANTISSA_PATTERN), number)
        .when(matches_fully(number, MANTISSA_PATTERN + EXPONENT_PATTERN), scientific)
        .try_cast(AMOUNT_TYPE)
    )


def is_positive_number(text: ColumnOrName) -> Column:
    """Check whether the text is a positive dot-decimal number, however small. Never null."""
    has_nonzero_digit = r"(?=\+?[0.]*[1-9])"
    return is_true(
        matches_fully(
            strip(text), f"{has_nonzero_digit}{MANTISSA_PATTERN}{EXPONENT_PATTERN}?"
        )
    )


def from_local_notation(text: ColumnOrName) -> Column:
    """Convert Brazilian ``1.234,56`` to ``1234.56``. Dot-decimal input loses its decimal point."""
    return _comma_to_dot(F.replace(text, F.lit(".")))


def parse_brazilian_amount(text: ColumnOrName) -> Column:
    """Parse Brazilian notation, allowing dots only as thousands separators; null if malformed."""
    trimmed = F.trim(text)
    return F.when(
        matches_fully(trimmed, BRAZILIAN_AMOUNT_PATTERN), from_local_notation(trimmed)
    ).try_cast(AMOUNT_TYPE)


def from_either_notation(text: ColumnOrName) -> Column:
    """Normalize to dot-decimal notation, treating text that contains a comma as Brazilian."""
    text = as_column(text)
    return F.when(text.contains(","), from_local_notation(text)).otherwise(text)


def parse_plain_amount(text: Column, malformed: str | None = None) -> Column:
    """Parse digits with an optional minus sign and decimal point; null on overflow.

    Invalid or null input falls back to the value of ``malformed``.
    """
    return (
        F.when(matches_fully(text, PLAIN_AMOUNT_PATTERN), text)
        .otherwise(malformed)
        .try_cast(AMOUNT_TYPE)
    )


def in_range(amount: ColumnOrName, bound: int = OUTLIER_THRESHOLD) -> Column:
    """Check whether the absolute value of the amount is less than ``bound``.

    Uses two comparisons because they are pushed down to the Parquet scan and ``abs`` is not.
    """
    amount = as_column(amount)
    return (amount > -bound) & (amount < bound)


def zero_if_null(total: ColumnOrName) -> Column:
    """Replace a null total with 0.00."""
    return F.coalesce(total, F.lit(0)).cast(TOTAL_TYPE)


def sum_amounts(amount: ColumnOrName) -> Column:
    """Aggregate the exact sum of the non-null amounts, or 0.00 if there are none."""
    return zero_if_null(F.sum(amount))


def divide_to_cents(dividend: Column, divisor: Column) -> Column:
    """Divide and round to two decimal places without double rounding.

    Spark rounds a high-precision decimal quotient to six places, and rounding that again can be
    off by a cent. Subtracting the remainder first truncates the quotient to three places instead.
    """
    remainder = dividend % (divisor * Decimal("0.001"))
    return ((dividend.cast("decimal(34,2)") - remainder) / divisor).cast(TOTAL_TYPE)


def growth_pct(base: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the unrounded percent change from ``base`` to ``value``; null if ``base`` is zero."""
    base = as_column(base)
    return F.try_divide(
        (as_column(value) - base).cast("double") * 100, base.cast("double")
    )


def array_median(values: Column) -> Column:
    """Return the median of a small array, or null if it is empty. Exact for decimals."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower_idx = F.shiftright(size - 1, 1)
    upper_idx = F.shiftright(size, 1)
    return (
        F.get(sorted_values, lower_idx) + F.get(sorted_values, upper_idx)
    ) * Decimal("0.5")


def _comma_to_dot(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))
