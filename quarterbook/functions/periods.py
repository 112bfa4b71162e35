"""Column expressions for years, quarters and dates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions.text import (
    ColumnOrName,
    as_column,
    empty_to_null,
    is_true,
    matches_fully,
)

# File name tokens are delimited by '-', '.' and '_'. The greedy prefix selects the rightmost
# matching token.
_LAST_TOKEN_PREFIX = r"(?is)^(?:.*[-._])?"
# 2024 or 1t2024
YEAR_PATTERN = _LAST_TOKEN_PREFIX + r"(?:[0-9]t)?([0-9]{4})(?:[-._]|\z)"
# 1t, 1t2024 or 01_trimestre
QUARTER_PATTERN = _LAST_TOKEN_PREFIX + r"([0-9](?=t)|[0-9]+(?=[-._]trimestre))"

ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DAY_FIRST_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"

SECONDS_PER_DAY = 86_400


def file_name(path: ColumnOrName) -> Column:
    """Return the base name of a path."""
    return F.substring_index(path, "/", -1)


def parse_period_from_filename(
    path: ColumnOrName, fallback_year: str | None = None
) -> dict[str, Column]:
    """Parse the ``ano`` and ``trimestre`` columns from a file name.

    Directories and case are ignored. Missing parts are null, except that the year defaults to the
    ``fallback_year`` column if one is given. The quarter is not validated to be between 1 and 4.
    """
    name = F.regexp_replace(file_name(path), r"(?i)\.zip", "")
    year, quarter = (
        empty_to_null(F.regexp_extract(name, pattern, 1)).try_cast("int")
        for pattern in (YEAR_PATTERN, QUARTER_PATTERN)
    )
    return {
        "ano": F.coalesce(year, fallback_year) if fallback_year else year,
        "trimestre": quarter,
    }


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD`` or ``DD/MM/YYYY``; null for other formats and invalid dates."""
    text = as_column(text)
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return (
        F.when(matches_fully(text, ISO_DATE_PATTERN), text)
        .when(matches_fully(text, DAY_FIRST_DATE_PATTERN), iso_text)
        .try_cast("date")
    )


def is_outside_period(date_col: ColumnOrName) -> Column:
    """Check whether the date is outside the row's (``ano``, ``trimestre``); true if any is null."""
    return ~is_true(
        (F.year(date_col) == F.col("ano")) & (F.quarter(date_col) == F.col("trimestre"))
    )


def has_period() -> Column:
    """Check whether the row has both a year and a quarter."""
    return F.col("ano").isNotNull() & F.col("trimestre").isNotNull()


def has_valid_period() -> Column:
    """Check whether the row has a year and a quarter from 1 to 4. Never null."""
    return F.col("ano").isNotNull() & is_true(F.col("trimestre").isin(1, 2, 3, 4))


def in_periods(periods: Iterable[Sequence[int | None]]) -> Column:
    """Check whether (``ano``, ``trimestre``) is in a short list, using null-safe equality."""
    return F.array("ano", "trimestre").isin([F.lit(list(period)) for period in periods])


def period_index() -> Column:
    """Return the row's period as a quarter index, so that consecutive periods differ by one."""
    return F.col("ano").cast("int") * 4 + F.col("trimestre") - 1


def year_of_index(index: Column) -> Column:
    """Return the year of a ``period_index``."""
    return F.floor(index / 4).cast("int")


def quarter_of_index(index: Column) -> Column:
    """Return the quarter (1 to 4) of a ``period_index``."""
    return F.pmod(index, F.lit(4)) + 1


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
