"""Column expressions for cleaning and validating text fields."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
# Strings that represent null in ledger files.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")
# Strings that represent boolean true in delivered files.
TRUE_VALUES = ("true", "1", "sim")
# Keywords that together identify a claims expense.
CLAIMS_KEYWORDS = ("despesa", "evento", "sinistro")


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def verbatim(name: str) -> Column:
    """Reference a column by quoted name, so dots in file headers are not read as nested fields."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    return as_column(text).rlike(rf"^(?:{pattern})\z")


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null, matching CSV semantics."""
    return F.nullif(text, F.lit(""))


def missing_to_null(text: Column) -> Column:
    """Convert empty strings and the other ``MISSING_MARKERS`` to null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def contains_all(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the text contains every keyword as a substring."""
    return reduce(and_, (text.contains(keyword) for keyword in keywords))


def has_extension(path: ColumnOrName, extension: str) -> Column:
    """Check whether the path ends in a dot and ``extension``, ignoring case."""
    return as_column(path).rlike(rf"(?i)\.{extension}\z")


def normalize_operator_key(text: ColumnOrName) -> Column:
    """Normalize a regulator ID for use as a join key: strip whitespace, and null if empty."""
    return empty_to_null(strip(text))


def is_operator_id(key: ColumnOrName) -> Column:
    """Check whether an already stripped key is a well-formed regulator ID (six ASCII digits)."""
    return is_true(matches_fully(key, "[0-9]{6}"))


def tax_id_digits(text: ColumnOrName) -> Column:
    """Remove punctuation from a tax ID; null unless the result is exactly 14 digits."""
    digits = F.translate(text, " ./-", "")
    return F.when(matches_fully(digits, "[0-9]{14}"), digits)


def normalize_state_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a state code for comparison."""
    return F.upper(F.trim(text))


def parse_flag(text: ColumnOrName) -> Column:
    """Return true for ``TRUE_VALUES``, ignoring case, and false otherwise, including for null."""
    return is_true(F.lower(text).isin(*TRUE_VALUES))


def parse_unsigned_int(text: Column, data_type: str = "int") -> Column:
    """Parse a string of ASCII digits as ``data_type``; null if malformed or on overflow."""
    return F.when(matches_fully(text, "[0-9]+"), text.try_cast(data_type))
