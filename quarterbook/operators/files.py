"""Map scanned files to named columns and build file-level reports.

The input is a scan as described in ``quarterbook.sources.scans``. Binding explodes its blocks into
one row per record but keeps the file entry rows, so a job can compute records and skip reasons in
one pass and then split them with ``get_data_records`` and ``skipped_files``.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.headers import (
    KEY_ROLE,
    field_at,
    position_of,
    find_registry_role_positions,
    standard_name,
)
from quarterbook.functions.periods import parse_period_from_filename
from quarterbook.functions.text import (
    CLAIMS_KEYWORDS,
    contains_all,
    empty_to_null,
    is_true,
    matches_fully,
    missing_to_null,
)
from quarterbook.operators.consolidation import expense_rows
from quarterbook.operators.joins import lookup_join
from quarterbook.schemas import LEDGER_COLUMNS, PERIOD_COLUMNS, REGISTRY_COLUMNS
from quarterbook.sources.scans import (
    BLOCK_RECORDS,
    LEDGER_CSV,
    SKIPPED_WORKBOOK,
    scan_archives,
)
from quarterbook.sources.workspace import with_reliable_size_stats

# Headers required to consolidate a ledger file.
REQUIRED_LEDGER_HEADERS = ("REG_ANS", "VL_SALDO_INICIAL", "VL_SALDO_FINAL")
STANDARD_COLUMNS = (
    "data",
    "registro_ans",
    "codigo_conta",
    "descricao",
    "saldo_inicial",
    "saldo_final",
)
NO_KEYWORDS_REASON = "not about claims expenses"


def get_data_records(bound_scan: DataFrame) -> DataFrame:
    """Return the data records of a bound scan, excluding file entry rows."""
    return bound_scan.filter(~F.col("is_entry")).drop("is_entry", "skip_reason")


def skipped_files(scan: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return the skipped files of a bound or unbound scan, each with its ``reason``."""
    skipped = scan.filter(F.col("is_entry") & F.col("skip_reason").isNotNull())
    return skipped.select(*file_key, F.col("skip_reason").alias("reason"))


def unread_sheets(scan: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return one row per unread ``sheet``. Only the first sheet of each workbook is read."""
    return scan.select(*file_key, F.explode("unread_sheets").alias("sheet"))


def get_accepted_files(scan: DataFrame) -> DataFrame:
    """Return the entry rows of the files that were not skipped."""
    return scan.filter(F.col("is_entry") & F.col("skip_reason").isNull())


def bind_ledger_columns(scan: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Extract the six ledger columns by exact header match and add a per-file ``has_dates`` flag."""
    positions = {
        column: position_of("header", column.upper()) for column in LEDGER_COLUMNS
    }
    missing_headers = _missing_ledger_headers()
    skip_reason = F.when(
        F.size(missing_headers) > 0,
        F.concat(F.lit("lacks "), F.array_join(missing_headers, ", ")),
    )
    scan = _mark_skipped(scan, skip_reason).withColumn(
        "has_dates", positions["data"].isNotNull()
    )
    return _project_by_position(
        scan, [*carried, "has_dates"], positions, missing_to_null
    )


def ledger_from_archives(archives: DataFrame) -> DataFrame:
    """Read all archived ledger files into ledger rows, usable by any job that takes a ledger."""
    scan = scan_archives(archives, LEDGER_CSV, carried=["fetched_at"])
    source_columns = {
        "source_file": F.concat_ws("/", "url", "member"),
        "received_at": F.col("fetched_at"),
    }
    return get_data_records(
        bind_ledger_columns(scan.withColumns(source_columns), list(source_columns))
    )


def consolidate_scan(scan: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Bind a ledger scan to expense columns. The last ``file_key`` column must be the file name."""
    scan_with_period = scan.withColumns(parse_period_from_filename(file_key[-1]))
    bound_scan = bind_ledger_columns(scan_with_period, [*file_key, *PERIOD_COLUMNS])
    return expense_rows(bound_scan, [*file_key, "is_entry", "skip_reason"])


def bind_standard_columns(scan: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Extract ``STANDARD_COLUMNS`` by normalized header, skipping files with duplicate names.

    Blank headers in workbooks (files with a null separator) do not count as duplicates.
    """
    headers = F.col("header")
    scan = scan.withColumn("header", F.transform(headers, standard_name))
    column_names = F.when(F.isnull("separator"), F.array_remove(headers, "")).otherwise(
        headers
    )
    skip_reason = F.when(
        F.size(F.array_distinct(column_names)) < F.size(column_names),
        "header collision",
    )
    positions = {column: position_of(headers, column) for column in STANDARD_COLUMNS}
    return _project_by_position(
        _mark_skipped(scan, skip_reason), carried, positions, missing_to_null
    )


def bind_workbook_columns(scan: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Extract the six ledger columns from workbooks by exact header, else by normalized header."""
    normalized_headers = F.transform("header", standard_name)
    positions = {
        column: F.coalesce(
            position_of("header", column.upper()),
            position_of(normalized_headers, standard_column),
        )
        for column, standard_column in zip(LEDGER_COLUMNS, STANDARD_COLUMNS)
    }
    required_positions = (
        positions[header.lower()] for header in REQUIRED_LEDGER_HEADERS
    )
    has_required_columns = reduce(and_, map(F.isnotnull, required_positions))
    scan = _mark_skipped(
        scan, F.when(~has_required_columns, "lacks the operator or a balance")
    )
    scan = scan.withColumn("has_dates", positions["data"].isNotNull())
    return _project_by_position(
        scan, [*carried, "has_dates"], positions, missing_to_null
    )


def bind_registry_by_position(scan: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Extract the twenty registry columns by position, ignoring header names."""
    positions = {
        column: F.lit(position)
        for position, column in enumerate(REGISTRY_COLUMNS, start=1)
    }
    return _project_by_position(scan, file_key, positions, empty_to_null)


def bind_registry_by_role(scan: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Extract one column per registry role. Entry rows list matched headers in ``role_headers``."""
    positions = find_registry_role_positions("header")
    role_headers = F.struct(
        *(
            field_at("header", position).alias(role)
            for role, position in positions.items()
        )
    )
    scan = _mark_skipped(scan, F.when(positions[KEY_ROLE].isNull(), "no key column"))
    scan = scan.withColumn("role_headers", F.when(F.col("is_entry"), role_headers))
    return _project_by_position(
        scan, [*file_key, "role_headers"], positions, empty_to_null
    )


def find_keyword_columns(
    scan: DataFrame, file_key: Sequence[str], keywords: Sequence[str] = CLAIMS_KEYWORDS
) -> DataFrame:
    """Find each readable file's leftmost column whose values together contain all ``keywords``.

    Each block is reduced to a few flags per column before the shuffle.
    """
    column_texts = scan.filter(F.col("skip_reason").isNull()).select(
        *file_key,
        "record_count",
        F.posexplode_outer(_concat_column_values()).alias("index", "text"),
    )
    keyword_matches = (
        F.bool_or(F.col("text").contains(keyword.lower())) for keyword in keywords
    )
    return (
        column_texts.groupBy(*file_key, "record_count", "index")
        .agg(reduce(and_, keyword_matches).alias("qualifies"))
        .groupBy(*file_key, "record_count")
        .agg(F.min(F.when(F.col("qualifies"), F.col("index") + 1)).alias("column_no"))
    )


def filter_single_block_files(scan: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Mark single-block files as skipped if no column contains all ``keywords``.

    Nearly all files fit in one block and can be checked without a shuffle. A rejected file's block
    becomes an additional entry row with the skip reason.
    """
    is_whole_file = F.coalesce(F.array_size("records"), F.lit(0)) == F.col(
        "record_count"
    )
    lowercase_keywords = [keyword.lower() for keyword in keywords]
    has_keywords = F.exists(
        _concat_column_values(), lambda text: contains_all(text, lowercase_keywords)
    )
    flagged = scan.withColumn(
        "refused", is_true(is_whole_file) & ~is_true(has_keywords)
    )
    is_rejected = F.col("refused")
    records = F.col("records")
    updates = {
        "is_entry": F.col("is_entry") | is_rejected,
        "records": F.when(~is_rejected, records),
    }
    return _mark_skipped(
        flagged.withColumns(updates), F.when(is_rejected, NO_KEYWORDS_REASON)
    ).drop("refused")


def filter_multi_block_files(
    scan: DataFrame, file_key: Sequence[str], keywords: Sequence[str]
) -> DataFrame:
    """Apply the keyword filter to multi-block files, the only ones for which it needs a join."""
    is_multi_block = F.col("record_count") > BLOCK_RECORDS
    keyword_columns = find_keyword_columns(
        scan.filter(is_multi_block), file_key, keywords
    ).drop("record_count")
    joined = lookup_join(
        scan.filter(is_multi_block),
        with_reliable_size_stats(keyword_columns, "long-files"),
        file_key,
    )
    joined = _mark_skipped(
        joined, F.when(F.isnull("column_no"), NO_KEYWORDS_REASON)
    ).drop("column_no")
    return scan.filter(~is_true(is_multi_block)).unionByName(joined)


def describe_files(scan: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Report each file as ``ok`` (with its separator and size), ``workbook`` or ``unreadable``."""
    reason = F.col("skip_reason")
    status = F.when(reason.isNull(), "ok").when(reason == SKIPPED_WORKBOOK, "workbook")
    return scan.filter("is_entry").select(
        *file_key,
        status.otherwise("unreadable").alias("status"),
        "separator",
        F.array_size("header").alias("column_count"),
        "record_count",
    )


def describe_headers(scan: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Report each header's normalized name and whether it collides with another in the file."""

    def describe_header(header: Column, index: Column) -> Column:
        new_name = F.col("names")[index]
        matching_names = F.filter("names", lambda name: name == new_name)
        return F.struct(
            (index + 1).alias("column_no"),
            header.alias("header"),
            new_name.alias("new_name"),
            (F.size(matching_names) > 1).alias("collides"),
        )

    accepted_files = get_accepted_files(scan).withColumn(
        "names", F.transform("header", standard_name)
    )
    return accepted_files.select(
        *file_key, F.inline(F.transform("header", describe_header))
    )


def profile_columns(scan: DataFrame) -> DataFrame:
    """Profile the values per raw header, including how many have leading zeros a cast would drop."""
    value = F.col("record")
    return (
        scan.select("header", F.explode("records").alias("record"))
        .select(F.inline(F.arrays_zip("header", "record")))
        .groupBy("header")
        .agg(
            F.count("*").alias("fields"),
            F.count_if(F.isnull(empty_to_null(value))).alias("empty_fields"),
            F.count_if(matches_fully(value, "[0-9]+")).alias("digit_fields"),
            F.count_if(matches_fully(value, "0[0-9]+")).alias("leading_zero_fields"),
            F.max(F.length(F.coalesce(value, F.lit("")))).alias("max_length"),
        )
    )


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Deduplicate archive members by content hash, returning the first location and copy count.

    Content filed under more than one period would be counted in each of them.
    """
    period = F.struct(
        *(
            value.alias(name)
            for name, value in parse_period_from_filename("member").items()
        )
    )
    return (
        members.filter("readable")
        .groupBy("sha256", "size_bytes")
        .agg(
            F.min(F.struct("url", "member")).alias("first"),
            F.count("*").alias("copies"),
            F.count_distinct(period).alias("periods"),
        )
        .select("sha256", "size_bytes", "first.*", "copies", "periods")
    )


def count_layouts_by_period(scan: DataFrame, name_column: str) -> DataFrame:
    """Count files and records per period and layout; ``standard`` layouts can be consolidated."""
    is_standard = (F.col("separator") == "semicolon") & (
        F.size(_missing_ledger_headers()) == 0
    )
    return (
        get_accepted_files(scan)
        .withColumns(
            parse_period_from_filename(name_column) | {"standard": is_standard}
        )
        .groupBy(
            *PERIOD_COLUMNS, "separator", F.array_join("header", ";").alias("header")
        )
        .agg(
            F.count("*").alias("file_count"),
            F.sum("record_count").alias("record_count"),
            F.bool_and("standard").alias("standard"),
        )
    )


def _concat_column_values() -> Column:
    """Concatenate a block's values into one lowercase string per column."""

    def concat_column(_: Column, index: Column) -> Column:
        values = F.transform("records", lambda record: F.get(record, index))
        return F.lower(F.array_join(values, "\n"))

    return F.transform("header", concat_column)


def _missing_ledger_headers() -> Column:
    return F.array_except(F.lit(list(REQUIRED_LEDGER_HEADERS)), "header")


def _mark_skipped(scan: DataFrame, reason: Column) -> DataFrame:
    """Mark files as skipped where ``reason`` is not null. An existing reason takes precedence."""
    return scan.withColumn("skip_reason", F.coalesce("skip_reason", reason))


def _project_by_position(
    scan: DataFrame,
    carried: Sequence[str],
    positions: Mapping[str, Column],
    clean_value: Callable[[Column], Column],
) -> DataFrame:
    """Resolve the column positions once per block, then extract those fields from each record."""
    carried = [*carried, "is_entry", "skip_reason"]
    records = F.when(F.isnull("skip_reason"), F.col("records"))
    return (
        scan.select(
            *carried,
            "records",
            *(position.alias(name) for name, position in positions.items()),
        )
        .withColumn("record", F.explode_outer(records))
        .filter(F.col("is_entry") | F.isnotnull("record"))
        .select(
            *carried,
            *(clean_value(field_at("record", name)).alias(name) for name in positions),
        )
    )
