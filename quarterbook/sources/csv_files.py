"""Read and write the CSV files exchanged between stages and with external consumers.

Files are UTF-8, semicolon-delimited and start with a header. An export is a directory of such
files. Readers accept a file or a directory, plain or compressed, or the same dataset as
``*.parquet``. Fields are read as strings, so IDs keep their leading zeros.

Line endings may be LF or CRLF, even within one file, so a trailing CR in a record is never data.
Blank lines are skipped. Quoted fields may contain line breaks, so each file is parsed by a single
task. If the input has no multiline fields, pass ``one_line_records``, which returns the same rows
and lets Spark split large files.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.concurrency import run_concurrently
from quarterbook.functions.text import empty_to_null, verbatim
from quarterbook.partitioning import repartition_for_write, unsorted_writes
from quarterbook.schemas import FILE_HEADERS, string_schema
from quarterbook.sources.filesystem import HadoopFolder

log = logging.getLogger(__name__)

# Multiline and gzip files are not splittable, so keep each file small enough for a single task.
MAX_RECORDS_PER_FILE = 1_000_000

_CORRUPT_RECORD_COLUMN = "_malformed_record"


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    separator: str = ";",
    compress: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``rows`` as CSV, overwriting any previous export. Nulls become empty fields."""
    HadoopFolder(rows.sparkSession, path).require_replaceable()
    rows = repartition_for_write(rows, partition_by)
    writer = rows.write.partitionBy(*partition_by).option(
        "maxRecordsPerFile", MAX_RECORDS_PER_FILE
    )
    with unsorted_writes(rows.sparkSession):
        writer.csv(
            path,
            mode="overwrite",
            sep=separator,
            header=True,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            compression="gzip" if compress else "none",
        )
    log.info("Exported %s", path)


def deliver_csv(rows: DataFrame, path: str, *, compress: bool = False) -> None:
    """Export ``rows`` with the header names that downstream consumers expect."""
    headers = [FILE_HEADERS.get(column, column) for column in rows.columns]
    write_csv(rows.toDF(*headers), path, compress=compress)


def export_with_gzip_copy(rows: DataFrame, path: str) -> None:
    """Export already materialized rows to ``path``, with a gzip copy at ``path`` + ``_gzip``."""
    run_concurrently(
        rows.sparkSession,
        lambda: deliver_csv(rows, path),
        lambda: deliver_csv(rows, f"{path}_gzip", compress=True),
    )


def read_by_header(
    spark: SparkSession, path: str, one_line_records: bool = False
) -> DataFrame:
    """Read a dataset using its header as column names. Fail if headers differ between files."""
    if is_parquet(path):
        return _cast_to_string(spark.read.parquet(path))
    reader = _csv_reader(spark, ";", one_line_records).option("enforceSchema", False)
    return _strip_trailing_cr(
        _read_valid_records(reader, path, reader.csv(path).schema)
    )


def read_by_name(
    spark: SparkSession, path: str, one_line_records: bool = False
) -> DataFrame:
    """Read a dataset and map known headers back to column names, case-insensitively."""
    header_to_column = {
        header.lower(): column for column, header in FILE_HEADERS.items()
    }
    df = read_by_header(spark, path, one_line_records)
    return df.toDF(
        *(header_to_column.get(header.lower(), header) for header in df.columns)
    )


def read_by_position(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    one_line_records: bool = False,
) -> DataFrame:
    """Read ``columns`` by position, ignoring the header. Fail on a field count mismatch."""
    if is_parquet(path):
        return _cast_to_string(spark.read.parquet(path).toDF(*columns))
    # Spark warns about every file whose header differs from the schema.
    expected_headers = [FILE_HEADERS.get(column) for column in columns]
    schema = StructType.fromDDL(
        string_schema(expected_headers if all(expected_headers) else columns)
    )
    df = _read_valid_records(_csv_reader(spark, ";", one_line_records), path, schema)
    return _strip_trailing_cr(df).toDF(*columns)


def read_export(
    spark: SparkSession, path: str, schema: StructType, separator: str = ";"
) -> DataFrame:
    """Read the output of ``write_csv``, restoring its types and any partition columns."""
    return _read_valid_records(
        _csv_reader(spark, separator, False), path, schema
    ).select(schema.names)


def is_parquet(path: str) -> bool:
    """Return whether ``path`` has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def _csv_reader(
    spark: SparkSession, separator: str, one_line_records: bool
) -> DataFrameReader:
    # Without lineSep, the parser would assume that every line has the same ending as the first.
    multiline_options = {} if one_line_records else {"multiLine": True, "lineSep": "\n"}
    return spark.read.options(
        **multiline_options,
        sep=separator,
        header=True,
        escape='"',
        # The default is NUL, which would strip NUL characters from quoted fields.
        charToEscapeQuoteEscaping='"',
        # With column pruning, records with the wrong field count go undetected.
        columnPruning=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )


def _read_valid_records(
    reader: DataFrameReader, path: str, schema: StructType
) -> DataFrame:
    """Read well-formed records. Malformed records are skipped if blank and otherwise fail the job."""
    df = reader.csv(path, StructType([*schema]).add(_CORRUPT_RECORD_COLUMN, "string"))
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    parse_error = F.raise_error(
        F.concat(F.lit(f"Malformed record in {path}: "), corrupt_record)
    )
    # Spark disallows queries on the corrupt record column alone, so reference a data column too.
    has_content = F.concat_ws("", corrupt_record, verbatim(df.columns[0])).rlike(r"\S")
    is_valid = F.when(corrupt_record.isNull(), True).when(has_content, parse_error)
    return df.filter(is_valid).drop(_CORRUPT_RECORD_COLUMN)


def _strip_trailing_cr(df: DataFrame) -> DataFrame:
    """Strip the CR left by CRLF line endings from the last column's values and name."""
    *other_names, last_name = df.columns
    last_col = verbatim(last_name)
    stripped = empty_to_null(F.left(last_col, F.length(last_col) - 1))
    value = F.when(last_col.endswith("\r"), stripped).otherwise(last_col)
    return df.select(
        *map(verbatim, other_names), value.alias(last_name.removesuffix("\r"))
    )


def _cast_to_string(df: DataFrame) -> DataFrame:
    non_string_columns = [
        name for name, data_type in df.dtypes if data_type != "string"
    ]
    return df.withColumns(
        {name: F.col(name).cast("string") for name in non_string_columns}
    )
