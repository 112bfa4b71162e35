"""Scan many files of unknown schema, standalone or inside ZIP archives, in one Spark stage.

Spark's CSV reader needs one schema for all files and cannot reject a file as a whole. A scan
instead returns, per file,

* one **entry** row (``is_entry``) with its ``separator``, ``header`` and ``record_count``, or with
  a ``skip_reason`` if the file was rejected, and
* **block** rows that repeat these columns and hold a bounded batch of ``records``.

A workbook's entry also lists its ``unread_sheets``: all but the first. Large files are streamed,
so an archive member may be larger than a task's memory.
"""

import io
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, islice
from typing import BinaryIO, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.text import has_extension
from quarterbook.schemas import REGISTRY_COLUMNS
from quarterbook.sources.decoders import (
    ZIP_ERRORS,
    UnreadableFileError,
    parse_delimited_records,
)
from quarterbook.sources.expansion import expand_files
from quarterbook.sources.workbooks import Workbook
from quarterbook.sources.workspace import materialize

# Candidate separators for ledger files, in the order they are tried.
SEPARATORS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}
WORKBOOK_EXTENSIONS = (".xls", ".xlsx")

SKIPPED_WORKBOOK = "workbook"
SINGLE_COLUMN = "single column"
UNREADABLE_ARCHIVE = "unreadable archive"

BLOCK_RECORDS = 2_000
# Files with more records are read a second time instead of being buffered during validation.
MAX_HELD_RECORDS = 100_000
# Archives with a larger uncompressed size are also re-read instead of being buffered.
MAX_HELD_BYTES = 64 * 1024 * 1024
SCAN_SCHEMA = (
    "is_entry boolean, skip_reason string, separator string, header array<string>, "
    "record_count bigint, unread_sheets array<string>, records array<array<string>>"
)

# Key columns that identify a file in each kind of scan. Member names may repeat in an archive.
LOOSE_FILE = ("file_path",)
ARCHIVED_FILE = ("url", "member_no", "member")


@dataclass(frozen=True)
class FileFormat:
    """File filters, parsing options and validation rules for a scan."""

    separators: tuple[str, ...] = ("semicolon",)
    """Separators to try, in order: names from ``SEPARATORS``, or any single characters."""
    extensions: tuple[str, ...] = ()
    """Lowercase file extensions to accept. If empty, all files are accepted."""
    workbooks: Literal["read", "skip", "as_text"] = "as_text"
    """How to handle files with a workbook extension."""
    min_columns: int = 1
    record_width: int | None = None
    """Exact field count of every record. By default, a record is at most as wide as the header."""


LEDGER_CSV = FileFormat(extensions=(".csv",))
ANY_DELIMITED = FileFormat(
    separators=tuple(SEPARATORS), workbooks="skip", min_columns=2
)
ANY_TABLE = FileFormat(separators=tuple(SEPARATORS), workbooks="read", min_columns=2)
WORKBOOK = FileFormat(extensions=WORKBOOK_EXTENSIONS, workbooks="read")
REGISTRY_BY_HEADER = FileFormat()
REGISTRY_BY_POSITION = FileFormat(record_width=len(REGISTRY_COLUMNS))


def scan_files(
    files_df: DataFrame, file_format: FileFormat, entries_only: bool = False
) -> DataFrame:
    """Scan ``(file_path, content)`` rows.

    For files whose extension does not match, only the path is sent to the Python workers.
    """

    def scan_file(path: str, content: bytes) -> Iterator[dict]:
        return _scan_file(
            path, partial(io.BytesIO, content), [file_format], entries_only
        )

    if file_format.extensions:
        extensions = F.lit(list(file_format.extensions))
        is_accepted = F.exists(
            extensions, lambda ext: F.lower("file_path").endswith(ext)
        )
        files_df = files_df.withColumn("content", F.when(is_accepted, F.col("content")))
    return expand_files(files_df.select("file_path", "content"), scan_file, SCAN_SCHEMA)


def scan_archives(
    archives: DataFrame,
    file_format: FileFormat,
    entries_only: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Scan the members of each ``.zip`` archive in ``(url, content)`` rows.

    The ``carried`` columns are passed through. A corrupt archive yields a single entry row with a
    null member.
    """
    return _scan_archives(archives, [file_format], entries_only, carried).drop(
        "formats"
    )


def scan_archives_multi_format(
    archives: DataFrame, *formats: FileFormat
) -> list[DataFrame]:
    """Return one ``scan_archives`` result per format, decoding the archives only once."""
    scan_df = materialize(
        _scan_archives(archives, formats, False, ()), "scanned-members"
    )
    format_filters = (
        F.array_contains("formats", index) for index in range(len(formats))
    )
    return [scan_df.filter(condition).drop("formats") for condition in format_filters]


def expand_archives(archives: DataFrame) -> DataFrame:
    """Extract each ``.zip`` archive into one row per member, with its content, size and SHA-256.

    A corrupt archive yields a single row with ``readable`` set to false.
    """

    def extract_members(_: str, content: bytes | None) -> Iterator[dict]:
        members = _list_verified_members(content)
        if members is None:
            yield {"readable": False}
        for name, open_member in members or ():
            data = open_member().read()
            yield {
                "member": name,
                "readable": True,
                "size_bytes": len(data),
                "content": data,
            }

    schema = "member string, readable boolean, size_bytes bigint, content binary"
    members_df = expand_files(_filter_zip_files(archives), extract_members, schema)
    return members_df.withColumn("sha256", F.sha2("content", 256))


def check_archives(archives: DataFrame) -> DataFrame:
    """Flag each ``.zip`` archive as ``readable`` if it is complete and all members are intact."""

    def check_integrity(_: str, content: bytes | None) -> Iterator[dict]:
        yield {"readable": _list_verified_members(content) is not None}

    return expand_files(
        _filter_zip_files(archives), check_integrity, "readable boolean"
    )


def _scan_archives(
    archives: DataFrame,
    formats: Sequence[FileFormat],
    entries_only: bool,
    carried: Sequence[str],
) -> DataFrame:
    format_indices = list(range(len(formats)))

    def scan_archive(_: str, content: bytes | None) -> Iterator[dict]:
        members = _list_verified_members(content)
        if members is None:
            yield {
                "is_entry": True,
                "skip_reason": UNREADABLE_ARCHIVE,
                "formats": format_indices,
            }
        for member_no, (name, open_member) in enumerate(members or (), start=1):
            for row in _scan_file(name, open_member, formats, entries_only):
                yield {"member_no": member_no, "member": name} | row

    schema = f"member_no int, member string, formats array<int>, {SCAN_SCHEMA}"
    return expand_files(_filter_zip_files(archives, *carried), scan_archive, schema)


def _filter_zip_files(archives: DataFrame, *carried: str) -> DataFrame:
    return archives.filter(has_extension("url", "zip")).select(
        "url", *carried, "content"
    )


def _list_verified_members(
    content: bytes | None,
) -> list[tuple[str, Callable[[], BinaryIO]]] | None:
    """Return ``(name, opener)`` per member, or None if the archive or any checksum is invalid."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        # An archive truncated after an uncompressed nested ZIP would be misread as the nested one.
        if content.startswith(b"PK\3\4") and all(
            m.header_offset for m in archive.infolist()
        ):
            return None
        members = [member for member in archive.infolist() if not member.is_dir()]
        if sum(member.file_size for member in members) <= MAX_HELD_BYTES:
            return [(m.filename, partial(io.BytesIO, archive.read(m))) for m in members]
        for member in members:
            with archive.open(member) as stream:
                while stream.read(1024 * 1024):
                    pass
    except ZIP_ERRORS:
        return None
    return [(member.filename, partial(archive.open, member)) for member in members]


def _scan_file(
    name: str,
    open_file: Callable[[], BinaryIO],
    formats: Sequence[FileFormat],
    entries_only: bool,
) -> Iterator[dict]:
    """Yield one file's entry and block rows. Formats with the same read options share rows."""
    tables, formats_by_options = {}, defaultdict(list)
    for index, file_format in enumerate(formats):
        try:
            formats_by_options[
                _resolve_read_options(name, open_file, file_format, tables)
            ].append(index)
        except UnreadableFileError as error:
            skipped_entry = {
                "is_entry": True,
                "skip_reason": error.args[0],
                "formats": [index],
            }
            yield skipped_entry | {"unread_sheets": error.args[1:]}
    for read_options, format_indices in formats_by_options.items():
        metadata, blocks = tables[read_options]
        metadata = metadata | {"formats": format_indices}
        yield metadata | {"is_entry": True}
        metadata |= {"is_entry": False, "unread_sheets": None}
        for block in () if entries_only else blocks:
            size_bytes = sum(map(len, chain.from_iterable(block))) + 8 * sum(
                map(len, block)
            )
            yield metadata | {"records": block, "size_bytes": size_bytes}


def _resolve_read_options(
    name: str, open_file: Callable[[], BinaryIO], file_format: FileFormat, tables: dict
) -> tuple:
    """Return the first read options that parse the whole file.

    Parsed results are cached in ``tables``, keyed by their read options.
    """
    if file_format.extensions and not name.lower().endswith(file_format.extensions):
        raise UnreadableFileError(
            f"name does not end in {' or '.join(file_format.extensions)}"
        )
    if file_format.workbooks == "skip" and name.endswith(WORKBOOK_EXTENSIONS):
        raise UnreadableFileError(SKIPPED_WORKBOOK)
    if file_format.workbooks == "read" and name.lower().endswith(WORKBOOK_EXTENSIONS):
        tables[None, file_format] = _read_workbook(
            Workbook(open_file().read()), file_format
        )
        return None, file_format

    skip_reason = SINGLE_COLUMN
    for separator in file_format.separators:
        read_options = separator, file_format.record_width
        try:
            if read_options not in tables:
                read_records = partial(
                    _read_delimited, open_file, SEPARATORS.get(separator, separator)
                )
                metadata, blocks = _read_table(read_records, file_format)
                tables[read_options] = metadata | {"separator": separator}, blocks
            if len(tables[read_options][0]["header"]) >= file_format.min_columns:
                return read_options
        except UnreadableFileError as error:
            # A wrong separator yields a single column, so any other error is more informative.
            skip_reason = str(error) if skip_reason == SINGLE_COLUMN else skip_reason
    raise UnreadableFileError(skip_reason)


def _read_delimited(
    open_file: Callable[[], BinaryIO], separator: str
) -> Iterator[list[str]]:
    return parse_delimited_records(open_file(), separator)


def _read_workbook(
    workbook: Workbook, file_format: FileFormat
) -> tuple[dict, Iterable[tuple]]:
    """Read the first sheet. On failure, the error args are the reason, then the unread sheets."""
    try:
        metadata, blocks = _read_table(workbook.records, file_format, ragged=True)
    except UnreadableFileError as error:
        raise UnreadableFileError(str(error), *workbook.unread_sheets) from error
    return metadata | {"unread_sheets": workbook.unread_sheets}, blocks


def _read_table(
    read_records: Callable[[], Iterator[list[str]]],
    file_format: FileFormat,
    ragged: bool = False,
) -> tuple[dict, Iterable[tuple]]:
    """Validate a whole file, then return its metadata and record blocks.

    If ``ragged`` is true, fields beyond the header become unnamed columns.
    """
    records = read_records()
    header = next(records, None)
    if header is None:
        raise UnreadableFileError("empty file")
    if len(header) < file_format.min_columns:
        raise UnreadableFileError(SINGLE_COLUMN)

    record_count, blocks = 0, []
    for block in batched(records, BLOCK_RECORDS):
        widths = set(map(len, block))
        if ragged:
            header += [""] * (max(widths) - len(header))
        if file_format.record_width and widths != {file_format.record_width}:
            raise UnreadableFileError(
                f"record without exactly {file_format.record_width} fields"
            )
        if not file_format.record_width and max(widths) > len(header):
            raise UnreadableFileError("record longer than header")
        record_count += len(block)
        if record_count <= MAX_HELD_RECORDS:
            blocks.append(block)
    if record_count > MAX_HELD_RECORDS:
        blocks = batched(islice(read_records(), 1, None), BLOCK_RECORDS)
    return {"header": header, "record_count": record_count}, blocks
