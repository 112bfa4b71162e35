"""Parse a single file into raw records. Field values are interpreted later, in Spark."""

import csv
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

# Exceptions the standard library raises for a corrupt, encrypted or unsupported ZIP.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# A bare CR is data, but the csv module treats it as a record terminator. It is replaced during
# parsing with a surrogate code point, which cannot occur in valid UTF-8.
_BARE_CR_PATTERN = re.compile(r"\r(?!\n)")
_CR_PLACEHOLDER = chr(0xD800)
_MAX_FIELD_CHARACTERS = 2**31 - 1


class UnreadableFileError(Exception):
    """Raised when a file cannot be parsed as a table. The message is the reason to report."""


def parse_delimited_records(stream: BinaryIO, separator: str) -> Iterator[list[str]]:
    """Yield records from delimited UTF-8 text with double-quoted fields, skipping empty lines."""
    reached_eof = has_placeholders = False

    def read_lines() -> Iterator[str]:
        nonlocal reached_eof, has_placeholders
        for line in io.TextIOWrapper(stream, encoding="utf-8-sig", newline="\n"):
            if line.count("\r") > line.endswith("\r\n"):
                line, has_placeholders = (
                    _BARE_CR_PATTERN.sub(_CR_PLACEHOLDER, line),
                    True,
                )
            yield line
        reached_eof = True

    csv.field_size_limit(_MAX_FIELD_CHARACTERS)
    try:
        for record in csv.reader(read_lines(), delimiter=separator):
            # The reader only hits EOF before yielding a record if a quoted field is unterminated.
            if reached_eof:
                raise UnreadableFileError("ends inside quotes")
            if record:
                yield (
                    [field.replace(_CR_PLACEHOLDER, "\r") for field in record]
                    if has_placeholders
                    else record
                )
    except UnicodeDecodeError as error:
        raise UnreadableFileError("invalid UTF-8") from error
