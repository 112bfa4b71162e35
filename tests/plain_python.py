"""Naive plain-Python reference implementation of the file parsing rules, for checking the Spark jobs."""

import io
import re
import zipfile
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

import numpy as np
import pyarrow.parquet as pq

LEDGER_HEADERS = (
    "DATA REG_ANS CD_CONTA_CONTABIL DESCRICAO VL_SALDO_INICIAL VL_SALDO_FINAL".split()
)
STANDARD_NAMES = (
    "data registro_ans codigo_conta descricao saldo_inicial saldo_final".split()
)


def read_stored_files(data_dir: str, table: str) -> list[tuple[str, bytes]]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [(row.get("file_path", row.get("url")), row["content"]) for row in rows]


def read_zip_members(content: bytes | None) -> list[tuple[str, bytes]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return [
            (m.filename, archive.read(m))
            for m in archive.infolist()
            if m.filename[-1] != "/"
        ]
    except zipfile.BadZipFile:
        return None


def read_archived_files(data_dir: str) -> list[tuple[str, str, bytes]]:
    return [
        (url, *member)
        for url, content in read_stored_files(data_dir, "filing_archives")
        if url.lower().endswith(".zip")
        for member in read_zip_members(content) or []
    ]


def split_records(content: bytes, separator: str) -> list[list[str]] | None:
    """Character by character. None for invalid UTF-8 and for a quote that is never closed."""
    try:
        text = content.decode().removeprefix("\N{BYTE ORDER MARK}")
    except UnicodeDecodeError:
        return None
    records, record, state = [], [""], "line start"
    for character in re.findall(r"(?s)\r\n|.", text) + ["\n"]:
        if state == "quoted" and character != '"':
            record[-1] += character
        elif character == '"' and state != "plain":
            record[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif character == separator:
            record, state = [*record, ""], "field start"
        elif character in ("\n", "\r\n"):
            records += [] if state == "line start" else [record]
            record, state = [""], "line start"
        else:
            record[-1] += character
            state = "plain"
    return None if state == "quoted" else records


def read_table(
    content: bytes, separator: str
) -> tuple[list[str], list[list[str]]] | None:
    header, *records = split_records(content, separator) or [None]
    if header is None or any(len(record) > len(header) for record in records):
        return None
    return header, [record + [""] * (len(header) - len(record)) for record in records]


def detect_format(
    file_name: str, content: bytes
) -> tuple[str, list[str], list[list[str]]] | None:
    if not file_name.endswith((".xls", ".xlsx")):
        for separator_name, separator in zip(
            ("comma", "semicolon", "tab", "pipe"), ",;\t|"
        ):
            table = read_table(content, separator)
            if table and len(table[0]) > 1:
                return separator_name, *table
    return None


def read_workbook(
    file_name: str, content: bytes
) -> tuple[list[str], list[list[str]]] | None:
    """Read the first worksheet. Assumes styles 1 and 2 are the date formats, as in the test data."""
    parts = {
        part: data.decode(errors="ignore")
        for part, data in read_zip_members(content) or []
    }
    if (
        not file_name.lower().endswith((".xls", ".xlsx"))
        or "xl/workbook.xml" not in parts
    ):
        return None
    workbook_xml, sheet_file = parts["xl/workbook.xml"], "sheet1.xml"
    for first_sheet_id in re.findall(r'r:id="(\w+)"', workbook_xml)[:1]:
        relationships = ElementTree.XML(parts["xl/_rels/workbook.xml.rels"])
        sheet_file = (
            relationships.find(f"*[@Id='{first_sheet_id}']")
            .get("Target")
            .split("/")[-1]
        )
    shared_strings = ElementTree.XML(parts.get("xl/sharedStrings.xml", "<none/>"))

    def read_cell(cell) -> str:
        value = cell.findtext("{*}v") or "".join(cell.itertext())
        if cell.get("t") == "s":
            return "".join(shared_strings[int(value)].itertext())
        if cell.get("t") or not value:
            return "" if cell.get("t") == "e" else value
        if cell.get("s") in ("1", "2"):
            return str(
                date.fromordinal(
                    int(value) + 693_594 + 1462 * ('date1904="1"' in workbook_xml)
                )
            )
        return np.format_float_positional(float(value), trim="-")

    rows = [
        {
            ord(cell.get("r", chr(65 + index))[0]) - 65: read_cell(cell)
            for index, cell in enumerate(row)
        }
        for row in ElementTree.XML(parts[f"xl/worksheets/{sheet_file}"]).iterfind(
            ".//{*}row"
        )
    ]
    num_columns = 1 + max(index for row in rows for index in row if row[index])
    header, *rows = [
        [row.get(index, "") for index in range(num_columns)]
        for row in rows
        if any(row.values())
    ]
    return header, rows


def period(path: str) -> tuple[int | None, int | None]:
    file_name = path.split("/")[-1].lower().replace(".zip", "")
    years = re.findall(r"(?<![^-._])(?:[0-9]t)?([0-9]{4})(?![^-._])", file_name)
    quarters = re.findall(
        r"(?<![^-._])([0-9](?=t)|[0-9]+(?=[-._]trimestre))", file_name
    )
    year, quarter = (
        int(matches[-1]) if matches else None for matches in (years, quarters)
    )
    return year, quarter if quarter is None or quarter < 2**31 else None


def normalize_header(header: str) -> str:
    name = header.strip().lower()
    required_keywords = {
        "data": [] if name[:2] == "dt" else ["data"],
        "codigo_conta": ["conta"],
        "descricao": ["desc"],
        "registro_ans": ["reg", "ans"],
        "saldo_inicial": ["saldo", "inicial"],
        "saldo_final": ["saldo", "final"],
    }
    return next(
        (
            standard_name
            for standard_name, keywords in required_keywords.items()
            if all(kw in name for kw in keywords)
        ),
        header,
    )


def find_claims_column(records: list[list[str]]) -> int | None:
    keywords = ("despesa", "evento", "sinistro")
    for column_number, fields in enumerate(zip(*records), start=1):
        if all(
            any(keyword in field.lower() for field in fields) for keyword in keywords
        ):
            return column_number
    return None


def select_columns(
    header: list[str], records: list[list[str]], names: list[str]
) -> list[tuple]:
    null_values = {"", "NA", "N/A", "NaN", "NULL", "null"}
    selected = [
        [r[header.index(name)] if name in header else "" for name in names]
        for r in records
    ]
    return [
        tuple(None if field in null_values else field for field in record)
        for record in selected
    ]


def standardize_records(header: list[str], records: list[list[str]]) -> list[tuple]:
    names = [normalize_header(field) for field in header]
    return (
        select_columns(names, records, STANDARD_NAMES)
        if len(set(names)) == len(names)
        else []
    )


def read_valid_ledger(
    file_name: str, content: bytes
) -> tuple[list[str], list[list[str]]] | None:
    table = read_table(content, ";") if file_name.lower().endswith(".csv") else None
    has_required_columns = table and {
        "REG_ANS",
        "VL_SALDO_INICIAL",
        "VL_SALDO_FINAL",
    } <= set(table[0])
    return table if has_required_columns else None


def read_ledger_records(file_name: str, content: bytes) -> list[tuple]:
    table = read_valid_ledger(file_name, content)
    return select_columns(*table, LEDGER_HEADERS) if table else []


def expense_rows(file_name: str, content: bytes) -> list[tuple]:
    header, records = read_valid_ledger(file_name, content) or ([], [])
    year, quarter = period(file_name)
    rows = []
    for entry_date, operator_id, _, _, *balances in select_columns(
        header, records, LEDGER_HEADERS
    ):
        opening, closing = map(balance, balances)
        amount = None if None in (opening, closing) else closing - opening
        entry_date = parse_date(entry_date)
        in_period = entry_date is not None and (
            entry_date.year,
            (entry_date.month + 2) // 3,
        ) == (year, quarter)
        is_suspect = ("DATA" in header and not in_period) or (
            amount is not None and amount <= 0
        )
        rows.append((operator_id, None, quarter, year, amount, is_suspect))
    return rows


def balance(text: str | None) -> Decimal | None:
    if not re.fullmatch(r" *-?[0-9]{1,17}([.,][0-9]+)? *", text or ""):
        return None
    return Decimal(text.replace(",", ".")).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def parse_date(text: str | None) -> date | None:
    iso = re.sub(r"^(..)/(..)/(....)\Z", r"\3-\2-\1", (text or "").strip(" "))
    try:
        return (
            date.fromisoformat(iso)
            if re.fullmatch(r"[0-9]{4}(-[0-9]{2}){2}", iso)
            else None
        )
    except ValueError:
        return None
