"""Builders for small test inputs. All names, IDs and amounts are synthetic."""

import gzip
import io
import zipfile
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.schemas import INPUT_TABLES, REGISTRY_COLUMNS

LEDGER_HEADER = (
    "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"
)
EXPENSE_HEADER = "CNPJ;RazaoSocial;Trimestre;Ano;ValorDespesas;Suspeito"
CLAIMS_DESCRIPTION = "Despesas com Eventos / Sinistros"


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(INPUT_TABLES.get(schema, schema), rows)
    )


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    """Apply ``expression`` to each of ``values`` and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        value
        for _, value in sorted(df.select("place", expression(df["value"])).collect())
    ]


def day_timestamp(days: float) -> datetime:
    """Return the UTC timestamp ``days`` days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days)


def make_ledger_row(
    file="1T2024.csv", operator="111111", account="4", amount="1,00", day=0, **overrides
):
    """Build a ledger row with an opening balance of zero."""
    return {
        "source_file": file,
        "received_at": day_timestamp(day),
        "data": "2024-01-01",
        "reg_ans": operator,
        "cd_conta_contabil": account,
        "vl_saldo_inicial": "0",
        "vl_saldo_final": str(amount),
    } | overrides


def make_expense_df(spark, rows) -> DataFrame:
    """Create a typed expense DataFrame from ``(operator, year, quarter, amount)`` tuples."""
    typed_rows = [
        (row_id, operator, None, quarter, year, Decimal(str(amount)), False)
        for row_id, (operator, year, quarter, amount) in enumerate(rows, start=1)
    ]
    return make_df(spark, "expense_history", typed_rows)


def make_registry_csv(*operators: dict) -> str:
    """Build registry CSV text with one record per operator. Omitted fields are left empty."""
    records = [
        [operator.get(column, "") for column in REGISTRY_COLUMNS]
        for operator in operators
    ]
    header = map(str.upper, REGISTRY_COLUMNS)
    return "".join(";".join(record) + "\n" for record in [header, *records])


def listing(*hrefs: str) -> str:
    """Build an HTML directory listing with the given links."""
    return (
        "<html>" + "".join(f'<a href="{href}">{href}</a>' for href in hrefs) + "</html>"
    )


def make_zip(
    *members: tuple[str, str | bytes], compression=zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from ``(name, content)`` members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.NameToInfo.pop(name, None)
            archive.writestr(name, content)
    return buffer.getvalue()


def workbook(*rows: list[str]) -> bytes:
    """Build a minimal XLSX workbook with one sheet of inline strings."""
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    row_cells = (
        "".join(cell_template.format(escape(text)) for text in row) for row in rows
    )
    sheet_data = "".join(f"<row>{cells}</row>" for cells in row_cells)
    return make_zip(
        (
            "xl/workbook.xml",
            '<workbook><sheets><sheet name="a" sheetId="1"/></sheets></workbook>',
        ),
        (
            "xl/worksheets/sheet1.xml",
            f"<worksheet><sheetData>{sheet_data}</sheetData></worksheet>",
        ),
    )


def make_workbook(*rows: list, date1904: bool = False) -> bytes:
    """Build a realistic XLSX workbook with shared strings, styles and a second sheet of notes.

    Each cell is a string, None, or an ``(XML attributes, stored value)`` pair. Style 1 is a
    built-in date format, style 2 a custom date format and style 3 a currency format.
    """
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    shared_strings = list(
        dict.fromkeys(
            [
                CLAIMS_DESCRIPTION,
                *(c for row in rows for c in row if isinstance(c, str)),
            ]
        )
    )

    def render_sheet(*sheet_rows: list) -> str:
        row_cells = (
            "".join(
                f'<c r="{letter}{row_number}" {attributes}><v>{value}</v></c>'
                for letter, cell in zip("ABCDEFGHIJ", row)
                if cell is not None
                for attributes, value in [
                    (
                        ('t="s"', shared_strings.index(cell))
                        if cell in shared_strings
                        else cell
                    )
                ]
            )
            for row_number, row in enumerate(sheet_rows, start=1)
        )
        sheet_data = "".join(f"<row>{cells}</row>" for cells in row_cells)
        return f"<worksheet {main_ns}><sheetData>{sheet_data}</sheetData></worksheet>"

    sheets = (
        '<sheets><sheet name="Saldos" r:id="b"/><sheet name="Notas" r:id="a"/></sheets>'
    )
    properties = f'<workbookPr date1904="{date1904:d}"/>'
    relationship = '<Relationship Id="b" Target="/xl/worksheets/second.xml"/>'
    string_items = "".join(
        f"<si><r><t>{t[:1]}</t></r><r><t>{escape(t[1:])}</t></r></si>"
        for t in shared_strings
    )
    formats = '<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
    formats += '<numFmt numFmtId="165" formatCode="0.00;[Red]&quot;due&quot; 0.00"/>'
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165))
    styles = f"<numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs>"
    return make_zip(
        (
            "xl/workbook.xml",
            f"<workbook {main_ns} {rels_ns}>{properties}{sheets}</workbook>",
        ),
        (
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationship}</Relationships>",
        ),
        ("xl/sharedStrings.xml", f"<sst {main_ns}>{string_items}</sst>"),
        ("xl/styles.xml", f"<styleSheet {main_ns}>{styles}</styleSheet>"),
        (
            "xl/worksheets/sheet1.xml",
            render_sheet([CLAIMS_DESCRIPTION], [CLAIMS_DESCRIPTION]),
        ),
        ("xl/worksheets/second.xml", render_sheet(*rows)),
    )


def write_text(path: Path, *lines: str) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def read_exported_lines(export_dir: str) -> tuple[set[str], list[str]]:
    """Return the distinct headers of a CSV export's part files and their data lines in file order."""
    headers, lines = set(), []
    for path in sorted(Path(export_dir).rglob("part-*")):
        content = (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        header, *records = content.decode().splitlines()
        headers.add(header)
        lines += records
    return headers, lines


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every part file under ``directory``."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def write_input_tables(data_dir: Path, **tables: list) -> str:
    """Write the given input tables to ``data_dir`` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
