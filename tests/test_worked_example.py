"""End-to-end tests on a nine-row ledger, with all expected results computed by hand."""

from decimal import Decimal
from pathlib import Path

import pytest

from quarterbook.cli import main
from quarterbook.operators import reports
from quarterbook.operators.loading import EXPENSES, OPERATORS, SUMMARIES
from quarterbook.plans import end_to_end
from quarterbook.plans.warehouse import Warehouse
from tests.building import (
    EXPENSE_HEADER,
    LEDGER_HEADER,
    read_exported_lines,
    get_file_mtimes,
    make_df,
    day_timestamp,
    make_registry_csv,
    write_text,
    make_zip,
)

# Operators, tax IDs and amounts are synthetic test data.
LEDGER = {
    "3T2024.csv": [
        "2024-07-01;111111;464;;0,00;100,00",
        "2024-07-01;222222;464;;0,00;50,00",
        "2024-01-01;999999;464;;0,00;40,00",
    ],
    "4T2024.csv": [
        "2024-10-01;111111;464;;100,00;500,00",
        "2024-10-01;333333;464;;80,50;60,00",
        "n/d;999999;464;;40,00;50,00",
    ],
    "1T2025.csv": [
        "2025-01-01;111111;464;;0,00;700,00",
        "2025-01-01;222222;464;;0,00;300,00",
        "2025-01-01;222222;4641;;0,00;300,00",
    ],
}
REGISTRY = make_registry_csv(
    {
        "registro_operadora": "111111",
        "cnpj": "11111111000111",
        "razao_social": "ALFA",
        "uf": "SP",
    },
    {
        "registro_operadora": "222222",
        "cnpj": "22222222000122",
        "razao_social": "BETA",
        "uf": "SP",
    },
    {
        "registro_operadora": "333333",
        "cnpj": "03333333000133",
        "razao_social": "GAMA",
        "uf": "RJ",
    },
)
EXPECTED_STATE_LINES = ["1 SP 1850.00 2 925.00", "2 RJ -20.50 1 -20.50"]


def collect_lines(report_df) -> list[str]:
    return [" ".join(map(str, row)) for row in report_df.collect()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Run the three pipeline stages through the CLI and return their output directory."""
    folder = tmp_path_factory.mktemp("example")
    for name, records in LEDGER.items():
        write_text(folder / "files" / name, LEDGER_HEADER, *records)
    registry_path = write_text(folder / "registry.csv", REGISTRY)
    expenses_path = f"{folder}/consolidated"
    summary_path = f"{folder}/summary"
    main(["ingest-files", f"{folder}/files", str(folder)])
    main(["transform-delivery", expenses_path, registry_path, str(folder)])
    main(
        [
            "rebuild",
            f"{expenses_path}_gzip",
            summary_path,
            registry_path,
            f"{folder}/warehouse",
            "--strict",
        ]
    )
    return folder


@pytest.fixture
def warehouse(spark, folder):
    return Warehouse(spark, f"{folder}/warehouse")


@pytest.mark.parametrize("export", ["consolidated", "consolidated_gzip"])
def test_consolidated_file(folder, export):
    headers, lines = read_exported_lines(folder / export)
    assert headers == {EXPENSE_HEADER}
    assert sorted(lines) == [
        "111111;;1;2025;700.00;false",
        "111111;;3;2024;100.00;false",
        "111111;;4;2024;400.00;false",
        "222222;;1;2025;300.00;false",
        "222222;;1;2025;300.00;false",
        "222222;;3;2024;50.00;false",
        "333333;;4;2024;-20.50;true",
        "999999;;3;2024;40.00;true",
        "999999;;4;2024;10.00;true",
    ]


def test_validated_and_enriched_files(folder):
    headers, lines = read_exported_lines(folder / "validated")
    flag_columns = "Registro_ANS_Valido;Valor_Valido;RazaoSocial_Valida;Validacao_OK"
    assert (headers, len(lines)) == ({f"{EXPENSE_HEADER};{flag_columns}"}, 9)
    assert "333333;;4;2024;-20.50;true;true;false;false;false" in lines

    headers, lines = read_exported_lines(folder / "enriched")
    operator_columns = "Registro_ANS;CNPJ;CNPJ_Real;RazaoSocial;Modalidade;UF"
    assert (headers, len(lines)) == (
        {f"{operator_columns};Ano;Trimestre;ValorDespesas;Suspeito"},
        9,
    )
    assert "333333;333333;03333333000133;GAMA;;RJ;2024;4;-20.50;true" in lines
    assert ";999999;;;;;2024;3;40.00;true" in lines


@pytest.mark.parametrize("export", ["summary", "summary_gzip"])
def test_summary_file_is_sorted_and_rounded_to_cents(folder, export):
    assert read_exported_lines(folder / export) == (
        {
            "RazaoSocial;UF;Total_Despesas;Media_Despesas_Trimestre;Desvio_Padrao_Despesas"
        },
        [
            "ALFA;SP;1200.00;400.00;300.00",
            "BETA;SP;650.00;325.00;388.91",
            ";;50.00;25.00;21.21",
            "GAMA;RJ;-20.50;-20.50;",
        ],
    )


def test_table_row_counts_and_totals_reconcile(warehouse):
    counts = dict(warehouse.row_counts().collect())
    assert counts == {
        "despesas_consolidadas": 9,
        "despesas_agregadas": 4,
        "operadoras": 3,
    }
    for rules, amount_col in (
        (EXPENSES, "valor_despesas"),
        (SUMMARIES, "total_despesas"),
    ):
        assert warehouse.table(rules).read().groupBy().sum(amount_col).first()[
            0
        ] == Decimal("1879.50")


def test_saved_reports(warehouse):
    assert collect_lines(warehouse.report("top_growth")) == [
        "1 111111 ALFA 100.00 700.00 600.00",
        "2 222222 BETA 50.00 300.00 500.00",
        "3 999999 999999 40.00 10.00 -75.00",
    ]
    assert collect_lines(warehouse.report("state_distribution")) == EXPECTED_STATE_LINES
    assert collect_lines(warehouse.report("above_average")) == [
        "1 111111 ALFA 2 3",
        "2 222222 BETA 2 3",
    ]


def test_reports_by_quarter(warehouse):
    tables = warehouse.table(EXPENSES).read(), warehouse.table(OPERATORS).read()
    assert collect_lines(reports.top_growth(*tables, "quarter", k=2)) == [
        "1 222222 BETA 50.00 600.00 1100.00",
        "2 111111 ALFA 100.00 700.00 600.00",
    ]
    assert collect_lines(reports.above_average(*tables, "quarter")) == [
        "1 111111 ALFA 2 3"
    ]


def test_archive_ingestion_matches_file_ingestion(folder, tmp_path, out):
    (tmp_path / "zips").mkdir()
    for i, (name, records) in enumerate(LEDGER.items()):
        content = make_zip((f"dados/{name}", "\n".join([LEDGER_HEADER, *records])))
        (tmp_path / "zips" / f"{i}.zip").write_bytes(content)
    main(["ingest-archives", f"{tmp_path}/zips", out])
    _, from_archives = read_exported_lines(f"{out}/consolidated")
    _, from_files = read_exported_lines(folder / "consolidated")
    assert sorted(from_archives) == sorted(from_files)


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, out):
    rows = [
        (name, day_timestamp(0), *record.split(";"))
        for name in LEDGER
        for record in LEDGER[name]
    ]
    ledger = make_df(spark, "ledger_rows", rows)
    registry_path = tmp_path / "registry.csv"
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        end_to_end.run_pipeline(ledger, str(registry_path), out)
    ingest_mtimes = get_file_mtimes(f"{out}/ingest")
    assert ingest_mtimes and not Path(out, "warehouse").exists()

    warehouse = end_to_end.run_pipeline(
        ledger, write_text(registry_path, REGISTRY), out
    )
    assert get_file_mtimes(f"{out}/ingest") == ingest_mtimes
    assert collect_lines(warehouse.report("state_distribution")) == EXPECTED_STATE_LINES

    final_mtimes = get_file_mtimes(out)
    ledger.write.parquet(f"{tmp_path}/ledger")
    main(["run-all", f"{tmp_path}/ledger", str(registry_path), out])
    assert get_file_mtimes(out) == final_mtimes
