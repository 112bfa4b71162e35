"""Small versions of all input tables, filled mostly with edge-case values.

All data is synthetic, including the corrupt files and malformed fields. The data is skewed: one
operator accounts for about a third of the rows.
"""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path
from zipfile import ZIP_STORED

from tests.building import (
    CLAIMS_DESCRIPTION,
    LEDGER_HEADER,
    write_input_tables,
    listing,
    day_timestamp,
    make_registry_csv,
    workbook,
    make_zip,
)

OPERATORS = [f"{number:06d}" for number in range(12345, 999999, 41665)]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "\t",
    " 012345 ",
    "054010\t",
    "\xa0095675",
    "12345",
    "123456.0",
    "9" * 21,
]
EDGE_CASE_IDS += ["１２３４５６", "012345\n"]
IDS = [OPERATORS[0]] * 18 + OPERATORS + EDGE_CASE_IDS
NAMES = [None, None, None, "", " ", "\xa0", "ALFA", " ALFA ", "alfa", 'A;"B"\r\nC']
NAMES += [
    "SAÚDE BOA VIDA PLANOS LTDA",
    "Saude Boa-Vida Planos Ltda.",
    "SAÚDE BOA VIDA PLANO LTDA",
]
NAMES += ["😀", "～", "#1\\", "Ç" * 256, "ÉPSILON"]
STATES = [
    "SP",
    "SP",
    "sp",
    " RJ ",
    "",
    " ",
    None,
    "MGX",
    "sem_uf",
    "BA",
    "PR",
    "AC",
    "RS",
]
CATEGORIES = [
    "Cooperativa",
    " Cooperativa ",
    "Seguradora",
    "Seguradora",
    "",
    "  ",
    None,
]
FILE_NAMES = [
    "1T2024.csv",
    "2024-2t.CSV",
    "2024_3_trimestre.csv",
    "4t2023_revisão.csv",
] * 4
FILE_NAMES += [
    "5T2024.csv",
    "0T2024.csv",
    "2024_T1.csv",
    "3T24.csv",
    "geral.csv",
    "1T0000.csv",
]
FILE_NAMES += [
    "1T2023_2T2024.zip.csv",
    "2024_99999999999_trimestre.csv",
    "20.zip24-1total.csv",
]
DATES = [
    "2024-01-01",
    "2024-04-01",
    "30/09/2024",
    "2023-12-31",
    "29/02/2024",
    " 2024-01-01 ",
]
DATES += [
    None,
    "",
    "n/d",
    "2024-02-30",
    "1/4/2024",
    "2024-01-01\n",
    "0000-01-01",
    "2024-01-01T00",
]
ACCOUNTS = [
    "4",
    "41",
    "411",
    "4111",
    "4112",
    "41121",
    "42",
    "4211",
    " 41 ",
    "3",
    "3111",
    "1",
] * 2
ACCOUNTS += [None, "", " ", "4\t", "4_", "4%", "é", "éa"]
ACCOUNTS += ["41121000000", "411210000001", "4112100000012"]
BALANCES = [
    "0",
    "0",
    "10,5",
    "10.5",
    "-7,5",
    "1234,56",
    "99,994",
    "99,995",
    "-0,005",
    " 3,00 ",
] * 3
BALANCES += [
    None,
    "",
    "1.234,56",
    "1e3",
    "5.",
    ",5",
    "+5",
    "5\n",
    "9" * 17,
    "9" * 18,
    "1000000000",
]
AMOUNTS = [
    "100.00",
    "12.340000000782",
    "0.004",
    "0.005",
    "-0.005",
    "0",
    "-5",
    "1234.56",
    "7",
] * 2
AMOUNTS += [None, "", " ", " 8.5 ", "\xa08.5", ".5", "5.", "+5", "1.2e+05", "1E-2"]
AMOUNTS += ["NaN", "inf", "-", "1.234,56", "1,5", "1,2,3", "5\n"]
AMOUNTS += ["999999999.99", "1000000000", "9" * 18 + ".995", "9" * 18]
STORED_AMOUNTS = ["0", "-3.50", "0.01", "999999999.99", "1e9", "-1e9", "9" * 18 + ".99"]

LEDGER_LINE = f"2024-01-01;012345;41;{CLAIMS_DESCRIPTION};0,00;10,00"
LEDGER_FILES = {
    "1T2024.csv": f"{LEDGER_HEADER}\n{LEDGER_LINE}\n{LEDGER_LINE}\nNA;null; 4 ;N/A;NaN;NULL\n",
    "a/2024-2t.CSV": f"\N{BYTE ORDER MARK}\r\n{LEDGER_HEADER}\r\n\r\n{LEDGER_LINE}\r\n01/04/2024;7",
    "quoted_1T2024.csv": f'{LEDGER_HEADER}\n"";"0;1";"4""";"a\n\nb\r\n";"1"0;2"\n \n""\n',
    "return_1T2024.csv": f"{LEDGER_HEADER}\n2024-01-01;012345;4;a\rb;0;1\r",
    "undated.csv": "VL_SALDO_FINAL;REG_ANS;VL_SALDO_INICIAL\n5;1;2\n1;1;2\nx;1;2\n",
    "half_2024.csv": f"{LEDGER_HEADER};OBS\n{LEDGER_LINE};x\n",
    "spread_3T2024.txt": "DT_BASE|Conta| desc \n1|DESPESA|evento\n2|x|Sinistro\n3|y|despesas\n",
    "apart_3T2024.csv": "despesa evento sinistro,b\ndespesa,evento\nsinistro,sinístro\n",
    "collide_4T2024.csv": f"CONTA\tDESCRICAO_CONTA\n1\t{CLAIMS_DESCRIPTION}\n",
    "twice_4T2024.csv": f"{LEDGER_HEADER};X;X\n{LEDGER_LINE};1;2\n",
    "comma_in_header_1T2024.csv": f"{LEDGER_HEADER};A,B\n{LEDGER_LINE};1\n",
    "header_only_1T2024.csv": LEDGER_HEADER,
    "long_1T2024.csv": f"{LEDGER_HEADER}\n{LEDGER_LINE}\n{LEDGER_LINE};\n",
    "cut_1T2024.csv": f'{LEDGER_HEADER}\n{LEDGER_LINE}\n2024-01-01;"0123',
    "latin_1T2024.csv": f"{LEDGER_HEADER}\n{LEDGER_LINE}\n;;;Provisão;;\n".encode(
        "latin-1"
    ),
    "empty.csv": "",
    "notice.csv": "Aviso\nsem dados\n",
    "book_2T2024.xlsx": workbook(
        LEDGER_HEADER.split(";"), LEDGER_LINE.split(";"), ["", "7", "", "NA"]
    ),
    "broken.xls": b"\xd0\xcf\x11\xe0",
    "_hidden/../a b+c%41:[x]*é/"
    + "n" * 300
    + "/.1T2024.csv": f"{LEDGER_HEADER}\n{LEDGER_LINE}\n",
}

ROOT_URL = "https://a.example/balancetes/"
PAGES = {
    ROOT_URL: listing(
        "2024/",
        "2024/",
        "2023/",
        "2025/x/",
        "9" * 12 + "/",
        "outros/",
        "../",
        "1T2030.zip",
    ),
    ROOT_URL
    + "2024/": listing(
        "a/", "a/b/", "a/b/1T2024.zip", "./", "gone/", "2T2023.zip", "3T.zip"
    ),
    ROOT_URL
    + "2024/a/": """<A title='x>y' HREF = b/ ><a data-href="no/" href='2T2024.zip'>
        <!-- <a href="4T2024.zip"> --><link href="x.zip"><a name=x><a href="">
        <a href="A.CSV"><a href="b.csv?x=1&amp;amp;y"><a href="c.csv"><a href="1T2024.ZIP">""",
    ROOT_URL
    + "2024/a/b/": listing(
        "1T2024.zip", "1T2024.zip", "balancetes/", "3T2024_missing.zip"
    ),
    ROOT_URL + "2024/a/b/balancetes/": listing("2022/", "x/balancetes/"),
    ROOT_URL + "2024/a/b/balancetes/2022/": listing("2t.zip"),
    ROOT_URL + "2023/": None,
    ROOT_URL + "2025/": listing("x/", "1T2025.zip"),
    ROOT_URL + "2025/x/": listing("2T2025.zip"),
    "https://b.example/balancetes/": None,
    "https://a.example/cadastro/": listing("campos.ods", "Ativas.CSV", "antigas.csv"),
    "https://b.example/cadastro/": "",
    "https://c.example/cadastro/": None,
}


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables to ``data_dir`` and return its path."""
    return write_input_tables(data_dir, **_tables(random.Random(seed)))


def _tables(rng: random.Random) -> dict[str, list]:
    def sample_rows(count: int, *pools: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, pools)) for _ in range(count)]
        return rows + rows[: count // 20]

    paths = [f"lote{batch}/2020/{name}" for batch in (1, 2) for name in FILE_NAMES]
    timestamps = [
        day_timestamp(-20100.5),
        day_timestamp(0),
        day_timestamp(0.99999),
        *[day_timestamp(1)] * 6,
    ]
    descriptions = [
        CLAIMS_DESCRIPTION,
        CLAIMS_DESCRIPTION.upper(),
        "despesa de eventos",
        None,
        "sinistro\nevento despesa",
    ]
    amounts = [Decimal(rng.randrange(1, 10**6)) / 100 for _ in range(60)]
    amounts += map(Decimal, STORED_AMOUNTS)
    non_null_ids = [key for key in IDS if key is not None]
    history = sample_rows(
        900,
        non_null_ids,
        NAMES,
        [1, 2, 3, 4],
        [2018, 2019, 2021],
        amounts,
        [True, False],
    )
    tax_ids = [f"{root:08d}0001{root % 3:02d}" for root in range(60)]
    tax_ids += [
        None,
        "",
        "00.000.001/0001-01",
        "00000002000299",
        "1.23457E+13",
        "1" * 21,
    ]
    names = NAMES + [f"OPERADORA {operator}" for operator in OPERATORS]
    fields = (
        "cnpj",
        "razao_social",
        "nome_fantasia",
        "modalidade",
        "uf",
        "data_registro_ans",
    )
    keys = OPERATORS[:21] + OPERATORS[5:9] + EDGE_CASE_IDS + ["777777"]
    registry = [
        {"registro_operadora": key, **dict(zip(fields, values))}
        for key, values in zip(
            keys, sample_rows(40, tax_ids, names, names, CATEGORIES, STATES, DATES)
        )
    ]
    registry += [*registry[:3], {"registro_operadora": "555555", "uf": "sp"}]
    master = sample_rows(
        22, tax_ids, NAMES, NAMES, CATEGORIES, STATES, [None, date(2001, 2, 3)]
    )
    return {
        "ledger_rows": sample_rows(
            2500,
            paths,
            timestamps,
            DATES,
            IDS,
            ACCOUNTS,
            descriptions,
            BALANCES,
            BALANCES,
        ),
        "file_manifest": sample_rows(
            150, paths + ["", "x/"], [None, 0, 2020, 2023, 2024, 2024]
        ),
        "listing_pages": list(PAGES.items()),
        "filing_files": list(LEDGER_FILES.items()),
        "filing_workbooks": [("book_2T2024.xlsx", LEDGER_FILES["book_2T2024.xlsx"])],
        "filing_archives": [
            (url, day_timestamp(0), content)
            for url, content in _build_archives().items()
        ],
        "registry_files": list(_build_registry_files().items()),
        "operator_registry": registry,
        "staged_expenses": sample_rows(
            900,
            IDS,
            NAMES,
            ["1", "2", "3", "4"] * 4
            + [None, "", " 1 ", "01", "0", "5", "T1", "+1", "1\t"],
            ["2021", "2022"] * 6
            + [None, " 2022", "2022.0", "0", "32767", "32768", "-1"],
            AMOUNTS,
            ["True", "FALSE", "1", "0", "SIM", "não", " true", "", None],
        ),
        "staged_summaries": sample_rows(200, NAMES, STATES, AMOUNTS, AMOUNTS, AMOUNTS),
        "expense_history": [(3 * i - 50, *row) for i, row in enumerate(history)],
        "operator_master": [(-1, "555555", None, None, None, None, "SP", None)]
        + [
            (7 * i, key, *values)
            for i, (key, values) in enumerate(
                zip(["", "054010\t", *OPERATORS[:20]], master)
            )
        ],
    }


def _build_archives() -> dict[str, bytes | None]:
    ledger = LEDGER_FILES["1T2024.csv"]
    stored_zip = make_zip(
        ("1T2024.csv", ledger), ("2T2024.csv", "intact"), compression=ZIP_STORED
    )
    return {
        ROOT_URL + "2024/a/b/1T2024.zip": make_zip(("dir/", ""), *LEDGER_FILES.items()),
        ROOT_URL
        + "2024/3T.zip": make_zip(
            ("x.csv", ledger), ("x.csv", f"{LEDGER_HEADER}\n;1;;;1;2")
        ),
        ROOT_URL + "2024/a/2T2024.zip": stored_zip.replace(b"intact", b"broken"),
        ROOT_URL
        + "2024/a/1T2024.ZIP": make_zip(
            ("1T2024.csv", ledger), ("inner.zip", stored_zip)
        ),
        ROOT_URL + "cut.zip": stored_zip[:-30],
        ROOT_URL + "failed.zip": None,
        ROOT_URL + "error.zip": b"<html>503</html>",
        ROOT_URL + "nothing.zip": make_zip(),
        ROOT_URL + "1T2024.zip.tmp": stored_zip,
    }


def _build_registry_files() -> dict[str, str | bytes]:
    operator = {"registro_operadora": "012345", "cnpj": "NA", "uf": " sp", "fax": '""'}
    standard_csv = make_registry_csv(operator)
    return {
        "standard.csv": standard_csv,
        "short_header.txt": "whatever\n" + standard_csv.splitlines()[1],
        "long.csv": standard_csv + ";" * 20,
        "short.csv": standard_csv + "054010;1\n",
        "latin.csv": make_registry_csv({"razao_social": "SAÚDE"}).encode("latin-1"),
        "reordered.csv": "Data_Registro;Registro;Razão;Nome Social;razao; UF;uf\n1;2;3;4;5;6;7\n",
        "key_with_roles.csv": "CNPJ;REGISTRO_CNPJ_SOCIAL;cnpj_modalidade\n1;2;3\n",
        "key_only.csv": "registro\n1\n",
        "keyless.csv": "CNPJ;UF\n1;SP\n",
        "empty.csv": "",
    }
