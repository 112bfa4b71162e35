"""DuckDB SQL fragments shared by the reference queries.

Functions return SQL expressions. Constants are complete ``SELECT`` statements.
"""


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def key(text: str) -> str:
    """Trim a key, returning null if the result is empty."""
    return f"nullif({strip(text)}, '')"


def is_valid_id(text: str) -> str:
    """Check whether the trimmed text is exactly six digits."""
    return f"coalesce(regexp_full_match({strip(text)}, '[0-9]{{6}}'), false)"


def in_range(amount: str) -> str:
    """Check whether the absolute amount is below the outlier threshold."""
    return f"abs({amount}) < 1000000000"


def total(amount: str, condition: str = "true") -> str:
    """Sum the amounts that meet the condition, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0)::DECIMAL(38,2)"


def cents(amount: str) -> str:
    """Convert an amount or count to an integer number of hundredths."""
    return f"(({amount})::DECIMAL(34,2) * 100)::HUGEINT"


def rounded_divide(dividend: str, divisor: str) -> str:
    """Divide by a positive number and round to two decimal places using integer arithmetic."""
    numerator = cents(dividend)
    denominator = cents(divisor)
    hundredths = f"sign({numerator}) * ((200 * abs({numerator}) + {denominator}) // (2 * {denominator}))"
    return f"(({hundredths})::DECIMAL(34,0) * 0.01)::DECIMAL(38,2)"


def year_from_path(path: str) -> str:
    """Extract the year from the file name."""
    return _last_matching_token(
        path,
        """CASE WHEN regexp_full_match(token, '[0-9]{4}') THEN token
                WHEN regexp_full_match(token, '[0-9]t[0-9]{4}') THEN token[3:] END""",
    )


def quarter_from_path(path: str) -> str:
    """Extract the quarter from the file name."""
    return _last_matching_token(
        path,
        f"""CASE WHEN regexp_matches(token, '^[0-9]t') THEN token[1]
                 WHEN regexp_full_match(token, '[0-9]+')
                      AND starts_with({_filename_tokens(path)}[place + 1], 'trimestre') THEN token END""",
    )


def date(text: str) -> str:
    """Parse a date in ISO or ``dd/MM/yyyy`` format."""
    iso = f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {text}
                   WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                   THEN array_to_string(list_reverse(string_split({text}, '/')), '-') END"""
    return f"CASE WHEN NOT starts_with({iso}, '0000') THEN TRY_CAST({iso} AS DATE) END"


def parse_balance(text: str) -> str:
    """Parse a ledger balance with a dot or comma as the decimal separator."""
    return f"""CASE WHEN regexp_full_match({text}, ' *-?[0-9]{{1,17}}([.,][0-9]+)? *')
                    THEN TRY_CAST(replace({text}, ',', '.') AS DECIMAL(20,2)) END"""


def is_number(text: str) -> str:
    """Check whether the trimmed text is a number in dot-decimal notation."""
    return rf"regexp_full_match({strip(text)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def dot_amount(text: str) -> str:
    """Parse an amount in dot-decimal notation."""
    return (
        f"CASE WHEN {is_number(text)} THEN TRY_CAST({strip(text)} AS DECIMAL(20,2)) END"
    )


def normalize_brazilian_number(text: str) -> str:
    """Convert Brazilian number notation to dot-decimal notation."""
    return f"replace(replace({text}, '.', ''), ',', '.')"


def normalize_number(text: str) -> str:
    """Convert from Brazilian number notation only if the text contains a comma."""
    return f"CASE WHEN contains({text}, ',') THEN {normalize_brazilian_number(text)} ELSE {text} END"


def parse_plain_amount(text: str, fallback: str) -> str:
    """Parse a plain decimal amount, returning null on overflow and ``fallback`` for other text."""
    return rf"""CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]*)?')
                     THEN TRY_CAST({text} AS DECIMAL(20,2)) ELSE {fallback} END"""


def summary_measures(amount: str) -> str:
    """Build the summary aggregates: total, mean and sample standard deviation."""
    return f"""{total(amount)} AS total_despesas,
               {rounded_divide(f"sum({amount})", "count(*)")} AS media_despesas_trimestre,
               stddev_samp({amount}::DOUBLE) AS desvio_padrao_despesas"""


def _filename_tokens(path: str) -> str:
    filename = f"replace(lower(split_part({path}, '/', -1)), '.zip', '')"
    return f"regexp_split_to_array({filename}, '[-._]')"


def _last_matching_token(path: str, match_expr: str) -> str:
    matches = (
        f"list_transform({_filename_tokens(path)}, lambda token, place: {match_expr})"
    )
    return f"TRY_CAST(list_filter({matches}, lambda found: found IS NOT NULL)[-1] AS INTEGER)"


ASSESSED_LEDGER = f"""
SELECT *, bad_date OR coalesce(valor_despesas <= 0, false) AS suspeito
FROM (
    SELECT *, (closing - opening)::DECIMAL(20,2) AS valor_despesas,
           NOT coalesce(year(booked_on) = ano AND quarter(booked_on) = trimestre, false) AS bad_date
    FROM (
        SELECT *, {year_from_path("source_file")} AS ano, {quarter_from_path("source_file")} AS trimestre,
               {parse_balance("vl_saldo_inicial")} AS opening, {parse_balance("vl_saldo_final")} AS closing,
               {date("trim(data, ' ')")} AS booked_on, {key("reg_ans")} AS operator_id,
               nullif(trim(cd_conta_contabil, ' '), '') AS account
        FROM ledger_rows))
"""

FILED_LEDGER = f"""
SELECT * FROM ({ASSESSED_LEDGER})
WHERE operator_id IS NOT NULL AND ano IS NOT NULL AND trimestre BETWEEN 1 AND 4
"""

CURRENT_LEDGER = f"""
SELECT * FROM ({FILED_LEDGER})
QUALIFY received_at = max(received_at) OVER (PARTITION BY operator_id, ano, trimestre)
"""

IN_RANGE_EXPENSES = f"SELECT * FROM expense_history WHERE {in_range('valor_despesas')}"

ALL_QUARTER_TOTALS = """
SELECT cnpj, ano, trimestre, sum(valor_despesas) AS total_despesas FROM expense_history GROUP BY ALL
"""

IN_RANGE_QUARTER_TOTALS = f"""
SELECT cnpj, ano, trimestre, sum(valor_despesas) AS total_despesas
FROM ({IN_RANGE_EXPENSES}) GROUP BY ALL
"""

OPERATOR_LABELS = """
SELECT e.cnpj, coalesce(m.razao_social, e.cnpj) AS razao_social,
       coalesce(upper(trim(m.uf, ' ')), 'SEM_UF') AS uf
FROM (SELECT DISTINCT cnpj FROM expense_history) e
LEFT JOIN operator_master m ON m.registro_operadora = trim(e.cnpj, ' ')
"""
