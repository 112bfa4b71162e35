"""Resolve columns by header name for files with varying schemas.

Headers are arrays of names and records are arrays of fields, so one query plan handles any number
of schemas. Positions are 1-based, and null when the column is missing.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions.text import ColumnOrName, strip

# Standard ledger column name -> regex for the lowercased header. The first match wins.
STANDARD_NAME_RULES = {
    "data": "data|^dt",
    "codigo_conta": "conta",
    "descricao": "desc",
    "registro_ans": "^(?=.*reg)(?=.*ans)",
    "saldo_inicial": "^(?=.*saldo)(?=.*inicial)",
    "saldo_final": "^(?=.*saldo)(?=.*final)",
}

# Registry column role -> pattern for the uppercased header. The first match wins.
KEY_ROLE, KEY_WORD = "registro", "REGISTRO"
DETAIL_ROLE_RULES = {
    "cnpj": "CNPJ",
    "razao": "RAZAO|SOCIAL",
    "modalidade": "MODALIDADE",
    "uf": "(?s)^UF(?!.)",
}
REGISTRY_ROLES = (KEY_ROLE, *DETAIL_ROLE_RULES)


def position_of(values: ColumnOrName, value: str | bool) -> Column:
    """Return the position of the first occurrence of ``value`` in an array, or null if absent."""
    return F.nullif(F.array_position(values, value), F.lit(0)).cast("int")


def field_at(record: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the field at ``position``, or null if the position is null or out of bounds."""
    return F.try_element_at(record, position)


def standard_name(name: Column) -> Column:
    """Map a ledger header to its standard column name, leaving it unchanged if no rule matches."""
    normalized = F.lower(strip(name))
    candidates = (
        F.when(normalized.rlike(f"(?s){pattern}"), target_name)
        for target_name, pattern in STANDARD_NAME_RULES.items()
    )
    return F.coalesce(*candidates, name)


def find_registry_role_positions(header: ColumnOrName) -> dict[str, Column]:
    """Return the position of each of ``REGISTRY_ROLES`` in a registry header.

    The key uses the leftmost match because the later registration date column also contains
    ``KEY_WORD``. Other roles use the rightmost match. The key column is never used as the tax ID.
    """
    key_position = position_of(
        F.transform(header, lambda name: F.upper(name).contains(KEY_WORD)), True
    )

    def match_detail_role(name: Column, index: Column) -> Column:
        matches = {
            role: F.upper(name).rlike(pattern)
            for role, pattern in DETAIL_ROLE_RULES.items()
        }
        matches["cnpj"] &= ~key_position.eqNullSafe(index + 1)
        return F.coalesce(
            *(F.when(is_match, role) for role, is_match in matches.items())
        )

    reversed_roles = F.reverse(F.transform(header, match_detail_role))
    past_end = F.size(header) + 1
    detail_positions = {
        role: past_end - position_of(reversed_roles, role) for role in DETAIL_ROLE_RULES
    }
    return {KEY_ROLE: key_position, **detail_positions}


def resolve_registry_roles(column_names: Sequence[str]) -> dict[str, int]:
    """Driver-side ``find_registry_role_positions`` for a known header. Omits missing roles."""
    positions = {}
    for position, name in enumerate(map(str.upper, column_names), start=1):
        matched_roles = [
            role
            for role, pattern in DETAIL_ROLE_RULES.items()
            if re.search(pattern, name)
        ]
        if KEY_WORD in name and KEY_ROLE not in positions:
            positions[KEY_ROLE] = position
            matched_roles = [role for role in matched_roles if role != "cnpj"]
        if matched_roles:
            positions[matched_roles[0]] = position
    return positions
