"""Test the raw file and archive queries against a plain Python reference implementation."""

import hashlib
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from quarterbook.operators.consolidation import consolidate
from quarterbook.queries import discovery, files, ingest, streams, transform
from quarterbook.queries.discovery_sql import (
    DISCOVER_LATEST_ARCHIVES,
    PUBLISHED_ARCHIVES,
)
from quarterbook.sources.tables import read_table
from tests import plain_python as plain
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


def read_filing_files(data_dir):
    return plain.read_stored_files(data_dir, "filing_files")


def workbooks(data_dir):
    """Return readable workbooks, archived or standalone, as ``(url, name, header, records)``."""
    standalone = read_filing_files(data_dir) + plain.read_stored_files(
        data_dir, "filing_workbooks"
    )
    all_files = plain.read_archived_files(data_dir) + [
        (None, *file) for file in standalone
    ]
    parsed_files = (
        (url, name, plain.read_workbook(name, data)) for url, name, data in all_files
    )
    return [(url, name, *parsed) for url, name, parsed in parsed_files if parsed]


def registry_records(data_dir):
    """Return ``(file, key, tax ID, name, category, state)`` from registries with a key column."""
    rows = []
    for path, content in plain.read_stored_files(data_dir, "registry_files"):
        header, records = plain.read_table(content, ";") or ([], [])
        names = [name.upper() for name in header]
        for key_index in [i for i, name in enumerate(names) if "REGISTRO" in name][:1]:
            column_indexes = [key_index, None, None, None, None]
            for i, name in enumerate(names):
                role_matches = [
                    "CNPJ" in name and i != key_index,
                    "RAZAO" in name or "SOCIAL" in name,
                ]
                role_matches += ["MODALIDADE" in name, name == "UF"]
                if any(role_matches):
                    column_indexes[1 + role_matches.index(True)] = i
            rows += [
                (
                    path,
                    *(None if i is None else record[i] or None for i in column_indexes),
                )
                for record in records
            ]
    return rows


def detect_readable_files(named_files):
    """Parse ``(..., name, content)`` tuples, skipping unreadable files.

    Each result has the content replaced by the detected delimiter, header and records.
    """
    parsed_files = (
        (key, plain.detect_format(key[-1], content)) for *key, content in named_files
    )
    return [(*key, *parsed) for key, parsed in parsed_files if parsed]


def test_archive_members(spark, data_dir):
    expected = [
        (url, name, True, len(content), hashlib.sha256(content).hexdigest())
        for url, name, content in plain.read_archived_files(data_dir)
    ] + [
        (url, None, False, None, None)
        for url, content in plain.read_stored_files(data_dir, "filing_archives")
        if url.lower().endswith(".zip") and plain.read_zip_members(content) is None
    ]
    assert_same_rows(files.archive_members(spark, data_dir), expected)


def test_zip_members_scan_deduplicates_by_content(spark, data_dir):
    members_by_content = defaultdict(list)
    for url, name, content in plain.read_archived_files(data_dir):
        members_by_content[hashlib.sha256(content).hexdigest(), len(content)].append(
            (url, name)
        )
    expected = [
        (
            *content_key,
            *min(members),
            len(members),
            len({plain.period(name) for _, name in members}),
        )
        for content_key, members in members_by_content.items()
    ]
    assert_same_rows(files.zip_members_scan(spark, data_dir), expected)


def test_detect_delimiters(spark, data_dir):
    expected = {
        path: (
            "workbook" if path.endswith((".xls", ".xlsx")) else "unreadable",
            None,
            None,
            None,
        )
        for path, _ in read_filing_files(data_dir)
    } | {
        path: ("ok", delimiter, len(header), len(records))
        for path, delimiter, header, records in detect_readable_files(
            read_filing_files(data_dir)
        )
    }
    result_df = files.detect_delimiters(spark, data_dir)
    assert_same_rows(
        result_df, [(path, *detected) for path, detected in expected.items()]
    )


def test_normalize_headers(spark, data_dir):
    expected = []
    for path, _, header, _ in detect_readable_files(read_filing_files(data_dir)):
        names = [plain.normalize_header(field) for field in header]
        expected += [
            (path, i + 1, header[i], n, names.count(n) > 1) for i, n in enumerate(names)
        ]
    assert_same_rows(files.normalize_headers(spark, data_dir), expected)


def test_keyword_file_filter(spark, data_dir):
    expected = []
    for path, _, _, records in detect_readable_files(read_filing_files(data_dir)):
        column = plain.find_claims_column(records)
        expected.append((path, bool(column), column, len(records) if column else 0))
    assert_same_rows(files.keyword_file_filter(spark, data_dir), expected)


def test_content_keyword_filter_includes_archived_workbooks(spark, data_dir):
    expected = []
    for url, name, content in plain.read_archived_files(data_dir):
        *_, records = (
            plain.detect_format(name, content)
            or plain.read_workbook(name, content)
            or [[]]
        )
        if column := plain.find_claims_column(records):
            expected.append((url, name, len(records), column))
    assert_same_rows(files.content_keyword_filter(spark, data_dir), expected)


def test_csv_scan_autodetects_delimiter(spark, data_dir):
    expected = [
        (path, delimiter, *record)
        for path, delimiter, header, records in detect_readable_files(
            read_filing_files(data_dir)
        )
        for record in plain.standardize_records(header, records)
    ]
    assert_same_rows(files.csv_scan_autodelim(spark, data_dir), expected)


@pytest.mark.parametrize("query", [files.union_ledger_files, files.csv_scan])
def test_union_ledger_files(spark, data_dir, query):
    expected = [
        (path, *record)
        for path, content in read_filing_files(data_dir)
        for record in plain.read_ledger_records(path, content)
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_union_periods_reads_archives_as_ledger_rows(spark, data_dir):
    ledger_df = files.union_periods(spark, data_dir)
    archived_files = plain.read_archived_files(data_dir)
    fetch_times = dict(
        read_table(spark, data_dir, "filing_archives").drop("content").collect()
    )
    expected = [
        (f"{url}/{name}", fetch_times[url], *record)
        for url, name, content in archived_files
        for record in plain.read_ledger_records(name, content)
    ]
    assert_same_rows(ledger_df.drop("has_dates"), expected)
    expenses = [
        row for _, *member in archived_files for row in plain.expense_rows(*member)
    ]
    assert_same_rows(consolidate(ledger_df).drop("unreadable"), expenses)


def test_workbook_scan(spark, data_dir):
    expected = []
    for url, name, header, records in workbooks(data_dir):
        header_mapping = dict(zip(plain.STANDARD_NAMES, plain.LEDGER_HEADERS))
        header = [
            header_mapping.get(plain.normalize_header(field), field) for field in header
        ]
        projected = plain.select_columns(header, records, plain.LEDGER_HEADERS)
        if {"REG_ANS", "VL_SALDO_INICIAL", "VL_SALDO_FINAL"} <= set(header):
            expected += [(url, name, "DATA" in header, *record) for record in projected]
    assert expected
    assert_same_rows(files.workbook_scan(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    record_counts = defaultdict(list)
    for _, name, delimiter, header, records in detect_readable_files(
        plain.read_archived_files(data_dir)
    ):
        has_required_columns = {"REG_ANS", "VL_SALDO_INICIAL", "VL_SALDO_FINAL"} <= set(
            header
        )
        layout = (*plain.period(name), delimiter, ";".join(header))
        record_counts[layout, has_required_columns and delimiter == "semicolon"].append(
            len(records)
        )
    expected = [
        (*layout, len(n), sum(n), is_standard)
        for (layout, is_standard), n in record_counts.items()
    ]
    assert_same_rows(files.header_drift(spark, data_dir), expected)


def test_csv_scan_text_profiles_registry_columns(spark, data_dir):
    columns = defaultdict(list)
    for _, content in plain.read_stored_files(data_dir, "registry_files"):
        header, records = plain.read_table(content, ";") or ([], [])
        for name, fields in zip(header, zip(*records)):
            columns[name] += fields
    expected = [
        (name, len(fields), *counts, max(map(len, fields)))
        for name, fields in columns.items()
        for patterns in [("", "[0-9]+", "0[0-9]+")]
        for counts in [
            [sum(bool(re.fullmatch(p, field)) for field in fields) for p in patterns]
        ]
    ]
    assert_same_rows(files.csv_scan_text(spark, data_dir), expected)


def test_scan_registry_by_position(spark, data_dir):
    expected = []
    for path, content in plain.read_stored_files(data_dir, "registry_files"):
        records = (plain.split_records(content, ";") or [])[1:]
        if all(len(record) == 20 for record in records):
            expected += [
                (path, *(field or None for field in record)) for record in records
            ]
    assert_same_rows(files.scan_registry_by_position(spark, data_dir), expected)


def test_detect_registry_roles(spark, data_dir):
    assert_same_rows(
        files.detect_registry_roles(spark, data_dir), registry_records(data_dir)
    )


def test_enrich_from_registry_files(spark, data_dir):
    lookup = defaultdict(list)
    for path, key, *details in sorted(
        registry_records(data_dir), key=lambda record: record[0]
    ):
        if (key := (key or "").strip()) and all(
            path == first_path for first_path, *_ in lookup[key]
        ):
            lookup[key].append((path, key, *details))
    expected = []
    for row in read_table(spark, data_dir, "staged_expenses").collect():
        cnpj, name, quarter, year, *rest = (field or None for field in row)
        for path, key, tax_id, registry_name, *attrs in lookup[
            (cnpj or "").strip()
        ] or [[None] * 6]:
            details = (key, cnpj, tax_id, registry_name or name, *attrs)
            expected.append((*details, year, quarter, *rest, path))
    assert_same_rows(transform.enrich_from_registry_files(spark, data_dir), expected)


def test_consolidate_files(spark, data_dir):
    expected = [
        (path, *row)
        for path, content in read_filing_files(data_dir)
        for row in plain.expense_rows(path, content)
    ]
    assert_same_rows(ingest.consolidate_files(spark, data_dir), expected)


def test_select_expense_files(spark, data_dir):
    expected = []
    for url, name, _, header, records in detect_readable_files(
        plain.read_archived_files(data_dir)
    ):
        period = (None, None) if None in plain.period(name) else plain.period(name)
        if plain.find_claims_column(records):
            expected += [
                (url, name, *period, *r)
                for r in plain.standardize_records(header, records)
            ]
    assert_same_rows(ingest.select_expense_files(spark, data_dir), expected)


def test_select_expense_workbooks(spark, data_dir):
    expected = []
    for url, name, header, records in workbooks(data_dir):
        period = (None, None) if None in plain.period(name) else plain.period(name)
        if plain.find_claims_column(records):
            expected += [
                (url, name, *period, *r)
                for r in plain.standardize_records(header, records)
            ]
    assert expected
    assert_same_rows(ingest.select_expense_workbooks(spark, data_dir), expected)


def test_ingest_latest_quarters(spark, data_dir):
    latest_urls = run_sql(DISCOVER_LATEST_ARCHIVES, data_dir)["url"].to_pylist()
    expected = [
        (url, name, *row)
        for url, name, content in plain.read_archived_files(data_dir)
        if url in latest_urls
        for row in plain.expense_rows(name, content)
    ]
    assert expected
    assert_same_rows(ingest.ingest_latest_quarters(spark, data_dir), expected)


def test_stream_archive_ingest(spark, data_dir):
    expected = []
    for url, content in plain.read_stored_files(data_dir, "filing_archives"):
        members = plain.read_zip_members(content)
        status = "unreadable" if members is None else "ingested"
        if not url.lower().endswith(".zip"):
            status, members = "ignored", None
        members = members or []
        valid_members = [
            member for member in members if plain.read_valid_ledger(*member)
        ]
        rows = [row for member in valid_members for row in plain.expense_rows(*member)]
        total = sum((row[4] for row in rows if row[4] is not None), Decimal("0.00"))
        suspect_count = sum(row[5] for row in rows)
        expected.append(
            (
                url,
                status,
                len(members),
                len(valid_members),
                len(rows),
                suspect_count,
                total,
            )
        )
    assert_same_rows(streams.stream_archive_ingest(spark, data_dir), expected)


def test_download_backlog(spark, data_dir):
    content_by_url = dict(plain.read_stored_files(data_dir, "filing_archives"))
    expected = [
        (url, *period, "unreadable" if url in content_by_url else "never_fetched")
        for url, *period in to_sorted_rows(
            run_sql(PUBLISHED_ARCHIVES, data_dir).to_pylist()
        )
        if plain.read_zip_members(content_by_url.get(url)) is None
    ]
    assert expected
    assert_same_rows(discovery.download_backlog(spark, data_dir), expected)
