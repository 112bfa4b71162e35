"""Tests for PII pseudonymization. All names, addresses, numbers and keys are synthetic."""

import hmac
import ipaddress
import re

import pytest

from quarterbook.llm import surrogates
from quarterbook.llm.personal_entities import (
    GIVEN_NAMES,
    PERSON_PATTERN,
    STRUCTURED_ENTITY_PATTERN,
    START,
    has_mention,
)
from tests.building import evaluate_expression, make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_edge_case_rows

KEY = b"a key made up for the test"
# Square brackets mark the expected mentions and are stripped from the input texts.
ANNOTATED_PII_TEXTS = [
    "Write to [Jo.Doe7@mail.example.com] or [JO.DOE7@MAIL.EXAMPLE.COM]!! [иван@почта.рф]",
    "Call [+1 (415) 555-0134], [415-555-0134] or [+33 6 12 34 56 78], that is [06 12 34 56 78].",
    "[10.0.200.31] [4111 1111 1111 1111] [4111111111111111] [9807915762804490] [078-05-1120]",
    "Pay [DE89 3704 0044 0532 0130 00] for [jo.doe7@mail.example.com].",
    "[Maria] [Quimby] met Mr. [Okonkwo]. Later [QUIMBY] and [John] [O'Brien]-[Lee] left.",
    "[Анна] [Петрова], [Иван] [Петров] и [Ελένη] [Παππά]",
    "[Ana] da [Quillon], [Paul] F. [Zorn] at 12:30:45 from [2001:db8::8a2e:370]",
    "At [221B Quill Street], or [221B QUILL ST]. Then [Lindenstraße 12] and [7, rue Zorn Vela].",
    "Na [Rua dos Lírios, 1500] ou na [Avenida do Norte 8]; Ulmenweg [415-555-0134]",
    'token = "[1234567890123abcdef0]", API_KEY=[zq_Test4xw9Lm2Pq7Rv]',
    '{"secret": "[ab00-11cd-22ef-33ab]"}',
    "filler " * 50_000 + "[10.0.200.31]",
]
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 2.0.1.5.7 of 2024-01-15, pi 3.14159265358979323, 999.1.1.1, Quimby",
    "commit = 9f3c1e7a5b2d4c6e8a0b, key = a_setting_without_digits, token: 12",
    "Wall Street fell 3 points on a 2 Hour drive, and 1.5 Main Street shops closed",
]


def shape(text):
    return re.sub(
        r"[^\W\d]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "9", text)
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_edge_case_rows(
        documents(
            spark,
            PII_FREE_TEXTS
            + [re.sub(r"[][]", "", text) for text in ANNOTATED_PII_TEXTS],
        )
    )


@pytest.fixture(scope="module")
def replaced(docs):
    return surrogates.pseudonymize(docs, KEY)


@pytest.fixture(scope="module")
def stand_ins(replaced):
    """Map each mention to its (kind, surrogate), asserting that the surrounding text is unchanged."""
    entity_by_mention = {}
    for row in replaced.where(f"doc_id >= {len(PII_FREE_TEXTS)}").collect():
        parts = re.split(r"[][]", ANNOTATED_PII_TEXTS[row.doc_id - len(PII_FREE_TEXTS)])
        entities = [
            (kind, row.text[start : start + length])
            for kind, start, length in row.entities
        ]
        for mention, entity in zip(parts[1::2], entities, strict=True):
            assert entity_by_mention.setdefault(mention, entity) == entity
        parts[1::2] = [text for _, text in entities]
        assert row.text == "".join(parts)
    return entity_by_mention


@pytest.fixture(scope="module")
def new(stand_ins):
    return {mention: text for mention, (_, text) in stand_ins.items()}


def test_replaces_every_mention_and_preserves_format(stand_ins):
    for mention, (kind, surrogate) in stand_ins.items():
        assert surrogate != mention
        assert (
            surrogate.istitle()
            if kind == "given_name"
            else shape(surrogate) == shape(mention)
        )
    assert {kind for kind, _ in stand_ins.values()} == set(surrogates.ENTITY_KINDS)


def test_mentions_of_same_entity_get_consistent_surrogates(new):
    def surrogate_digits(mention):
        return re.sub(r"\D", "", new[mention])

    assert new["Jo.Doe7@mail.example.com"].lower() == new["jo.doe7@mail.example.com"]
    assert new["QUIMBY"] == new["Quimby"].upper()
    assert new["221B QUILL ST"] + "REET" == new["221B Quill Street"].upper()
    assert surrogate_digits("+1 (415) 555-0134") == "1" + surrogate_digits(
        "415-555-0134"
    )
    assert (
        surrogate_digits("+33 6 12 34 56 78")
        == "33" + surrogate_digits("06 12 34 56 78")[1:]
    )
    assert surrogate_digits("4111 1111 1111 1111") == new["4111111111111111"]


def test_name_surrogates_preserve_gender_and_script(new):
    for name in ("Maria", "John", "Анна", "Иван", "Ελένη"):
        (group,) = (
            names.split() for names in GIVEN_NAMES.values() if name in names.split()
        )
        assert new[name] in group
    assert re.fullmatch("[А-я]+ова", new["Петрова"]) and re.fullmatch(
        "[А-я]+ов", new["Петров"]
    )
    assert re.fullmatch("[Α-ω]+", new["Παππά"])
    assert re.fullmatch(r"[а-я]+@[а-я]+\.рф", new["иван@почта.рф"])


def test_address_surrogates_preserve_only_street_keywords(new):
    assert re.fullmatch(
        r"[1-9]\d\d[A-Z] (?!Quill)\w{5} Street", new["221B Quill Street"]
    )
    assert re.fullmatch(r"(?!Linden)\w{6}straße [1-9]\d", new["Lindenstraße 12"])
    assert re.fullmatch(r"[1-9], rue (?!Zorn)\w{4} \w{4}", new["7, rue Zorn Vela"])
    assert re.fullmatch(
        r"Rua dos (?!Lírios)\w{6}, [1-9]\d{3}", new["Rua dos Lírios, 1500"]
    )


def test_hexadecimal_credentials_stay_hexadecimal(new):
    for credential in ("1234567890123abcdef0", "ab00-11cd-22ef-33ab"):
        assert re.fullmatch("[0-9a-f-]+", new[credential])


def test_ip_card_and_iban_surrogates_are_valid(new):
    ipaddress.IPv4Address(new["10.0.200.31"])
    card_digits = [int(digit) for digit in reversed(new["4111111111111111"])]
    assert (
        sum(card_digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in card_digits[1::2])
    ) % 10 == 0
    iban = new["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def test_pii_free_texts_and_other_columns_are_unchanged(docs, replaced):
    assert_same_rows(replaced.drop("text", "entities"), docs.drop("text"))
    pii_free_filter = f"doc_id IS NULL OR doc_id < {len(PII_FREE_TEXTS)}"
    assert_same_rows(
        replaced.where(pii_free_filter).drop("entities"), docs.where(pii_free_filter)
    )


def test_has_mention_matches_full_regex_search(spark):
    lines = [re.sub(r"[][]", "", text) for text in ANNOTATED_PII_TEXTS[:-1]] + [
        "at fe:ab::cd, 山川@邮件.中国"
    ]
    texts = [
        line[start : start + n]
        for line in lines
        for start in range(len(line))
        for n in (9, 16, 30)
    ]
    expected = evaluate_expression(
        spark,
        lambda text: text.rlike(
            f"{START}(?:{STRUCTURED_ENTITY_PATTERN}|{PERSON_PATTERN})"
        ),
        texts,
    )
    assert set(expected) == {True, False}
    assert evaluate_expression(spark, has_mention, [*texts, "", None]) == [
        *expected,
        False,
        False,
    ]


def test_detects_all_given_names_as_whole_words_only(spark):
    names = " ".join(GIVEN_NAMES.values()).split()
    assert all(
        evaluate_expression(spark, has_mention, [*names, *map(str.upper, names)])
    )
    near_misses = [
        text for name in names for text in (f"{name}x", f"x{name}", name.lower())
    ]
    assert not any(evaluate_expression(spark, has_mention, near_misses))


def test_query_plan_has_no_python_udfs(replaced, capsys):
    replaced.explain()
    assert not re.search("Python|Pandas|MapInArrow", capsys.readouterr().out)


def test_surrogates_are_unique_in_small_value_space(spark, request):
    values = [f"{number:02d}" for number in range(60)]
    entities_df = make_df(
        spark, "kind string, value string", [("phone", value) for value in values]
    )
    assigned = surrogates.assign_surrogates(entities_df, KEY).collect()
    assert len(assigned) == len({row.surrogate for row in assigned} - set(values)) == 60
    request.getfixturevalue("without_broadcast")
    assert_same_rows(surrogates.assign_surrogates(entities_df, KEY), assigned)


@pytest.mark.parametrize("key", [KEY, KEY * 3])
def test_hmac_sha256_matches_standard_library(spark, key):
    actual = evaluate_expression(
        spark, lambda text: surrogates.hmac_sha256(text, key), ["é"]
    )
    assert actual == [hmac.digest(key, "é".encode(), "sha256").hex()]
