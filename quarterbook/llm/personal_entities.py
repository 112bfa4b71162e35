"""PII entity types: detection patterns, surrogate generation and surrogate formatting.

A *mention* is the raw matched text. Its *value* is the normalized form shared by all mentions of
the same entity, such as the digits of a phone number. A *surrogate* is a synthetic value with the
same structure, formatted to match each mention it replaces.
"""

import hmac
from collections.abc import Callable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, grouped by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Ana Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth "
    "Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lisa Lucía Maria "
    "María Marie Mary Monika Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula",
    (
        "latin",
        "male",
    ): "Ahmed Andreas Antonio Carlos Charles Daniel David Diego François George "
    "Hans James Javier Jean John José Joseph João Juan Jürgen Klaus Luis Michael Miguel Mohammed "
    "Paul Pedro Peter Pierre Richard Robert Stefan Thomas William Wolfgang",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
# Honorifics that precede a name.
TITLES = "Dr Dra Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Sr Sra Srta"
# Words that are capitalized in headings but are never part of a name.
NAME_STOPWORDS = "and at by for from has in is of on said the to was with"
# Particles that connect the parts of a name.
NAME_PARTICLES = "da de del della di do dos du van von"
# Suffixes that indicate a name's gender and are therefore preserved in surrogates.
GENDER_SUFFIXES = "a o ska ski ова ов ева ев ина ин ская ский а я α η ου ας ης ος"
# Street type keywords by position: after the street name, before it, or as a compound suffix.
STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street"
STREET_PREFIXES = "Avenida Avenue Boulevard Calle Piazza Rua Rue Travessa"
STREET_COMPOUND_SUFFIXES = "allee gasse platz strasse straße weg"
# Suffixes of config keys that hold a credential.
CREDENTIAL_KEYWORDS = "key passwd password secret token"
# Vowels and consonants used to generate surrogate words, by script.
ALPHABETS = {
    "Arabic": ("اوي", "بتجحدرسشعفقكلمنه"),
    "Cyrillic": ("аеиоу", "бвгдзклмнпрст"),
    "Greek": ("αεηιο", "βγδζκλμνπρτφ"),
    "Han": ("", "山川林海天文明安平华"),
    "Hebrew": ("אוי", "בגדזחלמנסרשת"),
    "Latin": ("aeiou", "bcdfghklmnprstvz"),
}

START = r"(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9a-fA-F]{1,4}+"
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
# Group by initial so the regex engine tries only a few alternatives at each position.
_ANY_GIVEN_NAME = "|".join(
    f"{initial}(?:{'|'.join(name[1:] for name in names)})"
    for initial, names in groupby(
        sorted([*_ALL_GIVEN_NAMES, *map(str.upper, _ALL_GIVEN_NAMES)]),
        lambda name: name[0],
    )
)
_TITLE = rf"(?:{'|'.join(TITLES.split())})\.? "
NAME_WORD_PATTERN = (
    rf"(?!{_TITLE}|(?i:{'|'.join(NAME_STOPWORDS.split())}){END})"
    rf"(?:\p{{Lu}}['’])?\p{{Lu}}[\p{{L}}\p{{M}}]{{1,40}}+{END}"
)
_NAME_SEPARATOR = rf"(?: \p{{Lu}}\.| (?:{'|'.join(NAME_PARTICLES.split())}))?[ -]"
# A match starts with a title or a known given name. Group 1 captures the person's name.
PERSON_PATTERN = (
    rf"(?=\p{{Lu}})(?:{_TITLE}|(?=(?:{_ANY_GIVEN_NAME}){END}))"
    rf"({NAME_WORD_PATTERN}(?:{_NAME_SEPARATOR}{NAME_WORD_PATTERN}){{0,3}})"
)

_AFTER, _BEFORE, _JOINED, _PARTICLE, _SETTING = (
    f"(?iu:{'|'.join(words.split())})"
    for words in (
        STREET_SUFFIXES,
        STREET_PREFIXES,
        STREET_COMPOUND_SUFFIXES,
        NAME_PARTICLES,
        CREDENTIAL_KEYWORDS,
    )
)
_HOUSE = r"[1-9]\d{0,4}+[A-Za-z]?"
_PROPER = r"\p{Lu}[\p{L}\p{M}]{1,40}"
_PREFIXED_STREET = rf"{_BEFORE}(?:(?: {_PARTICLE})? {_PROPER}+){{1,3}}"
_STREET_KEYWORD = rf"(?:{START}(?:{_AFTER}|{_BEFORE}|{_PARTICLE})|{_JOINED}){END}"
_ASSIGNED = r"""[=:] {0,3}["']?"""
_KEY_CHAR = r"[\w+/-]"


class EntityKind(NamedTuple):
    """Detection and replacement rules for one PII entity type.

    ``value`` normalizes a mention, ``invent`` generates a surrogate from (value, seed), and
    ``write`` formats it from (mention, surrogate). ``context`` is a lookaround that must match at
    the start of a mention, for types that ``pattern`` alone cannot identify.
    """

    pattern: str | None
    value: Callable[[Column], Column]
    invent: Callable[[Column, Column], Column]
    write: Callable[[Column, Column], Column]
    context: str = ""


def build_given_name_mapping(key: bytes) -> dict[str, str]:
    """Build a keyed permutation mapping each given name to another of the same script and gender."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.lower().split(), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        mapping |= dict(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping


def has_mention(text: Column) -> Column:
    """Return whether the text contains any PII, or false if it is null.

    Matching every pattern at every word is slow, so cheap prefilters run first: names are matched
    only at capital letters, numbers and streets only in texts with a digit, and the remaining
    types only in texts with their characteristic punctuation.
    """
    structured_pattern = f"{START}(?:{STRUCTURED_ENTITY_PATTERN})"
    maybe_ipv6_or_credential = text.rlike(f":{_HEXTET}:|{_ASSIGNED}{_KEY_CHAR}{{16}}")
    passes_prefilter = text.contains("@") | (
        (text.contains(":") | text.contains("=")) & maybe_ipv6_or_credential
    )
    has_address_or_credential = passes_prefilter & text.rlike(structured_pattern)
    has_numeric_entity = text.rlike(r"\d") & text.rlike(
        rf"(?=[\p{{Lu}}\d+(]){structured_pattern}"
    )
    has_name = text.rlike(rf"\p{{Lu}}(?<=(?={START}{PERSON_PATTERN}).)")
    return F.coalesce(
        has_address_or_credential | has_numeric_entity | has_name, F.lit(False)
    )


def classify_mention(mention: Column) -> Column:
    """Return the entity type of a mention. Types that need no context take precedence."""
    structured_matches = (
        F.when(mention.rlike(rf"^(?:{kind.pattern})\z"), name)
        for name, kind in sorted(
            ENTITY_KINDS.items(), key=lambda item: bool(item[1].context)
        )
        if kind.pattern
    )
    given_name_match = F.when(
        F.lower(mention).isin([name.lower() for name in _ALL_GIVEN_NAMES]), "given_name"
    )
    return F.coalesce(*structured_matches, given_name_match, F.lit("name"))


def look_alike(text: Column, seed: Column) -> Column:
    """Randomize digits, vowels and consonants within their script, preserving other characters."""

    def replace_char(char: Column, position: Column) -> Column:
        choices = F.when(char.rlike(r"\d"), "0123456789").when(
            ~char.rlike(r"\p{L}"), char
        )
        for script, (vowels, consonants) in ALPHABETS.items():
            choices = choices.when(F.lit(vowels).contains(char), vowels)
            choices = choices.when(char.rlike(rf"\p{{Is{script}}}"), consonants)
        return _seeded_char(choices.otherwise(ALPHABETS["Latin"][1]), seed, position)

    return F.array_join(F.transform(_split_chars(text), replace_char), "")


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate two string arrays into one string, alternating their elements."""
    return F.array_join(
        F.zip_with(segments, insertions, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _seeded_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), num_choices).cast("int")


def _seeded_char(choices: Column, seed: Column, position: Column) -> Column:
    return F.substr(
        choices, 1 + _seeded_index(seed, position, F.length(choices)), F.lit(1)
    )


def _split_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _extract_alphanumerics(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9A-Z]", "")


def _subscriber_digits(mention: Column) -> Column:
    """Return the last nine digits, which are the same with or without country and trunk codes."""
    return F.right(
        _extract_alphanumerics(F.regexp_replace(mention, r"^\+\d{1,3}[ .-]", "")),
        F.lit(9),
    )


def _generate_email(value: Column, seed: Column) -> Column:
    tld = F.regexp_extract(value, r"\.[^.]+\z", 0)
    return F.concat(look_alike(F.regexp_replace(value, r"\.[^.]+\z", ""), seed), tld)


def _generate_ip_address(value: Column, seed: Column) -> Column:
    """Generate a valid IPv4 address, preserving the number of digits in each octet."""

    def generate_octet(octet: Column, position: Column) -> Column:
        magnitude = F.length(octet) - 1
        return F.lit([0, 10, 100])[magnitude] + _seeded_index(
            seed, position, F.lit([10, 90, 156])[magnitude]
        )

    return F.array_join(
        F.transform(F.split(value, r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_hex(value: Column, seed: Column) -> Column:
    def replace_char(char: Column, position: Column) -> Column:
        choices = F.when(char.rlike(r"\d"), "0123456789").when(
            char.rlike("[a-f]"), "abcdef"
        )
        return _seeded_char(choices.otherwise(char), seed, position)

    return F.array_join(F.transform(_split_chars(value), replace_char), "")


def _generate_credential(value: Column, seed: Column) -> Column:
    is_hex = ~value.rlike("[g-z]")
    return F.when(is_hex, _generate_hex(value, seed)).otherwise(look_alike(value, seed))


def _normalize_street(mention: Column) -> Column:
    """Lowercase the address and replace keywords such as "Street" or "St" with a pipe."""
    return F.regexp_replace(F.lower(mention), _STREET_KEYWORD, "|")


def _generate_street(value: Column, seed: Column) -> Column:
    """Generate a street name and a house number with no leading zero."""
    return F.regexp_replace(look_alike(value, seed), r"(?<!\d)0", "1")


def _format_street(mention: Column, surrogate: Column) -> Column:
    keywords = F.regexp_extract_all(F.lower(mention), F.lit(_STREET_KEYWORD), 0)
    return _match_case(mention, interleave(F.split(surrogate, r"\|"), keywords))


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number with the same network digit, Luhn-valid if the original is."""

    def luhn_sum(digits: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        reversed_digits = _split_chars(F.reverse(digits)).cast("array<int>")
        terms = F.transform(
            reversed_digits, lambda d, i: F.when(i % 2 == 1, doubled[d]).otherwise(d)
        )
        return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)

    middle_digits = F.substr(value, F.lit(2), F.length(value) - 2)
    payload = F.concat(F.left(value, F.lit(1)), look_alike(middle_digits, seed))
    check_digit = F.pmod(
        luhn_sum(value) - luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    return F.concat(payload, check_digit.cast("string"))


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))
    account = F.upper(look_alike(F.lower(account), seed))
    chars = _split_chars(F.concat(account, country, F.lit("00")))
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_name(value: Column, seed: Column) -> Column:
    suffix_pattern = rf"(?<=..)(?:{'|'.join(GENDER_SUFFIXES.split())})\z"
    stem = look_alike(F.regexp_replace(value, suffix_pattern, ""), seed)
    return F.concat(stem, F.regexp_extract(value, suffix_pattern, 0))


def _make_layout_formatter(
    normalize: Callable[[Column], Column],
) -> Callable[[Column, Column], Column]:
    """Return a formatter that applies the mention's prefix and separators to a surrogate."""

    def format_surrogate(mention: Column, surrogate: Column) -> Column:
        prefix_length = F.length(_extract_alphanumerics(mention)) - F.length(
            normalize(mention)
        )
        chars = _split_chars(
            F.concat(F.left(_extract_alphanumerics(mention), prefix_length), surrogate)
        )
        return interleave(F.split(mention, "[0-9A-Z]"), chars)

    return format_surrogate


def _match_case(mention: Column, surrogate: Column) -> Column:
    def copy_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    mixed_case = F.array_join(
        F.zip_with(_split_chars(mention), _split_chars(surrogate), copy_case), ""
    )
    return F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(mixed_case)


# Listed in match order. Names have no pattern because their words are detected per document.
ENTITY_KINDS = {
    "email": EntityKind(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
        F.lower,
        _generate_email,
        _match_case,
    ),
    "credential": EntityKind(
        rf"(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z]){_KEY_CHAR}{{16,}}+{END}",
        F.lower,
        _generate_credential,
        _match_case,
        context=rf"""(?={_KEY_CHAR}{{16}})(?<={_SETTING}["']? {{0,3}}{_ASSIGNED})""",
    ),
    "iban": EntityKind(
        rf"[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{2}}(?: ?\d{{4}}){{1,5}}(?: ?\d{{1,3}})?{END}",
        _extract_alphanumerics,
        _generate_iban,
        _make_layout_formatter(_extract_alphanumerics),
    ),
    "ip_address": EntityKind(
        rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
        F.lower,
        _generate_ip_address,
        lambda mention, surrogate: surrogate,
    ),
    "ipv6_address": EntityKind(
        rf"(?:{_HEXTET}:){{2}}"
        rf"(?:(?:{_HEXTET}:){{5}}{_HEXTET}|(?:{_HEXTET}:){{0,4}}(?::{_HEXTET}){{1,5}}){END}",
        F.lower,
        _generate_hex,
        _match_case,
    ),
    "card": EntityKind(
        r"(?=\d)(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
        _extract_alphanumerics,
        _generate_card_number,
        _make_layout_formatter(_extract_alphanumerics),
    ),
    "social_security": EntityKind(
        r"\d{3}-\d\d-\d{4}(?!\d)",
        _extract_alphanumerics,
        look_alike,
        _make_layout_formatter(_extract_alphanumerics),
    ),
    "phone": EntityKind(
        r"(?=[+(\d])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\(?\d\)?){6,13}[ .-]?\d|0\d(?:[ .]\d\d){4})(?!\d)",
        _subscriber_digits,
        look_alike,
        _make_layout_formatter(_subscriber_digits),
    ),
    "street_address": EntityKind(
        rf"(?:(?=\d)(?<!\d[.,:-]){_HOUSE}(?:(?: {_PROPER}+){{1,3}} (?=\p{{Lu}}){_AFTER}"
        rf"|,? {_PREFIXED_STREET})|(?=\p{{Lu}})(?:{_PREFIXED_STREET},?|{_PROPER}{_JOINED}) {_HOUSE}"
        rf"(?![ .-]\d)){END}",
        _normalize_street,
        _generate_street,
        _format_street,
    ),
    "given_name": EntityKind(None, F.lower, _generate_name, _match_case),
    "name": EntityKind(None, F.lower, _generate_name, _match_case),
}
STRUCTURED_ENTITY_PATTERN = "|".join(
    kind.context + kind.pattern for kind in ENTITY_KINDS.values() if kind.pattern
)
