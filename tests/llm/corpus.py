"""Builders for small test corpora. All texts are synthetic, including the malformed ones."""

import random
import re
import string

from tests.building import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators also use for their internal columns.
CLASHING_COLUMNS = (
    "row size key score group digest kind value pattern ids copies kept word count period doc "
    "entry block shard weight target toxic a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE two",
    "one\N{NO-BREAK SPACE}two Ünï\0cödé 😀 漢字。\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|> <s> ~ it's 12.5%",
    "  spaces   and\n\n\nblank lines. " + "=" * 70,
]


def documents(spark, texts, sources=("a",)):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_clashing_columns(df):
    """Add columns whose names could collide with an operator's internal columns."""
    names = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def with_edge_case_rows(docs):
    """Add a duplicate of the last document, a row with a null ID and clashing columns."""
    last_doc_df = docs.orderBy("doc_id", ascending=False).limit(1)
    null_id_df = make_df(
        docs.sparkSession, DOCUMENT_SCHEMA, [(None, "no id here", None, None, None)]
    )
    return with_clashing_columns(docs.union(last_doc_df).union(null_id_df))


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 400) -> str:
    """Generate a text of synthetic words with a Zipf-like frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("kolamiresu"[int(digit)] for digit in str(n)) for n in word_ids
    )


def words_of(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing only A-Z."""
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)
