"""Pseudonymize personal data (PII) with keyed surrogates, using only DataFrame functions.

Names, street, e-mail and IP addresses, credentials, and phone, card, account and social security
numbers each get a surrogate of the same kind, format, script and gender. The mapping from entities
to surrogates is one-to-one across the whole corpus. Once a person's name is detected in a document,
every other occurrence of its words in that document is replaced as well.

Surrogates are derived from an HMAC of the value, so they cannot be reversed without the key. A
candidate that collides with a real value or another entity's surrogate is regenerated. Known given
names are the exception: they are permuted among themselves.

Only documents with a mention are copied or shuffled. Their intermediate tables contain real values,
so the shared folder needs the same protection as the input.

Edge cases: null texts, empty texts and texts without a mention are returned unchanged. Long texts
are scanned in full. Every row is returned once, even if its id is null or duplicated, and an empty
table gives an empty result. Other columns pass through, but an existing ``entities`` is replaced.
"""

import hashlib
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.personal_entities import (
    END,
    ENTITY_KINDS,
    NAME_WORD_PATTERN,
    PERSON_PATTERN,
    STRUCTURED_ENTITY_PATTERN,
    START,
    EntityKind,
    build_given_name_mapping,
    has_mention,
    interleave,
    classify_mention,
)
from quarterbook.operators.joins import lookup_join
from quarterbook.partitioning import fits_broadcast
from quarterbook.sources.workspace import materialize

ENTITIES_TYPE = "array<struct<kind: string, start: bigint, length: bigint>>"
# After this many collisions, assume the values of this length are exhausted and try longer ones.
ATTEMPTS_PER_LENGTH = 4


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``entities``, the kind and span of each.

    Spans use zero-based code point offsets into the rewritten text.
    """
    has_pii = has_mention(F.col("text"))
    pii_docs = docs.filter(has_pii).select(
        F.monotonically_increasing_id().alias("row"),
        _build_mention_pattern().alias("pattern"),
        F.struct("*").alias("doc"),
    )
    pii_docs = materialize(pii_docs, "personal-documents")
    mentions = materialize(_extract_mentions(pii_docs), "personal-mentions")
    surrogates = assign_surrogates(mentions.select("kind", "value").distinct(), key)
    replacements = _collect_replacements(
        lookup_join(mentions, surrogates, ["kind", "value"], "inner")
    )

    text = interleave(F.split("doc.text", F.col("pattern")), F.col("new.text"))
    doc = (
        F.col("doc").withField("text", text).withField("entities", F.col("new.entity"))
    )
    rewritten = (
        pii_docs.join(replacements, "row").select(doc.alias("doc")).select("doc.*")
    )
    unchanged = docs.filter(~has_pii).withColumn(
        "entities", F.array().cast(ENTITIES_TYPE)
    )
    return unchanged.unionByName(rewritten)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add a unique ``surrogate`` to distinct ``(kind, value)`` rows, avoiding real values.

    On a collision, the smallest ``(kind, value)`` keeps the candidate and the others retry. Once
    the candidates are small enough to broadcast, the reserved values are scanned without a shuffle.
    """
    pending = materialize(entities, "personal-entities")
    real_values = pending.filter("kind != 'given_name'").select(
        F.col("value").alias("surrogate")
    )
    assigned = pending.limit(0).withColumn("surrogate", F.col("value"))
    for attempt in count():
        candidates = materialize(
            _generate_candidates(pending, key, attempt), "surrogate-proposals"
        )
        reserved = real_values.union(assigned.select("surrogate"))
        if fits_broadcast(candidates):
            reserved = reserved.join(F.broadcast(candidates), "surrogate", "left_semi")
        # Reserved values have a null kind, which sorts first, so no candidate can claim them.
        accepted = (
            candidates.unionByName(reserved, allowMissingColumns=True)
            .groupBy("surrogate")
            .agg(F.min(F.struct("kind", "value")).alias("entity"))
            .select("entity.*", "surrogate")
            .dropna()
        )
        results = materialize(
            pending.join(accepted, ["kind", "value"], "left"), "surrogate-draws"
        )
        assigned = assigned.unionByName(results.dropna())
        pending = results.filter("surrogate IS NULL").drop("surrogate")
        if pending.isEmpty():
            return assigned


def hmac_sha256(message: Column, key: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def _build_mention_pattern() -> Column:
    """Build a per-document regex for structured entities and the words of its detected names."""
    names = F.regexp_extract_all("text", F.lit(START + PERSON_PATTERN), 1)
    words = F.array_distinct(
        F.regexp_extract_all(F.array_join(names, ","), F.lit(NAME_WORD_PATTERN), 0)
    )
    name_pattern = F.concat(
        F.lit(r"|(?=\p{Lu})(?iu:"), F.array_join(words, "|"), F.lit(f"){END}")
    )
    structured_pattern = F.lit(f"{START}(?:{STRUCTURED_ENTITY_PATTERN}")
    return F.concat_ws(
        "", structured_pattern, F.when(F.size(words) > 0, name_pattern), F.lit(")")
    )


def _extract_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return one row per mention, with its index and the length of the preceding ``gap``."""
    matches = F.regexp_extract_all("doc.text", "pattern", 0)
    gaps = F.transform(F.split("doc.text", F.col("pattern")), lambda gap: F.length(gap))
    return (
        pii_docs.select(
            "row",
            F.posexplode(F.arrays_zip(matches.alias("mention"), gaps.alias("gap"))),
        )
        .select("row", "pos", "col.*")
        .dropna()
        .withColumn("kind", classify_mention(F.col("mention")))
        .withColumn(
            "value", _dispatch_by_kind(lambda kind: kind.value(F.col("mention")))
        )
    )


def _generate_candidates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    seed = hmac_sha256(F.concat_ws("\0", "kind", "value", F.lit(str(attempt))), key)
    template = _lengthen_value(F.col("value"), attempt // ATTEMPTS_PER_LENGTH)
    surrogate = _dispatch_by_kind(
        lambda kind: kind.invent(F.col("template"), F.col("seed"))
    )
    if attempt == 0:
        name_map = build_given_name_mapping(key)
        mapped_name = F.map_from_arrays(
            F.lit(list(name_map)), F.lit(list(name_map.values()))
        )[F.col("value")]
        surrogate = F.coalesce(mapped_name, surrogate)
    seeded = entities.withColumns({"seed": seed, "template": template})
    return seeded.select("kind", "value", surrogate.alias("surrogate"))


def _lengthen_value(value: Column, steps: int) -> Column:
    """Lengthen a value, keeping its kind. IP addresses get three-digit octets, then more octets."""
    if not steps:
        return value
    extended = F.concat(F.repeat(F.left(value, F.lit(2)), steps), value)
    ip_address = ".".join(["100"] * (3 + steps))
    return F.when(F.col("kind") == "ip_address", ip_address).otherwise(extended)


def _collect_replacements(mentions: DataFrame) -> DataFrame:
    """Collect each document's replacement texts and spans in mention order."""
    text = _dispatch_by_kind(
        lambda kind: kind.write(F.col("mention"), F.col("surrogate"))
    )
    length = F.length("text").cast("long")
    end = F.sum(F.col("gap") + length).over(Window.partitionBy("row").orderBy("pos"))
    entity = F.struct("kind", (end - length).alias("start"), length.alias("length"))
    return (
        mentions.withColumn("text", text)
        .withColumn("entity", entity)
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "text", "entity"))).alias("new")
        )
    )


def _dispatch_by_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
    cases = (
        F.when(F.col("kind") == name, build_expr(kind))
        for name, kind in ENTITY_KINDS.items()
    )
    return F.coalesce(*cases)
