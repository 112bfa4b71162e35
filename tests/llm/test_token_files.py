"""Tests for token files: lossless round trip and zero-copy random access."""

import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarterbook.llm.queries import get_tokenizer_path
from quarterbook.llm.token_files import (
    TokenFileLayout,
    TokenSequences,
    read_token_documents,
    write_token_files,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "id_type"),
    [(WORDS, True, 1, pa.uint16()), (BYTES, False, 70_000, pa.uint32())],
)
def test_round_trip_preserves_token_ids_in_order(
    spark, tmp_path, name, by_word, end_id, id_type
):
    rng = random.Random(1)
    output_dir = str(tmp_path / "my tokens")
    texts = [
        generate_text(rng, 5000),
        *EDGE_CASE_TEXTS,
        '"" "',
        *(generate_text(rng, size) for size in range(40)),
    ]
    docs_df = with_edge_case_rows(documents(spark, texts)).repartition(3)
    layout = TokenFileLayout(end_id, sequence_length=16, sequences_per_batch=4)
    write_token_files(docs_df, output_dir, get_tokenizer_path(name), layout, by_word)
    # Simulate the partial shard a task leaves behind when its executor is lost.
    Path(output_dir, "shard-000000-lost.arrow").write_bytes(b"ARROW1")

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        for doc_id, (ids, start) in enumerate(
            zip(ids_per_doc, accumulate(map(len, ids_per_doc), initial=0))
        )
    ]
    assert_same_rows(read_token_documents(spark, output_dir), expected)

    sequences = TokenSequences(output_dir)
    allocated_before = pa.total_allocated_bytes()
    reversed_sequences = [sequences[index] for index in reversed(range(len(sequences)))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(
        len(row) == len(mask) == 16 and row.type == id_type
        for row, mask in reversed_sequences
    )
    unpadded_ids = [
        token_id
        for row, mask in reversed(reversed_sequences)
        for token_id in row.filter(mask).to_pylist()
    ]
    assert unpadded_ids == [token_id for ids in ids_per_doc for token_id in ids]


def test_empty_input_writes_no_sequences_and_existing_output_dir_raises(spark, out):
    args = (
        documents(spark, []),
        out,
        get_tokenizer_path(WORDS),
        TokenFileLayout(end_id=1),
    )
    write_token_files(*args)
    assert (
        len(TokenSequences(out)) == 0
        and read_token_documents(spark, out).collect() == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)
