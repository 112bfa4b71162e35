"""Distributed SentencePiece encoding and decoding, using a max-plus scan over text chunks.

Long documents are split into chunks at fixed offsets, even mid-word. Tasks compute each chunk's
transfer matrix between its boundary states. A tree reduction over a document's small matrices
resolves the state at every boundary, after which each chunk is encoded independently. Single-chunk
documents have no boundaries to resolve and are encoded without a shuffle. The token IDs match those
of the ``sentencepiece`` library, which is used here only to load the model and normalize text.

Edge cases: null or empty text produces no IDs. Each input row produces one output row, even if its
ID is null or duplicated, and an empty table produces no rows. Only the columns in ``keep`` are
passed through. A model without byte fallback emits one unknown ID per out-of-vocabulary character.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from quarterbook.llm.arrays import (
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    slice_by_size,
    split_text_batches,
)
from quarterbook.llm.corpus import text_or_empty
from quarterbook.llm.piece_lattice import ViterbiSegmenter, find_best_states
from quarterbook.llm.words import CachingWordEncoder, TokenizedTexts, index_words
from quarterbook.partitioning import get_shuffle_partitions
from quarterbook.sources.workspace import materialize

# SentencePiece's whitespace marker and the surface form of its unknown token.
SPACE, UNKNOWN_SURFACE = "▁", " ⁇ "

_DECODE_BATCH_IDS = 1 << 20


class PieceModel:
    """A BPE or unigram SentencePiece model, loaded once and serialized to the executors."""

    def __init__(self, model_file: str):
        self._definition = Path(model_file).read_bytes()
        processor = self._library()
        pieces, byte_ids, surfaces = {}, {}, []
        for piece_id, text in enumerate(
            map(processor.id_to_piece, range(processor.get_piece_size()))
        ):
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(text[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif processor.is_unknown(piece_id):
                surfaces.append(UNKNOWN_SURFACE.encode())
            elif processor.is_control(piece_id) or processor.is_unused(piece_id):
                surfaces.append(b"")
            else:
                surfaces.append(text.replace(SPACE, " ").encode())
                pieces[text] = piece_id, processor.get_score(piece_id)
        ids_by_byte = [piece_id for _, piece_id in sorted(byte_ids.items())]
        self.segmenter = ViterbiSegmenter(
            pieces, _merges(processor), processor.unk_id(), ids_by_byte
        )
        self._unknown = processor.unk_id()
        self._surfaces = pa.array(surfaces)
        self._prefix = b" " if processor.normalize("a").startswith(SPACE) else b""
        self._has_words = all(SPACE not in text.lstrip(SPACE) for text in pieces)
        # User-defined symbols have no score and follow special rules, so verify their encoding.
        unscored_pieces = [text for text, (_, score) in pieces.items() if score == 0]
        encoded = self.segmenter.encode(
            pa.array(processor.normalize(["", *unscored_pieces]))
        )
        if encoded.to_pylist() != processor.encode(["", *unscored_pieces]):
            raise ValueError(f"{model_file} is not a plain BPE or unigram model")

    def normalizer(self):
        """Return a function that normalizes an array of texts."""
        processor = self._library()
        return lambda texts: pa.array(
            map(processor.normalize, texts.to_pylist()), pa.string()
        )

    def tracer(self):
        """Return a function that encodes an array of normalized texts to best-path token IDs."""
        encode = CachingWordEncoder(self.segmenter.encode)
        return lambda texts: to_list_array(*encode(self._words(texts)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        flat_ids = pc.list_flatten(ids).fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(flat_ids), list_offsets(ids)), b""
        )
        texts = (text.removeprefix(self._prefix) for text in joined.to_pylist())
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def _words(self, texts: pa.Array) -> TokenizedTexts:
        """Split before each run of spaces, unless the model has pieces that span word boundaries."""
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        content = b"".join(texts.cast(pa.binary()).to_pylist())
        is_word_start = np.zeros(len(content) + 1, bool)
        if self._has_words:
            data, (byte0, byte1, byte2) = (
                np.frombuffer(content + bytes(3), np.uint8),
                SPACE.encode(),
            )
            is_word_start = (
                (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
            )
            is_word_start[3:] &= ~is_word_start[:-3]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, content))
        )
        return index_words(to_list_array(words, np.searchsorted(word_offsets, offsets)))


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    chunk_chars: int = 32_768,
) -> DataFrame:
    """Tokenize each row's full ``text`` and return its ``keep`` columns and token ``ids``.

    ``round_trip`` indicates whether the IDs decode to exactly the original text. It is false when
    the model's normalization is lossy, as with a literal "▁".
    """
    if chunk_chars < model.segmenter.longest:
        raise ValueError(
            f"A chunk must hold the longest piece: {model.segmenter.longest}"
        )
    df = docs.select(F.struct(*keep).alias("kept"), text_or_empty().alias("text"))
    is_long = F.length("text") > chunk_chars
    encoded_short = _encode_short_documents(df.filter(~is_long), model)
    encoded_long = _encode_long_documents(df.filter(is_long), model, chunk_chars)
    return encoded_short.unionByName(encoded_long).select("kept.*", "ids", "round_trip")


def decode_ids(model: PieceModel, ids: str = "ids") -> Column:
    """Decode a column of token IDs to text. Null decodes to an empty string.

    The result is the original text after the model's normalization. Out-of-vocabulary IDs decode
    as the unknown token, and invalid UTF-8 bytes as U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        batch_slices = slice_by_size(np.diff(list_offsets(id_lists)), _DECODE_BATCH_IDS)
        return pa.concat_arrays(
            [model.decode(id_lists[batch_slice]) for batch_slice in batch_slices]
        )

    return decode(ids)


def _encode_short_documents(df: DataFrame, model: PieceModel) -> DataFrame:
    """Encode single-chunk documents and verify the round trip in the same Python worker."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize = model.normalizer()
        encode = model.tracer()
        for batch in split_text_batches(batches):
            ids = encode(normalize(batch["text"]))
            is_lossless = pc.equal(model.decode(ids), batch["text"])
            yield pa.record_batch(
                {"kept": batch["kept"], "ids": ids, "round_trip": is_lossless}
            )

    return df.mapInArrow(
        encode_batches,
        _build_output_schema(df, ["kept"], "ids array<int>, round_trip boolean"),
    )


def _encode_long_documents(
    df: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    """Encode long documents in chunks. Only the matrices and final IDs are grouped by document."""
    passthrough = F.struct("kept", F.xxhash64("text").alias("digest"))
    with_row_ids = df.withColumns(
        {"kept": passthrough, "row": F.monotonically_increasing_id()}
    )
    chunks = materialize(
        _split_into_chunks(with_row_ids, model, chunk_chars), "text-chunks"
    )
    chunks = chunks.repartition(get_shuffle_partitions(df), "row", "chunk")
    boundaries = (
        _compute_transfer_matrices(chunks, model)
        .groupBy("row")
        .applyInArrow(
            _resolve_chunk_boundaries,
            "row bigint, chunk bigint, skip bigint, reach bigint",
        )
    )
    start = F.col("begin") + F.col("skip")
    stop = F.col("end") + F.col("reach")
    aligned_chunks = chunks.join(boundaries, ["row", "chunk"]).select(
        "kept", "row", "chunk", F.substr("text", start + 1, stop - start).alias("text")
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    is_lossless = F.xxhash64(decode_ids(model)) == F.col("kept.digest")
    return (
        _encode_best_paths(aligned_chunks, model)
        .groupBy("row")
        .agg(
            F.first("kept").alias("kept"), F.flatten(sorted_chunks["ids"]).alias("ids")
        )
        .select("kept.kept", "ids", is_lossless.alias("round_trip"))
    )


def _split_into_chunks(df: DataFrame, model: PieceModel, chunk_chars: int) -> DataFrame:
    """Normalize texts and split them into chunks, each ``text[begin:end]`` plus overlap margins."""
    margin = model.segmenter.longest

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize = model.normalizer()
        for batch in split_text_batches(batches):
            for index, text in enumerate(normalize(batch["text"]).to_pylist()):
                starts = np.arange(0, max(1, len(text)), chunk_chars)
                context_starts = np.maximum(starts - margin, 0)
                doc_metadata = batch.select(["kept", "row"]).take(
                    np.full(len(starts), index)
                )
                yield pa.record_batch(
                    {
                        "kept": doc_metadata["kept"],
                        "row": doc_metadata["row"],
                        "chunk": starts // chunk_chars,
                        "begin": starts - context_starts,
                        "end": np.minimum(starts + chunk_chars, len(text))
                        - context_starts,
                        "text": [
                            text[a : b + chunk_chars + margin]
                            for a, b in zip(context_starts, starts)
                        ],
                    }
                )

    added_ddl = "chunk bigint, begin bigint, end bigint, text string"
    return df.mapInArrow(
        chunk_batches, _build_output_schema(df, ["kept", "row"], added_ddl)
    )


def _compute_transfer_matrices(chunks: DataFrame, model: PieceModel) -> DataFrame:
    def compute_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            spans = batch.select(["text", "begin", "end"]).to_pylist()
            matrices, overhangs = zip(
                *(model.segmenter.transfer(**span) for span in spans)
            )
            yield (
                batch.select(["row", "chunk"])
                .append_column("matrix", [matrix.ravel() for matrix in matrices])
                .append_column("reaches", overhangs)
            )

    output_schema = (
        "row bigint, chunk bigint, matrix array<double>, reaches array<bigint>"
    )
    return chunks.mapInArrow(compute_matrices, output_schema)


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Align one document's chunk boundaries with the token boundaries on its best path.

    ``skip`` counts a chunk's leading characters that belong to the previous chunk's last token.
    ``reach`` counts the characters by which its own last token extends into the next chunk.
    """
    chunks = chunks.sort_by("chunk")
    candidate_overhangs = chunks["reaches"].to_pylist()
    matrices = [
        matrix.values.to_numpy().reshape(-1, len(candidates))
        for matrix, candidates in zip(chunks["matrix"], candidate_overhangs)
    ]
    overhangs = [
        candidates[state]
        for candidates, state in zip(candidate_overhangs, find_best_states(matrices))
    ]
    return pa.table(
        {
            "row": chunks["row"],
            "chunk": chunks["chunk"],
            "skip": [0, *overhangs[:-1]],
            "reach": overhangs,
        }
    )


def _encode_best_paths(aligned_chunks: DataFrame, model: PieceModel) -> DataFrame:
    """Replace each chunk's normalized ``text`` with the token ``ids`` on its best path."""
    passthrough_cols = ["kept", "row", "chunk"]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = model.tracer()
        for batch in split_text_batches(batches):
            yield batch.select(passthrough_cols).append_column(
                "ids", encode(batch["text"])
            )

    return aligned_chunks.mapInArrow(
        encode_batches,
        _build_output_schema(aligned_chunks, passthrough_cols, "ids array<int>"),
    )


def _build_output_schema(
    df: DataFrame, carried: Sequence[str], added_ddl: str
) -> StructType:
    return StructType([*df.select(*carried).schema, *StructType.fromDDL(added_ddl)])


def _merges(processor: SentencePieceProcessor) -> bool:
    """Return whether the model is BPE, which the library reveals only by failing n-best encoding."""
    try:
        return not processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
