"""Store token ids as Arrow files of fixed-length sequences for zero-copy random access.

Documents are concatenated in ascending ``doc_id`` order and split into sequences. Each ``doc_id``
range becomes one shard in the Arrow IPC file format: a stream of record batches followed by a
footer that indexes them. Each row is one sequence:

- ``input_ids``: fixed-size list of 16-bit ids, or of 32-bit ids for a larger vocabulary
- ``attention_mask``: fixed-size list of Booleans, false for the padding at the end of a shard
- ``doc_ids``, ``doc_starts``: the documents that start in the sequence, and their offsets

The ``manifest`` table is written last and lists the shards in order. Each task attempt writes a
uniquely named file, so orphaned files from a lost executor are never listed or read.

Edge cases: a null text is treated as empty and yields only the EOS token. A long text spans as many
sequences as needed. Rows with a null id are dropped, and duplicate ids are deduplicated. An empty
table gives an empty manifest. Other columns are ignored.
"""

import os
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarterbook.llm.arrays import (
    to_list_array,
    from_list_array,
    offsets_to_parent_indices,
    split_text_batches,
)
from quarterbook.llm.corpus import deduplicate_by_id, text_or_empty
from quarterbook.llm.words import CachingWordEncoder, split_words
from quarterbook.partitioning import get_shuffle_partitions
from quarterbook.sources.filesystem import HadoopFolder

MANIFEST_NAME = "manifest"
# Tokenizer call overhead is as high as encoding a word, so words are batched with a separator.
WORDS_PER_CALL = 64
_WORD_SEPARATOR = "~"


@dataclass(frozen=True)
class TokenFileLayout:
    """Special token ids and sequence dimensions of the token files."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    layout: TokenFileLayout,
    by_word: bool = False,
) -> None:
    """Encode ``docs`` with a ``tokenizers`` file and write them to a new, shared ``folder``.

    Writes one shard per shuffle partition. ``by_word`` is several times faster because it encodes
    each distinct word once, but is only correct for tokenizers that split on and drop whitespace.
    """
    target = HadoopFolder(docs.sparkSession, folder)
    if target.glob("*"):
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    location = target.arrow_uri()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    max_token_id = max(tokenizer.get_vocab_size() - 1, layout.end_id, layout.pad_id)
    # Python workers reuse broadcast values across tasks, which also preserves the word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_text_batches(batches)
        if (first_slice := next(slices, None)) is None:
            return
        if "encode" not in worker_state.value:
            worker_state.value["encode"] = _make_text_encoder(
                worker_state.value["tokenizer"], by_word
            )
        packer = _SequencePacker(
            layout, np.uint16 if max_token_id < 1 << 16 else np.uint32
        )
        packed = packer.pack(chain([first_slice], slices), worker_state.value["encode"])
        yield _write_shard(location, TaskContext.get().partitionId(), packed)

    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    shards = (
        texts.repartitionByRange(get_shuffle_partitions(docs), "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            write_partition,
            "shard bigint, file string, sequences bigint, tokens bigint",
        )
    )
    # An unpartitioned window is safe here: there is at most one row per shuffle partition.
    shard_window = Window.orderBy("shard")
    shards.withColumns(
        {
            "first_sequence": F.sum("sequences").over(shard_window)
            - F.col("sequences"),
            "first_token": F.sum("tokens").over(shard_window) - F.col("tokens"),
        }
    ).write.parquet(f"{folder}/{MANIFEST_NAME}")


def read_token_documents(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read token files as ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optional ``ids``.

    ``start`` is the document's global token offset, excluding padding. The checksum covers the
    token ids, including EOS, as little-endian 32-bit integers.
    """
    location = HadoopFolder(spark, folder).arrow_uri()
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_shard(location, shard["file"]) as source:
                for doc_batch in _iter_document_batches(
                    pa.ipc.open_file(source), shard["first_token"]
                ):
                    yield doc_batch if with_ids else doc_batch.drop_columns("ids")

    manifest = spark.read.parquet(f"{folder}/{MANIFEST_NAME}")
    partitioned = manifest.repartitionById(
        get_shuffle_partitions(manifest), F.col("shard").cast("int")
    )
    return partitioned.mapInArrow(
        read_partition, f"{schema}, ids array<int>" if with_ids else schema
    )


class TokenSequences:
    """Random access for a data loader: ``sequences[i]`` returns ``(input_ids, attention_mask)``.

    Local shards are memory-mapped, and both Arrow arrays are zero-copy views of the file.
    """

    def __init__(self, folder: str):
        filesystem, path = _resolve_filesystem(folder)
        manifest = pq.read_table(
            f"{path}/{MANIFEST_NAME}", filesystem=filesystem
        ).sort_by("shard")
        self._folder = folder
        self._files = manifest["file"].to_pylist()
        self._firsts = manifest["first_sequence"].to_pylist()
        self._length = sum(manifest["sequences"].to_pylist())

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        index = range(self._length)[index]
        shard = bisect_right(self._firsts, index) - 1
        with _open_shard(self._folder, self._files[shard]) as source:
            reader = pa.ipc.open_file(source)
            batch_size = int(reader.schema.metadata[b"sequences_per_batch"])
            batch_index, row = divmod(index - self._firsts[shard], batch_size)
            batch = reader.get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values


class _SequencePacker:
    """Packs a stream of encoded documents into record batches of fixed-length sequences."""

    def __init__(self, layout: TokenFileLayout, id_dtype: type):
        self._layout = layout
        self._ids = np.empty(0, id_dtype)
        self._doc_ids = self._starts = np.empty(0, np.int64)

    def pack(
        self, docs: Iterable[pa.RecordBatch], encode: Callable
    ) -> Iterator[pa.RecordBatch]:
        """Yield full batches, then any remainder as a batch whose last sequence is padded."""
        tokens_per_batch = (
            self._layout.sequence_length * self._layout.sequences_per_batch
        )
        for batch in docs:
            self._append(batch["doc_id"].to_numpy(), *encode(batch["text"]))
            while len(self._ids) >= tokens_per_batch:
                yield self._take(tokens_per_batch)
        if len(self._ids):
            yield self._take(len(self._ids))

    def _append(
        self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        starts = len(self._ids) + offsets[:-1] + np.arange(len(doc_ids))
        ids_with_eos = np.insert(
            ids.astype(self._ids.dtype), offsets[1:], self._layout.end_id
        )
        self._ids = np.concatenate([self._ids, ids_with_eos])
        self._doc_ids = np.concatenate([self._doc_ids, doc_ids])
        self._starts = np.concatenate([self._starts, starts])

    def _take(self, num_tokens: int) -> pa.RecordBatch:
        seq_len = self._layout.sequence_length
        ids = np.pad(
            self._ids[:num_tokens],
            (0, -num_tokens % seq_len),
            constant_values=self._layout.pad_id,
        )
        doc_offsets = np.searchsorted(self._starts, np.arange(0, len(ids) + 1, seq_len))
        num_docs = doc_offsets[-1]
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < num_tokens, seq_len
            ),
            "doc_ids": to_list_array(self._doc_ids[:num_docs], doc_offsets),
            "doc_starts": to_list_array(
                (self._starts[:num_docs] % seq_len).astype(np.int32), doc_offsets
            ),
        }
        self._ids, self._doc_ids = self._ids[num_tokens:], self._doc_ids[num_docs:]
        self._starts = self._starts[num_docs:] - num_tokens
        metadata = {"sequences_per_batch": str(self._layout.sequences_per_batch)}
        return pa.record_batch(columns, metadata=metadata)


def _make_text_encoder(tokenizer: Tokenizer, by_word: bool) -> Callable:
    """Return a function that encodes an array of texts into token ids and offsets."""
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not by_word:
        return lambda texts: from_list_array(
            pa.array(encode(texts.to_pylist()), pa.list_(pa.int32()))
        )
    (separator_ids,) = encode([_WORD_SEPARATOR])

    def encode_words(words: pa.Array) -> pa.ListArray:
        """Encode each chunk of words as one text, or word by word if the separator is ambiguous."""
        ids, separator_masks = [], []
        for chunk in batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL):
            chunk_ids = np.array(
                encode([f" {_WORD_SEPARATOR} ".join([*chunk, ""])])[0], np.int32
            )
            is_separator = (
                chunk_ids == separator_ids[0]
                if len(separator_ids) == 1
                else np.zeros(0, bool)
            )
            if is_separator.sum() != len(chunk):
                chunk_ids = np.array(
                    [token for tokens in encode(chunk) for token in (*tokens, -1)],
                    np.int32,
                )
                is_separator = chunk_ids < 0
            ids.append(chunk_ids)
            separator_masks.append(is_separator)
        ids = np.concatenate(ids)
        is_separator = np.concatenate(separator_masks)
        return to_list_array(
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(words))),
        )

    caching_encoder = CachingWordEncoder(encode_words)
    return lambda texts: caching_encoder(split_words(texts))


def _write_shard(
    location: str, shard: int, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Write one shard file and return its manifest row."""
    filesystem, path = _resolve_filesystem(location)
    filename = f"shard-{shard:06d}-{uuid.uuid4().hex}.arrow"
    entry = {"shard": shard, "file": filename, "sequences": 0, "tokens": 0}
    first_batch = next(batches)
    with (
        filesystem.open_output_stream(f"{path}/{filename}") as sink,
        pa.ipc.new_file(sink, first_batch.schema) as writer,
    ):
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["sequences"] += batch.num_rows
            entry["tokens"] += batch["attention_mask"].values.true_count
    return pa.RecordBatch.from_pylist([entry])


def _iter_document_batches(
    reader: pa.ipc.RecordBatchFileReader, token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's documents, buffering the last one of each batch until it is complete."""
    ids = np.empty(0, "<u4")
    doc_ids = starts = np.empty(0, np.int64)
    for batch_index in range(reader.num_record_batches):
        batch = reader.get_batch(batch_index)
        doc_starts, row_offsets = from_list_array(batch["doc_starts"])
        new_starts = (
            len(ids)
            + offsets_to_parent_indices(row_offsets) * batch["input_ids"].type.list_size
            + doc_starts
        )
        starts = np.concatenate([starts, new_starts])
        doc_ids = np.concatenate([doc_ids, from_list_array(batch["doc_ids"])[0]])
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        ids = np.concatenate([ids, unpadded_ids.to_numpy()])
        yield _build_document_batch(doc_ids[:-1], ids, starts, token_offset)
        consumed = starts[-1]
        ids = ids[consumed:]
        doc_ids = doc_ids[-1:]
        starts = starts[-1:] - consumed
        token_offset += consumed
    yield _build_document_batch(doc_ids, ids, np.append(starts, len(ids)), token_offset)


def _build_document_batch(
    doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray, token_offset: int
) -> pa.RecordBatch:
    checksums = [
        zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": token_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": to_list_array(ids.view(np.int32), offsets),
        }
    )


def _open_shard(location: str, filename: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(f"{path}/{filename}")
    return filesystem.open_input_file(f"{path}/{filename}")


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI or a local path."""
    is_uri = ":" in location.split("/")[0]
    return fs.FileSystem.from_uri(
        location if is_uri else Path(location).absolute().as_uri()
    )
