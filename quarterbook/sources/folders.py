"""Read and write directories of raw files as ``(file_path, content)`` rows.

Listing and reading run on the executors, using PyArrow file systems. Spark's built-in file source
would list everything in one process, and would silently skip empty files and names that start
with ``_`` or ``.``.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.partitioning import get_shuffle_partitions, spread
from quarterbook.sources.filesystem import HadoopFolder
from quarterbook.sources.workspace import materialize

BYTES_PER_TASK = 16 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 4 * 1024

_LISTING_SCHEMA = "file_path string, is_folder boolean, size bigint"
_ENTRIES_PER_BATCH = 10_000
# File systems commonly limit a file name to 255 bytes.
_MAX_NAME_LENGTH = 200
# Added on both sides of each split in a long name, so that no path segment is empty, '.' or '..'.
_FILE_NAME_GUARD = "+"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files under ``folder``, with paths relative to it.

    The maximum file size is 2 GiB.
    """
    uri = HadoopFolder(spark, folder).arrow_uri()
    listing_df = list_folder(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = batch["file_path"]
            contents = []
            buffer_bytes = 0
            for files_read, path in enumerate(paths.to_pylist(), start=1):
                with file_system.open_input_file(f"{root}/{path}") as file:
                    contents.append(file.read())
                buffer_bytes += len(contents[-1])
                if buffer_bytes >= BYTES_PER_TASK or files_read == len(paths):
                    buffered_paths = paths[files_read - len(contents) : files_read]
                    yield pa.record_batch(
                        {"file_path": buffered_paths, "content": contents}
                    )
                    contents, buffer_bytes = [], 0

    (total_cost_bytes,) = listing_df.agg(
        F.sum(F.col("size") + FILE_OPEN_COST_BYTES)
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_cost_bytes or 0) // BYTES_PER_TASK
    )
    repartitioned_df = listing_df.repartition(num_partitions, "file_path")
    return repartitioned_df.mapInArrow(read_files, "file_path string, content binary")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_path, size)`` for all files under ``folder``, listing each level in parallel."""
    uri = HadoopFolder(spark, folder).arrow_uri()

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for parent in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            prefix = f"{parent}/" if parent else ""
            entries = file_system.get_file_info(FileSelector(f"{root}/{parent}"))
            for chunk in batched(entries, _ENTRIES_PER_BATCH):
                yield pa.record_batch(
                    {
                        "file_path": [prefix + entry.base_name for entry in chunk],
                        "is_folder": [
                            entry.type == FileType.Directory for entry in chunk
                        ],
                        "size": [entry.size or 0 for entry in chunk],
                    }
                )

    root_df = spark.range(0, 1, numPartitions=1).select(F.lit("").alias("file_path"))
    listing_df = level_df = materialize(
        root_df.mapInArrow(list_entries, _LISTING_SCHEMA), "listing"
    )
    while num_folders := (folders_df := level_df.filter("is_folder")).count():
        repartitioned_df = folders_df.repartition(
            min(num_folders, get_shuffle_partitions(folders_df)), "file_path"
        )
        level_df = materialize(
            repartitioned_df.mapInArrow(list_entries, _LISTING_SCHEMA), "listing"
        )
        listing_df = listing_df.union(level_df)
    return listing_df.filter("NOT is_folder").drop("is_folder")


def unpack_to_folder(files: DataFrame, folder: str) -> DataFrame:
    """Write ``files`` to a new shared directory from the executors, then read them back.

    Files are hash-sharded into one subdirectory per shuffle partition. Each path is
    percent-encoded into a single name to prevent path traversal and collisions. The returned
    rows have the original paths.
    """
    spark = files.sparkSession
    num_shards = get_shuffle_partitions(files)
    for subfolder in ("drafts", "shards"):
        HadoopFolder(spark, f"{folder}/{subfolder}").create()
    uri = HadoopFolder(spark, folder).arrow_uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(*batch.columns):
                _write_file(
                    file_system, root, num_shards, path.as_py(), content.as_buffer()
                )
            yield batch.select(["file_path"])

    files = spread(files.select("file_path", "content"), "file_path")
    files.mapInArrow(write_files, "file_path string").write.format("noop").mode(
        "append"
    ).save()
    encoded_path = F.regexp_replace("file_path", f"^[0-9]+|[{_FILE_NAME_GUARD}/]", "")
    return read_folder(spark, f"{folder}/shards").withColumn(
        "file_path", F.url_decode(encoded_path)
    )


def _write_file(
    file_system: FileSystem, root: str, num_shards: int, path: str, content: pa.Buffer
) -> None:
    """Write via a temporary file, so that a lost executor leaves no partial file in the shards."""
    segments = re.findall(f".{{1,{_MAX_NAME_LENGTH}}}", quote(path, safe=""))
    shard = zlib.crc32(path.encode()) % num_shards
    destination = (
        f"{root}/shards/{shard}/{_FILE_NAME_GUARD}"
        + f"{_FILE_NAME_GUARD}/{_FILE_NAME_GUARD}".join(segments)
    )
    file_system.create_dir(destination.rpartition("/")[0])
    temp_path = f"{root}/drafts/{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, destination)
