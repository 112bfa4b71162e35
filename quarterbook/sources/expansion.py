"""Decode binary files into rows. This is the single entry point for decoding bytes in Python."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.partitioning import spread

BATCH_BYTES = 4 * 1024 * 1024
ROW_OVERHEAD_BYTES = 256


def expand_files(
    files: DataFrame, expand: Callable[[str, bytes | None], Iterable[dict]], schema: str
) -> DataFrame:
    """Replace each file's ``content`` with the rows that ``expand(name, content)`` yields.

    The name is the first column; it and any other passthrough columns are repeated on every row.
    Output batches are bounded in size regardless of file size, which relies on each row reporting
    its payload size in ``size_bytes``. Columns of ``schema`` missing from a row are null.
    """
    passthrough_schema = files.drop("content").schema
    spark_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(spark_schema)
    name_column = passthrough_schema.names[0]

    def expand_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for index in range(batch.num_rows):
            (file,) = batch.slice(index, 1).to_pylist()
            content = file.pop("content")
            yield from (file | row for row in expand(file[name_column], content))

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for row in expand_batch(batch):
                buffer.append(row)
                buffer_bytes += ROW_OVERHEAD_BYTES + row.get("size_bytes", 0)
                if buffer_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return spread(files, name_column).mapInArrow(expand_batches, spark_schema)
