"""Corpus table reader and preprocessing helpers shared by several operators."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.text import verbatim
from quarterbook.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def held_out(num_folds: int) -> Column:
    """Check whether a row is in the holdout fold. Rows with a null ID are always held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return F.coalesce(fold == 0, F.lit(True))


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop null IDs and keep one row per ID, the greatest by its other orderable columns.

    Only the ID column is read and shuffled unless there are duplicates.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    orderable_cols = [
        verbatim(name)
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    ]
    max_row = F.max_by(F.struct("*"), F.struct(orderable_cols))
    return df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")
