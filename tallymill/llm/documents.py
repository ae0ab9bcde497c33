"""Corpus table schemas and the document conventions shared by all operators.

A documents table has ``doc_id``, ``text`` and any other columns. Ids may be null or duplicated, so
operators identify rows by :func:`row_key` and apply their selections with :func:`replicate_rows`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.operators.layout import get_shuffle_partitions
from tallymill.scratch import materialize
from tallymill.sources.tables import input_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_COPIES_PER_CHUNK = 1 << 13


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``conversations`` from a directory of Parquet tables.

    Columns are cast to the types in ``CORPUS_SCHEMAS``, and columns not listed there are dropped.
    """
    raw_df = spark.read.parquet(input_path(data_dir, table))
    fields = [
        f for f in StructType.fromDDL(CORPUS_SCHEMAS[table]) if f.name in raw_df.columns
    ]
    return raw_df.select([F.col(field.name).cast(field.dataType) for field in fields])


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(null_to_empty(text))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(doc_id) % num_folds`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct("*")


def row_key(row: Column) -> Column:
    """Return a 16-byte hash that identifies a row by the values of all its columns."""
    with_text_hash = row.withField("text", F.sha2(row["text"], 256))
    return F.unhex(F.substring(F.sha2(F.to_json(with_text_hash), 256), 1, 32))


def replicate_rows(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each distinct row of ``docs``, unchanged, as many times as ``copy_counts`` specifies.

    ``copy_counts`` has ``row_key`` and ``copies``; counts for duplicate keys are summed. Rows are
    deduplicated before the single shuffle of the texts, so a hot key cannot overload a task.
    """
    copies = F.sum("copies").alias("copies")
    counts = materialize(
        copy_counts.filter("copies > 0").groupBy("row_key").agg(copies)
    )
    keyed_df = docs.select(row_struct().alias("row")).withColumn(
        "row_key", row_key(F.col("row"))
    )
    selected_df = keyed_df.dropDuplicates(["row_key"]).join(counts, "row_key")

    # Generate copies in chunks. Rows with several chunks are repartitioned to avoid skew.
    chunk_starts = F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_CHUNK))
    copy_indices = F.sequence(
        "first", F.least("copies", F.col("first") + (_COPIES_PER_CHUNK - 1))
    )
    chunks = selected_df.select("row", "copies", F.explode(chunk_starts).alias("first"))
    is_hot_key = F.col("copies") > _COPIES_PER_CHUNK
    if not counts.filter(is_hot_key).isEmpty():
        num_partitions = get_shuffle_partitions(docs.sparkSession)
        chunks = chunks.filter(~is_hot_key).union(
            chunks.filter(is_hot_key).repartition(num_partitions, "first")
        )
    return chunks.select("row", F.explode(copy_indices)).select("row.*")
