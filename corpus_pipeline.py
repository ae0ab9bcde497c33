"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. All
stages except the last return input rows with every column unchanged, regardless of column name.
Null text is treated as empty, IDs may be null or duplicated, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import recipe
from tallymill.llm.documents import read_corpus_table, replicate_rows
from tallymill.llm.exact_dedup import build_duplicate_index
from tallymill.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents in ``data_dir``."""
    return docs.filter(
        recipe.train_quality_classifier(spark, data_dir).score() >= recipe.MIN_QUALITY
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping one row with the smallest ID."""
    return build_duplicate_index(docs).distinct_documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest ID per cluster."""
    representatives = recipe.find_near_duplicates(docs).filter("kept")
    return replicate_rows(docs, representatives.withColumn("copies", F.lit(1)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample rows to match the source weights, emitting each row zero to three times."""
    return replicate_rows(docs, recipe.build_source_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return each sequence segment with its token IDs."""
    return recipe.pack_into_pieces(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
