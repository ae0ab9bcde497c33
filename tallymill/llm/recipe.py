"""Corpus preparation settings shared by the queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.documents import in_fold, read_corpus_table
from tallymill.llm.mixing import assign_cyclic_weights, mix_sources
from tallymill.llm.packing import pack_documents
from tallymill.llm.quality import QualityClassifier, fit_quality_classifier
from tallymill.llm.simhash import group_near_duplicates
from tallymill.llm.tokens import Vocabulary

MIN_QUALITY = 0.3
NUM_SHARDS = 24


def is_quality_holdout() -> Column:
    """Return whether a document is in the quality classifier's holdout set (one of five folds)."""
    return in_fold(0, 5)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the classifier on the labeled documents in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    return fit_quality_classifier(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicates by SimHash, with 3-word shingles and a Hamming distance of up to 2."""
    return group_near_duplicates(docs, shingle_words=3, max_distance=2)


def build_source_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and at most 3 epochs, preserving the word count."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), share=1.0, max_epochs=3
    )


def pack_into_pieces(docs: DataFrame) -> DataFrame:
    """Pack sequences of up to 2,048 tokens and return each piece's position, ``ids`` and CRC-32."""
    packed = pack_documents(
        docs, Vocabulary(docs.sparkSession), end_id=1, tiers=(512, 1024, 2048)
    )
    return packed.placed(
        packed.pieces().withColumn("ids_crc32", F.crc32("ids"))
    ).select(
        *(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("document", "tier", "step", "device", "ids"),
    )
