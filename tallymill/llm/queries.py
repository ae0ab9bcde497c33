"""Predefined corpus-level queries. Each takes a SparkSession and a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import recipe
from tallymill.llm.documents import in_fold, read_corpus_table
from tallymill.llm.exact_dedup import build_duplicate_index
from tallymill.llm.language import fit_language_identifier
from tallymill.llm.ppm import score_documents
from tallymill.llm.sharding import assign_shards


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents.

    ``lang_pred`` is the top-scoring language, even when it is ``rejected`` as a poor fit.
    """
    docs = _read_documents(spark, data_dir)
    is_holdout = in_fold(2, 4)
    prediction = fit_language_identifier(docs.filter(~is_holdout)).identify()
    return docs.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id",
        "held_out",
        F.col("guess.best").alias("lang_pred"),
        F.col("guess.confidence").alias("score"),
        "guess.cross_entropy",
        "guess.rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document (``taken``) and its source's target."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    mix = recipe.build_source_mix(_read_documents(spark, data_dir))
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = recipe.find_near_duplicates(_read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id", "group_size", "kept")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact text deduplication, ignoring whitespace."""
    return build_duplicate_index(_read_documents(spark, data_dir)).groups()


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts.

    Changing the shard count recomputes all boundaries, so ``grown_shard`` is always null.
    """
    return assign_shards(_read_documents(spark, data_dir), recipe.NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return recipe.pack_into_pieces(_read_documents(spark, data_dir)).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on four fifths of the labels."""
    scored = _read_documents(spark, data_dir).select(
        "doc_id",
        recipe.is_quality_holdout().alias("held_out"),
        recipe.train_quality_classifier(spark, data_dir).score().alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.MIN_QUALITY).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's predictability with a model trained on six sevenths of the corpus."""
    scores = score_documents(
        _read_documents(spark, data_dir), is_training=~in_fold(2, 7)
    )
    with_holdout_flag = scores.withColumn("is_training", ~F.col("is_training"))
    return with_holdout_flag.withColumnRenamed("is_training", "held_out")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
