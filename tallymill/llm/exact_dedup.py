"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

The index is built entirely with the DataFrame API and stored as three Parquet tables in one folder:

``directory``
    Maps the leading bits of a text's hash to a bucket (a hash range). The directory doubles while
    any bucket is over capacity, and each doubling splits only those buckets.
``entries``
    One row per document. The task that owns a bucket chains texts with the same hash and compares
    their bytes, so a hash collision never merges different texts. Each link in a chain is one
    distinct text, and only its first row stores the document.
``overflow``
    Splitting cannot shrink a bucket holding many duplicates of one text, so that bucket is salted
    across several pages, each assigned to a partition. This table merges matching links across
    pages, again by comparing bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill import storage
from tallymill.llm.documents import null_to_empty, row_key, row_struct
from tallymill.operators.layout import get_shuffle_partitions
from tallymill.scratch import materialize, new_scratch_path

# Cap the directory at 2 ** MAX_DEPTH slots so it stays small enough to broadcast.
MAX_DEPTH = 20
_KEY_BITS = 63
_MAX_DOUBLINGS = 3
_BUCKETS_PER_TASK = 4
_ENTRY_BYTES = 64
_CHAIN_LINK_KEYS = ["key", "page", "link"]


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of ASCII whitespace to one space, without trimming. Null becomes empty."""
    # Nearly all runs are single spaces, so the pattern skips them to avoid no-op replacements.
    return F.regexp_replace(null_to_empty(text), r"\s(?:\s+|(?<! ))", " ")


@dataclass(frozen=True)
class DuplicateIndex:
    """A persisted deduplication index, readable by any session with access to its folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read ``directory``, ``entries`` or ``overflow``."""
        return self.spark.read.parquet(storage.join(self.folder, name))

    def groups(self) -> DataFrame:
        """Return each indexed row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and hash."""
        columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        entries = self.table("entries")
        paged_df = entries.filter("is_paged").drop("keep_id", "group_size")
        joined_df = paged_df.join(self.table("overflow"), _CHAIN_LINK_KEYS)
        joined_df = joined_df.withColumn("kept", F.col("kept") & F.col("has_keeper"))
        return (
            entries.filter("NOT is_paged")
            .select(columns)
            .union(joined_df.select(columns))
        )

    def distinct_documents(self) -> DataFrame:
        """Return the canonical row of each duplicate group, with all columns unchanged."""
        candidates = self.table("entries").filter("kept")
        canonical_links = self.table("overflow").filter("has_keeper")
        paged_df = candidates.filter("is_paged").join(
            canonical_links, _CHAIN_LINK_KEYS, "left_semi"
        )
        return (
            candidates.filter("NOT is_paged")
            .select("row")
            .union(paged_df.select("row"))
            .select("row.*")
        )


def build_duplicate_index(
    docs: DataFrame,
    folder: str | None = None,
    *,
    task_bytes: int = 256 << 20,
    hash_bits: int = _KEY_BITS,
) -> DuplicateIndex:
    """Index ``docs`` by full text, writing the index to a new folder on shared storage.

    Texts are compared after :func:`normalize_whitespace`. Each duplicate group keeps the row with
    the smallest ``doc_id`` (nulls last), and identical rows are reduced to exactly one. Null and
    empty texts compare equal. Empty input produces an empty index.

    Each task owns a few adjacent buckets totaling about ``task_bytes`` of text, or less if the
    session has more shuffle partitions. Lowering ``hash_bits`` lengthens the collision chains but
    does not change the result.
    """
    index = DuplicateIndex(
        docs.sparkSession, folder or new_scratch_path(docs.sparkSession, "duplicates")
    )
    key = F.shiftrightunsigned(F.xxhash64(normalize_whitespace()), 64 - hash_bits)
    key = F.shiftleft(key, _KEY_BITS - hash_bits)
    keyed_df = docs.select(key.alias("key"), row_struct().alias("row"))

    load = F.sum(
        F.octet_length(null_to_empty("row.text")).cast("bigint") + _ENTRY_BYTES
    ).alias("load")
    load_histogram = materialize(
        keyed_df.groupBy(_directory_slot(MAX_DEPTH).alias("cell")).agg(load)
    )
    total_bytes = load_histogram.agg(F.sum("load")).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession), total_bytes // task_bytes
    )

    directory, depth = _grow_directory(load_histogram, total_bytes, num_partitions)
    directory.write.parquet(storage.join(index.folder, "directory"))
    entries = _build_hash_chains(
        _repartition_by_owner(keyed_df, index.table("directory"), depth, num_partitions)
    )
    entries.write.parquet(storage.join(index.folder, "entries"))
    _merge_overflow_pages(index.table("entries")).write.parquet(
        storage.join(index.folder, "overflow")
    )
    return index


def _grow_directory(
    load_histogram: DataFrame, total_bytes: int, num_partitions: int
) -> tuple[DataFrame, int]:
    """Return the directory (``slot``, ``bucket``, ``local_depth``, ``pages``) and global depth."""
    spark = load_histogram.sparkSession
    capacity = total_bytes // (_BUCKETS_PER_TASK * num_partitions) + 1

    # At smaller depths even the average bucket is over capacity, so there is no need to check them.
    depth = min((total_bytes // capacity).bit_length(), MAX_DEPTH)
    depth_limit = min(depth + _MAX_DOUBLINGS, MAX_DEPTH)
    slots = spark.range(1 << depth).toDF("slot").withColumn("local_depth", F.lit(depth))
    is_overfull = F.col("load") > capacity
    while True:
        bucket_loads = materialize(_with_bucket_loads(slots, load_histogram, depth))
        if depth == depth_limit or bucket_loads.filter(is_overfull).isEmpty():
            break
        child_slots = F.explode(
            F.array(F.col("slot") * 2, F.col("slot") * 2 + 1)
        ).alias("slot")
        local_depth = (F.col("local_depth") + is_overfull.cast("int")).alias(
            "local_depth"
        )
        slots = bucket_loads.select(child_slots, local_depth)
        depth = depth + 1

    num_pages = F.greatest(F.ceil(F.col("load") / capacity), F.lit(1)).alias("pages")
    return bucket_loads.select("slot", "bucket", "local_depth", num_pages), depth


def _with_bucket_loads(
    slots: DataFrame, load_histogram: DataFrame, depth: int
) -> DataFrame:
    """Add each slot's ``bucket``, identified by its first slot, and that bucket's ``load``."""
    slot = F.shiftright("cell", MAX_DEPTH - depth).alias("slot")
    slot_loads = load_histogram.groupBy(slot).agg(F.sum("load").alias("load"))
    slots_per_bucket = F.call_function(
        "shiftleft", F.lit(1), depth - F.col("local_depth")
    )
    return (
        slots.join(slot_loads, "slot", "left")
        .withColumn("bucket", F.col("slot") - F.col("slot") % slots_per_bucket)
        .withColumn("load", F.sum("load").over(Window.partitionBy("bucket")))
    )


def _directory_slot(depth: int) -> Column:
    return F.shiftright("key", _KEY_BITS - depth)


def _repartition_by_owner(
    keyed_df: DataFrame, directory: DataFrame, depth: int, num_partitions: int
) -> DataFrame:
    """Shuffle each row to its owning partition. This is the only shuffle of all the texts.

    Partitions cover equal key ranges, and a bucket's overflow pages go to subsequent partitions.
    """
    page = F.pmod(
        F.xxhash64("row.doc_id", F.spark_partition_id()), F.col("pages")
    ).alias("page")
    partition_id = (
        F.shiftright(F.col("bucket") * num_partitions, depth) + F.col("page")
    ) % num_partitions
    return (
        keyed_df.withColumn("slot", _directory_slot(depth))
        .join(F.broadcast(directory), "slot", "left")
        .select("key", "row", "bucket", page, (F.col("pages") > 1).alias("is_paged"))
        .withColumn("owner", partition_id.cast("int"))
        .repartitionById(num_partitions, "owner")
    )


def _build_hash_chains(partitioned_df: DataFrame) -> DataFrame:
    """Rank the distinct texts per hash and page, and find each text's first row and row count."""
    chain_window = Window.partitionBy("key", "page", "owner").orderBy("bytes")
    link_window = Window.partitionBy("key", "page", "owner", "bytes").orderBy(
        "precedence"
    )
    full_link_window = link_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    normalized_df = partitioned_df.withColumns(
        {"bytes": normalize_whitespace("row.text"), "precedence": _dedup_sort_key()}
    )
    chained_df = normalized_df.select(
        "bucket",
        "page",
        "is_paged",
        "key",
        F.dense_rank().over(chain_window).alias("link"),
        "precedence",
        F.col("precedence.doc_id").alias("doc_id"),
        F.min("precedence.doc_id").over(full_link_window).alias("keep_id"),
        F.count("*").over(full_link_window).alias("group_size"),
        (F.row_number().over(link_window) == 1).alias("kept"),
        F.sha2("bytes", 256).alias("text_sha256"),
        "row",
    )
    return chained_df.withColumn("row", F.when(F.col("kept"), F.col("row")))


def _merge_overflow_pages(entries: DataFrame) -> DataFrame:
    """Return cross-page group stats for each link in a paged bucket, reading one text per link."""
    candidates = entries.filter("is_paged AND kept")
    groups = candidates.groupBy("key", normalize_whitespace("row.text")).agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.min(F.struct("precedence", "page"))["page"].alias("first_page"),
        F.collect_list(F.struct("page", "link")).alias("links"),
    )
    links = groups.select(
        "key", F.inline("links"), "keep_id", "group_size", "first_page"
    )
    return links.withColumn("has_keeper", F.col("page") == F.col("first_page")).drop(
        "first_page"
    )


def _dedup_sort_key() -> Column:
    doc_id = F.col("row.doc_id")
    tie_breaker = row_key(F.col("row")).alias("row_key")
    return F.struct(
        doc_id.isNull().alias("lacks_id"), doc_id.alias("doc_id"), tie_breaker
    )
