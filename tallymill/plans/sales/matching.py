"""Fuzzy matching to canonicalize publisher names and group titles into series."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.casts import finite_or_null
from tallymill.functions.text import normalize_for_matching
from tallymill.operators.joins import LookupTable
from tallymill.operators.spelling import cluster_spelling_variants
from tallymill.operators.summaries import stable_max_by
from tallymill.scratch import materialize

# Below this length, a one-character difference usually indicates a different name, not a typo.
MIN_TYPO_LENGTH = 8
# Words that always mark an edition suffix, even if the dataset is too small to infer them.
EDITION_WORDS = ("edition", "version", "remastered")
# Longer suffixes are treated as part of the title rather than as an edition name.
MAX_EDITION_WORDS = 6

_SUBTITLE_PATTERN = r'(?s)(?<=\S)(?:\s*[:(\["]|,\s|\s[-–—]\s).*'
_NUMBER_PATTERN = r"\d+(?:st|nd|rd|th)?|x{1,2}|x{0,2}(?:i[vx]|vi{0,3}|i{1,3})"
_SEQUEL_NUMBER_PATTERN = (
    rf"(?i)(?<!\Athe) (?:part |vol\.? )?(?:{_NUMBER_PATTERN})[^\pL\pN]*+\z"
)
_NON_WORD_PATTERN = r"[^\p{L}\p{N} ]"
_ACCENTED = "".join(
    c for c in map(chr, range(0xC0, 0x180)) if unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def canonicalize_publishers(raw: DataFrame) -> DataFrame:
    """Map each publisher spelling to the most frequent spelling in its cluster.

    Two spellings match if they are equal or one edit apart, ignoring ASCII case and punctuation.
    Clusters are the connected components of these matches.
    """
    spelling_counts = materialize(
        raw.filter(F.isnotnull("publisher"))
        .groupBy("publisher")
        .agg(F.count("*").alias("row_count"))
        .withColumn("form", normalize_for_matching("publisher"))
    )
    form_counts = spelling_counts.groupBy("form").count()
    cluster_lookup = LookupTable(
        cluster_spelling_variants(form_counts, "form", MIN_TYPO_LENGTH),
        ["form"],
        "count",
    )
    clustered = cluster_lookup.attach(spelling_counts)
    canonical_names = clustered.groupBy("spelling_group").agg(
        stable_max_by("publisher", "row_count").alias("canonical_publisher"),
        F.count("*").alias("group_size"),
        F.count("*").alias("count"),
    )
    canonicalized = LookupTable(canonical_names, ["spelling_group"], "count").attach(
        clustered
    )
    return canonicalized.select(
        "publisher", "row_count", "canonical_publisher", "group_size"
    )


def assign_title_series(staged: DataFrame) -> DataFrame:
    """Return one row per title with its ``series_id`` and total ``releases`` and ``sales``.

    Titles are normalized to a stem by lowercasing and removing the subtitle, trailing sequel
    number, accents and symbols. Edition suffixes are then stripped. Stems one edit apart are merged
    only if their best-selling releases share a publisher, since unrelated names are often that close.
    Titles whose stem has no letters or digits form a single group with a null ``heading``.
    """
    sales = finite_or_null("global_sales")
    titles = materialize(
        staged.groupBy("name")
        .agg(
            F.count("*").alias("releases"),
            F.sum(sales).alias("sales"),
            F.max(F.struct(sales.alias("sales"), "publisher")).alias("best"),
        )
        .withColumn("heading", _extract_base_title(F.col("name")))
        .withColumn("stem", _normalize_title(F.col("heading")))
    )
    stem_stats = titles.groupBy("stem").agg(
        F.count("*").alias("count"), F.max("best").alias("best")
    )
    stems = materialize(_with_core_titles(materialize(stem_stats)))

    core_titles = stems.groupBy("core").agg(
        normalize_for_matching(F.max("best")["publisher"]).alias("owner")
    )
    series_clusters = cluster_spelling_variants(
        core_titles, "core", MIN_TYPO_LENGTH, within=["owner"]
    )
    series_by_stem = stems.join(series_clusters, "core").select(
        "stem", "count", F.col("spelling_group").alias("series_id")
    )
    titles_with_series = LookupTable(series_by_stem, ["stem"], "count").attach(titles)
    base_title = F.when(F.col("stem") != "", F.col("heading")).alias("heading")
    return titles_with_series.select(
        "series_id", base_title, "name", "releases", "sales"
    )


def aggregate_series_sales(staged: DataFrame) -> DataFrame:
    """Aggregate sales for each series found by :func:`assign_title_series`.

    Each series is named after the base title with the most releases.
    """
    base_title_stats = (
        assign_title_series(staged)
        .groupBy("series_id", "heading")
        .agg(
            F.count("*").alias("titles"),
            F.sum("releases").alias("releases"),
            F.sum("sales").alias("sales"),
            F.max(F.struct("sales", "name")).alias("best"),
        )
    )
    series_stats = base_title_stats.groupBy("series_id").agg(
        stable_max_by("heading", "releases").alias("series"),
        F.sum("titles").alias("num_titles"),
        F.sum("releases").alias("num_releases"),
        F.sum("sales").alias("total_global_sales"),
        F.max("best")["name"].alias("top_title"),
    )
    return series_stats.drop("series_id")


def _extract_base_title(title: Column) -> Column:
    """Strip the subtitle and sequel number, e.g. ``Oath IV: Dawn`` becomes ``Oath``."""
    trimmed = F.trim(F.regexp_replace(title, r"[\s\p{Z}]+", " "))
    return F.regexp_replace(
        F.regexp_replace(trimmed, _SUBTITLE_PATTERN, ""), _SEQUEL_NUMBER_PATTERN, ""
    )


def _normalize_title(title: Column) -> Column:
    is_ascii = F.octet_length(title) == F.length(title)
    unaccented = F.translate(F.lower(F.upper(title)), _ACCENTED, _UNACCENTED)
    case_folded = F.when(is_ascii, F.lower(title)).otherwise(unaccented)
    return F.trim(F.regexp_replace(case_folded, _NON_WORD_PATTERN, ""))


def _with_core_titles(
    stems: DataFrame, min_series: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Add ``core``: the stem without spaces, its edition suffix or the sequel number before it.

    Edition suffixes such as "gold pack" are inferred from the data, regardless of language. A suffix
    qualifies if removing it yields a known stem for at least ``min_series`` of the stems ending in
    it, and for at least a ``min_share`` fraction of them. A stem ending in a one-word edition suffix
    is also treated as an edition of its longest prefix that is a known stem.
    """
    suffix_length = F.col("words")
    prefix = F.col("start")
    num_spaces = F.regexp_count("stem", F.lit(" "))
    candidate_lengths = F.explode(
        F.sequence(F.lit(1), F.least(num_spaces, F.lit(MAX_EDITION_WORDS)))
    )
    raw_prefix = F.call_function(
        "substring_index", "stem", F.lit(" "), num_spaces + 1 - suffix_length
    )
    splits = (
        stems.filter(num_spaces > 0)
        .select("stem", candidate_lengths.alias("words"))
        .select(
            "stem",
            "words",
            F.regexp_replace(F.trim(raw_prefix), _SEQUEL_NUMBER_PATTERN, "").alias(
                "start"
            ),
            F.xxhash64(
                F.call_function("substring_index", "stem", F.lit(" "), -suffix_length)
            ).alias("ending"),
        )
    )
    known_stems = stems.select(
        F.col("stem").alias("start"), F.lit(True).alias("is_stem")
    )
    splits = materialize(LookupTable(known_stems, ["start"]).attach(splits))

    match_count = F.count("is_stem")
    suffix_count = F.count("*")
    meets_thresholds = (match_count >= min_series) & (
        match_count >= min_share * suffix_count
    )
    suffixes = splits.groupBy("ending").agg(
        suffix_count.alias("uses"), meets_thresholds.alias("is_edition")
    )
    flagged_splits = LookupTable(
        suffixes.filter("is_edition"), ["ending"], "uses"
    ).attach(splits)

    def select_best_prefix(condition: Column, priority: Column) -> Column:
        return F.max_by(prefix, F.when(condition, priority))

    is_stem = F.col("is_stem")
    is_edition = F.col("is_edition")
    has_edition_word = F.substring_index("stem", " ", -1).isin(*EDITION_WORDS)
    is_edition_marker = (suffix_length == 1) & (is_edition | has_edition_word)
    core_title = F.coalesce(
        select_best_prefix(is_edition & is_stem, suffix_length),
        F.when(
            F.bool_or(is_edition_marker), select_best_prefix(is_stem, -suffix_length)
        ),
        select_best_prefix(is_edition | is_edition_marker, suffix_length),
    )
    candidates_by_stem = flagged_splits.filter(
        is_stem | is_edition | is_edition_marker
    ).groupBy("stem")
    stems_with_core = stems.join(
        candidates_by_stem.agg(core_title.alias("core")), "stem", "left"
    )
    return stems_with_core.withColumn(
        "core", F.replace(F.coalesce("core", "stem"), F.lit(" "))
    )
