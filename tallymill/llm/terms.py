"""Count terms across a corpus and sum per-term values for each document.

A term is any unit a splitter extracts from a text, such as a word or a byte n-gram. The vocabulary
grows with the corpus, so a term table is never broadcast in full. Instead, a bounded set of the
most frequent terms is broadcast, covering nearly all occurrences and every hot key. The remaining
terms are resolved with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    as_lists,
    list_lengths,
    segment_sums,
    slice_text_batches,
)
from tallymill.llm.ranges import materialize_with_row_id

Splitter = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class TermValues:
    """A materialized table of every corpus ``term``, its frequency (``uses``) and values to sum.

    At most ``max_broadcast`` terms are broadcast. This limit doesn't affect the sums.
    """

    split: Splitter
    table: DataFrame
    max_broadcast: int

    @property
    def names(self) -> list[str]:
        return [name for name in self.table.columns if name not in ("term", "uses")]


def count_terms(texts: DataFrame, splitter: Splitter, term_type: str) -> DataFrame:
    """Count occurrences of each ``term`` in all rows (``uses``) and in training rows (``count``).

    ``term_type`` is the SQL type of ``term``. ``texts`` must have non-null ``text`` and
    ``is_training`` columns.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            terms = splitter(batch["text"])
            encoded = terms.flatten().dictionary_encode()
            term_ids = encoded.indices.to_numpy()
            num_terms = len(encoded.dictionary)
            is_holdout = np.repeat(
                ~np.asarray(batch["is_training"]), list_lengths(terms)
            )
            totals = np.bincount(term_ids, minlength=num_terms)
            train_counts = totals - np.bincount(
                term_ids[is_holdout], minlength=num_terms
            )
            yield pa.record_batch(
                {"term": encoded.dictionary, "uses": totals, "count": train_counts}
            )

    schema = f"term {term_type}, uses bigint, count bigint"
    counts = texts.select("text", "is_training").mapInArrow(count_batches, schema)
    return counts.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_term_values(texts: DataFrame, tables: Sequence[TermValues]) -> DataFrame:
    """Replace each row's ``text`` with the sum of each value column over the text's terms."""
    without_text = texts.drop("text")
    passthrough_cols = without_text.columns
    fields = [without_text.schema.toDDL()]
    lookups = []
    for i, values in enumerate(tables):
        frequent_terms = texts.sparkSession.sparkContext.broadcast(
            _collect_frequent_terms(values)
        )
        lookups.append((values.split, frequent_terms))
        fields += [f"{name} double" for name in values.names]
        fields.append(f"rare_{i} array<{dict(values.table.dtypes)['term']}>")

    def sum_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            columns = {name: batch[name] for name in passthrough_cols}
            for i, (splitter, frequent_terms) in enumerate(lookups):
                sums, rare_terms = _sum_known_terms(
                    splitter(batch["text"]), *frequent_terms.value
                )
                columns |= {**sums, f"rare_{i}": rare_terms}
            yield pa.record_batch(columns)

    result = partial_sums = materialize_with_row_id(
        texts.mapInArrow(sum_frequent_terms, ", ".join(fields)), "row"
    )
    for i, values in enumerate(tables):
        rare_terms = partial_sums.select("row", F.explode(f"rare_{i}").alias("term"))
        sums = [F.sum(name).alias(f"rare_{name}") for name in values.names]
        rare_sums = rare_terms.join(values.table, "term").groupBy("row").agg(*sums)
        result = (
            result.drop(f"rare_{i}")
            .join(rare_sums, "row", "left")
            .withColumns(
                {
                    name: F.col(name) + F.zeroifnull(f"rare_{name}")
                    for name in values.names
                }
            )
        )
    return result.select(
        *passthrough_cols, *(name for values in tables for name in values.names)
    )


def _collect_frequent_terms(
    values: TermValues,
) -> tuple[pd.Index, dict[str, np.ndarray]]:
    """Collect whole log-frequency buckets, most frequent first, up to the broadcast limit."""
    bucket = F.floor(F.log2("uses") * 8).alias("band")
    selected_buckets = []
    remaining = values.max_broadcast
    for bucket_id, num_terms in sorted(
        values.table.groupBy(bucket).count().collect(), reverse=True
    ):
        remaining -= num_terms
        if remaining >= 0:
            selected_buckets.append(bucket_id)
    frequent_terms = values.table.where(bucket.isin(selected_buckets)).toArrow()
    # Append a zero so that unknown terms (index -1) contribute nothing to the sum.
    value_arrays = {
        name: np.append(frequent_terms[name].to_numpy(), 0.0) for name in values.names
    }
    return pd.Index(frequent_terms["term"].to_numpy()), value_arrays


def _sum_known_terms(
    terms: pa.ListArray, known_terms: pd.Index, value_arrays: dict[str, np.ndarray]
) -> tuple[dict[str, np.ndarray], pa.ListArray]:
    """Return each text's value sums over known terms, and a list of its unknown terms."""
    flat_terms = terms.flatten()
    lengths = list_lengths(terms)
    encoded = flat_terms.dictionary_encode()
    indices = known_terms.get_indexer(np.asarray(encoded.dictionary))[
        encoded.indices.to_numpy()
    ]
    sums = {
        name: segment_sums(values[indices], lengths)
        for name, values in value_arrays.items()
    }
    return sums, as_lists(
        flat_terms.filter(indices < 0), segment_sums(indices < 0, lengths)
    )
