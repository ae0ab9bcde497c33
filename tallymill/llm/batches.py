"""Vectorised work on Arrow arrays of texts inside tasks.

A batch is handled in slices of about ``SLICE_BYTES`` of text, so a task's memory depends on the
longest text but not on the size of its batches or its partition. Texts are never null here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.llm.documents import sanitize_utf8

SLICE_BYTES = 1 << 20


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into slices of whole rows."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"]):
            yield batch.slice(start, end - start)


def apply_text_udf(
    compute: Callable[[pa.Array], pa.Array], kind: str, text: Column | str
) -> Column:
    """Give a column of SQL type ``kind``: what ``compute`` returns for slices of whole texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[start:end]) for start, end in _slice_bounds(texts)]
        )

    # The mark keeps Catalyst from copying the call into a filter, which would run it twice.
    return F.arrow_udf(apply, kind).asNondeterministic()(sanitize_utf8(text))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Give each text's words, which are runs of anything but ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    return as_lists(
        parts.flatten().filter(is_word), segment_sums(is_word, list_lengths(parts))
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Give the number of values in each list."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def as_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of these lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Give where each of consecutive runs of these lengths starts."""
    return np.cumsum(lengths) - lengths


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``values``. A run of length zero sums to zero."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, segment_offsets(lengths)[filled], dtype=sums.dtype
    )
    return sums


def _slice_bounds(texts: pa.Array) -> Iterable[tuple[int, int]]:
    slice_numbers = (
        segment_offsets(pc.binary_length(texts).to_numpy() + np.int64(1)) // SLICE_BYTES
    )
    return pairwise(
        [*np.flatnonzero(np.diff(slice_numbers, prepend=-1)).tolist(), len(texts)]
    )
