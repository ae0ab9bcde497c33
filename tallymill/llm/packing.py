"""Hierarchical packing of documents into windows of several context sizes (Yao et al., 2025).

Full windows of the largest tier are split off the start of each document, and the remainder goes to
the smallest tier that fits it. Tiers are packed largest first, with gaps filled from smaller tiers.
Windows of equal size and similar attention cost form a training step, which balances device load.

Texts are tokenized and packed within their input partition, in bounded pools, and never shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.batches import slice_text_batches
from tallymill.llm.documents import sanitize_utf8
from tallymill.llm.ranges import (
    long_array,
    materialize_with_row_id,
    integer_divide,
    with_rank,
)
from tallymill.llm.tokens import Vocabulary
from tallymill.operators.joins import LookupTable

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_FIELDS = ("doc_id", "document", "doc_tokens", "start", "offset", "length")
_WINDOW_SCHEMA = pa.schema(
    {
        "tier": pa.int64(),
        "tokens": pa.int64(),
        "attention_cost": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_WINDOWS_PER_BATCH = 256


@dataclass(frozen=True)
class PackedCorpus:
    """Packed windows and their training schedule, with ``window`` as the join key.

    ``windows`` has the context size ``tier``, the number of ``tokens``, the ``attention_cost``
    (sum of squared piece lengths), the token ``ids`` (little-endian uint32, unpadded) and the
    ``pieces``. ``schedule`` has a contiguous ``sequence_id``, the ``step`` and the ``device``.
    """

    windows: DataFrame
    schedule: DataFrame

    def pieces(self) -> DataFrame:
        """Return one row per piece, with its ``window`` and its own token ``ids``.

        ``start`` is the piece's token offset in its document, and ``offset`` is its token offset
        in the window. ``document`` distinguishes input rows that have the same ``doc_id``.
        """
        return _explode_pieces(self.windows)

    def placed(self, pieces: DataFrame) -> DataFrame:
        """Join the schedule's columns onto rows from :meth:`pieces`."""
        return LookupTable(self.schedule, ["window"]).attach(
            pieces, origin=self.schedule
        )


@dataclass(frozen=True)
class _Piece:
    doc_id: int | None
    document: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        tail = replace(self, start=self.start + length, ids=self.ids[length:])
        return replace(self, ids=self.ids[:length]), tail


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    step_tokens: int = 1 << 17,
    devices: int = 8,
    pool_tokens: int = 1 << 22,
) -> PackedCorpus:
    """Tokenize each full text, append ``end_id``, and pack every token into exactly one piece.

    A null or empty text yields only ``end_id``, duplicate rows are separate documents, null IDs are
    preserved, and empty input yields no windows. Each task buffers about ``pool_tokens`` at a time.
    Only a pool's last window can be partial; those windows are pooled and repacked once.
    Which documents share a window depends on how ``docs`` is partitioned. A step holds
    ``step_tokens`` from one tier, spread across ``devices``; each tier's last step may be smaller.
    """
    tiers = sorted(tiers)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for batch in slice_text_batches(batches):
            for row in batch.to_pylist():
                ids = np.append(
                    vocabulary.encode(row["text"]), _TOKEN_ID_DTYPE.type(end_id)
                )
                yield _Piece(row["doc_id"], row["document"], len(ids), 0, ids)

    def deserialize_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _Piece(
                    **{**row, "ids": np.frombuffer(row["ids"], _TOKEN_ID_DTYPE)}
                )

    def pack(df: DataFrame, read_pieces: Callable[..., Iterator[_Piece]]) -> DataFrame:
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(
                _pack_in_pools(read_pieces(batches), tiers, pool_tokens), tiers
            )

        return df.mapInArrow(pack_partition, from_arrow_schema(_WINDOW_SCHEMA))

    row_id = F.monotonically_increasing_id().alias("document")
    texts = docs.select("doc_id", row_id, sanitize_utf8().alias("text"))
    full_windows, partial_windows = _materialize_full_and_partial(pack(texts, tokenize))

    num_pools = partial_windows.count() * tiers[-1] // pool_tokens + 1
    leftover_pieces = _explode_pieces(partial_windows).repartition(
        F.pmod(F.hash("window"), num_pools)
    )
    repacked = pack(
        leftover_pieces.select("doc_id", "document", "doc_tokens", "start", "ids"),
        deserialize_pieces,
    )

    windows = full_windows.union(
        materialize_with_row_id(repacked, "window").withColumn(
            "window", -1 - F.col("window")
        )
    )
    return PackedCorpus(
        windows, _schedule_windows(windows, tiers, step_tokens, devices)
    )


def _materialize_full_and_partial(windows: DataFrame) -> list[DataFrame]:
    """Materialize full and partial windows in separate columns so each can be read independently."""
    is_full = F.col("tokens") == F.col("tier")
    window_struct = F.struct(windows.columns)
    columns = {
        "full": F.when(is_full, window_struct),
        "unfinished": F.when(~is_full, window_struct),
    }
    materialized = materialize_with_row_id(
        windows.withColumns(columns).select(*columns), "window"
    )
    return [
        materialized.select(f"{name}.*", "window").where("tier IS NOT NULL")
        for name in columns
    ]


def _explode_pieces(windows: DataFrame) -> DataFrame:
    byte_offset, byte_length = (
        F.col(name).cast("int") * _TOKEN_ID_DTYPE.itemsize
        for name in ("offset", "length")
    )
    pieces = windows.select("window", "ids", F.inline("pieces"))
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, byte_length))


def _pack_in_pools(
    pieces: Iterable[_Piece], tiers: Sequence[int], pool_tokens: int
) -> Iterator[list[_Piece]]:
    pool, token_count = _PackingPool(tiers), 0
    for piece in pieces:
        token_count += len(piece)
        while len(piece) > tiers[-1]:
            full_window, piece = piece.cut(tiers[-1])
            yield [full_window]
        pool.route(piece)
        if token_count >= pool_tokens:
            yield from pool.drain()
            token_count = 0
    yield from pool.drain()


class _PackingPool:
    """A buffer of pieces to pack, with one length-sorted queue per tier."""

    def __init__(self, tiers: Sequence[int]):
        self._tiers = tiers
        self._waiting: list[list[_Piece]] = [[] for _ in tiers]

    def route(self, piece: _Piece) -> None:
        insort(self._waiting[bisect_left(self._tiers, len(piece))], piece, key=len)

    def drain(self) -> Iterator[list[_Piece]]:
        """Yield packed windows until the pool is empty, starting each with its tier's longest piece."""
        for tier, queue in zip(
            reversed(self._tiers), reversed(self._waiting), strict=True
        ):
            while queue:
                window, capacity = [], tier
                while capacity and any(self._waiting):
                    window.append(self._take(capacity))
                    capacity -= len(window[-1])
                yield window

    def _take(self, capacity: int) -> _Piece:
        """Pop the longest piece that fits. If none fits, split the shortest and return its head."""
        for queue in reversed(self._waiting):
            if num_fitting := bisect_right(queue, capacity, key=len):
                return queue.pop(num_fitting - 1)
        head, tail = next(filter(None, self._waiting)).pop(0).cut(capacity)
        self.route(tail)
        return head


def _to_record_batches(
    windows: Iterator[list[_Piece]], tiers: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    def serialize_window(window: list[_Piece]) -> dict:
        *offsets, num_tokens = accumulate(map(len, window), initial=0)
        return {
            "tier": tiers[bisect_left(tiers, num_tokens)],
            "tokens": num_tokens,
            "attention_cost": sum(len(piece) ** 2 for piece in window),
            "ids": b"".join(
                piece.ids.astype(_TOKEN_ID_DTYPE, copy=False).tobytes()
                for piece in window
            ),
            "pieces": [
                (
                    piece.doc_id,
                    piece.document,
                    piece.doc_tokens,
                    piece.start,
                    offset,
                    len(piece),
                )
                for piece, offset in zip(window, offsets, strict=True)
            ],
        }

    while rows := [
        serialize_window(window) for window in islice(windows, _WINDOWS_PER_BATCH)
    ]:
        yield pa.RecordBatch.from_pylist(rows, _WINDOW_SCHEMA)


def _schedule_windows(
    windows: DataFrame, tiers: Sequence[int], step_tokens: int, devices: int
) -> DataFrame:
    """Group windows of similar cost into steps and assign them to devices in snake order."""
    counts_by_tier = dict(windows.groupBy("tier").count().collect())
    counts = [counts_by_tier.get(tier, 0) for tier in tiers]
    step_sizes = [max(step_tokens // tier, 1) for tier in tiers]
    step_counts = [
        -(-count // size) for count, size in zip(counts, step_sizes, strict=True)
    ]

    def lookup_by_tier(values: Iterable[int]) -> Column:
        tier_position = F.array_position(long_array(tiers), F.col("tier")).cast("int")
        return F.element_at(long_array(list(values)), tier_position)

    costs = windows.select("window", "tier", "attention_cost")
    ranked = with_rank(costs, ["tier", F.desc("attention_cost"), "window"])
    rank_in_tier = F.col("rank") - lookup_by_tier(accumulate(counts, initial=0))
    step = lookup_by_tier(accumulate(step_counts, initial=0)) + integer_divide(
        rank_in_tier, lookup_by_tier(step_sizes)
    )
    cycle_position = rank_in_tier % lookup_by_tier(step_sizes) % (2 * devices)
    return ranked.select(
        "window",
        "tier",
        F.col("rank").alias("sequence_id"),
        _interleave_steps(step, max(sum(step_counts), 1)).alias("step"),
        F.least(cycle_position, 2 * devices - 1 - cycle_position)
        .cast("int")
        .alias("device"),
    )


def _interleave_steps(step: Column, num_steps: int) -> Column:
    """Permute steps with a golden-ratio stride to spread tiers and costs evenly over training."""
    stride = round(num_steps * (math.sqrt(5) - 1) / 2)
    while math.gcd(stride, num_steps) != 1:
        stride += 1
    return step * stride % num_steps
