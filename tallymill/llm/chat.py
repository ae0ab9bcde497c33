"""Format conversations as prefix trees so that shared leading turns are computed only once.

Each tree is one training sequence, with turns in depth-first order. A token's position id is its
offset within its own conversations, and it attends to its ancestors' intervals and, causally, to
its own turn. Its context is therefore the same as if the conversation were formatted on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.batches import slice_text_batches
from tallymill.llm.chat_template import ChatTemplate, EncodedTurn, unescape
from tallymill.llm.documents import sanitize_utf8
from tallymill.llm.ranges import integer_divide, with_rank, with_exclusive_prefix_sums
from tallymill.operators.joins import LookupTable

SECTION_TURNS = 4096
_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_NODE_FIELDS = {
    **_INTERVAL_FIELDS,
    "parent": pa.int32(),
    "conversations": pa.int32(),
    "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
}
_MEMBER_FIELDS = {
    "conv_id": pa.int64(),
    "first_turn": pa.int64(),
    "last_node": pa.int32(),
}
_TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "members": pa.list_(pa.struct(_MEMBER_FIELDS)),
    }
)
_TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
        "learned_text": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_SECTION_KEYS = ["conv_id", "section"]
_MIN_TURN_TOKENS = 4
_ROWS_PER_BATCH = 64


def format_prefix_trees(
    turns_df: DataFrame,
    template: ChatTemplate,
    *,
    max_tokens: int = 8192,
    bundle_size: int = 128,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to one row per prefix tree.

    Each tree has ``token_ids``, ``position_ids`` and ``loss_mask``. Each entry in ``nodes`` is a
    turn, with its token interval, its ``parent`` (-1 for the root), the intervals of its
    ``ancestors`` and the number of ``conversations`` sharing it, which can serve as a loss weight.
    Each entry in ``members`` identifies a conversation and its last node.

    Conversations with the same first turn are sorted by their turns and merged in groups of
    ``bundle_size``, so a common system prompt does not cause skew. A new tree starts when the
    current one would exceed ``max_tokens``. A conversation over that limit is split at turn
    boundaries and continues from ``first_turn`` in unshared trees. A single turn is never split,
    even if it exceeds the limit.

    A conversation with more than ``section_turns`` turns is distributed across tasks in sections
    of about that size; the first has at least that many turns. Rows with the same ``turn`` stay
    in one section. A section's trees are emitted consecutively.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as
    separate turns. Null roles and texts are treated as empty, rows with a null ``conv_id`` form
    one conversation, and other columns are ignored. Empty input produces no trees.
    """
    role = sanitize_utf8("role").alias("role")
    text = sanitize_utf8("text").alias("text")
    sectioned_df = _with_sections(
        turns_df.select("conv_id", "turn", role, text), section_turns
    )
    bundles = LookupTable(
        _assign_bundles(sectioned_df, max_tokens, bundle_size), _SECTION_KEYS, "turns"
    )
    sorted_df = (
        bundles.attach(sectioned_df)
        .repartition("bundle")
        .sortWithinPartitions(
            "bundle", "rank", "conv_id", F.asc_nulls_last("turn"), "role", "text"
        )
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in slice_text_batches(batches) for row in batch.to_pylist()
        )
        trees = (
            tree.flatten()
            for _, bundle in groupby(rows, itemgetter("bundle"))
            for tree in _build_prefix_trees(bundle, template, max_tokens)
        )
        return _to_record_batches(trees, _TREE_SCHEMA)

    return sorted_df.mapInArrow(build_trees, from_arrow_schema(_TREE_SCHEMA))


def decode_turns(trees_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode trees into one row per turn of each conversation, numbered from 0.

    Besides ``role`` and ``text``, each row has ``learned_text`` (the unescaped text selected by
    the loss mask) and ``formatted_chars`` (the length of the rendered turn). If the trees retain
    their original partitioning and order, each section's turns are contiguous and in order.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = (tree for batch in batches for tree in batch.to_struct_array())
        return _to_record_batches(
            (turn for tree in trees for turn in _decode_tree(tree, template)),
            _TURN_SCHEMA,
        )

    projected_df = trees_df.select("token_ids", "loss_mask", "nodes", "members")
    return projected_df.mapInArrow(decode_batches, from_arrow_schema(_TURN_SCHEMA))


def _with_sections(turns_df: DataFrame, section_turns: int) -> DataFrame:
    """Add a ``section`` column holding the number of turns that precede the row's section.

    Turn numbers may have gaps, so rows are counted per band (a range of turn numbers), and bands
    are merged by cumulative count. Only bands after a conversation's first section need a lookup.
    """
    banded_df = turns_df.withColumn("band", integer_divide("turn", section_turns))
    band_counts = banded_df.groupBy("conv_id", "band").agg(F.count("*").alias("turns"))
    later_bands = with_exclusive_prefix_sums(
        band_counts,
        [F.asc_nulls_last("band")],
        {"before": F.col("turns")},
        groups=["conv_id"],
    ).where(F.col("before") >= section_turns)
    section = F.min("before").over(
        Window.partitionBy("conv_id", integer_divide("before", section_turns))
    )
    sections = later_bands.select("conv_id", "band", section.alias("section"), "turns")
    joined_df = LookupTable(sections, ["conv_id", "band"], "turns").attach(banded_df)
    return joined_df.select(*turns_df.columns, F.zeroifnull("section").alias("section"))


def _assign_bundles(
    turns_df: DataFrame, max_tokens: int, bundle_size: int
) -> DataFrame:
    """Return each section's ``bundle``, depth-first ``rank`` and number of ``turns``."""
    digests = turns_df.select(
        *_SECTION_KEYS, "turn", "role", F.xxhash64("role", "text").alias("digest")
    )
    turn_window = Window.partitionBy(_SECTION_KEYS).orderBy(
        F.asc_nulls_last("turn"), "role", "digest"
    )
    # This bounds the tree depth, so later turns cannot be shared and need not be compared.
    can_be_shared = F.col("depth") <= max_tokens // _MIN_TURN_TOKENS + 1
    path_nodes = F.collect_list(F.when(can_be_shared, F.struct("depth", "digest")))
    root = F.when(F.col("section") == 0, F.col("path")[0]).otherwise(
        F.xxhash64(*_SECTION_KEYS)
    )
    paths = (
        digests.withColumn("depth", F.row_number().over(turn_window))
        .groupBy(_SECTION_KEYS)
        .agg(
            F.sort_array(path_nodes)["digest"].alias("path"),
            F.count("*").alias("turns"),
        )
        .withColumn("root", root)
    )
    ranked_df = with_rank(paths, ["path", "conv_id"], groups=["root"])
    bundle = F.xxhash64("root", integer_divide("rank", bundle_size)).alias("bundle")
    return ranked_df.select(*_SECTION_KEYS, bundle, "rank", "turns")


@dataclass
class _Node:
    children: dict[EncodedTurn, _Node] = field(default_factory=dict)
    conversations: int = 0
    number: int = -1


class _PrefixTree:
    def __init__(self) -> None:
        self.top = _Node()
        self.tokens = 0
        self.members: list[tuple[dict, _Node]] = []

    def shared_tokens(self, turns: list[EncodedTurn]) -> int:
        """Count the tokens in the longest prefix of ``turns`` that is already in the tree."""
        node, prefix_tokens = self.top, 0
        for turn in turns:
            if (node := node.children.get(turn)) is None:
                break
            prefix_tokens += len(turn.ids)
        return prefix_tokens

    def add(self, member: dict, turns: list[EncodedTurn]) -> None:
        self.tokens += _count_tokens(turns) - self.shared_tokens(turns)
        node = self.top
        for turn in turns:
            node = node.children.setdefault(turn, _Node())
            node.conversations += 1
        self.members.append((member, node))

    def flatten(self) -> dict:
        """Flatten the tree in depth-first order, merging adjacent ancestor intervals."""
        token_ids, position_ids = np.empty((2, self.tokens), np.int32)
        loss_mask = np.zeros(self.tokens, bool)
        nodes = []
        end = 0
        stack = [(turn, node, -1, []) for turn, node in self.top.children.items()]
        while stack:
            turn, node, parent, ancestors = stack.pop()
            start, end, node.number = end, end + len(turn.ids), len(nodes)
            position = sum(span_end - span_start for span_start, span_end in ancestors)
            token_ids[start:end] = turn.ids
            position_ids[start:end] = position + np.arange(end - start)
            loss_mask[start + turn.learned.start : start + turn.learned.stop] = True
            nodes.append((start, end, parent, node.conversations, ancestors))

            if ancestors and ancestors[-1][1] == start:
                context_spans = [*ancestors[:-1], (ancestors[-1][0], end)]
            else:
                context_spans = [*ancestors, (start, end)]
            stack += [
                (*child, node.number, context_spans)
                for child in reversed(node.children.items())
            ]
        members = [
            {**member, "last_node": node.number} for member, node in self.members
        ]
        return dict(
            zip(
                _TREE_SCHEMA.names,
                (token_ids, position_ids, loss_mask, nodes, members),
                strict=True,
            )
        )


def _build_prefix_trees(
    rows: Iterable[dict], template: ChatTemplate, max_tokens: int
) -> Iterator[_PrefixTree]:
    tree, is_continuation = _PrefixTree(), False
    for (conv_id, section), conversation in groupby(rows, itemgetter(*_SECTION_KEYS)):
        encoded_turns = (
            template.encode(row["role"], row["text"]) for row in conversation
        )
        for first_turn, turns in _chunk_conversation(
            encoded_turns, section, max_tokens
        ):
            prefix_tokens = (
                0 if first_turn or is_continuation else tree.shared_tokens(turns)
            )
            if tree.tokens and (
                not prefix_tokens
                or tree.tokens + _count_tokens(turns) - prefix_tokens > max_tokens
            ):
                yield tree
                tree = _PrefixTree()
            tree.add({"conv_id": conv_id, "first_turn": first_turn}, turns)
            is_continuation = first_turn > 0
    yield tree


def _chunk_conversation(
    turns: Iterable[EncodedTurn], first_turn: int, max_tokens: int
) -> Iterator[tuple[int, list[EncodedTurn]]]:
    """Lazily split a conversation at turn boundaries, yielding ``(first_turn, chunk)`` pairs."""
    chunk, num_tokens = [], 0
    for turn in turns:
        if chunk and num_tokens + len(turn.ids) > max_tokens:
            yield first_turn, chunk
            first_turn = first_turn + len(chunk)
            chunk = []
            num_tokens = 0
        chunk.append(turn)
        num_tokens += len(turn.ids)
    yield first_turn, chunk


def _count_tokens(turns: list[EncodedTurn]) -> int:
    return sum(len(turn.ids) for turn in turns)


def _decode_tree(tree: pa.StructScalar, template: ChatTemplate) -> Iterator[dict]:
    token_ids, loss_mask = (
        np.asarray(tree[name].values) for name in ("token_ids", "loss_mask")
    )
    starts, ends, parents = (
        tree["nodes"].values.field(name).to_pylist()
        for name in ("start", "end", "parent")
    )
    decoded = []
    for span in map(slice, starts, ends):
        formatted = template.render(token_ids[span])
        loss_text = template.render(token_ids[span][loss_mask[span]])
        decoded.append(
            (*template.parse(formatted), unescape(loss_text), len(formatted))
        )

    for member in tree["members"].as_py():
        path = [member["last_node"]]
        while parents[path[-1]] >= 0:
            path.append(parents[path[-1]])
        for turn, node in enumerate(reversed(path), member["first_turn"]):
            yield dict(
                zip(
                    _TURN_SCHEMA.names,
                    (member["conv_id"], turn, *decoded[node]),
                    strict=True,
                )
            )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
