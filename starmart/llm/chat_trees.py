"""Pack conversations as prefix trees, so that a model processes a shared system prompt or history only once.

Conversations with a common prefix of turns share those nodes. A pack stores its trees' tokens in depth-first order.
Each token keeps its position id from its own conversation, and each node lists the intervals of the pack that it may
attend to: its ancestors and, causally, itself. Every token therefore has the same training context as it would without
packing.

Sorting conversations by their turn hashes yields the depth-first order. The sort is range-partitioned to avoid skew:
even a prompt shared by a third of all conversations is spread over many tasks, and each task holds one pack at a time.
A conversation with a unique first turn forms its own tree and skips the sort.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.chat_template import ChatTemplate
from starmart.llm.tasks import map_rows, share
from starmart.operators.joins import skew_join
from starmart.operators.selection import union_all
from starmart.runtime import materialize

PACK_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start int, stop int, parent int, attends array<struct<start int, stop int>>>>,
    conversations array<struct<conv_id long, node int>>
"""
CONVERSATION_SCHEMA = """
    conv_id long, formatted string, turns array<struct<role string, text string>>, trained array<string>
"""


class _Turn(NamedTuple):
    content: tuple[str, str]
    tokens: np.ndarray
    loss_mask: np.ndarray


class _Node(NamedTuple):
    start: int
    stop: int
    parent: int | None
    attends: list[tuple[int, int]]


@dataclass
class _PackBuilder:
    """Builds a pack incrementally. ``path`` holds the node indices of the most recently added conversation."""

    turns: list[_Turn] = field(default_factory=list)
    nodes: list[_Node] = field(default_factory=list)
    conversations: list[tuple[int, int]] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    size: int = 0

    def shared_turns(self, contents: Sequence[tuple[str, str]]) -> list[_Turn]:
        prefix = []
        for node_index, content in zip(self.path, contents):
            if self.turns[node_index].content != content:
                break
            prefix.append(self.turns[node_index])
        return prefix

    def add(self, conv_id: int, prefix_length: int, suffix: Sequence[_Turn]) -> None:
        del self.path[prefix_length:]
        for turn in suffix:
            start, self.size = self.size, self.size + len(turn.tokens)
            parent = self.path[-1] if self.path else None
            attention_spans = (
                [] if parent is None else self.nodes[parent].attends.copy()
            )
            is_contiguous = attention_spans and attention_spans[-1][1] == start
            attention_spans.append(
                (attention_spans.pop()[0] if is_contiguous else start, self.size)
            )
            self.path.append(len(self.nodes))
            self.nodes.append(_Node(start, self.size, parent, attention_spans))
            self.turns.append(turn)
        self.conversations.append((conv_id, self.path[-1]))

    def row(self) -> tuple:
        offsets = [
            node.stop - sum(stop - start for start, stop in node.attends)
            for node in self.nodes
        ]
        positions = np.arange(self.size) - np.repeat(
            offsets, [node.stop - node.start for node in self.nodes]
        )
        _, tokens, masks = zip(*self.turns)
        return (
            np.concatenate(tokens),
            positions.astype(np.int32),
            np.concatenate(masks),
            self.nodes,
            self.conversations,
        )


class ChatPacker:
    """Formats, tokenises, packs and unpacks the conversations in a partition.

    The template's markers get dedicated ids at the end of the vocabulary. Both markers and the vocabulary's special
    tokens are escaped in messages. The loss mask selects the text of ``trained_role`` turns, excluding their markers.
    """

    def __init__(
        self,
        bpe: ByteBpe,
        template: ChatTemplate = ChatTemplate(),
        trained_role: str = "assistant",
    ):
        self.bpe = bpe.with_markers(template.markers)
        self.template = replace(template, reserved=(*template.reserved, *bpe.special))
        self.trained_role = trained_role
        self._marker_ids = np.arange(
            len(bpe.pieces), len(self.bpe.pieces), dtype=np.int32
        )[:, None]

    def fill_packs(
        self, conversations: Iterator[tuple], pack_tokens: int
    ) -> Iterator[tuple]:
        """Yield packs from ``(conv_id, roles, texts)`` rows sorted in depth-first order."""
        pack = _PackBuilder()
        for conv_id, roles, texts in conversations:
            contents = list(zip(roles, texts))
            prefix = pack.shared_turns(contents)
            suffix = [self._encode(*content) for content in contents[len(prefix) :]]
            overflows = (
                suffix
                and pack.size + sum(len(turn.tokens) for turn in suffix) > pack_tokens
            )
            if pack.conversations and (
                overflows or len(pack.conversations) >= pack_tokens
            ):
                yield pack.row()
                pack, prefix, suffix = _PackBuilder(), [], prefix + suffix
            pack.add(conv_id, len(prefix), suffix)
        if pack.conversations:
            yield pack.row()

    def read_packs(self, packs: Iterator[tuple]) -> Iterator[tuple]:
        """Yield decoded conversations from ``(token_ids, loss_mask, nodes.attends, conversations)`` rows."""
        for tokens, loss_mask, spans_by_node, conversations in packs:
            for conversation in conversations:
                spans = spans_by_node[conversation["node"]]
                indices = np.concatenate(
                    [np.arange(span["start"], span["stop"]) for span in spans]
                )
                conv_tokens = tokens[indices]
                formatted = self.bpe.decode(conv_tokens)
                target_runs = np.split(
                    conv_tokens, np.flatnonzero(np.diff(loss_mask[indices])) + 1
                )[1::2]
                target_texts = [
                    self.template.unescape(self.bpe.decode(run)) for run in target_runs
                ]
                yield conversation["conv_id"], formatted, self.template.parse(
                    formatted
                ), target_texts

    def _encode(self, role: str, text: str) -> _Turn:
        role_start, role_end, turn_end = self._marker_ids
        role_ids, text_ids = (
            self.bpe.encode(self.template.escape(part)) for part in (role, text)
        )
        tokens = np.concatenate([role_start, role_ids, role_end, text_ids, turn_end])
        loss_mask = np.zeros(len(tokens), bool)
        loss_mask[len(role_ids) + 2 : -1] = role == self.trained_role
        return _Turn((role, text), tokens, loss_mask)


def pack_conversations(
    turns: DataFrame, packer: ChatPacker, pack_tokens: int = 8192
) -> DataFrame:
    """Pack ``(conv_id, turn, role, text)`` rows into rows of ``PACK_SCHEMA``.

    ``conversations`` maps each conversation to its last node. A pack holds at most ``pack_tokens`` tokens and at most
    that many conversations; a tree that doesn't fit continues in the next pack, which repeats the shared prefix. A
    conversation over the limit gets its own pack without truncation, so like any training sequence it must fit in
    memory.

    Turns are ordered by turn number (nulls first), then by role and text; duplicate rows are kept as repeated turns. A
    null role or text is treated as empty, and rows with a null id form one conversation. Other columns are ignored, and
    empty input produces no packs.
    """
    packer_bc = share(turns.sparkSession, packer)
    return map_rows(
        _sort_depth_first(turns),
        lambda rows: packer_bc.value.fill_packs(rows, pack_tokens),
        PACK_SCHEMA,
    )


def unpack_conversations(packs: DataFrame, packer: ChatPacker) -> DataFrame:
    """Decode packs into rows of ``CONVERSATION_SCHEMA``, using the tokens each conversation's last node attends to.

    ``trained`` lists the unescaped text of each contiguous run of tokens selected by the loss mask.
    """
    projected = packs.select("token_ids", "loss_mask", "nodes.attends", "conversations")
    packer_bc = share(packs.sparkSession, packer)
    return map_rows(
        projected, lambda rows: packer_bc.value.read_packs(rows), CONVERSATION_SCHEMA
    )


def _sort_depth_first(turns: DataFrame) -> DataFrame:
    """Return each conversation's id, roles and texts, ordered so that those with a common prefix are adjacent."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    messages = turns.select(
        col("conv_id").cast("long"), struct("turn", role, text).alias("message")
    )
    conversations = (
        union_all(
            [
                messages,
                _find_shared_first_turn_ids(messages).withColumn("shares", lit(True)),
            ]
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list("message")).alias("turns"),
            (count("shares") > 0).alias("shares"),
        )
    )
    with_path = conversations.where("shares").withColumn(
        "path", transform("turns", _hash_message)
    )
    depth_first = (
        with_path.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
    )
    return depth_first.union(conversations.where("NOT shares")).select(
        "conv_id", "turns.role", "turns.text"
    )


def _hash_message(message: Column) -> Column:
    return xxhash64(message["role"], message["text"])


def _find_shared_first_turn_ids(messages: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of each conversation that shares its first turn with another conversation."""
    message = col("message")
    first_turn_hash = F.min(
        struct(message["turn"], _hash_message(message).alias("digest"))
    )["digest"]
    first_turns = materialize(
        messages.groupBy("conv_id").agg(first_turn_hash.alias("opening"))
    )
    duplicate_hashes = first_turns.groupBy("opening").count().where(col("count") > 1)
    return skew_join(first_turns, duplicate_hashes, "opening", "semi").select("conv_id")
