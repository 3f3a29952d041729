"""Pack conversations into prefix trees so that shared turns are trained on only once.

A tree's tokens are stored in depth-first order. Each token has its position within its
conversations and `visible_until`, the end offset of its subtree. Token i can attend to token j if
and only if j <= i < visible_until[j]. This restricts attention to the token's ancestors, giving it
the same context as in the standalone conversation.

A turn is serialised as `<turn>role\\ntext</turn>`. The two markers are special tokens that use the
first ids after the vocabulary. Text is escaped by doubling backslashes and inserting a backslash
after the `<` of any marker. In roles, newlines are also escaped as a backslash followed by `n`.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.llm.arrays import (
    chunk_by_size,
    lengths_to_offsets,
    pack_lists,
    concat_ranges,
    unpack_lists,
)
from cohortmail.llm.byte_bpe import BytePairCodec, decode_token_ids
from cohortmail.llm.frames import Columns, map_partitions

TURN_START, TURN_END = "<turn>", "</turn>"

TREE_SCHEMA = (
    "conv_ids array<long>, conv_ends array<int>, token_ids array<int>, position_ids array<int>, "
    "visible_until array<int>, loss_mask array<boolean>"
)

_TURN = re.compile(f"{TURN_START}([^\n]*)\n(.*?){TURN_END}", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)")
_TREES_PER_BATCH = 64
_TOKENS_PER_READ = 1 << 20


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\")
    for marker in (TURN_START, TURN_END):
        text = text.replace(marker, f"<\\{marker[1:]}")
    return text


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda match: "\n" if match[1] == "n" else match[1], text)


def _parse_turns(formatted: str) -> list[tuple[str, str]]:
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class _Turn(NamedTuple):
    said: tuple[str, str]
    token_ids: np.ndarray
    loss_mask: np.ndarray


@dataclass
class _PrefixTree:
    """A prefix tree built depth first. Conversations must be added in sorted order."""

    conv_ids: list[int] = field(default_factory=list)
    last_turns: list[int] = field(default_factory=list)
    turns: list[_Turn] = field(default_factory=list)
    positions: list[int] = field(default_factory=list)
    subtree_ends: dict[int, int] = field(default_factory=dict)
    path: list[int] = field(default_factory=list)
    n_tokens: int = 0

    def n_shared(self, turns: list[_Turn]) -> int:
        """Count the leading turns shared with the most recently added conversation."""
        pairs = enumerate(zip(self.path, turns, strict=False))
        mismatches = (
            i for i, (node, turn) in pairs if self.turns[node].said != turn.said
        )
        return next(mismatches, min(len(self.path), len(turns)))

    def add(self, conv_id: int, turns: list[_Turn]) -> None:
        n_shared = self.n_shared(turns)
        del self.path[n_shared:]
        position = sum(len(turn.token_ids) for turn in turns[:n_shared])
        for turn in turns[n_shared:]:
            self.path.append(len(self.turns))
            self.turns.append(turn)
            self.positions.append(position)
            position += len(turn.token_ids)
            self.n_tokens += len(turn.token_ids)
        self.subtree_ends.update(dict.fromkeys(self.path, self.n_tokens))
        self.conv_ids.append(conv_id)
        self.last_turns.append(self.path[-1])

    def row(self) -> tuple:
        lengths = np.array([len(turn.token_ids) for turn in self.turns])
        return (
            self.conv_ids,
            np.cumsum(lengths, dtype=np.int32)[self.last_turns],
            np.concatenate([turn.token_ids for turn in self.turns]),
            concat_ranges(np.array(self.positions), lengths).astype(np.int32),
            np.repeat(np.array(list(self.subtree_ends.values()), np.int32), lengths),
            np.concatenate([turn.loss_mask for turn in self.turns]),
        )


def _tokenise(
    batch: pa.RecordBatch, codec: BytePairCodec, trained_role: str
) -> Iterator[tuple[int, list[_Turn]]]:
    """Yield each conversation's id and tokenised turns.

    Role and text are encoded separately so that no token spans both.
    """
    flat_turns = batch["turns"].flatten()
    messages = list(
        zip(
            flat_turns.field("role").to_pylist(),
            flat_turns.field("text").to_pylist(),
            strict=True,
        )
    )
    parts = [
        part
        for role, text in messages
        for part in (escape(role).replace("\n", "\\n") + "\n", escape(text))
    ]
    ids, offsets = unpack_lists(codec.encode(pa.array(parts, pa.large_string())))

    def build_turn(i: int) -> _Turn:
        start, text_start, end = offsets[2 * i : 2 * i + 3]
        token_ids = np.concatenate(
            [[codec.n_ids], ids[start:end], [codec.n_ids + 1]], dtype=np.int32
        )
        loss_mask = np.zeros(len(token_ids), bool)
        loss_mask[1 + text_start - start : -1] = messages[i][0] == trained_role
        return _Turn(messages[i], token_ids, loss_mask)

    spans = pairwise(lengths_to_offsets(batch["turns"].value_lengths().to_numpy()))
    for conv_id, span in zip(batch["conv_id"].to_pylist(), spans, strict=True):
        yield conv_id, [build_turn(i) for i in range(*span)]


def _sort_by_prefix(messages: DataFrame) -> DataFrame:
    """Collect `turns` per conversation and sort so that those with a common prefix are adjacent.

    Range partitioning avoids skew by spreading a very common first turn across multiple tasks.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    sortable_turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", role, text
    )
    conversations = (
        messages.filter(F.col("conv_id").isNotNull())
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list(sortable_turn)).alias("turns"))
    )
    sort_keys = (
        F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"])),
        "conv_id",
    )
    return conversations.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def build_prefix_trees(
    messages: DataFrame,
    codec: BytePairCodec,
    max_tokens: int = 8192,
    max_conversations: int = 256,
    trained_role: str = "assistant",
) -> DataFrame:
    """Build prefix trees, one per output row, from rows of `conv_id`, `turn`, `role` and `text`.

    The output follows TREE_SCHEMA. `conv_ends` holds the end offset of the last turn of each
    conversation in `conv_ids`, and `loss_mask` is true only for the text of `trained_role` turns.
    A tree that would exceed either limit continues in a new row, which repeats the shared turns.
    Conversations are never split or truncated: one longer than `max_tokens` produces an oversized
    row and, like a document, must fit in memory.

    A null role or text is treated as empty. Turns are ordered by `turn` (nulls last), then role,
    then text. Duplicate rows become duplicate turns, and rows with a null `conv_id` are dropped.
    Other columns are ignored, and empty input gives empty output.
    """

    def can_add(tree: _PrefixTree, turns: list[_Turn]) -> bool:
        n_shared = tree.n_shared(turns)
        n_new = sum(len(turn.token_ids) for turn in turns[n_shared:])
        has_capacity = (
            tree.n_tokens + n_new <= max_tokens
            and len(tree.conv_ids) < max_conversations
        )
        return n_shared > 0 and has_capacity

    def iter_tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tree = _PrefixTree()
        for batch in batches:
            for conv_id, turns in _tokenise(batch, codec, trained_role):
                if tree.conv_ids and not can_add(tree, turns):
                    yield tree.row()
                    tree = _PrefixTree()
                tree.add(conv_id, turns)
        if tree.conv_ids:
            yield tree.row()

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for trees in batched(iter_tree_rows(batches), _TREES_PER_BATCH):
            yield list(zip(*trees, strict=True))

    return map_partitions(_sort_by_prefix(messages), build_partition, TREE_SCHEMA)


def read_conversations(trees: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Reconstruct each conversation from the tokens its last token can attend to.

    Returns one row per `conv_id` with the `formatted` text, the parsed `turns` and the `loss_text`
    selected by the loss mask. The last two are unescaped. Each tree is read once for all of its
    conversations, which are decoded in chunks with a bounded number of tokens.
    """
    tokens = pa.concat_arrays(
        [codec.tokens, pa.array([TURN_START, TURN_END], pa.large_binary())]
    )

    def decode(id_lists: list[np.ndarray]) -> list[str]:
        packed = pack_lists(
            np.concatenate(id_lists), lengths_to_offsets([len(ids) for ids in id_lists])
        )
        return decode_token_ids(tokens, packed).cast(pa.large_string()).to_pylist()

    def read_trees(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, offsets = unpack_lists(batch["token_ids"])
        visible_until, _ = unpack_lists(batch["visible_until"])
        loss_mask, _ = unpack_lists(batch["loss_mask"])
        conv_ids, conv_offsets = unpack_lists(batch["conv_ids"])
        conv_ends, _ = unpack_lists(batch["conv_ends"])
        tree_starts = np.repeat(offsets[:-1], np.diff(conv_offsets))
        for chunk in chunk_by_size(conv_ends, _TOKENS_PER_READ):
            paths = [
                tree_start
                + np.flatnonzero(visible_until[tree_start : tree_start + end] >= end)
                for tree_start, end in zip(
                    tree_starts[chunk], conv_ends[chunk], strict=True
                )
            ]
            formatted = decode([ids[path] for path in paths])
            turns = [_parse_turns(text) for text in formatted]
            loss_texts = decode([ids[path[loss_mask[path]]] for path in paths])
            yield conv_ids[chunk], formatted, turns, list(map(unescape, loss_texts))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return chain.from_iterable(map(read_trees, batches))

    schema = (
        "conv_id long, formatted string, turns array<struct<role string, text string>>, "
        "loss_text string"
    )
    projected = trees.select(
        "conv_ids", "conv_ends", "token_ids", "visible_until", "loss_mask"
    )
    return map_partitions(projected, read_partition, schema)
