"""Byte-pair merging with a segment tree over each piece's byte positions.

Each leaf packs its position with the rank of the pair starting there, and each internal node holds
the minimum of its children. The root therefore identifies the leftmost lowest-rank pair. A merge
updates three leaves, each in logarithmic time, so a piece of n bytes takes O(n log n).
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from cohortmail.llm.arrays import (
    chunk_by_size,
    segmented_count,
    lengths_to_offsets,
    concat_ranges,
)

NO_TOKEN = (1 << 31) - 1

_FOREST_BYTES = 1 << 16
_MIN_LOCKSTEP_TREES = 24


class MergeTable:
    """Rank lookup for single bytes and for token pairs that merge into a vocabulary token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._ranks = np.array([*pair_ranks.values(), NO_TOKEN], np.int64)

    @cached_property
    def _by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks[:-1].tolist(), strict=True))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def rank(self, left: int, right: int) -> int:
        return self._by_pair.get(left << 32 | right, NO_TOKEN)


class _Forest:
    """Segment trees for pieces that each fit in `1 << height` leaves with at least one unused.

    Slot `tree << height | position` holds the token starting there, in a doubly linked list of
    active slots. Unused leaves hold NO_TOKEN and act as sentinels for both ends of the piece.
    """

    def __init__(
        self, table: MergeTable, data: np.ndarray, lengths: np.ndarray, height: int
    ):
        self.table = table
        self.height = height
        self.n_trees = len(lengths)
        self.size = size = 1 << height
        self.places = concat_ranges(np.arange(self.n_trees) << height, lengths)
        self.tokens = np.full(self.n_trees << height, NO_TOKEN, np.int32)
        self.tokens[self.places] = table.byte_ranks[data]
        self.after = np.arange(1, len(self.tokens) + 1, dtype=np.int32)
        self.before = self.after - 2
        self.before[::size] += size

        ranks = np.full(len(self.tokens), NO_TOKEN, np.int64)
        ranks[self.places] = table.ranks(
            self.tokens[self.places], self.tokens[self.places + 1]
        )
        nodes = np.empty((self.n_trees, 2 * size), np.int64)
        nodes[:, size:] = ranks.reshape(-1, size) << height | np.arange(size)
        for width in (1 << level for level in reversed(range(height))):
            children = nodes[:, 2 * width : 4 * width]
            nodes[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.nodes = nodes.ravel()

    def merge(self) -> np.ndarray:
        """Apply all merges and return the token starting at each byte, or NO_TOKEN."""
        trees = np.arange(self.n_trees)
        while len(trees) >= _MIN_LOCKSTEP_TREES:
            trees = self._merge_once_in_each(trees)
        for tree in trees.tolist():
            self._finish(tree)
        return self.tokens[self.places]

    def _merge_once_in_each(self, trees: np.ndarray) -> np.ndarray:
        """Merge each tree's best pair in one vectorised step; return the trees that had a pair."""
        height = self.height
        size = self.size
        nodes = self.nodes
        tokens = self.tokens
        trees = trees[nodes[trees * 2 * size + 1] >> height != NO_TOKEN]
        base = trees * 2 * size

        def update_leaf(slot: np.ndarray, rank: np.ndarray | int) -> None:
            position = (slot & size - 1).astype(np.int64)
            node = size + position
            value = rank << height | position
            for _ in range(height):
                index = base + node
                nodes[index] = value
                node = node >> 1
                value = np.minimum(value, nodes[index ^ 1])
            nodes[base + 1] = value

        best = nodes[base + 1]
        rank = best >> height
        slot = trees << height | best & size - 1
        removed = self.after[slot]
        left = self.before[slot]
        right = self.after[removed]
        tokens[slot], tokens[removed] = rank, NO_TOKEN
        self.after[slot], self.before[right] = right, slot
        update_leaf(removed, NO_TOKEN)
        update_leaf(slot, self.table.ranks(rank, tokens[right]))
        update_leaf(left, self.table.ranks(tokens[left], rank))
        return trees

    def _finish(self, tree: int) -> None:
        """Apply one tree's remaining merges in a scalar loop, which is faster for a few trees."""
        height = self.height
        size = self.size
        base = tree * 2 * self.size
        arrays = self.nodes, self.tokens, self.after, self.before
        nodes, tokens, next_slot, prev_slot = map(memoryview, arrays)

        def update_leaf(slot: int, rank: int) -> None:
            position = slot & size - 1
            node = size + position
            value = rank << height | position
            while node and nodes[base + node] != value:
                nodes[base + node] = value
                node, value = node >> 1, min(value, nodes[base + (node ^ 1)])

        while (rank := nodes[base + 1] >> height) != NO_TOKEN:
            slot = tree << height | nodes[base + 1] & size - 1
            removed, left = next_slot[slot], prev_slot[slot]
            right = next_slot[removed]
            tokens[slot], tokens[removed] = rank, NO_TOKEN
            next_slot[slot], prev_slot[right] = right, slot
            update_leaf(removed, NO_TOKEN)
            update_leaf(slot, self.table.rank(rank, tokens[right]))
            update_leaf(left, self.table.rank(tokens[left], rank))


def merge_pieces(
    table: MergeTable, data: np.ndarray, offsets: np.ndarray, exact_matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply byte-pair merges to all pieces and return the concatenated tokens and their offsets.

    `exact_matches` holds the token that matches each entire piece, or NO_TOKEN if there is none.
    A matched piece is emitted as that token without merging.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    tokens = np.full(len(data), NO_TOKEN, np.int32)
    tokens[starts] = exact_matches
    heights = np.where(exact_matches == NO_TOKEN, np.frexp(lengths)[1], 0)
    for height in np.unique(heights[heights > 0]).tolist():
        bucket = np.flatnonzero(heights == height)
        for pieces in (
            bucket[chunk] for chunk in chunk_by_size(lengths[bucket], _FOREST_BYTES)
        ):
            indices = concat_ranges(starts[pieces], lengths[pieces])
            tokens[indices] = _Forest(
                table, data[indices], lengths[pieces], height
            ).merge()
    is_token = tokens != NO_TOKEN
    return tokens[is_token], lengths_to_offsets(segmented_count(is_token, offsets))
