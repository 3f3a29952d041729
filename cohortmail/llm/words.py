"""Vectorised word splitting and hashing for batches of texts.

A word is a maximal run of bytes other than ASCII whitespace (space, and tab to carriage return).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortmail.llm.arrays import (
    ODD_MULTIPLIER,
    combine,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    unpack_bytes,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def is_uppercase(data: np.ndarray) -> np.ndarray:
    return (data >= ord("A")) & (data <= ord("Z"))


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word `w` is `data[starts[w]:ends[w]]`, and text `t` contains words `offsets[t]:offsets[t + 1]`.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts into words, treating nulls as empty. `lower` lowercases ASCII A-Z only."""
        data, byte_offsets = unpack_bytes(texts)
        if lower:
            data = data + is_uppercase(data).view(np.uint8) * np.uint8(
                ord("a") - ord("A")
            )
        in_word = ~is_whitespace(data)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * ODD_MULTIPLIER
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_blocks)
            block_offsets = concat_ranges(1, n_blocks) * 8
            tail_blocks = blocks[self.starts[word_idx] + block_offsets]
            tail_blocks &= _LOW_BYTE_MASKS[
                np.minimum(lengths[word_idx] - block_offsets, 8)
            ]
            tail_blocks = mix64(mix64(tail_blocks) + block_offsets.view(np.uint64))
            hashes[long_words] += np.add.reduceat(
                tail_blocks, lengths_to_offsets(n_blocks)[:-1]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word window and the window count per text.

        Windows do not cross text boundaries.
        """
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the combined hash of each full sliding window of `width` hashes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine(hashes[:-step], hashes[step:])
        covered += step
    return hashes
