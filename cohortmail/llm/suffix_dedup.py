"""Exact deduplication of fixed-length byte substrings using a depth-limited suffix sort.

A full suffix array sorts entire suffixes. To find duplicates of `window` bytes, it is enough to
sort to that depth with a most-significant-digit (MSD) radix sort: the suffixes still tied after
the last pass are exactly the duplicate windows.

The leading digit is the partition key that assigns a suffix to a task. It consists of the window's
minimiser and its offset in the window (Roberts et al., "Reducing storage requirements for
biological sequence comparison", 2004), so identical windows have the same key. Most adjacent
windows also share a minimiser and are shuffled together as a single excerpt.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortmail.llm.arrays import (
    ODD_MULTIPLIER,
    combine,
    sliding_uint64,
    mix64,
    concat_ranges,
    flag_run_starts,
    unpack_bytes,
)
from cohortmail.llm.excerpts import (
    MAX_BUCKET,
    SPANS_TYPE,
    Anchors,
    Buckets,
    Removal,
    remove_repeats,
)
from cohortmail.llm.frames import Columns

DIGIT_BYTES = 8
MAX_WINDOW = 1 << 15


def _digit_offsets(depth: int) -> list[int]:
    """Return the offsets of the radix digits covering `depth` bytes. The last two may overlap."""
    return [*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES]


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, leading_digits: np.ndarray, depth: int
) -> np.ndarray:
    """Return the sorted suffixes that share a leading digit and first `depth` bytes with another.

    Each pass drops singleton groups and sorts only the groups in which the next digit differs.
    """
    all_digits = sliding_uint64(data)
    order = np.argsort(leading_digits)
    suffixes = suffixes[order]
    is_run_start = flag_run_starts(leading_digits[order])
    for offset in _digit_offsets(depth):
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        suffixes = suffixes[is_tied]
        is_run_start = is_run_start[is_tied]
        digits = all_digits[offset:][suffixes]
        split_points = np.flatnonzero(flag_run_starts(digits) & ~is_run_start)
        if len(split_points):
            bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
            groups = np.searchsorted(bounds, split_points) - 1
            groups = groups[flag_run_starts(groups)]
            sizes = bounds[groups + 1] - bounds[groups]
            to_sort = concat_ranges(bounds[groups], sizes)
            order = to_sort[
                np.lexsort((digits[to_sort].byteswap(), np.repeat(groups, sizes)))
            ]
            suffixes[to_sort] = suffixes[order]
            is_run_start[to_sort] |= flag_run_starts(digits[order])
    return suffixes[~(is_run_start & np.roll(is_run_start, -1))]


def _minimisers(all_digits: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimiser of each sliding window of `n_slots` positions.

    The minimiser is the leftmost digit with the smallest 16-bit hash. Returns the window starts at
    which the minimiser changes and the corresponding minimiser positions.
    """
    starts, positions = [], []
    for chunk_start in range(0, len(all_digits), MAX_WINDOW):
        chunk = all_digits[chunk_start : chunk_start + MAX_WINDOW + n_slots - 1]
        keys = (chunk * ODD_MULTIPLIER >> np.uint64(48)).astype(np.uint32) << 16
        keys |= np.arange(len(keys), dtype=np.uint32)
        covered = 1
        while covered < n_slots:
            step = min(covered, n_slots - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        changes = np.flatnonzero(flag_run_starts(keys))
        starts.append(chunk_start + changes)
        positions.append(chunk_start + (keys[changes] & 0xFFFF).astype(np.int64))
    starts = np.concatenate(starts)
    positions = np.concatenate(positions)
    changes = flag_run_starts(positions)
    return starts[changes], positions[changes]


@dataclass(frozen=True)
class SuffixSortMatcher:
    """Matcher for byte windows."""

    window: int
    dtype = np.dtype(np.uint8)
    keeps_first = False

    def __post_init__(self) -> None:
        if not DIGIT_BYTES <= self.window <= MAX_WINDOW:
            raise ValueError(
                f"window must lie between {DIGIT_BYTES} and {MAX_WINDOW} bytes"
            )

    @property
    def width(self) -> int:
        return self.window

    @property
    def anchor_bytes(self) -> int:
        """The anchor length. Longer anchors match less often by chance but are more numerous."""
        return max(DIGIT_BYTES, self.window * 2 // 5)

    @property
    def n_slots(self) -> int:
        return self.window - self.anchor_bytes + 1

    def anchors(self, texts: pa.Array) -> Anchors:
        data, offsets = unpack_bytes(texts)
        all_digits = sliding_uint64(data)
        starts, positions = _minimisers(all_digits, self.n_slots)
        text_idx = np.searchsorted(offsets[:-1], positions, "right") - 1
        ends = np.minimum(
            np.append(starts, len(data))[1:], offsets[text_idx + 1] - self.window + 1
        )
        starts = np.maximum(starts, offsets[text_idx])
        text_idx, starts, positions, n_windows = (
            column[starts < ends]
            for column in (text_idx, starts, positions, ends - starts)
        )
        keys = np.zeros(len(positions), np.uint64)
        for offset in _digit_offsets(self.anchor_bytes):
            keys = combine(keys, all_digits[positions + offset])
        return Anchors(
            counts=np.bincount(text_idx, minlength=len(texts)),
            keys=mix64(keys),
            starts=starts - offsets[text_idx],
            slots=self.n_slots - 1 - (positions - starts),
            n_windows=n_windows,
            cut=lambda selected: data[
                concat_ranges(starts[selected], n_windows[selected] + self.window - 1)
            ],
        )

    def repeated(self, buckets: Buckets) -> np.ndarray:
        suffixes = concat_ranges(buckets.offsets[:-1], buckets.n_windows)
        leading_digits = concat_ranges(
            buckets.numbers * self.n_slots + buckets.slots, buckets.n_windows
        )
        is_duplicate = np.zeros(len(buckets.tokens), bool)
        is_duplicate[
            find_tied_suffixes(buckets.tokens, suffixes, leading_digits, self.window)
        ] = True
        return is_duplicate[suffixes]


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Remove every `window`-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including the first, both within and across documents and even if
    they overlap. Windows never cross document boundaries and are matched against the original
    input. Returns the documents with `n_bytes`, `n_removed`, the maximal `removed_spans` and
    `kept_bytes`, which may contain partial UTF-8 characters. These overwrite existing columns of
    the same names. `max_bucket` limits how much a task sorts at a time and does not affect the
    result.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Ids are
    ignored, so they may be null or non-unique; a duplicate row counts as a second occurrence.
    Empty input produces empty output.
    """

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        data, offsets = unpack_bytes(batch["text"])
        removal = Removal.of(batch, offsets, window)
        return *removal.summary(), removal.cut_out(
            data, offsets, removal.starts, removal.ends
        )

    schema = (
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    )
    return remove_repeats(
        docs, SuffixSortMatcher(window), remove_spans, schema, max_bucket
    )
