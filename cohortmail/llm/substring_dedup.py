"""Cross-document passage deduplication using difference-cover anchors.

A difference cover is a set of residues whose differences yield every residue modulo the period
(Burkhardt and Karkkainen, "Fast lightweight suffix array construction and checking", 2003). For
any two occurrences of a passage, there is therefore a shift smaller than the period that puts both
on cover positions. Short word n-grams (anchors) are hashed only at those positions, about one in
sqrt(period), and matches are then extended left and right from the duplicate anchors.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.llm.arrays import parent_indices, concat_ranges, flag_run_starts
from cohortmail.llm.documents import transform_preserving_columns
from cohortmail.llm.excerpts import (
    MAX_BUCKET,
    SPANS_TYPE,
    Anchors,
    Buckets,
    Removal,
    remove_repeats,
)
from cohortmail.llm.frames import Columns, unique_column_name
from cohortmail.llm.words import Words, window_hashes

# Singer's perfect difference sets (the smallest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}
MIN_WINDOW = 3


class _CommonExtensions:
    """Longest common extensions of each anchor's occurrences in one direction.

    `words` must be ordered outwards from the anchor. Sorting makes occurrences with a common prefix
    adjacent, so n occurrences need n - 1 comparisons rather than one per pair.
    """

    def __init__(self, anchors: np.ndarray, words: np.ndarray) -> None:
        rows = np.ascontiguousarray(np.column_stack([anchors.view(np.uint64), words]))
        order = np.argsort(rows.view(f"V{rows.strides[0]}").ravel(), kind="stable")
        differs = np.diff(rows[order], axis=0) != 0
        lcp_lengths = np.where(
            differs.any(axis=1), differs.argmax(axis=1) - 1, words.shape[1]
        )
        self._agreed_with_previous = np.append(-1, lcp_lengths)
        self._places = np.argsort(order)

    def classes(self, depth: int) -> np.ndarray:
        """Return each occurrence's equivalence class id, by anchor and first `depth` words."""
        return np.cumsum(self._agreed_with_previous < depth)[self._places]


@dataclass(frozen=True)
class DifferenceCoverMatcher:
    """Matcher for word windows. Excerpts omit the anchor words, which the key already encodes."""

    window: int
    dtype = np.dtype(np.uint64)
    keeps_first = True

    def __post_init__(self) -> None:
        if self.window < MIN_WINDOW:
            raise ValueError(f"window must be at least {MIN_WINDOW} words")

    @property
    def n_slots(self) -> int:
        """The largest cover period that leaves at least a third of the window for the anchor."""
        max_period = self.window + 1 - math.ceil(self.window / 3)
        return max(period for period in DIFFERENCE_COVERS if period <= max_period)

    @property
    def width(self) -> int:
        return self.n_slots - 1

    def anchors(self, texts: pa.Array) -> Anchors:
        period = self.n_slots
        anchor_words = self.window - self.width
        words = Words.of(texts)
        hashes = words.hashes()
        n_periods = np.where(words.counts >= self.window, words.counts // period + 1, 0)
        cover = np.array(DIFFERENCE_COVERS[period])
        positions = (concat_ranges(0, n_periods)[:, None] * period + cover).ravel()
        text_idx = parent_indices(n_periods * len(cover))
        in_bounds = positions + anchor_words <= words.counts[text_idx]
        positions, text_idx = positions[in_bounds], text_idx[in_bounds]
        starts = np.maximum(positions - self.width, 0)
        n_windows = (
            np.minimum(positions, words.counts[text_idx] - self.window) - starts + 1
        )
        text_starts = words.offsets[text_idx]

        def extract_excerpts(selected: np.ndarray) -> np.ndarray:
            lengths = n_windows[selected] + self.width - 1
            word_idx = concat_ranges((text_starts + starts)[selected], lengths)
            after_anchor = word_idx >= np.repeat(
                (text_starts + positions)[selected], lengths
            )
            return hashes[word_idx + anchor_words * after_anchor]

        return Anchors(
            counts=np.bincount(text_idx, minlength=len(texts)),
            keys=window_hashes(hashes, anchor_words)[text_starts + positions],
            starts=starts,
            slots=self.width - (positions - starts),
            n_windows=n_windows,
            cut=extract_excerpts,
        )

    def repeated(self, buckets: Buckets) -> np.ndarray:
        width, n_excerpts = self.width, len(buckets.docs)
        context = np.zeros((n_excerpts, 2 * width), np.uint64)
        starts = np.arange(n_excerpts) * 2 * width + buckets.slots
        context.ravel()[
            concat_ranges(starts, np.diff(buckets.offsets))
        ] = buckets.tokens
        left = _CommonExtensions(buckets.numbers, context[:, width - 1 :: -1])
        right = _CommonExtensions(buckets.numbers, context[:, width:])

        window_idx = np.arange(self.n_slots) - buckets.slots[:, None]
        is_valid = (window_idx >= 0) & (window_idx < buckets.n_windows[:, None])
        is_duplicate = np.zeros_like(is_valid)
        doc_order = np.lexsort((buckets.docs, buckets.numbers))
        for slot in range(self.n_slots):
            window_keys = left.classes(width - slot) << 32 | right.classes(slot)
            order = doc_order[is_valid[doc_order, slot]]
            order = order[np.argsort(window_keys[order], kind="stable")]
            is_run_start = flag_run_starts(window_keys[order])
            docs = buckets.docs[order]
            is_duplicate[order, slot] = (
                docs > docs[is_run_start][np.cumsum(is_run_start) - 1]
            )
        return is_duplicate[is_valid]


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Remove every `window`-word sequence that also occurs in a document with a smaller `doc_id`.

    Words are compared by 64-bit hash without normalisation, ignoring the whitespace between them.
    All windows are matched against the original input. Returns the documents with the remaining
    `text` (spacing preserved), the original `n_words`, `n_removed` and the maximal `removed_spans`
    in word offsets. These overwrite existing columns of the same names. `max_bucket` limits how
    many occurrences of an anchor a task extends at a time and does not affect the result.

    Null texts stay null, and texts shorter than the window are unchanged. Rows with the same id,
    such as duplicate rows, are not deduplicated against each other. Null ids sort last. Empty
    input produces empty output.
    """

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        removal = Removal.of(batch, words.offsets, window)
        next_word_starts = np.append(words.starts, len(words.data))[removal.ends]
        ends = np.minimum(next_word_starts, words.byte_offsets[removal.texts + 1])
        deduped = removal.cut_out(
            words.data, words.byte_offsets, words.starts[removal.starts], ends
        )
        return *removal.summary(), deduped

    deduped_col = unique_column_name(docs, "kept")
    schema = f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, {deduped_col} binary"
    deduped_df = remove_repeats(
        docs, DifferenceCoverMatcher(window), remove_spans, schema, max_bucket
    )
    text = F.when(F.col("text").isNotNull(), F.col(deduped_col).cast("string"))
    return deduped_df.withColumn("text", text).drop(deduped_col)


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, derived: Mapping[str, Column] | None = None
) -> DataFrame:
    """Apply `remove_repeated_passages` and return only the input columns.

    Documents with all their words removed are dropped. Any `derived` columns present in the input
    are recomputed for rows whose text changed.
    """
    derived = {
        name: expr for name, expr in (derived or {}).items() if name in docs.columns
    }
    is_unchanged = F.col("n_removed") == 0
    updates = {
        name: F.when(is_unchanged, F.col(name)).otherwise(
            expr.cast(docs.schema[name].dataType)
        )
        for name, expr in derived.items()
    }

    def deduplicate(df: DataFrame) -> DataFrame:
        deduped_df = remove_repeated_passages(df, window)
        should_keep = is_unchanged | (F.col("n_removed") < F.col("n_words"))
        return deduped_df.filter(should_keep).withColumns(updates)

    return transform_preserving_columns(docs, ["doc_id", "text", *derived], deduplicate)
