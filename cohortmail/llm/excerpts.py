"""Candidate generation and bucketing shared by the two exact deduplication operators.

Shuffling every window would cost the corpus size times the window size. Instead, a Matcher selects
anchors such that identical windows contain the same anchor at the same offset from their start.
That offset, counted backwards, is the window's *slot*. The steps are:

1. Deduplicate identical texts, keeping the first of each group.
2. Count the anchors and skip those that occur only once, since they cannot produce a match.
3. Shuffle the tokens around each remaining anchor (an *excerpt*) to that anchor's bucket.
4. Split skewed buckets by adding progressively more window tokens to the key, until none remain.
5. Run the Matcher on each bucket and join the spans of repeated windows back to the texts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.functions.logic import union_all
from cohortmail.llm.arrays import (
    chunk_by_size,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    pack_bytes,
    pack_lists,
    concat_ranges,
    flag_run_starts,
    unpack_bytes,
    unpack_lists,
)
from cohortmail.llm.documents import DOC_KEY, doc_key_columns, text_bytes, select_texts
from cohortmail.llm.frames import (
    Columns,
    map_batches,
    map_groups,
    map_partitions,
    unique_column_name,
    materialise,
    with_computed_columns,
)
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.sources.folders import Folder, temporary_folder

MAX_BUCKET = 2000
SPANS_TYPE = "array<struct<start long, end long>>"

# An excerpt covers `n_windows` windows beginning at `start`; `slot` is the slot of the first one.
# `tokens` is null if all of its windows are already known to be repeats.
_EXCERPT_SCHEMA = "key long, doc long, text_hash long, start long, slot long, n_windows long, tokens binary"
_FAN_OUT = 6
_EXCERPTS_PER_BATCH = 8192


@dataclass(frozen=True)
class Anchors:
    """The ordered anchors of a batch of texts.

    `counts` is the number of anchors per text. For each anchor, `n_windows` is the number of
    windows that contain it, and `starts` and `slots` locate the first of those windows. `cut`
    returns the concatenated excerpts for the given anchor indices.
    """

    counts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    slots: np.ndarray
    n_windows: np.ndarray
    cut: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Buckets:
    """Excerpts from a batch of complete buckets, sorted by bucket number."""

    numbers: np.ndarray
    docs: np.ndarray
    slots: np.ndarray
    n_windows: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


class Matcher(Protocol):
    """Interface for finding repeated windows of `window` tokens.

    An excerpt stores `width` tokens of `dtype` for its first window, plus one per extra window.
    If `keeps_first` is set, a window is a repeat only if it also occurs in an earlier document.
    """

    window: int
    width: int
    n_slots: int
    dtype: np.dtype
    keeps_first: bool

    def anchors(self, texts: pa.Array) -> Anchors: ...

    def repeated(self, buckets: Buckets) -> np.ndarray:
        """Return a mask over all windows of all excerpts that is true for repeats."""


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Find documents with identical text. `is_later` flags all but the lowest id in each group."""
    digests = texts.select(*DOC_KEY, F.unhex(F.sha2("text", 256)).alias("digest"))
    row_counts = digests.groupBy(*DOC_KEY, "digest").agg(F.count("*").alias("n_rows"))
    groups = row_counts.groupBy("digest").agg(
        F.min("doc").alias("first"), F.sum("n_rows").alias("n")
    )
    duplicates = row_counts.join(
        prepare_for_skew_join(groups.filter(F.col("n") > 1)), "digest"
    )
    return duplicates.select(
        *DOC_KEY, "n_rows", (F.col("doc") > F.col("first")).alias("is_later")
    )


def _find_unique_anchors(texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Build a sparse bitmap per document of the anchors that occur only once in the corpus."""

    def list_anchors(batch: pa.RecordBatch) -> Columns:
        anchors = matcher.anchors(batch["text"])
        doc_keys = (
            np.repeat(batch[name].to_numpy(), anchors.counts) for name in DOC_KEY
        )
        return anchors.keys.view(np.int64), *doc_keys, concat_ranges(0, anchors.counts)

    anchors = map_batches(
        texts, list_anchors, "key long, doc long, text_hash long, number long"
    )
    location_aggs = [F.min(name).alias(name) for name in (*DOC_KEY, "number")]
    unique_anchors = (
        anchors.groupBy("key")
        .agg(F.count("*").alias("n"), *location_aggs)
        .filter(F.col("n") == 1)
    )
    blocks = unique_anchors.groupBy(*DOC_KEY, F.shiftright("number", 6).alias("block"))
    bitmaps = blocks.agg(
        F.expr("bit_or(shiftleft(1L, int(number % 64)))").alias("bits")
    )
    return bitmaps.groupBy(DOC_KEY).agg(
        F.collect_list(F.struct("block", "bits")).alias("lone")
    )


def _unpack_unique_flags(bitmaps: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Expand the per-text sparse bitmaps into one boolean flag per anchor."""
    entries = bitmaps.flatten()
    text_idx = parent_indices(bitmaps.value_lengths().fill_null(0).to_numpy())
    block_starts = (
        lengths_to_offsets(counts)[text_idx] + 64 * entries.field("block").to_numpy()
    )
    bits = np.unpackbits(
        entries.field("bits").to_numpy().view(np.uint8), bitorder="little"
    )
    entry_idx, bit_idx = np.divmod(np.flatnonzero(bits), 64)
    flags = np.zeros(counts.sum(), bool)
    flags[block_starts[entry_idx] + bit_idx] = True
    return flags


def _settle_copies(excerpts: pa.RecordBatch) -> Columns:
    """Drop duplicate rows and set `tokens` to null for excerpts that are known repeats.

    Among identical excerpts, those in later documents than the first two are repeats under any
    Matcher. The first two keep their tokens and represent the group during matching.
    """
    tokens = excerpts["tokens"]
    content = [excerpts["key"], excerpts["slot"], tokens.dictionary_encode().indices]
    columns = [
        np.asarray(c) for c in (*content, *excerpts.select([*DOC_KEY, "start"]).columns)
    ]
    order = np.lexsort(columns[::-1])
    order = order[flag_run_starts(*(column[order] for column in columns))]
    is_first = flag_run_starts(*(column[order] for column in columns[: len(content)]))
    second_idx = np.minimum(
        np.flatnonzero(is_first)[np.cumsum(is_first) - 1] + 1, np.arange(len(order))
    )
    docs = excerpts["doc"].to_numpy()[order]
    is_known_repeat = np.zeros(len(excerpts), bool)
    is_known_repeat[order] = docs > docs[second_idx]
    distinct_idx = np.sort(order)
    metadata = excerpts.drop_columns("tokens").take(distinct_idx)
    return *metadata.columns, tokens.take(
        pa.array(distinct_idx, mask=is_known_repeat[distinct_idx])
    )


def _extract_excerpts(
    texts: DataFrame, unique_anchors: DataFrame, matcher: Matcher
) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            anchors = matcher.anchors(batch["text"])
            text_idx = parent_indices(anchors.counts)
            shared_idx = np.flatnonzero(
                ~_unpack_unique_flags(batch["lone"], anchors.counts)
            )
            for chunk in chunk_by_size(np.ones_like(shared_idx), _EXCERPTS_PER_BATCH):
                anchor_idx = shared_idx[chunk]
                offsets = lengths_to_offsets(
                    anchors.n_windows[anchor_idx] + matcher.width - 1
                )
                excerpts = {
                    "key": anchors.keys[anchor_idx].view(np.int64),
                    **{
                        name: batch[name].take(text_idx[anchor_idx]) for name in DOC_KEY
                    },
                    "start": anchors.starts[anchor_idx],
                    "slot": anchors.slots[anchor_idx],
                    "n_windows": anchors.n_windows[anchor_idx],
                    "tokens": pack_bytes(anchors.cut(anchor_idx), offsets),
                }
                yield _settle_copies(pa.record_batch(excerpts))

    return map_partitions(
        texts.join(unique_anchors, DOC_KEY, "left"), extract, _EXCERPT_SCHEMA
    )


def _split_excerpts(excerpts: DataFrame, matcher: Matcher, stride: int) -> DataFrame:
    """Split excerpts every `stride` slots, hashing the tokens a part's windows share into its key."""

    def slice_tokens(slot, length):
        item_size = matcher.dtype.itemsize
        byte_pos = (slot - F.col("slot")) * item_size + 1
        return F.substring(
            "tokens", byte_pos.cast("int"), F.lit(length * item_size).cast("int")
        )

    end_slot = F.col("slot") + F.col("n_windows")
    bounds = F.sequence(
        F.col("slot") - F.col("slot") % stride, end_slot - 1, F.lit(stride)
    )
    low = F.col("low")
    first_slot = F.greatest("slot", low)
    n_windows = F.least(end_slot, low + stride) - first_slot
    shared_tokens = slice_tokens(low + stride - 1, matcher.width - stride + 1)
    return excerpts.withColumn("low", F.explode(bounds)).select(
        F.xxhash64("key", low, shared_tokens).alias("key"),
        *DOC_KEY,
        (F.col("start") + first_slot - F.col("slot")).alias("start"),
        first_slot.alias("slot"),
        n_windows.alias("n_windows"),
        slice_tokens(first_slot, n_windows + matcher.width - 1).alias("tokens"),
    )


def _split_skewed_buckets(
    excerpts: DataFrame, matcher: Matcher, max_bucket: int, scratch: Folder
) -> DataFrame:
    """Redistribute the windows into buckets of at most roughly `max_bucket` excerpts.

    Each pass salts the skewed buckets, prunes duplicate excerpts within each salted partition and
    splits the rest. At a stride of one, a bucket contains only duplicates, so each pass shrinks it
    by a large factor. Any remaining skew comes from a few documents with internal repetition.
    """
    finished = []
    stride = matcher.n_slots
    prev_n_skewed = math.inf
    while True:
        excerpts = materialise(
            excerpts.withColumn("open", F.col("tokens").isNotNull()), scratch
        )
        sizes = (
            excerpts.filter("open")
            .groupBy("key", "open")
            .agg(F.count("*").alias("size"))
        )
        skewed_keys = materialise(sizes.filter(F.col("size") > max_bucket), scratch)
        n_skewed = skewed_keys.agg(F.sum("size")).first()[0]
        if not n_skewed or 2 * n_skewed > prev_n_skewed:
            return union_all([*finished, excerpts]).drop("open")
        prev_n_skewed = n_skewed if stride == 1 else math.inf
        stride = math.ceil(stride / _FAN_OUT)

        finished.append(
            excerpts.join(
                prepare_for_skew_join(skewed_keys), ["key", "open"], "left_anti"
            )
        )
        salt = F.pmod(F.xxhash64(*DOC_KEY, "start"), F.ceil(F.col("size") / max_bucket))
        salted = (
            excerpts.join(prepare_for_skew_join(skewed_keys), ["key", "open"])
            .repartition("key", salt)
            .sortWithinPartitions("key", "slot", "tokens")
            .drop("open", "size")
        )
        pruned = materialise(
            map_batches(salted, _settle_copies, _EXCERPT_SCHEMA), scratch
        )
        finished.append(
            pruned.filter(F.col("tokens").isNull()).withColumn("open", F.lit(False))
        )
        excerpts = _split_excerpts(
            pruned.filter(F.col("tokens").isNotNull()), matcher, stride
        )


def _repeated_runs(excerpts: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the document key, `start` and `n_windows` of each run of repeated windows."""

    def match_buckets(batch: pa.RecordBatch) -> Columns:
        docs, slots, n_windows = (
            batch[name].to_numpy() for name in ("doc", "slot", "n_windows")
        )
        data, offsets = unpack_bytes(batch["tokens"])
        bucket_ids = np.cumsum(flag_run_starts(batch["key"].to_numpy())) - 1
        tokens = data.view(matcher.dtype)
        offsets = offsets // matcher.dtype.itemsize
        buckets = Buckets(bucket_ids, docs, slots, n_windows, tokens, offsets)
        repeat_idx = np.flatnonzero(matcher.repeated(buckets))
        excerpt_idx = parent_indices(n_windows)[repeat_idx]
        run_starts = np.flatnonzero(
            flag_run_starts(excerpt_idx, repeat_idx - np.arange(len(repeat_idx)))
        )
        excerpt_idx = excerpt_idx[run_starts]
        window_idx = repeat_idx[run_starts]
        starts = (
            batch["start"].to_numpy()[excerpt_idx]
            + window_idx
            - lengths_to_offsets(n_windows)[excerpt_idx]
        )
        doc_keys = batch.select(DOC_KEY).take(excerpt_idx)
        return *doc_keys.columns, starts, np.diff(run_starts, append=len(repeat_idx))

    schema = "doc long, text_hash long, start long, n_windows long"
    matched = map_groups(
        excerpts.filter(F.col("tokens").isNotNull()), "key", match_buckets, schema
    )
    return matched.union(
        excerpts.filter(F.col("tokens").isNull()).select(matched.columns)
    )


def _find_repeats(docs: DataFrame, matcher: Matcher, max_bucket: int) -> DataFrame:
    """Return an `is_copy` flag and the `runs`, packed into longs, for each document with repeats."""
    texts = select_texts(docs, *doc_key_columns()).drop("doc_id")
    with temporary_folder(docs.sparkSession, "repeats") as scratch:
        duplicates = materialise(_find_exact_duplicates(texts), scratch)
        deduped = texts.join(duplicates.filter("is_later"), DOC_KEY, "left_anti")
        unique_anchors = materialise(_find_unique_anchors(deduped, matcher), scratch)
        excerpts = _split_skewed_buckets(
            _extract_excerpts(deduped, unique_anchors, matcher),
            matcher,
            max_bucket,
            scratch,
        )
        packed_run = F.shiftleft("start", 32) + F.col("n_windows")
        runs = _repeated_runs(excerpts, matcher).select(
            *DOC_KEY, packed_run.alias("run")
        )
        duplicate_keys = (
            duplicates.filter("is_later") if matcher.keeps_first else duplicates
        ).select(DOC_KEY)
        grouped = runs.unionByName(duplicate_keys, allowMissingColumns=True).groupBy(
            DOC_KEY
        )
        is_copy = F.bool_or(F.col("run").isNull())
        return materialise(
            grouped.agg(is_copy.alias("is_copy"), F.collect_set("run").alias("runs"))
        )


@dataclass(frozen=True)
class Removal:
    """Merged spans of repeated tokens to remove from a batch of texts delimited by `offsets`."""

    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, offsets: np.ndarray, window: int) -> "Removal":
        runs, run_offsets = unpack_lists(batch["runs"])
        is_copy = batch["is_copy"].fill_null(False).to_numpy(zero_copy_only=False)
        duplicate_idx = np.flatnonzero(is_copy & (np.diff(offsets) >= window))
        # Pad each text by one position so that spans cannot merge across text boundaries.
        padded = offsets + np.arange(len(offsets))
        starts = padded[parent_indices(np.diff(run_offsets))] + (runs >> 32)
        ends = starts + (runs & 0xFFFFFFFF) + window - 1
        starts = np.append(starts, padded[duplicate_idx])
        ends = np.append(ends, padded[duplicate_idx + 1] - 1)
        starts, ends = merge_spans(starts, ends)
        text_idx = np.searchsorted(padded, starts, "right") - 1
        return cls(starts - text_idx, ends - text_idx, text_idx, offsets)

    def summary(self) -> Columns:
        """Return each text's token count, removed token count and removed spans (SPANS_TYPE)."""
        n_texts = len(self.offsets) - 1
        text_starts = self.offsets[self.texts]
        spans = pa.StructArray.from_arrays(
            [self.starts - text_starts, self.ends - text_starts], ["start", "end"]
        )
        span_offsets = lengths_to_offsets(np.bincount(self.texts, minlength=n_texts))
        n_removed = np.diff(lengths_to_offsets(self.ends - self.starts)[span_offsets])
        return np.diff(self.offsets), n_removed, pack_lists(spans, span_offsets)

    def cut_out(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.Array:
        """Return the texts with each span removed, given its byte range in `starts` and `ends`."""
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        spans_before = np.searchsorted(self.texts, np.arange(len(byte_offsets)))
        return pack_bytes(
            data[keep_mask],
            byte_offsets - lengths_to_offsets(ends - starts)[spans_before],
        )


def remove_repeats(
    docs: DataFrame,
    matcher: Matcher,
    remove_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bucket: int,
) -> DataFrame:
    """Find repeats in `docs` and add the columns computed by `remove_fn`.

    `remove_fn` receives batches of `text` with the `is_copy` and `runs` needed to build a Removal.
    """
    repeats_col = unique_column_name(docs, "found")
    repeats = _find_repeats(docs, matcher, max_bucket).select(
        F.struct("*").alias(repeats_col)
    )
    join_condition = [
        key == F.col(repeats_col)[name]
        for name, key in zip(DOC_KEY, doc_key_columns(), strict=True)
    ]
    inputs = {
        "text": text_bytes(),
        **{name: F.col(repeats_col)[name] for name in ("is_copy", "runs")},
    }
    return with_computed_columns(
        docs.join(repeats, join_condition, "left"), inputs, remove_fn, schema
    ).drop(repeats_col)
